"""Score vendors or brands against their peers, producing percentiles, a weighted score, a rank and a tier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from tallyhouse.operators.ranking import with_dense_rank, with_rank_span
from tallyhouse.rules import STANDARD_RULES, TIERS, Metric, Rules
from tallyhouse.workspace import materialize

# Brand measures are rounded to this many decimal places before ranking.
BRAND_DECIMALS = 6


def rank_column_name(metric: Metric) -> str:
    """Return the name of a metric's rank column in the output of `metric_ranks`."""
    return f"{metric.column}Rank"


def metric_ranks(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank each row on every metric (1 is worst, ties get the average rank), with the group size as Peers.

    All metrics are ranked in the same shuffle. `df` should be read from storage or materialized.
    """
    signed_values = [
        -col(metric.column) if metric.lower_is_better else col(metric.column)
        for metric in metrics
    ]
    unpivoted_df = df.select(
        *group_cols, *keys, posexplode(array(*signed_values)).alias("Metric", "Value")
    )
    rank_spans = with_rank_span(unpivoted_df, "Value", keys, [*group_cols, "Metric"])
    avg_rank = (col("FirstRank") + col("LastRank")) / 2
    rank_aggs = [
        F.max(when(col("Metric") == position, avg_rank)).alias(rank_column_name(metric))
        for position, metric in enumerate(metrics)
    ]
    return rank_spans.groupBy(*group_cols, *keys).agg(
        *rank_aggs, F.max("GroupSize").alias("Peers")
    )


def percentiles(metrics: Sequence[Metric]) -> list[Column]:
    """Convert each rank from `metric_ranks` to a percentile in (0, 1] by dividing by the peer count."""
    peer_count = col("Peers")
    return [
        (col(rank_column_name(metric)) / peer_count).alias(metric.percentile_column)
        for metric in metrics
    ]


def performance_score(metrics: Sequence[Metric]) -> Column:
    """Compute the weighted mean percentile, out of 100, from the output of `metric_ranks`.

    Ranks are multiples of 0.5 and weights are integers, so only the final division has floating-point error.
    Equal scores therefore compare equal, and a score on a tier boundary does not drift across it.
    """
    weighted_rank_sum = sum(
        col(rank_column_name(metric)) * metric.weight for metric in metrics
    )
    return (
        weighted_rank_sum
        * 100
        / (col("Peers") * sum(metric.weight for metric in metrics))
    )


def performance_tier(score: Column, upper_bounds: Sequence[float]) -> Column:
    """Map a score to its tier. A score on a boundary belongs to the lower tier."""
    tier = lit(TIERS[-1])
    for name, upper_bound in reversed(list(zip(TIERS, upper_bounds))):
        tier = when(score <= upper_bound, name).otherwise(tier)
    return tier


def compute_scores(ranks: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Compute PerformanceScore and PerformanceTier for each key in the output of `metric_ranks`."""
    scored_df = ranks.select(
        *keys, performance_score(rules.metrics).alias("PerformanceScore")
    )
    return scored_df.withColumn(
        "PerformanceTier", performance_tier(col("PerformanceScore"), rules.tier_edges)
    )


def with_performance_rank(
    scored_df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add PerformanceRank, the dense rank by descending score. Input should be read from storage or materialized."""
    return with_dense_rank(
        scored_df, "PerformanceRank", "PerformanceScore", keys, group_cols
    )


def brand_scorecard(brands: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Score, rank and tier every brand row within its product class, for assortment decisions."""
    keys = ["VendorNumber", "Brand"]
    group_cols = ["Classification"]
    rounded_cols = [
        F.round(metric.column, BRAND_DECIMALS).cast("double").alias(metric.column)
        for metric in rules.metrics
    ]
    ranks = metric_ranks(
        materialize(brands.select(*keys, *group_cols, *rounded_cols)),
        keys,
        rules.metrics,
        group_cols,
    )
    ranked_df = with_performance_rank(
        materialize(compute_scores(ranks, keys + group_cols, rules)), keys, group_cols
    )
    return ranked_df.select(
        *keys, *group_cols, "PerformanceScore", "PerformanceRank", "PerformanceTier"
    )
