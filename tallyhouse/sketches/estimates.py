"""Approximate quantiles, distinct counts and heavy hitters using Spark's built-in sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
)

from tallyhouse.functions.parsing import to_class, to_month

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%, in at most 16 KB.
REGISTER_BITS = 14
# With this many counters, a brand's line count is overestimated by at most 0.043% of all lines.
TRACKED_BRANDS = 8_192
# Pre-aggregate per-partition sketches into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def risk_thresholds(df: DataFrame, percentiles: Sequence[int] = (75, 90)) -> DataFrame:
    """Return approximate percentiles of InventoryAtRisk and the exact row count, without sorting."""
    estimates = percentile_approx(
        "InventoryAtRisk", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    summary_df = df.agg(count("*").alias("RowCount"), estimates.alias("Estimates"))
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(percentiles))).alias("Position", "Percentile")
    )
    return exploded_df.select(
        "Percentile", "RowCount", get("Estimates", "Position").alias("Threshold")
    )


def reach_summaries(sales_df: DataFrame) -> DataFrame:
    """Count sales lines and build vendor and brand HLL sketches per classification and month (null if undated)."""
    group_keys = [
        to_class("Classification").alias("Classification"),
        to_month("SalesDate").alias("SalesMonth"),
    ]
    return sales_df.groupBy(*group_keys).agg(
        count("*").alias("LineCount"),
        hll_sketch_agg("VendorNo", REGISTER_BITS).alias("Vendors"),
        hll_sketch_agg("Brand", REGISTER_BITS).alias("Brands"),
    )


def estimate_category_reach(summaries_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct vendors and brands per classification from `reach_summaries`."""

    def estimate_distinct(sketch: Column) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on its update history,
        # which varies with duplicates and partitioning.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    cumulative_window = Window.partitionBy("Classification").orderBy("SalesMonth")
    return summaries_df.filter("SalesMonth IS NOT NULL").select(
        "Classification",
        "SalesMonth",
        "LineCount",
        estimate_distinct(col("Vendors")).alias("VendorCount"),
        estimate_distinct(col("Brands")).alias("BrandCount"),
        estimate_distinct(hll_union_agg("Vendors").over(cumulative_window)).alias(
            "VendorsToDate"
        ),
        estimate_distinct(hll_union_agg("Brands").over(cumulative_window)).alias(
            "BrandsToDate"
        ),
    )


def heavy_hitter_brands(sales_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return brands that account for more than `min_share` of the sales lines with a non-null Brand.

    A top-k sketch avoids keeping a count for every brand. It never underestimates, so there are no false
    negatives, but a brand just below the threshold may be included.
    """
    partial_sketches_df = (
        sales_df.filter("Brand IS NOT NULL")
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(Brand, {TRACKED_BRANDS})").alias("Sketch"),
            count("*").alias("Lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(Sketch, {TRACKED_BRANDS})").alias("Sketch"),
        F.sum("Lines").alias("TotalLines"),
    )
    candidates_df = merged_df.select(
        expr(f"inline(approx_top_k_estimate(Sketch, {TRACKED_BRANDS}))"), "TotalLines"
    )
    return candidates_df.toDF("Brand", "EstimatedLines", "TotalLines").filter(
        col("EstimatedLines") > col("TotalLines") * min_share
    )
