"""Vendor segmentation by k-means on the metric percentiles: a data-driven complement to the fixed tiers.

Clusters are initialised from the tiers rather than at random. The result is therefore deterministic, and
since no iteration increases inertia, the segments are at least as compact as the tiers. Each iteration is one
aggregation that collects only one row per segment to the driver.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.plans import scoring
from tallyhouse.rules import STANDARD_RULES, TIERS, Rules
from tallyhouse.workspace import materialize

# Stop iterating when at most this fraction of vendors would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.01
# Squared distances below this are rounding error from averaging identical points.
EPSILON = 1e-24

Point = Sequence[float]


class Segment(NamedTuple):
    """Statistics for one segment in one iteration. `joined` counts members reassigned from other segments."""

    size: int
    joined: int
    mean_score: float
    centre: Point


def segment_vendors(ranks: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Assign each vendor in `Portfolio.ranks` a Segment (1 has the best mean score) and a Distance to its centre."""
    feature_cols = [metric.percentile_column for metric in rules.metrics]
    score = scoring.performance_score(rules.metrics)
    tier = scoring.performance_tier(score, rules.tier_edges).alias("PerformanceTier")
    points = materialize(
        ranks.select(
            "VendorNumber",
            *scoring.percentiles(rules.metrics),
            score.alias("PerformanceScore"),
            tier,
        )
    )
    assignment, segments = _run_kmeans(
        points, feature_cols, array_position(lit(list(TIERS)), col("PerformanceTier"))
    )

    segment_info = lit(None).cast(
        "struct<Segment: bigint, SegmentSize: bigint, Distance: double>"
    )
    ranked_segments = sorted(
        segments.items(), key=lambda item: (-item[1].mean_score, item[0])
    )
    for rank, (segment_id, segment) in enumerate(ranked_segments, start=1):
        distance_sql = f"sqrt({_squared_distance(feature_cols, segment.centre)})"
        segment_struct = expr(
            f"struct({rank}L AS Segment, {segment.size}L AS SegmentSize, {distance_sql} AS Distance)"
        )
        segment_info = when(col("Number") == segment_id, segment_struct).otherwise(
            segment_info
        )
    assigned = points.withColumn("Number", assignment).withColumn("Facts", segment_info)
    return assigned.select("VendorNumber", "PerformanceTier", "Facts.*")


def _run_kmeans(
    points: DataFrame, feature_cols: Sequence[str], assignment: Column
) -> tuple[Column, dict[int, Segment]]:
    """Reassign vendors to the nearest centre until convergence. Return the assignment and segment statistics."""
    segments = _summarise_segments(points, feature_cols, assignment, assignment)
    max_reassignments = CONVERGENCE_THRESHOLD * sum(
        segment.size for segment in segments.values()
    )
    # Every iteration that reassigns a vendor reduces inertia, so no assignment repeats and the loop terminates.
    while segments:
        centres = _reseed_empty_segments(
            points,
            feature_cols,
            {segment_id: segment.centre for segment_id, segment in segments.items()},
        )
        new_assignment = _nearest_centre(feature_cols, centres)["number"]
        new_segments = _summarise_segments(
            points, feature_cols, new_assignment, assignment
        )
        if (
            len(centres) == len(segments)
            and sum(segment.joined for segment in new_segments.values())
            <= max_reassignments
        ):
            break
        assignment, segments = new_assignment, new_segments
    return assignment, segments


def _summarise_segments(
    points: DataFrame,
    feature_cols: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> dict[int, Segment]:
    sum_exprs = [exact_sum(name) for name in ["PerformanceScore", *feature_cols]]
    segment_stats = points.groupBy(assignment).agg(
        count("*"), count_if(assignment != prev_assignment), *sum_exprs
    )
    return {
        segment_id: Segment(
            size,
            num_reassigned,
            float(score_sum / size),
            [float(total / size) for total in feature_sums],
        )
        for segment_id, size, num_reassigned, score_sum, *feature_sums in segment_stats.collect()
    }


def _reseed_empty_segments(
    points: DataFrame, feature_cols: Sequence[str], centres: dict[int, Point]
) -> dict[int, Point]:
    """Reseed each empty segment with the point farthest from its nearest centre, unless all points lie on a centre."""
    for segment_id in range(1, len(TIERS) + 1):
        if segment_id not in centres:
            sq_distance, *point = points.agg(
                F.max(
                    struct(_nearest_centre(feature_cols, centres)["gap"], *feature_cols)
                )
            ).first()[0]
            if sq_distance > EPSILON:
                centres = centres | {segment_id: point}
    return centres


def _nearest_centre(
    feature_cols: Sequence[str], centres: Mapping[int, Point]
) -> Column:
    """Return a struct of the squared distance to the nearest centre (`gap`) and its segment id (`number`)."""
    candidates = [
        expr(
            f"struct({_squared_distance(feature_cols, centre)} AS gap, {segment_id} AS number)"
        )
        for segment_id, centre in centres.items()
    ]
    return array_min(array(*candidates))


def _squared_distance(feature_cols: Sequence[str], centre: Point) -> str:
    return " + ".join(
        f"pow({name} - {coordinate!r}D, 2)"
        for name, coordinate in zip(feature_cols, centre)
    )
