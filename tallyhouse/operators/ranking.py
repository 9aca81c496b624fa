"""Exact ranks and quantiles for groups too large for a single task.

A window over a whole group would sort it in one task. Instead, values are split into range buckets of
roughly equal size, and each group's rows in a bucket (a cell) are ranked independently. A small table
of cell counts then provides each cell's rank offset. A skewed value that would fill several buckets gets
its own bucket, salted that many ways, since tied rows need no sorting relative to each other.

Bucket boundaries come from approximate quantiles, but only affect load balancing: results are always exact.
Each function scans its input three times, so pass a persisted or materialized DataFrame. The ranked column
must be a double without nulls.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    floor,
    get,
    lag,
    lit,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import array_literal

RANGES_PER_PARTITION = 4
MAX_RANGES = 8_192


def with_rank_span(
    df: DataFrame, value_col: str, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the first and last ascending rank (1-based) of each row's value within its group.

    Values 10, 20, 20, 40 get FirstRank 1, 2, 2, 4, LastRank 1, 3, 3, 4 and GroupSize 4.
    `keys` identify rows and are hashed into a salt that distributes tied values across tasks.
    """
    bucketed_df = _with_range_bucket(df, value_col, keys, group_cols)
    range_window = _range_cells_window()
    group_window = range_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cell_count = col("count")
    cumulative_count = F.sum(cell_count).over(range_window)
    range_count = F.sum(cell_count).over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    offsets_df = (
        bucketed_df.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (cumulative_count - range_count).alias("_below"),
            (cumulative_count - cell_count).alias("_below_or_beside"),
            F.sum(cell_count).over(group_window).alias("GroupSize"),
        )
    )
    value_window = Window.partitionBy("_cell").orderBy(value_col)
    return (
        bucketed_df.withColumns(
            {
                "FirstRank": rank().over(value_window),
                "LastRank": F.count("*").over(value_window),
            }
        )
        .join(offsets_df, "_cell", "left")
        .withColumns(
            {
                "FirstRank": col("FirstRank") + col("_below"),
                "LastRank": col("LastRank") + col("_below_or_beside"),
            }
        )
        .drop("_cell", "_below", "_below_or_beside")
    )


def with_dense_rank(
    df: DataFrame,
    rank_col: str,
    value_col: str,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `rank_col`, the descending dense rank of `value_col` within each group."""
    bucketed_df = _with_range_bucket(
        df.withColumn("_negated", -col(value_col)), "_negated", keys, group_cols
    )
    range_window = _range_cells_window()
    # All salted cells of a bucket hold the same value, which must be counted only once.
    is_duplicate_range = lag("_cell._range").over(range_window) == col("_cell._range")
    preceding_window = range_window.rangeBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        bucketed_df.groupBy("_cell")
        .agg(count_distinct("_negated").alias("_values"))
        .withColumn("_values", when(is_duplicate_range, 0).otherwise(col("_values")))
        .select(
            "_cell",
            coalesce(F.sum("_values").over(preceding_window), lit(0)).alias("_better"),
        )
    )
    return (
        bucketed_df.withColumn(
            rank_col, dense_rank().over(Window.partitionBy("_cell").orderBy("_negated"))
        )
        .join(offsets_df, "_cell", "left")
        .withColumn(rank_col, col(rank_col) + col("_better"))
        .drop("_cell", "_negated", "_better")
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability.

    Each quantile is linearly interpolated at the 0-based position `p * (n - 1)` of the sorted values.
    Spark's built-in `percentile` gives the same result but collects all distinct values in one task.
    """

    def value_at(position: Column) -> Column:
        return F.max(when(col("FirstRank") <= position + 1, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("GroupSize") - 1) * Decimal(str(probability))
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + F.max(position % 1).cast("double") * (high - low)

    ranked_df = with_rank_span(
        df.select(*group_cols, *keys, value_col), value_col, keys, group_cols
    )
    return ranked_df.groupBy(*group_cols).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )


def _with_range_bucket(
    df: DataFrame, value_col: str, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Add `_cell`, a struct of the row's group, range bucket index and salt (`_lane`)."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    boundaries = df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )

    lower_bounds, salt_counts = [], [1]
    for boundary, occurrences in sorted(Counter(boundaries or [0.0]).items()):
        lower_bounds += [boundary, math.nextafter(boundary, math.inf)]
        salt_counts += [occurrences, 1]

    salt = pmod(xxhash64(*keys), get(array_literal(salt_counts, "int"), "_range"))
    return (
        df.withColumn("_range", _count_at_most(lower_bounds, col(value_col)))
        .withColumn(
            "_cell",
            struct(struct(*group_cols).alias("_group"), "_range", salt.alias("_lane")),
        )
        .drop("_range")
    )


def _range_cells_window() -> WindowSpec:
    """Return a window over each group's cells in bucket order. A group has at most `2 * MAX_RANGES` cells."""
    return Window.partitionBy("_cell._group").orderBy("_cell._range")


def _count_at_most(sorted_values: Sequence[float], value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than or equal to `value`, using binary search."""
    sorted_array = array_literal(sorted_values, "double")
    strides = array_literal(
        (1 << bit for bit in reversed(range(len(sorted_values).bit_length()))), "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
