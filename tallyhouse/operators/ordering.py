"""Top-N rows, row numbers, running totals and streaks, without sorting a whole table in a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    monotonically_increasing_id,
    month,
    spark_partition_id,
    struct,
    when,
    year,
)

from tallyhouse.functions.columns import sort_order
from tallyhouse.workspace import materialize


def top_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    within: Sequence[str] = (),
    name: str = "RowOrder",
) -> DataFrame:
    """Return the top `n` rows of each `within` group, numbered from 1 in column `name`.

    Each task keeps only its local top rows per group before the shuffle.
    """
    sort_keys = sort_order(*order_by)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_keys))
    if within:
        top_df = df.withColumn(name, row_number).filter(col(name) <= n)
    else:
        top_df = df.orderBy(*sort_keys).limit(n).withColumn(name, row_number)
    return top_df.withColumn(name, col(name).cast("bigint"))


def number_sorted_rows(sorted_df: DataFrame, name: str = "RowOrder") -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame of any size, preserving its order."""
    indexed = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per partition, so the window and the broadcast are bounded.
    partition_stats = indexed.groupBy("_slice").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (last_row_number - col("_last_id")).alias("_shift")
    )
    row_number = col("_id") + col("_shift")
    return indexed.join(broadcast(offsets), "_slice").select(
        *sorted_df.columns, row_number.alias(name)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per `within` group for each expression in `totals`, including the current row.

    `order_by` must have no ties. Rows are range-partitioned by group and sort key, so a large group spans
    many partitions; each is summed independently and offset by the total of the preceding partitions.
    """
    sort_keys = sort_order(*order_by)
    partitioned = materialize(
        df.withColumns(dict(totals))
        .repartitionByRange(*within, *sort_keys)
        .withColumn(
            "_cell",
            struct(
                struct(*within).alias("_group"), spark_partition_id().alias("_slice")
            ),
        )
    )
    # A group has at most one subtotal row per partition, which bounds this window.
    offset_window = Window.partitionBy("_cell._group").orderBy("_cell._slice")
    offsets = (
        partitioned.groupBy("_cell")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            "_cell",
            *[
                (F.sum(name).over(offset_window) - col(name)).alias(f"_{name}")
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in totals}
        )
        .join(offsets, "_cell", "left")
        .select(
            *df.columns, *[(col(f"_{name}") + col(name)).alias(name) for name in totals]
        )
    )


def with_month_streak(
    df: DataFrame, name: str, keys: Sequence[str], month_col: str, condition: Column
) -> DataFrame:
    """Add column `name` counting the consecutive calendar months, ending at this row, in which `condition` is true.

    `df` has one row per key and month, so each window is bounded by the number of months. A missing
    month resets the streak.
    """
    month_window = Window.partitionBy(*keys).orderBy(*sort_order(month_col))
    month_index = year(month_col) * 12 + month(month_col)
    continues_streak = (
        lag(when(condition, month_index)).over(month_window).eqNullSafe(month_index - 1)
    )
    streak_start = F.max("_start").over(month_window)
    return (
        df.withColumn("_start", when(~continues_streak, month_index))
        .withColumn(
            name,
            when(condition, month_index - streak_start + 1).otherwise(0).cast("bigint"),
        )
        .drop("_start")
    )
