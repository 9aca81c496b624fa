"""Duplicate detection: rows that match on every column except LineSeq, with nulls treated as equal.

Nearly all rows are distinct, so map-side aggregation would only hold a whole input split in memory.
Rows are repartitioned first instead, with a partition count based on the row count. Duplicates share a partition key
(`_lane`), except for hot keys, which are salted. Hashing and sampling only affect partitioning; rows are compared on
their actual column values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

LINES_PER_TASK = 250_000
# Approximate number of rows sampled per task. Keys whose sample count exceeds a tenth of this are salted.
SAMPLES_PER_TASK = 200


def find_duplicates(df: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Return the rows that duplicate a row with a lower LineSeq."""

    def with_first_seq(rows: DataFrame, *partition_cols: str) -> DataFrame:
        return rows.withColumn(
            "_first",
            F.min("LineSeq").over(
                Window.partitionBy(*partition_cols, *_dedup_columns(df))
            ),
        )

    within_partitions = with_first_seq(
        _partition_for_dedup(df, lines_per_task), "_lane", "_spread"
    )
    across_partitions = with_first_seq(
        within_partitions.filter("_spread AND LineSeq = _first")
    )
    return (
        within_partitions.unionByName(across_partitions)
        .filter("LineSeq > _first")
        .select(*df.columns)
    )


def summarise_duplicate_groups(
    df: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Return one row per group of two or more duplicates: its columns, FirstLineSeq, LastLineSeq and Copies count."""

    def merge_groups(groups: DataFrame, *partition_cols: str) -> DataFrame:
        return groups.groupBy(*partition_cols, *_dedup_columns(df)).agg(
            F.min("FirstLineSeq").alias("FirstLineSeq"),
            F.max("LastLineSeq").alias("LastLineSeq"),
            F.sum("Copies").alias("Copies"),
        )

    initial_stats = {
        "FirstLineSeq": col("LineSeq"),
        "LastLineSeq": col("LineSeq"),
        "Copies": lit(1),
    }
    partial_groups = merge_groups(
        _partition_for_dedup(df, lines_per_task).withColumns(initial_stats),
        "_lane",
        "_spread",
    )
    unsalted_groups = partial_groups.filter("NOT _spread").drop("_lane", "_spread")
    return unsalted_groups.unionByName(
        merge_groups(partial_groups.filter("_spread"))
    ).filter("Copies > 1")


def _dedup_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "LineSeq"]


def _partition_for_dedup(df: DataFrame, lines_per_task: int) -> DataFrame:
    """Repartition by `_lane`. `_spread` flags salted rows, whose duplicates may also be in other partitions."""
    num_partitions = df.count() // lines_per_task + 1
    row_hash = xxhash64(*_dedup_columns(df))
    is_hot_key = lit(False)
    if num_partitions > 1:
        sample_size = min(SAMPLES_PER_TASK, lines_per_task)
        sample_counts = (
            df.sample(sample_size / lines_per_task, seed=0).groupBy(row_hash).count()
        )
        # The collect is bounded: at most about ten hashes per task can exceed this threshold.
        if hot_keys := [
            key
            for key, _ in sample_counts.filter(
                col("count") > sample_size / 10
            ).collect()
        ]:
            is_hot_key = row_hash.isin(hot_keys)
        num_partitions = max(
            num_partitions, df.sparkSession.sparkContext.defaultParallelism
        )
    partition_key = row_hash.bitwiseXOR(
        when(is_hot_key, pmod(xxhash64("LineSeq"), lit(8 * num_partitions))).otherwise(
            0
        )
    )
    return df.withColumns({"_lane": partition_key, "_spread": is_hot_key}).repartition(
        num_partitions, "_lane"
    )
