"""Null-safe many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` using null-safe equality. `lookup_df` must be unique on `join_keys`.

    There is no broadcast hint, as most lookup tables grow with the data: Spark measures the table at run
    time and broadcasts it only if it is small. Otherwise null-safe keys force a dedicated shuffle on each
    side, which is the plan shape adaptive query execution (AQE) needs to split skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_totals(
    df: DataFrame, totals_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join numeric totals with `lookup`, defaulting to 0 for unmatched rows.

    Avoids `fillna`, which casts decimals through doubles and can lose precision.
    """
    filled_cols = {
        name: expr(f"coalesce(`{name}`, 0)")
        for name in totals_df.columns
        if name not in join_keys
    }
    return lookup(df, totals_df, join_keys).withColumns(filled_cols)


def with_group_stats(
    df: DataFrame, stats_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add group-level statistics, such as totals or thresholds, to each row of the group.

    Without `within`, all rows form one group and `stats_df` is a single row read as a scalar subquery.
    """
    if within:
        return lookup(df, stats_df, within)
    with_struct = df.withColumn(
        "_figures", stats_df.select(struct(*stats_df.columns)).scalar()
    )
    return with_struct.select("*", "_figures.*").drop("_figures")
