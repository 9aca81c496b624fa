"""Merge partial aggregates across feeds, across batches, or between a stored table and new rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructField, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def values_to_df(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per value. Union it with an aggregation's input to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def combine_totals(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union and aggregate by key, summing numeric columns (0 if absent) and taking the minimum of structs.

    For inputs with different measures, this is equivalent to a null-safe full outer join with missing
    values filled with 0. It needs one shuffle for any number of inputs, and hot keys are partially
    aggregated before that shuffle. The result can itself be merged with further inputs.
    """

    def build_agg_expr(field: StructField) -> str:
        quoted_name = f"`{field.name}`"
        expr = (
            f"min({quoted_name})"
            if isinstance(field.dataType, StructType)
            else f"coalesce(sum({quoted_name}), 0)"
        )
        return f"{expr} AS {quoted_name}"

    union_df = union_all(dfs)
    agg_exprs = [
        F.expr(build_agg_expr(field))
        for field in union_df.schema
        if field.name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)
