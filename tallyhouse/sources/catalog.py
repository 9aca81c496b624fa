"""Register Parquet datasets as tables in the Spark SQL catalog."""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, posexplode
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted_columns
from tallyhouse.operators.totals import union_all
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import scratch_folder


def check_replaceable(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> None:
    """Raise `FileExistsError` if any of the tables is managed, since dropping it would delete its data files."""
    for table in (f"{namespace}.`{table_name}`" for table_name in table_names):
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType == "MANAGED"
        ):
            raise FileExistsError(
                f"Not replacing the managed table {table}: drop it first"
            )


def register_table(
    spark: SparkSession, namespace: str, table_name: str, path: str, schema: StructType
) -> None:
    """Register a Parquet folder as the external table `<namespace>.<table_name>`.

    An existing unpartitioned Parquet table with the same schema has its location updated atomically, so it stays
    available. Other tables in the namespace are unaffected. Raises `FileExistsError` if the table is managed.
    """
    table = f"{namespace}.`{table_name}`"
    location = Location(spark, path).qualified()
    check_replaceable(spark, namespace, [table_name])
    if spark.catalog.tableExists(table) and _is_parquet_with_schema(
        spark, table, schema
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {{location}}", location=location)
        return
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)",
        {"namespace": namespace},
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
    spark.catalog.createTable(table, location, "parquet", schema)


def scratch_namespace(spark: SparkSession) -> str:
    """Create a uniquely named namespace in the session's shared folder and return its name."""
    namespace = f"scratch_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {{path}}",
        path=scratch_folder(spark, "namespace"),
    )
    return namespace


def describe_tables(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> DataFrame:
    """Profile catalog tables, returning each column's ordinal position, data type, row count and non-null count."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(f"{namespace}.`{table_name}`")
        columns, data_types = zip(*df.dtypes)
        non_null_counts = array(*map(count, quoted_columns(df)))
        counts_df = df.agg(
            count("*").alias("RowCount"), non_null_counts.alias("Filled")
        )
        return counts_df.select(
            "RowCount", posexplode("Filled").alias("Position", "NonNullCount")
        ).select(
            lit(table_name).alias("TableName"),
            get(lit(list(columns)), "Position").alias("ColumnName"),
            (col("Position") + 1).cast("bigint").alias("Ordinal"),
            get(lit(list(data_types)), "Position").alias("DataType"),
            "RowCount",
            "NonNullCount",
        )

    return union_all(map(profile_table, table_names))


def _is_parquet_with_schema(
    spark: SparkSession, table: str, schema: StructType
) -> bool:
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    is_unpartitioned_parquet = (
        metadata.get("provider", "").lower() == "parquet"
        and "partition_columns" not in metadata
    )
    return (
        is_unpartitioned_parquet
        and spark.table(table).schema.simpleString() == schema.simpleString()
    )
