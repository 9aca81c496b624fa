"""Ingest a folder of CSV files with unknown schemas into SQL tables."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.functions.columns import quoted_columns
from tallyhouse.functions.parsing import is_number, without_markers
from tallyhouse.sources.catalog import check_replaceable, register_table
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import scratch_folder

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


def ingest_folder(
    spark: SparkSession, folder: str, namespace: str, storage_path: str
) -> list[str]:
    """Load each non-hidden CSV in `folder` into a table in `namespace`, with data files under `storage_path`.

    The table name is the entry's lowercased stem, with characters that catalogs forbid replaced by underscores:
    `Sales Totals-2025.csv` becomes `sales_totals_2025`. Each run writes to new folders, and existing tables are
    replaced only after all entries have loaded. Returns the table names.
    """
    entries = list_csv_entries(spark, folder)
    run_id = uuid.uuid4().hex
    check_replaceable(spark, namespace, entries)

    def load_table(table: str) -> StructType:
        df = with_inferred_types(
            read_csv(spark, _ensure_readable_path(spark, folder, entries[table]))
        )
        df.write.parquet(f"{storage_path}/{table}/{run_id}")
        return df.schema

    for table, schema in zip(entries, run_in_parallel(spark, load_table, entries)):
        register_table(
            spark, namespace, table, f"{storage_path}/{table}/{run_id}", schema
        )
    return list(entries)


def list_csv_entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to the names of non-hidden CSV files and part-file folders, sorted by entry name."""
    entries: dict[str, str] = {}
    for name in Location(spark, folder).names(hidden="."):
        if name.endswith(".csv"):
            table = re.sub(r"[^a-z0-9]", "_", name.removesuffix(".csv").lower())
            if entries.setdefault(table, name) != name:
                raise ValueError(
                    f"{entries[table]} and {name} would both become table {table}"
                )
    return entries


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, treating null markers as null.

    Spark's built-in inference supports only one null marker and parses `Infinity` and `1d` as numbers.
    """

    def infer_type_index(value: Column) -> Column:
        numeric_type_index = when(value.try_cast("bigint").isNotNull(), 0).otherwise(1)
        return F.max(
            when(is_number(value), numeric_type_index).when(value.isNotNull(), 2)
        )

    values = [without_markers(column) for column in quoted_columns(df)]
    type_indices = df.agg(*map(infer_type_index, values)).first()
    typed_columns = [
        value.try_cast(INFERRED_TYPES[index or 0])
        for value, index in zip(values, type_indices)
    ]
    return df.select(*typed_columns).toDF(*df.columns)


def _ensure_readable_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the entry's path, or a copy's path if Spark would skip the name as hidden or treat it as a glob."""
    if not re.search(r"^_|[][{}*?,\\]", name):
        return f"{folder}/{name}"
    copy_path = f"{scratch_folder(spark, 'entry')}/copy.csv"
    Location(spark, f"{folder}/{name}").copy_to(Location(spark, copy_path))
    return copy_path
