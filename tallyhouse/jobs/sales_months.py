"""Store cleaned sales lines in a Parquet table partitioned by month, with support for single-month reloads."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    raise_error,
    trunc,
    when,
)

from tallyhouse.plans.cleaning import clean_labels, coerce_dates, coerce_numbers
from tallyhouse.sources.feeds import feed_schema


def write_sales(sales: DataFrame, path: str) -> None:
    """Write sales lines, overwriting their month partitions. Undated lines go to the null partition."""
    _write_month_partitions(_clean_sales(sales), path)


def reload_month(sales: DataFrame, month: dt.date | None, path: str) -> None:
    """Overwrite one month partition, identified by its first day, with a complete new delivery for that month.

    A line from another month would overwrite that month's partition, so it fails the job before anything is replaced.
    """
    mismatch_error = raise_error(
        format_string(f"Sales line %s does not belong to month {month}", "LineSeq")
    )
    validated_month = when(
        col("SalesMonth").eqNullSafe(month), col("SalesMonth")
    ).otherwise(mismatch_error)
    _write_month_partitions(
        _clean_sales(sales).withColumn("SalesMonth", validated_month), path
    )


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sales lines. Filtering on SalesMonth enables partition pruning."""
    schema = _clean_sales(spark.createDataFrame([], feed_schema("retail_sales"))).schema
    return spark.read.schema(schema).parquet(path)


def month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the output of `read_sales` into monthly line counts, vendor counts, units, revenue and tax."""
    return sales.groupBy("SalesMonth").agg(
        count("*").alias("LineCount"),
        count_distinct("VendorNo").alias("VendorCount"),
        F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("SalesDollars").alias("Revenue"),
        F.sum("ExciseTax").alias("ExciseTax"),
    )


def _clean_sales(sales: DataFrame) -> DataFrame:
    cleaned = coerce_dates(coerce_numbers(clean_labels(sales)))
    return cleaned.withColumn(
        "SalesMonth", trunc(col("SalesDate").cast("date"), "month")
    )


def _write_month_partitions(df: DataFrame, path: str) -> None:
    # Each scan task writes its own files. Repartitioning by month would send a whole month to a single task.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("SalesMonth").parquet(path)
