"""Row-level cleaning for any feed. No step drops rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import (
    to_amount,
    to_class,
    to_label,
    to_moment,
    to_standard_date,
    full_days_between,
)
from tallyhouse.sources.feeds import DATE_COLUMNS, NUMBER_COLUMNS


def with_vendor_number(df: DataFrame) -> DataFrame:
    """Rename the sales feed's `VendorNo` to `VendorNumber` to match the other feeds."""
    return df.withColumnRenamed("VendorNo", "VendorNumber")


def clean_labels(df: DataFrame) -> DataFrame:
    """Trim names, descriptions and classes, and fill in missing values."""
    cleaned_df = _convert_columns(df, ["VendorName", "Description"], to_label)
    return _convert_columns(cleaned_df, ["Classification"], to_class)


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Cast quantities, amounts, prices and volumes to exact decimals; unparseable values become 0."""
    return _convert_columns(df, NUMBER_COLUMNS, to_amount)


def coerce_dates(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse dates in the standard format or a Spark pattern as TIMESTAMP_NTZ; unparseable values become null."""
    if date_format:
        df = _convert_columns(
            df, DATE_COLUMNS, lambda name: to_standard_date(name, date_format)
        )
    return _convert_columns(df, DATE_COLUMNS, to_moment)


def with_lead_days(purchases_df: DataFrame) -> DataFrame:
    """Parse purchase dates and add lead time columns.

    LeadDays is the number of full days from order to receipt, or null if a date is unparseable or the
    receipt precedes the order. LeadDayCount is 1 when LeadDays is not null, otherwise 0.
    """
    lead_time_df = coerce_dates(purchases_df).withColumn(
        "LeadDays", full_days_between("PODate", "ReceivingDate")
    )
    return lead_time_df.withColumn(
        "LeadDayCount", col("LeadDays").isNotNull().cast("bigint")
    )


def _convert_columns(
    df: DataFrame, columns: Sequence[str], parse: Callable[[str], Column]
) -> DataFrame:
    existing_cols = df.columns
    return df.withColumns(
        {name: parse(name) for name in columns if name in existing_cols}
    )
