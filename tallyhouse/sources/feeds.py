"""Schemas and Parquet, CSV and streaming readers for the six raw feeds.

ID columns are integers and all other columns are raw strings. `LineSeq` is a line's sequence
number within its feed and determines which of several labels came first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.functions.parsing import to_id, to_standard_date, without_markers
from tallyhouse.sources.csv_files import read_csv, read_csv_in_place

ID_COLUMNS = ("LineSeq", "Store", "VendorNumber", "VendorNo", "Brand", "PONumber")
LABEL_COLUMNS = ("VendorName", "Description", "Classification")
DATE_COLUMNS = ("PODate", "ReceivingDate", "SalesDate", "InvoiceDate")
NUMBER_COLUMNS = (
    "Quantity",
    "Dollars",
    "SalesQuantity",
    "SalesDollars",
    "ExciseTax",
    "Price",
    "PurchasePrice",
    "Volume",
    "Freight",
    "onHand",
)
# Not required by the scorecard, but used by the store-level, monthly and streaming jobs.
OPTIONAL_COLUMNS = ("Store", "SalesDate", "InvoiceDate")

# The columns of each feed, in schema order.
FEED_COLUMNS = {
    "purchases": (
        "LineSeq",
        "Store",
        "VendorNumber",
        "VendorName",
        "Brand",
        "Description",
        "Classification",
        "PONumber",
        "PODate",
        "ReceivingDate",
        "Quantity",
        "Dollars",
    ),
    "retail_sales": (
        "LineSeq",
        "Store",
        "VendorNo",
        "VendorName",
        "Brand",
        "Description",
        "Classification",
        "SalesDate",
        "SalesQuantity",
        "SalesDollars",
        "ExciseTax",
    ),
    "purchase_prices": (
        "LineSeq",
        "VendorNumber",
        "VendorName",
        "Brand",
        "Description",
        "Classification",
        "Price",
        "PurchasePrice",
        "Volume",
    ),
    "vendor_invoice": (
        "LineSeq",
        "VendorNumber",
        "VendorName",
        "PONumber",
        "InvoiceDate",
        "Dollars",
        "Freight",
    ),
    "begin_inventory": ("Store", "Brand", "Description", "onHand", "Price"),
    "end_inventory": ("Store", "Brand", "Description", "onHand", "Price"),
}

# The date column that assigns a line to a reporting period.
BOOKING_DATE_COLUMNS = {
    "purchases": "ReceivingDate",
    "retail_sales": "SalesDate",
    "vendor_invoice": "InvoiceDate",
}


class FeedError(ValueError):
    """Raised when a feed is missing, lacks a required column, or does not match its declared format."""


@dataclass(frozen=True)
class FeedFormat:
    """Options for reading feeds from source systems with a non-standard format.

    `number_lines` derives a missing LineSeq from CSV file and record order. `text_ids` keeps store, vendor, brand
    and purchase order IDs as strings. `date_format` is a Spark datetime pattern such as `M/d/yyyy[ HH:mm:ss]`.
    """

    number_lines: bool = False
    text_ids: bool = False
    date_format: str | None = None

    @property
    def integer_columns(self) -> tuple[str, ...]:
        """The ID columns that are parsed as integers."""
        return ("LineSeq",) if self.text_ids else ID_COLUMNS


STANDARD_FORMAT = FeedFormat()


@dataclass(frozen=True)
class Feeds:
    """The six raw feeds as DataFrames."""

    purchases: DataFrame
    retail_sales: DataFrame
    purchase_prices: DataFrame
    vendor_invoice: DataFrame
    begin_inventory: DataFrame
    end_inventory: DataFrame

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, without: Sequence[str] = ()
    ) -> "Feeds":
        """Read `<folder>/<feed>.parquet` for every feed. Feeds in `without` are skipped and returned empty."""

        def empty_df(feed: str) -> DataFrame:
            return spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in feed_schema(feed)]
            )

        return cls(
            *[
                empty_df(feed) if feed in without else read_feed(spark, folder, feed)
                for feed in FEED_COLUMNS
            ]
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Feeds":
        """Read the SQL table `<namespace>.<feed>` for every feed. Source columns may be strings or typed."""
        return cls(
            **{
                feed: conform_to_feed(spark.table(f"{namespace}.{feed}"), feed)
                for feed in FEED_COLUMNS
            }
        )

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (feed name, DataFrame) pairs."""
        return ((feed, getattr(self, feed)) for feed in FEED_COLUMNS)


def feed_schema(feed: str) -> StructType:
    """Return the declared schema of a feed."""
    return StructType(
        [
            StructField(name, LongType() if name in ID_COLUMNS else StringType())
            for name in FEED_COLUMNS[feed]
        ]
    )


def required_columns(feed: str) -> list[str]:
    """Return the feed's required columns, in schema order."""
    return [name for name in FEED_COLUMNS[feed] if name not in OPTIONAL_COLUMNS]


def missing_columns(df: DataFrame, feed: str) -> list[str]:
    """Return the feed's required columns that are missing from `df`, in schema order."""
    return [name for name in required_columns(feed) if name not in df.columns]


def read_feed(
    spark: SparkSession, folder: str, feed: str, stem: str | None = None
) -> DataFrame:
    """Read the file or folder `<folder>/<stem or feed>.parquet` using the feed's schema, without validation."""
    return spark.read.schema(feed_schema(feed)).parquet(
        f"{folder}/{stem or feed}.parquet"
    )


def read_feeds(spark: SparkSession, folder: str, *feeds: str) -> list[DataFrame]:
    """Read the named Parquet feeds."""
    return [read_feed(spark, folder, feed) for feed in feeds]


def read_feed_stream(
    spark: SparkSession, inbox: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in `<inbox>/<feed>` as a stream."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(feed_schema(feed)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox}/{feed}")


def read_csv_feed(
    spark: SparkSession, path: str, feed: str, feed_format: FeedFormat = STANDARD_FORMAT
) -> DataFrame:
    """Read the required columns of a CSV feed with a header row.

    Empty fields and missing-value markers become null; all other text is unchanged.
    """
    raw_df = read_csv_fields(spark, path, feed, feed_format)
    check_ids(raw_df, feed, feed_format)
    return conform_to_feed(raw_df, feed, feed_format).select(*required_columns(feed))


def read_csv_fields(
    spark: SparkSession,
    path: str,
    feed: str,
    feed_format: FeedFormat,
    in_place: bool = False,
) -> DataFrame:
    """Read a CSV feed as string columns named after its header, adding LineSeq if the format requires it."""
    read_fn = read_csv_in_place if in_place else read_csv
    return read_fn(
        spark,
        path,
        (
            "LineSeq"
            if feed_format.number_lines and "LineSeq" in FEED_COLUMNS[feed]
            else None
        ),
    )


def check_ids(df: DataFrame, feed: str, feed_format: FeedFormat) -> None:
    """Raise `FeedError` if most non-missing values in a required integer ID column cannot be parsed.

    An occasional invalid ID is read as null, but doing that to string IDs would collapse them all into one key.
    """
    non_bigint_columns = [name for name, dtype in df.dtypes if dtype != "bigint"]
    id_columns = [
        name
        for name in required_columns(feed)
        if name in feed_format.integer_columns and name in non_bigint_columns
    ]
    check_exprs = [
        when(count(without_markers(name)) > 2 * count(to_id(name)), name)
        for name in id_columns
    ]
    if id_columns and (
        invalid_columns := df.agg(concat_ws(", ", *check_exprs)).first()[0]
    ):
        raise FeedError(
            f"{feed} has text instead of integers in {invalid_columns}; read it with text ids"
        )


def conform_to_feed(
    df: DataFrame, feed: str, feed_format: FeedFormat = STANDARD_FORMAT
) -> DataFrame:
    """Select the feed's columns from `df` by exact name, cast IDs and normalize dates to the standard format.

    Optional columns are kept if present; a missing required column raises `FeedError`.
    """
    if missing := missing_columns(df, feed):
        raise FeedError(f"{feed} lacks {', '.join(missing)}")

    def conform_column(name: str) -> Column:
        text = col(name).cast("string")
        if name in DATE_COLUMNS and feed_format.date_format:
            return to_standard_date(text, feed_format.date_format)
        if name in feed_format.integer_columns:
            return col(name) if (name, "bigint") in df.dtypes else to_id(text)
        return without_markers(text)

    return df.select(
        *[
            conform_column(name).alias(name)
            for name in FEED_COLUMNS[feed]
            if name in df.columns
        ]
    )
