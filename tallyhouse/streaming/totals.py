"""Running totals: sales per brand, receipts per week, and stock per store.

Each is a single streaming aggregation, so hot keys are partially aggregated before the shuffle. Only the
keys updated by a micro-batch are upserted.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.parsing import to_amount, to_day
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans import ledger
from tallyhouse.plans.cleaning import with_lead_days
from tallyhouse.plans.ledger import BRAND_KEY, STORE_BRAND_KEY
from tallyhouse.sources.filesystem import Location, safe_overwrite_writer
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.sinks import start_foreach_batch

WEEK_KEY = ["VendorNumber", "WeekStart"]


def start_sales_totals(
    sales: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains sales totals per vendor, brand and classification."""
    totals_df = combine_totals([ledger.sales_entries(sales)], BRAND_KEY)
    return start_foreach_batch(
        totals_df, folder, _sales_table(sales.sparkSession, folder).write, interval
    )


def read_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sales totals and line count per key, with labels from the key's earliest line."""
    return ledger.resolve_labels(_sales_table(spark, folder).read()).withColumnRenamed(
        "SalesLineCount", "LineCount"
    )


def start_weekly_lead_time(
    purchases: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains weekly receipts and lead time per vendor. Late rows update their receipt week."""
    week_start = trunc(col("ReceivingDate").cast("date"), "week")
    weekly_df = (
        with_lead_days(purchases)
        .withColumn("WeekStart", week_start)
        .filter("WeekStart IS NOT NULL")
        .groupBy(*WEEK_KEY)
        .agg(
            count("*").alias("LineCount"),
            F.sum(to_amount("Dollars")).alias("PurchaseCost"),
            count("LeadDays").alias("LeadDayCount"),
            ratio(F.sum("LeadDays"), count("LeadDays")).alias("AvgLeadDays"),
            F.max("LeadDays").alias("MaxLeadDays"),
        )
    )
    undated_df = purchases.filter(to_day("ReceivingDate").isNull())
    week_table, undated_table = _week_tables(purchases.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        week_table.write(
            batch_df.filter("WeekStart IS NOT NULL").select(*weekly_df.columns),
            batch_id,
        )
        undated_table.write(
            batch_df.filter("WeekStart IS NULL").select(*undated_df.columns), batch_id
        )

    return start_foreach_batch(
        union_all([weekly_df, undated_df]), folder, write_batch, interval
    )


def read_weekly_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, cost, and mean and max lead time per vendor and week. Weeks start on Monday."""
    return _week_tables(spark, folder)[0].read()


def read_undated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that `start_weekly_lead_time` quarantined for a missing or unparseable receipt date."""
    return _week_tables(spark, folder)[1].read()


def start_stock_levels(
    opening: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains book stock per store and brand, seeded with the static opening inventory.

    The opening inventory is written once and read back as a third stream, so later batches do not rescan it.
    """
    spark = opening.sparkSession
    opening_stock_df = _net_stock(_stock_movements(opening, "onHand"))
    path = f"{folder}/opening"
    success_marker = Location(spark, f"{folder}/opening.stored")
    if not success_marker.exists():
        safe_overwrite_writer(opening_stock_df, path).save(format="parquet")
        success_marker.create()
    movement_dfs = [
        spark.readStream.schema(opening_stock_df.schema).parquet(path),
        _stock_movements(purchases, "Quantity", received_on="ReceivingDate"),
        _stock_movements(sales, "SalesQuantity", sold_on="SalesDate"),
    ]
    return start_foreach_batch(
        _net_stock(union_all(movement_dfs)),
        folder,
        _stock_table(spark, folder).write,
        interval,
    )


def read_stock_levels(
    spark: SparkSession, folder: str, as_of_date: dt.date, idle_days: int = 90
) -> DataFrame:
    """Return book stock per store and brand, flagging positive stock with no sales in the last `idle_days` as Idle."""
    has_recent_sale = coalesce(
        datediff(lit(as_of_date), "LastSaleDay") <= idle_days, lit(False)
    )
    return (
        _stock_table(spark, folder)
        .read()
        .withColumn("Idle", (col("BookUnits") > 0) & ~has_recent_sale)
    )


def _stock_movements(
    df: DataFrame, quantity_col: str, received_on: str = "", sold_on: str = ""
) -> DataFrame:
    """Convert feed rows to book stock deltas. Receipt and sale dates are set only for positive quantities."""
    units = col(quantity_col)

    def parse_movement_date(date_col: str) -> Column:
        return when(units > 0, to_day(date_col)) if date_col else lit(None).cast("date")

    return (
        df.dropna(subset=STORE_BRAND_KEY)
        .withColumn(quantity_col, to_amount(quantity_col))
        .select(
            *STORE_BRAND_KEY,
            (-units if sold_on else units).alias("BookUnits"),
            parse_movement_date(received_on).alias("LastReceiptDay"),
            parse_movement_date(sold_on).alias("LastSaleDay"),
        )
    )


def _net_stock(movements_df: DataFrame) -> DataFrame:
    latest_dates = [
        F.max(date_col).alias(date_col)
        for date_col in ("LastReceiptDay", "LastSaleDay")
    ]
    return movements_df.groupBy(*STORE_BRAND_KEY).agg(
        F.sum("BookUnits").alias("BookUnits"), *latest_dates
    )


def _sales_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/sales_totals", BRAND_KEY)


def _week_tables(spark: SparkSession, folder: str) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{folder}/weeks", WEEK_KEY), StoredTable(
        spark, f"{folder}/undated_lines"
    )


def _stock_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/stock_levels", STORE_BRAND_KEY)
