"""Stockout periods per store and brand, based on book stock, and the purchase orders outstanding at the time."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.parsing import to_amount, to_day
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.ledger import STORE_BRAND_KEY


def stockout_spells(
    opening: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Return one row per period of consecutive out-of-stock days that follows an in-stock day in the date range.

    Book stock is the opening count plus cumulative receipts minus sales. Undated lines are excluded. A period is
    Restocked unless it lasts through `end_date`. AwaitedLineSeq and VendorNumber come from the earliest-ordered
    purchase line outstanding on the period's first day, if any.
    """
    stockouts = _stockout_periods(
        _daily_stock(opening, purchases, sales, start_date, end_date), end_date
    )
    # Keep one line per pair of dates, so the date range bounds the join fan-out for each store and brand.
    orders = (
        purchases.filter(to_amount("Quantity") > 0)
        .groupBy(
            *STORE_BRAND_KEY,
            to_day("PODate").alias("Ordered"),
            to_day("ReceivingDate").alias("Received")
        )
        .agg(
            F.min("LineSeq").alias("AwaitedLineSeq"),
            min_by("VendorNumber", "LineSeq").alias("VendorNumber"),
        )
        .withColumnsRenamed({"Store": "ToStore", "Brand": "OfBrand"})
    )
    join_condition = expr(
        "Store = ToStore AND Brand = OfBrand AND Ordered <= FirstDay AND FirstDay < Received"
    )
    earliest_order = F.min(struct("Ordered", "AwaitedLineSeq", "VendorNumber")).alias(
        "Awaited"
    )
    with_orders = (
        stockouts.join(orders, join_condition, "left")
        .groupBy(*stockouts.columns)
        .agg(earliest_order)
    )
    return with_orders.select(
        *stockouts.columns, "Awaited.AwaitedLineSeq", "Awaited.VendorNumber"
    )


def _daily_stock(
    opening: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Return Stock per store, brand and Day with activity. One row per day bounds the window partition size."""

    def select_movements(df: DataFrame, day: Column, units: Column) -> DataFrame:
        dated = df.dropna(subset=STORE_BRAND_KEY).select(
            *STORE_BRAND_KEY, day.alias("Day"), units.alias("Change")
        )
        return dated.withColumn(
            "Day", when(col("Day") < start_date, start_date).otherwise(col("Day"))
        )

    movements = [
        select_movements(opening, lit(start_date), to_amount("onHand")),
        select_movements(purchases, to_day("ReceivingDate"), to_amount("Quantity")),
        select_movements(sales, to_day("SalesDate"), -to_amount("SalesQuantity")),
    ]
    window = Window.partitionBy(*STORE_BRAND_KEY).orderBy(asc_nulls_last("Day"))
    stock = combine_totals(movements, [*STORE_BRAND_KEY, "Day"]).withColumn(
        "Stock", F.sum("Change").over(window)
    )
    # Filter last: an earlier filter would be pushed down to the scans and parse every date twice.
    return stock.filter(col("Day") <= end_date)


def _stockout_periods(stock: DataFrame, end_date: dt.date) -> DataFrame:
    window = Window.partitionBy(*STORE_BRAND_KEY).orderBy(asc_nulls_last("Day"))
    intervals = stock.withColumns(
        {
            "LastStocked": F.max(when(col("Stock") > 0, col("Day"))).over(window),
            "Until": coalesce(date_sub(lead("Day").over(window), 1), lit(end_date)),
        }
    )
    first_day, last_day = F.min("Day"), F.max("Until")
    stockouts = (
        intervals.filter("Stock <= 0 AND LastStocked IS NOT NULL")
        .groupBy(*STORE_BRAND_KEY, "LastStocked")
        .agg(
            first_day.alias("FirstDay"),
            last_day.alias("LastDay"),
            (datediff(last_day, first_day) + 1).alias("Days"),
            F.min("Stock").alias("LowestUnits"),
            (last_day < end_date).alias("Restocked"),
        )
    )
    return stockouts.drop("LastStocked")
