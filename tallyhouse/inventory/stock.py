"""Monthly inventory build-up and closing stock ageing."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.functions.parsing import to_amount, to_day, to_month
from tallyhouse.operators.ordering import with_month_streak
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.plans.ledger import STORE_BRAND_KEY


def monthly_buildup(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Return purchased, sold and cumulative net units, and consecutive build-up months, per vendor and month.

    Lines are assigned to months by date. Undated lines are excluded.
    """
    purchase_lines = purchases.select(
        "VendorNumber",
        to_month("ReceivingDate").alias("TradeMonth"),
        to_amount("Quantity").alias("PurchasedUnits"),
        to_amount("Dollars").alias("PurchaseCost"),
    )
    sales_lines = with_vendor_number(sales).select(
        "VendorNumber",
        to_month("SalesDate").alias("TradeMonth"),
        to_amount("SalesQuantity").alias("SoldUnits"),
        to_amount("SalesDollars").alias("Revenue"),
    )
    monthly_totals = combine_totals(
        [purchase_lines, sales_lines], ["VendorNumber", "TradeMonth"]
    )
    net_units = col("PurchasedUnits") - col("SoldUnits")
    window = Window.partitionBy("VendorNumber").orderBy(asc_nulls_last("TradeMonth"))
    cumulative = monthly_totals.withColumn(
        "CumulativeNetUnits", F.sum(net_units).over(window)
    )
    streaks = with_month_streak(
        cumulative, "BuildupStreak", ["VendorNumber"], "TradeMonth", net_units > 0
    )
    # Filter last: an earlier filter would be pushed down to the scans and parse every date twice.
    return streaks.filter("TradeMonth IS NOT NULL")


def stock_ageing(
    purchases: DataFrame,
    closing: DataFrame,
    as_of: dt.date,
    age_limits: Sequence[int] = (90, 180),
) -> DataFrame:
    """Split closing stock per store and brand into age bands, defined by ascending `age_limits` in days.

    Assumes FIFO, so the remaining stock comes from the latest receipts. The units up to a given age are
    therefore the lesser of the stock and the receipts up to that age, which avoids sorting receipts.
    """
    bands = [
        *(f"UnitsTo{limit}Days" for limit in age_limits),
        f"UnitsOver{age_limits[-1]}Days",
    ]
    age = col("Age")
    units = col("Units")
    stock = col("ClosingUnits")
    age_conditions = [*(age.between(0, limit) for limit in age_limits), age >= 0]

    receipts = purchases.select(
        *STORE_BRAND_KEY,
        datediff(lit(as_of), to_day("ReceivingDate")).alias("Age"),
        greatest(to_amount("Quantity"), lit(0)).alias("Units"),
    ).select(
        *STORE_BRAND_KEY,
        *[when(cond, units).alias(band) for band, cond in zip(bands, age_conditions)],
    )
    on_hand = closing.select(
        *STORE_BRAND_KEY, to_amount("onHand").alias("ClosingUnits")
    )
    in_stock = (
        combine_totals([on_hand, receipts], STORE_BRAND_KEY)
        .dropna(subset=STORE_BRAND_KEY)
        .filter(stock > 0)
    )

    cumulative_units = [lit(0), *(least(stock, col(band)) for band in bands), stock]
    bounds = zip(
        [*bands, "UnitsWithoutReceipt"], cumulative_units, cumulative_units[1:]
    )
    return in_stock.select(
        *STORE_BRAND_KEY,
        stock,
        *[(upper - lower).alias(name) for name, lower, upper in bounds],
    )
