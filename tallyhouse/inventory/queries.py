"""Inventory queries, each computed from a folder of Parquet feeds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import cast_for_output
from tallyhouse.inventory import deliveries, replenishment, stock, stockouts, transfers
from tallyhouse.plans.ledger import NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import YEAR_END
from tallyhouse.sources.feeds import Feeds, read_feed, read_feeds


def monthly_stock_buildup(spark: SparkSession, folder: str) -> DataFrame:
    """Report where purchases exceed sales, and for how long, per vendor and month."""
    return cast_for_output(
        stock.monthly_buildup(*read_feeds(spark, folder, "purchases", "retail_sales"))
    )


def slow_stock_ageing(
    spark: SparkSession, folder: str, as_of: dt.date = YEAR_END
) -> DataFrame:
    """Break down closing stock by age for each store and brand."""
    return cast_for_output(
        stock.stock_ageing(
            *read_feeds(spark, folder, "purchases", "end_inventory"), as_of
        )
    )


def stockout_spells(
    spark: SparkSession, folder: str, year: int = YEAR_END.year
) -> DataFrame:
    """Find stockout periods per store and brand, with the vendor delivery pending for each."""
    feeds = read_feeds(spark, folder, "begin_inventory", "purchases", "retail_sales")
    return cast_for_output(
        stockouts.stockout_spells(
            *feeds, dt.date(year - 1, 12, 31), dt.date(year, 12, 31)
        )
    )


def store_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan transfers of each brand's closing stock to the stores that sell it, to avoid new purchases."""
    return transfers.plan_transfers(
        *read_feeds(spark, folder, "retail_sales", "end_inventory")
    )


def vendor_replenishment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's order frequency and lead-time reliability."""
    return deliveries.replenishment_profile(read_feed(spark, folder, "purchases"))


def replenishment_plan(
    spark: SparkSession, folder: str, as_of: dt.date = YEAR_END
) -> DataFrame:
    """Plan order cycles and quantities per vendor and brand to reduce inventory at risk by 10%."""
    feeds = Feeds.from_parquet(spark, folder)
    brands = Portfolio.from_feeds(feeds, NO_LABELS).brands
    return replenishment.replenishment_plan(
        brands, feeds.purchases, feeds.retail_sales, as_of
    )
