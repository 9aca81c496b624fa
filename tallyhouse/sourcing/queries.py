"""Entry points that run the sourcing analyses on a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import cast_for_output
from tallyhouse.plans.brands import brand_profit
from tallyhouse.sources.feeds import read_feed, read_feeds
from tallyhouse.sourcing import bridges, networks, prices, spend


def purchase_price_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's purchase price variance against the price list, to support negotiations."""
    return cast_for_output(
        prices.price_variance(
            *read_feeds(spark, input_dir, "purchases", "purchase_prices")
        )
    )


def purchase_price_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a like-for-like purchase price index per vendor and month, to detect gradual increases."""
    return cast_for_output(prices.price_drift(read_feed(spark, input_dir, "purchases")))


def cheaper_source_savings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the potential savings from buying multi-source brands at the cheapest vendor's unit cost."""
    return cast_for_output(
        prices.cheaper_sources(read_feed(spark, input_dir, "purchases"))
    )


def vendor_spend_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank vendors by spend and compute their cumulative share of total spend."""
    return cast_for_output(spend.spend_pareto(read_feed(spark, input_dir, "purchases")))


def sole_source_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's sole-source brand count and revenue."""
    supply_feeds = read_feeds(spark, input_dir, "purchases", "purchase_prices")
    return cast_for_output(
        spend.sole_source_exposure(
            read_feed(spark, input_dir, "retail_sales"), supply_feeds
        )
    )


def loss_making_brands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five brands with the largest losses for each vendor."""
    brands = brand_profit(
        *read_feeds(spark, input_dir, "purchases", "retail_sales", "vendor_invoice")
    )
    return cast_for_output(spend.loss_making_brands(brands))


def margin_leakage_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each vendor's margin leakage from list-price profit into price, stock and freight effects."""
    brands = brand_profit(
        *read_feeds(spark, input_dir, "purchases", "retail_sales", "vendor_invoice")
    )
    return cast_for_output(
        bridges.margin_bridge(brands, read_feed(spark, input_dir, "purchase_prices"))
    )


def vendor_revenue_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each vendor's revenue change to `next_year_sales` into volume, price, new and dropped brand effects."""
    yearly_sales = [
        read_feed(spark, input_dir, "retail_sales", stem)
        for stem in ("retail_sales", "next_year_sales")
    ]
    return cast_for_output(bridges.revenue_bridge(*yearly_sales))


def shared_brand_vendor_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group vendors that are linked by supplying the same brands."""
    return networks.shared_brand_groups(
        read_feeds(spark, input_dir, "purchases", "purchase_prices")
    )


def vendor_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve suppliers that use multiple vendor numbers and consolidate their spend."""
    other_feeds = read_feeds(
        spark, input_dir, "retail_sales", "purchase_prices", "vendor_invoice"
    )
    return cast_for_output(
        networks.resolve_supplier_identities(
            read_feed(spark, input_dir, "purchases"), other_feeds
        )
    )
