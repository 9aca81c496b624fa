"""Queries for the scorecard's tables and intermediate results, each reading a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import cast_for_output
from tallyhouse.plans import brands, cleaning, ledger, scenarios, scoring
from tallyhouse.plans.ledger import NAME_ONLY, NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import YEAR_END
from tallyhouse.sources import curated
from tallyhouse.sources.curated import CuratedTable
from tallyhouse.sources.feeds import LABEL_COLUMNS, Feeds, read_feed, read_feeds


def clean_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each sales line's vendor name, description and class, trimmed and with missing values filled in."""
    return cleaning.clean_labels(read_feed(spark, input_dir, "retail_sales")).select(
        "LineSeq", *LABEL_COLUMNS
    )


def coerce_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each sales line's quantity, revenue and tax as numbers; unparseable values become 0."""
    sales_df = cleaning.coerce_numbers(read_feed(spark, input_dir, "retail_sales"))
    return cast_for_output(
        sales_df, "LineSeq", "SalesQuantity", "SalesDollars", "ExciseTax"
    )


def lead_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each purchase line's order date, receipt date and lead time in full days."""
    purchases_df = cleaning.with_lead_days(read_feed(spark, input_dir, "purchases"))
    return purchases_df.select(
        "LineSeq", "PODate", "ReceivingDate", "LeadDays", "LeadDayCount"
    )


def purchase_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum quantity, cost, line count and lead time per vendor, brand and class."""
    return cast_for_output(
        ledger.purchase_totals(read_feed(spark, input_dir, "purchases"))
    )


def sales_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum units, revenue and excise tax per vendor, brand and class."""
    return cast_for_output(
        ledger.sales_totals(read_feed(spark, input_dir, "retail_sales"))
    )


def price_reference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean list prices and volume per vendor, brand and class."""
    return ledger.reference_prices(read_feed(spark, input_dir, "purchase_prices"))


def freight_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute freight, invoice value and the number of invoiced orders per vendor."""
    entries_df = ledger.invoice_entries(read_feed(spark, input_dir, "vendor_invoice"))
    return cast_for_output(ledger.freight_totals(entries_df))


def inventory_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum beginning and ending inventory units and retail value per brand and description."""
    snapshot_dfs = read_feeds(spark, input_dir, "begin_inventory", "end_inventory")
    return cast_for_output(ledger.inventory_snapshots(*snapshot_dfs))


def vendor_brand_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join purchases, sales, list prices, vendor freight and inventory per vendor, brand and class."""
    return cast_for_output(
        brands.join_totals(brands.reduce_feeds(Feeds.from_parquet(spark, input_dir))),
        *ledger.BRAND_KEY,
        *ledger.ALL_LABELS,
        *ledger.PURCHASE_MEASURES,
        *ledger.SALES_MEASURES,
        *ledger.PRICE_MEASURES,
        *ledger.FREIGHT_MEASURES,
        *ledger.STOCK_MEASURES,
    )


def allocate_freight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate vendor freight to brand rows and compute profit and margin after freight."""
    feed_dfs = read_feeds(
        spark, input_dir, "purchases", "retail_sales", "vendor_invoice"
    )
    measure_cols = (
        "PurchaseCost",
        "Revenue",
        "AllocatedFreight",
        "AdjustedProfit",
        "AdjustedMarginPct",
    )
    return cast_for_output(
        brands.brand_profit(*feed_dfs), *ledger.BRAND_KEY, *measure_cols
    )


def vendor_brand_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the brand fact: profit, unit economics, turnover, lead time and inventory per vendor, brand and class."""
    return _curated_table(spark, input_dir, curated.BRAND_PERFORMANCE)


def vendor_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return totals and ratios per vendor, before scoring."""
    return Portfolio.from_parquet(spark, input_dir, NAME_ONLY).rollup


def percentile_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's percentile rank on every metric that contributes to its score."""
    portfolio = Portfolio.from_parquet(spark, input_dir, NO_LABELS)
    return portfolio.ranks.select(
        "VendorNumber", *scoring.percentiles(portfolio.rules.metrics)
    )


def vendor_performance_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the vendor scorecard: totals, ratios, portfolio shares, score, rank and tier."""
    return _curated_table(spark, input_dir, curated.VENDOR_SUMMARY)


def vendor_category_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute spend, profit, inventory exposure and lead time per vendor and product class."""
    return _curated_table(spark, input_dir, curated.VENDOR_CATEGORIES)


def category_performance_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute vendor and brand counts, spend, profit and inventory exposure per product class."""
    return _curated_table(spark, input_dir, curated.CATEGORY_SUMMARY)


def risk_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact 75th and 90th percentiles of vendor inventory at risk, used as watchlist thresholds."""
    thresholds_df = Portfolio.from_parquet(spark, input_dir, NO_LABELS).thresholds
    return thresholds_df.withColumnsRenamed(
        {"HighStock": "RiskP75", "HeavyStock": "RiskP90"}
    )


def risk_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's risk score and watchlist reason, with the inventory thresholds used."""
    portfolio = Portfolio.from_parquet(spark, input_dir, NO_LABELS)
    return portfolio.assess(portfolio.scored).select(
        "VendorNumber",
        "InventoryAtRisk",
        col("HighStock").alias("RiskP75"),
        col("HeavyStock").alias("RiskP90"),
        "RiskScore",
        "WatchlistReason",
    )


def vendor_watchlist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 25 vendors with the highest commercial risk, with their risk scores and reasons."""
    return _curated_table(spark, input_dir, curated.VENDOR_WATCHLIST)


def vendor_tier_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute vendor count, revenue, profit, inventory exposure and mean score per performance tier."""
    return _curated_table(spark, input_dir, curated.TIER_SUMMARY)


def brand_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the score, rank and tier of each brand row within its product class."""
    return scoring.brand_scorecard(
        Portfolio.from_parquet(spark, input_dir, NO_LABELS).brands
    )


def score_weight_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the sensitivity of each vendor's score, rank and tier to individual metrics."""
    return scenarios.weight_sensitivity(
        Portfolio.from_parquet(spark, input_dir, NO_LABELS).ranks
    )


def resolved_description_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare vendor scores with and without inventory for brands missing from the price list."""
    return scenarios.stock_match_comparison(Feeds.from_parquet(spark, input_dir))


def monthly_watchlist(
    spark: SparkSession, input_dir: str, year: int = YEAR_END.year
) -> DataFrame:
    """Return the watchlist at each month end, including how long each vendor has been on it."""
    return scenarios.monthly_watchlist(_monthly_portfolios(spark, input_dir, year))


def monthly_tier_migration(
    spark: SparkSession, input_dir: str, year: int = YEAR_END.year
) -> DataFrame:
    """Summarize how vendors and their revenue moved between tiers from one month end to the next."""
    return cast_for_output(
        scenarios.tier_migration(_monthly_portfolios(spark, input_dir, year))
    )


def sold_goods_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare vendor profit on goods sold with scorecard profit to separate real losses from inventory build-up."""
    return cast_for_output(
        scenarios.profit_on_goods_sold(
            Portfolio.from_parquet(spark, input_dir, NO_LABELS).brands
        )
    )


def _monthly_portfolios(spark: SparkSession, input_dir: str, year: int) -> Portfolio:
    return scenarios.monthly_portfolios(
        Feeds.from_parquet(spark, input_dir, without=["end_inventory"]), year
    )


def _curated_table(
    spark: SparkSession, input_dir: str, table_spec: CuratedTable
) -> DataFrame:
    return table_spec.arrange(
        Portfolio.from_parquet(spark, input_dir, table_spec.labels).table(table_spec)
    )
