"""Audit queries, each computed from a folder of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import quality, reconciliation
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.ledger import NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.sources.feeds import Feeds, read_feed, read_feeds


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, invalid, negative and padded values per feed column that cleaning would mask."""
    return quality.profile_feed_quality(Feeds.from_parquet(spark, folder).items())


def repeated_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate purchase, sales and invoice lines and the excess dollar amount they add."""
    amount_cols = {
        "purchases": "Dollars",
        "retail_sales": "SalesDollars",
        "vendor_invoice": "Dollars",
    }
    duplicates = [
        quality.repeated_lines(feed, read_feed(spark, folder, feed), amount_cols[feed])
        for feed in amount_cols
    ]
    return cast_for_output(union_all(duplicates))


def totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile curated totals with the raw feeds to detect unallocated freight and miscounted stock."""
    feeds = Feeds.from_parquet(spark, folder)
    portfolio = Portfolio.from_feeds(feeds, NO_LABELS).materialized()
    return cast_for_output(
        reconciliation.reconcile_totals(feeds, portfolio.brands, portfolio.rollup)
    )


def stock_attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stock that the scorecard omits or counts more than once, and report the cause."""
    return cast_for_output(
        reconciliation.audit_stock_attribution(
            Feeds.from_parquet(spark, folder, without=["vendor_invoice"])
        )
    )


def invoice_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match invoices to goods receipts per order, flagging overbilling, unbilled orders and missing receipts."""
    purchases, invoices = read_feeds(spark, folder, "purchases", "vendor_invoice")
    return cast_for_output(reconciliation.match_invoices(purchases, invoices))


def stock_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Find stock shrinkage and count errors per store and brand."""
    feeds = Feeds.from_parquet(
        spark, folder, without=["purchase_prices", "vendor_invoice"]
    )
    return cast_for_output(reconciliation.find_stock_discrepancies(feeds))
