"""A streaming vendor scorecard, updated as purchases, sales and invoices arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans import ledger
from tallyhouse.plans.brands import (
    FeedTotals,
    brand_performance,
    join_totals,
    listed_brands,
    vendor_freight,
)
from tallyhouse.plans.ledger import BRAND_KEY, NAME_ONLY
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import STANDARD_RULES, Rules
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.sinks import start_foreach_batch
from tallyhouse.workspace import materialize

SCORECARD_COLUMNS = (
    "VendorNumber",
    "VendorName",
    "PurchaseCost",
    "Revenue",
    "AllocatedFreight",
    "AdjustedProfit",
    "InventoryAtRisk",
    "PerformanceScore",
    "PerformanceRank",
    "PerformanceTier",
    "RiskScore",
    "WatchlistReason",
)


def start_vendor_scorecard(
    feeds: Feeds,
    folder: str,
    rules: Rules = STANDARD_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates scores, tiers and risk flags. The price list and stock counts in `feeds` are static.

    The three streams share one stateful aggregation, so each record is read once. Ranks are relative,
    so all vendors are rescored from the stored totals after each micro-batch.
    """
    spark = feeds.purchases.sparkSession
    brand_reference = materialize(listed_brands(feeds))
    totals_table = StoredTable(spark, f"{folder}/totals", BRAND_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.write(batch_df, batch_id)
        totals = totals_table.read()
        # Classification is null for invoices, but never for cleaned purchase and sales lines.
        trade_totals = totals.filter("Classification IS NOT NULL").drop("FreightCost")
        # The scorecard omits invoice counts, which avoids keeping state for every order.
        invoices = totals.filter("Classification IS NULL").selectExpr(
            "VendorNumber", "FreightCost", "0 AS InvoiceCount"
        )
        joined = join_totals(
            FeedTotals(
                trade_totals, brand_reference, vendor_freight(trade_totals, invoices)
            )
        )
        portfolio = Portfolio(brand_performance(joined), rules)
        scorecard = portfolio.assess(portfolio.ranked).select(*SCORECARD_COLUMNS)
        _scorecard_table(spark, folder).replace(scorecard, batch_id)

    entries = [
        ledger.purchase_entries(feeds.purchases, NAME_ONLY),
        ledger.sales_entries(feeds.retail_sales, NAME_ONLY),
        ledger.invoice_entries(feeds.vendor_invoice).select(
            "VendorNumber", "FreightCost"
        ),
    ]
    return start_foreach_batch(
        combine_totals(entries, BRAND_KEY), folder, process_batch, interval
    )


def read_vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scorecard as of the latest committed micro-batch."""
    return _scorecard_table(spark, folder).read()


def _scorecard_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/scorecard")
