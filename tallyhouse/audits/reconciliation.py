"""Reconciliation checks across feeds, curated tables, invoices and stock counts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyhouse.functions.arithmetic import PRORATED_TYPE, TOTAL_TYPE, exact_sum
from tallyhouse.functions.parsing import to_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans import ledger, measures
from tallyhouse.plans.ledger import ORDER_KEY, STORE_BRAND_KEY, STOCK_KEY
from tallyhouse.sources.feeds import Feeds
from tallyhouse.workspace import materialize

# For each feed, maps the curated measures to reconcile to their source columns.
MEASURE_SOURCES = {
    "purchases": {"PurchaseQuantity": "Quantity", "PurchaseCost": "Dollars"},
    "retail_sales": {
        "SalesQuantity": "SalesQuantity",
        "Revenue": "SalesDollars",
        "ExciseTax": "ExciseTax",
    },
    "vendor_invoice": {"AllocatedFreight": "Freight"},
    "begin_inventory": {"BeginningInventoryUnits": "onHand"},
    "end_inventory": {"EndingInventoryUnits": "onHand"},
}

# Totals are balanced if they differ by at most half a cent plus a billionth of the feed total.
ABSOLUTE_TOLERANCE = Decimal("0.005")
RELATIVE_TOLERANCE = Decimal("0.000000001")


def reconcile_totals(feeds: Feeds, brands: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compare each measure's total across the raw feed, the brand fact table and the vendor table.

    Status `under` indicates unallocated freight or omitted stock; `over` indicates double-counted stock.
    """
    measure_names = [name for sources in MEASURE_SOURCES.values() for name in sources]

    def unpivot_totals(totals: DataFrame, value_col: str) -> DataFrame:
        typed_totals = totals.select(
            *[col(name).cast(PRORATED_TYPE).alias(name) for name in totals.columns]
        )
        return typed_totals.unpivot([], totals.columns, "Measure", value_col)

    def aggregate_feed(feed: str) -> DataFrame:
        sums = [
            exact_sum(to_amount(raw_col), TOTAL_TYPE).alias(name)
            for name, raw_col in MEASURE_SOURCES[feed].items()
        ]
        return getattr(feeds, feed).agg(*sums)

    source_totals = [
        *[
            unpivot_totals(aggregate_feed(feed), "FeedTotal")
            for feed in MEASURE_SOURCES
        ],
        unpivot_totals(brands.agg(*measures.totals(*measure_names)), "BrandTotal"),
        unpivot_totals(vendors.agg(*measures.totals(*measure_names)), "VendorTotal"),
    ]
    diff = col("BrandTotal") - col("FeedTotal")
    tolerance = F.abs("FeedTotal") * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
    status = (
        when(F.abs(diff) <= tolerance, "balanced")
        .when(diff > 0, "over")
        .otherwise("under")
    )
    return combine_totals(source_totals, ["Measure"]).withColumn("Status", status)


def audit_stock_attribution(feeds: Feeds) -> DataFrame:
    """Find stock that the scorecard omits or counts more than once, and report the cause."""
    trades = ledger.trade_totals(feeds.purchases, feeds.retail_sales, ledger.NO_LABELS)
    prices = ledger.price_totals(feeds.purchase_prices, ["Description"])
    # Stock is attributed to each trade row by its price entry's description, which is null if there is no entry.
    attributions = materialize(
        lookup(trades, prices, ledger.BRAND_KEY).select(
            *STOCK_KEY, lit(1).alias("TimesCounted")
        )
    )
    stock = ledger.inventory_snapshots(feeds.begin_inventory, feeds.end_inventory)
    stock_counts = stock.select(
        *STOCK_KEY, "EndingInventoryUnits", lit(1).alias("Stocked")
    )
    miscounted = combine_totals([stock_counts, attributions], STOCK_KEY).filter(
        "Stocked > 0 AND TimesCounted != 1"
    )
    priced_counts = attributions.groupBy("Brand").agg(
        count("Description").alias("PricedRows")
    )
    cause = (
        when(col("TimesCounted") > 1, "shared")
        .when(col("PricedRows").isNull(), "not_traded")
        .when(col("PricedRows") == 0, "no_price_entry")
        .otherwise("description_differs")
    )
    return lookup(miscounted, priced_counts, ["Brand"]).select(
        *STOCK_KEY,
        "TimesCounted",
        cause.alias("Cause"),
        "EndingInventoryUnits",
        (col("EndingInventoryUnits") * (col("TimesCounted") - 1)).alias(
            "MiscountedUnits"
        ),
    )


def match_invoices(
    purchases: DataFrame, invoices: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare received and invoiced amounts per vendor and order, and assign a match Status."""
    dollars = to_amount("Dollars")
    line_count = lit(1)
    received = purchases.select(
        *ORDER_KEY, line_count.alias("ReceivedLines"), dollars.alias("ReceivedDollars")
    )
    invoiced = invoices.select(
        *ORDER_KEY,
        line_count.alias("InvoiceLines"),
        dollars.alias("InvoicedDollars"),
        to_amount("Freight").alias("Freight"),
    )
    diff = col("InvoicedDollars") - col("ReceivedDollars")
    status = (
        when(col("VendorNumber").isNull() | col("PONumber").isNull(), "unidentified")
        .when(col("InvoiceLines") == 0, "not_invoiced")
        .when(col("ReceivedLines") == 0, "not_received")
        .when(diff > tolerance, "overbilled")
        .when(diff < -tolerance, "underbilled")
        .otherwise("matched")
    )
    return combine_totals([received, invoiced], ORDER_KEY).withColumn("Status", status)


def find_stock_discrepancies(feeds: Feeds) -> DataFrame:
    """Find store-brand pairs whose closing stock differs from opening stock plus purchases minus sales.

    Positive UnexplainedUnits mean that stock is missing.
    """
    flows = [
        feeds.begin_inventory.select(
            *STORE_BRAND_KEY, to_amount("onHand").alias("OpeningUnits")
        ),
        feeds.purchases.select(
            *STORE_BRAND_KEY, to_amount("Quantity").alias("PurchasedUnits")
        ),
        feeds.retail_sales.select(
            *STORE_BRAND_KEY, to_amount("SalesQuantity").alias("SoldUnits")
        ),
        feeds.end_inventory.select(
            *STORE_BRAND_KEY, to_amount("onHand").alias("ClosingUnits")
        ),
    ]
    diff = expr("OpeningUnits + PurchasedUnits - SoldUnits - ClosingUnits")
    return (
        combine_totals(flows, STORE_BRAND_KEY)
        .withColumn("UnexplainedUnits", diff)
        .filter("UnexplainedUnits != 0")
    )
