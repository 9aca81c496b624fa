"""The brand fact table: one row per traded vendor, brand and class, with profit and inventory exposure.

It is built as a single lazy plan, so column pruning extends down to the feed scans. Amounts remain
exact decimals here so that rollups can sum them without floating-point error.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.functions.arithmetic import (
    PRORATED_TYPE,
    split_decimal_to_double,
    prorate,
    prorate_split_decimal,
    ratio,
)
from tallyhouse.operators.joins import lookup_totals
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans import ledger, measures
from tallyhouse.plans.ledger import ALL_LABELS, BRAND_KEY, NO_LABELS, STOCK_KEY
from tallyhouse.plans.trade import TradeSums
from tallyhouse.sources.curated import BRAND_PERFORMANCE
from tallyhouse.sources.feeds import Feeds


class FeedTotals(NamedTuple):
    """Inputs to the brand fact table: the results of `trade_totals`, `listed_brands` and `vendor_freight`."""

    traded: DataFrame
    listed: DataFrame
    freight: DataFrame


def reduce_feeds(
    feeds: Feeds, labels: Sequence[str] = ALL_LABELS, group_cols: Sequence[str] = ()
) -> FeedTotals:
    """Aggregate the six feeds. `group_cols` must exist in the purchases, sales and invoice feeds."""
    # Rescanning two purchase columns for vendor spend is cheaper than materializing the brand
    # totals in order to read them twice.
    spend_df = ledger.purchase_entries(feeds.purchases, NO_LABELS, group_cols)
    invoice_totals_df = ledger.freight_totals(
        ledger.invoice_entries(feeds.vendor_invoice, group_cols), group_cols
    )
    return FeedTotals(
        ledger.trade_totals(feeds.purchases, feeds.retail_sales, labels, group_cols),
        listed_brands(feeds),
        vendor_freight(spend_df, invoice_totals_df, group_cols),
    )


def reduce_feeds_eagerly(feeds: Feeds) -> FeedTotals:
    """Aggregate the feeds via materialized `TradeSums`. Triggers Spark jobs; cheaper when all columns are needed."""
    sums = TradeSums.of(feeds.purchases, feeds.retail_sales)
    invoice_totals_df = ledger.freight_totals(
        ledger.invoice_entries(feeds.vendor_invoice)
    )
    return FeedTotals(
        sums.labelled_totals(),
        listed_brands(feeds),
        vendor_freight(sums.totals(), invoice_totals_df),
    )


def listed_brands(feeds: Feeds) -> DataFrame:
    """Return price list totals joined with inventory.

    The price list's description is part of the join key, so brands missing from the list get no inventory.
    """
    inventory_df = ledger.inventory_snapshots(
        feeds.begin_inventory, feeds.end_inventory
    )
    return with_inventory(
        ledger.price_totals(feeds.purchase_prices, ["Description"]), inventory_df
    ).drop("Description")


def with_inventory(brands_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Join `inventory_snapshots`. Snapshots have no vendor column, so every matching row gets the full inventory."""
    return lookup_totals(brands_df, inventory_df, STOCK_KEY)


def vendor_freight(
    spend_df: DataFrame, invoice_totals_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each vendor's invoice totals and VendorSpend, the sum of PurchaseCost in `spend_df`."""
    vendor_key = [*group_cols, "VendorNumber"]
    costs_df = spend_df.select(*vendor_key, col("PurchaseCost").alias("VendorSpend"))
    return combine_totals([costs_df, invoice_totals_df.drop("VendorName")], vendor_key)


def join_totals(totals: FeedTotals, group_cols: Sequence[str] = ()) -> DataFrame:
    """Join list prices, inventory and vendor totals to each traded brand, defaulting to 0 when unmatched."""
    priced_df = lookup_totals(
        ledger.resolve_labels(totals.traded), totals.listed, BRAND_KEY
    )
    return lookup_totals(
        priced_df, totals.freight, [*group_cols, "VendorNumber"]
    ).withColumns(ledger.list_prices())


def with_profit(brands_df: DataFrame) -> DataFrame:
    """Add profit before and after freight, allocating each vendor's freight to its brands by spend.

    Profit is revenue minus all purchases, sold or not; excise tax is not subtracted. Freight stays
    unallocated where the vendor is unknown or its spend is not positive.
    """
    known_vendor_spend = when(col("VendorNumber").isNotNull(), col("VendorSpend"))
    profit_df = brands_df.withColumns(
        {
            "GrossProfit": col("Revenue") - col("PurchaseCost"),
            "AllocatedFreight": prorate(
                "FreightCost", "PurchaseCost", known_vendor_spend
            ),
        }
    )
    adjusted_profit = col("GrossProfit").cast(PRORATED_TYPE) - col("AllocatedFreight")
    return profit_df.withColumn("AdjustedProfit", adjusted_profit).withColumns(
        measures.margins()
    )


def unit_economics() -> dict[str, Column]:
    """Return expressions for average cost and revenue per unit."""
    return {
        "AvgUnitCost": ratio("PurchaseCost", "PurchaseQuantity"),
        "AvgUnitRevenue": ratio("Revenue", "SalesQuantity"),
    }


def inventory_measures() -> dict[str, Column]:
    """Return inventory change and unsold units (ending inventory if positive, otherwise purchases minus sales)."""
    ending_units = col("EndingInventoryUnits")
    remaining_units = greatest(col("PurchaseQuantity") - col("SalesQuantity"), lit(0))
    return {
        "InventoryChangeUnits": ending_units - col("BeginningInventoryUnits"),
        "UnsoldQuantity": when(ending_units > 0, ending_units).otherwise(
            remaining_units
        ),
    }


def inventory_at_risk() -> Column:
    """Value unsold units at average cost, or at list price if no positive cost is known, as a split decimal."""
    has_purchase_cost = (col("PurchaseCost") > 0) & (col("PurchaseQuantity") > 0)
    cost = when(has_purchase_cost, col("PurchaseCost")).otherwise(col("ListCostSum"))
    units = when(has_purchase_cost, col("PurchaseQuantity")).otherwise(
        col("ListEntries")
    )
    return prorate_split_decimal(cost, "UnsoldQuantity", units)


def brand_performance(
    joined_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the brand fact table from `join_totals`, with its measures, any input labels and unrounded ExactRisk."""
    ratios = (
        measures.turnover_ratios()
        | measures.sell_through()
        | measures.weighted_lead_time()
    )
    measures_df = with_profit(joined_df).withColumns(
        ratios | unit_economics() | inventory_measures()
    )
    fact_df = measures_df.withColumn("ExactRisk", inventory_at_risk())
    fact_df = fact_df.withColumn(
        "InventoryAtRisk", split_decimal_to_double(col("ExactRisk"))
    )
    return fact_df.drop(
        *set(fact_df.columns).difference(
            group_cols, BRAND_PERFORMANCE.columns, ["ExactRisk"]
        )
    )


def brand_profit(
    purchases_df: DataFrame, sales_df: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    """Compute only the monetary columns of the brand fact table, which need just three feeds."""
    invoice_totals_df = ledger.freight_totals(ledger.invoice_entries(invoices_df))
    freight_df = vendor_freight(
        ledger.purchase_entries(purchases_df, NO_LABELS), invoice_totals_df
    )
    return with_profit(
        lookup_totals(
            ledger.trade_totals(purchases_df, sales_df, NO_LABELS),
            freight_df,
            ["VendorNumber"],
        )
    )
