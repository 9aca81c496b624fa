"""Aggregate brand rows by vendor and product class, and vendors by tier.

The rollups accept either the exact-precision brand fact table or its published copy.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    min_by,
    size,
    when,
)

from tallyhouse.functions.arithmetic import (
    TOTAL_TYPE,
    exact_mean,
    exact_sum,
    to_split_decimal,
    percent,
    sum_split_decimals,
)
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.operators.joins import lookup, with_group_stats
from tallyhouse.operators.totals import values_to_df, union_all
from tallyhouse.plans import measures
from tallyhouse.rules import TIERS
from tallyhouse.sources.curated import VENDOR_ROLLUP_COLUMNS

MONEY_COLUMNS = (
    "PurchaseCost",
    "Revenue",
    "GrossProfit",
    "AdjustedProfit",
    "InventoryAtRisk",
)
LEAD_TIME_COLUMNS = ("AvgLeadDaysWeightedSum", "AvgLeadDaysWeight")


def vendor_rollup(
    brands: DataFrame, group_cols: Sequence[str] = (), is_materialized: bool = False
) -> DataFrame:
    """Aggregate to one row per vendor, with totals and the ratios derived from them.

    The vendor name and the brand, class and invoice counts are descriptive only and expensive to compute, so
    they are skipped if the input has no VendorName. Computing them in the same aggregation as the sums sorts and
    shuffles every sum at brand grain, so with `is_materialized` the input is scanned once per kind of aggregate.
    """
    descriptive_aggs = [
        _top_vendor_name(),
        # Classification has low cardinality. A second distinct count would triple the fact table's rows.
        size(collect_set("Classification")).alias("CategoryCount"),
    ]
    count_aggs = [
        count_distinct("Brand").alias("BrandCount"),
        F.max("InvoiceCount").alias("InvoiceCount"),
    ]
    at_risk = (
        col("ExactRisk")
        if "ExactRisk" in brands.columns
        else to_split_decimal("InventoryAtRisk")
    )
    sum_aggs = [
        *measures.totals(
            "PurchaseQuantity",
            "SalesQuantity",
            "PurchaseCost",
            "Revenue",
            "ExciseTax",
            "UnsoldQuantity",
            "BeginningInventoryUnits",
            "EndingInventoryUnits",
        ),
        F.sum(col("EndingInventoryRetailValue").cast("decimal(38,8)")).alias(
            "EndingInventoryRetailValue"
        ),
        sum_split_decimals(at_risk).alias("InventoryAtRisk"),
        F.sum("PurchaseLineCount").alias("PurchaseLineCount"),
        *_lead_time_aggregates(),
        # Like InvoiceCount, FreightCost is already a vendor total, repeated on every brand row.
        F.max("FreightCost").cast(TOTAL_TYPE).alias("FreightCost"),
    ]
    keys, agg_sets = [*group_cols, "VendorNumber"], [sum_aggs]
    if "VendorName" in brands.columns:
        agg_sets = (
            [sum_aggs, descriptive_aggs, count_aggs]
            if is_materialized
            else [sum_aggs + descriptive_aggs + count_aggs]
        )
    totals_df = reduce(
        lambda acc, df: lookup(acc, df, keys),
        [brands.groupBy(*keys).agg(*aggs) for aggs in agg_sets],
    )
    # Brand allocations sum to the vendor's total freight, so use that total directly to keep profit exact.
    is_allocated = col("VendorNumber").isNotNull() & (col("PurchaseCost") > 0)
    freight = when(is_allocated, col("FreightCost")).otherwise(0)
    gross_profit = col("Revenue") - col("PurchaseCost")
    derived_cols = {
        "GrossProfit": gross_profit,
        "AllocatedFreight": freight,
        "AdjustedProfit": gross_profit - freight,
        "InventoryChangeUnits": col("EndingInventoryUnits")
        - col("BeginningInventoryUnits"),
    }
    ratios = measures.margins() | measures.turnover_ratios() | measures.sell_through()
    vendors = totals_df.withColumns(derived_cols).withColumns(
        ratios | measures.weighted_lead_time(*LEAD_TIME_COLUMNS)
    )
    return cast_for_output(
        vendors,
        *group_cols,
        *[name for name in VENDOR_ROLLUP_COLUMNS if name in vendors.columns],
    )


def with_portfolio_shares(
    vendors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each vendor's percentage of the portfolio's revenue and spend."""
    portfolio_totals = vendors.groupBy(*group_cols).agg(
        exact_sum("Revenue", TOTAL_TYPE).alias("_revenue"),
        exact_sum("PurchaseCost", TOTAL_TYPE).alias("_cost"),
    )
    shares = {
        "RevenueSharePct": percent(col("Revenue").cast(TOTAL_TYPE), "_revenue"),
        "CostSharePct": percent(col("PurchaseCost").cast(TOTAL_TYPE), "_cost"),
    }
    return (
        with_group_stats(vendors, portfolio_totals, group_cols)
        .withColumns(shares)
        .drop("_revenue", "_cost")
    )


def vendor_categories(brands: DataFrame) -> DataFrame:
    """Aggregate spend, profit, inventory exposure and lead time by vendor and product class."""
    totals_df = brands.groupBy("VendorNumber", "Classification").agg(
        _top_vendor_name(),
        # A brand has one row per vendor and class, so no distinct count is needed.
        count("Brand").alias("BrandCount"),
        *measures.totals(*MONEY_COLUMNS, "EndingInventoryUnits"),
        *_lead_time_aggregates(),
    )
    return totals_df.withColumns(
        measures.margins() | measures.weighted_lead_time(*LEAD_TIME_COLUMNS)
    )


def category_summary(brands: DataFrame) -> DataFrame:
    """Aggregate vendor and brand counts, spend, profit and inventory exposure by product class."""
    totals_df = brands.groupBy("Classification").agg(
        count_distinct("VendorNumber").alias("VendorCount"),
        count_distinct("Brand").alias("BrandCount"),
        *measures.totals(*MONEY_COLUMNS),
    )
    return totals_df.withColumns(measures.margins())


def tier_summary(scored_df: DataFrame) -> DataFrame:
    """Aggregate vendor count, revenue, profit, inventory exposure and mean score by tier, including empty tiers."""
    all_tiers = values_to_df(scored_df.sparkSession, "PerformanceTier", TIERS)
    return (
        union_all([scored_df, all_tiers])
        .groupBy("PerformanceTier")
        .agg(
            count("VendorNumber").alias("VendorCount"),
            *measures.totals(
                "Revenue", "AdjustedProfit", "InventoryAtRisk", "EndingInventoryUnits"
            ),
            exact_mean("PerformanceScore").alias("AveragePerformanceScore"),
        )
    )


def _top_vendor_name() -> Column:
    """Build an aggregate that picks the vendor name by highest revenue, then highest profit, then lowest key."""
    sort_key = expr(
        "struct(-Revenue, -AdjustedProfit, Brand IS NULL, Brand, Classification)"
    )
    return min_by("VendorName", sort_key).alias("VendorName")


def _lead_time_aggregates() -> list[Column]:
    sum_col, weight_col = LEAD_TIME_COLUMNS
    return [F.sum("LeadDaySum").alias(sum_col), F.sum("LeadDayCount").alias(weight_col)]
