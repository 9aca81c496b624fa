"""Margin and revenue bridges that decompose each vendor's results into additive effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyhouse.functions.arithmetic import (
    PRORATED_TYPE,
    exact_sum,
    prorate,
    safe_divide,
)
from tallyhouse.functions.parsing import to_amount
from tallyhouse.operators.joins import lookup_totals
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.plans.ledger import BRAND_KEY, NO_LABELS, price_totals


def margin_bridge(brands: DataFrame, prices: DataFrame) -> DataFrame:
    """Reconcile each vendor's profit at list prices to its adjusted profit, given the output of `brand_profit`.

    For brands with both a list retail price and a list cost, ListProfit is the profit on units sold at those prices.
    Selling price variance, purchase price variance and stock changes are separate effects. Other brands contribute
    their gross profit as UnlistedProfit, and freight accounts for the remainder. A negative effect lowers profit.
    """
    has_list_prices = expr("ListRetailSum > 0 AND ListCostSum > 0")

    def sum_at_list_price(price_col: str, quantity_col: str) -> Column:
        return _sum_where(
            has_list_prices, prorate(price_col, quantity_col, "ListEntries")
        )

    vendor_totals = (
        lookup_totals(brands, price_totals(prices, NO_LABELS), BRAND_KEY)
        .groupBy("VendorNumber")
        .agg(
            sum_at_list_price("ListRetailSum", "SalesQuantity").alias("SoldAtRetail"),
            sum_at_list_price("ListCostSum", "SalesQuantity").alias("SoldAtCost"),
            sum_at_list_price("ListCostSum", "PurchaseQuantity").alias("BoughtAtCost"),
            _sum_where(has_list_prices, col("Revenue")).alias("Earned"),
            _sum_where(has_list_prices, col("PurchaseCost")).alias("Paid"),
            _sum_where(~has_list_prices, col("GrossProfit")).alias("UnlistedProfit"),
            exact_sum("AllocatedFreight").alias("Freight"),
            exact_sum("AdjustedProfit").alias("AdjustedProfit"),
        )
    )
    return vendor_totals.selectExpr(
        "VendorNumber",
        "SoldAtRetail - SoldAtCost AS ListProfit",
        "Earned - SoldAtRetail AS SellingPriceEffect",
        "BoughtAtCost - Paid AS BuyingPriceEffect",
        "SoldAtCost - BoughtAtCost AS StockEffect",
        "UnlistedProfit",
        "-Freight AS FreightEffect",
        "AdjustedProfit",
    )


def revenue_bridge(prior_sales: DataFrame, next_sales: DataFrame) -> DataFrame:
    """Decompose each vendor's year-over-year revenue change into five effects.

    A brand is active in a year if its net units are positive. For brands active in both years, VolumeEffect is the
    unit change at the prior price and PriceEffect is the remainder. Other brands count as new, dropped or other.
    """

    def select_sales(sales: DataFrame, year: str) -> DataFrame:
        amounts = to_amount("SalesQuantity").alias(f"{year}Units"), to_amount(
            "SalesDollars"
        ).alias(f"{year}Revenue")
        return with_vendor_number(sales).select("VendorNumber", "Brand", *amounts)

    brands = combine_totals(
        [select_sales(prior_sales, "Prior"), select_sales(next_sales, "Next")],
        ["VendorNumber", "Brand"],
    )
    in_prior = expr("PriorUnits > 0")
    in_next = expr("NextUnits > 0")
    change = expr("NextRevenue - PriorRevenue")
    volume = _sum_where(
        in_prior & in_next,
        prorate("PriorRevenue", expr("NextUnits - PriorUnits"), "PriorUnits"),
    )
    prior_total = F.sum("PriorRevenue")
    next_total = F.sum("NextRevenue")
    return brands.groupBy("VendorNumber").agg(
        prior_total.alias("PriorRevenue"),
        next_total.alias("NextRevenue"),
        when(
            prior_total > 0,
            safe_divide(next_total - prior_total, prior_total, factor=100),
        ).alias("GrowthPct"),
        volume.alias("VolumeEffect"),
        (_sum_where(in_prior & in_next, change) - volume).alias("PriceEffect"),
        _sum_where(~in_prior & in_next, change).alias("NewBrandEffect"),
        _sum_where(in_prior & ~in_next, change).alias("DroppedBrandEffect"),
        _sum_where(~in_prior & ~in_next, change).alias("OtherEffect"),
    )


def _sum_where(condition: Column, value: Column) -> Column:
    """Return an exact conditional sum, cast so that subtracting another sum does not reduce its decimal scale."""
    return exact_sum(when(condition, value)).cast(PRORATED_TYPE)
