"""Spend concentration, loss-making brands and sole-source exposure by vendor."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tallyhouse.functions.arithmetic import TOTAL_TYPE, exact_sum, percent, safe_divide
from tallyhouse.functions.parsing import to_amount
from tallyhouse.operators.joins import lookup, with_group_stats
from tallyhouse.operators.ordering import top_rows, with_running_totals
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.plans.ledger import BRAND_KEY
from tallyhouse.workspace import materialize


def spend_pareto(purchases: DataFrame) -> DataFrame:
    """Compute the full Pareto curve: each vendor's spend rank and the cumulative spend up to that rank."""
    spend = F.sum(to_amount("Dollars")).alias("PurchaseCost")
    vendor_totals = materialize(purchases.groupBy("VendorNumber").agg(spend))
    increments = {"SpendOrder": lit(1), "CumulativeCost": col("PurchaseCost")}
    ranked = with_running_totals(
        vendor_totals, ["-PurchaseCost", "VendorNumber"], increments
    )
    return (
        with_group_stats(
            ranked, vendor_totals.agg(F.sum("PurchaseCost").alias("AllSpend"))
        )
        .withColumn("CumulativeSharePct", percent("CumulativeCost", "AllSpend"))
        .drop("AllSpend")
    )


def loss_making_brands(brands: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each vendor's `top_n` brand rows by loss, with their share of the vendor's total brand losses."""
    amount_cols = ["PurchaseCost", "Revenue", "AdjustedProfit"]
    losses = materialize(
        brands.filter("AdjustedProfit < 0").select(*BRAND_KEY, *amount_cols)
    )
    totals = losses.groupBy("VendorNumber").agg(
        count("*").alias("LossRows"), F.sum("AdjustedProfit").alias("AllLosses")
    )
    sort_cols = ["AdjustedProfit", "Brand", "Classification"]
    top_losses = top_rows(losses, sort_cols, top_n, ["VendorNumber"], name="LossOrder")
    share = safe_divide("AdjustedProfit", "AllLosses", factor=100).alias("LossSharePct")
    return lookup(top_losses, totals, ["VendorNumber"]).select(
        *BRAND_KEY, "LossOrder", *amount_cols, "LossRows", share
    )


def sole_source_exposure(
    sales: DataFrame, supply_feeds: Iterable[DataFrame]
) -> DataFrame:
    """Compute each vendor's revenue from brands that have no alternative supplier.

    A brand is sole-source unless another vendor supplies it in any of `supply_feeds`. Sales without a vendor are
    excluded, and sales without a brand count towards total revenue but not sole-source revenue.
    """
    # A brand has an alternative supplier if its minimum or maximum vendor number differs from this vendor's.
    suppliers = (
        union_all(feed.select("Brand", "VendorNumber") for feed in supply_feeds)
        .groupBy("Brand")
        .agg(
            F.min("VendorNumber").alias("Lowest"),
            F.max("VendorNumber").alias("Highest"),
        )
    )
    lines = with_vendor_number(sales).filter("VendorNumber IS NOT NULL")
    brand_revenue = lines.groupBy("VendorNumber", "Brand").agg(
        F.sum(to_amount("SalesDollars")).alias("Revenue")
    )
    is_sole_source = expr(
        "Brand IS NOT NULL AND (Lowest != VendorNumber OR Highest != VendorNumber) IS NOT TRUE"
    )
    vendor_totals = (
        lookup(brand_revenue, suppliers, ["Brand"])
        .groupBy("VendorNumber")
        .agg(
            count("Brand").alias("SoldBrands"),
            count_if(is_sole_source).alias("SoleSourceBrands"),
            F.sum("Revenue").alias("Revenue"),
            exact_sum(when(is_sole_source, col("Revenue")), TOTAL_TYPE).alias(
                "SoleSourceRevenue"
            ),
        )
    )
    return vendor_totals.withColumn(
        "SoleSourceSharePct", percent("SoleSourceRevenue", "Revenue")
    )
