"""Datasets for charts and review tables. Rendering is left to the BI tool.

Top-N lists break ties using the vendor summary's sort order: score, then profit, then vendor number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, substring

from tallyhouse.functions.columns import cast_for_output, sort_order
from tallyhouse.operators.joins import lookup, with_group_stats
from tallyhouse.operators.ordering import number_sorted_rows, top_rows
from tallyhouse.reports.figures import medians
from tallyhouse.rules import HIGH_IMPACT
from tallyhouse.sources.curated import CATEGORY_SUMMARY, VENDOR_SUMMARY

# Vendor names are truncated to this many characters to fit on a chart axis.
LABEL_LENGTH = 28

DRILLDOWN_COLUMNS = (
    "VendorName",
    "Brand",
    "Classification",
    "Revenue",
    "PurchaseCost",
    "AdjustedProfit",
    "InventoryAtRisk",
    "AvgLeadDays",
)


def top_vendors(summary: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` vendors sorted by `order_by`, numbered in RowOrder."""
    return top_rows(summary, [*order_by, *VENDOR_SUMMARY.order], limit)


def overview_panel(summary: DataFrame, measure: str, limit: int = 10) -> DataFrame:
    """Return bar chart data for the top vendors by `measure`, in millions and in ascending order."""
    top_df = top_rows(
        top_vendors(summary, [f"-{measure}"], limit), ["-RowOrder"], limit
    )
    return top_df.select(
        "RowOrder", "VendorName", (col(measure) / 1e6).alias("ValueMillions")
    )


def top_spend_vendors(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return bar chart data for the top vendors by procurement spend."""
    return _labelled_bars(summary, "PurchaseCost", limit)


def top_inventory_exposure(summary: DataFrame, limit: int = 12) -> DataFrame:
    """Return bar chart data for the top vendors by inventory at risk."""
    return _labelled_bars(summary, "InventoryAtRisk", limit)


def top_ranked_vendors(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top vendors by score, with the underlying metrics."""
    return top_vendors(summary, ["PerformanceRank"], limit).select(
        "VendorName",
        "PerformanceRank",
        "PerformanceScore",
        "AdjustedProfit",
        "AdjustedMarginPct",
        "StockTurnover",
        "PerformanceTier",
        "RowOrder",
    )


def purchase_sales_mismatch(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the vendors whose purchases most exceed sales, ranked by inventory at risk, then unsold quantity."""
    return top_vendors(summary, ["-InventoryAtRisk", "-UnsoldQuantity"], limit).select(
        "VendorName",
        "PurchaseQuantity",
        "SalesQuantity",
        "UnsoldQuantity",
        "InventoryAtRisk",
        "SalesToPurchaseRatio",
        "RowOrder",
    )


def lead_time_vs_margin(summary: DataFrame) -> DataFrame:
    """Return scatter plot data for vendor lead time vs. margin, with revenue for size and tier for colour."""
    return summary.select(
        "VendorNumber", "AvgLeadDays", "AdjustedMarginPct", "Revenue", "PerformanceTier"
    )


def category_profit_pools(categories: DataFrame) -> DataFrame:
    """Return bar chart data for revenue and profit per product class, most profitable first."""
    profit_df = categories.select("Classification", "Revenue", "AdjustedProfit")
    return number_sorted_rows(profit_df.orderBy(*sort_order(*CATEGORY_SUMMARY.order)))


def cost_efficiency_matrix(summary: DataFrame) -> DataFrame:
    """Return each vendor's spend share and margin, with the medians that define the quadrants."""
    axis_cols = ["CostSharePct", "AdjustedMarginPct"]
    points_df = summary.select("VendorNumber", *axis_cols, "Revenue", "PerformanceTier")
    return with_group_stats(points_df, medians(summary, axis_cols))


def action_playbook(summary: DataFrame) -> DataFrame:
    """Flag the recommended actions for each vendor: protect, renegotiate or reduce exposure.

    Protect vendors in the top tier. Renegotiate where spend is above its median and margin is below its median.
    Reduce exposure where both inventory at risk and lead time are above their medians.
    """

    def is_above_median(metric: str) -> Column:
        return col(metric) > col(f"Median{metric}")

    medians_df = medians(
        summary, ["CostSharePct", "AdjustedMarginPct", "InventoryAtRisk", "AvgLeadDays"]
    )
    is_low_margin = col("AdjustedMarginPct") < col("MedianAdjustedMarginPct")
    return with_group_stats(summary, medians_df).select(
        "VendorNumber",
        "VendorName",
        "PerformanceTier",
        (col("PerformanceTier") == HIGH_IMPACT).alias("Protect"),
        (is_above_median("CostSharePct") & is_low_margin).alias("Renegotiate"),
        (is_above_median("InventoryAtRisk") & is_above_median("AvgLeadDays")).alias(
            "ReduceExposure"
        ),
    )


def weak_vendor_brands(
    brands: DataFrame, summary: DataFrame, num_vendors: int = 5
) -> DataFrame:
    """Return all brand rows of the least profitable vendors."""
    # At most `num_vendors` rows, so the broadcast is bounded.
    bottom_vendors = broadcast(
        top_vendors(summary, ["AdjustedProfit"], num_vendors).select("VendorNumber")
    )
    matched_df = lookup(brands, bottom_vendors, ["VendorNumber"], "left_semi")
    return cast_for_output(matched_df, "VendorNumber", *DRILLDOWN_COLUMNS)


def weak_brand_drilldown(
    brands: DataFrame, summary: DataFrame, num_vendors: int = 5, limit: int = 20
) -> DataFrame:
    """Return the first `limit` rows of `weak_vendor_brands`, sorted by vendor, then ascending profit."""
    order_by = ["VendorNumber", "AdjustedProfit", "Brand", "Classification"]
    return top_rows(
        weak_vendor_brands(brands, summary, num_vendors), order_by, limit
    ).drop("VendorNumber")


def _labelled_bars(summary: DataFrame, measure: str, limit: int) -> DataFrame:
    label = substring("VendorName", 1, LABEL_LENGTH).alias("label")
    return top_vendors(summary, [f"-{measure}"], limit).select(
        "VendorNumber", label, measure, "RowOrder"
    )
