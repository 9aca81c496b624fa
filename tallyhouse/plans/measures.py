"""Ratio definitions shared by the brand, vendor and class grains.

Each ratio is computed from the sums at its own grain, never by averaging finer-grained ratios, and is
0 unless its denominator is positive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.functions.arithmetic import (
    PRORATED_TYPE,
    TOTAL_TYPE,
    exact_sum,
    to_split_decimal,
    percent,
    ratio,
    sum_split_decimals,
)

# Measures that need more than the four decimal places used for amounts.
HIGH_PRECISION_MEASURES = ("AllocatedFreight", "AdjustedProfit")


def totals(*measure_cols: str) -> list[Column]:
    """Return an exact sum expression per measure, aliased to its name. All are decimals except InventoryAtRisk."""

    def sum_measure(name: str) -> Column:
        if name == "InventoryAtRisk":
            return sum_split_decimals(to_split_decimal(name))
        return exact_sum(
            name, PRORATED_TYPE if name in HIGH_PRECISION_MEASURES else TOTAL_TYPE
        )

    return [sum_measure(name).alias(name) for name in measure_cols]


def margins() -> dict[str, Column]:
    """Return profit before and after freight as a percentage of revenue."""
    return {
        "GrossMarginPct": percent("GrossProfit", "Revenue"),
        "AdjustedMarginPct": percent("AdjustedProfit", "Revenue"),
    }


def turnover_ratios() -> dict[str, Column]:
    """Return units sold per unit purchased and revenue per dollar spent."""
    return {
        "StockTurnover": ratio("SalesQuantity", "PurchaseQuantity"),
        "SalesToPurchaseRatio": ratio("Revenue", "PurchaseCost"),
    }


def sell_through() -> dict[str, Column]:
    """Return units sold as a fraction of beginning inventory plus purchases. The rate may exceed 1."""
    available_units = col("BeginningInventoryUnits") + col("PurchaseQuantity")
    return {"SellThroughRate": ratio("SalesQuantity", available_units)}


def weighted_lead_time(
    sum_col: str = "LeadDaySum", count_col: str = "LeadDayCount"
) -> dict[str, Column]:
    """Return mean lead time, giving equal weight to every purchase line with a non-null lead time."""
    return {"AvgLeadDays": ratio(sum_col, count_col)}
