"""Portfolio-level KPIs and distributions, computed from a table with one row per vendor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import TOTAL_TYPE, exact_mean, safe_divide
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.operators.ordering import top_rows
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.totals import combine_totals, values_to_df, union_all
from tallyhouse.plans.measures import totals

PROFILED_METRICS = (
    "PerformanceScore",
    "AdjustedProfit",
    "AdjustedMarginPct",
    "StockTurnover",
    "AvgLeadDays",
    "Revenue",
)

# Maps management snapshot labels to source columns. Despite its label, "Gross Margin %" is net of freight.
SNAPSHOT_METRICS = {
    "Vendor Count": "VendorCount",
    "Total Revenue": "Revenue",
    "Total Purchase Cost": "PurchaseCost",
    "Adjusted Profit": "AdjustedProfit",
    "Gross Margin %": "AdjustedMarginPct",
    "Inventory at Risk": "InventoryAtRisk",
}


def portfolio_totals(vendors: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row of exact totals for money columns and `extra_cols`. The unknown vendor is summed, not counted."""
    totals_df = vendors.agg(
        count("VendorNumber").alias("VendorCount"),
        count_if(col("AdjustedProfit") < 0).alias("LossMakingVendors"),
        *totals(
            "Revenue", "PurchaseCost", "AdjustedProfit", "InventoryAtRisk", *extra_cols
        ),
    )
    return totals_df.withColumn(
        "AdjustedMarginPct", safe_divide("AdjustedProfit", "Revenue", factor=100)
    )


def portfolio_kpis(vendors: DataFrame) -> DataFrame:
    """Return the six dashboard KPIs in one row, rounded to two decimals. The margin is 0 if there is no revenue."""
    return cast_for_output(
        portfolio_totals(vendors).select(
            col("VendorCount").alias("vendor_count"),
            F.round("Revenue", 2).alias("total_revenue"),
            F.round("PurchaseCost", 2).alias("total_cost"),
            F.round("AdjustedProfit", 2).alias("total_adjusted_profit"),
            F.round(coalesce("AdjustedMarginPct", lit(0.0)), 2).alias(
                "adjusted_margin_pct"
            ),
            F.round("InventoryAtRisk", 2).alias("inventory_at_risk"),
        )
    )


def unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into rows of RowOrder (1-based), Label (the column name) and Value."""
    structs = [
        struct(
            lit(index).alias("RowOrder"),
            lit(name).alias("Label"),
            col(name).cast("double").alias("Value"),
        )
        for index, name in enumerate(df.columns, start=1)
    ]
    return cast_for_output(df.select(inline(array(*structs))))


def kpi_snapshot(vendors: DataFrame) -> DataFrame:
    """Return six unrounded KPIs as (Metric, Value) rows. The margin is null if there is no revenue."""
    structs = [
        struct(
            lit(label).alias("Metric"),
            col(column).alias("Value"),
            lit(index).alias("RowOrder"),
        )
        for index, (label, column) in enumerate(SNAPSHOT_METRICS.items(), start=1)
    ]
    return cast_for_output(
        cast_for_output(portfolio_totals(vendors)).select(inline(array(*structs)))
    )


def portfolio_exposure(vendors: DataFrame, reduction_rate: float = 0.10) -> DataFrame:
    """Return inventory exposure, loss-making vendor count and cash freed by cutting exposure by `reduction_rate`."""
    released_capital = col("InventoryAtRisk") * reduction_rate
    exposure = portfolio_totals(vendors, "EndingInventoryUnits").withColumn(
        "WorkingCapitalRelease", released_capital
    )
    return cast_for_output(
        exposure,
        "EndingInventoryUnits",
        "InventoryAtRisk",
        "LossMakingVendors",
        "WorkingCapitalRelease",
    )


def concentration(
    vendors: DataFrame,
    measures: Sequence[str] = ("PurchaseCost", "Revenue"),
    largest: int = 10,
) -> DataFrame:
    """Compute the portfolio share of the top `largest` vendors, ranked separately for each measure."""
    unpivoted_df = vendors.unpivot([], list(measures), "Measure", "Value")
    unpivoted_df = unpivoted_df.withColumn("Value", col("Value").cast(TOTAL_TYPE))
    dfs = [
        values_to_df(vendors.sparkSession, "Measure", measures),
        top_rows(unpivoted_df, ["-Value"], largest, ["Measure"]).selectExpr(
            "Measure", "Value AS TopTotal"
        ),
        unpivoted_df.withColumnRenamed("Value", "PortfolioTotal"),
    ]
    totals_df = combine_totals(dfs, ["Measure"])
    return cast_for_output(
        totals_df.withColumn(
            "SharePct", safe_divide("TopTotal", "PortfolioTotal", factor=100)
        )
    )


def metric_profile(
    vendors: DataFrame, metrics: Sequence[str] = PROFILED_METRICS
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each metric of a materialized vendor table."""
    unpivoted_df = vendors.unpivot("VendorNumber", list(metrics), "Metric", "Value")
    stats_df = (
        union_all([unpivoted_df, values_to_df(vendors.sparkSession, "Metric", metrics)])
        .groupBy("Metric")
        .agg(
            count("Value").alias("ValueCount"),
            exact_mean("Value").alias("Mean"),
            stddev_samp("Value").alias("StdDev"),
            F.min("Value").alias("Minimum"),
            F.max("Value").alias("Maximum"),
        )
    )
    quartiles = {"P25": 0.25, "P50": 0.5, "P75": 0.75}
    quartiles_df = exact_quantiles(
        unpivoted_df, "Value", quartiles, ["VendorNumber"], ["Metric"]
    )
    return stats_df.join(quartiles_df, "Metric", "left").select(
        "Metric", "ValueCount", "Mean", "StdDev", "Minimum", *quartiles, "Maximum"
    )


def medians(vendors: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row with the exact median of each metric of a materialized vendor table, as `Median<metric>`."""
    unpivoted_df = vendors.unpivot("VendorNumber", list(metrics), "Metric", "Value")
    medians_df = exact_quantiles(
        unpivoted_df, "Value", {"Median": 0.5}, ["VendorNumber"], ["Metric"]
    )
    return medians_df.agg(
        *[
            F.max(when(col("Metric") == name, col("Median"))).alias(f"Median{name}")
            for name in metrics
        ]
    )
