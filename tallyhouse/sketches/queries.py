"""Approximate queries over a folder of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import cast_for_output
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.ledger import NO_LABELS
from tallyhouse.plans.measures import totals
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.sketches import estimates
from tallyhouse.sources.feeds import read_feed
from tallyhouse.workspace import materialize, written_table


def approx_risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 75th and 90th percentiles of inventory at risk, at vendor and brand-row grain."""
    fact_df = Portfolio.from_parquet(spark, folder, NO_LABELS).brands
    brands_df = materialize(fact_df.select("VendorNumber", "InventoryAtRisk"))
    dfs_by_grain = {
        "vendor": brands_df.groupBy("VendorNumber").agg(*totals("InventoryAtRisk")),
        "brand": brands_df,
    }
    threshold_dfs = [
        estimates.risk_thresholds(cast_for_output(df)).select(
            lit(grain).alias("Grain"), "*"
        )
        for grain, df in dfs_by_grain.items()
    ]
    return cast_for_output(union_all(threshold_dfs))


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize sketches per classification and month, then estimate active vendors and brands from them."""
    summaries_df = estimates.reach_summaries(read_feed(spark, folder, "retail_sales"))
    return estimates.estimate_category_reach(written_table(summaries_df, "reach"))


def approx_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return brands with more than 0.2% of all sales lines, with their estimated line counts."""
    return estimates.heavy_hitter_brands(read_feed(spark, folder, "retail_sales"))
