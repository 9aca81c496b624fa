"""Commercial risk scoring, watchlist reasons and the vendor watchlist."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.operators.joins import with_group_stats
from tallyhouse.operators.ordering import top_rows
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.rules import CRITICAL, WATCHLIST, Rules
from tallyhouse.sources.curated import VENDOR_WATCHLIST


def risk_thresholds(
    vendors_df: DataFrame, rules: Rules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the HighStock and HeavyStock thresholds as quantiles of vendor inventory at risk."""
    quantiles = {
        "HighStock": rules.high_stock_quantile,
        "HeavyStock": rules.heavy_stock_quantile,
    }
    return exact_quantiles(
        vendors_df, "InventoryAtRisk", quantiles, ["VendorNumber"], group_cols
    )


def risk_score(rules: Rules) -> Column:
    """Sum the points for all risk factors that apply to a vendor."""
    risk_factors = [
        (col("AdjustedProfit") < 0, rules.loss_points),
        (col("PerformanceTier") == CRITICAL, rules.critical_tier_points),
        (col("InventoryAtRisk") >= col("HeavyStock"), rules.heavy_stock_points),
        (col("SellThroughRate") < rules.healthy_sell_through, rules.slow_sales_points),
    ]
    return sum(
        when(condition, points).otherwise(0) for condition, points in risk_factors
    ).cast("bigint")


def watchlist_reason() -> Column:
    """Return the highest-priority watchlist reason that applies to a vendor."""
    return (
        when(col("AdjustedProfit") < 0, "Negative adjusted profit")
        .when(col("InventoryAtRisk") >= col("HighStock"), "High inventory at risk")
        .when(col("PerformanceTier").isin(CRITICAL, WATCHLIST), "Low performance tier")
        .otherwise("Monitor")
    )


def with_risk(
    scored_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Rules,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the `risk_thresholds` columns, RiskScore and WatchlistReason to scored vendors."""
    risk_cols = {"RiskScore": risk_score(rules), "WatchlistReason": watchlist_reason()}
    return with_group_stats(scored_df, thresholds_df, group_cols).withColumns(risk_cols)


def watchlist(
    risk_df: DataFrame, rules: Rules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-risk vendors with a positive RiskScore, numbered by RowOrder."""
    flagged_df = risk_df.filter(col("RiskScore") > 0)
    return top_rows(
        flagged_df, VENDOR_WATCHLIST.order, rules.watchlist_size, group_cols
    )
