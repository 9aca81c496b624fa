"""What-if analysis of the scorecard with alternative weights, inventory matching, costing or cutoff dates."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import PRORATED_TYPE, exact_sum, percent
from tallyhouse.functions.parsing import to_month
from tallyhouse.operators.ordering import with_month_streak
from tallyhouse.operators.ranking import with_dense_rank
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans import brands, ledger, measures, risk, scoring
from tallyhouse.plans.ledger import BRAND_KEY, NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import STANDARD_RULES, Metric, Rules
from tallyhouse.sources.feeds import BOOKING_DATE_COLUMNS, Feeds
from tallyhouse.workspace import materialize


def weight_sensitivity(ranks: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Recompute each vendor's score, rank and tier from `Portfolio.ranks`, leaving out one metric at a time."""

    def score_without_metric(dropped_metric: Metric) -> Column:
        score = scoring.performance_score(
            [metric for metric in rules.metrics if metric != dropped_metric]
        )
        return struct(
            lit(dropped_metric.column).alias("DroppedMetric"),
            score.alias("ScenarioScore"),
        )

    scenarios = materialize(ranks).select(
        "VendorNumber",
        scoring.performance_score(rules.metrics).alias("PerformanceScore"),
        inline(array(*map(score_without_metric, rules.metrics))),
    )
    scenario_tier = scoring.performance_tier(col("ScenarioScore"), rules.tier_edges)
    baseline_tier = scoring.performance_tier(col("PerformanceScore"), rules.tier_edges)
    ranked_df = with_dense_rank(
        scenarios, "ScenarioRank", "ScenarioScore", ["VendorNumber"], ["DroppedMetric"]
    )
    return ranked_df.select(
        "VendorNumber",
        "DroppedMetric",
        "ScenarioScore",
        "ScenarioRank",
        scenario_tier.alias("ScenarioTier"),
        (scenario_tier != baseline_tier).alias("TierChanged"),
    )


def stock_match_comparison(feeds: Feeds, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compare each vendor's inventory and score under baseline matching and matching on transaction description.

    Description matching needs no price-list entry. Its results are in the columns prefixed `Resolved`.
    """
    baseline_df = materialize(
        brands.join_totals(brands.reduce_feeds(feeds, ["Description"]))
    )
    inventory = ledger.inventory_snapshots(feeds.begin_inventory, feeds.end_inventory)
    resolved_df = brands.with_inventory(
        baseline_df.drop(*ledger.STOCK_MEASURES), inventory
    )
    union_df = union_all(
        [
            baseline_df.withColumn("Resolved", lit(False)),
            resolved_df.withColumn("Resolved", lit(True)),
        ]
    )
    portfolios = Portfolio(
        brands.brand_performance(union_df, ["Resolved"]), rules, ["Resolved"]
    )

    comparison_cols = (
        "EndingInventoryUnits",
        "InventoryAtRisk",
        "PerformanceScore",
        "PerformanceTier",
    )
    conditions_by_prefix = {"": ~col("Resolved"), "Resolved": col("Resolved")}
    pivot_aggs = [
        F.max(when(condition, col(name))).alias(prefix + name)
        for prefix, condition in conditions_by_prefix.items()
        for name in comparison_cols
    ]
    return portfolios.scored.groupBy("VendorNumber").agg(*pivot_aggs)


def profit_on_goods_sold(fact_df: DataFrame) -> DataFrame:
    """Compute each vendor's profit after cost of goods sold, freight and excise tax.

    The scorecard expenses all purchases, so an inventory build-up looks like a loss and a drawdown like a
    gain. UncostedRevenue comes from brands with neither a cost nor a list price, and overstates the profit.
    """
    unit_cost = when(col("AvgUnitCost") > 0, col("AvgUnitCost")).otherwise(
        col("ReferencePurchasePrice")
    )
    vendors = fact_df.groupBy("VendorNumber").agg(
        *measures.totals("Revenue", "AllocatedFreight", "ExciseTax", "AdjustedProfit"),
        exact_sum(col("SalesQuantity") * unit_cost).alias("CostOfGoodsSold"),
        exact_sum(when(unit_cost <= 0, col("Revenue"))).alias("UncostedRevenue"),
    )
    net_revenue = (col("Revenue") - col("ExciseTax")).cast(PRORATED_TYPE)
    profit = net_revenue - col("CostOfGoodsSold") - col("AllocatedFreight")
    return vendors.withColumns(
        {"TradingProfit": profit, "TradingMarginPct": percent(profit, "Revenue")}
    )


def monthly_portfolios(
    feeds: Feeds, year: int, rules: Rules = STANDARD_RULES
) -> Portfolio:
    """Build a month-end portfolio snapshot for each ReviewMonth of `year`, without vendor names.

    Line items are assigned by booking date, even if they arrived late, and undated ones are excluded. There is
    no mid-year ending inventory, so unsold units are purchases minus sales. Line items are pre-aggregated by
    month once, and only those totals are replicated to later review months.
    """
    group_cols = ["ReviewMonth"]
    months = [dt.date(year, month, 1) for month in range(1, 13)]

    def compute_running_totals(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Repartition by key first so the exploded rows are aggregated without another shuffle.
        exploded_df = monthly_df.repartition(*keys).withColumn(
            "ReviewMonth", explode(lit(months))
        )
        return combine_totals(
            [exploded_df.filter("Month <= ReviewMonth").drop("Month")],
            [*group_cols, *keys],
        )

    feeds_with_month = {
        feed: getattr(feeds, feed).withColumn(
            "Month", coalesce(to_month(date_col), lit(dt.date.max))
        )
        for feed, date_col in BOOKING_DATE_COLUMNS.items()
    }
    interim_feeds = replace(
        feeds,
        **feeds_with_month,
        end_inventory=feeds.begin_inventory.filter(lit(False)),
    )
    trade_totals, price_list, freight = brands.reduce_feeds(
        interim_feeds, NO_LABELS, ["Month"]
    )
    # Distinct counts are not additive across months.
    freight = compute_running_totals(freight.drop("InvoiceCount"), ["VendorNumber"])
    joined_df = brands.join_totals(
        brands.FeedTotals(
            compute_running_totals(trade_totals, BRAND_KEY), price_list, freight
        ),
        group_cols,
    )
    return Portfolio(brands.brand_performance(joined_df, group_cols), rules, group_cols)


def monthly_watchlist(portfolios: Portfolio) -> DataFrame:
    """Build each month's watchlist from `monthly_portfolios`, with each vendor's consecutive months on the list."""
    watchlist_df = risk.watchlist(
        portfolios.assess(portfolios.scored), portfolios.rules, portfolios.within
    )
    return with_month_streak(
        watchlist_df, "MonthsListed", ["VendorNumber"], "ReviewMonth", lit(True)
    ).select(
        "ReviewMonth",
        "VendorNumber",
        "RowOrder",
        "PerformanceTier",
        "AdjustedProfit",
        "InventoryAtRisk",
        "RiskScore",
        "WatchlistReason",
        "MonthsListed",
    )


def tier_migration(portfolios: Portfolio) -> DataFrame:
    """Aggregate vendor count and revenue for each month-over-month tier transition in `monthly_portfolios`.

    FromTier is null for vendors in their first month. The unknown vendor counts as one vendor.
    """
    previous_tier = lag("PerformanceTier").over(
        Window.partitionBy("VendorNumber").orderBy("ReviewMonth")
    )
    transitions = portfolios.scored.withColumns(
        {"FromTier": previous_tier, "ToTier": col("PerformanceTier")}
    )
    return transitions.groupBy("ReviewMonth", "FromTier", "ToTier").agg(
        count("*").alias("Vendors"), *measures.totals("Revenue")
    )
