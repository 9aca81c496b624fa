"""Test the scorecard rules on datasets small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallyhouse import Feeds, Metric, Portfolio, Rules
from tallyhouse.plans import rollups, scoring
from tallyhouse.sources import curated
from tests.comparison import assert_same_rows
from tests.feeds import records, write_feeds
from tests.helpers import frame, rows_moved, settings


@pytest.fixture(scope="module")
def portfolio(spark, worked_example):
    return Portfolio.from_parquet(spark, worked_example)


def collect_curated_rows(portfolio, layout, columns):
    return layout.arrange(portfolio.table(layout)).select(*columns.split()).collect()


def test_brand_fact(portfolio):
    columns = "VendorNumber Brand AllocatedFreight AdjustedProfit AvgLeadDays UnsoldQuantity InventoryAtRisk SellThroughRate"
    assert collect_curated_rows(portfolio, curated.BRAND_PERFORMANCE, columns) == [
        # The receipt dated before its order is excluded from the average lead time.
        (1, 10, 30, 270, 4, 6, 90, 0.6),
        # With no purchase spend, no freight is allocated and stock is valued at the list price.
        (3, 12, 0, 40, 0, 3, 21, 0.4),
        # The nine units in the inventory count are excluded because the brand has no price record.
        (1, 11, 10, -60, 0, 3, 60, 0.4),
        # The same six units are also attributed to the second vendor of brand 10.
        (2, 10, 8, -88, 10, 6, 120, 0),
    ]


def test_labels_and_counts(portfolio):
    assert collect_curated_rows(
        portfolio,
        curated.BRAND_PERFORMANCE,
        "VendorName PurchaseLineCount InvoiceCount VolumeML",
    ) == [
        ("Acme", 2, 1, 750),
        ("Unknown", 0, 1, 330),
        ("Acme", 0, 1, 0),
        ("Bolt", 1, 1, 0),
    ]


def test_scores(portfolio):
    columns = (
        "VendorNumber InvoiceCount PerformanceScore PerformanceRank PerformanceTier"
    )
    assert collect_curated_rows(portfolio, curated.VENDOR_SUMMARY, columns) == [
        (1, 1, 265 / 3, 1, "High Impact"),
        (3, 1, 227.5 / 3, 2, "Stable"),
        (2, 1, 107.5 / 3, 3, "Watchlist"),
    ]


def test_watchlist(portfolio):
    assert portfolio.thresholds.collect() == [(135, 144)]
    assert collect_curated_rows(
        portfolio, curated.VENDOR_WATCHLIST, "VendorNumber RiskScore WatchlistReason"
    ) == [
        (2, 4, "Negative adjusted profit"),
        (1, 3, "High inventory at risk"),
        (3, 1, "Monitor"),
    ]


def test_empty_tier_is_sorted_last(portfolio):
    tiers = collect_curated_rows(
        portfolio,
        curated.TIER_SUMMARY,
        "PerformanceTier VendorCount Revenue AveragePerformanceScore",
    )
    assert [tier[0] for tier in tiers] == [
        "High Impact",
        "Stable",
        "Watchlist",
        "Critical",
    ]
    assert tiers[-1] == ("Critical", 0, 0, None)


def test_custom_rules_are_applied(portfolio):
    rules = Rules(
        metrics=(Metric("Revenue", "RevenuePercentile", 1),),
        tier_edges=(40, 50, 70),
        watchlist_size=1,
    )
    rescored = Portfolio(portfolio.brands, rules)
    assert collect_curated_rows(
        rescored,
        curated.VENDOR_WATCHLIST,
        "VendorNumber PerformanceScore PerformanceTier RiskScore",
    ) == [(2, 100 / 3, "Critical", 6)]


@pytest.mark.parametrize(
    "change",
    [
        {"metrics": ()},
        {"metrics": (Metric("Revenue", "RevenuePercentile", 0.5),)},
        {"tier_edges": (60, 35, 80)},
        {"tier_edges": (35, 60)},
        {"heavy_stock_quantile": 90},
    ],
)
def test_invalid_rules_are_rejected(change):
    with pytest.raises(ValueError):
        Rules(**change)


def test_boundary_score_falls_in_lower_tier(spark):
    scores_df = frame(spark, score=[35.0, 35.001, 60.0, 80.0, 100.0])
    tiers = scores_df.select(
        scoring.performance_tier(col("score"), Rules().tier_edges)
    ).collect()
    assert [tier for (tier,) in tiers] == [
        "Critical",
        "Watchlist",
        "Watchlist",
        "Stable",
        "High Impact",
    ]


def test_single_vendor_with_null_id_is_scored(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        purchases=[{"Quantity": 10, "Dollars": 50}],
        retail_sales=[{"SalesQuantity": 9, "SalesDollars": 50}],
        vendor_invoice=[{"Freight": 5}],
    )
    columns = "VendorNumber BrandCount AllocatedFreight PerformanceScore PerformanceRank RiskScore"
    # Zero profit and a sell-through of exactly 0.9 add no risk points; the sole vendor's stock equals the threshold.
    watchlist = collect_curated_rows(
        Portfolio.from_parquet(spark, folder), curated.VENDOR_WATCHLIST, columns
    )
    assert watchlist == [(None, 0, 0, 100, 1, 2)]


def test_mathematically_equal_vendors_tie(spark, tmp_path):
    # In floating point, 3 * 0.1 != 0.3, and thirds of freight or stock value do not sum to the exact total.
    split_purchases = [(1, brand, 3, 0.1) for brand in (1, 2, 3)]
    folder = write_feeds(
        tmp_path,
        purchases=records(
            "VendorNumber Brand Quantity Dollars", *split_purchases, (2, 4, 9, 0.3)
        ),
        retail_sales=records(
            "VendorNo Brand SalesQuantity SalesDollars",
            (1, 1, 2, 0.1),
            (1, 2, 2, 0.2),
            (1, 3, 2, 1),
            (2, 4, 6, 1.3),
        ),
        vendor_invoice=records("VendorNumber Freight", (1, 1), (2, 0.7), (2, 0.3)),
    )
    columns = (
        "AdjustedProfit InventoryAtRisk PerformanceScore PerformanceRank RiskScore"
    )
    watchlist = collect_curated_rows(
        Portfolio.from_parquet(spark, folder), curated.VENDOR_WATCHLIST, columns
    )
    assert watchlist == [(0, 0.1, 75, 1, 3)] * 2


def test_vendor_name_comes_from_top_ranked_brand_row(spark, tmp_path):
    sales = records(
        "VendorNo VendorName Brand SalesDollars",
        (1, "less revenue", 1, 5),
        (1, "most revenue", 2, 9),
        (2, "no brand", None, 5),
        (2, "higher brand", 4, 5),
        (2, "lowest brand", 3, 5),
        (3, "most profit", 6, 5),
        (3, "less profit", 5, 5),
    )
    purchases = [
        {"VendorNumber": 3, "VendorName": "less profit", "Brand": 5, "Dollars": 1}
    ]
    vendors_df = Portfolio.from_parquet(
        spark, write_feeds(tmp_path, retail_sales=sales, purchases=purchases)
    ).vendors
    names = dict(vendors_df.select("VendorNumber", "VendorName").collect())
    assert names == {1: "most revenue", 2: "lowest brand", 3: "most profit"}


def test_published_fact_rollup_matches_full_precision_rollup(spark, awkward):
    brands_df = Portfolio.from_parquet(spark, awkward).brands
    published_df = curated.BRAND_PERFORMANCE.conform(brands_df)
    assert_same_rows(
        rollups.vendor_rollup(published_df).collect(),
        rollups.vendor_rollup(brands_df).collect(),
    )


def test_summary_is_identical_across_partitioning_and_join_strategies(
    spark, trading_year
):
    def collect_summary(feeds):
        return curated.VENDOR_SUMMARY.arrange(
            Portfolio.from_feeds(feeds).ranked
        ).collect()

    feeds = Feeds.from_parquet(spark, trading_year)
    expected = collect_summary(feeds)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        assert (
            collect_summary(
                Feeds(**{feed: df.repartition(5) for feed, df in feeds.items()})
            )
            == expected
        )


def test_scores_are_unchanged_after_executor_storage_loss(spark, awkward):
    ranked_df = curated.VENDOR_SUMMARY.arrange(
        Portfolio.from_parquet(spark, awkward).ranked
    )
    expected = ranked_df.collect()
    sc = spark.sparkContext._jsc.sc()
    assert sc.getPersistentRDDs().isEmpty()
    # Unregister the executor's shuffle outputs, as Spark does when an executor is lost.
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    assert ranked_df.collect() == expected


def test_materialized_fact_rollup_avoids_shuffling_brand_level_amounts(
    spark, trading_year
):
    materialized = Portfolio.from_parquet(spark, trading_year).materialized()
    with rows_moved(spark) as baseline_metrics:
        expected = rollups.vendor_rollup(materialized.brands).collect()
    with rows_moved(spark) as optimized_metrics:
        actual = materialized.rollup.collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        0 < optimized_metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 2
    )
