from collections import Counter

import numpy as np
import pytest

from tallyhouse import Portfolio
from tallyhouse.functions.parsing import to_class, to_month
from tallyhouse.sketches import estimates, queries
from tallyhouse.sources.feeds import read_feed
from tests.helpers import frame, settings


def assert_near_percentile(row, values):
    quantile = row.Percentile / 100
    assert row.RowCount == len(values)
    assert (values < row.Threshold).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= row.Threshold).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_risk_thresholds_at_vendor_and_brand_grain(spark, awkward):
    portfolio = Portfolio.from_parquet(spark, awkward)
    dfs_by_grain = {"vendor": portfolio.vendors, "brand": portfolio.brands}
    rows = queries.approx_risk_thresholds(spark, awkward).collect()
    assert len(rows) == 4
    for row in rows:
        assert_near_percentile(
            row,
            np.array(
                dfs_by_grain[row.Grain].select("InventoryAtRisk").collect(), float
            ),
        )


def test_risk_thresholds_stay_accurate_beyond_sketch_capacity(spark):
    values = np.random.default_rng(1).lognormal(size=200_000)
    values[::3] = 0
    for row in estimates.risk_thresholds(
        frame(spark, InventoryAtRisk=values).repartition(16)
    ).collect():
        assert_near_percentile(row, values)


@pytest.mark.parametrize("feeds", ["trading_year", "awkward"])
def test_approx_category_reach_is_close_to_exact_distinct_counts(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    columns = [to_class("Classification"), to_month("SalesDate"), "VendorNo", "Brand"]
    lines = [
        line
        for line in read_feed(spark, folder, "retail_sales").select(*columns).collect()
        if line[1]
    ]
    rows = queries.approx_category_reach(spark, folder).collect()
    assert {row[:2]: row.LineCount for row in rows} == Counter(
        line[:2] for line in lines
    )
    for row in rows:
        cumulative_lines = [
            line for line in lines if line[0] == row[0] and line[1] <= row[1]
        ]
        windows = [
            line for line in cumulative_lines if line[1] == row[1]
        ], cumulative_lines
        exact_counts = [
            len({line[index] for line in window} - {None})
            for window in windows
            for index in (2, 3)
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_category_reach_is_unaffected_by_duplicates_or_partitioning(spark):
    sales_df = spark.range(9_000, numPartitions=1).selectExpr(
        "id AS Brand",
        "id % 2500 AS VendorNo",
        "'1' AS Classification",
        "IF(id < 6000, '2025-01-01', '2025-02-01') AS SalesDate",
    )
    input_dfs = [sales_df, sales_df.union(sales_df), sales_df.repartition(7)]
    reach_dfs = [
        estimates.estimate_category_reach(estimates.reach_summaries(df)).drop(
            "LineCount"
        )
        for df in input_dfs
    ]
    first, *others = [sorted(reach_df.collect()) for reach_df in reach_dfs]
    assert others == [first, first]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    brands = [*np.random.default_rng(2).zipf(1.1, 300_000).tolist(), None]
    counts = Counter(brands[:-1])
    assert len(counts) > 5 * estimates.TRACKED_BRANDS
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = estimates.heavy_hitter_brands(
            frame(spark, Brand=brands).repartition(5)
        ).collect()
    assert {brand for brand, line_count in counts.items() if line_count > 600} <= {
        row.Brand for row in rows
    }
    for row in rows:
        assert row.TotalLines == 300_000
        assert 300 <= counts[row.Brand] <= row.EstimatedLines <= counts[row.Brand] + 300
