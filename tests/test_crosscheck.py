"""Compare each query expressible in plain SQL with its reference statement and inspect its physical plan."""

import re
from functools import cache

import pytest

from tallyhouse import Portfolio, crosscheck
from tallyhouse.cli import discover_queries
from tallyhouse.sources.curated import CURATED_TABLES
from tests.helpers import get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if name in crosscheck.find_statement_files()
]
ORDERED_QUERIES = [layout.name for layout in CURATED_TABLES]
# The reference SQL for these queries discovers columns from rows, so it cannot validate empty feeds.
QUERIES_REQUIRING_ROWS = ["feed_quality_report", "catalog_publish"]
UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


@pytest.fixture(scope="module", autouse=True)
def shared_stages():
    """Cache the portfolio per input directory so queries reuse the scorecard stages instead of rebuilding them."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Portfolio, "from_parquet", cache(Portfolio.from_parquet))
        yield


@pytest.fixture
def stage_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame checkpointed during a test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize(
    "name, unread",
    [
        (
            "allocate_freight",
            ["VendorName", "Description", "PODate", "SalesQuantity", "ExciseTax"],
        ),
        ("vendor_brand_performance", ["Store", "SalesDate", "InvoiceDate"]),
    ],
)
def test_unused_feed_columns_are_pruned(spark, awkward, name, unread):
    scanned_columns = " ".join(
        re.findall(
            r"FileScan parquet \[(.*?)\]",
            get_physical_plan(QUERIES[name](spark, awkward)),
        )
    )
    assert "SalesDollars" in scanned_columns and not [
        column for column in unread if column in scanned_columns
    ]


def test_vendor_rollup_does_not_expand_fact_rows(spark, awkward):
    assert "Expand" not in get_physical_plan(QUERIES["vendor_rollup"](spark, awkward))


@pytest.mark.parametrize(
    "name, rows",
    [
        ("feed_quality_report", 45),
        ("catalog_publish", 136),
        ("approx_risk_thresholds", 4),
        ("approx_category_reach", 0),
        ("approx_top_brands", 0),
        ("replenishment_plan", 0),
        ("vendor_segments", 0),
        ("lead_time_prediction", 0),
        ("missing_class_prediction", 0),
        ("brand_demand_forecast", 0),
    ],
)
def test_row_count_for_empty_feeds(spark, no_lines, name, rows):
    assert len(QUERIES[name](spark, no_lines).collect()) == rows
