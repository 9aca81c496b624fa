"""Tests for aggregating purchases and sales separately from their label columns. All data is synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, count_if

from tallyhouse import Feeds
from tallyhouse.jobs.refresh import refresh
from tallyhouse.operators.sieve import bloom_prefilter
from tallyhouse.plans import ledger
from tallyhouse.plans.trade import TradeSums
from tallyhouse.sources.curated import BRAND_PERFORMANCE
from tests.feeds import feed_df, records, write_feeds
from tests.helpers import rows_moved


def checked_totals(purchases, sales):
    actual_df = TradeSums.of(purchases, sales).labelled_totals()
    expected_df = ledger.trade_totals(purchases, sales)
    rows = actual_df.orderBy(*ledger.BRAND_KEY).collect()
    assert actual_df.dtypes == expected_df.dtypes
    assert rows == expected_df.orderBy(*ledger.BRAND_KEY).collect()
    return rows


def test_refresh_does_not_shuffle_labels_of_later_lines(spark, tmp_path):
    rng = random.Random(3)
    sales = [
        {"VendorNo": 1, "Brand": i % 2, "Description": rng.randbytes(500).hex()}
        for i in range(2000)
    ]
    feeds = Feeds.from_parquet(spark, write_feeds(tmp_path, retail_sales=sales))
    with rows_moved(spark) as metrics:
        published = refresh(feeds, str(tmp_path / "out"), csv=False)
    descriptions_by_brand = dict(
        published.read(BRAND_PERFORMANCE).select("Brand", "Description").collect()
    )
    assert descriptions_by_brand == {
        line["Brand"]: line["Description"] for line in sales[:2]
    }
    assert 0 < metrics["shuffled_bytes"] < 200_000


def test_trade_sums_match_ledger_totals_on_dirty_feeds(spark, awkward):
    feeds = Feeds.from_parquet(spark, awkward)
    assert checked_totals(feeds.purchases, feeds.retail_sales)


@pytest.mark.parametrize(
    "numbers", [(5, 5, 5, 5), (-(2**63), 2**63 - 1, 0, 0), (None, 9, 4, None)]
)
def test_totals_handle_duplicate_and_null_line_numbers(spark, numbers):
    lines = records(
        "LineSeq VendorName Classification",
        *zip(numbers, "ccba", ["1", "1", " 1", "2"]),
    )
    assert (
        len(
            checked_totals(
                feed_df(spark, "purchases", lines[3:]),
                feed_df(spark, "retail_sales", lines),
            )
        )
        == 2
    )


def test_totals_beyond_bigint_range_do_not_overflow(spark):
    line = {
        "SalesDollars": "99999999999999.9999",
        "ExciseTax": "-99999999999999.9999",
        "SalesQuantity": "0.0001",
    }
    (row,) = checked_totals(
        feed_df(spark, "purchases", []), feed_df(spark, "retail_sales", [line] * 1000)
    )
    assert [row.Revenue, row.ExciseTax, row.SalesQuantity] == [
        Decimal(text) * 1000 for text in line.values()
    ]


@pytest.mark.parametrize(
    "expected, at_most", [(1000, 2000), (0, 100_000)], ids=["sized", "overfull"]
)
def test_bloom_prefilter_has_no_false_negatives(spark, expected, at_most):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id", expected
    )
    match_count, total_count = filtered_df.agg(
        count_if(col("id") % 100 == 0), count("*")
    ).first()
    assert match_count == 1000
    assert total_count <= at_most
