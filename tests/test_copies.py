import pytest

from tallyhouse import Feeds
from tallyhouse.audits.quality import repeated_lines
from tallyhouse.jobs.restatement import find_suspect_lines
from tallyhouse.operators import copies
from tests.feeds import write_feeds
from tests.helpers import frame, get_physical_plan, rows_moved, settings


@pytest.fixture
def lines(spark):
    """Return 600 identical lines, two duplicate pairs with colliding hashes, and unique lines."""
    rows = (
        [("x", "x")] * 600
        + [("a", None), (None, "a")] * 2
        + [("a", "")]
        + [(str(n), "y") for n in range(400)]
    )
    first, second = zip(*rows)
    return frame(spark, LineSeq=range(len(rows)), first=first, second=second)


@pytest.mark.parametrize("lines_per_task", [100, 10_000])
def test_find_duplicates_returns_all_but_first_occurrence(lines, lines_per_task):
    duplicates = copies.find_duplicates(lines, lines_per_task).collect()
    assert sorted(row.LineSeq for row in duplicates) == [*range(1, 600), 602, 603]


def test_suspect_lines_are_found_in_one_shuffle(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        purchases=[{"VendorNumber": 1, "Dollars": i % 999} for i in range(1000)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), rows_moved(
        spark
    ) as row_metrics:
        assert find_suspect_lines(Feeds.from_parquet(spark, feeds_dir)).collect() == [
            ("purchases", 1000)
        ]
    assert row_metrics["shuffled"] < 1100


@pytest.mark.parametrize("lines_per_task", [100, 10_000])
def test_duplicate_groups_are_complete_regardless_of_partitioning(
    lines, lines_per_task
):
    groups = (
        copies.summarise_duplicate_groups(lines, lines_per_task)
        .orderBy("FirstLineSeq")
        .collect()
    )
    assert groups == [
        ("x", "x", 0, 599, 600),
        ("a", None, 600, 602, 2),
        (None, "a", 601, 603, 2),
    ]


def test_audit_repartitions_large_split_before_aggregating(spark):
    lines_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id AS LineSeq", "id % 599999 AS VendorNo", "'2' AS Paid"
    )
    duplicates_df = repeated_lines("retail_sales", lines_df, "Paid")
    assert "Aggregate" not in get_physical_plan(duplicates_df).rpartition("Exchange")[2]
    assert duplicates_df.collect() == [("retail_sales", 0, 599_999, 0, 2, 2)]
    assert duplicates_df.rdd.getNumPartitions() > 600_000 / copies.LINES_PER_TASK
