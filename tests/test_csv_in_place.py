"""Tests for reading CSV feeds without staging a copy. All records are synthetic; malformed ones are intentional."""

import pytest

from tallyhouse import FeedFormat
from tallyhouse.jobs.delivery import Delivery
from tallyhouse.sources.csv_files import CsvError, read_csv_in_place, write_csv
from tests.helpers import frame, rows_moved, settings
from tests.test_jobs import large_sales_feeds, write_csv_feeds
from tests.test_sources import EDGE_CASE_TEXT, write_parts_with_quoted_records


def sort_by_record_number(rows: list) -> list[tuple]:
    assert len({row.Number for row in rows}) == len(rows)
    return [row[:-1] for row in sorted(rows, key=lambda row: row.Number)]


def test_delivery_without_integer_ids_is_not_copied_or_shuffled(spark, tmp_path):
    feeds_dir = write_csv_feeds(
        tmp_path / "in", large_sales_feeds(), without=["LineSeq"]
    )
    with rows_moved(spark) as row_metrics:
        sales = (
            Delivery(spark, feeds_dir, FeedFormat(number_lines=True, text_ids=True))
            .feeds()
            .retail_sales.collect()
        )
    vendor_names = [
        row.VendorName for row in sorted(sales, key=lambda row: row.LineSeq)
    ]
    assert vendor_names == [
        line["VendorName"] for line in large_sales_feeds()["retail_sales"]
    ]
    assert 0 < row_metrics["shuffled"] + row_metrics["wrote"] < 300


def test_record_numbers_are_stable_when_file_split_settings_change(spark, tmp_path):
    expected = write_parts_with_quoted_records(tmp_path)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = read_csv_in_place(spark, str(tmp_path), "Number")
        initial_rows = df.select("*").collect()
    assert sort_by_record_number(initial_rows) == expected
    assert set(df.select("*").collect()) == set(initial_rows)


def test_read_in_place_preserves_edge_case_text(spark, tmp_path):
    write_csv(
        frame(spark, text=EDGE_CASE_TEXT, again=EDGE_CASE_TEXT).coalesce(1),
        str(tmp_path),
        compressed=True,
    )
    rows = read_csv_in_place(spark, str(tmp_path), "Number").collect()
    assert sort_by_record_number(rows) == [(text, text) for text in EDGE_CASE_TEXT]


@pytest.mark.parametrize(
    "text", ["a,b\r1,2\r3,\r", "\ufeffa,b\r\n1,2\n\r\n3,"], ids=["lone CR", "mixed"]
)
def test_read_in_place_handles_all_line_endings(spark, tmp_path, text):
    (tmp_path / "feed.csv").write_bytes(text.encode())
    assert sort_by_record_number(
        read_csv_in_place(spark, str(tmp_path), "Number").collect()
    ) == [("1", "2"), ("3", None)]


def test_read_in_place_fails_fast_on_malformed_record(spark, tmp_path):
    (tmp_path / "damaged.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(CsvError, match="damaged.csv has a record with too many fields"):
        read_csv_in_place(spark, str(tmp_path))
