"""Streaming job tests. Jobs restart after each new input file, so the tests also cover checkpoint recovery."""

import datetime as dt
import os
import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Feeds, Portfolio, cli
from tallyhouse.plans import ledger
from tallyhouse.sources.feeds import BOOKING_DATE_COLUMNS, read_feed, read_feed_stream
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming import controls, scorecard, totals
from tests.feeds import edge_case_rows, feed_df, feed_table, records


class Inbox:
    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.job = str(folder / "job")
        for feed in BOOKING_DATE_COLUMNS:
            (folder / feed).mkdir()

    def deliver(self, feed, rows):
        path = self.folder / feed / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(feed_table(feed, rows), path)
        return path

    def stream(self, feed):
        return read_feed_stream(self.spark, str(self.folder), feed)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def edge_case_lines(feed):
    return feed_table(feed, edge_case_rows()[feed]).to_pylist()


@pytest.mark.parametrize("stored_before_crash", [False, True])
def test_sales_totals_match_batch_job_after_crash(
    spark, inbox, awkward, monkeypatch, stored_before_crash
):
    lines = edge_case_lines("retail_sales")
    original_write = StoredTable.write

    def run_stream():
        totals.start_sales_totals(
            inbox.stream("retail_sales"), inbox.job
        ).awaitTermination()

    def failing_write(*args):
        if stored_before_crash:
            original_write(*args)
        raise InterruptedError

    inbox.deliver("retail_sales", lines[100:])
    run_stream()
    inbox.deliver("retail_sales", lines[50:100])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "write", failing_write)
        run_stream()
    inbox.deliver("retail_sales", lines[:50])
    run_stream()
    streaming_rows = totals.read_sales_totals(spark, inbox.job).collect()
    assert sum(row.LineCount for row in streaming_rows) == len(lines)
    batch_rows = ledger.sales_totals(
        read_feed(spark, awkward, "retail_sales")
    ).collect()
    assert {row[:-1] for row in streaming_rows} == set(batch_rows)


def test_processes_new_file_with_old_modification_time(spark, inbox):
    for days_old in (0, 200):
        mtime = (dt.datetime.now() - dt.timedelta(days=days_old)).timestamp()
        os.utime(inbox.deliver("retail_sales", [{"SalesDollars": 1}]), (mtime, mtime))
        totals.start_sales_totals(
            inbox.stream("retail_sales"), inbox.job
        ).awaitTermination()
    assert totals.read_sales_totals(spark, inbox.job).first().LineCount == 2


def test_scorecard_matches_batch_job_when_invoices_arrive_first(spark, inbox, awkward):
    feeds = Feeds.from_parquet(spark, awkward)
    for feed in ["vendor_invoice", "retail_sales", "purchases"]:
        inbox.deliver(feed, edge_case_lines(feed))
        streams = replace(
            feeds, **{name: inbox.stream(name) for name in BOOKING_DATE_COLUMNS}
        )
        scorecard.start_vendor_scorecard(streams, inbox.job).awaitTermination()
    portfolio = Portfolio.from_feeds(feeds)
    expected_df = (
        portfolio.assess(portfolio.ranked)
        .select(*scorecard.SCORECARD_COLUMNS)
        .orderBy("VendorNumber")
    )
    assert (
        scorecard.read_vendor_scorecard(spark, inbox.job)
        .orderBy("VendorNumber")
        .collect()
        == expected_df.collect()
    )


def test_late_purchase_updates_its_week_and_undated_purchases_are_quarantined(
    spark, inbox
):
    batches = [
        [
            (1, "2025-01-01", "2025-01-05 23:59:59", 10),
            (2, None, "2025-12-01", 1),
            (3, "2025-01-01", "pending", 99),
        ],
        [(4, "2024-12-29", "2024-12-30", -3)],
    ]
    for lines in batches:
        inbox.deliver(
            "purchases", records("LineSeq PODate ReceivingDate Dollars", *lines)
        )
        totals.start_weekly_lead_time(
            inbox.stream("purchases"), inbox.job
        ).awaitTermination()
    assert set(totals.read_weekly_lead_time(spark, inbox.job).collect()) == {
        (None, dt.date(2024, 12, 30), 2, 7, 2, 2.5, 4),
        (None, dt.date(2025, 12, 1), 1, 1, 0, 0, None),
    }
    assert [
        row.LineSeq for row in totals.read_undated_purchases(spark, inbox.job).collect()
    ] == [3]


def test_stock_levels(spark, inbox):
    opening_df = feed_df(
        spark,
        "begin_inventory",
        records("Store Brand onHand", (1, 1, 5), (1, 2, 2), (None, 1, 9)),
    )
    lines_by_feed = {
        "retail_sales": records(
            "Store Brand SalesDate SalesQuantity",
            (1, 1, "2025-10-02", 1),
            (1, 1, "2025-12-30", -1),
            (1, 3, "2025-10-01", 4),
            (1, 4, None, 1),
        ),
        "purchases": records(
            "Store Brand ReceivingDate Quantity", (1, 3, "2025-02-01", 6)
        ),
    }
    for feed, lines in lines_by_feed.items():
        inbox.deliver(feed, lines)
        streams = inbox.stream("purchases"), inbox.stream("retail_sales")
        totals.start_stock_levels(opening_df, *streams, inbox.job).awaitTermination()
        # Corrupt the opening inventory to verify that it is not read again after the first batch.
        for part_file in Path(inbox.job).glob("opening/part-*"):
            part_file.write_bytes(b"unreadable")
    assert totals.read_stock_levels(spark, inbox.job, dt.date(2025, 12, 31)).orderBy(
        "Brand"
    ).collect() == [
        (1, 1, 5, None, dt.date(2025, 10, 2), False),
        (1, 2, 2, None, None, True),
        (1, 3, 2, dt.date(2025, 2, 1), dt.date(2025, 10, 1), True),
        (1, 4, -1, None, None, False),
    ]


def test_alerts_only_when_price_exceeds_list_by_more_than_ten_percent(spark, inbox):
    # The mean list price is a third of a dollar, so the alert threshold for 30 units is exactly $11.
    prices_df = feed_df(
        spark,
        "purchase_prices",
        records("Brand PurchasePrice", (1, 1), (1, 0), (1, "x")),
    )
    batches = [
        [(1, 1, 30, 11), (2, 1, 30, 11.0001), (3, 2, 1, 99)],
        [(4, 1, -30, -20), (5, 1, 30, 11.0001)],
    ]
    for lines in batches:
        inbox.deliver("purchases", records("LineSeq Brand Quantity Dollars", *lines))
        controls.start_overprice_alerts(
            inbox.stream("purchases"), prices_df, inbox.job
        ).awaitTermination()
    alerts_df = controls.read_overprice_alerts(spark, inbox.job)
    actual = alerts_df.select(
        "LineSeq", "ReferencePurchasePrice", "ExcessDollars"
    ).collect()
    assert sorted(actual) == [(2, 1 / 3, 1.0001), (5, 1 / 3, 1.0001)]


def test_invoices_match_purchases_regardless_of_arrival_order(spark, inbox):
    def ingest_and_get_matches(feed, date_column, *lines):
        inbox.deliver(
            feed, records(f"LineSeq VendorNumber PONumber {date_column}", *lines)
        )
        streams = inbox.stream("purchases"), inbox.stream("vendor_invoice")
        controls.start_invoice_match(*streams, inbox.job).awaitTermination()
        matches_df = controls.read_invoice_matches(spark, inbox.job).drop(
            "VendorNumber", "PONumber"
        )
        return matches_df.orderBy(*matches_df.columns).collect()

    assert (
        ingest_and_get_matches(
            "vendor_invoice",
            "InvoiceDate",
            (10, 1, 7, "2025-01-01"),
            (11, None, 7, "2025-03-02"),
        )
        == []
    )
    lines = [
        (1, 1, 7, "2025-03-02 23:00:00"),
        (2, 1, 7, "2025-03-03"),
        (3, None, 7, "2025-03-02"),
        (4, 1, 7, ""),
    ]
    assert ingest_and_get_matches("purchases", "ReceivingDate", *lines) == [
        (1, 10, -60),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]
    assert ingest_and_get_matches(
        "vendor_invoice",
        "InvoiceDate",
        (12, 1, 7, "2025-05-02"),
        (13, 1, 7, "2025-05-02"),
    ) == [
        (1, 10, -60),
        (2, 12, 60),
        (2, 13, 60),
        (3, None, None),
        (4, None, None),
    ]


def test_invoice_match_prunes_month_partitions_outside_match_window(spark, inbox):
    def process_batch(feed, date_column, *dates):
        inbox.deliver(
            feed,
            records(
                f"VendorNumber PONumber {date_column}", *[(1, 7, day) for day in dates]
            ),
        )
        streams = inbox.stream("purchases"), inbox.stream("vendor_invoice")
        controls.start_invoice_match(*streams, inbox.job).awaitTermination()

    process_batch("vendor_invoice", "InvoiceDate", "2025-03-31", "2025-04-01")
    # Corrupt the March partition so that the batch fails if it is scanned.
    (march_file,) = Path(inbox.job).glob("invoices/*/Month=2025-03-01/part-*")
    march_file.write_bytes(b"unreadable")
    process_batch("purchases", "ReceivingDate", "2025-05-31")
    assert controls.read_invoice_matches(spark, inbox.job).collect() == [
        (1, 2, 1, 7, -60)
    ]


def test_invoice_screening_holds_only_duplicates(spark, inbox):
    batches = [
        [
            (1, 1, 7, "12.50"),
            (2, 1, 7, "+12.5000"),
            (3, 1, 7, "12.51"),
            (4, 1, 7, 0),
            (5, None, 7, 3),
        ],
        [
            (6, 1, 7, "1.25E1"),
            (7, 1, 7, "x"),
            (8, None, 7, 3),
            (9, 1, 7, "12.5"),
            (10, 2, 7, "12.5"),
        ],
    ]
    for lines in batches:
        inbox.deliver(
            "vendor_invoice", records("LineSeq VendorNumber PONumber Dollars", *lines)
        )
        controls.start_invoice_screening(
            inbox.stream("vendor_invoice"), inbox.job
        ).awaitTermination()
    held_df = controls.read_held_invoices(spark, inbox.job).select(
        "LineSeq", "Dollars", "FirstLineSeq", "CopyNumber"
    )
    assert sorted(held_df.collect()) == [
        (line, Decimal("12.5"), 1, copy) for line, copy in [(2, 2), (6, 3), (9, 4)]
    ]
    passed_rows = controls.read_passed_invoices(spark, inbox.job).collect()
    assert sorted(row.LineSeq for row in passed_rows) == [1, 3, 4, 5, 7, 8, 10]


def test_cli_stream_processes_available_data_and_exits(spark, inbox):
    inbox.deliver(
        "retail_sales", records("VendorNo Brand SalesDollars", (1, 1, 2), (1, 1, 3))
    )
    assert cli.main(["stream", "sales_totals", str(inbox.folder), inbox.job]) == 0
    assert totals.read_sales_totals(spark, inbox.job).select(
        "Revenue", "LineCount"
    ).collect() == [(5, 2)]
