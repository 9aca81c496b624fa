import csv
import datetime as dt
import gzip
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse import FeedFormat, Feeds, Portfolio, cli
from tallyhouse.jobs import queries, sales_months
from tallyhouse.jobs.delivery import Delivery, read_validated_parquet_feeds
from tallyhouse.jobs.increments import BrandFactStore, PurchaseTotalsStore
from tallyhouse.jobs.ingest import ingest_folder
from tallyhouse.jobs.quarantine import load_with_quarantine
from tallyhouse.jobs.refresh import refresh_from_csv, table_totals
from tallyhouse.plans import ledger
from tallyhouse.reports import packs
from tallyhouse.sources import publication
from tallyhouse.sources.catalog import register_table
from tallyhouse.sources.csv_files import CsvError
from tallyhouse.sources.curated import BRAND_PERFORMANCE, CURATED_TABLES, VENDOR_SUMMARY
from tallyhouse.sources.feeds import FEED_COLUMNS, FeedError
from tallyhouse.sources.publication import Publication, publish, read_export
from tests.comparison import assert_same_rows
from tests.feeds import (
    edge_case_rows,
    feed_df,
    feed_table,
    records,
    worked_example_rows,
    write_feeds,
)
from tests.helpers import rows_moved


def write_csv_feeds(folder: Path, feeds: dict, without=()) -> str:
    """Write the feeds as CSV files that mimic an external tool's export."""
    folder.mkdir()
    for feed, rows in feeds.items():
        columns = [name for name in reversed(FEED_COLUMNS[feed]) if name not in without]
        with open(folder / f"{feed}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(feed_table(feed, rows).to_pylist())
    return str(folder)


@pytest.fixture(scope="module")
def expected_tables(spark, awkward):
    tables = Portfolio.from_parquet(spark, awkward).tables()
    return {layout: layout.arrange(df).collect() for layout, df in tables.items()}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("refresh")
    return refresh_from_csv(
        spark,
        write_csv_feeds(folder / "in", edge_case_rows()),
        str(folder / "out"),
        "refreshed",
    )


@pytest.mark.parametrize("layout", CURATED_TABLES, ids=lambda layout: layout.name)
def test_refresh_publishes_matching_csv_exports_and_sql_tables(
    spark, published, expected_tables, layout
):
    assert (
        read_export(spark, layout, published.folder).collect()
        == expected_tables[layout]
    )
    assert_same_rows(
        spark.table(f"refreshed.{layout.name}").collect(), expected_tables[layout]
    )


def test_totals_reconcile_across_all_tables_except_watchlist(published):
    totals_df = table_totals(published).filter("TableName != 'vendor_watchlist'")
    amounts = totals_df.select("Revenue", "AdjustedProfit", "InventoryAtRisk").collect()
    assert_same_rows(amounts, amounts[:1] * 5)


@pytest.mark.parametrize("tables_written", [1, 3, 6])
def test_interrupted_publish_is_not_visible_until_retried(
    spark, published, tmp_path, tables_written
):
    full_tables = {layout: published.read(layout) for layout in CURATED_TABLES}
    namespace = f"restarted_{tables_written}"
    written = []

    def fail_after_n_tables(name, _path):
        written.append(name)
        if len(written) == tables_written:
            raise InterruptedError

    def get_row_counts():
        return [
            spark.table(f"{namespace}.{layout.name}").count()
            for layout in CURATED_TABLES
        ]

    publish(
        {layout: df.limit(1) for layout, df in full_tables.items()},
        str(tmp_path),
        namespace,
    )
    spark.range(2).write.saveAsTable(f"{namespace}.unrelated")
    with pytest.raises(InterruptedError):
        publish(
            full_tables,
            str(tmp_path),
            namespace,
            on_written=fail_after_n_tables,
            tables_at_once=1,
        )
    assert len(written) == tables_written
    assert get_row_counts() == [1] * 6
    assert Publication.latest(spark, str(tmp_path)).read(BRAND_PERFORMANCE).count() == 1

    assert publish(full_tables, str(tmp_path), namespace).version == 2
    assert get_row_counts() == [df.count() for df in full_tables.values()]
    assert get_row_counts() == [
        read_export(spark, layout, str(tmp_path)).count() for layout in CURATED_TABLES
    ]
    assert spark.table(f"{namespace}.unrelated").count() == 2


def test_sql_tables_share_one_complete_version_after_consecutive_crashes(
    spark, published, tmp_path, monkeypatch
):
    def build_tables(row_count):
        return {
            layout: published.read(layout).limit(row_count)
            for layout in (BRAND_PERFORMANCE, VENDOR_SUMMARY)
        }

    def simulate_crash(*_):
        raise InterruptedError

    def register_then_crash(*args):
        register_table(*args)
        if "/parquet/2/" in args[3]:
            simulate_crash()

    publish(build_tables(1), str(tmp_path), "crashed", csv=False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publication, "register_table", register_then_crash)
        publish(build_tables(2), str(tmp_path), "crashed", csv=False)
    assert spark.table(f"crashed.{VENDOR_SUMMARY.name}").count() == 1
    with pytest.raises(InterruptedError):
        publish(
            build_tables(3),
            str(tmp_path),
            "crashed",
            csv=False,
            on_written=simulate_crash,
        )
    assert [
        spark.table(f"crashed.{layout.name}").count() for layout in build_tables(0)
    ] == [2, 2]


def test_publish_fails_before_writing_if_target_is_managed_table(
    spark, published, tmp_path
):
    spark.sql("CREATE NAMESPACE managed")
    spark.range(1).write.saveAsTable(f"managed.{VENDOR_SUMMARY.name}")
    with pytest.raises(FileExistsError, match="managed"):
        publish(
            {VENDOR_SUMMARY: published.read(VENDOR_SUMMARY)},
            str(tmp_path / "out"),
            "managed",
        )
    assert not (tmp_path / "out").exists()


def test_multiline_csv_with_mixed_line_endings_loads_and_malformed_record_fails_refresh(
    spark, tmp_path
):
    folder = write_csv_feeds(tmp_path / "in", dict.fromkeys(FEED_COLUMNS, []))
    text = (
        ",".join(FEED_COLUMNS["retail_sales"])
        + '\r\n0,1,1,"two\nlines",1,Gin,1,,1,10,0\r\n'
    )
    text += "".join(
        f"{line_seq},1,1,Acme,1,Gin,1,,1,10,0\n" for line_seq in range(1, 100)
    )
    (tmp_path / "in/retail_sales.csv").write_bytes(text.encode())
    delivery = Delivery(spark, folder)
    assert delivery.report().filter("Feed = 'retail_sales'").first().RowCount == 100
    totals_df = ledger.sales_totals(delivery.feeds().retail_sales)
    assert totals_df.select("VendorName", "Revenue").collect() == [("two\nlines", 1000)]

    (tmp_path / "in/retail_sales.csv").write_bytes(
        f"{text}100,1,1,Acme, Inc.,1,Gin,1,,1,10,0\n".encode()
    )
    with pytest.raises(
        CsvError, match="retail_sales.csv has a record with too many fields"
    ):
        refresh_from_csv(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_malformed_records_are_quarantined_intact_and_unclosed_quote_fails(
    spark, tmp_path
):
    path = tmp_path / "damaged.csv"
    output_dir = str(tmp_path / "out")
    path.write_bytes(b'a,b\r\n1,N/A\n2,"x,\r\ny",\r\n"3,"\n4,"x\r"\r\n')
    result = load_with_quarantine(spark, str(path), output_dir)
    assert sorted(result.loaded.collect()) == [("1", None), ("4", "x\r")]
    assert sorted(
        (Path(row.File).name, *row[1:]) for row in result.quarantined.collect()
    ) == [
        ("damaged.csv", "too_few_fields", '"3,"'),
        ("damaged.csv", "too_many_fields", '2,"x,\r\ny",'),
    ]
    path.write_bytes(b'a,b\n1,"2\n3,4\n')
    assert cli.main(["quarantine", str(path), output_dir]) == 1
    assert result.loaded.count() == 2


def test_custom_feed_format_preserves_text_ids_and_lead_times(spark, tmp_path):
    folder = write_csv_feeds(
        tmp_path / "in", dict.fromkeys(FEED_COLUMNS, []), without=["LineSeq"]
    )
    (tmp_path / "orders.csv").write_text(
        "VendorNumber,VendorName,Brand,Description,Classification,PONumber,PODate,ReceivingDate,Quantity,Dollars\n"
        "V-10,Zeta,B-1,Gin,1,PO-1,3/8/2025 03:00:00,3/9/2025 02:30:00,1,5\n"
        "V-10,Acme,B-1,Gin,1,PO-2,1/2/2025,2/1/2025,1,5\n"
        "V-9,Bolt,007,Rum,1,,2025-01-01,2/30/2025,1,10\n"
    )
    paths = {feed: f"{folder}/{feed}.csv" for feed in FEED_COLUMNS} | {
        "purchases": str(tmp_path / "orders.csv")
    }
    custom_format = FeedFormat(
        number_lines=True, text_ids=True, date_format="M/d/yyyy[ HH:mm:ss]"
    )
    refresh_from_csv(
        spark, paths, str(tmp_path / "out"), "outside", feed_format=custom_format
    )
    fact_df = read_export(
        spark, BRAND_PERFORMANCE, str(tmp_path / "out"), text_ids=True
    )
    expected = [("V-10", "B-1", "Zeta", 15), ("V-9", "007", "Bolt", 0)]
    assert (
        fact_df.select("VendorNumber", "Brand", "VendorName", "AvgLeadDays").collect()
        == expected
    )
    assert {
        row.VendorNumber for row in spark.table("outside.vendor_watchlist").collect()
    } == {"V-10", "V-9"}


def test_restatement_rescores_without_withdrawn_lines_and_keeps_previous_version(
    spark, tmp_path
):
    rows = worked_example_rows()
    rows["purchases"] += [rows["purchases"][3], {"Dollars": 7}, {"Dollars": 7}]
    rows["vendor_invoice"] += [rows["vendor_invoice"][0]]
    rows["retail_sales"] += [{"SalesDollars": 1}]
    changes_df = queries.scorecard_restatement(
        spark, write_feeds(tmp_path, **rows)
    ).orderBy("VendorNumber")
    columns = "WithdrawnLines OldAdjustedProfit NewAdjustedProfit NewPerformanceScore OldOnWatchlist NewOnWatchlist"
    assert changes_df.select("VendorNumber", *columns.split()).collect() == [
        (None, 3, -13, None, None, True, None),
        (1, 1, 200, 210, 265 / 3, True, True),
        (2, 1, -168, -88, 107.5 / 3, True, True),
        (3, 0, 40, 40, 227.5 / 3, True, True),
    ]


def test_dashboard_export_requires_only_summary_csv(spark, tmp_path):
    path = tmp_path / "summary.csv"
    path.write_text(
        "Extra,PerformanceScore,InventoryAtRisk,AdjustedProfit,PurchaseCost,Revenue,VendorName,VendorNumber\n"
        'x,50,0.005,2e6,1,4e6,"Ten,\n""Ltd""",10.0\nx,50,0,2e6,1,4e6,N/A,9\nx,50,3e6,2e6,1,1e6,Unknown,\n'
    )
    panels = packs.export_dashboard_from_csv(spark, str(path), str(tmp_path / "out"))
    assert [row.Value for row in panels["kpi"].collect()] == [
        2,
        9e6,
        3,
        6e6,
        66.67,
        3000000.01,
    ]
    assert panels["profit"].collect() == [
        (1, "Unknown", 2),
        (2, 'Ten,\n"Ltd"', 2),
        (3, "N/A", 2),
    ]
    path.write_text(
        "VendorNumber,VendorName,Revenue,PurchaseCost,AdjustedProfit,PerformanceScore\n"
    )
    with pytest.raises(CsvError, match="lacks InventoryAtRisk"):
        packs.export_dashboard_from_csv(spark, str(path), str(tmp_path / "out"))


def test_incomplete_delivery_is_reported_and_fails_refresh(spark, tmp_path):
    feeds = {
        feed: rows
        for feed, rows in edge_case_rows().items()
        if feed != "vendor_invoice"
    }
    folder = write_csv_feeds(
        tmp_path / "in", feeds, without=["Store", "SalesDate", "Quantity", "PODate"]
    )
    report = {row.Feed: row[1:] for row in Delivery(spark, folder).report().collect()}
    assert report["vendor_invoice"] == ("missing_file", None, None, False)
    assert report["purchases"] == ("missing_column", "PODate,Quantity", None, False)
    assert report["retail_sales"] == ("ok", None, len(feeds["retail_sales"]), False)
    with pytest.raises(
        FeedError, match="purchases lacks PODate, Quantity; vendor_invoice lacks a file"
    ):
        refresh_from_csv(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def large_sales_feeds() -> dict:
    """Return feeds with 3,000 sales records, including one multiline record."""
    sales = [{"VendorName": "two\nlines"}] + [{"VendorName": "Acme, Inc."}] * 2999
    return dict.fromkeys(FEED_COLUMNS, []) | {"retail_sales": sales}


def test_delivery_report_does_not_shuffle_or_copy_feeds(spark, tmp_path):
    with rows_moved(spark) as metrics:
        report = (
            Delivery(spark, write_csv_feeds(tmp_path / "in", large_sales_feeds()))
            .report()
            .collect()
        )
    assert [row.RowCount for row in report] == [0, 3000, 0, 0, 0, 0]
    assert 0 < metrics["shuffled"] + metrics["wrote"] < 300


def test_quarantine_load_shuffles_only_malformed_and_multiline_records(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b'a,b\n1,"x\ny"\n2\n' + b'3,"x, ""y"""\r\n4,""\n' * 1500
    )
    with rows_moved(spark) as metrics:
        result = load_with_quarantine(
            spark, str(tmp_path / "feed.csv"), str(tmp_path / "out")
        )
    expected = [("1", "x\ny", 1), ("3", 'x, "y"', 1500), ("4", None, 1500)]
    assert sorted(result.loaded.groupBy("a", "b").count().collect()) == expected
    assert result.quarantined.drop("File").collect() == [("too_few_fields", "2")]
    assert 0 < metrics["shuffled"] < 300


def test_compressed_delivery_is_read_without_full_shuffle(spark, tmp_path):
    folder = Path(write_csv_feeds(tmp_path / "in", large_sales_feeds()))
    paths = {feed: f"{folder}/{feed}.csv.gz" for feed in FEED_COLUMNS}
    for feed, path in paths.items():
        Path(path).write_bytes(gzip.compress((folder / f"{feed}.csv").read_bytes()))
    with rows_moved(spark) as metrics:
        vendor_counts = dict(
            Delivery(spark, paths)
            .feeds()
            .retail_sales.groupBy("VendorName")
            .count()
            .collect()
        )
    assert vendor_counts == {"two\nlines": 1, "Acme, Inc.": 2999}
    assert 0 < metrics["shuffled"] < 300


def test_lines_are_numbered_in_record_order_without_full_shuffle(spark, tmp_path):
    names = [f"{i}\nLtd" if i % 1000 == 500 else str(i) for i in range(3000)]
    feeds = large_sales_feeds() | {
        "retail_sales": [{"VendorName": name} for name in names]
    }
    folder = write_csv_feeds(tmp_path / "in", feeds, without=["LineSeq"])
    with rows_moved(spark) as metrics:
        sales = (
            Delivery(spark, folder, FeedFormat(number_lines=True))
            .feeds()
            .retail_sales.collect()
        )
    assert [
        row.VendorName for row in sorted(sales, key=lambda row: row.LineSeq)
    ] == names
    assert 0 < metrics["shuffled"] < 300


def test_parquet_feed_schemas_are_validated(spark, tmp_path):
    folder = write_feeds(tmp_path)
    assert read_validated_parquet_feeds(spark, folder).purchases.count() == 0
    pq.write_table(
        feed_table("purchases", []).drop_columns("Dollars"),
        tmp_path / "purchases.parquet",
    )
    with pytest.raises(FeedError, match="purchases lacks Dollars"):
        read_validated_parquet_feeds(spark, folder)


def test_feeds_load_from_typed_catalog_tables(spark, worked_example, tmp_path):
    ingest_folder(
        spark,
        write_csv_feeds(tmp_path / "in", worked_example_rows()),
        "typed",
        str(tmp_path / "out"),
    )
    assert dict(spark.table("typed.purchases").dtypes)["Classification"] == "bigint"
    brands_df = Portfolio.from_feeds(Feeds.from_catalog(spark, "typed")).brands
    assert set(brands_df.collect()) == set(
        Portfolio.from_parquet(spark, worked_example).brands.collect()
    )


def test_cli_runs_end_to_end_on_files_without_line_numbers(spark, tmp_path, capsys):
    input_dir = write_csv_feeds(
        tmp_path / "in", worked_example_rows(), without=["LineSeq"]
    )
    (tmp_path / "in/retail_sales.csv").rename(tmp_path / "in/sales.csv")
    output_dir = str(tmp_path / "out")
    assert cli.main(["validate", input_dir]) == 1
    assert cli.main(["kpis", output_dir]) == 1
    assert cli.main(["refresh", input_dir, output_dir, "--number-lines"]) == 0
    assert (
        f"{VENDOR_SUMMARY.name}: {output_dir}/{VENDOR_SUMMARY.name}.csv"
        in capsys.readouterr().out
    )

    assert cli.main(["kpis", output_dir]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "vendor_count": 3,
        "total_revenue": 690,
        "total_cost": 480,
        "total_adjusted_profit": 162,
        "adjusted_margin_pct": 23.48,
        "inventory_at_risk": 291,
    }
    assert cli.main(["report", output_dir, "dashboard", str(tmp_path / "charts")]) == 0
    (part_file,) = (tmp_path / "charts/profit.csv").glob("part-*")
    assert [line.split(",")[1] for line in part_file.read_text().splitlines()] == [
        "VendorName",
        "Bolt",
        "Unknown",
        "Acme",
    ]


def test_ingest_normalizes_table_names_and_infers_types(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "My Table.csv").write_text(
        'id,unit.price,code,note,empty\n1,N/A,1d,"a,\nb",\n +2 ,1.5E+01,7, ,NULL\n'
    )
    for name in [".hidden.csv", "notes.txt", "a.csv"]:
        (folder / name).write_text("x\n1\n")
    for _ in range(2):
        assert ingest_folder(spark, str(folder), "ingested", str(tmp_path / "out")) == [
            "my_table",
            "a",
        ]
    df = spark.table("ingested.my_table")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "bigint",
    ]
    assert df.orderBy("id").collect() == [
        (1, None, "1d", "a,\nb", None),
        (2, 15, "7", " ", None),
    ]


def test_ingest_handles_special_filenames_and_keeps_existing_tables_on_failure(
    spark, tmp_path
):
    folder = tmp_path / "in"
    filenames = ["_staging.csv", "q[1].csv", "sales-2025.csv"]
    folder.mkdir()
    for name in filenames:
        (folder / name).write_text("x\n1\n")
    tables = ingest_folder(spark, str(folder), "odd_names", str(tmp_path / "out"))
    assert tables == ["_staging", "q_1_", "sales_2025"]
    for name, record in zip(filenames, ["2", "2", "2,3"]):
        (folder / name).write_text(f"x\n{record}\n")
    with pytest.raises(CsvError, match="sales-2025.csv"):
        ingest_folder(spark, str(folder), "odd_names", str(tmp_path / "out"))
    assert [spark.table(f"odd_names.{table}").collect() for table in tables] == [
        [(1,)]
    ] * 3


def test_ingest_rejects_table_name_collision(spark, tmp_path):
    for name in ["A b.csv", "a_b.csv"]:
        (tmp_path / name).write_text("x\n1\n")
    with pytest.raises(ValueError, match="both become table a_b"):
        ingest_folder(spark, str(tmp_path), "ingested", str(tmp_path / "out"))


def test_batch_merge_is_idempotent_and_takes_vendor_name_from_lowest_batch_id(
    spark, tmp_path
):
    batches = {
        2: records(
            "Brand VendorName Dollars", (1, "second", 10), (None, "only second", 1)
        ),
        1: records(
            "LineSeq Brand VendorName Dollars", (50, 1, None, 5), (51, 1, "first", 5)
        ),
    }
    store = PurchaseTotalsStore(spark, str(tmp_path))
    for batch_id in (2, 1, 2):
        store.merge(batch_id, feed_df(spark, "purchases", batches[batch_id]))
    merged = (
        store.read()
        .select("Brand", "VendorName", "PurchaseCost", "BatchCount")
        .collect()
    )
    assert set(merged) == {(1, "Unknown", 20, 2), (None, "only second", 1, 1)}


def test_incremental_merges_match_full_rebuild_after_crash(
    spark, awkward, expected_tables, tmp_path, monkeypatch
):
    feeds = Feeds.from_parquet(spark, awkward)

    def slice_feeds(min_seq, max_seq):
        names = ["purchases", "retail_sales", "vendor_invoice"]
        return {
            name: getattr(feeds, name).filter(col("LineSeq").between(min_seq, max_seq))
            for name in names
        }

    store = BrandFactStore(spark, str(tmp_path))
    store.load("middle", replace(feeds, **slice_feeds(21, 140)))
    with monkeypatch.context() as patch:
        # Simulate a crash after the running totals are committed but before the fact table is written.
        patch.setattr(store.fact, "write", lambda *_: None)
        store.merge("late", *slice_feeds(141, 999).values())
    store.merge("late", *slice_feeds(141, 999).values())
    store.merge("early", *slice_feeds(1, 20).values())
    store.merge("late", *slice_feeds(141, 999).values())
    assert (
        BRAND_PERFORMANCE.arrange(store.read()).collect()
        == expected_tables[BRAND_PERFORMANCE]
    )


def test_merge_records_change_kind_for_each_row(spark, worked_example, tmp_path):
    store = BrandFactStore(spark, str(tmp_path))
    store.load("year", Feeds.from_parquet(spark, worked_example))
    store.merge(
        "news",
        feed_df(
            spark,
            "purchases",
            [{"VendorNumber": 2, "Brand": 13, "Classification": 1, "Dollars": 80}],
        ),
        feed_df(
            spark,
            "retail_sales",
            [{"VendorNo": 1, "Brand": 11, "Classification": 2, "SalesDollars": 1}],
        ),
        feed_df(spark, "vendor_invoice", [{"VendorNumber": 3, "Freight": 1}]),
    )
    assert set(
        store.read()
        .select("VendorNumber", "Brand", "AllocatedFreight", "ChangeKind")
        .collect()
    ) == {
        (1, 10, 30, "unchanged"),
        (1, 11, 10, "updated"),
        (2, 10, 4, "reallocated"),
        (2, 13, 4, "inserted"),
        (3, 12, 0, "reallocated"),
    }


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    def make_sales_df(*rows):
        return feed_df(spark, "retail_sales", records("SalesDate SalesDollars", *rows))

    def get_monthly_revenue():
        totals_df = sales_months.month_totals(sales_months.read_sales(spark, path))
        return dict(totals_df.select("SalesMonth", "Revenue").collect())

    path = str(tmp_path / "sales")
    january = dt.date(2025, 1, 1)
    february = dt.date(2025, 2, 1)
    sales_months.write_sales(
        make_sales_df(
            ("2025-01-31 23:59:59", 1),
            ("2025-02-01", 2),
            ("2025-02-09", 2),
            ("soon", 8),
        ),
        path,
    )
    sales_months.reload_month(make_sales_df(("2025-02-02", 30)), february, path)
    assert get_monthly_revenue() == {january: 1, february: 30, None: 8}
    with pytest.raises(
        Exception, match="Sales line 2 does not belong to month 2025-02-01"
    ):
        sales_months.reload_month(
            make_sales_df(("2025-02-02", 5), ("2025-01-15", 5)), february, path
        )
    sales_months.reload_month(make_sales_df(("never", 9)), None, path)
    assert get_monthly_revenue() == {january: 1, february: 30, None: 9}
