"""Test feeds. All names and figures are synthetic, and the malformed values are intentional."""

import datetime as dt
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import FEED_COLUMNS, ID_COLUMNS

NEXT_YEAR_FEED = "next_year_sales"

Rows = Iterable[Mapping[str, object]]


def feed_table(feed: str, rows: Rows) -> pa.Table:
    """Build a feed's Arrow table: missing columns are null, non-ID values are strings, LineSeq follows row order."""
    rows = [{"LineSeq": line_seq, **row} for line_seq, row in enumerate(rows, start=1)]

    def build_column(name: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if name in ID_COLUMNS:
            return pa.array(values, pa.int64())
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )

    return pa.table({name: build_column(name) for name in FEED_COLUMNS[feed]})


def feed_df(spark: SparkSession, feed: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(feed_table(feed, rows))


def write_feeds(folder: Path, **rows_by_feed: Rows) -> str:
    """Write all six feeds and the next year's sales as Parquet. Omitted feeds are written empty."""
    for feed in FEED_COLUMNS:
        pq.write_table(
            feed_table(feed, rows_by_feed.get(feed, [])), folder / f"{feed}.parquet"
        )
    next_year_table = feed_table(
        "retail_sales", rows_by_feed.get(NEXT_YEAR_FEED, [])
    ).drop_columns(["VendorName", "Description"])
    pq.write_table(next_year_table, folder / f"{NEXT_YEAR_FEED}.parquet")
    return str(folder)


def records(header: str, *rows: tuple) -> list[dict]:
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def worked_example_rows() -> dict[str, list[dict]]:
    return {
        "purchases": records(
            "VendorNumber VendorName Brand Description Classification PONumber PODate ReceivingDate Quantity Dollars",
            (1, " Acme ", 10, "Gin", 1, 100, "2025-01-01", "2025-01-05", 10, 100),
            (1, "Acme", 10, "Gin", 1, 101, "2025-01-10", "2025-01-08", 10, 200),
            (1, "Acme", 11, "Rum", 2, None, "bad", "2025-01-05", 5, 100),
            (2, "Bolt", 10, "Gin", 1, 200, "2025-01-01", "2025-01-11", 4, 80),
        ),
        "retail_sales": records(
            "VendorNo VendorName Brand Description Classification SalesQuantity SalesDollars ExciseTax",
            (1, "Acme", 10, "Gin", 1, 15, 600, 3),
            (1, "Acme", 11, "Rum", 2, 2, 50, "x"),
            (3, None, 12, "Ale", 1, 2, 40, 0),
        ),
        "purchase_prices": records(
            "VendorNumber VendorName Brand Description Classification Price PurchasePrice Volume",
            (1, "Acme", 10, "Gin", 1, 40, 15, 750),
            (2, "Bolt", 10, "Gin", 1, 40, 20, "Unknown"),
            (3, "Cove", 12, "Ale", 1, 20, 7, 330),
        ),
        "vendor_invoice": records(
            "VendorNumber VendorName PONumber Dollars Freight",
            (1, "Acme", 100, 100, 10),
            (1, "Acme", 100, 200, 30),
            (2, "Bolt", 200, 80, 8),
            (3, "Cove", 300, 10, 5),
            (4, "Dune", 400, 10, 9),
        ),
        "begin_inventory": records(
            "Brand Description onHand Price", (10, "Gin", 5, 40), (12, "Ale", 5, 20)
        ),
        "end_inventory": records(
            "Brand Description onHand Price",
            (10, "Gin", 6, 40),
            (11, "Rum", 9, 25),
            (12, "Ale", 3, 20),
        ),
    }


def edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate skewed feeds (one vendor has a third of the rows) with few distinct amounts, to force ties and zeros."""
    rng = random.Random(seed)
    bad_labels = [
        None,
        "",
        "\t",
        "N/A",
        " N/A ",
        "unknown",
        'a "b", c\\',
        "two\nlines",
        "cr\r\nlf",
        "Añejo 🍷" * 9,
    ]
    bad_numbers = [
        None,
        "",
        "NaN",
        "inf",
        "$4",
        "1,000",
        "(3)",
        " +3 ",
        "1.2E+01",
        ".5",
        "5.",
        "1d",
        "３",
    ]
    bad_dates = [
        None,
        "",
        "pending",
        "2025-02-30",
        "1/5/2025",
        "2025-1-5",
        "2025-03-09T02:30:00",
        " 2025-06-01 ",
    ]

    def maybe_corrupt(value: object, bad_values: list) -> object:
        return rng.choice(bad_values) if rng.random() < 0.08 else value

    def generate_row() -> dict:
        vendor = 1 if rng.random() < 1 / 3 else rng.randrange(2, 90)
        brand = rng.randrange(12) if vendor == 1 or rng.random() < 0.1 else 100 + vendor
        ordered_at = dt.datetime(2024, 12, 1) + dt.timedelta(
            hours=rng.randrange(400 * 24)
        )
        received_at = ordered_at + dt.timedelta(
            hours=rng.choice([-1, 0, 23, 24, 72, 240])
        )
        ids = {
            "Store": rng.randrange(3),
            "Brand": brand,
            "PONumber": 2**33 + rng.randrange(3),
        }
        ids |= dict.fromkeys(["VendorNumber", "VendorNo"], vendor)
        labels = {
            "VendorName": rng.choice(
                [
                    f"Vendor {vendor}",
                    f"\xa0VENDOR  {vendor}",
                    f"Vendor {vendor // 3 * 3}",
                ]
            ),
            "Description": f"Brand {brand}",
            "Classification": rng.choice(
                [1 + brand % 2] * 8 + ["1.0", " 2\N{IDEOGRAPHIC SPACE}"]
            ),
        }
        numbers = {
            name: rng.choice([1, 1, 2, 3, 10, 0, -1])
            for name in ["Quantity", "SalesQuantity", "onHand"]
        }
        amount_cols = [
            "Dollars",
            "SalesDollars",
            "ExciseTax",
            "Freight",
            "Price",
            "PurchasePrice",
            "Volume",
        ]
        numbers |= {
            name: rng.choice([0.1, 0.2, 0.3, 0.11, 10.01, 0, -0.3])
            for name in amount_cols
        }
        dates = {
            "PODate": ordered_at,
            "ReceivingDate": received_at,
            "SalesDate": received_at.date(),
            "InvoiceDate": ordered_at,
        }
        field_groups = [
            (ids, [None]),
            (labels, bad_labels),
            (numbers, bad_numbers),
            (dates, bad_dates),
        ]
        return {
            name: maybe_corrupt(value, bad_values)
            for fields, bad_values in field_groups
            for name, value in fields.items()
        }

    def generate_rows(count: int) -> list[dict]:
        rows = [generate_row() for _ in range(count)]
        return rows + rng.choices(rows[:10], k=count // 15)

    return dict(zip(FEED_COLUMNS, map(generate_rows, [220, 220, 200, 150, 90, 90])))
