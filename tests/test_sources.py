import csv
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from tallyhouse.sources.catalog import register_table
from tallyhouse.sources.csv_files import (
    CsvError,
    count_records,
    read_csv_with_schema,
    read_csv,
    write_csv,
)
from tallyhouse.sources.feeds import FeedError, FeedFormat, read_csv_feed
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.workspace import materialize, shared_folder
from tests.helpers import frame, get_physical_plan, settings

# Synthetic strings that cover CSV parser edge cases.
EDGE_CASE_TEXT = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    " padded\t",
    "   ",
    "#comment",
    "é😀中",
    "x" * 5000,
    None,
]


def read_in_file_order(spark, path) -> list[tuple]:
    rows = read_csv(spark, str(path), number_as="Number").collect()
    assert len({row.Number for row in rows}) == len(rows)
    return [row[:-1] for row in sorted(rows, key=lambda row: int(row.Number))]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    df = frame(
        spark,
        first=EDGE_CASE_TEXT,
        place=range(len(EDGE_CASE_TEXT)),
        last=EDGE_CASE_TEXT,
    )
    write_csv(df.repartition(len(EDGE_CASE_TEXT)), str(tmp_path / "text.csv"))
    assert (
        read_csv_with_schema(spark, str(tmp_path / "text.csv"), df.schema)
        .orderBy("place")
        .collect()
        == df.collect()
    )


@pytest.mark.parametrize("breaks", ["", "\n\r"])
def test_csv_special_characters_round_trip_with_spark_and_stdlib_readers(
    spark, tmp_path, breaks
):
    # Random strings built from characters that have special meaning in CSV.
    rng = random.Random(6)
    values = [
        "".join(rng.choices('ab""\\, \t#\'' + breaks, k=rng.randrange(1, 7)))
        for _ in range(15_000)
    ]
    df = frame(
        spark, first=values[0::3], second=values[1::3], third=values[2::3]
    ).coalesce(1)
    write_csv(df, str(tmp_path))
    assert read_in_file_order(spark, tmp_path) == df.collect()
    assert (
        read_csv_with_schema(spark, str(tmp_path), df.schema).collect() == df.collect()
    )
    with open(next(tmp_path.glob("part-*")), newline="") as part_file:
        assert list(map(tuple, csv.reader(part_file)))[1:] == df.collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_quoted_line_breaks_with_lf_and_crlf_endings(spark, tmp_path, ending):
    values = ["a\r\nb", "a\nb", "a\rb"]
    (tmp_path / "feed.csv").write_bytes(
        ending.join(["text", *(f'"{value}"' for value in values)]).encode()
    )
    assert [
        text for (text,) in read_in_file_order(spark, tmp_path / "feed.csv")
    ] == values


def test_reads_all_records_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b"a,b\r\n1,2\n3,4\r\n")
    assert read_csv(spark, str(tmp_path / "feed.csv")).collect() == [
        ("1", "2"),
        ("3", "4"),
    ]


def test_feed_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "end_inventory.csv"
    text = 'Price,Extra,onHand,Description,Brand\r\n 4.5 ,x,N/A,"Gin, ""dry""",7.0\r\n,,,,x\r\n'
    path.write_bytes(text.encode("utf-8-sig"))
    df = read_csv_feed(spark, str(path), "end_inventory")
    assert df.dtypes == [
        ("Brand", "bigint"),
        ("Description", "string"),
        ("onHand", "string"),
        ("Price", "string"),
    ]
    assert df.collect() == [(7, 'Gin, "dry"', None, " 4.5 "), (None, None, None, None)]


def test_feed_error_lists_missing_columns(spark, tmp_path):
    path = tmp_path / "end_inventory.csv"
    path.write_text("Brand,Description,ONHAND\n")
    with pytest.raises(FeedError, match="onHand, Price"):
        read_csv_feed(spark, str(path), "end_inventory")


def test_rejects_text_ids_unless_enabled_in_feed_format(spark, tmp_path):
    path = tmp_path / "end_inventory.csv"
    path.write_text("Brand,Description,onHand,Price\nB-1,,,\nB-2,,,\n")
    with pytest.raises(FeedError, match="text instead of integers in Brand"):
        read_csv_feed(spark, str(path), "end_inventory")
    df = read_csv_feed(spark, str(path), "end_inventory", FeedFormat(text_ids=True))
    assert [row.Brand for row in df.collect()] == ["B-1", "B-2"]


@pytest.mark.parametrize(
    "value, error", [("1", "header does not conform"), ('"1\n"', "different header")]
)
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, value, error):
    (tmp_path / "1.csv").write_text(f"a,b\n{value},2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "records, fault",
    [
        ("1,2\n3,4,5\n", "too many fields"),
        ('"1,2"\n', "too few fields"),
        ('"1\n",2\n3,4,\n', "too many fields"),
        ('1,"2\n3,4\n5,6\n', "unclosed quote"),
        ('1,"2\n3,"4"\n5,6\n', "unclosed quote"),
    ],
)
def test_read_csv_raises_with_filename_on_malformed_record(
    spark, tmp_path, records, fault
):
    (tmp_path / "damaged.csv").write_text(f"a,b\n{records}")
    with pytest.raises(CsvError, match=f"damaged.csv has a record with {fault}"):
        read_csv(spark, str(tmp_path))


@pytest.fixture
def small_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.mark.parametrize(
    "field, value",
    [('"a, ""b"""', 'a, "b"'), ('12" tin', '12" tin'), ('"a ""\nb"', 'a "\nb')],
)
def test_large_file_is_split_regardless_of_field_content(
    spark, tmp_path, small_splits, field, value
):
    (tmp_path / "feed.csv").write_text("text,end\n" + "plain,\n" * 500 + f"{field},\n")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = read_csv(spark, str(tmp_path / "feed.csv"))
    assert Counter(row.text for row in df.collect()) == {"plain": 500, value: 1}
    assert (
        df.filter("text = 'plain'").select(spark_partition_id()).distinct().count() > 2
    )
    assert "csv" not in get_physical_plan(df).partition("Location")[0]


def test_parses_records_spanning_splits_with_mixed_endings_and_unescaped_quotes(
    spark, tmp_path, small_splits
):
    # Synthetic fields with many quotes and line breaks, some spanning several splits.
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\r\n", "a", "1,2\n"]
    values = [
        "".join(rng.choices(tokens, k=rng.choice([1, 3, 8] * 20 + [1500])))
        for _ in range(600)
    ]
    rows = [
        (first, rng.choice([second, '12"', "plain"]))
        for first, second in zip(values[::2], values[1::2])
    ]

    def encode_field(value: str) -> str:
        return (
            value if value in ('12"', "plain") else '"' + value.replace('"', '""') + '"'
        )

    lines = [
        ",".join(map(encode_field, row)) + rng.choice(["\n", "\r\n", "\r\n\r\n"])
        for row in rows
    ]
    (tmp_path / "feed.csv").write_bytes(
        "".join(["a,b\r\n", *lines]).encode("utf-8-sig")
    )
    assert read_in_file_order(spark, tmp_path) == rows


def write_parts_with_quoted_records(folder) -> list[tuple]:
    """Write synthetic CSV part files and return their rows.

    The middle files have quoted multiline fields whose lines look like records, within one split and across several.
    """
    notes = {
        "a": "two\nlines",
        "b": "one\n7,8\nmore",
        "c": "many\n" + "7,8\n" * 600,
        "d": "gap\n\nhere",
    }
    rows = []
    for name, note in notes.items():
        part_rows = [
            (f"{name}{i}", note if i == 90 else [None, 'x, "y"', "z"][i % 3])
            for i in range(200)
        ]
        with open(folder / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [("place", "note"), *part_rows, ("place", "note")]
            )
        rows += [*part_rows, ("place", "note")]
    return rows


def test_lines_inside_quoted_fields_are_not_parsed_as_records(
    spark, tmp_path, small_splits
):
    rows = write_parts_with_quoted_records(tmp_path)
    assert read_in_file_order(spark, tmp_path) == rows


def test_lines_inside_quoted_fields_are_not_counted_as_records(
    spark, tmp_path, small_splits
):
    rows = write_parts_with_quoted_records(tmp_path)
    assert count_records(spark, str(tmp_path), ["place", "note"]) == len(rows)


@pytest.mark.parametrize(
    "text, fault",
    [
        ("a,b\n3,4,5\n", "too many fields"),
        ('a,b\n"1\n",2\n3\n', "too few fields"),
        ('a,b\n1,"2\n3,4\n', "unclosed quote"),
        ('b,a\n"1\n",2\n', "different header"),
    ],
)
def test_count_records_raises_with_filename_on_malformed_record(
    spark, tmp_path, text, fault
):
    (tmp_path / "damaged.csv").write_text(text)
    with pytest.raises(CsvError, match=f"damaged.csv has a record with {fault}"):
        count_records(spark, str(tmp_path), ["a", "b"])


def test_large_amounts_are_written_without_scientific_notation(spark, tmp_path):
    df = frame(spark, amount=[2e7, -123456789.5, 33333333.333333332, 0.1, 1e300])
    write_csv(df.coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    assert part_file.read_text().split()[1:5] == [
        "20000000.0",
        "-123456789.5",
        "33333333.333333332",
        "0.1",
    ]
    assert (
        read_csv_with_schema(spark, str(tmp_path), df.schema).collect() == df.collect()
    )


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_line_numbers_follow_file_and_record_order(spark, tmp_path, small_splits, note):
    for name, positions in [
        ("a.csv", range(50)),
        ("b.csv", range(50, 900)),
        ("c.csv", range(900, 1000)),
    ]:
        (tmp_path / name).write_text(
            "place,note\n" + "".join(f"{position},{note}\n" for position in positions)
        )
    assert [
        int(position) for position, _ in read_in_file_order(spark, tmp_path)
    ] == list(range(1000))


def test_upserts_replace_rows_across_compactions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for delivery_id, keys in enumerate([[1, None], [2], [1, 3], [None, 2], [4]]):
        table.write(
            frame(spark, key=keys, value=[delivery_id] * len(keys)), delivery_id
        )
        expected |= dict.fromkeys(keys, delivery_id)
        assert Counter(table.read().collect()) == Counter(expected.items())
    assert len(table.superseded_folders()) == 4


def test_append_only_table_compacts_versions_without_listing_history(
    spark, tmp_path, monkeypatch
):
    listed_paths, list_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda loc, **kw: listed_paths.append(loc.qualified()) or list_names(loc, **kw),
    )
    table = StoredTable(spark, str(tmp_path), compact_after=2)
    for delivery_id in range(7):
        table.write(
            spark.range(delivery_id, delivery_id + 1, numPartitions=1), delivery_id
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "_version=3",
        "_version=5",
        "_version=6",
    }
    assert not [
        path for path in listed_paths if path.endswith(("_commits", "_attempts"))
    ]


def test_add_totals_is_idempotent_per_delivery(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    for delivery_id in ["2025/12 v1.0", "next", "2025/12 v1.0"]:
        table.add_totals(
            frame(spark, key=[1]).withColumn("value", lit(5).cast("decimal(18,4)")),
            delivery_id,
        )
    assert table.deliveries() == ["2025/12 v1.0", "next"]
    assert table.read().collect() == [(1, 10)]


def test_failed_or_uncommitted_writes_are_not_visible(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    table.write(frame(spark, value=[1]), "first")
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(3).select(raise_error("lost").cast("long").alias("value")),
            "second",
        )
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create", lambda *_: None)
        table.write(frame(spark, value=[99]), "second")
    assert table.read().collect() == [(1,)]
    table.write(frame(spark, value=[2]), "second")
    assert sorted(table.read().collect()) == [(1,), (2,)]


def test_materialize_writes_to_shared_folder(spark):
    shared_location = Location(spark, shared_folder(spark))
    names_before = set(shared_location.names())
    df = materialize(spark.range(5))
    assert set(shared_location.names()) - names_before
    assert df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError, match="notes.csv"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.kept")
    with pytest.raises(FileExistsError, match="managed"):
        register_table(spark, "default", "kept", str(tmp_path), spark.range(3).schema)
    assert spark.table("default.kept").count() == 3
