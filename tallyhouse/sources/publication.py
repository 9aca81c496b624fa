"""Publish curated tables to a directory as versioned snapshots.

    <folder>/<table>.csv/                  sorted CSV export with a header, for external tools
    <folder>/parquet/<version>/<table>/    Parquet data read by SQL tables and report jobs
    <folder>/_versions/<version>.json      manifest listing the tables in a committed version

Each version has its own Parquet directory, and its manifest is written last. Report jobs therefore see a consistent
snapshot while a refresh is running or after it fails, and earlier versions stay readable. SQL tables only ever point
to committed versions. They are repointed one at a time, and if that is interrupted, the next run completes it
before writing anything. CSV exports keep their paths and are overwritten in place. Only one job at a time
may publish to a directory.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.concurrency import MAX_CONCURRENT_JOBS, run_in_parallel
from tallyhouse.functions.parsing import to_id, without_markers
from tallyhouse.sources.catalog import check_replaceable, register_table
from tallyhouse.sources.csv_files import (
    CsvError,
    read_csv_with_schema,
    read_csv,
    write_csv,
)
from tallyhouse.sources.curated import (
    CURATED_TABLES,
    KEY_COLUMNS,
    TEXT_COLUMNS,
    CuratedTable,
    has_text_ids,
)
from tallyhouse.sources.filesystem import Location, safe_overwrite_writer

ProgressCallback = Callable[[str, str], None]


@dataclass(frozen=True)
class Publication:
    """A committed version of the tables published to a directory."""

    spark: SparkSession
    folder: str
    version: int
    tables: tuple[str, ...]
    text_ids: bool = False

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Publication":
        """Load the latest committed version in `folder`."""
        version = _latest_version(spark, folder)
        if not version:
            raise FileNotFoundError(f"Nothing has been published in {folder}")
        return cls.at(spark, folder, version)

    @classmethod
    def at(cls, spark: SparkSession, folder: str, version: int) -> "Publication":
        """Load a specific committed version in `folder`. Versions start at 1."""
        manifest = json.loads(_manifest_location(spark, folder, version).read_text())
        return cls(
            spark, folder, version, tuple(manifest["tables"]), manifest["text_ids"]
        )

    @property
    def layouts(self) -> list[CuratedTable]:
        """The definitions of the tables in this version."""
        return [layout for layout in CURATED_TABLES if layout.name in self.tables]

    def path(self, layout: CuratedTable) -> str:
        """Return the path to a table's Parquet directory."""
        if layout.name not in self.tables:
            raise FileNotFoundError(
                f"Version {self.version} in {self.folder} has no table {layout.name}"
            )
        return f"{self.folder}/parquet/{self.version}/{layout.name}"

    def read(self, layout: CuratedTable) -> DataFrame:
        """Read a table from this version using its declared schema."""
        return self.spark.read.schema(layout.schema(self.text_ids)).parquet(
            self.path(layout)
        )

    def register(self, namespace: str) -> None:
        """Register this version's tables in the catalog under `namespace`."""
        for layout in self.layouts:
            register_table(
                self.spark,
                namespace,
                layout.name,
                self.path(layout),
                layout.schema(self.text_ids),
            )

    @contextmanager
    def as_views(self) -> Iterator[None]:
        """Expose the tables as temporary views pinned to this version, and drop the views on exit."""
        for layout in self.layouts:
            self.read(layout).createOrReplaceTempView(layout.name)
        try:
            yield
        finally:
            for name in self.tables:
                self.spark.catalog.dropTempView(name)


def publish(
    tables: Mapping[CuratedTable, DataFrame],
    folder: str,
    namespace: str | None = None,
    *,
    csv: bool = True,
    on_written: ProgressCallback | None = None,
    tables_at_once: int = MAX_CONCURRENT_JOBS,
) -> Publication:
    """Publish tables as the next version in `folder`, and register them in the catalog if `namespace` is given.

    `on_written` is called with each table's name and path as soon as its files are written.
    """
    spark = next(iter(tables.values())).sparkSession
    names = tuple(layout.name for layout in tables)
    text_ids = any(map(has_text_ids, tables.values()))
    publication = Publication(
        spark, folder, _latest_version(spark, folder) + 1, names, text_ids
    )
    if namespace:
        check_replaceable(spark, namespace, names)
        if publication.version > 1:
            Publication.latest(spark, folder).register(namespace)

    def write_table(layout: CuratedTable) -> None:
        safe_overwrite_writer(
            layout.conform(tables[layout]), publication.path(layout)
        ).save(format="parquet")
        path = (
            export_table(publication.read(layout), layout, folder)
            if csv
            else publication.path(layout)
        )
        if on_written:
            on_written(layout.name, path)

    run_in_parallel(spark, write_table, tables, tables_at_once)
    _manifest_location(spark, folder, publication.version).create(
        json.dumps({"tables": names, "text_ids": text_ids})
    )
    if namespace:
        publication.register(namespace)
    return publication


def export_table(df: DataFrame, layout: CuratedTable, folder: str) -> str:
    """Overwrite a curated table's CSV export, using its declared row and column order, and return the path."""
    path = _export_path(folder, layout)
    write_csv(layout.arrange(df), path)
    return path


def read_export(
    spark: SparkSession, layout: CuratedTable, folder: str, text_ids: bool = False
) -> DataFrame:
    """Read a curated table's CSV export using its declared schema."""
    return read_csv_with_schema(
        spark, _export_path(folder, layout), layout.schema(text_ids)
    )


def read_curated_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the named curated columns from a CSV written by any tool. Raise `CsvError` if a column is missing.

    Measures are cast to double, failing on non-numeric values. An ID column stays a string if any ID is not an integer.
    """
    raw_df = read_csv(spark, path)
    if missing := [name for name in columns if name not in raw_df.columns]:
        raise CsvError(f"{path} lacks {', '.join(missing)}")

    def cast_column(name: str) -> Column:
        if name in KEY_COLUMNS:
            all_integers = raw_df.filter(
                without_markers(name).isNotNull() & to_id(name).isNull()
            ).isEmpty()
            return to_id(name) if all_integers else without_markers(name)
        return (
            col(name) if name in TEXT_COLUMNS else without_markers(name).cast("double")
        )

    return raw_df.select(*[cast_column(name).alias(name) for name in columns])


def _export_path(folder: str, layout: CuratedTable) -> str:
    return f"{folder}/{layout.name}.csv"


def _manifest_location(spark: SparkSession, folder: str, version: int) -> Location:
    return Location(spark, f"{folder}/_versions/{version}.json")


def _latest_version(spark: SparkSession, folder: str) -> int:
    stems = (
        name.removesuffix(".json")
        for name in Location(spark, f"{folder}/_versions").names()
    )
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)
