"""Locate and validate a delivery, a folder containing the six feeds, before downstream processing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.operators.totals import union_all
from tallyhouse.sources.csv_files import count_records, read_header
from tallyhouse.sources.feeds import (
    FEED_COLUMNS,
    STANDARD_FORMAT,
    FeedError,
    FeedFormat,
    Feeds,
    conform_to_feed,
    check_ids,
    read_csv_fields,
    required_columns,
)
from tallyhouse.sources.filesystem import Location

# File names accepted for a feed in addition to `<feed>.csv`.
ALTERNATE_FILE_NAMES = {"retail_sales": ["sales.csv"]}


@dataclass(frozen=True)
class DeliveredFeed:
    """Metadata for one delivered feed: its `path` (None if the file is missing) and `header` column names."""

    name: str
    path: str | None = None
    header: Sequence[str] = ()
    feed_format: FeedFormat = STANDARD_FORMAT

    @property
    def missing_columns(self) -> list[str]:
        """The required columns missing from the file's header, in schema order."""
        present = (
            [*self.header, "LineSeq"] if self.feed_format.number_lines else self.header
        )
        return (
            []
            if self.path is None
            else [name for name in required_columns(self.name) if name not in present]
        )

    @property
    def status(self) -> str:
        """One of `missing_file`, `missing_column` or `ok`. Invalid values do not affect the status."""
        if self.path is None:
            return "missing_file"
        return "missing_column" if self.missing_columns else "ok"


class Delivery:
    """Locates CSV feeds and reads their headers. Methods raise `CsvError` with the file name on a malformed record.

    `source` is a folder containing the feeds under their standard names, or a mapping of feed name to path. A feed
    is a single file or a folder of part files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Mapping[str, str],
        feed_format: FeedFormat = STANDARD_FORMAT,
    ):
        def get_candidate_paths(feed: str) -> list[str]:
            if isinstance(source, str):
                return [
                    f"{source}/{name}"
                    for name in [f"{feed}.csv", *ALTERNATE_FILE_NAMES.get(feed, [])]
                ]
            return [source[feed]] if feed in source else []

        def locate_feed(feed: str) -> DeliveredFeed:
            for path in get_candidate_paths(feed):
                if Location(spark, path).names():
                    return DeliveredFeed(
                        feed, path, read_header(spark, path), feed_format
                    )
            return DeliveredFeed(feed)

        self.spark = spark
        self.source = source
        self.feed_format = feed_format
        self.delivered = run_in_parallel(spark, locate_feed, FEED_COLUMNS)

    def check(self) -> None:
        """Raise `FeedError` if files or columns are missing, listing them all, or if IDs do not match the format."""
        _validate_delivery(str(self.source), self.delivered)
        raw_feeds = self._fields
        run_in_parallel(
            self.spark,
            lambda feed: check_ids(raw_feeds[feed], feed, self.feed_format),
            raw_feeds,
        )

    def feeds(self) -> Feeds:
        """Run `check` and return the six feeds. The source files must not change while the feeds are in use."""
        self.check()
        return Feeds(
            **{
                feed: conform_to_feed(raw_df, feed, self.feed_format)
                for feed, raw_df in self._fields.items()
            }
        )

    def report(self) -> DataFrame:
        """Return one row per feed with its Status, MissingColumns and, if valid, RowCount. No feed is copied."""

        def summarize(feed: DeliveredFeed) -> DataFrame:
            row_count = (
                count_records(self.spark, feed.path, list(feed.header))
                if feed.path
                else None
            )
            return self.spark.range(1, numPartitions=1).select(
                lit(feed.name).alias("Feed"),
                lit(feed.status).alias("Status"),
                lit(",".join(feed.missing_columns) or None)
                .cast("string")
                .alias("MissingColumns"),
                lit(row_count if feed.status == "ok" else None)
                .cast("bigint")
                .alias("RowCount"),
            )

        accepted = all(feed.status == "ok" for feed in self.delivered)
        return union_all(
            run_in_parallel(self.spark, summarize, self.delivered)
        ).withColumn("Accepted", lit(accepted))

    @cached_property
    def _fields(self) -> dict[str, DataFrame]:
        """The raw feeds of a complete delivery, as string columns named from each header.

        Validating integer IDs takes an extra pass over all fields, so feeds that have them are parsed once into a copy.
        Other feeds are read in place.
        """

        def read_feed(feed: DeliveredFeed) -> tuple[str, DataFrame]:
            in_place = set(feed.header).isdisjoint(self.feed_format.integer_columns)
            return feed.name, read_csv_fields(
                self.spark, feed.path, feed.name, self.feed_format, in_place
            )

        return dict(run_in_parallel(self.spark, read_feed, self.delivered))


def read_validated_parquet_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Validate and read the six Parquet feeds in a folder. Without validation, missing columns would read as null."""

    def locate_feed(feed: str) -> DeliveredFeed:
        path = f"{folder}/{feed}.parquet"
        if Location(spark, path).names():
            return DeliveredFeed(feed, path, spark.read.parquet(path).columns)
        return DeliveredFeed(feed)

    _validate_delivery(folder, run_in_parallel(spark, locate_feed, FEED_COLUMNS))
    return Feeds.from_parquet(spark, folder)


def _validate_delivery(folder: str, feeds: list[DeliveredFeed]) -> None:
    invalid_feeds = [feed for feed in feeds if feed.status != "ok"]
    if invalid_feeds:
        errors = [
            f"{feed.name} lacks {', '.join(feed.missing_columns) or 'a file'}"
            for feed in invalid_feeds
        ]
        raise FeedError(f"Incomplete delivery in {folder}: {'; '.join(errors)}")
