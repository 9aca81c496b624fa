"""A versioned Parquet table that commits each batch (delivery) exactly once, for incremental and streaming jobs.

    <path>/_version=<n>/                rows written by one batch
    <path>/_attempts/of-<batch_id>/<n>  versions that a batch has attempted to commit
    <path>/_commits/<n>                 commit file, written last: batch ID, schema and live versions

Each batch writes only changed rows, and readers keep the latest row per key (merge-on-read). A job that fails before
committing leaves no visible data, and replaying a committed batch is a no-op. Neither reads nor writes
list the commit log. Only one job at a time may write to a table.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals
from tallyhouse.sources.filesystem import Location, safe_overwrite_writer


class Commit(NamedTuple):
    """Metadata for a committed write. `live` lists the versions that make up the table as of this commit."""

    version: int
    delivery: str
    live: list[int]
    schema: dict


class StoredTable:
    """A table that upserts on `keys`, or is append-only if no keys are given.

    A keyed table is fully compacted every `compact_after` batches. An append-only table uses tiered compaction,
    merging that many versions into one at each tier, so each row is rewritten only O(log n) times.
    Filters on the `partition_by` columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 20,
        partition_by: Sequence[str] = (),
    ):
        if compact_after < 2:
            raise ValueError("Compaction takes at least two versions")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after
        self.partition_by = list(partition_by)

    def is_empty(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._marker(0).exists()

    def latest_delivery(self) -> str:
        """Return the ID of the most recently committed batch."""
        return self._latest().delivery

    def deliveries(self) -> list[str]:
        """Return all committed batch IDs, oldest first. This is the only method that reads the full commit log."""
        return [
            self._commit(version).delivery for version in range(self._next_version())
        ]

    def has(self, batch_id: object) -> bool:
        """Return whether the batch has already been committed."""
        attempts = map(int, Location(self.spark, self._attempts(batch_id)).names())
        return any(
            self._marker(n).exists() and self._commit(n).delivery == str(batch_id)
            for n in attempts
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `keys_df`, which holds some or all of the key columns."""
        latest = self._latest()
        df = self._rows(latest.live, latest.schema)
        if keys_df is not None:
            df = lookup(df, keys_df, keys_df.columns, "left_semi")
        if self.keys and len(latest.live) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("_version", "_age")

    def write(self, df: DataFrame, batch_id: object) -> None:
        """Upsert `df`, which must have unique keys, or append it if the table has no keys."""
        if self.is_empty():
            return self.replace(df, batch_id)
        latest = self._latest()
        to_compact = self._due_for_compaction(latest)
        if to_compact and self.keys:
            df = lookup(
                self.read(), df.select(*self.keys), self.keys, "left_anti"
            ).unionByName(df)
        elif to_compact:
            df = df.unionByName(self._rows(to_compact, latest.schema).drop("_version"))
        return self._store(
            df,
            batch_id,
            [version for version in latest.live if version not in to_compact],
        )

    def add_totals(self, totals: DataFrame, batch_id: object) -> None:
        """Merge `totals` with the stored totals for the same keys using `combine_totals`, and upsert the result."""
        existing_totals = (
            [] if self.is_empty() else [self.read(totals.select(*self.keys))]
        )
        self.write(combine_totals([*existing_totals, totals], self.keys), batch_id)

    def replace(self, df: DataFrame, batch_id: object) -> None:
        """Replace the table's contents with `df`."""
        self._store(df, batch_id, [])

    def superseded_folders(self) -> list[str]:
        """List the version directories that new readers no longer use, for a retention job to delete."""
        live_versions = [] if self.is_empty() else self._latest().live
        return [
            self._folder(version)
            for version in range(self._next_version())
            if version not in live_versions
        ]

    def _due_for_compaction(self, latest: Commit) -> list[int]:
        """Return the live versions to compact into the next version."""
        if self.keys:
            return latest.live if len(latest.live) >= self.compact_after else []
        batch_count, tier_size = latest.version + 2, 1
        while batch_count % (tier_size * self.compact_after) == 0:
            tier_size *= self.compact_after
        return [
            version for version in latest.live if version >= batch_count - tier_size
        ]

    def _store(
        self, df: DataFrame, batch_id: object, retained_versions: list[int]
    ) -> None:
        if self.has(batch_id):
            return
        version = self._next_version()
        safe_overwrite_writer(df, self._folder(version)).partitionBy(
            *self.partition_by
        ).save(format="parquet")
        attempt_marker = Location(self.spark, f"{self._attempts(batch_id)}/{version}")
        if not attempt_marker.exists():
            attempt_marker.create()
        commit = Commit(
            version, str(batch_id), [*retained_versions, version], df.schema.jsonValue()
        )
        self._marker(version).create(json.dumps(commit._asdict()))

    def _rows(self, versions: Sequence[int], schema: dict) -> DataFrame:
        # Repeated summing only widens column types, so the latest schema can read all older versions.
        reader = self.spark.read.schema(
            StructType.fromJson(schema).add("_version", "long")
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _next_version(self) -> int:
        """Find the first unused version by exponential then binary search. Relies on versions being contiguous."""
        low, high = -1, 0
        while self._marker(high).exists():
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._marker(mid).exists() else (low, mid)
        return high

    def _latest(self) -> Commit:
        if self.is_empty():
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return self._commit(self._next_version() - 1)

    def _commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._marker(version).read_text()))

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version}")

    def _attempts(self, batch_id: object) -> str:
        return f"{self.path}/_attempts/of-{quote(str(batch_id), safe='')}"

    def _folder(self, version: int) -> str:
        return f"{self.path}/_version={version}"
