"""Incrementally maintained token totals by source, language and tokenizer version.

Changes are applied as signed deltas, so the cost of a batch is proportional to its size and the corpus is never
recounted. The totals are additive, so batches can be committed in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from tallyhouse.llm.frames import broadcast_object
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.llm.words import map_texts
from tallyhouse.operators.totals import combine_totals
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.workspace import materialize

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")


def token_counts(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return `doc_id`, the rollup keys and the measures of the full text for each row of `docs`.

    Null or empty text counts as one document with zero tokens and bytes. Other columns are ignored.
    """
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(encoder.version).alias("tokenizer"),
        lit(1).cast("long").alias("n_docs"),
        map_texts(lambda texts: broadcast_encoder.value.encode(texts)[1], "long").alias(
            "n_tokens"
        ),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )


class TokenRollup:
    """Token totals stored at `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, KEYS)
        self._nothing = spark.range(0).select(
            *[lit(None).cast("string").alias(key) for key in KEYS],
            *[col("id").alias(name) for name in MEASURES],
        )

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Atomically apply a batch of `token_counts` rows. Return False if it was already committed, else True.

        `revised` holds the counts before and after an update, which may also change a document's keys. Commits are
        idempotent: an already committed `batch_id` is skipped without reading its data, so a failed job can be rerun.
        Duplicate rows are all counted, null keys are grouped like any other value, and empty batches are allowed.
        """
        if self._table.has(batch_id):
            return False
        before, after = revised or (None, None)
        deltas = [
            counts.select(*KEYS, *[(sign * col(name)).alias(name) for name in MEASURES])
            for sign, counts in [(1, inserted), (-1, deleted), (-1, before), (1, after)]
            if counts is not None
        ]
        self._table.add_totals(
            materialize(combine_totals([self._nothing, *deltas], KEYS)), batch_id
        )
        return True

    def totals(self, by: Sequence[str] = ("source", "lang")) -> DataFrame:
        """Sum the measures by tokenizer version and the keys in `by`, omitting groups whose totals are all zero.

        A total can be temporarily negative if a delete is committed before the corresponding insert.
        """
        stored_totals = self._nothing if self._table.is_empty() else self._table.read()
        totals = stored_totals.groupBy(*by, "tokenizer").agg(
            *[F.sum(name).alias(name) for name in MEASURES]
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
