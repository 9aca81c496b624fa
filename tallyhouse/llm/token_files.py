"""Read and write a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

    <path>/segments/  one file per partition, in stream order. Each row holds consecutive complete documents: their
                      ids and lengths, the blocks packed by `patched_blocks`, and an index of block offsets
    <path>/parts/     each partition's start offset in the stream. Written last, so it acts as a completion marker

The packed bytes are stored in uncompressed Parquet, so Spark handles commits and task retries on any file system.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.frames import broadcast_object
from tallyhouse.llm.patched_blocks import BLOCK_IDS, pack, unpack
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.llm.words import text_chunks

SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 0.9,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder by ascending `doc_id`.

    Each block's bit width fits at least the fraction `percentile` of its token ids. Null or empty text encodes to
    just `end_id`. All rows are written, including duplicates: ties on `doc_id` are broken by the CRC-32 of the text,
    and null ids sort last. Other columns are ignored, and empty input produces files with no documents.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_object(spark, encoder)
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), crc32("text")]
    (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .withColumn("part", spark_partition_id())
        .mapInArrow(
            partial(_pack_partition, broadcast_encoder, end_id, percentile),
            from_arrow_schema(SEGMENT_SCHEMA),
        )
        .write.option("parquet.enable.dictionary", "false")
        .parquet(f"{path}/segments", compression="none")
    )
    # One row per partition keeps both this unpartitioned window and the readers' broadcast small.
    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32).

    If `between` is set, only documents in that inclusive id range are read, and only their blocks are decoded.
    """
    segments = _read_segments(spark, path)
    if between:
        segments = segments.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    segments_with_offsets = segments.join(
        broadcast(spark.read.parquet(f"{path}/parts")), "part"
    )
    return segments_with_offsets.mapInArrow(
        partial(_unpack_segments, between), from_arrow_schema(DOCUMENT_SCHEMA)
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _pack_partition(
    encoder: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        doc_id_iter = iter(batch["doc_id"].to_pylist())
        for texts in text_chunks(batch["text"]):
            doc_ids = [next(doc_id_iter) for _ in texts]
            token_ids, lengths = encoder.value.encode(texts)
            token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
            blocks, block_starts = pack(token_ids, percentile)
            segment = {
                "part": batch["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(token_ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": max(
                    (doc_id for doc_id in doc_ids if doc_id is not None), default=None
                ),
                "doc_ids": doc_ids,
                "lengths": lengths + 1,
                "block_starts": block_starts.astype(np.int32),
                "blocks": blocks,
            }
            offset += len(token_ids)
            yield pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)


def _unpack_segments(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = segment["doc_ids"].values
        low, high = 0, len(doc_ids)
        if between:
            sorted_ids = doc_ids.drop_null().to_numpy()
            low = np.searchsorted(sorted_ids, between[0])
            high = np.searchsorted(sorted_ids, between[1], "right")
        if low >= high:
            continue
        doc_offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())[
            low : high + 1
        ]
        first_block, last_block = (
            doc_offsets[0] // BLOCK_IDS,
            (doc_offsets[-1] - 1) // BLOCK_IDS,
        )
        token_ids = unpack(
            segment["blocks"].as_py(),
            segment["block_starts"].values.to_numpy()[first_block : last_block + 1],
        )
        encoded_docs = [
            doc_tokens.astype("<u4").tobytes()
            for doc_tokens in np.split(
                token_ids, doc_offsets - first_block * BLOCK_IDS
            )[1:-1]
        ]
        starts = (
            doc_offsets[:-1] + segment["part_start"].as_py() + segment["offset"].as_py()
        )
        yield pa.record_batch(
            [doc_ids[low:high], starts, np.diff(doc_offsets), encoded_docs],
            DOCUMENT_SCHEMA,
        )
