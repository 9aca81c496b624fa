"""Executor-side text processing: size-bounded chunking, word tokenisation and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    window_hashes,
)

CHUNK_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables for tokenisation; each maps its separators to a space.
CASE_PRESERVING_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in LOWERCASE_TABLE
)


class Words:
    """A tokenised batch of texts with batch-wide word indices: text i spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_PRESERVING_TABLE
    ):
        self.data = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block_hashes = mix64(blocks[starts] & BYTE_MASKS[np.minimum(remaining, 8)])
            return mix64(block_hashes + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int, seed: int = 0) -> np.ndarray:
        """Return the hashes of the windows at `window_starts`."""
        return window_hashes(self.hashes(), width, seed)[self.window_starts(width)]

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index `start` (inclusive) to `stop` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive whole texts in chunks of about `CHUNK_BYTES` to limit per-task memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, count in zip(
        *find_runs(lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES)
    ):
        yield as_bytes(texts.slice(start, count))


def map_texts(func: Callable[[list[bytes]], Iterable], result_type: str) -> Column:
    """Apply `func` to the `text` column in chunks; it must return one value of SQL type `result_type` per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(list(func(chunk)), arrow_type) for chunk in text_chunks(texts)]
        )

    # The UDF is deterministic; asNondeterministic only stops Catalyst from re-evaluating it for a filter.
    return arrow_udf(map_chunks, spark_type).asNondeterministic()("text")
