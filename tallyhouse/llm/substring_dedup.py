"""Substring deduplication over word windows, using a count-min sketch as a prefilter for exact grouping.

The first pass sketches each block's window counts and merges the sketches. The sketch is sharded by hash, with
all counters for a window in one shard, so it scales with the corpus and is never collected in one place.
The second pass groups only the windows with an estimated count of at least two, by 128-bit fingerprint. The
sketch never underestimates, so no duplicate is missed; false positives end up in singleton groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    merge_spans,
    find_runs,
    mix64,
    split_spans_at_offsets,
    window_hashes,
)
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    Entries,
    to_routing_fields,
    to_shard_addresses,
    process_shard_requests,
    find_response_indices,
)
from tallyhouse.llm.words import Words

RESULT_COLUMNS = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch dimensions: `depth` rows, each with `counters_per_key` counters per inserted key.

    The defaults give a false positive rate of about 1% for unique windows.
    """

    depth: int = 3
    counters_per_key: float = 4.0

    def estimates(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build the sketch and estimate each key's total count as the minimum of its counters across rows."""
        width = np.uint64(max(1, len(keys) * self.counters_per_key))
        min_counts = np.full(len(keys), np.inf)
        for row in range(self.depth):
            hashes = mix64(keys.view(np.uint32) | np.uint64(row << 32)) >> np.uint64(32)
            buckets = (hashes * width >> np.uint64(32)).view(np.int64)
            np.minimum(
                min_counts, np.bincount(buckets, counts)[buckets], out=min_counts
            )
        return min_counts


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    sketch: CountMin = CountMin(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed, including the first. Adds or replaces the columns `n_words`, `n_removed`,
    `removed` (half-open spans of word indices) and `kept_text` (the text without the removed words and their
    trailing whitespace).

    Each row is a separate document regardless of `doc_id`, so duplicate rows match each other. Null text is treated
    as empty, text shorter than a window is unchanged, and long text is not truncated. Empty input gives empty output.
    """
    blocks = Blocks(docs, block_bytes)
    sketches = blocks.ask(
        partial(_sketch_block, window, blocks.count), "key int, count int"
    )
    suspects = process_shard_requests(
        sketches, partial(_merge_sketches, sketch), "key int"
    )
    candidates = blocks.ask_again(
        suspects,
        partial(_find_candidates, window, blocks.count),
        "high long, low long, word int",
    )
    repeats = process_shard_requests(candidates, _confirm_repeats, "word int")
    return blocks.conclude(
        repeats, partial(_remove_repeated_words, window), RESULT_COLUMNS
    )


def _sketch_block(window: int, shards: int, block: Block) -> Entries:
    """Build a block's sparse sketch. Each key maps to one counter in every sketch row of its shard."""
    addresses = np.sort(to_shard_addresses(Words(block.texts).windows(window), shards))
    group_starts, counts = find_runs(addresses)
    return {
        **to_routing_fields(addresses[group_starts]),
        "count": counts.astype(np.int32),
    }


def _merge_sketches(sketch: CountMin, entries: Entries) -> Entries:
    """Merge the sketches and return each block's keys with an estimated count of at least two."""
    is_candidate = sketch.estimates(entries["key"], entries["count"]) >= 2
    return {"peer": entries["peer"][is_candidate], "key": entries["key"][is_candidate]}


def _find_candidates(
    window: int, shards: int, block: Block, suspects: Entries
) -> Entries:
    """Return the fingerprint and position of each window flagged by the sketch.

    Each fingerprint is sent to its hash shard once per block. Duplicates within a block are grouped in that
    block's own shard instead, which prevents very frequent passages from causing skew.
    """
    words = Words(block.texts)
    word_hashes = words.hashes()
    positions = words.window_starts(window)
    high = window_hashes(word_hashes, window)
    positions = positions[
        find_response_indices(to_shard_addresses(high[positions], shards), suspects)
        >= 0
    ]
    high = high[positions]
    low = window_hashes(word_hashes, window, seed=1)[positions]
    order, group_starts, is_duplicate = _group_fingerprints(high, low)
    indices = np.concatenate([order[group_starts], order[is_duplicate]])
    peers = to_shard_addresses(high[indices], shards) >> 32
    peers[len(group_starts) :] = block.number
    return {
        "peer": peers,
        "high": high[indices].view(np.int64),
        "low": low[indices].view(np.int64),
        "word": positions[indices],
    }


def _confirm_repeats(entries: Entries) -> Entries:
    """Return each block's candidates whose fingerprint occurs more than once."""
    order, _, is_duplicate = _group_fingerprints(entries["high"], entries["low"])
    duplicate_indices = np.sort(order[is_duplicate])
    return {
        "peer": entries["peer"][duplicate_indices],
        "word": entries["word"][duplicate_indices],
    }


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints' sort indices, plus the group starts and a duplicate mask in sorted order."""
    order = np.lexsort([low, high])
    group_starts, counts = find_runs(high[order], low[order])
    return order, group_starts, np.repeat(counts > 1, counts)


def _remove_repeated_words(
    window: int, block: Block, repeats: Entries
) -> Iterator[tuple]:
    words = Words(block.texts)
    duplicate_spans = merge_spans(repeats["word"], repeats["word"] + window)
    for doc_idx, (text, spans) in enumerate(
        zip(block.texts, split_spans_at_offsets(*duplicate_spans, words.offsets))
    ):
        if spans:
            word_starts = (
                words.starts[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
                - words.text_starts[doc_idx]
            )
            boundaries = [
                0,
                *np.append(word_starts, len(text))[np.ravel(spans)],
                len(text),
            ]
            text = b"".join(
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        yield words.counts[doc_idx], sum(
            end - start for start, end in spans
        ), spans, text.decode(errors="replace")
