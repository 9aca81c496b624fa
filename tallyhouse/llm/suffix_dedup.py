"""Remove byte substrings that occur in an earlier document, using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so the corpus is partitioned by content. The anchor
(minimizer) of a fixed-length byte window is the minimum hash of its substrings of about half that length, so equal
windows have equal anchors. The first pass counts anchors; a window with a unique anchor cannot be a duplicate.
Every other anchor is assigned one route (a partition key), and the text segments containing its windows are
suffix-sorted together in that route's shard:

- A rare anchor is routed by the hash of one page of text that contains it. Adjacent anchors in a duplicated
  passage then share a route, so the passage is shuffled in long segments.
- A common anchor is routed by its own key, so a page of boilerplate does not pull them all into one shard.
- A hot (`CROWDED`) anchor would fill a shard by itself, so each of its windows is routed by the window's hash.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_spans_at_offsets,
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
from tallyhouse.llm.induced_sorting import permuted_lcp_array, suffix_array

RESULT_COLUMNS = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"
SEGMENT_FIELDS = (
    "route int, content binary, length int, doc_id long, places array<long>"
)
CROWDED, UNIQUE = -1, -2
HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects the result.

    `common` and `crowded` are the occurrence counts above which an anchor is treated as common or hot.
    `array_bytes` is the approximate input size of each suffix array.
    """

    page_bytes: int = 1024
    common: int = 512
    crowded: int = 30_000
    array_bytes: int = 1 << 20
    block_bytes: int = BLOCK_BYTES


class Segment(NamedTuple):
    """A byte segment routed to a shard. `places` holds the block offsets where it occurs in document `doc_id`."""

    route: int
    content: bytes
    doc_id: int
    places: Sequence[int]


def remove_earlier_strings(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are detected on the original input and may overlap, but never cross document boundaries. Adds or replaces
    the columns `n_bytes`, `n_removed`, `removed` (maximal half-open byte spans) and `kept_bytes` (binary, because a
    span boundary may split a character).

    Rows with equal ids are not deduplicated against each other, and rows with a null id are excluded from matching.
    Null text is treated as empty, long text is not truncated, and empty input gives empty output.
    """
    blocks = Blocks(docs, sharding.block_bytes)
    shared_args = length, sharding, blocks.count
    anchors = blocks.ask(
        partial(_count_anchors, *shared_args), "key int, count int, page int"
    )
    routes = process_shard_requests(
        anchors, partial(_choose_routes, sharding), "key int, route int"
    )
    segments = blocks.ask_again(
        routes, partial(_emit_segments, *shared_args), SEGMENT_FIELDS
    )
    matches = process_shard_requests(
        segments, partial(_match_shard, length, sharding), "start long, end long"
    )
    return blocks.conclude(matches, _remove_matched_bytes, RESULT_COLUMNS)


def _count_anchors(
    length: int, sharding: ShardingConfig, shards: int, block: Block
) -> Entries:
    """Return each anchor in a block with its occurrence count and the minimum hash of the pages containing it."""
    anchors, _, starts, _ = _anchor_runs(block, length)
    page_hashes = arrays.mix64(
        (starts // sharding.page_bytes * shards + block.number).view(np.uint64)
    ) >> np.uint64(33)
    addresses = to_shard_addresses(anchors, shards)
    order = np.argsort(addresses)
    group_starts, counts = find_runs(addresses[order])
    return {
        **to_routing_fields(addresses[order[group_starts]]),
        "count": counts,
        "page": np.minimum.reduceat(page_hashes[order], group_starts),
    }


def _choose_routes(sharding: ShardingConfig, entries: Entries) -> Entries:
    """Assign a route to every anchor that occurs more than once, and return it to each block with that anchor."""
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    group_starts, block_counts = find_runs(keys)
    totals = np.add.reduceat(entries["count"][order], group_starts, dtype=np.int64)
    page_routes = np.minimum.reduceat(entries["page"][order], group_starts)
    anchor_routes = keys[group_starts] & 0x7FFFFFFF
    routes = np.select(
        [totals > sharding.crowded, totals > sharding.common],
        [CROWDED, anchor_routes],
        page_routes,
    )
    is_repeated = np.repeat(totals > 1, block_counts)
    return {
        "peer": entries["peer"][order[is_repeated]],
        "key": keys[is_repeated],
        "route": np.repeat(routes, block_counts)[is_repeated],
    }


def _emit_segments(
    length: int, sharding: ShardingConfig, shards: int, block: Block, routes: Entries
) -> Entries:
    """Emit each distinct segment in a block with the id of the first document that contains it.

    Occurrences in the block's later documents are known duplicates. They are sent to the block's own shard without
    their content, which prevents very frequent passages from causing skew.
    """
    segments, duplicate_segments = _merge_duplicate_segments(
        _route_segments(length, sharding, shards, block, routes)
    )
    windows, duplicate_windows = _merge_duplicate_segments(
        window
        for segment in segments
        if segment.route == CROWDED
        for window in _split_into_windows(segment, length)
    )
    candidates = [segment for segment in segments if segment.route != CROWDED] + windows
    duplicates = duplicate_segments + duplicate_windows
    output_segments = candidates + duplicates
    return {
        "peer": np.array(
            [segment.route % shards for segment in candidates]
            + [block.number] * len(duplicates),
            np.int32,
        ),
        "route": pa.array([segment.route for segment in output_segments], pa.int32()),
        "content": pa.array(
            [segment.content for segment in candidates] + [None] * len(duplicates),
            pa.binary(),
        ),
        "length": pa.array(
            [len(segment.content) for segment in output_segments], pa.int32()
        ),
        "doc_id": pa.array([segment.doc_id for segment in output_segments], pa.int64()),
        "places": pa.array(
            [segment.places for segment in output_segments], pa.list_(pa.int64())
        ),
    }


def _route_segments(
    length: int, sharding: ShardingConfig, shards: int, block: Block, routes: Entries
) -> Iterator[Segment]:
    """Yield segments of up to one page of consecutive windows that share a route, in ascending document order."""
    anchors, doc_indices, starts, stops = _anchor_runs(block, length)
    run_routes = np.append(routes["route"], UNIQUE)[
        find_response_indices(to_shard_addresses(anchors, shards), routes)
    ]
    group_starts, counts = find_runs(run_routes, doc_indices)
    routed_spans = np.column_stack(
        [
            run_routes[group_starts],
            doc_indices[group_starts],
            starts[group_starts],
            stops[group_starts + counts - 1],
        ]
    )
    data = b"".join(block.texts)
    for route, doc_idx, span_start, span_stop in routed_spans[
        run_routes[group_starts] != UNIQUE
    ].tolist():
        for start in range(span_start, span_stop, sharding.page_bytes):
            end = min(start + sharding.page_bytes, span_stop) + length - 1
            yield Segment(route, data[start:end], block.doc_ids[doc_idx], [start])


def _split_into_windows(segment: Segment, length: int) -> Iterator[Segment]:
    positions = np.asarray(segment.places)
    for offset in range(len(segment.content) - length + 1):
        window = segment.content[offset : offset + length]
        yield Segment(
            zlib.crc32(window) >> 1, window, segment.doc_id, positions + offset
        )


def _merge_duplicate_segments(
    sorted_segments: Iterable[Segment],
) -> tuple[list[Segment], list[Segment]]:
    """Merge equal segments into one for the first document that contains them and one for all later documents.

    The input must be in ascending document order.
    """
    first_doc_ids, originals, duplicates = {}, {}, {}
    for route, content, doc_id, positions in sorted_segments:
        first_doc_id = first_doc_ids.setdefault((route, content), doc_id)
        (originals if first_doc_id == doc_id else duplicates).setdefault(
            (route, content, first_doc_id), []
        ).append(positions)
    return tuple(
        [
            Segment(*key, np.concatenate(chunks) if len(chunks) > 1 else chunks[0])
            for key, chunks in positions_by_key.items()
        ]
        for positions_by_key in (originals, duplicates)
    )


def _match_shard(length: int, sharding: ShardingConfig, entries: Entries) -> Entries:
    """Return each block's byte spans that also occur in an earlier document."""
    keys = list(zip(entries["route"].tolist(), entries["content"].to_pylist()))
    doc_ids = entries["doc_id"].tolist()
    first_doc_ids = {}
    for key, doc_id in zip(keys, doc_ids):
        if key[1] is not None:
            first_doc_ids[key] = min(doc_id, first_doc_ids.get(key, doc_id))

    spans_by_key = {}
    for batch in _batch_by_route(sorted(first_doc_ids), sharding.array_bytes):
        spans = _find_duplicate_spans(
            [content for _, content in batch],
            np.array([first_doc_ids[key] for key in batch]),
            length,
        )
        spans_by_key.update(zip(batch, spans))

    matches = [
        (entry_idx, *span)
        for entry_idx, (key, doc_id, size) in enumerate(
            zip(keys, doc_ids, entries["length"].tolist())
        )
        for span in (
            spans_by_key[key] if first_doc_ids.get(key) == doc_id else [(0, size)]
        )
    ]
    entry_indices, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    position_lists = entries["places"].take(entry_indices)
    span_indices = position_lists.value_parent_indices().to_numpy()
    positions = position_lists.flatten().to_numpy()
    return {
        "peer": entries["peer"][entry_indices[span_indices]],
        "start": positions + starts[span_indices],
        "end": positions + ends[span_indices],
    }


def _batch_by_route(
    keys: list[tuple[int, bytes]], batch_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Batch sorted (route, content) pairs into about `batch_bytes` bytes each, without splitting a route."""
    group_starts, counts = find_runs(np.array([route for route, _ in keys]))
    route_offsets = lengths_to_offsets([len(content) for _, content in keys])[
        group_starts
    ]
    for start, count in zip(
        *find_runs(np.repeat(route_offsets // batch_bytes, counts))
    ):
        yield keys[start : start + count]


def _find_duplicate_spans(
    contents: list[bytes], doc_ids: np.ndarray, length: int
) -> list[list[tuple[int, int]]]:
    """For each segment, return the spans covered by windows that also occur in a segment with a smaller document id.

    Suffixes that start with the same window are adjacent in the suffix array, with a longest common prefix (LCP)
    of at least `length`. Suffixes whose window would cross into the next segment are ignored.
    """
    data = b"".join(contents)
    sizes = np.array([len(content) for content in contents])
    offsets = lengths_to_offsets(sizes)
    suffixes = suffix_array(data)
    window_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < length)
    segment_indices = np.repeat(np.arange(len(contents), dtype=np.int32), sizes)[
        suffixes
    ]
    in_bounds = suffixes + length <= offsets[segment_indices + 1]
    suffix_doc_ids = doc_ids[segment_indices[in_bounds]]
    group_starts, counts = find_runs(window_ids[in_bounds])
    starts = suffixes[in_bounds][
        suffix_doc_ids
        > np.repeat(np.minimum.reduceat(suffix_doc_ids, group_starts), counts)
    ]
    return split_spans_at_offsets(starts, starts + length, offsets)


def _remove_matched_bytes(block: Block, matches: Entries) -> Iterator[tuple]:
    offsets = lengths_to_offsets([len(text) for text in block.texts])
    for text, spans in zip(
        block.texts, split_spans_at_offsets(matches["start"], matches["end"], offsets)
    ):
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        yield len(text), len(text) - len(kept_bytes), spans, kept_bytes


def _anchor_runs(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of consecutive windows that share an anchor within each document.

    Returns each run's anchor, document index and half-open range of window start offsets in the concatenated texts.
    """
    data = b"".join(block.texts).ljust(length)
    anchors, run_offsets = [], []
    for offset in range(0, len(data) - length + 1, HASH_BATCH_SIZE):
        batch_anchors = _string_anchors(
            data[offset : offset + HASH_BATCH_SIZE + length - 1], length
        )
        run_starts, _ = find_runs(batch_anchors)
        anchors.append(batch_anchors[run_starts])
        run_offsets.append(run_starts + offset)
    anchors = np.concatenate(anchors)
    run_offsets = np.concatenate(run_offsets)
    run_starts, _ = find_runs(anchors)
    anchors = anchors[run_starts]
    run_offsets = np.append(run_offsets[run_starts], len(data))

    doc_offsets = lengths_to_offsets([len(text) for text in block.texts])
    doc_starts = doc_offsets[:-1]
    doc_stops = doc_offsets[1:] - length + 1
    is_eligible = (doc_starts < doc_stops) & [
        doc_id is not None for doc_id in block.doc_ids
    ]
    first_runs = np.searchsorted(run_offsets, doc_starts, "right") - 1
    run_counts = np.where(
        is_eligible, np.searchsorted(run_offsets, doc_stops) - first_runs, 0
    )
    run_indices = concat_ranges(first_runs, run_counts)
    doc_indices = np.repeat(np.arange(len(run_counts)), run_counts)
    starts = np.maximum(run_offsets[run_indices], doc_starts[doc_indices])
    ends = np.minimum(run_offsets[run_indices + 1], doc_stops[doc_indices])
    # Rehash the anchors: minimum hashes are small values, so they would all map to the first shards.
    return arrays.mix64(anchors[run_indices]), doc_indices, starts, ends


def _string_anchors(data: bytes, length: int) -> np.ndarray:
    """Compute the anchor of every window of `length` bytes in `data`."""
    ngram_size = max(1, (length - 1) // 2)
    uint64_windows = arrays.sliding_uint64_view(data).copy()
    ngram_count = len(data) - ngram_size + 1
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += (
            uint64_windows[offset : offset + ngram_count]
            & arrays.BYTE_MASKS[min(ngram_size - offset, 8)]
        )
        hashes *= arrays.GOLDEN_GAMMA
    return arrays.sliding_reduce(hashes, length - ngram_size + 1, np.minimum)
