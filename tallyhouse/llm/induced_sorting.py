"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64_view, lengths_to_offsets

PENDING = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of all suffixes of `data`, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8) + np.int16(1)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length in bytes of its suffix and its suffix array predecessor.

    If a position and its predecessor both continue the match that starts one byte earlier, the value is reducible:
    both matches end at the same position. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    uint64_view = sliding_uint64_view(data)
    byte_view = np.frombuffer(data + b"\0", np.uint8)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        byte_view[: size - 1] != byte_view[predecessors[:-1]]
    )

    positions = np.flatnonzero(is_irreducible)
    max_lengths = size - np.maximum(positions, predecessors[positions])
    lcp = _match_lengths(
        uint64_view, positions, predecessors[positions], max_lengths // 8, stride=8
    )
    lcp += _match_lengths(
        byte_view, positions + lcp, predecessors[positions] + lcp, max_lengths - lcp
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + lcp
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols)
    is_s_type = _is_s_type(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = _induce(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    lms_ranks = np.zeros(len(lms_positions), np.int32)
    lms_ranks[order[1:]] = np.cumsum(
        _match_lengths(symbols, starts[1:], starts[:-1], compare_lengths) < lengths[1:]
    )
    return _induce(symbols, is_s_type, lms_positions[_sort_suffixes(lms_ranks)])


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). The type is determined at the end of each run of equal symbols."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _induce(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From the sorted LMS suffixes, induce L-type suffixes left to right, then S-type suffixes right to left."""
    sizes = np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(sizes)
    s_counts = np.bincount(symbols[is_s_type], minlength=len(sizes))
    is_s_slot = np.repeat(
        np.tile([False, True], len(sizes)),
        np.column_stack([sizes - s_counts, s_counts]).ravel(),
    )

    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first pass should skip.
    slots = np.where(is_s_slot, 0, PENDING)
    lms_symbols = symbols[sorted_lms]
    slots[
        bucket_offsets[lms_symbols + 1]
        - np.searchsorted(lms_symbols, lms_symbols, "right")
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(slots, bucket_offsets[:-1].copy(), symbols, ~is_s_type)
    slots[1:][is_s_slot[1:]] = PENDING
    _induce_pass(slots[::-1], len(slots) - bucket_offsets[1:], symbols, is_s_type)
    return slots


def _induce_pass(
    slots: np.ndarray, next_free: np.ndarray, symbols: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan the slots in order, writing each suffix's predecessor to its bucket's next free slot if `type_mask` selects it.

    All slots before the first pending one are final, so they are processed as one batch.
    """
    prev_symbols = np.roll(np.where(type_mask, symbols, -1), 1)
    prev_symbols[0] = -1
    cursor, batch_size = 0, 1
    while cursor < len(slots):
        batch = slots[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == PENDING:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = 4 * len(batch) + 256

        buckets = prev_symbols[batch]
        source_indices = (buckets >= 0).nonzero()[0]
        source_indices = source_indices[buckets[source_indices].argsort(kind="stable")]
        buckets = buckets[source_indices].astype(np.int64)
        target_slots = (
            next_free[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        )
        slots[target_slots] = batch[source_indices] - 1
        next_free[buckets] = target_slots + 1


def _match_lengths(
    values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_steps: np.ndarray,
    stride: int = 1,
) -> np.ndarray:
    """Return the match length for each pair of positions, comparing at most `max_steps` values spaced `stride` apart."""
    lengths = np.zeros(len(left), np.int64)
    active, steps = np.flatnonzero(max_steps), 0
    while len(active):
        active = active[
            values[left[active] + steps * stride]
            == values[right[active] + steps * stride]
        ]
        steps += 1
        lengths[active] = steps * stride
        active = active[max_steps[active] > steps]
    return lengths
