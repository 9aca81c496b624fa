"""NumPy idioms for the ragged arrays, spans and hashes that tasks work on."""

from collections.abc import Callable, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian 64-bit number.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ascending spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def split_spans_at_offsets(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> list[list[tuple[int, int]]]:
    """The union of spans over pieces laid end to end, cut at the pieces' borders and counted from each one's start."""
    starts, ends = merge_spans(starts, ends)
    lows = np.searchsorted(ends, offsets[:-1], "right")
    highs = np.searchsorted(starts, offsets[1:])
    spans = list(zip(starts.tolist(), ends.tolist()))
    return [
        [
            (max(start, begin) - begin, min(end, stop) - begin)
            for start, end in spans[low:high]
            if begin < stop
        ]
        for begin, stop, low, high in zip(
            offsets.tolist(), offsets[1:].tolist(), lows.tolist(), highs.tolist()
        )
    ]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value per `width` consecutive ones, in log(width) steps that each `combine` two covering windows."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, in place and one to one."""
    for shift, factor in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every `width` consecutive hashes, in their order. Each seed gives another hash function."""
    salted = hashes ^ np.uint64(seed << 32 | width)
    return sliding_reduce(
        salted, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose entry i is the little-endian number in bytes i to i + 7, with zeros past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
