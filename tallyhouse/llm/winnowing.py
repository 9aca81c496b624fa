"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is its k-gram with the minimum hash. Two texts that share a window select the same
k-gram, so a join on fingerprints has no false negatives. Each fingerprint carries its context words, which are used
to expand a match to the full windows containing its k-gram. Benchmark items are joined on these windows, so a phrase
common to many documents and many items never causes a many-to-many join explosion.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from tallyhouse.llm.arrays import find_runs, sliding_reduce, window_hashes
from tallyhouse.llm.frames import PassthroughFrame, materialise_for_join, text_key
from tallyhouse.llm.words import ALPHANUMERIC_TABLE, Words, map_texts
from tallyhouse.workspace import written_table

FILTER_BITS = 1 << 26
FINGERPRINTS_TYPE = "array<struct<window: int, bit: int, gram: binary, start: long, around: array<binary>>>"


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Flag document words that are part of a run of `window` consecutive words shared with a benchmark item.

    `benchmark` has `item_id` and `text`; an item shorter than `window` is treated as one window. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. `gram` only trades the fingerprint count
    against false-positive candidates. Adds `n_words`, `hit_words` (sorted word indices), `item_ids` (sorted,
    distinct) and `contaminated`, overwriting existing columns with these names.

    Each row is evaluated on its full text only, so ids may be null or duplicated. A null or empty text has no words.
    An item with a null id flags words but is omitted from `item_ids`. An empty benchmark flags nothing, and empty
    `docs` give an empty result.
    """
    passthrough = PassthroughFrame(docs, "text")
    benchmark_index = _build_benchmark_index(benchmark, window, gram)
    item_passages = (
        _expand_to_windows(benchmark_index).select("passage", "item_id").distinct()
    )
    matches = (
        _expand_to_windows(_match_fingerprints(passthrough.rows, benchmark_index, gram))
        .join(item_passages, "passage")
        .groupBy("key")
        .agg(
            collect_set(struct("first", "last")).alias("spans"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    word_indices = flatten(
        transform("spans", lambda span: sequence(span["first"], span["last"]))
    )
    hits = matches.select(
        "key", array_sort(array_distinct(word_indices)).alias("hit_words"), "item_ids"
    )
    joined = passthrough.rows.withColumn("key", text_key()).join(
        materialise_for_join(hits, "benchmark-hits"), "key", "left"
    )
    output_cols = {
        "n_words": map_texts(
            lambda texts: Words(texts, ALPHANUMERIC_TABLE).counts, "long"
        ),
        "hit_words": coalesce("hit_words", array()),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": col("hit_words").isNotNull(),
    }
    return passthrough.restore(joined.withColumns(output_cols), *output_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, preserving the input schema."""
    passthrough = PassthroughFrame(docs, "text")
    benchmark_index = _build_benchmark_index(benchmark, window, gram)
    passages = _expand_to_windows(benchmark_index).select("passage").distinct()
    contaminated_keys = (
        _expand_to_windows(_match_fingerprints(passthrough.rows, benchmark_index, gram))
        .join(passages, "passage")
        .select("key")
        .distinct()
    )
    return passthrough.restore(
        passthrough.rows.withColumn("key", text_key()).join(
            materialise_for_join(contaminated_keys, "leaks"), "key", "anti"
        )
    )


def _build_benchmark_index(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Build and persist a table with one row per benchmark item and fingerprint."""
    fingerprints_col = map_texts(
        partial(_item_fingerprints, window, gram), FINGERPRINTS_TYPE
    )
    fingerprints = benchmark.select("item_id", fingerprints_col.alias("prints")).select(
        "item_id", inline("prints")
    )
    return written_table(fingerprints, "benchmark-fingerprints")


def _match_fingerprints(
    docs: DataFrame, benchmark_index: DataFrame, gram: int
) -> DataFrame:
    """Return the document fingerprints found in the benchmark index, deduplicated per text `key`."""
    windows = [
        row.window for row in benchmark_index.select("window").distinct().collect()
    ]
    fingerprints_col = map_texts(
        partial(
            _text_fingerprints, windows, gram, _build_membership_filter(benchmark_index)
        ),
        FINGERPRINTS_TYPE,
    )
    fingerprints = docs.select(
        text_key().alias("key"), fingerprints_col.alias("prints")
    ).select("key", inline("prints"))
    benchmark_keys = benchmark_index.select("window", "bit", "gram").distinct()
    return fingerprints.join(benchmark_keys, benchmark_keys.columns).distinct()


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints to one row per window, with its words in `passage` and word indices `first` to `last`."""
    shift = col("shift")
    window_size = col("window")
    first = col("start") + shift
    exploded = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), F.size("around") - window_size))
    )
    passage = F.slice("around", shift + 1, window_size)
    return exploded.withColumns(
        {"passage": passage, "first": first, "last": first + window_size - 1}
    )


def _build_membership_filter(benchmark_index: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap that filters out most non-matching fingerprints before the join."""
    blocks = benchmark_index.groupBy(expr("bit DIV 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    arrow_blocks = blocks.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[arrow_blocks["cell"].to_numpy()] = arrow_blocks["bits"].to_numpy()
    return benchmark_index.sparkSession.sparkContext.broadcast(bitmap)


def _item_fingerprints(window: int, gram: int, texts: list[bytes]) -> list[list[tuple]]:
    """Compute each benchmark item's fingerprints, capping the window size at the item's word count."""
    window_sizes = np.clip(Words(texts, ALPHANUMERIC_TABLE).counts, 1, window)
    fingerprints = {}
    for size in np.unique(window_sizes).tolist():
        indices = np.flatnonzero(window_sizes == size).tolist()
        fingerprints.update(
            zip(
                indices,
                _text_fingerprints([size], gram, None, [texts[i] for i in indices]),
            )
        )
    return [fingerprints[i] for i in range(len(texts))]


def _text_fingerprints(
    windows: Sequence[int], gram: int, present: Broadcast | None, texts: list[bytes]
) -> list[list[tuple]]:
    """Compute each text's fingerprints for every window size, applying the membership filter `present` if given."""
    words = Words(texts, ALPHANUMERIC_TABLE)
    word_hashes = words.hashes()
    fingerprints = [[] for _ in texts]
    for window in windows:
        k = min(gram, window)
        gram_hashes = window_hashes(word_hashes, k).view(np.int64)
        # Pack the position into the low 32 bits so that a window's minimum also gives the k-gram's position.
        packed = gram_hashes >> 32 << 32 | np.arange(len(gram_hashes))
        positions = (
            sliding_reduce(packed, window - k + 1, np.minimum)[
                words.window_starts(window)
            ]
            & 0xFFFFFFFF
        )
        positions = positions[find_runs(positions)[0]]
        bits = gram_hashes[positions] & FILTER_BITS - 1
        if present:
            is_candidate = present.value[bits >> 6] >> (bits & 63) & 1 == 1
            positions = positions[is_candidate]
            bits = bits[is_candidate]

        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        starts = np.maximum(positions + k - window, words.offsets[text_ids])
        stops = np.minimum(positions + window, words.offsets[text_ids + 1])
        records = np.column_stack(
            [
                text_ids,
                bits,
                starts - words.offsets[text_ids],
                positions - starts,
                starts,
                stops,
            ]
        )
        for text_id, bit, start_in_text, offset, start, stop in records.tolist():
            context = words.spelled(start, stop)
            fingerprints[text_id].append(
                (
                    window,
                    bit,
                    b" ".join(context[offset : offset + k]),
                    start_in_text,
                    context,
                )
            )
    return fingerprints
