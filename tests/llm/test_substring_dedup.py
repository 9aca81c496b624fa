"""Test repeated word window removal against a brute-force count of every window."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.substring_dedup import CountMin, remove_repeated_windows
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

PASSAGE = generate_prose("passage", 60)
ROWS = [
    *[
        (
            doc_id,
            f"{generate_prose(doc_id, 40)} {PASSAGE * (doc_id % 3 == 0)}\n{generate_prose(-doc_id, 25)}",
        )
        for doc_id in range(1, 60)
    ],
    (100, generate_prose("original", 300)),
    (101, replace_words(generate_prose("original", 300), 1, 4)),
    (102, "again " * 36),
    (103, "once " * 35),
    (104, " ".join(words(PASSAGE)[:34])),
    *edge_case_documents(),
]


def brute_force(rows: list[tuple], window_size: int) -> Counter:
    def extract_windows(text: str) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    window_counts = Counter(
        window for row in rows for window in extract_windows(row[1])
    )
    results = Counter()
    for doc_id, text, *_ in rows:
        removed_positions = {
            start + offset
            for start, window in enumerate(extract_windows(text))
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        kept_words = tuple(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )
        results[
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            kept_words,
        ] += 1
    return results


@pytest.mark.parametrize(
    "size, sketch", [(35, CountMin()), (3, CountMin(depth=1, counters_per_key=0.01))]
)
def test_matches_brute_force_regardless_of_sketch_saturation(spark, size, sketch):
    rows = remove_repeated_windows(
        with_conflicting_columns(documents(spark, ROWS)), size, sketch, 20_000
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.kept_text)))
        for row in rows
    )
    assert actual == brute_force(ROWS, size)
    assert_columns_preserved(rows, ["n_words", "n_removed", "removed", "kept_text"])


def test_preserves_whitespace_in_kept_text_and_scans_input_once(spark, tmp_path):
    documents(spark, [(1, "a\tb x y z\nc  d"), (2, "x y\nz")]).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove_repeated_windows(
        spark.read.parquet(str(tmp_path / "docs")), window=3
    )
    actual = {row.doc_id: (row.removed, row.kept_text) for row in result_df.collect()}
    assert actual == {1: ([(2, 5)], "a\tb c  d"), 2: ([(0, 3)], "")}
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_sketch_never_underestimates_and_filters_out_most_singleton_keys():
    keys = np.concatenate([np.arange(50_000), np.arange(100)]).astype(np.int32)
    estimates = CountMin().estimates(keys, np.ones(len(keys)))
    assert (estimates >= np.bincount(keys)[keys]).all()
    assert np.mean(estimates >= 2) < 0.03


def test_empty_table(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
