"""Test near-duplicate components against an all-pairs reference, and the statistics of min-max signatures."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.minmax_hashing import MinMaxHash
from tallyhouse.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    replace_words,
    ascii_lower,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


ROWS = [
    # Near-duplicates on both sides of the threshold, a transitive chain with disjoint ends, and many exact duplicates.
    *[(n, replace_words(generate_prose("original", 200), n, n % 6)) for n in range(70)],
    *[(200 - n, numbered_words(6 * n, 6 * n + 100)) for n in range(25)],
    *[(300 + n, generate_prose("notice", 30)) for n in range(50)],
    # Documents 401 and 402 share 85 and 84 of document 400's 100 shingles.
    (400, numbered_words(1000, 1104)),
    (401, numbered_words(1000, 1089)),
    (402, numbered_words(1016, 1104)),
    (410, "Few  words here"),
    (411, "few words\nHERE"),
    (412, "few words words here"),
    *edge_case_documents(),
]


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity. Return (ID, shingle count, component's min ID, label) per row."""
    tokenized = [tuple(words(ascii_lower(row[1]))) for row in rows]
    shingle_sets = [
        {tokens[i : i + 5] for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]

    def get_min_id(label: int) -> int | None:
        return min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )

    return [
        (row[0], len(shingles), get_min_id(label), label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


@pytest.mark.parametrize("tile_shingles", [1_000_000, 4_000])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    rows = near_duplicate_components(
        docs_df, Similarity(85, tile_shingles=tile_shingles)
    ).collect()
    expected = Counter(
        (doc_id, size, min_id, doc_id == min_id)
        for doc_id, size, min_id, _ in brute_force(ROWS, 85)
    )
    assert to_multiset(rows, "doc_id", "n_shingles", "component_id", "kept") == expected
    assert {
        row.doc_id: row.component_id for row in rows if row.doc_id in (401, 402)
    } == {401: 400, 402: 402}


def test_keeps_exactly_one_row_per_component(spark):
    rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    min_id_by_component = {
        label: min_id for _, _, min_id, label in brute_force(ROWS, 80)
    }
    assert Counter(row.doc_id for row in rows) == Counter(min_id_by_component.values())
    assert_columns_preserved(rows)


def test_close_duplicates_and_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    def spy_on_tile_links(candidates_df, *args):
        candidate_counts.append(candidates_df.filter("star != core").count())
        return original_tile_links(candidates_df, *args)

    candidate_counts = []
    original_tile_links = near_dedup._tile_links
    monkeypatch.setattr(near_dedup, "_tile_links", spy_on_tile_links)
    near_duplicate_rows = [
        (n, replace_words(generate_prose("original", 200), n, 1)) for n in range(400)
    ]
    boilerplate_rows = [
        (1000 + n, f"{generate_prose('frame', 100)} {generate_prose(n, 30)}")
        for n in range(400)
    ]
    assert (
        drop_near_duplicates(
            documents(spark, near_duplicate_rows + boilerplate_rows)
        ).count()
        == 401
    )
    assert candidate_counts == [0]


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash(bands=16, permutations_per_band=2)
    rng = np.random.default_rng(0)
    unions = rng.integers(2**63, size=(4000, 4))
    estimates = [
        np.mean(hasher.signature(union[:3]) == hasher.signature(union[1:]))
        for union in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 64
