"""Test induced sorting against a naive sort, and substring deduplication against an index of all substrings."""

import os
import re
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyhouse.llm.induced_sorting import permuted_lcp_array, suffix_array
from tallyhouse.llm.suffix_dedup import ShardingConfig, remove_earlier_strings
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    replace_words,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 4])
).map(b"".join)
PASSAGE = generate_prose("passage", 25, "south")
ROWS = [
    *[
        (
            doc_id,
            f"{generate_prose(doc_id, 15)} {PASSAGE * (doc_id % 2)} {generate_prose(-doc_id, 9)}",
        )
        for doc_id in range(1, 60)
    ],
    *[
        (100 + i, replace_words(generate_prose("original", 400), i, i))
        for i in range(6)
    ],
    (110, "".join(map(str, range(100, 140)))),
    (111, "".join(map(str, range(100, 140)))[:49]),
    (112, "".join(map(str, range(100, 140)))[7:57]),
    (113, "ab" * 700),
    (114, "ba" * 25),
    (9007, "z" * 3_000),
    *edge_case_documents(),
]


def brute_force(rows: list[tuple], size: int) -> Counter:
    def extract_substrings(data: bytes) -> list[bytes]:
        return [data[start : start + size] for start in range(len(data) - size + 1)]

    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    results = Counter()
    for doc_id, data in sorted(
        (doc for doc in encoded_docs if doc[0] is not None), reverse=True
    ):
        first_doc_ids.update(dict.fromkeys(extract_substrings(data), doc_id))
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(extract_substrings(data)):
            if doc_id is not None and first_doc_ids[substring] < doc_id:
                removal_mask[start : start + size] = b"x" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        results[
            doc_id, len(data), len(data) - len(kept_bytes), removed_spans, kept_bytes
        ] += 1
    return results


@given(st.binary(max_size=60) | REPETITIVE_BYTES)
@example(generate_prose(1, 400).encode() * 3)
def test_suffix_and_lcp_arrays_match_naive_construction(data):
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    sorted_suffixes = [data[start:] for start in suffixes]
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


@pytest.mark.parametrize(
    "size, sharding",
    [
        (50, ShardingConfig()),
        (
            50,
            ShardingConfig(
                page_bytes=64,
                common=3,
                crowded=10,
                array_bytes=2_000,
                block_bytes=20_000,
            ),
        ),
        (12, ShardingConfig(crowded=600)),
    ],
)
def test_matches_brute_force_for_every_sharding_strategy(spark, size, sharding):
    rows = remove_earlier_strings(
        with_conflicting_columns(documents(spark, ROWS)), size, sharding
    ).collect()
    assert to_multiset(
        rows, "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"
    ) == brute_force(ROWS, size)
    assert_columns_preserved(rows, ["n_bytes", "n_removed", "removed", "kept_bytes"])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_when_no_text_reaches_min_length(spark, rows):
    assert [
        row.n_removed
        for row in remove_earlier_strings(documents(spark, rows)).collect()
    ] == [0] * len(rows)
