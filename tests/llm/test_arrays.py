"""Test tokenization, hashing and span arithmetic against plain Python references."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    sliding_reduce,
    split_spans_at_offsets,
)
from tallyhouse.llm.words import Words

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"\0", b" ", b"\n", b"abcdefgh", "é".encode()])
    ).map(b"".join)
)


@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized = [text.split() for text in texts]
    expected = [
        tuple(words[i : i + width])
        for words in tokenized
        for i in range(len(words) - width + 1)
    ]
    hashes = Words(texts).windows(width).tolist()
    assert Words(texts).counts.tolist() == [len(words) for words in tokenized]
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == expected


def test_spans_are_merged_and_split_at_offsets():
    starts = np.array([8, 0, 2, 5, 13])
    ends = np.array([10, 2, 3, 9, 14])
    assert split_spans_at_offsets(
        starts, ends, lengths_to_offsets([6, 0, 6, 1, 2])
    ) == [[(0, 3), (5, 6)], [], [(0, 4)], [], [(0, 1)]]
