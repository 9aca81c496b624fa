"""Test decontamination against a brute-force lookup of every window."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import frames
from tallyhouse.llm.winnowing import drop_contaminated, with_contamination
from tests.helpers import settings
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    ascii_lower,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def two_letter_text(seed: int, num_words: int) -> str:
    """Generate text with many repeated k-grams to force ties for the minimum hash."""
    return " ".join(random.Random(seed).choices("ab", k=num_words))


QUESTION = words(generate_prose("question", 40))
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[20:35]).upper()),
    (11, "What is École?"),
    (12, "zebra"),
    (13, " ".join(words(generate_prose("twin", 60))[5:12])),
    (14, two_letter_text(0, 40)),
    (None, generate_prose("nameless", 15)),
    (15, None),
    (16, "?!"),
]
ROWS = [
    *[
        (
            i,
            f"{generate_prose(i, 20)} {', '.join(QUESTION[i : i + 9 + i % 3])}: {generate_prose(-i, i % 2)}",
        )
        for i in range(31)
    ],
    *[(100 + seed, two_letter_text(seed, 60)) for seed in range(1, 20)],
    (200, "WHAT-is_École, zebra? what is école, zebras"),
    *edge_case_documents(),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def brute_force(rows: list[tuple], window_size: int = 10) -> Counter:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_window = defaultdict(set)
    results = Counter()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in ITEMS if tokenize(text)
    ):
        for offset in range(max(len(item_words) - window_size, 0) + 1):
            items_by_window[item_words[offset : offset + window_size]].add(item_id)
    for doc_id, doc_words in ((row[0], tokenize(row[1])) for row in rows):
        spans = [
            (offset, offset + size)
            for size in set(map(len, items_by_window))
            for offset in range(len(doc_words) - size + 1)
        ]
        matched_spans = [
            (start, end)
            for start, end in spans
            if doc_words[start:end] in items_by_window
        ]
        hit_positions = sorted(
            {position for span in matched_spans for position in range(*span)}
        )
        item_ids = sorted(
            {
                matched_id
                for start, end in matched_spans
                for matched_id in items_by_window[doc_words[start:end]]
            }
            - {None}
        )
        results[
            doc_id,
            len(doc_words),
            tuple(hit_positions),
            tuple(item_ids),
            bool(hit_positions),
        ] += 1
    return results


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_all_shared_windows_without_false_positives(spark, gram):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    rows = with_contamination(docs_df, benchmark(spark, ITEMS), gram=gram).collect()
    assert to_multiset(
        rows, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    ) == brute_force(ROWS)
    assert_columns_preserved(rows, ["n_words", "hit_words", "item_ids", "contaminated"])


def test_drop_contaminated_keeps_clean_rows_when_hits_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rows = drop_contaminated(
        with_conflicting_columns(documents(spark, ROWS)), benchmark(spark, ITEMS)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in brute_force(ROWS).elements() if not row[-1]
    )
    assert_columns_preserved(rows)


def test_phrase_shared_by_all_documents_and_items_does_not_cause_join_explosion(spark):
    # Joining documents to items on the shared nine-word phrase would take 400 million comparisons.
    phrase, num_rows = " ".join(QUESTION[:9]), 20_000
    items_df = benchmark(spark, [(i, f"{phrase} item{i}") for i in range(num_rows)])
    docs_df = documents(
        spark,
        [*((i, f"{phrase} text{i}") for i in range(num_rows)), (-1, f"{phrase} item7")],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        contaminated_df = with_contamination(docs_df, items_df).filter("contaminated")
        assert contaminated_df.select("doc_id", "hit_words", "item_ids").collect() == [
            (-1, list(range(10)), [7])
        ]


def test_empty_tables(spark):
    assert (
        with_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
