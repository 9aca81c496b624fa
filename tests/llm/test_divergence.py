"""Test the quality rules: counts against a Python reference, hand-computed distances, and junk filtering."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.divergence import (
    RESULT_COLUMNS,
    drop_divergent,
    jensen_shannon_distance,
    language_profiles,
    with_quality_verdict,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    LANGUAGES,
    assert_columns_preserved,
    to_multiset,
    documents,
    generate_junk,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

CLEAN_ROWS = [
    (100 * i + n, generate_prose(n, 40 + 9 * n, lang), lang, "web")
    for i, lang in enumerate(LANGUAGES)
    for n in range(40)
]
JUNK_ROWS = [(1000 + seed, generate_junk(seed)) for seed in range(8)]
FIFTEEN_WORDS = " ".join(f"same{letter}" for letter in "abcdefghijklmno")
BOUNDARY_ROWS = [
    (2000, generate_prose("edge", 19)),
    (2001, generate_prose("edge", 20)),
    (2002, f"{FIFTEEN_WORDS} {generate_prose('edge', 70)} {FIFTEEN_WORDS}"),
    (2003, f"{FIFTEEN_WORDS} {generate_prose('edge', 69)} {FIFTEEN_WORDS}"),
    (2004, "a <b>\n \n \na <b>\na <b>\r\n\n\na <b>\n\t"),
    (2005, "x " * 8),
    (2006, "x " * 9),
    (2007, generate_prose("alone", 200, "east"), "rare", "web"),
    (2008, generate_prose("mislabelled", 200, "east"), "south", "web"),
]
ROWS = CLEAN_ROWS + JUNK_ROWS + BOUNDARY_ROWS + edge_case_documents()


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def judged(spark):
    result_df = with_quality_verdict(with_conflicting_columns(documents(spark, ROWS)))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    return result_df.collect()


def test_counts_match_python_reference(judged):
    assert to_multiset(judged, "doc_id", *RESULT_COLUMNS[:6]) == Counter(
        reference_counts(*row[:2]) for row in ROWS
    )
    assert_columns_preserved(judged, RESULT_COLUMNS)


def test_keeps_prose_and_rejects_junk(judged):
    kept_ids = {row.doc_id for row in judged if row.kept}
    assert kept_ids >= {row[0] for row in CLEAN_ROWS}
    assert kept_ids.isdisjoint(row[0] for row in JUNK_ROWS)
    assert kept_ids & {row[0] for row in BOUNDARY_ROWS} == {2001, 2002, 2007}
    assert not any(row.kept for row in judged if row.base_failed)


def test_distance_is_null_for_short_texts_or_languages_without_profile(judged):
    has_distances = {
        row.doc_id: (row.char_distance is not None, row.word_distance is not None)
        for row in judged
    }
    assert [has_distances[doc_id] for doc_id in (9001, 2001, 2002, 2007)] == [
        (0, 0),
        (1, 0),
        (1, 1),
        (0, 0),
    ]


def test_drop_divergent_with_precomputed_profiles(spark):
    profiles = language_profiles(documents(spark, CLEAN_ROWS))
    rows = drop_divergent(
        with_conflicting_columns(documents(spark, JUNK_ROWS + CLEAN_ROWS[:1] * 2)),
        profiles,
    ).collect()
    assert [row.doc_id for row in rows] == [0, 0]
    assert_columns_preserved(rows)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.25, 0.75], [0.25, 0.75]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs])
        .first()
    )
    assert tuple(distances) == pytest.approx((0, 1, 0.557923), abs=1e-6)


def test_empty_table(spark):
    assert with_quality_verdict(documents(spark, [])).collect() == []
