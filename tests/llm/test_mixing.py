"""Test the domain classifier on held-out texts, and data mixtures against their token targets."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.domains import MAX_DOMAINS, DomainClassifier
from tallyhouse.llm.mixing import fit_mixture, mix_documents, with_mixing_rates
from tests.helpers import frame, get_physical_plan
from tests.llm.corpus import (
    LANGUAGES,
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

LANGUAGE_MIX = ["north"] * 7 + ["south"] * 2 + ["east"]
MONOLINGUAL_ROWS = [
    (
        n,
        generate_prose(n, 30 + n % 40, LANGUAGE_MIX[n % 10]),
        LANGUAGE_MIX[n % 10],
        "web",
    )
    for n in range(1000)
]
MIXED_LANGUAGE_ROWS = [
    (2000 + n, f"{generate_prose(n, 40, 'south')} {generate_prose(n, 40, 'east')}")
    for n in range(20)
]
ROWS = MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS + edge_case_documents()
WEIGHTS = {"east": 5, "north": 2, "south": 3}


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (n, generate_prose(-n, 150, lang), lang, "web")
        for n in range(1, 20)
        for lang in LANGUAGES
    ]
    return DomainClassifier.fit(
        with_conflicting_columns(
            documents(spark, examples + edge_case_documents()[:7])
        ),
        "lang",
    )


@pytest.fixture(scope="module")
def rated(spark, classifier):
    result_df = with_mixing_rates(
        with_conflicting_columns(documents(spark, ROWS)),
        classifier,
        WEIGHTS,
        tokens=60_000,
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    return result_df.collect()


def test_posteriors_for_monolingual_mixed_and_null_texts(rated, classifier):
    posteriors = {row.doc_id: row.posteriors for row in rated}
    assert all(
        classifier.domains[np.argmax(posteriors[doc_id])] == lang
        for doc_id, _, lang, _ in MONOLINGUAL_ROWS
    )
    assert (
        np.median([max(posteriors[doc_id]) for doc_id, _ in MIXED_LANGUAGE_ROWS]) < 0.9
    )
    assert posteriors[9001] == pytest.approx(np.exp(classifier.log_priors), abs=1e-3)


def test_expected_tokens_and_sampled_copies_match_targets(rated):
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rated
    )
    assert expected_tokens == pytest.approx([30_000, 12_000, 18_000], rel=1e-4)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rated)
    assert sum(row.copies for row in rated) == pytest.approx(
        sum(row.rate for row in rated), rel=0.05
    )
    assert {row.rate for row in rated if row.n_tokens == 0} == {0}
    assert_columns_preserved(rated, ["n_tokens", "posteriors", "rate", "copies"])


def test_mix_replicates_rows_by_copy_count_regardless_of_partitioning(
    spark, classifier, rated
):
    docs_df = with_conflicting_columns(documents(spark, ROWS)).repartition(5)
    rows = mix_documents(docs_df, classifier, WEIGHTS, tokens=60_000).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in rated for _ in range(row.copies)
    )
    assert_columns_preserved(rows)


def test_projection_converges_when_targets_require_many_zero_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 2000)
    posteriors = rng.dirichlet([2, 1, 1], 2000)
    posteriors_df = frame(spark, n_tokens=token_counts, posteriors=posteriors.tolist())
    mixture = fit_mixture(posteriors_df, [0.15, 0.25, 0.6])
    rates = np.array(posteriors_df.select(mixture.rate()).collect()).ravel()
    assert rates.min() == 0 and np.mean(rates == 0) > 0.5
    assert (rates * token_counts) @ posteriors == pytest.approx(
        mixture.targets, rel=1e-5
    )
    assert len(mixture.steps) < 30


def test_infeasible_targets_yield_nearest_feasible_totals(spark):
    mixture = fit_mixture(
        frame(spark, n_tokens=[10, 30], posteriors=[[1.0, 0.0], [1.0, 0.0]]), [1, 1]
    )
    assert mixture.targets == (20, 20)
    assert mixture.expected == pytest.approx((20, 0), abs=1e-3)


def test_empty_tables(spark, classifier):
    assert mix_documents(documents(spark, []), classifier).collect() == []
    empty_classifier = DomainClassifier.fit(documents(spark, []), "lang")
    assert (
        mix_documents(documents(spark, MONOLINGUAL_ROWS[:9]), empty_classifier).count()
        == 9
    )


def test_rejects_invalid_arguments(spark, classifier):
    with pytest.raises(ValueError, match="no domain west"):
        mix_documents(documents(spark, []), classifier, {"west": 1})
    with pytest.raises(ValueError, match="negative"):
        mix_documents(documents(spark, []), classifier, {"east": -1, "north": 2})
    with pytest.raises(ValueError, match="more than"):
        DomainClassifier.fit(
            documents(spark, MONOLINGUAL_ROWS[: MAX_DOMAINS + 1]), "doc_id"
        )
