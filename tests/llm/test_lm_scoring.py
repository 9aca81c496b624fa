"""Test the log-bilinear model: gradient, normalisation, exact counts, and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.lm_scoring import (
    SPELLING_CLASSES,
    most_frequent_words,
    train_language_model,
)
from tallyhouse.llm.log_bilinear import LogBilinear, Network
from tests.comparison import assert_same_rows
from tests.helpers import frame, get_physical_plan
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    ascii_lower,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

TRAINING_ROWS = [
    (n, generate_prose(n, 150, lang)) for n in range(150) for lang in LANGUAGES
] + edge_case_documents()[:9]
HELD_OUT_ROWS = [
    (1000 + i, generate_prose("new", 2000, lang)) for i, lang in enumerate(LANGUAGES)
]
SHUFFLED_ROW = (
    2000,
    " ".join(
        word
        for triple in zip(*(words(text) for _, text in HELD_OUT_ROWS))
        for word in triple
    ),
)
SCORING_ROWS = [*HELD_OUT_ROWS, SHUFFLED_ROW, *edge_case_documents()]


def tokens(text: str | None) -> list[str | None]:
    return [*words(ascii_lower(text)), None]


def random_model() -> LogBilinear:
    model = LogBilinear(Network(dimensions=3), symbols=7)
    model.parameters[:] = np.random.default_rng(0).normal(size=len(model.parameters))
    return model


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(documents(spark, TRAINING_ROWS))
    return train_language_model(
        docs_df,
        Network(batch_size=64),
        frequent_words=100,
        listed_words=500,
        averagings=2,
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    return model.score(
        with_conflicting_columns(documents(spark, SCORING_ROWS))
    ).collect()


def test_counts_and_base_scores_are_exact_for_broadcast_and_joined_words(model, scores):
    counts = Counter(token for row in TRAINING_ROWS for token in tokens(row[1]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_log_prob(token: str | None) -> float:
        return math.log10((counts[token] + 0.5) / smoothed_total)

    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(map(compute_log_prob, doc_tokens)),
        )
        for doc_id, doc_tokens in ((row[0], tokens(row[1])) for row in SCORING_ROWS)
    ]
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.lexicon.value.masses.sum() == counts.total() + 0.5 * (
        len(counts) + SPELLING_CLASSES
    )
    assert_same_rows([row[:4] for row in scores], expected)


def test_model_beats_unigram_baseline_on_held_out_prose_but_not_shuffled_words(scores):
    by_id = {row.doc_id: row for row in scores}
    assert all(math.isfinite(row.score) and row.score < 0 for row in scores)
    assert all(
        by_id[doc_id].score - by_id[doc_id].base_score > 0.2 * 2000
        for doc_id, _ in HELD_OUT_ROWS
    )
    assert by_id[2000].score < by_id[2000].base_score


@pytest.mark.parametrize("wanted", [4, 300, 2000])
def test_most_frequent_words_is_exact_with_ties_and_avoids_single_partition(
    spark, wanted
):
    counts = {(-1) ** rank * rank: max(1, 64 // rank) for rank in range(1, 1001)}
    top_df = most_frequent_words(
        frame(spark, word=counts, count=counts.values()).repartition(3), wanted
    )
    expected = sorted(counts, key=lambda word: (-counts[word], word))[:wanted]
    assert sorted((row.place, row.word) for row in top_df.collect()) == list(
        enumerate(expected, 1)
    )
    assert "TakeOrdered" not in get_physical_plan(
        top_df
    ) and "SinglePartition" not in get_physical_plan(top_df)


def test_conditional_probabilities_sum_to_one():
    log_probabilities = random_model().log_probabilities(
        np.repeat([[2, 5], [0, 0]], 7, axis=0), np.tile(range(7), 2)
    )
    assert np.exp(log_probabilities).reshape(2, 7).sum(axis=1) == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_contrastive_gradient_matches_finite_differences():
    model = random_model()
    log_noise = np.log(np.full(7, 3 / 7, np.float32))
    contexts = np.array([[1, 2], [1, 1], [6, 0]])
    targets = np.array([3, 3, 0])
    negatives = np.array([4, 3, 4])

    def compute_loss(parameters: np.ndarray) -> float:
        perturbed = LogBilinear(model.network, 7, parameters)
        logits = (
            perturbed.inputs[contexts].reshape(3, -1)
            @ perturbed.positions
            @ perturbed.targets.T
            + perturbed.biases
            - log_noise
        )
        return (
            np.logaddexp(0, -logits[range(3), targets]).sum()
            + np.logaddexp(0, logits[:, negatives]).sum()
        )

    deltas = 0.01 * np.eye(len(model.parameters))
    numeric_grad = [
        (
            compute_loss(model.parameters + delta)
            - compute_loss(model.parameters - delta)
        )
        / 0.02
        for delta in deltas
    ]
    assert model.contrastive_gradient(
        contexts, targets, negatives, log_noise
    ) == pytest.approx(numeric_grad, abs=5e-3)


def test_empty_tables(spark, model):
    assert model.score(documents(spark, [])).collect() == []
    (row,) = (
        train_language_model(documents(spark, []), averagings=1)
        .score(documents(spark, [(1, "a b")]))
        .collect()
    )
    assert row[:4] == (1, 3, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(SPELLING_CLASSES + 1), abs=1e-4)
