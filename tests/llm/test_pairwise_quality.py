"""Test pairwise quality ranking: weight recovery, held-out accuracy and the quantile cutoff."""

import numpy as np
import pytest

from tallyhouse.llm.pairwise_quality import (
    FEATURES,
    fit_weights,
    preference_pairs,
    rank_quality,
    with_quantile_cut,
)
from tests.helpers import frame
from tests.llm.corpus import (
    documents,
    generate_junk,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

QUALITY = {n: int(n % 5 != 0) for n in range(400)}
ROWS = [
    (n, generate_prose(n, 40 + n % 150) if is_clean else generate_junk(n, 40 + n % 150))
    for n, is_clean in QUALITY.items()
] + edge_case_documents()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    labels_df = labels(
        spark, [*list(QUALITY.items())[:200], (None, 1), (3, None), (4, 0), (77777, 0)]
    )
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    rows = rank_quality(
        docs_df, with_conflicting_columns(labels_df), score_at_cut=0.3
    ).collect()
    assert len(rows) == len(ROWS)
    assert (
        np.mean(
            [
                row.kept == QUALITY[row.doc_id]
                for row in rows
                if row.doc_id in range(200, 400)
            ]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in rows)
    assert len({row.score for row in rows if row.doc_id in (9001, 9002)}) == 1
    assert len({row.score for row in rows if row.doc_id == 9005}) == 2


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, len(FEATURES)))
    true_weights = rng.normal(scale=0.4, size=len(FEATURES))
    left, right = rng.integers(500, size=(2, 20_000))
    left_wins = (
        rng.logistic(size=len(left)) < (features[left] - features[right]) @ true_weights
    )
    pairs_df = frame(
        spark,
        winner=np.where(left_wins, left, right),
        loser=np.where(left_wins, right, left),
    )
    fitted_weights = fit_weights(
        frame(spark, doc_id=range(500), features=features.tolist()),
        pairs_df,
        max_pairs=15_000,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_pairs_prefer_higher_quality_and_scale_linearly(spark):
    pairs = preference_pairs(
        labels(spark, list(QUALITY.items()) * 2), draws=3
    ).collect()
    assert all(QUALITY[winner] > QUALITY[loser] for winner, loser in pairs)
    assert 2 * len(QUALITY) < len(pairs) <= 3 * len(QUALITY)


def test_keeps_rows_tied_at_cutoff(spark):
    rows = with_quantile_cut(
        frame(spark, doc_id=range(5), strength=[1.0, 2.0, 2.0, 2.0, 9.0]), 0.5
    ).collect()
    assert sorted((row.doc_id, row.cut, row.kept) for row in rows) == [
        (n, 2.0, n > 0) for n in range(5)
    ]


def test_keeps_all_rows_with_single_class_labels(spark):
    rows = rank_quality(documents(spark, ROWS[:6]), labels(spark, [(1, 1)])).collect()
    assert [(row.kept, row.score) for row in rows] == [(True, 0.5)] * 6


def test_empty_table(spark):
    assert rank_quality(documents(spark, []), labels(spark, [])).collect() == []
