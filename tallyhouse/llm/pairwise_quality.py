"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its text features, and the log-odds that it is preferred to another
document equal their difference in strength. The weights minimise the logistic loss on the feature differences of
preference pairs. Strengths are only defined up to an additive constant, so the cutoff is a quantile of all strengths.
"""

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.arrays import find_runs, window_hashes
from tallyhouse.llm.words import LOWERCASE_TABLE, Words, map_texts
from tallyhouse.operators.joins import with_group_stats
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.workspace import written_table

MAX_EXAMPLES = 100_000
SENTENCE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in SENTENCE_PUNCTUATION
    ),
    "line_breaks": "\n",
    "spaces": " \t",
}
WORD_RATIO_FEATURES = (
    "short_words",
    "stuttered_words",
    "top_word",
    "repeated_words",
    "repeated_phrases",
)
# A high value for any one of these means low quality. A linear model needs their maximum as a feature to capture that.
LOW_QUALITY_SIGNALS = ("capitals", "symbols", "stuttered_words", "repeated_phrases")
FEATURES = (
    *CHARACTER_CLASSES,
    *WORD_RATIO_FEATURES,
    "repeated_lines",
    "worst_sign",
    "log_words",
)


def quality_features(docs: DataFrame) -> DataFrame:
    """Materialise each row's `doc_id` and the `FEATURES` of its full text. Null or empty texts get all zeros."""
    return written_table(
        docs.select(
            "doc_id", map_texts(_extract_features, "array<double>").alias("features")
        ),
        "features",
    )


def preference_pairs(labels: DataFrame, draws: int = 4) -> DataFrame:
    """Sample pairs of `winner` (`quality` 1) and `loser` (`quality` 0) document ids.

    In each of the `draws` rounds, documents are hashed into small buckets and paired with one member of the opposite
    class in the same bucket, so the pair count is linear in the number of labels. Null ids, null labels and ids
    with conflicting labels are excluded.
    """
    consensus = _consensus_labels(labels)
    n_minority = consensus.agg(least(count_if("good"), count_if(~col("good")))).first()[
        0
    ]
    bucketed = consensus.withColumn(
        "draw", explode(sequence(lit(1), lit(draws)))
    ).withColumn(
        "seat",
        struct(
            "draw",
            pmod(xxhash64("doc_id", "draw"), lit(max(1, n_minority // 2))).alias(
                "group"
            ),
        ),
    )
    representatives = bucketed.groupBy("seat", (~col("good")).alias("good")).agg(
        min_by("doc_id", xxhash64("draw", "doc_id")).alias("host")
    )
    return bucketed.join(representatives, ["seat", "good"]).selectExpr(
        "if(good, doc_id, host) AS winner", "if(good, host, doc_id) AS loser"
    )


def fit_weights(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> list[float]:
    """Fit Bradley-Terry weights on up to `max_pairs` pairs, sampled by lowest hash.

    All weights are 0 if no pair has features for both documents. Duplicate ids use their minimum feature vector.
    """
    doc_features = features.groupBy("doc_id").agg(F.min("features"))
    difference = zip_with("won", "lost", lambda winner, loser: winner - loser)
    pair_features = pairs.select("winner", "loser").join(
        doc_features.toDF("winner", "won"), "winner"
    )
    pair_features = pair_features.join(doc_features.toDF("loser", "lost"), "loser")
    differences = _sample(
        pair_features, difference, ["winner", "loser"], max_pairs
    ).reshape(-1, len(FEATURES))
    return _minimise_logistic_loss(differences).tolist()


def with_strength(features: DataFrame, weights: list[float]) -> DataFrame:
    """Return each row's `doc_id` and `strength`, the weighted sum of its features."""
    strength = sum(weight * col("features")[i] for i, weight in enumerate(weights))
    return features.select("doc_id", strength.alias("strength"))


def with_quantile_cut(strengths: DataFrame, quantile: float) -> DataFrame:
    """Add `cut`, the exact `quantile` of all strengths, and `kept`, which is true at or above that cutoff."""
    cutoff = exact_quantiles(strengths, "strength", {"cut": quantile}, ["doc_id"])
    return with_group_stats(strengths, cutoff).withColumn(
        "kept", col("strength") >= col("cut")
    )


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    score_at_cut: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on 0/1 `labels.quality` and return `doc_id`, `strength`, `kept` and a `score` in [0, 1] per row of `docs`.

    Documents below the given strength `quantile` are not kept; it defaults to the estimated fraction with quality 0.
    The score increases with strength and equals `score_at_cut` at the cutoff. At most `max_examples` pairs and
    `max_examples` labels are collected to the driver for fitting.

    Only the text is scored, so identical texts tie, and null text is treated as empty. Rows with null or duplicate
    ids are scored normally, and other columns are ignored. Unless both classes have labels, all documents tie and
    are kept. Empty input returns an empty DataFrame.
    """
    features = quality_features(docs)
    weights = fit_weights(features, preference_pairs(labels), max_examples)
    strengths = written_table(with_strength(features, weights), "strengths")
    if quantile is None:
        quantile = _estimate_low_quality_fraction(strengths, labels, max_examples)
    odds_against = exp(col("cut") - col("strength"))
    score = score_at_cut / (1 + (1 - score_at_cut) * (odds_against - 1))
    return with_quantile_cut(strengths, quantile).select(
        "doc_id", "strength", "kept", score.alias("score")
    )


def _estimate_low_quality_fraction(
    strengths: DataFrame, labels: DataFrame, max_labels: int
) -> float:
    """Calibrate P(quality = 0 | strength) on the labelled documents and return its mean over all documents."""
    sign = when(col("good"), 1.0).otherwise(-1.0)
    labelled = strengths.join(_consensus_labels(labels), "doc_id")
    margins = _sample(
        labelled,
        array(sign * col("strength"), sign),
        ["doc_id", "strength"],
        max_labels,
    )
    slope, intercept = _minimise_logistic_loss(margins.reshape(-1, 2)).tolist()
    fraction = strengths.agg(
        avg(1 / (1 + exp(slope * col("strength") + intercept)))
    ).first()[0]
    return round(fraction or 0.0, 9)


def _consensus_labels(labels: DataFrame) -> DataFrame:
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    return mean_labels.filter("quality IN (0, 1)").select(
        "doc_id", (col("quality") == 1).alias("good")
    )


def _sample(
    df: DataFrame, values: Column, keys: list[str], max_rows: int
) -> np.ndarray:
    """Collect and concatenate the `values` arrays of up to `max_rows` rows with the lowest key hashes."""
    uniform_hash = shiftrightunsigned(xxhash64(*keys), 11) / 2**53
    hashed = written_table(
        df.select(uniform_hash.alias("draw"), values.alias("numbers")), "examples"
    )
    # Without this pre-filter, every task would send its own top `max_rows` rows to the final merge task.
    sampled = (
        hashed.filter(col("draw") * hashed.count() < 2 * max_rows)
        .orderBy("draw")
        .limit(max_rows)
    )
    return sampled.toArrow()["numbers"].combine_chunks().flatten().to_numpy()


def _minimise_logistic_loss(examples: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Fit logistic regression weights by Newton's method with step halving, treating every example as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -examples @ weights).sum() + ridge * weights @ weights / 2
        )

    weights = np.zeros(examples.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, examples @ weights))
        gradient = ridge * weights - error_probs @ examples
        hessian = (
            examples.T * (error_probs * (1 - error_probs))
        ) @ examples + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step <= 1e-10 * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _extract_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's `FEATURES`, all roughly in [0, 1]. Ratios are square-rooted to spread out small values."""
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in CHARACTER_CLASSES.values()
        ],
        float,
    )
    words = Words(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    trigrams = window_hashes(hashes, 3)
    is_short = (lengths == 2) | (lengths == 3)
    for text, offset, n_words in zip(
        texts, words.offsets.tolist(), words.counts.tolist()
    ):
        doc_hashes = hashes[offset : offset + n_words]
        _, term_counts = find_runs(np.sort(doc_hashes))
        doc_trigrams = np.sort(trigrams[offset : offset + max(n_words - 2, 0)])
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_counts = [
            np.count_nonzero(is_short[offset : offset + n_words]),
            np.count_nonzero(doc_hashes[1:] == doc_hashes[:-1]),
            term_counts.max(initial=1) - 1,
            n_words - len(term_counts),
            np.count_nonzero(doc_trigrams[1:] == doc_trigrams[:-1]),
        ]
        ratios = [
            *class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1),
            *np.divide(word_counts, max(n_words, 1)),
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
        max_signal = max(
            ratios[FEATURES.index(signal)] for signal in LOW_QUALITY_SIGNALS
        )
        yield np.append(np.sqrt([*ratios, max_signal]), np.log1p(n_words) / 10)
