"""Resample a corpus to target domain weights using soft domain assignments. Uses only Spark SQL.

A document with n tokens, posterior p and sampling rate r contributes an expected n x p x r tokens to a domain.
Projected gradient descent fits rates r >= 0 that minimise the squared residuals between these totals and the
targets, each scaled by its domain's size. A document's gradient is the dot product of its posteriors with one short
vector, so each step needs only sum aggregations, and the fitted rate is a column expression evaluated per row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.columns import array_literal
from tallyhouse.llm.domains import DomainClassifier
from tallyhouse.llm.frames import (
    PassthroughFrame,
    materialise_for_join,
    text_key,
    with_columns_evaluated_once,
)
from tallyhouse.workspace import written_table

# Each iteration tries these step sizes and picks the best. The first gradient step size never increases the loss.
GRADIENT_STEP_SIZES = (1, 10, 100)
PRECONDITIONED_STEP_SIZES = (0.1, 0.3, 1, 3)
STEPS_PER_CHECKPOINT = 8
MIN_IMPROVEMENT = 0.01
RIDGE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, represented as a shared initial rate and the gradient steps applied to it.

    `targets` and `expected` are token totals per domain. They differ when no nonnegative rates can meet the targets.
    """

    start: float
    steps: tuple[tuple[float, ...], ...]
    targets: tuple[float, ...]
    expected: tuple[float, ...]

    def rate(self) -> Column:
        """Compute a document's sampling rate from `n_tokens` and `posteriors`, or 0 if it has no tokens."""
        return when(
            col("n_tokens") > 0, _apply_gradient_steps(lit(self.start), self.steps)
        ).otherwise(0.0)


def fit_mixture(
    memberships: DataFrame,
    weights: Sequence[float],
    tokens: float | None = None,
    tolerance: float = 1e-6,
) -> Mixture:
    """Fit sampling rates that split a budget of `tokens` across domains in proportion to `weights`.

    `memberships` is a materialised table of `n_tokens` and `posteriors`. The budget defaults to the corpus size.
    Fitting stops when every domain is within `tolerance * tokens` of its target, or when the loss plateaus, as
    happens with infeasible targets.
    """
    if len(weights) and (min(weights) < 0 or sum(weights) <= 0):
        raise ValueError("Weights must not be negative, and one must be positive")
    df = memberships.select("n_tokens", "posteriors").filter("n_tokens > 0")
    corpus_tokens = df.agg(F.sum("n_tokens")).first()[0] or 0
    tokens = corpus_tokens if tokens is None else tokens
    initial_rate = tokens / max(corpus_tokens, 1)
    targets = np.array(weights, float) / (sum(weights) or 1) * tokens

    domain_sizes = _domain_totals(df, array(lit(1.0)), 1, len(weights))[0]
    scaling = np.linalg.pinv(np.diag(domain_sizes))

    def loss(totals: np.ndarray) -> float:
        return (totals - targets) @ scaling @ (totals - targets)

    df = df.withColumn("rate", lit(initial_rate))
    expected = domain_sizes * initial_rate
    steps = []
    checkpoint = 0
    while np.any(np.abs(error := expected - targets) > tolerance * tokens):
        current_df = with_columns_evaluated_once(
            df, current=_apply_gradient_steps(col("rate"), steps[checkpoint:])
        )
        # Preconditioning on the domain overlap of documents with a positive rate saves hundreds of gradient steps.
        overlap = _domain_totals(
            current_df.filter("current > 0"),
            col("posteriors"),
            len(weights),
            len(weights),
        )
        precond_grad = np.linalg.pinv(overlap + RIDGE * np.diag(domain_sizes)) @ error
        trials = [
            *np.outer(GRADIENT_STEP_SIZES, scaling @ error),
            *np.outer(PRECONDITIONED_STEP_SIZES, precond_grad),
        ]
        rates = transform(
            _steps_literal(trials),
            lambda trial: _apply_projected_step(col("current"), trial),
        )
        trial_totals = _domain_totals(current_df, rates, len(trials), len(weights))
        best = int(np.argmin([loss(totals) for totals in trial_totals]))
        if loss(trial_totals[best]) >= (1 - MIN_IMPROVEMENT) * loss(expected):
            break
        if len(steps) - checkpoint >= STEPS_PER_CHECKPOINT:
            df = written_table(
                current_df.selectExpr("n_tokens", "posteriors", "current AS rate"),
                "rates",
            )
            checkpoint = len(steps)
        expected = trial_totals[best]
        steps.append(tuple(trials[best].tolist()))
    return Mixture(
        initial_rate, tuple(steps), tuple(targets.tolist()), tuple(expected.tolist())
    )


def with_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, `posteriors`, the fitted `rate` and `copies` (the rate stochastically rounded by a row hash).

    `weights` is keyed by classifier domain and defaults to uniform; omitted domains get weight 0. Existing columns
    with the output names are replaced. Texts are read in full, and null or empty texts get rate 0. Duplicate rows
    are counted separately and get the same `copies`. Ids may be null. If the classifier has no domains, all rates
    are equal. Empty input returns an empty DataFrame.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    added_cols = ["n_tokens", "posteriors", "rate"]
    rates = _text_rates(docs, classifier, weights, tokens).select("key", *added_cols)
    return passthrough.restore(
        _with_copies(passthrough.rows, rates, seed), *added_cols, "copies"
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row `copies` times, as computed by `with_mixing_rates`, keeping the input columns."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    df = _with_copies(
        passthrough.rows,
        _text_rates(docs, classifier, weights, tokens).select("key", "rate"),
        seed,
    )
    return passthrough.restore(
        df.withColumn("copy", expr("explode(array_repeat(true, int(copies)))"))
    )


def _text_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None,
    tokens: float | None,
) -> DataFrame:
    """Return each row's text `key`, `n_tokens`, `posteriors` and `rate`. Classification runs only once."""
    weights = dict.fromkeys(classifier.domains, 1.0) if weights is None else weights
    if unknown := sorted(set(weights) - set(classifier.domains)):
        raise ValueError(f"The classifier has no domain {unknown[0]}")
    classified = classifier.with_posteriors(
        docs.select("text", text_key().alias("key"))
    )
    memberships = written_table(classified.drop("text"), "memberships")
    mixture = fit_mixture(
        memberships, [weights.get(name, 0.0) for name in classifier.domains], tokens
    )
    # Round away floating-point noise that depends on summation order.
    return memberships.withColumn("rate", F.round(mixture.rate(), 8))


def _with_copies(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "key"), 32) / 2**32
    with_rates = docs.withColumn("key", text_key()).join(
        materialise_for_join(rates.distinct(), "rates"), "key"
    )
    return with_rates.withColumn("copies", floor(col("rate") + uniform_hash))


def _apply_projected_step(rate: Column, step: Column) -> Column:
    """Subtract the dot product of `step` and the posteriors from `rate`, clipping at 0."""
    products = zip_with("posteriors", step, lambda posterior, delta: posterior * delta)
    return greatest(lit(0.0), aggregate(products, rate, lambda acc, x: acc - x))


def _apply_gradient_steps(rate: Column, steps: Sequence[Sequence[float]]) -> Column:
    return (
        aggregate(_steps_literal(steps), rate, _apply_projected_step) if steps else rate
    )


def _steps_literal(steps: Sequence[Sequence[float]]) -> Column:
    return array(*[array_literal(step, "double") for step in steps])


def _domain_totals(
    df: DataFrame, rates: Column, n_rates: int, n_domains: int
) -> np.ndarray:
    """Return the expected tokens per domain for each of the `n_rates` elements of the array column `rates`."""
    totals = np.zeros((n_rates, n_domains))
    sums = [
        F.sum(col("n_tokens") * col("factor") * col("posteriors")[domain])
        for domain in range(n_domains)
    ]
    exploded = df.select(
        "n_tokens", "posteriors", posexplode(rates).alias("entry", "factor")
    )
    for rate_index, domain_sums in (
        exploded.groupBy("entry").agg(array(*sums)).collect()
    ):
        totals[rate_index] = domain_sums
    return totals
