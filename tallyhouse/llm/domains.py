"""A naive Bayes classifier that estimates domain probabilities for each document. Spark SQL only."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode,
    least,
    lit,
    pmod,
    size,
    transform,
    try_divide,
)

from tallyhouse.functions.columns import array_literal
from tallyhouse.llm.frames import (
    PassthroughFrame,
    with_columns_evaluated_once,
    split_words,
)

MAX_DOMAINS = 64
SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model with a log prior and a log likelihood per word hash bucket for each of the sorted `domains`.

    Words are not independent, so giving them all full weight would make predictions for long texts overconfident.
    A text's log likelihood is therefore scaled to an effective length of at most `evidence_words` words, which
    keeps the posterior of a mixed text spread across several domains.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]
    buckets: int
    evidence_words: int = 10

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, buckets: int = 4096
    ) -> "DomainClassifier":
        """Fit on all words in `train_df`, reading each row's domain from `label_col`. Null labels are skipped.

        The model stores `buckets` log likelihoods per domain and supports at most `MAX_DOMAINS` domains.
        """
        labelled_df = train_df.select(
            col(label_col).cast("string").alias("domain"), "text"
        ).filter("domain IS NOT NULL")
        doc_counts = dict(
            labelled_df.groupBy("domain")
            .count()
            .orderBy("domain")
            .take(MAX_DOMAINS + 1)
        )
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(
                f"Column {label_col} names more than {MAX_DOMAINS} domains"
            )
        words = labelled_df.select("domain", explode(split_words()).alias("word"))
        counts = {domain: [SMOOTHING] * buckets for domain in doc_counts}
        for domain, bucket, count in (
            words.groupBy("domain", _bucket(col("word"), buckets)).count().collect()
        ):
            counts[domain][bucket] += count
        return cls(
            tuple(doc_counts),
            _log_probabilities(list(doc_counts.values())),
            tuple(map(_log_probabilities, counts.values())),
            buckets,
        )

    def with_posteriors(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, the word count of the full text, and `posteriors`, in the order of `domains`.

        A null or empty text gets the priors. Existing columns with these names are replaced.
        """
        passthrough = PassthroughFrame(docs, "text")
        n_tokens = size("buckets")
        weight = least(lit(1.0), try_divide(lit(self.evidence_words), n_tokens))

        def compute_log_joint(
            log_prior: float, log_likelihoods: tuple[float, ...]
        ) -> Column:
            lookup_table = array_literal(log_likelihoods, "double")
            return log_prior + weight * aggregate(
                "buckets", lit(0.0), lambda acc, bucket: acc + lookup_table[bucket]
            )

        df = with_columns_evaluated_once(
            passthrough.rows,
            buckets=transform(split_words(), lambda word: _bucket(word, self.buckets)),
        )
        log_joint = array(
            *map(compute_log_joint, self.log_priors, self.log_likelihoods)
        ).cast("array<double>")
        df = with_columns_evaluated_once(
            df, n_tokens=n_tokens.cast("long"), joint=log_joint
        )
        df = with_columns_evaluated_once(
            df, odds=transform("joint", lambda value: exp(value - array_max("joint")))
        )
        total = aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
        df = with_columns_evaluated_once(
            df, posteriors=transform("odds", lambda odds: odds / total)
        )
        return passthrough.restore(df, "n_tokens", "posteriors")


def _bucket(word: Column, n_buckets: int) -> Column:
    return pmod(F.hash(word), lit(n_buckets))


def _log_probabilities(counts: list[float]) -> tuple[float, ...]:
    total = sum(counts)
    return tuple(round(math.log(count / total), 4) for count in counts)
