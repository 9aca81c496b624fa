"""Text scoring with a log-bilinear language model trained on the corpus.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and one end token appended. Words are identified by
their 64-bit hashes. The network predicts symbols: the end token and each frequent word have a dedicated symbol,
and all other words are assigned to classes by their first two bytes. A word's probability within its class comes
from its smoothed exact training count, with one extra pseudocount for all unseen words, so probabilities sum to 1
over the whole vocabulary.

The vocabulary grows with the corpus, so it stays in a table. The most frequent words are broadcast, and the rest
are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    log10,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import sliding_uint64_view, concat_ranges, find_runs, mix64
from tallyhouse.llm.frames import broadcast_object, text_key
from tallyhouse.llm.log_bilinear import Trainer, LogBilinear, Network
from tallyhouse.llm.words import LOWERCASE_TABLE, Words, map_texts, text_chunks
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.workspace import written_table

END_TOKEN = 0
SMOOTHING = 0.5
SPELLING_CLASSES = 255
COUNT_BUFFER_SIZE = 2_000_000
TRAINING_RESULT_SCHEMA = "seen long, values array<float>"
PARTIAL_SCORES_TYPE = "struct<n_tokens: long, log_counts: double, log_model: double, unlisted: array<long>>"


class Tokens:
    """The concatenated tokens of a batch of texts, with each token's hash and spelling class symbol."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, LOWERCASE_TABLE)
        classes = (
            mix64(sliding_uint64_view(words.data)[words.starts] & np.uint64(0xFFFF))
            % SPELLING_CLASSES
            + 1
        )
        self.hashes = np.insert(
            words.hashes().view(np.int64), words.offsets[1:], END_TOKEN
        )
        self.classes = np.insert(classes.astype(np.int16), words.offsets[1:], END_TOKEN)
        self.counts = words.counts + 1
        self.starts = words.offsets[:-1] + np.arange(len(texts))

    def contexts(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Return the `width` symbols preceding each token, padded with end tokens at the start of each text."""
        positions = concat_ranges(0, self.counts)
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), END_TOKEN)
                for lag in range(1, width + 1)
            ]
        )


@dataclass(frozen=True)
class Lexicon:
    """The part of the vocabulary that is broadcast to tasks.

    `words` holds the end token followed by the top words in descending frequency, and `counts` holds their training
    counts. The first `frequent` words after the end token have dedicated symbols. `masses` is the sum of smoothed
    counts per symbol.
    """

    words: np.ndarray
    counts: np.ndarray
    frequent: int
    masses: np.ndarray

    def read(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `words` (-1 if absent) and its symbol."""
        indices = self._index.get_indexer(tokens.hashes)
        return indices, np.where(
            (indices > 0) & (indices <= self.frequent),
            indices + SPELLING_CLASSES,
            tokens.classes,
        )

    @property
    def frequencies(self) -> np.ndarray:
        """The smoothed relative frequency of each symbol."""
        return self.masses / self.masses.sum()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the `vocabulary` table (`word`, `count`) built from its `train_tokens` training tokens."""

    network: Network
    parameters: np.ndarray
    lexicon: Broadcast
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two full-text log10 probabilities per row.

        `score` comes from the model and `base_score` from a smoothed unigram baseline. A null or empty text contains
        only the end token. Scores depend only on the text, so ids may be null or duplicated and identical texts get
        identical scores. Other columns are ignored. Empty input produces empty output.
        """
        partial_scores = map_texts(
            partial(_score_with_lexicon, self.network, self.parameters, self.lexicon),
            PARTIAL_SCORES_TYPE,
        )
        scored_df = docs.select(
            "doc_id", text_key().alias("key"), partial_scores.alias("listed")
        )
        listed_scores = written_table(
            scored_df.select("doc_id", "key", "listed.*"), "listed-scores"
        )
        # Cast to decimal so the sum does not depend on aggregation order.
        log_count = log10(zeroifnull("count") + SMOOTHING).cast("decimal(18, 15)")
        unlisted_scores = (
            listed_scores.select("key", "unlisted")
            .distinct()
            .select("key", explode("unlisted").alias("word"))
            .join(self.vocabulary, "word", "left")
            .groupBy("key")
            .agg(
                F.sum(log_count).cast("double").alias("log_unlisted"),
                count_if(isnull("count")).alias("n_unseen"),
            )
        )
        n_tokens = col("n_tokens")
        log_unlisted = zeroifnull("log_unlisted")
        log_mass = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return lookup(listed_scores.drop("unlisted"), unlisted_scores, ["key"]).select(
            "doc_id",
            "n_tokens",
            (n_tokens - zeroifnull("n_unseen") - int(self.train_tokens == 0)).alias(
                "n_known"
            ),
            (col("log_counts") + log_unlisted - n_tokens * log_mass).alias(
                "base_score"
            ),
            (col("log_model") + log_unlisted).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    network: Network = Network(),
    frequent_words: int = 768,
    listed_words: int = 200_000,
    epochs: int = 1,
    averagings: int = 4,
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows. With empty input, all symbols are equally likely.

    Each epoch processes the documents in `averagings` hash-based splits. For each split, all tasks start from the
    same parameters and train on their own partition, and the results are averaged, weighted by token count.
    `listed_words` limits the broadcast part of the vocabulary and does not affect the scores.
    """
    texts = docs.select(
        "text", pmod(xxhash64("doc_id", "text"), lit(averagings)).alias("portion")
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word long, class short, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.min("class").alias("class"), F.sum("count").alias("count")
    )
    vocabulary = written_table(word_counts, "vocabulary")
    class_stats = (
        vocabulary.groupBy("class")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    lexicon = _build_lexicon(
        vocabulary, class_stats, frequent_words, max(listed_words, frequent_words)
    )
    lexicon_broadcast = broadcast_object(docs.sparkSession, lexicon)

    parameters = LogBilinear.untrained(network, lexicon.frequencies).parameters
    for step in range(epochs * averagings):
        split_df = texts.where(col("portion") == step % averagings)
        task_results = split_df.mapInArrow(
            partial(_train_partition, network, parameters, lexicon_broadcast, step),
            TRAINING_RESULT_SCHEMA,
        )
        weighted_means = (
            task_results.select("seen", posexplode("values").alias("at", "value"))
            .groupBy("at")
            .agg(
                (
                    F.sum(col("value").cast("double") * col("seen")) / F.sum("seen")
                ).alias("mean")
            )
            .toArrow()
        )
        if len(weighted_means):
            parameters = (
                weighted_means.sort_by("at")["mean"].to_numpy().astype(np.float32)
            )
    totals = sum(row.tokens for row in class_stats), sum(
        row.words for row in class_stats
    )
    return LanguageModel(
        network,
        parameters,
        lexicon_broadcast,
        vocabulary.select("word", "count"),
        *totals,
    )


def most_frequent_words(vocabulary: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` rows by descending `count`, breaking ties by `word`, with a 1-based rank in `place`.

    A plain sort and limit would send `top_n` rows from every partition to one task. Instead, a histogram of the
    counts' bit lengths (at most 64 rows) filters out rare words, and the rest are ranked in separate ranges.
    """
    bit_length = length(F.bin("count"))
    histogram = dict(
        sorted(vocabulary.groupBy(bit_length).count().collect(), reverse=True)
    )
    min_bit_length = next(
        (
            bits
            for bits, running_total in zip(histogram, accumulate(histogram.values()))
            if running_total >= top_n
        ),
        0,
    )
    ranked_df = with_running_totals(
        vocabulary.where(bit_length >= min_bit_length),
        ["-count", "word"],
        {"place": lit(1)},
    )
    return ranked_df.where(col("place") <= top_n)


def _build_lexicon(
    vocabulary: DataFrame, class_stats: list, frequent_words: int, listed_words: int
) -> Lexicon:
    top_words = (
        most_frequent_words(vocabulary.where(col("word") != END_TOKEN), listed_words)
        .toArrow()
        .sort_by("place")
    )
    tokens_per_class = np.zeros(SPELLING_CLASSES + 1)
    words_per_class = np.zeros(SPELLING_CLASSES + 1)
    for row in class_stats:
        tokens_per_class[row["class"]], words_per_class[row["class"]] = (
            row.tokens,
            row.words,
        )
    masses = tokens_per_class + SMOOTHING * (words_per_class + 1)
    masses[END_TOKEN] = tokens_per_class[END_TOKEN] + SMOOTHING

    counts = top_words["count"].to_numpy()
    frequent_masses = counts[:frequent_words] + SMOOTHING
    np.subtract.at(
        masses, top_words["class"].to_numpy()[:frequent_words], frequent_masses
    )
    word_hashes = np.append(END_TOKEN, top_words["word"].to_numpy())
    return Lexicon(
        word_hashes,
        np.append(tokens_per_class[END_TOKEN], counts),
        len(frequent_masses),
        np.append(masses, frequent_masses),
    )


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return (Tokens(texts) for batch in batches for texts in text_chunks(batch["text"]))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts for a partition, flushing whenever the buffer exceeds `COUNT_BUFFER_SIZE` entries."""

    def sum_by_word(
        words: np.ndarray, classes: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        order = np.argsort(words)
        run_starts, _ = find_runs(words[order])
        return [
            words[order[run_starts]],
            classes[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
        ]

    def flush_buffer() -> pa.RecordBatch:
        columns = sum_by_word(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return pa.record_batch(columns, names=["word", "class", "count"])

    buffer = []
    for tokens in _token_chunks(batches):
        buffer.append(
            sum_by_word(
                tokens.hashes, tokens.classes, np.ones(len(tokens.hashes), np.int64)
            )
        )
        if sum(len(words) for words, _, _ in buffer) > COUNT_BUFFER_SIZE:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _train_partition(
    network: Network,
    parameters: np.ndarray,
    shared: Broadcast,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the number of tokens seen and the updated parameters."""
    lexicon = shared.value
    rng = np.random.default_rng([network.seed, step, TaskContext.get().partitionId()])
    trainer = Trainer(
        LogBilinear(network, len(lexicon.masses), parameters), lexicon.frequencies, rng
    )
    for tokens in _token_chunks(batches):
        _, symbols = lexicon.read(tokens)
        trainer.learn(tokens.contexts(symbols, network.context), symbols)
    if trainer.seen:
        yield pa.record_batch(
            {"seen": [trainer.seen], "values": [trainer.model.parameters]}
        )


def _score_with_lexicon(
    network: Network, parameters: np.ndarray, shared: Broadcast, texts: list[bytes]
) -> Iterator[tuple]:
    """Compute partial scores per text. Log counts of tokens missing from the lexicon are added to both scores later."""
    lexicon, tokens = shared.value, Tokens(texts)
    indices, symbols = lexicon.read(tokens)
    model = LogBilinear(network, len(lexicon.masses), parameters)
    symbol_log_probs = model.log_probabilities(
        tokens.contexts(symbols, network.context), symbols
    ) / np.log(10)
    log_counts = np.where(
        indices >= 0, np.log10(lexicon.counts[indices] + SMOOTHING), 0.0
    )
    log_model = symbol_log_probs + log_counts - np.log10(lexicon.masses)[symbols]
    unlisted_positions = np.flatnonzero(indices < 0)
    unlisted_hashes = np.split(
        tokens.hashes[unlisted_positions],
        np.searchsorted(unlisted_positions, tokens.starts[1:]),
    )
    sums = (
        np.add.reduceat(values, tokens.starts) for values in (log_counts, log_model)
    )
    return zip(tokens.counts, *sums, unlisted_hashes)
