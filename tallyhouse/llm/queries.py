"""Queries that run the text operators with production settings.

The input folder contains the `documents`, `benchmark` and `labels` Parquet tables. Each query returns one row
per document, with digests instead of full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tallyhouse.llm import divergence
from tallyhouse.llm.domains import DomainClassifier
from tallyhouse.llm.frames import materialise_for_join
from tallyhouse.llm.lm_scoring import train_language_model
from tallyhouse.llm.mixing import with_mixing_rates
from tallyhouse.llm.near_dedup import Similarity, near_duplicate_components
from tallyhouse.llm.pairwise_quality import rank_quality
from tallyhouse.llm.substring_dedup import remove_repeated_windows
from tallyhouse.llm.suffix_dedup import remove_earlier_strings
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.llm.winnowing import with_contamination
from tallyhouse.workspace import scratch_folder

END_OF_DOCUMENT = 2
FOLDS = 5
QUALITY_CUTOFF = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_language_classifier(
    spark: SparkSession, folder: str, docs: DataFrame
) -> DomainClassifier:
    """Train a domain classifier to predict language, using the rows of `docs` that appear in the `labels` table."""
    labelled_ids = materialise_for_join(
        read_table(spark, folder, "labels").select("doc_id"), "labelled"
    )
    return DomainClassifier.fit(docs.join(labelled_ids, "doc_id", "semi"), "lang")


def token_file_digests(docs: DataFrame, path: str) -> DataFrame:
    """Write token files to `path`, then read back each document's offset, token count and checksum."""
    write_token_files(docs, path, TextEncoder(), END_OF_DOCUMENT)
    tokens_df = read_token_files(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, divergences from its language's typical histograms, and filter result."""
    return divergence.with_quality_verdict(
        read_table(spark, folder, "documents")
    ).select("doc_id", *divergence.RESULT_COLUMNS)


def patched_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    return token_file_digests(
        read_table(spark, folder, "documents"), scratch_folder(spark, "tokens")
    )


def count_min_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word window that occurs more than once in the corpus and return per-document statistics."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return remove_repeated_windows(_read_texts(spark, folder), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def winnowing_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-word windows shared with the benchmark, and summarize the matched items."""
    contamination_df = with_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark"), window=10
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def bradley_terry_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on preference pairs from the labels, holding out one fold."""
    held_out = _in_fold(0)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    return rank_quality(
        _read_texts(spark, folder), train_labels, score_at_cut=QUALITY_CUTOFF
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
        "strength",
    )


def soft_membership_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mix with equal weight per language."""
    docs = read_table(spark, folder, "documents")
    classifier = train_language_classifier(spark, folder, docs)
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    top_prediction = array_max(arrays_zip("posteriors", domain_names.alias("domain")))
    return with_mixing_rates(docs, classifier).select(
        "doc_id",
        "source",
        "n_tokens",
        top_prediction["domain"].alias("domain"),
        top_prediction["posteriors"].alias("posterior"),
        "rate",
        "copies",
    )


def induced_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and return per-document statistics."""
    return remove_earlier_strings(_read_texts(spark, folder), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def log_bilinear_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one fold held out."""
    docs = _read_texts(spark, folder)
    held_out = _in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def min_max_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity over five-word shingles and flag each cluster's representative."""
    return near_duplicate_components(_read_texts(spark, folder), Similarity(percent=85))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in `fold`. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
