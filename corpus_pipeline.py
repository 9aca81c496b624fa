"""Pipeline that filters, deduplicates, decontaminates, mixes and encodes documents into packed training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.divergence import drop_divergent
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.near_dedup import Similarity, drop_near_duplicates
from tallyhouse.llm.queries import (
    train_language_classifier,
    read_table,
    token_file_digests,
)
from tallyhouse.llm.winnowing import drop_contaminated
from tallyhouse.workspace import scratch_folder, written_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or diverge from their language's typical histograms."""
    return drop_divergent(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, Similarity(percent=80, shingle_words=5))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language gets an equal expected share of the input token count."""
    return mix_documents(docs, train_language_classifier(spark, sf_dir, docs))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files to the shared folder and return each document's position, length and checksum."""
    return token_file_digests(docs, scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name)
    return docs
