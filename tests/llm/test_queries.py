"""Tests for the text queries and the corpus pipeline, using a corpus stored as Parquet."""

import os
from collections import Counter
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, statements
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    generate_junk,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

REFERENCE_SQL = {
    queries.count_min_substring_dedup: statements.REPEATED_WINDOWS,
    queries.induced_suffix_dedup: statements.EARLIER_STRINGS,
    queries.winnowing_decontamination: statements.BENCHMARK_HITS,
    queries.min_max_near_dedup: statements.NEAR_DUPLICATE_COMPONENTS,
}
CLEAN_ROWS = [
    (n, generate_prose(n, 200, lang), lang, "web")
    for n, lang in enumerate(["north"] * 120 + ["south"] * 30)
]
QUESTION = generate_prose("question", 25)


@pytest.fixture(scope="module")
def corpus() -> str:
    """Return the path to a 200-document corpus containing duplicates, junk and benchmark passages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{corpus}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(REFERENCE_SQL[query])).sort_by("doc_id")
    actual = query(spark, corpus).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_quality_scores_do_not_depend_on_held_out_labels(spark, corpus, tmp_path):
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{corpus}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rows = sorted(queries.bradley_terry_quality(spark, corpus).collect())
    assert rows == sorted(queries.bradley_terry_quality(spark, str(tmp_path)).collect())
    is_correct = [
        row.held_out and row.predicted == held_out[row.doc_id]
        for row in rows
        if row.doc_id in held_out
    ]
    assert sum(is_correct) >= 0.9 * len(held_out)


def run_pipeline_stages(
    spark, monkeypatch, data_dir: Path, rows: list[tuple]
) -> list[list]:
    """Run the pipeline on the given rows and return the rows written by each stage."""

    def write_and_capture(*args):
        stage_outputs.append(original_write(*args))
        return stage_outputs[-1]

    stage_outputs = []
    original_write = corpus_pipeline.written_table
    monkeypatch.setattr(corpus_pipeline, "written_table", write_and_capture)
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(0, len(CLEAN_ROWS), 3)}), data_dir / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(data_dir)) is stage_outputs[-1]
    return [df.collect() for df in stage_outputs]


def test_pipeline_applies_every_stage(spark, monkeypatch, tmp_path):
    junk_rows = [(1000 + seed, generate_junk(seed)) for seed in range(4)]
    duplicate_rows = [
        (2000, CLEAN_ROWS[0][1]),
        (2001, replace_words(CLEAN_ROWS[1][1], 1, 2)),
    ]
    contaminated_row = (
        3000,
        f"{generate_prose('before', 90)} {QUESTION} {generate_prose('after', 90)}",
    )
    *stages, token_rows = run_pipeline_stages(
        spark,
        monkeypatch,
        tmp_path,
        [
            *CLEAN_ROWS,
            *junk_rows,
            *duplicate_rows,
            contaminated_row,
            *edge_case_documents(),
        ],
    )
    for rows in stages:
        assert_columns_preserved(rows)

    filtered_ids, deduplicated_ids, clean_ids, mixed_ids = (
        [row.doc_id for row in rows if row.doc_id in range(9000)] for rows in stages
    )
    assert sorted(clean_ids) == [row[0] for row in CLEAN_ROWS]
    assert sorted(deduplicated_ids) == [*sorted(clean_ids), 3000]
    assert sorted(filtered_ids) == [*sorted(clean_ids), 2000, 2001, 3000]
    assert len(mixed_ids) > len(set(mixed_ids)) and set(mixed_ids) < set(clean_ids)
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in stages[-1]
    )
    assert max(row.start + row.n_tokens for row in token_rows) == sum(
        row.n_tokens for row in token_rows
    )


def test_pipeline_handles_empty_table(spark, monkeypatch, tmp_path):
    assert run_pipeline_stages(spark, monkeypatch, tmp_path, []) == [[]] * len(
        corpus_pipeline.STAGES
    )
