"""Test encoder parity with the tokenizer, packed block and token file round trips, and rollups against a recount."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from tallyhouse.llm.patched_blocks import BLOCK_IDS, pack, unpack
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.token_rollups import TokenRollup, token_counts
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.sources.filesystem import Location
from tests.helpers import settings
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

FILES = [
    str(Path(os.environ["TOKENIZER_DIR"], name))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
]
BYTE_LEVEL, WORD_LEVEL = ENCODERS = [TextEncoder(file) for file in FILES]
TOKENIZERS = dict(zip(ENCODERS, map(Tokenizer.from_file, FILES)))
FRAGMENTS = [
    *"aZ9.'s <|\n\t\r\x1c\x85\xa0 　é×日🙂́",
    "  ",
    "'ll",
    "the",
    "\n\n",
    "<|endoftext|>",
]
ROWS = [
    (n * 37 % 101, generate_prose(n, n * 5), "north", f"site{n % 3}") for n in range(60)
] + edge_case_documents()


def reference_token_ids(
    text: str | None, encoder: TextEncoder = BYTE_LEVEL
) -> list[int]:
    return TOKENIZERS[encoder].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("encoder", ENCODERS)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    ids, lengths = encoder.encode([text.encode() for text in texts])
    ids_per_text = np.split(ids, np.cumsum(lengths)[:-1])
    assert [text_ids.tolist() for text_ids in ids_per_text] == [
        reference_token_ids(text, encoder) for text in texts
    ]


def test_encoder_splits_all_fragment_triples_correctly():
    texts = [
        f"{first}{second}{third}x"
        for first in FRAGMENTS
        for second in FRAGMENTS
        for third in FRAGMENTS
    ]
    ids, _ = BYTE_LEVEL.encode([text.encode() for text in texts])
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]


@given(st.integers(1, 700), st.integers(0, 32), st.floats(0, 1), st.floats(0, 1))
def test_blocks_round_trip_and_decode_independently(
    count, bit_width, outlier_rate, percentile
):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < outlier_rate,
        rng.integers(2**32, size=count),
        rng.integers(2**bit_width, size=count),
    )
    packed, block_offsets = pack(ids.astype(np.uint32), percentile)
    assert unpack(packed, block_offsets)[:count].tolist() == ids.tolist()
    assert (
        unpack(packed, block_offsets[-1:])[0]
        == ids[(len(block_offsets) - 1) * BLOCK_IDS]
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = np.array([1000, 1001] * 64, np.uint32)
    ids[5] = 1000 + 0x2468 + 1
    header = bytes([0xE8, 3, 0, 0, 1, 1, 2])
    bit_plane = b"\xaa" * 16
    exception = bytes([5, 0x34, 0x12])
    assert pack(ids)[0] == header + bit_plane + exception


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with settings(spark, small_batch_conf):
        write_token_files(
            with_conflicting_columns(documents(spark, ROWS)), path, BYTE_LEVEL, end_id=2
        )
    expected, start = [], 0
    sorted_rows = sorted(
        ROWS,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    for doc_id, text, *_ in sorted_rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)

    def read_stored_rows(id_range: tuple[int, int] | None = None) -> list[tuple]:
        return sorted(
            map(tuple, read_token_files(spark, path, id_range).collect()),
            key=lambda row: row[1],
        )

    assert len(list((tmp_path / "tokens/segments").glob("part-*"))) > 1
    assert read_stored_rows() == expected
    assert read_stored_rows((20, 55)) == [
        row for row in expected if row[0] is not None and 20 <= row[0] <= 55
    ]


def test_token_files_round_trip_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), BYTE_LEVEL, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def reference_token_counts(rows: list[tuple], encoder: TextEncoder) -> set[tuple]:
    totals = Counter()
    for _, text, lang, source in rows:
        measures = [
            1,
            len(reference_token_ids(text, encoder)),
            len((text or "").encode()),
        ]
        totals[source, lang, encoder.version] += np.array(measures)
    return {(*key, *sums) for key, sums in totals.items()}


def test_rollup_commits_are_order_independent_and_idempotent(spark, tmp_path):
    def count_tokens(rows: list[tuple], encoder: TextEncoder = BYTE_LEVEL):
        return token_counts(with_conflicting_columns(documents(spark, rows)), encoder)

    deleted_rows = [row for row in ROWS if row[3] == "site0"]
    original_rows = [row for row in ROWS if row[3] == "site1"][:5]
    revised_rows = [
        (doc_id, generate_prose(doc_id, 30, "south"), "south", source)
        for doc_id, _, _, source in original_rows
    ]
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().collect() == []
    assert rollup.commit("takedown", deleted=count_tokens(deleted_rows))
    assert rollup.commit(
        "crawl",
        inserted=count_tokens(ROWS).union(count_tokens(revised_rows, WORD_LEVEL)),
    )
    assert rollup.commit("nothing", inserted=count_tokens([]))
    assert rollup.commit(
        "fixes", revised=(count_tokens(original_rows), count_tokens(revised_rows))
    )
    assert not rollup.commit(
        "crawl",
        inserted=count_tokens(ROWS).withColumn("n_tokens", raise_error("read again")),
    )

    current_rows = [
        row for row in ROWS if row not in deleted_rows + original_rows
    ] + revised_rows
    assert set(map(tuple, rollup.totals().collect())) == reference_token_counts(
        current_rows, BYTE_LEVEL
    ) | reference_token_counts(revised_rows, WORD_LEVEL)
    assert sorted(row.n_docs for row in rollup.totals(by=[]).collect()) == [
        len(revised_rows),
        len(current_rows),
    ]


def test_batch_retried_after_crash_before_commit_is_counted_once(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("simulated crash")

    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = token_counts(documents(spark, ROWS[:9]), BYTE_LEVEL)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create", simulate_crash)
        rollup.commit("crawl", inserted=counts_df)
    assert rollup.totals().collect() == []
    rollup.commit("crawl", inserted=counts_df)
    assert set(map(tuple, rollup.totals().collect())) == reference_token_counts(
        ROWS[:9], BYTE_LEVEL
    )
