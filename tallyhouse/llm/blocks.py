"""Corpus-wide lookups for every position of every text, batched into arrays rather than one row per position.

Documents are grouped into blocks. Each block routes request entries to shards by hash, each shard processes the
requests from all blocks, and the responses are cogrouped with the blocks. All entries for a block-shard pair are
packed into one row, so an entry adds only its own few bytes to the shuffle. Texts are shuffled once, however
often a plan reads them, and every step is a pure function of its group, so it is safe to recompute.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.llm.arrays import lengths_to_offsets, find_runs
from tallyhouse.llm.frames import PassthroughFrame
from tallyhouse.llm.words import as_bytes

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64

# Equal-length arrays keyed by field name. `peer` is each entry's destination or source block or shard.
Entries = dict[str, np.ndarray | pa.Array]


class Block(NamedTuple):
    """A batch of whole documents, sorted by ascending id in a deterministic order."""

    number: int
    doc_ids: list[int | None]
    texts: list[bytes]


class Blocks:
    """Documents hash-partitioned into `count` blocks of about `block_bytes`. There are as many shards as blocks.

    The partition key includes both id and text, to avoid skew from heavily duplicated texts or ids.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._carried = PassthroughFrame(docs, "doc_id", "text")
        df = self._carried.rows
        total_bytes = (
            df.agg(
                F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(shuffle_partitions, math.ceil(total_bytes / block_bytes))
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._groups = df.withColumn("block", block_id).groupBy("block")

    def ask(
        self, build_requests: Callable[[Block], Entries], fields_ddl: str
    ) -> DataFrame:
        """Build each block's shard requests. `fields_ddl` gives the names and SQL types of the request fields."""
        schema = _packed_schema(fields_ddl)

        def process_block(docs: pa.Table) -> pa.Table:
            block = _to_block(_sort_documents(docs))
            return _pack_entries(block.number, build_requests(block), schema)

        return self._groups.applyInArrow(process_block, schema)

    def ask_again(
        self,
        responses: DataFrame,
        build_requests: Callable[[Block, Entries], Entries],
        fields_ddl: str,
    ) -> DataFrame:
        """Like `ask`, but build the requests from the responses to a previous round."""
        schema = _packed_schema(fields_ddl)

        def process_block(docs: pa.Table, received: pa.Table) -> pa.Table:
            block = _to_block(_sort_documents(docs))
            return _pack_entries(
                block.number, build_requests(block, _unpack_entries(received)), schema
            )

        return self._groups.cogroup(responses.groupBy("receiver")).applyInArrow(
            process_block, schema
        )

    def conclude(
        self,
        responses: DataFrame,
        build_results: Callable[[Block, Entries], Iterable[tuple]],
        columns_ddl: str,
    ) -> DataFrame:
        """Add the columns in `columns_ddl` to the documents. `build_results` returns one tuple per document in a block."""
        added_schema = StructType.fromDDL(columns_ddl)
        schema = StructType([*self._carried.rows.schema.toNullable(), *added_schema])

        def process_block(docs: pa.Table, received: pa.Table) -> pa.Table:
            docs = _sort_documents(docs)
            values = pa.array(
                list(build_results(_to_block(docs), _unpack_entries(received))),
                pa.struct(to_arrow_schema(added_schema)),
            )
            return pa.table(
                [*docs.drop_columns("block").columns, *values.flatten()],
                schema=to_arrow_schema(schema),
            )

        result_df = self._groups.cogroup(responses.groupBy("receiver")).applyInArrow(
            process_block, schema
        )
        return self._carried.restore(result_df, *added_schema.names)


def process_shard_requests(
    requests: DataFrame, handler: Callable[[Entries], Entries], fields_ddl: str
) -> DataFrame:
    """Apply `handler` to all requests sent to each shard and return the responses, addressed to blocks."""
    schema = _packed_schema(fields_ddl)

    def process_shard(received: pa.Table) -> pa.Table:
        return _pack_entries(
            received["receiver"][0].as_py(), handler(_unpack_entries(received)), schema
        )

    return requests.groupBy("receiver").applyInArrow(process_shard, schema)


def to_shard_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Convert hashes to addresses with the shard id in the upper 32 bits and a shard-local key in the lower 32."""
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    return (shard_ids << np.uint64(32) | hashes.astype(np.uint32)).view(np.int64)


def to_routing_fields(addresses: np.ndarray) -> Entries:
    """Split shard addresses into the `peer` and `key` fields used to route entries."""
    return {"peer": addresses >> 32, "key": addresses.astype(np.int32)}


def find_response_indices(addresses: np.ndarray, responses: Entries) -> np.ndarray:
    """Return the index of the response matching each address on `peer` and `key`, or -1 if there is none."""
    response_addresses = responses["peer"].astype(np.int64) << 32 | responses[
        "key"
    ].view(np.uint32)
    return pc.index_in(addresses, pa.array(response_addresses)).fill_null(-1).to_numpy()


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_block(docs: pa.Table) -> Block:
    return Block(
        docs["block"][0].as_py(), docs["doc_id"].to_pylist(), as_bytes(docs["text"])
    )


def _packed_schema(fields_ddl: str) -> StructType:
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in StructType.fromDDL(fields_ddl)
    ]
    return StructType([*StructType.fromDDL("sender int, receiver int"), *array_fields])


def _pack_entries(sender: int, entries: Entries, schema: StructType) -> pa.Table:
    order = np.argsort(entries["peer"], kind="stable")
    peers = entries["peer"][order]
    run_starts, run_lengths = find_runs(peers)
    offsets = pa.array(lengths_to_offsets(run_lengths), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, pa.array(entries[name]).take(order))
        for name in schema.names[2:]
    ]
    return pa.table(
        [np.full(len(run_starts), sender), peers[run_starts], *list_arrays],
        schema=to_arrow_schema(schema),
    )


def _unpack_entries(table: pa.Table) -> Entries:
    entries = {
        "peer": np.repeat(
            table["sender"].to_numpy(), pc.list_value_length(table[2]).to_numpy()
        )
    }
    for name in table.column_names[2:]:
        values = table[name].combine_chunks().flatten()
        entries[name] = (
            values.to_numpy() if pa.types.is_integer(values.type) else values
        )
    return entries
