"""Cluster near-duplicate documents using LSH on min-max signatures, verifying matches on full shingle sets.

The result equals an all-pairs comparison within every bucket, without enumerating those pairs:

1. Exact duplicates are collapsed into one node.
2. Each text is compared with one hub, the most representative text in its buckets. This resolves most duplicate
   clusters with one comparison per member.
3. A bucket is unresolved if its texts did not all match the same hub. Texts with too many unique shingles to match
   any other text are pruned, which clears buckets filled by shared boilerplate.
4. The remaining texts are compared by matrix multiplication in tiles of bounded size. Each tile returns a spanning
   forest, and members of a bucket's largest cluster are never compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import PassthroughFrame, materialise_for_join, text_key
from tallyhouse.llm.minmax_hashing import MinMaxHash, shingle_sets
from tallyhouse.llm.words import map_texts
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import top_rows
from tallyhouse.workspace import written_table

# Fixed overhead added to each text's shingle count, which bounds the texts per tile even when they are very short.
TEXT_WEIGHT = 500
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Similarity:
    """Texts match when the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    `tile_shingles` is the approximate number of shingles on each side of a tile; it does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    hashing: MinMaxHash = MinMaxHash()
    tile_shingles: int = 1_000_000

    def links(
        self, n_shared: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold for two sets with `n_shared` common shingles and sizes totalling `size_sum`."""
        return (100 + self.percent) * n_shared >= self.percent * size_sum


def near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (the row has that id).

    Texts are read in full and split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words
    match nothing. Matching uses only the text, so duplicate rows get the same result. A row with a null id is kept
    only if all ids in its component are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    signatures = _compute_signatures(docs, similarity)
    grouped = signatures.join(_groups(docs, signatures, similarity), "key", "left")
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_components`: the first by id, then text.

    The input columns are preserved.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    groups = _groups(docs, _compute_signatures(docs, similarity), similarity)
    grouped = passthrough.rows.withColumn("key", text_key()).join(groups, "key", "left")
    min_id_rows = grouped.filter("group IS NOT NULL AND doc_id <=> component_id")
    representatives = top_rows(min_id_rows, ["text"], 1, within=["group"])
    return passthrough.restore(grouped.filter("group IS NULL")).union(
        passthrough.restore(representatives)
    )


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, text `key`, `n_shingles` and LSH `buckets`."""

    def hash_texts(texts: list[bytes]) -> Iterator[tuple]:
        for shingles in shingle_sets(similarity.shingle_words, texts):
            yield len(shingles), similarity.hashing.buckets(shingles)

    signature = map_texts(hash_texts, "struct<n_shingles: long, buckets: array<long>>")
    signatures = docs.select(
        "doc_id", text_key().alias("key"), signature.alias("signature")
    )
    return written_table(
        signatures.select("doc_id", "key", "signature.*"), "signatures"
    )


def _groups(
    docs: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `group` and `component_id` of each text `key` that has an exact or near duplicate."""
    members = _bucket_members(signatures)
    candidate_keys = materialise_for_join(
        members.select("key").distinct(), "candidates"
    )
    texts = (
        docs.select(text_key().alias("key"), "text")
        .dropDuplicates(["key"])
        .join(candidate_keys, "key", "semi")
    )
    shingles = map_texts(partial(shingle_sets, similarity.shingle_words), "array<long>")
    sets = written_table(
        texts.select("key", shingles.alias("shingles")), "shingle-sets"
    )

    hub_edges = written_table(_hub_links(members, sets, similarity), "hub-links")
    candidates = _filter_candidates(
        _unresolved_groups(members, hub_edges), sets, similarity
    )
    edges = written_table(
        hub_edges.union(_tile_links(candidates, sets, similarity)), "links"
    )

    endpoints = edges.select(
        explode(array(*edges.columns)).alias("key"), lit(2).alias("weight")
    )
    nodes = (
        signatures.filter("n_shingles > 0")
        .select("key", "doc_id", lit(1).alias("weight"))
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("weight").alias("weight"))
        .filter("weight > 1")
    )
    grouped = with_component(nodes, "key", edges, "group")
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return materialise_for_join(
        lookup(grouped.select("key", "group"), min_ids, ["group"]), "near-duplicates"
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `key`, `bucket` and `size` (the bucket's row count) for buckets with multiple distinct texts."""
    members = signatures.select("key", explode("buckets").alias("bucket"))
    has_multiple_keys = F.min(xxhash64("key")) != F.max(xxhash64("key"))
    sizes = (
        members.groupBy("bucket")
        .agg(when(has_multiple_keys, count("*")).alias("size"))
        .dropna()
    )
    return written_table(
        members.join(
            materialise_for_join(sizes, "shared-buckets"), "bucket"
        ).distinct(),
        "bucket-members",
    )


def _hub_links(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a (`key`, `hub`) edge for each text that matches its hub.

    A text's hub is the member of its buckets with the largest total bucket size.
    """
    weighted = lookup(
        members, members.groupBy("key").agg(F.sum("size").alias("pull")), ["key"]
    )
    hubs = weighted.groupBy("bucket").agg(F.max(struct("pull", "key")).alias("hub"))
    pairs = (
        lookup(members, hubs, ["bucket"])
        .groupBy("key")
        .agg(F.max("hub")["key"].alias("hub"))
        .filter("key != hub")
    )
    pairs = materialise_for_join(pairs, "hub-pairs")
    hub_sets = sets.toDF("hub", "hub_shingles").join(pairs, "hub", "semi")
    paired_sets = lookup(sets.join(pairs, "key"), hub_sets, ["hub"], "inner")
    n_shared = size(array_intersect("shingles", "hub_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("hub_shingles")
    return paired_sets.filter(similarity.links(n_shared, size_sum)).select("key", "hub")


def _unresolved_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return `core`, `key` and `star` for texts in buckets that span multiple stars (a hub plus its matches).

    A bucket's core is its largest star. Buckets with the same core are merged to avoid redundant comparisons.
    """
    star_sizes = hub_edges.groupBy(col("hub").alias("star")).agg(
        count("*").alias("spokes")
    )
    assigned = lookup(members, hub_edges, ["key"]).select(
        "key", "bucket", coalesce("hub", "key").alias("star")
    )
    rank = struct(zeroifnull("spokes").alias("spokes"), "star")
    cores = (
        lookup(assigned, star_sizes, ["star"])
        .groupBy("bucket")
        .agg(F.max(rank)["star"].alias("core"), F.min(rank)["star"].alias("least"))
        .filter("core != least")
    )
    return written_table(
        lookup(assigned, cores, ["bucket"], "inner")
        .select("core", "key", "star")
        .distinct(),
        "open",
    )


def _filter_candidates(
    groups: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter `groups` to texts with enough shared shingles for a match to be possible, and add `n_shingles`."""
    keys = materialise_for_join(groups.select("key").distinct(), "open-texts")
    unresolved_sets = sets.join(keys, "key", "semi").select(
        "key", xxhash64("key").alias("owner"), "shingles"
    )
    unique_counts = (
        unresolved_sets.select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    sizes = unresolved_sets.select(
        "key", "owner", size("shingles").cast("long").alias("n_shingles")
    )
    # Upper bound on similarity: the best possible match consists of exactly the shingles shared with other texts.
    n_shared = col("n_shingles") - zeroifnull("n_private")
    eligible = sizes.join(unique_counts, "owner", "left").filter(
        similarity.links(n_shared, col("n_shingles") + n_shared)
    )
    return written_table(
        groups.join(eligible.select("key", "n_shingles"), "key"), "contenders"
    )


def _tile_links(
    contenders: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges connecting the stars within each unresolved group.

    Texts outside the core are hash-partitioned into slices 0, 1, ..., and core texts into slices -1, -2, ....
    Each tile compares one non-core slice with itself or a lower-numbered slice.
    """
    in_core = col("star") == col("core")
    weight = col("n_shingles") + TEXT_WEIGHT

    def count_slices(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, weight).otherwise(0)) / similarity.tile_shingles
        )

    counts = contenders.groupBy("core").agg(
        count_slices(in_core).alias("inner"), count_slices(~in_core).alias("outer")
    )
    key_hash = xxhash64("key")
    slice_id = col("slice")
    tiles = transform(
        sequence(when(in_core, 0).otherwise(-col("inner")), col("outer") - 1),
        lambda other: struct(
            greatest(slice_id, other).alias("upper"),
            least(slice_id, other).alias("lower"),
        ),
    )
    return (
        sets.join(
            materialise_for_join(
                lookup(contenders, counts.filter("outer > 0"), ["core"], "inner"),
                "tiled",
            ),
            "key",
        )
        .withColumn(
            "slice",
            when(in_core, -1 - pmod(key_hash, "inner")).otherwise(
                pmod(key_hash, "outer")
            ),
        )
        .select("core", inline(tiles), "slice", "star", "shingles")
        .groupBy("core", "upper", "lower")
        .applyInArrow(
            lambda tile: _link_tile_stars(tile, similarity), "star binary, other binary"
        )
    )


def _link_tile_stars(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Find the tile's connected components and link each text's star to the star of its component's root."""
    upper, lower = (
        np.flatnonzero(pc.equal(tile["slice"], tile[side]))
        for side in ("upper", "lower")
    )
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    matches = similarity.links(
        _intersection_sizes(sets.take(upper), sets.take(lower)),
        sizes[upper, None] + sizes[lower],
    )

    roots = np.arange(len(tile))
    for row in np.flatnonzero(matches.any(axis=1)):
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[lower[matches[row]]]] = True
        roots[merge_mask[roots]] = roots[upper[row]]
    edges = pa.table({"star": tile["star"], "other": tile["star"].take(roots)})
    return edges.filter(pc.not_equal(edges["star"], edges["other"]))


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the `left` and `right` sets by multiplying their indicator matrices."""
    common = np.intersect1d(
        left.flatten().unique(), right.flatten().unique(), assume_unique=True
    )

    def iter_indicator_blocks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        columns = pc.index_in(sets.flatten(), pa.array(common)).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        rows = sets.value_parent_indices().to_numpy()[order]
        columns = columns[order]
        for start in range(0, len(common), SHINGLE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, np.int32([start, start + SHINGLE_BATCH_SIZE]))
            )
            matrix = np.zeros(
                (len(sets), min(SHINGLE_BATCH_SIZE, len(common) - start)), np.float32
            )
            matrix[rows[batch], columns[batch] - start] = 1
            yield matrix

    counts = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        iter_indicator_blocks(left), iter_indicator_blocks(right)
    ):
        counts += left_block @ right_block.T
    return counts
