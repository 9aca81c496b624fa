"""Connected components of a graph stored in a DataFrame.

Implements the alternating large-star / small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and a path of length n takes about
log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.workspace import written_table


def with_component(
    nodes: DataFrame, id_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum `id_col` in each node's connected component, including the node itself.

    `input_edges` has two columns of node ids and is undirected. To connect all members of a group, connect each
    to one representative rather than generating all pairs.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges = written_table(edges.distinct(), "edges")
        neighbours = _neighbours(edges)
        if neighbours.filter("lowest < node AND degree > 1").isEmpty():
            break
        edges = _small_star(_large_star(edges, neighbours))

    roots = edges.select(col("high").alias(id_col), col("low").alias(output_col))
    return lookup(nodes, roots, [id_col]).withColumn(
        output_col, coalesce(output_col, id_col)
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = neighbours.select(col("node").alias("low"), "lowest")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )
