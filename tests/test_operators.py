import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators import ranking
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import (
    number_sorted_rows,
    top_rows,
    with_running_totals,
)
from tallyhouse.operators.totals import combine_totals
from tests.helpers import frame, get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide partition boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def values():
    """Return skewed (id, group, value) tuples: a third of the values are 0.0 or -0.0, and one group has most rows."""
    rng = random.Random(3)
    edge_cases = [1.0, np.nextafter(1.0, 2), -1e300, 1e300, 5e-324]
    numbers = (
        [0.0, -0.0] * 500
        + edge_cases * 80
        + [float(rng.randrange(-400, 400)) for _ in range(1600)]
    )
    rng.shuffle(numbers)
    groups = [rng.choice(["big"] * 6 + ["small", None]) for _ in numbers[1:]] + [
        "alone"
    ]
    return list(zip(range(len(numbers)), groups, numbers))


@pytest.fixture(scope="module")
def rows(spark, values):
    ids, groups, numbers = zip(*values)
    return frame(spark, id=ids, group=groups, value=numbers)


@pytest.fixture(scope="module")
def peers(values):
    values_by_group = defaultdict(list)
    for _, group, value in values:
        values_by_group[group].append(value)
    return {
        group: np.array(group_values) for group, group_values in values_by_group.items()
    }


def test_rank_spans(rows, peers):
    ranked = ranking.with_rank_span(rows, "value", ["id"], ["group"]).collect()
    assert len(ranked) == rows.count()
    for row in ranked:
        group_values = peers[row.group]
        expected = (
            (group_values < row.value).sum() + 1,
            (group_values <= row.value).sum(),
            len(group_values),
        )
        assert (row.FirstRank, row.LastRank, row.GroupSize) == expected


def test_dense_ranks(rows, peers):
    distinct_values = {
        group: np.unique(group_values) for group, group_values in peers.items()
    }
    for row in ranking.with_dense_rank(
        rows, "rank", "value", ["id"], ["group"]
    ).collect():
        assert row.rank == (distinct_values[row.group] >= row.value).sum()


def test_exact_quantiles(rows, peers):
    probabilities = {
        "least": 0,
        "quarter": 0.25,
        "half": 0.5,
        "most": 0.9,
        "greatest": 1,
    }
    for group, *actual in ranking.exact_quantiles(
        rows, "value", probabilities, ["id"], ["group"]
    ).collect():
        assert actual == pytest.approx(
            np.quantile(peers[group], list(probabilities.values()))
        )


def test_quantiles_interpolate(spark):
    df = frame(spark, id=range(4), value=[10.0, 20.0, 30.0, 40.0])
    assert (
        ranking.exact_quantiles(df, "value", {"p75": 0.75}, ["id"]).first().p75 == 32.5
    )


def test_skewed_value_is_split_across_range_buckets(rows):
    bucket_sizes_df = (
        ranking._with_range_bucket(rows, "value", ["id"], []).groupBy("_cell").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < rows.count() / 12


def test_running_totals(rows, values):
    totals = {"place": lit(1), "ids": col("id")}
    result_df = with_running_totals(rows, ["-value", "id"], totals, ["group"])
    actual = {row.id: (row.place, row.ids) for row in result_df.collect()}
    for group in {group for _, group, _ in values}:
        ids = [
            key
            for _, key in sorted(
                (-value, key) for key, row_group, value in values if row_group == group
            )
        ]
        assert [actual[key] for key in ids] == list(enumerate(accumulate(ids), start=1))


def test_sorted_rows_are_numbered_in_order(rows, values):
    numbered = number_sorted_rows(rows.orderBy("value", "id").select("id")).collect()
    ids = [key for _, key in sorted((value, key) for key, _, value in values)]
    assert [(row.RowOrder, row.id) for row in numbered] == list(enumerate(ids, start=1))


def test_top_rows_applies_group_limit_before_shuffle(rows, peers):
    top_df = top_rows(rows.repartition(4), ["-value", "id"], 3, ["group"])
    assert Counter(row.group for row in top_df.collect()) == {
        group: min(3, len(peers[group])) for group in peers
    }
    assert "Partial" in get_physical_plan(top_df)


def test_combine_totals_acts_as_null_safe_full_outer_join(spark):
    left_df = frame(spark, key=[1, None, None], a=[1, 2, 3]).withColumn(
        "first", struct("a")
    )
    right_df = frame(spark, key=[None, 2], b=[10, 20])
    combined = {
        row.key: (row.a, row.first, row.b)
        for row in combine_totals([left_df, right_df], ["key"]).collect()
    }
    assert combined == {1: (1, (1,), 0), None: (5, (2,), 10), 2: (0, None, 20)}


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5000) AS key"
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined_df.collect()) == {
            20_000: 20_000,
            8: 40_000,
        }
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_of_long_chains_stars_and_isolated_nodes(spark):
    shuffled = list(range(1000, 1300))
    random.Random(5).shuffle(shuffled)
    components = [list(range(300)), shuffled, list(range(2000, 2100)), [3000], [3001]]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(shuffled, shuffled[1:]),
        *((2050, node) for node in components[2]),
    ]
    edges += [(3000, 3000), (1, 0), (0, 1)]
    expected = {node: min(component) for component in components for node in component}
    src, dst = zip(*edges)
    result_df = with_component(
        frame(spark, node=expected), "node", frame(spark, one=src, other=dst), "root"
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_chain_requiring_many_iterations_converges_to_one_component(spark):
    nodes_df = spark.range(30_000)
    result_df = with_component(
        nodes_df, "id", nodes_df.selectExpr("id", "id + 1 AS next"), "root"
    )
    assert result_df.groupBy("root").count().collect() == [(0, 30_000)]
