"""Test that operators return correct results and balanced partitions when keys are skewed."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, lit, nullif, row_number, xxhash64

from tallyweave.jobs.averages import build_smoothing_step
from tallyweave.operators import skew
from tallyweave.operators.graph import Graph
from tallyweave.operators.graph.components import connected_components
from tallyweave.operators.graph.fanout import PartitionedEdges
from tallyweave.operators.ranking import rank_all, top_k, top_k_per_group
from tallyweave.operators.running import BLOCK, compute_running_totals
from tallyweave.operators.similarity.copies import expand_links
from tallyweave.operators.skew import HotKeys, lookup_join, tiled_join
from tallyweave.operators.stateful import StatefulStep, map_with_state
from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    frame,
    largest_partition_share,
    physical_plan,
    collect_rows,
    settings,
)

NUM_ROWS = 24_000
MAX_PARTITION_SHARE = 0.2


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def events(spark, as_if_large):
    """Return skewed events: half of the rows have key 0, and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key"
    ids = spark.range(NUM_ROWS, numPartitions=32)
    return ids.selectExpr("id AS seq", key_expr, "double(id % 13) AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key(spark, events, how):
    first_key = 1 if how == "left_anti" else 0
    lookup = spark.range(first_key, 900).selectExpr("id AS key", "-id AS found")
    joined = lookup_join(events, lookup, "key", how)
    assert "Broadcast" not in physical_plan(joined)
    assert_rows_equal(joined, collect_rows(events.join(lookup, "key", how)))
    assert largest_partition_share(joined) < 0.3


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = spark.range(10**7)
    lookup = spark.range(1_000)
    assert "BroadcastHashJoin" in physical_plan(lookup_join(df, lookup, "id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in physical_plan(lookup_join(df, lookup, "id"))
    with pytest.raises(TypeError, match="bigint and int"):
        lookup_join(df, lookup.selectExpr("int(id) AS id"), "id")


def test_only_hot_key_is_salted(events):
    assert len(HotKeys.find(events, ["key"]).hashes) == 1
    assert not HotKeys.find(events, ["seq"])


def test_tiled_join_distributes_hot_key_pairs(spark, as_if_large):
    left = spark.range(6_000).selectExpr("greatest(id, 4999) AS key", "id AS a")
    right = spark.range(4_900, 6_000).selectExpr("greatest(id, 4999) AS key", "id AS b")
    joined = tiled_join(left, right, "key")
    checksum = [F.count("*"), bit_xor(xxhash64("a", "b"))]
    assert (
        joined.agg(*checksum).first() == left.join(right, "key").agg(*checksum).first()
    )
    assert largest_partition_share(joined) < MAX_PARTITION_SHARE


def test_tiled_join_splits_skewed_side_without_replicating_it(spark, events):
    small_df = spark.range(3_000).selectExpr("id % 1000 AS key", "id AS other")
    (grid,) = skew._grids(events, small_df, ["key"]).collect()
    assert grid["_left_parts"] > 10 and grid["_right_parts"] == 1
    joined = tiled_join(events, small_df, "key")
    assert_rows_equal(joined, collect_rows(events.join(small_df, "key")))
    assert largest_partition_share(joined) < MAX_PARTITION_SHARE


def test_expand_links_distributes_high_degree_set_with_few_duplicates(spark, events):
    links = events.dropna().selectExpr("seq AS src", "key AS dst")
    members = spark.range(2 * NUM_ROWS).selectExpr("id DIV 2 AS set_id", "id")
    expanded = expand_links(links, members)
    offsets = [(0, 0), (0, 1), (1, 0), (1, 1)]
    expected = [
        (a, b, 2 * a + i, 2 * b + j) for a, b in collect_rows(links) for i, j in offsets
    ]
    assert_rows_equal(expanded, expected)
    assert largest_partition_share(expanded) < MAX_PARTITION_SHARE


def test_running_totals_match_window_aggregation(spark, events):
    df = events.withColumn("high", nullif("value", lit(0.0)))
    initial_state = spark.sql("SELECT 0L AS key, 100D AS value, 5D AS high")
    actual = compute_running_totals(
        df, ["key"], "seq", {"value": F.sum, "high": F.max}, initial_state
    )

    window = Window.partitionBy("key").orderBy("seq")
    expected = (
        df.unionByName(initial_state.withColumn("seq", lit(-1)))
        .withColumns(
            {"value": F.sum("value").over(window), "high": F.max("high").over(window)}
        )
        .filter("seq >= 0")
    )
    assert_rows_equal(actual, collect_rows(expected))
    assert largest_partition_share(actual) < MAX_PARTITION_SHARE


def test_step_with_combine_matches_sequential_processing(events):
    states, expected = {}, []
    for seq, key, value in sorted(collect_rows(events)):
        count, level, max_value = states.get(key, (0, value, -math.inf))
        level = 0.9 * level + 0.1 * value
        states[key] = (count + 1, level, max(max_value, value))
        expected.append((key, seq, level, value > max_value))

    with settings(
        events.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        result = map_with_state(events, ["key"], "seq", build_smoothing_step())
        assert_rows_equal(result.outputs, expected)
    assert_rows_equal(
        result.closing.drop("added"), [(key, *state) for key, state in states.items()]
    )
    assert largest_partition_share(result.outputs) < MAX_PARTITION_SHARE


def test_first_pass_returns_and_stores_at_most_one_row_per_block(spark, monkeypatch):
    def running_sum(state, values):
        totals = np.cumsum(values) + (state[0] if state else 0)
        return (totals[-1],), (totals,)

    step = StatefulStep(
        ["value"], "n bigint", "n bigint", running_sum, lambda a, b: (a[0] + b[0],)
    )
    rows = [(seq, (None, "")[seq % 2], 1) for seq in range(400)] + [
        (400, "twice", 1)
    ] * 2
    events = frame(spark, rows, "seq bigint, key string, value bigint")
    initial_state = frame(spark, [(None, 10), ("idle", 7)], "key string, n bigint")
    pass_outputs = []
    map_in_arrow = type(events).mapInArrow

    def spy_map_in_arrow(*args):
        pass_outputs.append(map_in_arrow(*args))
        return pass_outputs[-1]

    monkeypatch.setattr(type(events), "mapInArrow", spy_map_in_arrow)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = map_with_state(events, ["key"], "seq", step, initial_state)
    expected = [
        (key, seq, seq // 2 + (11 if key is None else 1)) for seq, key, _ in rows[:400]
    ]
    assert_rows_equal(result.outputs, [*expected, ("twice", 400, 1), ("twice", 400, 2)])
    assert_rows_equal(
        result.closing, [(None, 210), ("", 200), ("twice", 2), ("idle", 7)]
    )

    summaries, states, _ = pass_outputs
    num_blocks = summaries.select("key", BLOCK).distinct().count()
    assert summaries.count() == num_blocks
    assert states.count() <= num_blocks
    assert_rows_equal(map_with_state(events.limit(0), ["key"], "seq", step).closing, [])


def test_smoothing_propagates_infinity_across_blocks(spark):
    value_expr = "IF(id BETWEEN 1 AND 10000, double('inf'), 1D) AS value"
    df = spark.range(40_000).selectExpr("id AS seq", "0 AS key", value_expr)
    outputs = map_with_state(df, ["key"], "seq", build_smoothing_step()).outputs
    assert_rows_equal(
        outputs.groupBy("smoothed").count(), [(1.0, 1), (math.inf, 39_999)]
    )


def test_step_without_combine_processes_each_row_once_in_batched_calls(spark):
    call_count = spark.sparkContext.accumulator(0)
    row_count = spark.sparkContext.accumulator(0)

    def running_sum(state, values):
        call_count.add(1)
        row_count.add(len(values))
        totals = np.cumsum(values) + (state[0] if state else 0)
        return (totals[-1],), (totals,)

    df = spark.range(900).selectExpr("id AS seq", "id % 3 AS key", "1L AS value")
    result = map_with_state(
        df, ["key"], "seq", StatefulStep(["value"], "n bigint", "n bigint", running_sum)
    )
    assert_rows_equal(
        result.outputs, [(seq % 3, seq, seq // 3 + 1) for seq in range(900)]
    )
    assert_rows_equal(result.closing, [(key, 300) for key in range(3)])
    assert (call_count.value, row_count.value) == (3, 900)


def test_rank_all_splits_tied_keys_across_partitions(events):
    ordering = [desc("key"), "seq"]
    expected = events.select(row_number().over(Window.orderBy(*ordering)), "*")
    ranked = rank_all(events, ordering)
    assert_rows_equal(ranked, collect_rows(expected))
    assert largest_partition_share(ranked) < 0.3


def test_top_k_applies_limit_before_shuffle(events):
    assert "TakeOrderedAndProject" in physical_plan(top_k(events, ["seq"], 10))
    plan = physical_plan(top_k_per_group(events, ["key"], ["seq"], 10))
    assert plan.index("Exchange") < plan.index("Partial")


def test_graph_operators_distribute_high_degree_vertex(spark, events):
    edges = events.dropna().selectExpr("key AS src", "seq AS dst")
    vertices = spark.range(NUM_ROWS).withColumn("age", col("id") % 80)
    triplets = Graph(vertices, edges).triplets()
    valid_triplets = triplets.filter("src.age = src.id % 80 AND dst.age = dst.id % 80")
    assert valid_triplets.count() == edges.count()

    with PartitionedEdges(edges) as fanout:
        messages = fanout.send(vertices)
        assert_rows_equal(
            messages, collect_rows(edges.withColumn("age", col("src") % 80))
        )
        assert largest_partition_share(messages) < MAX_PARTITION_SHARE

    star_edges = edges.filter("src = 0")
    expected = brute_force.components(range(NUM_ROWS), collect_rows(star_edges))
    assert_rows_equal(connected_components(vertices, star_edges), expected)
