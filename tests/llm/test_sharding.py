"""Tests for minimax sharding against a dynamic programming reference over all split points."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tallyweave.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import LARGE_INPUT_CONF, frame, settings

SCHEMA = "id bigint, family bigint, size bigint"


def min_shard_capacity(sizes, num_shards):
    prefix_sums = np.array([0, *accumulate(sizes)])
    range_sums = prefix_sums[None, :] - prefix_sums[:, None]
    range_sums[np.tril_indices(len(prefix_sums), -1)] = prefix_sums[-1] + 1
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = np.maximum(min_capacity[:, None], range_sums).min(axis=0)
    return min_capacity[-1]


def get_validated_shard_sizes(spark, rows, num_shards, **options):
    """Return the bytes per shard after validating row order, slot numbering and optimality."""
    df = frame(spark, rows, SCHEMA).repartition(3)
    assignments = assign_shards(
        df, num_shards, "size", ["family"], ["id"], **options
    ).collect()
    assignments.sort(key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in assignments] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )

    shard_sizes = Counter()
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        group_sizes[row.family] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len({(row.family, row.shard) for row in assignments}) == len(group_sizes)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == min_shard_capacity(
        group_sizes.values(), num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards, cells_per_look", [(1, 8), (7, 56), (40, 8_192)])
def test_minimizes_largest_shard_size(spark, shards, cells_per_look):
    rng = random.Random(shards)
    rows = [
        (i, rng.randrange(900), int(rng.lognormvariate(6, 1.2))) for i in range(1_500)
    ]
    shard_sizes = get_validated_shard_sizes(
        spark, rows, shards, cells_per_look=cells_per_look
    )
    assert sorted(shard_sizes) == list(range(shards))


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(i, 500 if i % 3 == 0 else i, 10) for i in range(1_500)]
    with settings(spark, LARGE_INPUT_CONF):
        *other_sizes, largest_size = sorted(
            get_validated_shard_sizes(spark, rows, 12).values()
        )
    assert (
        largest_size == 5_010
        and len(other_sizes) == 11
        and other_sizes[-1] <= 2 * other_sizes[0]
    )


def test_assigns_one_shard_per_nonempty_group_when_shards_outnumber_groups(spark):
    shard_sizes = get_validated_shard_sizes(
        spark, [(0, 0, 1), (1, 1, 1), (2, 2, 90), (3, 3, 0)], 6
    )
    assert sorted(shard_sizes.values()) == [1, 1, 90] and max(shard_sizes) < 6


def test_handles_edge_cases_and_colliding_columns(spark):
    rows = [(None, None, 5), (1, None, None), (2, 1, -4), (3, 2, 5), (3, 2, 5)]
    df = with_colliding_columns(frame(spark, rows, SCHEMA), "shard", "group", "order")
    assignments = (
        assign_shards(df, 2, "size", ["family"], ["id"])
        .orderBy("shard", "slot")
        .collect()
    )
    assert [(row.id, row.shard, row.slot) for row in assignments] == [
        (None, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 0),
        (3, 1, 1),
    ]
    assert_colliding_columns_preserved(assignments)


def test_handles_empty_input_and_zero_size_rows(spark):
    assert (
        assign_shards(frame(spark, [], SCHEMA), 4, "size", ["family"]).collect() == []
    )
    assert len(get_validated_shard_sizes(spark, [(i, i, 0) for i in range(5)], 3)) == 1


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    df = frame(spark, [(i, -i, 1) for i in range(30)], SCHEMA)
    write_shards(assign_shards(df, 3, "size", ["family"]), str(tmp_path / "out"))
    second_shard_rows = spark.read.parquet(str(tmp_path / "out" / "shard=1")).collect()
    assert [row.id for row in second_shard_rows] == list(range(19, 9, -1))
