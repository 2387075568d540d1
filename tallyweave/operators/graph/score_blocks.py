"""Compute the update `score = 1 + damping * inflow` for all vertices as a block matrix product.

Vertices are hash-partitioned into blocks of bounded size and indexed by a slot within the block.
The edges from one block to another form a tile. Tiles are cached by source block, so a step
shuffles one row per tile, holding one number per destination, instead of a row per edge and vertex.

Scores are stored as a table of inflows, where each row adds `amounts` to some `slots` of a `block`.
"""

from __future__ import annotations

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize
from tallyweave.sizing import get_shuffle_partitions

# The load of a block is its number of vertices plus their outgoing edges.
_MIN_BLOCK_LOAD = 50_000
_MAX_LOAD = 2_000_000

_TILES_SCHEMA = "src_block int, dst_block int, sources binary, shares binary, starts binary, slots binary"
_INFLOWS_SCHEMA = (
    "block int, slots binary, amounts binary, precision string, is_last boolean"
)
_INFLOWS_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "slots": pa.binary(),
        "amounts": pa.binary(),
        "precision": pa.string(),
        "is_last": pa.bool_(),
    }
)


class ScoreBlocks:
    """Context manager for block-wise score updates. Materialize `advance` results before exiting.

    `vertices` must have one row per `id`, with its `out_deg`, and include all endpoints of `edges`.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame, damping: float) -> None:
        spark = vertices.sparkSession
        load = F.sum(col("out_deg") + 1)
        total_load = vertices.agg(load).first()[0]
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        self.count = max(
            math.ceil(total_load / _MAX_LOAD),
            min(parallelism, math.ceil(total_load / _MIN_BLOCK_LOAD)),
        )
        self._places = materialize(_places(vertices, self.count))

        # If a high-degree vertex skews a block, split that block's tiles across several tasks.
        self._sizes, tasks_per_block = [0] * self.count, [1] * self.count
        for block, size, block_load in (
            self._places.groupBy("block").agg(count("*"), load).collect()
        ):
            self._sizes[block], tasks_per_block[block] = size, max(
                1, round(block_load * self.count / total_load)
            )
        self._task_starts = [0, *accumulate(tasks_per_block)]
        start_task, end_task = self._task_range("src_block")
        tiles = materialize(_tiles(self._places, edges, damping))
        partitioned_tiles = self._deal(
            tiles, start_task + col("dst_block") % (end_task - start_task)
        )
        self._tiles = partitioned_tiles.sortWithinPartitions("task")

    def __enter__(self) -> ScoreBlocks:
        # Spark only uses the partitioning of a cached DataFrame once the cache is populated.
        self._tiles.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._tiles.unpersist()

    def start(self) -> DataFrame:
        """Return empty initial inflows, which give every vertex a score of 1."""
        rows = [
            _build_inflow_row(block, zlib.compress(b""), np.zeros(0))
            for block in range(self.count)
        ]
        return self._places.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, _INFLOWS_ARROW_SCHEMA)
        )

    def advance(self, inflows: DataFrame, num_steps: int, precision: str) -> DataFrame:
        """Return the inflows after `num_steps`, one row per block, encoded with dtype `precision`.

        Each row also has its score `total` and `gain`, the maximum relative change in the last step.
        """
        for step in range(1, num_steps + 1):
            inflows = self._step(inflows, precision, keep_last=step == num_steps)
        block_sizes = self._sizes

        def aggregate_block(block_inflows: pa.Table) -> pa.Table:
            block = block_inflows["block"][0].as_py()
            previous_inflow = _sum_inflows(
                block_inflows.filter(pc.field("is_last")), block_sizes[block]
            )
            inflow = _sum_inflows(
                block_inflows.filter(~pc.field("is_last")), block_sizes[block]
            )
            row = _build_inflow_row(block, None, inflow.astype(precision))
            return (
                pa.Table.from_pylist([row], _INFLOWS_ARROW_SCHEMA)
                .append_column("total", [[np.sum(1 + inflow)]])
                .append_column(
                    "gain",
                    [
                        [
                            np.max(
                                np.abs(inflow - previous_inflow) / (1 + previous_inflow)
                            )
                        ]
                    ],
                )
            )

        schema = f"{_INFLOWS_SCHEMA}, total double, gain double"
        return inflows.groupBy("block").applyInArrow(aggregate_block, schema)

    def scores(self, inflows: DataFrame) -> DataFrame:
        """Return each `id` with its `score`."""

        def unpack_scores(vertex_slots: pa.Table, block_inflows: pa.Table) -> pa.Table:
            scores = 1 + _sum_inflows(block_inflows, vertex_slots.num_rows)
            return pa.table(
                {
                    "id": vertex_slots["id"],
                    "score": scores[vertex_slots["slot"].to_numpy()],
                }
            )

        schema = self._places.select("id", lit(1.0).alias("score")).schema.toNullable()
        cogrouped = (
            self._places.drop("out_deg")
            .groupBy("block")
            .cogroup(inflows.groupBy("block"))
        )
        return cogrouped.applyInArrow(unpack_scores, schema)

    def _step(self, inflows: DataFrame, precision: str, keep_last: bool) -> DataFrame:
        block_sizes = self._sizes
        task_starts = self._task_starts

        def multiply_tiles(tiles: pa.Table, block_inflows: pa.Table) -> pa.Table:
            block, task = (block_inflows[name][0].as_py() for name in ("block", "task"))
            inflow = _sum_inflows(block_inflows, block_sizes[block])
            scores = 1 + inflow
            rows = [
                _build_inflow_row(
                    tile["dst_block"],
                    tile["slots"],
                    _multiply_tile(tile, scores).astype(precision),
                )
                for tile in tiles.to_pylist()
            ]
            if keep_last and task == task_starts[block]:
                rows.append(
                    _build_inflow_row(
                        block, None, inflow.astype(precision), is_last=True
                    )
                )
            return pa.Table.from_pylist(rows, _INFLOWS_ARROW_SCHEMA)

        start_task, end_task = self._task_range("block")
        task_ids = explode(sequence(start_task, end_task - 1))
        partitioned_inflows = self._deal(
            inflows.select(*_INFLOWS_ARROW_SCHEMA.names), task_ids
        )
        cogrouped = self._tiles.groupBy("task").cogroup(
            partitioned_inflows.groupBy("task")
        )
        return cogrouped.applyInArrow(multiply_tiles, _INFLOWS_SCHEMA)

    def _task_range(self, block_col: str) -> tuple[Column, Column]:
        task_starts = lit(self._task_starts)
        return get(task_starts, col(block_col)), get(task_starts, col(block_col) + 1)

    def _deal(self, df: DataFrame, task_id: Column) -> DataFrame:
        return df.withColumn("task", task_id).repartitionById(
            self._task_starts[-1], "task"
        )


def _places(vertices: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each vertex a `block` and `slot`. A null id never matches a join and gets 0 for both."""
    block = when(col("id").isNull(), 0).otherwise(pmod(xxhash64("id"), num_blocks))
    slot = row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    return vertices.withColumn("block", block.cast("int")).withColumn("slot", slot)


def _tiles(vertex_slots: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the share of score each source passes to each destination, packed by block pair.

    Every block also gets a zero-weight self-loop, so that it has an inflow row after each step.
    """
    sources = vertex_slots.selectExpr(
        "id AS src", "block AS src_block", "slot AS src_slot", "out_deg"
    )
    destinations = vertex_slots.selectExpr(
        "id AS dst", "block AS dst_block", "slot AS dst_slot"
    )
    indexed_edges = lookup_join(edges, sources, "src").drop("src")
    indexed_edges = lookup_join(
        indexed_edges, destinations, "dst", "left", keys_like=edges
    )
    index_cols = ("src_block", "src_slot", "dst_block", "dst_slot")
    edge_counts = (
        indexed_edges.fillna(0, ["dst_block", "dst_slot"])
        .groupBy(*index_cols, "out_deg")
        .count()
    )
    shares = edge_counts.select(
        *index_cols, (damping * col("count") / col("out_deg")).alias("share")
    )
    self_loops = vertex_slots.filter("slot = 0").select(
        "block", "slot", "block", "slot", lit(0.0)
    )
    return (
        shares.union(self_loops)
        .groupBy("src_block", "dst_block")
        .applyInArrow(_pack_tile, _TILES_SCHEMA)
    )


def _pack_tile(edges: pa.Table) -> pa.Table:
    """Pack a tile into one row: `sources` and `shares` sorted by destination, offsets in `starts`."""
    edges = edges.sort_by([("dst_slot", "ascending"), ("src_slot", "ascending")])
    slots, offsets = np.unique(edges["dst_slot"].to_numpy(), return_index=True)
    return pa.table(
        {
            "src_block": edges["src_block"][:1],
            "dst_block": edges["dst_block"][:1],
            "sources": [edges["src_slot"].to_numpy().tobytes()],
            "shares": [edges["share"].to_numpy().tobytes()],
            "starts": [offsets.astype(np.int32).tobytes()],
            # Delta-encode the sorted slots so that they compress to a few bits each.
            "slots": [
                zlib.compress(np.diff(slots, prepend=0).astype(np.int32).tobytes())
            ],
        }
    )


def _multiply_tile(tile: dict, scores: np.ndarray) -> np.ndarray:
    contributions = scores[np.frombuffer(tile["sources"], np.int32)] * np.frombuffer(
        tile["shares"]
    )
    return np.add.reduceat(contributions, np.frombuffer(tile["starts"], np.int32))


def _build_inflow_row(
    block: int, slots: bytes | None, amounts: np.ndarray, is_last: bool = False
) -> dict:
    """Build an inflow row. If `slots` is None, `amounts` is dense, with one value per slot."""
    values = block, slots, amounts.tobytes(), amounts.dtype.name, is_last
    return dict(zip(_INFLOWS_ARROW_SCHEMA.names, values))


def _sum_inflows(inflows: pa.Table, block_size: int) -> np.ndarray:
    """Sum a block's inflows per slot, sorting first so the result is independent of row order."""
    total = np.zeros(block_size)
    for row in inflows.sort_by(
        [("slots", "ascending"), ("amounts", "ascending")]
    ).to_pylist():
        amounts = np.frombuffer(row["amounts"], row["precision"])
        if row["slots"] is None:
            total += amounts
        else:
            total[
                np.frombuffer(zlib.decompress(row["slots"]), np.int32).cumsum()
            ] += amounts
    return total
