"""PageRank with a guaranteed relative error bound for every vertex."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweave.operators.graph.edges import degrees
from tallyweave.operators.graph.score_blocks import ScoreBlocks
from tallyweave.scratch import materialize_if_expensive, stage

_STEPS_PER_WRITE = 5
# While scores still change by this much, float32 rounding error is about a thousand times smaller.
_MIN_GAIN_FOR_ROUNDING = 1e-4


def pagerank(
    ids: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `id` with its `score`. Scores average 1, with relative error within `tolerance`.

    Duplicate edges add weight, and a dangling vertex (one with no outgoing edges) distributes its
    score uniformly. That only rescales the solution, so a single final normalisation handles it.

    Starting from `score = 1`, each step `score = 1 + damping * inflow` adds one term of a positive
    series. If a step increases no score by more than a factor of `1 + gain`, then the remaining
    relative error of any score is at most `gain` times the sum of the relative errors before each
    step so far. This bound is the convergence criterion.

    Early steps send float32 values to halve the data shuffled between blocks. Later steps correct
    the rounding error, and the bound accounts for it.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize_if_expensive(
        edges.filter("src IS NOT NULL").select("src", "dst")
    )
    input_vertices = ids.filter("id IS NOT NULL").select("id", lit(0).alias("out_deg"))
    degree_rows = input_vertices.unionByName(degrees(edges).drop("in_deg"))
    vertices = stage(degree_rows.groupBy("id").agg(F.sum("out_deg").alias("out_deg")))
    if not vertices.count:
        return vertices.rows.select("id", lit(1.0).alias("score"))

    state = None
    gain = 1.0
    error_bound = 1.0
    cumulative_error = 0.0
    with ScoreBlocks(vertices.rows, edges, damping) as blocks:
        while error_bound > tolerance / (1 + tolerance):
            use_float32 = blocks.count > 1 and gain > _MIN_GAIN_FOR_ROUNDING
            precision = "float32" if use_float32 else "float64"
            inflows = state.rows if state else blocks.start()
            inflows = blocks.advance(inflows, _STEPS_PER_WRITE, precision)
            previous, state = state, stage(
                inflows, gain=F.max("gain"), total=F.sum("total")
            )
            if previous:
                previous.release()
            gain = state.metrics["gain"] + float(np.finfo(precision).eps) * use_float32
            cumulative_error += _STEPS_PER_WRITE * error_bound
            error_bound = min(error_bound, cumulative_error * gain)
    mean_score = state.metrics["total"] / vertices.count
    return blocks.scores(state.rows).select(
        "id", (col("score") / mean_score).alias("score")
    )
