"""Running aggregates per key that distribute a hot key's rows across many tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit

from tallyweave.sizing import get_shuffle_partitions

Measures = Mapping[str, Callable[[str], Column]]

BLOCK = "_block"


def with_order_blocks(
    df: DataFrame, order_col: str, blocks: int | None = None
) -> DataFrame:
    """Add a `BLOCK` column that splits `df` into quantile buckets of the numeric `order_col`.

    Block numbers increase with `order_col`. `blocks` defaults to the number of shuffle partitions.
    """
    blocks = blocks or get_shuffle_partitions(df.sparkSession)
    probabilities = [block / blocks for block in range(1, blocks)]
    boundaries = (
        sorted(set(df.approxQuantile(order_col, probabilities, 0.25 / blocks)))
        if probabilities
        else []
    )
    if not boundaries:
        return df.withColumn(BLOCK, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_col, outputCol=BLOCK
    )
    return bucketizer.transform(df).withColumn(
        BLOCK, coalesce(col(BLOCK).cast("int"), lit(0))
    )


def compute_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    measures: Measures,
    initial_totals_df: DataFrame | None = None,
) -> DataFrame:
    """Replace each measure column with its running aggregate per key, including the current row.

    `measures` maps a column to an aggregate that can merge its own partial results: `F.sum`,
    `F.min` or `F.max`. `initial_totals_df` optionally provides starting totals for each key.

    A window partitioned by key alone would send a hot key to a single task. Instead, rows are
    bucketed into blocks by `order_col`, each block is aggregated, and the totals of preceding
    blocks are carried into it as one extra row. Each window partition then holds either a single
    block or one row per block.
    """
    bucketed_df = with_order_blocks(df, order_col)
    block_totals_df = bucketed_df.groupBy(*key, BLOCK).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )
    if initial_totals_df is not None:
        block_totals_df = block_totals_df.unionByName(
            initial_totals_df.select(*key, *measures, lit(-1).alias(BLOCK))
        )

    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = block_totals_df.withColumns(
        {name: agg_fn(name).over(preceding_window) for name, agg_fn in measures.items()}
    )
    running_window = (
        Window.partitionBy(*key, BLOCK)
        .orderBy(desc("_carried"), order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.withColumn("_carried", lit(False))
        .unionByName(
            carryover_df.withColumn("_carried", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in measures.items()
            }
        )
        .filter(~col("_carried"))
        .select(*df.columns)
    )
