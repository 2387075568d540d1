"""Backfill a streaming job from an archived table, preserving the rows' arrival order.

A file stream reads files by modification time, which is unrelated to the order of the rows in
an archive. A replay partitions the archive into ordered batches in one parallel write, then
moves each batch into the stream's landing directory once the job has processed the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tallyweave import files
from tallyweave.operators.running import BLOCK, with_order_blocks
from tallyweave.scratch import create_scratch_folder
from tallyweave.sizing import get_target_batch_bytes, estimate_size_bytes

StartJob = Callable[..., StreamingQuery]

_BATCH_COL = "replay_batch"
_MIN_BATCHES = 2
_ROWS_PER_DETERMINISTIC_BATCH = 10**9


def replay(df: DataFrame, batch_col: str, start_job: StartJob) -> None:
    """Replay `df` as one micro-batch per `batch_col` value, in ascending order, then stop the job.

    The values must be non-null integers. The job is started as `start_job(stream, interval=...)`.
    """
    spark = df.sparkSession
    scratch_folder = create_scratch_folder(spark, "replay")
    staging_dir = f"{scratch_folder.path}/waiting"
    landing_dir = f"{scratch_folder.path}/landing"
    df.withColumnRenamed(batch_col, _BATCH_COL).write.partitionBy(_BATCH_COL).parquet(
        staging_dir
    )
    files.make_directory(spark, landing_dir)

    schema = df.drop(batch_col).schema
    stream_df = spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    query = start_job(stream_df, interval="0 seconds")
    try:
        for batch_number in files.list_partition_values(spark, staging_dir, _BATCH_COL):
            files.move(
                spark,
                f"{staging_dir}/{_BATCH_COL}={batch_number}",
                f"{landing_dir}/{batch_number}",
            )
            # Wait twice: a trigger that listed the directory before the move can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    scratch_folder.remove()


def replay_in_order(
    df: DataFrame, order_col: str, start_job: StartJob, batches: int | None = None
) -> None:
    """Replay `df` in batches of ascending `order_col`, sized by default to fill the cluster."""
    if batches is None:
        estimated_batches = math.ceil(
            estimate_size_bytes(df) / get_target_batch_bytes(df.sparkSession)
        )
        batches = max(_MIN_BATCHES, estimated_batches)
    replay(with_order_blocks(df, order_col, batches), BLOCK, start_job)


def replay_deterministically(
    df: DataFrame, order_col: str, start_job: StartJob
) -> None:
    """Replay `df` in equal-width ranges of `order_col` whose boundaries depend only on the data.

    Use this for jobs where the batch boundaries determine which rows count as late.
    """
    row_count, min_value, max_value = df.agg(
        count("*"), F.min(order_col), F.max(order_col)
    ).first()
    num_batches = max(
        _MIN_BATCHES, math.ceil(row_count / _ROWS_PER_DETERMINISTIC_BATCH)
    )
    range_width = (max_value - min_value) // num_batches + 1 if row_count else 1
    batch_number = expr(
        f"(CAST({order_col} AS DECIMAL(20)) - {min_value or 0}) DIV {range_width}"
    )
    replay(df.withColumn(BLOCK, batch_number), BLOCK, start_job)
