"""Backfill helpers that run a streaming job over a stored table until it has caught up."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyweave.scratch import create_scratch_folder
from tallyweave.sinks.tables import read_output
from tallyweave.streaming.replay import StartJob, replay_in_order


def backfill(job: StartJob, stream: DataFrame, table: str, **job_kwargs) -> DataFrame:
    """Run `job` on all data currently available in `stream` and return its output `table`."""
    output_dir = create_scratch_folder(stream.sparkSession, table).path
    job(stream, output=output_dir, **job_kwargs).awaitTermination()
    return read_output(stream.sparkSession, f"{output_dir}/{table}")


def backfill_in_order(
    job: StartJob, df: DataFrame, order_col: str, table: str, **job_kwargs
) -> DataFrame:
    """Replay `df` through `job` in ascending `order_col` and return its output `table`."""
    output_dir = create_scratch_folder(df.sparkSession, table).path
    replay_in_order(df, order_col, partial(job, output=output_dir, **job_kwargs))
    return read_output(df.sparkSession, f"{output_dir}/{table}")
