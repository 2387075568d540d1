"""Helpers for starting checkpointed streaming queries.

Throughout the library, an `interval` such as `"2 seconds"` sets a processing-time trigger,
and `None` makes the query process all available data and then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweave.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that restores its source offsets and state from `checkpoint_path`."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    table_path: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` for every micro-batch, with at-least-once semantics.

    Tables detect a replayed batch by its ID, and batch IDs are specific to a checkpoint. The
    checkpoint is therefore stored inside the job's main table, so the two are always used together.
    """

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        handle_batch_with_cleanup
    )
    return start(writer, f"{table_path}/_checkpoint", interval)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while several outputs are computed from it, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
