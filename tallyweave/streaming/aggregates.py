"""Keep a keyed table in sync with a streaming aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweave.sinks.connector import ConnectorTable
from tallyweave.sinks.tables import KeyedTable
from tallyweave.streaming.runner import for_each_batch


def start_aggregate_upsert(
    aggregated_df: DataFrame,
    path: str,
    key: Sequence[str],
    interval: str | None = None,
    mirror: ConnectorTable | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed keys into the table at `path`, creating it if missing.

    Spark runs a partial aggregation before the shuffle, so a hot key costs one row per task.
    The same rows are upserted into `mirror`, if it is given.
    """
    table = KeyedTable(aggregated_df.sparkSession, path, aggregated_df.schema, key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        if mirror is not None:
            mirror.upsert(table.read_batch(batch_id), batch_id)

    return for_each_batch(aggregated_df, upsert_batch, path, interval, mode="update")
