"""Hot key (heavy hitter) detection on a message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweave.operators.heavy_keys import update_summary
from tallyweave.sinks.tables import SnapshotTable
from tallyweave.sources.messages import DEFAULT_TOPIC, filter_keyed_messages
from tallyweave.streaming.runner import for_each_batch

DEFAULT_NUM_COUNTERS = 2_000

_SUMMARY_SCHEMA = "msg_key string, counted bigint, total_count bigint, max_error bigint"


def start_key_summary(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> StreamingQuery:
    """Maintain `key_summary`, a sketch of at most `counters` rows for `find_heavy_hitters`."""
    summary = SnapshotTable(
        messages.sparkSession, f"{output}/key_summary", _SUMMARY_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_summary = summary.read(before=batch_id)
        summary.replace(
            update_summary(previous_summary, batch_df, "msg_key", counters), batch_id
        )

    keys_df = filter_keyed_messages(messages, topics).select("msg_key")
    return for_each_batch(keys_df, merge_batch, summary.path, interval)
