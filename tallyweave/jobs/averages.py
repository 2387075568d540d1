"""Per-key averages over a stream of key/value messages.

Every job skips messages from other topics, without a key or with a non-numeric value, and resumes
from its output directory on restart. A NaN value propagates to every mean that includes it.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, isnan, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.times import add_duration
from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.sessions import (
    ABSORBED,
    compute_session_changes,
    build_partial_sessions,
    session_overlap_condition,
)
from tallyweave.operators.stateful import State, StatefulStep
from tallyweave.sinks.connector import ConnectorTable
from tallyweave.sinks.tables import DELETED_COL, AppendTable, KeyedTable, TotalsTable
from tallyweave.sources.messages import DEFAULT_TOPIC, numeric_messages
from tallyweave.streaming.aggregates import start_aggregate_upsert
from tallyweave.streaming.per_event import update_running_totals, start_map_with_state
from tallyweave.streaming.redelivery import LOG_POSITION_COLS, OffsetDeduplicator
from tallyweave.streaming.runner import cached, for_each_batch

DEFAULT_INTERVAL = "2 seconds"
SESSION_GAP = timedelta(minutes=30)

# Spark's initial watermark is 1970, so shift event times forward to keep earlier events.
_EPOCH_SHIFT = timedelta(days=750_000)

_KEY_COLUMNS = ["msg_key"]
_TOTALS_SCHEMA = "msg_key string, msg_count bigint, value_sum double"


def with_mean(totals: DataFrame, count: Column | None = None) -> DataFrame:
    """Replace `value_sum` with `avg_value`, dividing by `count` (`msg_count` by default)."""
    count = col("msg_count") if count is None else count
    return totals.withColumn("avg_value", col("value_sum") / count).drop("value_sum")


def _aggregate_totals(values_df: DataFrame, count_col: str = "msg_count") -> DataFrame:
    return values_df.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias(count_col), F.sum("value").alias("value_sum")
    )


def compute_cumulative_means(
    messages: DataFrame, topics: str = DEFAULT_TOPIC
) -> DataFrame:
    """Compute the mean per key of a batch or streaming DataFrame. State never expires."""
    return (
        numeric_messages(messages, topics)
        .groupBy(*_KEY_COLUMNS)
        .agg(avg("value").alias("avg_value"))
    )


def start_running_average(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
    mirror: ConnectorTable | None = None,
) -> StreamingQuery:
    """Upsert each key's cumulative mean into `avg`, including late and redelivered messages."""
    return start_aggregate_upsert(
        compute_cumulative_means(messages, topics),
        f"{output}/avg",
        _KEY_COLUMNS,
        interval,
        mirror,
    )


def start_deduplicated_average(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each key's count and sum in `totals`, deduplicating messages by log position."""
    spark = messages.sparkSession
    totals = TotalsTable(spark, f"{output}/totals", _TOTALS_SCHEMA, _KEY_COLUMNS)
    deduplicator = OffsetDeduplicator(spark, f"{output}/seen_offsets")

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            latest_per_key(batch_df, LOG_POSITION_COLS, bitwise_not("seq"))
        ) as first_deliveries:
            totals.upsert(
                _aggregate_totals(deduplicator.keep_unseen(first_deliveries, batch_id)),
                batch_id,
            )

    values_df = numeric_messages(messages, topics).select(
        *LOG_POSITION_COLS, "seq", *_KEY_COLUMNS, "value"
    )
    return for_each_batch(values_df, upsert_totals, totals.path, interval)


def start_warm_average(
    messages: DataFrame,
    archive: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill `totals` from archived messages once, then update it from the live stream."""
    schema = "msg_key string, archive_count bigint, live_count bigint, value_sum double"
    totals = TotalsTable(
        messages.sparkSession, f"{output}/totals", schema, _KEY_COLUMNS
    )
    if totals.is_new():
        archive_totals = _aggregate_totals(
            numeric_messages(archive, topics), "archive_count"
        )
        totals.upsert(archive_totals.withColumn("live_count", lit(0)), batch_id=-1)

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(
            _aggregate_totals(batch_df, "live_count").withColumn(
                "archive_count", lit(0)
            ),
            batch_id,
        )

    values_df = numeric_messages(messages, topics).select(*_KEY_COLUMNS, "value")
    return for_each_batch(values_df, upsert_totals, totals.path, interval)


def start_hourly_average(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
    lateness: str = "1 hour",
) -> StreamingQuery:
    """Append each key's final hourly mean to `hourly` once the watermark passes the window.

    `lateness` is the watermark delay. A closed window's state is evicted, so messages that arrive
    for it later are dropped.
    """
    hourly_df = (
        numeric_messages(messages, topics)
        .filter(col("sent_at").isNotNull())
        .withColumn("sent_at", add_duration(col("sent_at"), _EPOCH_SHIFT))
        .withWatermark("sent_at", lateness)
        .groupBy(*_KEY_COLUMNS, window("sent_at", "1 hour"))
        .agg(F.count("*").alias("msg_count"), avg("value").alias("avg_value"))
        .withColumn("hour_start", add_duration(col("window.start"), -_EPOCH_SHIFT))
        .select(*_KEY_COLUMNS, "hour_start", "msg_count", "avg_value")
    )
    hourly_table = AppendTable(
        messages.sparkSession, f"{output}/hourly", hourly_df.schema
    )
    return for_each_batch(hourly_df, hourly_table.append, hourly_table.path, interval)


def start_session_averages(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each key's session windows in `sessions`. A late message may merge two sessions."""
    schema = (
        "msg_key string, first_at timestamp_ltz, last_at timestamp_ltz,"
        " msg_count bigint, value_sum double"
    )
    sessions = KeyedTable(
        messages.sparkSession, f"{output}/sessions", schema, [*_KEY_COLUMNS, "first_at"]
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = {"msg_count": F.count("*"), "value_sum": F.sum("value")}
        with cached(
            build_partial_sessions(
                batch_df, _KEY_COLUMNS, "sent_at", gap, **aggregations
            )
        ) as partial_sessions:
            stored_sessions = sessions.read(
                batch_id,
                partial_sessions.select(*_KEY_COLUMNS),
                session_overlap_condition(partial_sessions, gap),
            )
            changes = compute_session_changes(
                stored_sessions, partial_sessions, _KEY_COLUMNS, gap
            )
            sessions.upsert(changes.withColumnRenamed(ABSORBED, DELETED_COL), batch_id)

    values_df = numeric_messages(messages, topics).select(
        *_KEY_COLUMNS, "sent_at", "value"
    )
    return for_each_batch(values_df, upsert_sessions, sessions.path, interval)


def start_average_per_event(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per message to `events` with the running mean of its key."""
    spark = messages.sparkSession
    events = AppendTable(
        spark, f"{output}/events", "seq bigint, msg_key string, avg_value double"
    )
    totals = TotalsTable(spark, f"{output}/totals", _TOTALS_SCHEMA, _KEY_COLUMNS)

    def append_running_means(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events.append(
                with_mean(update_running_totals(batch_df, batch_id, totals, "seq")),
                batch_id,
            )

    values_df = numeric_messages(messages, topics).select(
        "seq", *_KEY_COLUMNS, lit(1).alias("msg_count"), col("value").alias("value_sum")
    )
    return for_each_batch(values_df, append_running_means, events.path, interval)


def build_smoothing_step(decay: float = 0.9, alpha: float = 0.1) -> StatefulStep:
    """Build an exponential smoothing step that also flags record highs.

    Each value updates the level to `decay * level + alpha * value`. A sequence of `n` values maps
    a level to `apply_decay(level, n) + added`, where `added` is the result of starting from a
    level of 0. Nothing is subtracted, so an infinite level stays infinite.
    """

    def apply_decay(
        level: np.ndarray | float, num_steps: np.ndarray | int
    ) -> np.ndarray | float:
        return np.maximum(decay**num_steps, math.ulp(0.0)) * level

    def apply(state: State | None, values: np.ndarray) -> tuple[State, tuple]:
        added = alpha * values
        stride = 1
        indices = np.arange(len(values))
        with np.errstate(invalid="ignore", over="ignore"):
            while stride < len(values):
                added[stride:] += apply_decay(added[:-stride], stride)
                stride *= 2
            count, level, previous_added, high = state or (0, None, 0.0, -math.inf)
            carryover = (
                apply_decay(level, indices + 1)
                if state
                else apply_decay((1 - alpha) * values[0], indices)
            )
            levels = added + carryover
            total_added = added[-1] + apply_decay(previous_added, len(values))
        running_max = np.maximum.accumulate(np.concatenate([[high], values]))
        is_record_high = values > running_max[:-1]
        if state is None:
            levels[0], is_record_high[0] = values[0], True
        return (count + len(values), levels[-1], total_added, running_max[-1]), (
            levels,
            is_record_high,
        )

    def combine(earlier: State, later: State) -> State:
        count, level, added, high = earlier
        later_count, _, later_added, later_high = later
        level, added = (
            float(apply_decay(previous, later_count)) + later_added
            for previous in (level, added)
        )
        return count + later_count, level, added, max(high, later_high)

    return StatefulStep(
        inputs=["value"],
        state_schema="msg_count bigint, level double, added double, high double",
        output_schema="smoothed double, record_high boolean",
        apply=apply,
        combine=combine,
    )


def start_smoothed_average(
    messages: DataFrame,
    output: str,
    topics: str = DEFAULT_TOPIC,
    interval: str | None = None,
    step: StatefulStep | None = None,
) -> StreamingQuery:
    """Apply `step` (exponential smoothing by default) to non-NaN values and append to `events`."""
    values_df = numeric_messages(messages, topics).filter(~isnan("value"))
    return start_map_with_state(
        values_df, _KEY_COLUMNS, "seq", step or build_smoothing_step(), output, interval
    )
