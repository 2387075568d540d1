"""Sessionization from pre-aggregated events, which avoids sorting a hot key's raw rows.

A session row consists of the key columns, `first_at`, `last_at` and additive counters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

ABSORBED = "absorbed"


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def build_partial_sessions(
    events_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
    **counters: Column,
) -> DataFrame:
    """Compute the `counters` aggregates per key and tumbling window of length `gap`.

    Events in the same window always belong to the same session, and each key has at most one
    partial session per window.
    """
    micros = unix_micros(time_col)
    window_start = micros - pmod(micros, lit(_to_microseconds(gap)))
    return (
        events_df.filter(col(time_col).isNotNull())
        .groupBy(*key, window_start.alias("_slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *(counter.alias(name) for name, counter in counters.items()),
        )
        .drop("_slot")
    )


def session_overlap_condition(partials_df: DataFrame, gap: timedelta) -> Column:
    """Return a predicate for stored sessions within `gap` of the partial sessions' time range."""
    time_range_df = partials_df.agg(
        unix_micros(F.min("first_at")), unix_micros(F.max("last_at"))
    )
    min_micros, max_micros = time_range_df.first()
    if min_micros is None:
        return lit(False)
    lower_bound, upper_bound = (
        timestamp_micros(lit(micros))
        for micros in (
            min_micros - _to_microseconds(gap),
            max_micros + _to_microseconds(gap),
        )
    )
    return (col("last_at") >= lower_bound) & (col("first_at") <= upper_bound)


def compute_session_changes(
    existing_df: DataFrame, partials_df: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge new partial sessions with the existing sessions and return the changes.

    Inactivity longer than `gap` starts a new session. The result contains every new or updated
    session, plus a row flagged `ABSORBED` with the start time of each existing session that was
    merged into an earlier one.
    """
    counters = [
        name
        for name in partials_df.columns
        if name not in (*key, "first_at", "last_at")
    ]
    intervals_df = existing_df.withColumn("_new", lit(False)).unionByName(
        partials_df.withColumn("_new", lit(True))
    )
    key_window = Window.partitionBy(*key).orderBy("first_at", "_new")
    max_preceding_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_at") - unix_micros(max_preceding_end)
    session_window = Window.partitionBy(*key, "_session")
    merged_cols = {
        "_grown": F.max("_new").over(session_window),
        ABSORBED: col("first_at") > F.min("first_at").over(session_window),
        "last_at": F.max("last_at").over(session_window),
        **{name: F.sum(name).over(session_window) for name in counters},
    }
    return (
        intervals_df.withColumn(
            "_opens", coalesce(idle_micros > _to_microseconds(gap), lit(True))
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .withColumns(merged_cols)
        .filter(col("_grown") & (col("_opens") | (col(ABSORBED) & ~col("_new"))))
        .select(*partials_df.columns, ABSORBED)
    )
