"""Queries over the key/value message log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    percentile_approx,
    to_timestamp_ltz,
    unix_micros,
)

from tallyweave.functions.times import utc_date
from tallyweave.jobs import averages
from tallyweave.jobs.hot_keys import start_key_summary
from tallyweave.operators.heavy_keys import find_heavy_hitters
from tallyweave.operators.running import compute_running_totals
from tallyweave.plans.backfill import backfill, backfill_in_order
from tallyweave.scratch import create_scratch_folder
from tallyweave.sinks.tables import read_output
from tallyweave.sinks.topics import publish, to_messages
from tallyweave.sources.messages import numeric_messages, read_message_stream
from tallyweave.sources.tables import (
    read_with_schema,
    read_table,
    stream_table,
    table_path,
)
from tallyweave.streaming.aggregates import start_aggregate_upsert
from tallyweave.streaming.redelivery import offset_bit_mask, offset_word_index
from tallyweave.streaming.replay import replay_deterministically

_ARCHIVE_END = "2021-04-08T00:00:00Z"
_WITH_TRIAL_TOPIC = "avg,avg_trial"
_LATE_AFTER_MICROS = 3_600_000_000
_QUANTILE_ACCURACY = 1_000


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_messages")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, "kv_messages"))


def kv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a key and a numeric value."""
    return numeric_messages(_table(spark, data_dir)).select("seq", "msg_key", "value")


def message_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each like count, keyed by receiver, and read the messages back."""
    likes = read_table(spark, data_dir, "like_edges")
    destination = create_scratch_folder(spark, "topic").path
    publish(to_messages(likes, col("dst_id"), col("likes")), destination)
    return read_with_schema(spark, destination, "kv_messages").select(
        "topic", "msg_key", "msg_value"
    )


def kv_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the like edges to a topic, then consume it to compute mean likes per receiver."""
    scratch_dir = create_scratch_folder(spark, "topic").path
    likes = stream_table(spark, data_dir, "like_edges")
    messages = to_messages(likes, col("dst_id"), col("likes"))
    publish(
        messages, f"{scratch_dir}/messages", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    topic_stream = read_message_stream(spark, f"{scratch_dir}/messages")
    return backfill(averages.start_running_average, topic_stream, "avg")


def kv_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative means from a single subscription to the main and trial topics."""
    stream = read_message_stream(
        spark, table_path(data_dir, "kv_messages"), _WITH_TRIAL_TOPIC
    )
    return backfill(
        averages.start_running_average, stream, "avg", topics=_WITH_TRIAL_TOPIC
    )


def keyed_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cumulative means into a table with a `word` key and a 32-bit float `count`."""
    path = create_scratch_folder(spark, "words").path
    means = averages.compute_cumulative_means(_read_message_stream(spark, data_dir))
    projected = means.selectExpr("msg_key AS word", "float(avg_value) AS count")
    start_aggregate_upsert(projected, path, key=["word"]).awaitTermination()
    return read_output(spark, path)


def message_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing offsets and rows at least an hour late, per topic and shard."""
    shard_key = ["topic", "shard_no"]
    sent_micros = unix_micros("sent_at")
    event_times = _table(spark, data_dir).select(
        *shard_key,
        "seq",
        "log_offset",
        sent_micros.alias("sent"),
        sent_micros.alias("newest"),
    )
    # Count distinct offsets with a 64-bit bitmap per row to avoid shuffling every offset.
    bitmap_stats = (
        compute_running_totals(event_times, shard_key, "seq", {"newest": F.max})
        .groupBy(*shard_key, offset_word_index())
        .agg(
            count("*").alias("rows"),
            bit_count(bit_or(offset_bit_mask())).alias("offsets"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            count_if(col("newest") - col("sent") >= _LATE_AFTER_MICROS).alias("late"),
        )
    )
    return bitmap_stats.groupBy(*shard_key).agg(
        F.sum("rows").alias("deliveries"),
        (F.sum("rows") - F.sum("offsets")).alias("redeliveries"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - (F.sum("offsets") - 1) - F.min("first")).alias(
            "missing_offsets"
        ),
        F.sum("late").alias("late_rows"),
    )


def running_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's stored cumulative mean after consuming the whole stream."""
    return backfill(
        averages.start_running_average, _read_message_stream(spark, data_dir), "avg"
    )


def running_average_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key running mean up to and including each streamed message."""
    messages = _table(spark, data_dir)
    return backfill_in_order(
        averages.start_average_per_event, messages, "seq", "events"
    )


def smoothed_average_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key exponential moving average and a record-high flag for each message."""
    messages = _table(spark, data_dir)
    return backfill_in_order(averages.start_smoothed_average, messages, "seq", "events")


def running_average_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative counts and means after deduplicating redelivered messages."""
    messages = _table(spark, data_dir)
    totals = backfill_in_order(
        averages.start_deduplicated_average, messages, "seq", "totals"
    )
    return averages.with_mean(totals)


def running_average_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed cumulative means from messages sent before 8 April 2021, then stream the rest."""
    archive_end = to_timestamp_ltz(lit(_ARCHIVE_END))
    is_archived = coalesce(col("sent_at") < archive_end, lit(False))
    archive = _table(spark, data_dir).filter(is_archived)
    live_stream = _read_message_stream(spark, data_dir).filter(~is_archived)
    totals = backfill(
        averages.start_warm_average, live_stream, "totals", archive=archive
    )
    return averages.with_mean(totals, count=col("archive_count") + col("live_count"))


def hourly_average_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final mean per key for each closed hourly window, with a one-hour watermark."""
    output_dir = create_scratch_folder(spark, "hourly").path
    job = partial(averages.start_hourly_average, output=output_dir)
    replay_deterministically(_table(spark, data_dir), "seq", job)
    return read_output(spark, f"{output_dir}/hourly")


def key_session_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per key and session; a gap of over 30 minutes ends a session."""
    sessions = backfill(
        averages.start_session_averages,
        _read_message_stream(spark, data_dir),
        "sessions",
    )
    return averages.with_mean(sessions)


def average_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's daily mean and end-of-day cumulative mean for every active UTC day."""
    daily_totals = (
        numeric_messages(_table(spark, data_dir))
        .filter(col("sent_at").isNotNull())
        .groupBy("msg_key", utc_date(col("sent_at")).alias("sent_day"))
        .agg(count("*").alias("day_count"), F.sum("value").alias("day_sum"))
    )
    cumulative_window = Window.partitionBy("msg_key").orderBy("sent_day")
    lifetime_count = F.sum("day_count").over(cumulative_window)
    return daily_totals.select(
        "msg_key",
        "sent_day",
        "day_count",
        (col("day_sum") / col("day_count")).alias("day_avg"),
        lifetime_count.alias("lifetime_count"),
        (F.sum("day_sum").over(cumulative_window) / lifetime_count).alias(
            "lifetime_avg"
        ),
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's median, 90th and 99th percentile, with at most 0.1% rank error."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        numeric_messages(_table(spark, data_dir))
        .filter(~isnan("value"))
        .groupBy("msg_key")
        .agg(
            count("*").alias("msg_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys with about 0.5% of the stream or more) from a fixed-size sketch."""
    summary = backfill(
        start_key_summary, _read_message_stream(spark, data_dir), "key_summary"
    )
    return find_heavy_hitters(summary, "msg_key", min_share=0.005)
