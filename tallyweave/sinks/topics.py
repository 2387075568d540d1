"""Publish rows as string key/value messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweave import files
from tallyweave.sources.messages import DEFAULT_TOPIC, parse_kafka_brokers
from tallyweave.streaming.runner import start


def to_messages(
    df: DataFrame, key: Column, value: Column, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Convert each row with a non-null value to a message, casting key and value to strings."""
    return df.filter(value.isNotNull()).select(
        lit(topic).alias("topic"),
        current_timestamp().alias("sent_at"),
        key.cast("string").alias("msg_key"),
        value.cast("string").alias("msg_value"),
    )


def publish(
    messages: DataFrame,
    destination: str,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Append messages to `kafka://brokers`, or to a Parquet directory used in place of Kafka.

    A batch DataFrame is written immediately. A stream needs a `checkpoint`, and its running query
    is returned. Either way `read_message_stream` can consume the destination.
    """
    if brokers := parse_kafka_brokers(destination):
        messages = messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")
        sink_format = "kafka"
        options = {"kafka.bootstrap.servers": brokers}
    else:
        _check_no_mixed_publishers(messages, destination)
        sink_format = "parquet"
        options = {"path": destination}

    if not messages.isStreaming:
        messages.write.format(sink_format).options(**options).mode("append").save()
        return None
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint folder")
    return start(
        messages.writeStream.format(sink_format).options(**options),
        checkpoint,
        interval,
    )


def _check_no_mixed_publishers(messages: DataFrame, directory: str) -> None:
    """Reject mixed batch and streaming writes, as readers see only files in the stream's log."""
    entries = files.children(messages.sparkSession, directory)
    if entries and ("_spark_metadata" in entries) != messages.isStreaming:
        raise ValueError(
            f"{directory} cannot take messages from both a table and a stream"
        )
