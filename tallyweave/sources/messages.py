"""Read string key/value messages from Kafka or a Parquet message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.numbers import decimal_number
from tallyweave.sources.tables import stream_with_schema
from tallyweave.sources.validation import filter_valid_rows

DEFAULT_TOPIC = "avg"

_KAFKA_SCHEME = "kafka://"


def parse_kafka_brokers(location: str) -> str | None:
    """Return the broker list of a `kafka://host:port,...` location, or None for a directory."""
    return (
        location.removeprefix(_KAFKA_SCHEME)
        if location.startswith(_KAFKA_SCHEME)
        else None
    )


def parse_topic_names(topics: str) -> list[str]:
    """Split a comma-separated topic list into names."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError("the topic list is empty")
    return names


def read_message_stream(
    spark: SparkSession, location: str, topics: str = DEFAULT_TOPIC, **options: str
) -> DataFrame:
    """Subscribe to `topics` at `kafka://brokers`, or in a Parquet directory used instead."""
    if brokers := parse_kafka_brokers(location):
        kafka_options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": ",".join(parse_topic_names(topics)),
            "startingOffsets": "earliest",
        }
        reader = spark.readStream.format("kafka").options(
            **{**kafka_options, **options}
        )
        return from_kafka_records(reader.load())
    return filter_by_topics(
        stream_with_schema(spark, location, "kv_messages", **options), topics
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A key stays in one partition, so `seq` is the offset."""
    return records.select(
        col("offset").alias("seq"),
        "topic",
        col("partition").alias("shard_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def filter_by_topics(messages: DataFrame, topics: str = DEFAULT_TOPIC) -> DataFrame:
    """Keep messages whose topic exactly matches one of the comma-separated `topics`."""
    return messages.filter(col("topic").isin(parse_topic_names(topics)))


def filter_keyed_messages(
    messages: DataFrame, topics: str = DEFAULT_TOPIC
) -> DataFrame:
    """Keep messages on `topics` with a non-null key. An empty string is a valid key."""
    return filter_by_topics(messages, topics).filter(col("msg_key").isNotNull())


def numeric_messages(
    messages: DataFrame, topics: str = DEFAULT_TOPIC, strict: bool = False
) -> DataFrame:
    """Return keyed messages with a numeric payload, parsed into `value`. NaN counts as numeric.

    If `strict`, a non-null value that is not numeric raises an error.
    """
    value = evaluate_once(decimal_number(col("msg_value")))
    parsed_df = filter_keyed_messages(messages, topics).withColumn("value", value)
    error_message = concat(lit("not a number: "), "msg_value")
    return filter_valid_rows(
        parsed_df, col("value").isNotNull(), error_message, strict
    ).drop("msg_value")
