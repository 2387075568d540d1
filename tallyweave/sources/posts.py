"""Readers for the raw JSON feed of short public posts, and filters that select posts to track."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.text import contains_keyword
from tallyweave.functions.times import parse_utc_timestamp
from tallyweave.sources.messages import parse_kafka_brokers, read_message_stream
from tallyweave.sources.tables import (
    SCHEMAS,
    is_parquet,
    stream_files,
    stream_with_schema,
)

# Keywords that identify a post as pandemic-related.
PANDEMIC_KEYWORDS = ("covid19", "covid-19", "coronavirus", "pandemic")

FEED_TOPIC = "posts"

_FEED_RECORD_SCHEMA = (
    "struct<id: bigint, created_at: string, user: struct<id: bigint>, text: string, lang: string,"
    " place: struct<country: string, town: string>, delete: struct<id: bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_by_keywords(
    posts: DataFrame, keywords: Sequence[str] = PANDEMIC_KEYWORDS
) -> DataFrame:
    """Keep posts that contain one of the literal keywords as a whole word."""
    return posts.filter(contains_keyword(col("text"), keywords))


def filter_has_place(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null place, even if it has no country."""
    return posts.filter(col("place").isNotNull())


def filter_by_language(posts: DataFrame, language: str = "en") -> DataFrame:
    """Keep posts whose language code exactly matches `language`."""
    return posts.filter(col("lang") == language)


def with_country(posts: DataFrame) -> DataFrame:
    """Add a top-level `country` column from `place.country`."""
    return posts.withColumn("country", col("place.country"))


@dataclass(frozen=True)
class TrackingFilter:
    """Selects the posts a job tracks: geotagged posts in one language that mention a keyword.

    Setting `keywords` or `language` to None disables that filter.
    """

    keywords: Sequence[str] | None = PANDEMIC_KEYWORDS
    language: str | None = "en"

    def select(self, posts: DataFrame) -> DataFrame:
        """The tracked posts of a table or stream, each with its `country`."""
        tracked_df = filter_has_place(posts)
        if self.language is not None:
            tracked_df = filter_by_language(tracked_df, self.language)
        if self.keywords is not None:
            tracked_df = filter_by_keywords(tracked_df, self.keywords)
        return with_country(tracked_df)


def read_post_stream(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    topic: str = FEED_TOPIC,
    **options: str,
) -> DataFrame:
    """Stream typed posts from a landing directory, or from a `topic` at `kafka://brokers`.

    For a directory, `file_format` is `parquet` or `json` for typed posts, `feed` for raw JSON
    lines, or `topic` for a message log. Raw lines that are not posts are skipped. Parquet input may
    also be the feed ingest's output table. It must have either `place`, or both `has_place` and
    `country`.
    """
    if file_format == "topic" or parse_kafka_brokers(location):
        messages = read_message_stream(spark, location, topic, **options)
        return _extract_posts(
            messages.selectExpr("seq", "sent_at AS received_at", "msg_value AS line")
        )
    if file_format == "feed":
        return _extract_posts(read_feed_stream(spark, location, **options))
    if file_format != "parquet":
        return stream_with_schema(spark, location, "posts", file_format, **options)

    _check_place_columns(spark, location)
    merged_schema = f"{SCHEMAS['posts']}, has_place boolean, country string"
    posts = stream_files(
        spark, location, merged_schema, recursiveFileLookup="true", **options
    )
    place_from_country = struct("country", lit(None).cast("string").alias("town"))
    place = when(col("has_place"), place_from_country).otherwise(col("place"))
    return posts.withColumn("place", place).drop("has_place", "country")


def _check_place_columns(spark: SparkSession, location: str) -> None:
    """Raise if the place columns are missing: they would read as null, silently dropping posts."""
    try:
        columns = set(spark.read.parquet(location, recursiveFileLookup=True).columns)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if "place" not in columns and not {"has_place", "country"} <= columns:
        raise ValueError(
            f"the posts at {location} have neither place nor has_place and country"
        )


def _extract_posts(feed: DataFrame) -> DataFrame:
    """Parse raw lines into typed posts. `seq` and `received_at` are null if the feed lacks them."""
    return (
        parse_feed(feed)
        .filter("post_id IS NOT NULL")
        .to(StructType.fromDDL(SCHEMAS["posts"]))
    )


def read_feed_stream(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Stream the raw lines of a feed.

    A location that ends in `.parquet` holds `seq` and `line`. Any other is a landing directory of
    text files, whose lines carry their file `split` so that they can be numbered per micro-batch.
    """
    if is_parquet(location):
        return stream_with_schema(spark, location, "post_feed", **options)
    file_split = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines = stream_files(spark, location, "value string", "text", **options)
    return lines.select(file_split.alias("split"), col("value").alias("line"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed post fields to each feed line, or `deleted_id` for a deletion notice.

    `post_id` is null unless the line is one complete JSON object with a 64-bit integer id.
    """
    record = col("_record")
    return feed.withColumn(
        "_record", evaluate_once(_parse_json_object(col("line")))
    ).select(
        *feed.columns,
        record["id"].alias("post_id"),
        record["user"]["id"].alias("author_id"),
        parse_utc_timestamp(record["created_at"]).alias("created_at"),
        record["text"].alias("text"),
        record["lang"].alias("lang"),
        record["place"].alias("place"),
        when(record["id"].isNull(), record["delete"]["id"]).alias("deleted_id"),
    )


def _parse_json_object(line: Column) -> Column:
    """Parse the line into a struct, or return null unless it is exactly one valid JSON object.

    `from_json` ignores text after the first value and returns partial results for malformed input.
    So the line is first wrapped in an object with a trailing sentinel, which the parser reaches
    only if the line is well-formed.
    """
    sentinel = xxhash64(line)
    wrapped = concat(
        lit('{"line":'), line, lit(',"end":'), sentinel.cast("string"), lit("}")
    )
    is_valid = from_json(wrapped, "end bigint", _STRICT_JSON_OPTIONS)["end"] == sentinel
    is_object = line.rlike(r"\A\s*+\{")
    return when(
        is_object & is_valid, from_json(line, _FEED_RECORD_SCHEMA, _STRICT_JSON_OPTIONS)
    )
