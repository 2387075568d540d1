"""Jobs that ingest a raw JSON post feed, or a stream of typed posts, into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.ranking import number_rows
from tallyweave.sinks.tables import DELETED_COL, AppendTable, VersionedTable
from tallyweave.sources.posts import TrackingFilter, with_country, parse_feed
from tallyweave.streaming.runner import cached, for_each_batch

_POSTS_SCHEMA = (
    "seq bigint, post_id bigint, author_id bigint, created_at timestamp_ltz, text string,"
    " lang string, has_place boolean, country string"
)
_CURRENT_POSTS_SCHEMA = (
    "post_id bigint, last_seq bigint, text string, lang string, country string"
)
_SEQ_PER_BATCH = 2**36


def _parse_batch(lines_df: DataFrame, batch_id: int) -> DataFrame:
    """Parse a micro-batch of the feed, assigning `seq` to lines read from text files."""
    if "seq" not in lines_df.columns:
        lines_df = number_rows(
            lines_df, col("split"), "seq", start=batch_id * _SEQ_PER_BATCH
        )
    return with_country(parse_feed(lines_df.select("seq", "line")))


def start_feed_ingest(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed posts to the `posts` table and all other lines verbatim to `quarantine`."""
    spark = feed.sparkSession
    posts_table = AppendTable(spark, f"{output}/posts", _POSTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{output}/quarantine", "seq bigint, line string"
    )
    is_post = col("post_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {
            "has_place": col("place").isNotNull(),
            "line": when(~is_post, col("line")),
        }
        with cached(
            _parse_batch(batch_df, batch_id).withColumns(derived_cols).drop("place")
        ) as parsed_df:
            posts_table.append(parsed_df.filter(is_post), batch_id)
            quarantine_table.append(parsed_df.filter(~is_post), batch_id)

    return for_each_batch(feed, process_batch, posts_table.path, interval)


def start_post_store(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest version of each post in `current_posts`; deletes are permanent."""
    posts_table = VersionedTable(
        feed.sparkSession,
        f"{output}/current_posts",
        _CURRENT_POSTS_SCHEMA,
        ["post_id"],
        "last_seq",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = _parse_batch(batch_df, batch_id).select(
            coalesce("post_id", "deleted_id").alias("post_id"),
            col("seq").alias("last_seq"),
            "text",
            "lang",
            "country",
            col("deleted_id").isNotNull().alias(DELETED_COL),
        )
        valid_df = changes_df.filter(col("post_id").isNotNull())
        posts_table.upsert(
            latest_per_key(valid_df, ["post_id"], struct(DELETED_COL, "last_seq")),
            batch_id,
        )

    return for_each_batch(feed, process_batch, posts_table.path, interval)


def start_tracked_posts(
    posts: DataFrame,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each tracked post, with its country, to the `tracked_posts` table."""
    tracked_df = tracking.select(posts).select("seq", "post_id", "country", "text")
    table = AppendTable(
        posts.sparkSession, f"{output}/tracked_posts", tracked_df.schema
    )
    return for_each_batch(tracked_df, table.append, table.path, interval)
