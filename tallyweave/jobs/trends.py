"""Trending hashtags, ranked by day-over-day growth in distinct authors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.text import extract_hashtags
from tallyweave.functions.times import utc_date
from tallyweave.operators.ranking import top_k_per_group
from tallyweave.sinks.tables import DELETED_COL, KeyedTable, TotalsTable
from tallyweave.sources.posts import PANDEMIC_KEYWORDS, filter_by_keywords
from tallyweave.streaming.runner import cached, for_each_batch

_DAY_TAG_KEY = ["post_day", "hashtag"]
_USAGE_KEY = [*_DAY_TAG_KEY, "author_id"]
_USAGE_SCHEMA = "post_day date, hashtag string, author_id bigint"
_AUTHOR_COUNTS_SCHEMA = "post_day date, hashtag string, authors bigint"
_TRENDS_SCHEMA = (
    "post_day date, rank int, hashtag string, authors bigint, previous_authors bigint"
)


def start_trending_hashtags(
    posts: DataFrame,
    output: str,
    keywords: Sequence[str] = PANDEMIC_KEYWORDS,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each day's top `k` trending hashtags in `trends`, for posts matching `keywords`.

    A hashtag's growth is its distinct author count for a UTC day minus the previous day's count.
    A late post updates the rankings for its own day and the next; other days are not re-ranked.
    """
    spark = posts.sparkSession
    usage_table = KeyedTable(spark, f"{output}/uses", _USAGE_SCHEMA, _USAGE_KEY)
    authors_table = TotalsTable(
        spark, f"{output}/authors", _AUTHOR_COUNTS_SCHEMA, _DAY_TAG_KEY
    )
    trends_table = KeyedTable(
        spark, f"{output}/trends", _TRENDS_SCHEMA, ["post_day", "rank"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = usage_table.read(before=batch_id, matching=incoming_df)
            usage_table.upsert(
                incoming_df.join(existing_df, _USAGE_KEY, "left_anti"), batch_id
            )
        grouped_new_usage = usage_table.read_batch(batch_id).groupBy(*_DAY_TAG_KEY)
        authors_table.upsert(
            grouped_new_usage.agg(count("*").alias("authors")), batch_id
        )

        changed_df = authors_table.read_batch(batch_id)
        trending_df = _rank_trending_hashtags(
            authors_table.read(matching=_get_offset_days(changed_df, -1, 0, 1)), k
        )
        ranks = explode(sequence(lit(1), lit(k)))
        day_ranks_df = _get_offset_days(changed_df, 0, 1).withColumn("rank", ranks)
        updates_df = day_ranks_df.join(trending_df, ["post_day", "rank"], "left")
        trends_table.upsert(
            updates_df.withColumn(DELETED_COL, col("hashtag").isNull()), batch_id
        )

    usage_df = filter_by_keywords(
        posts.dropna(subset=["author_id", "created_at"]), keywords
    ).select(
        utc_date(col("created_at")).alias("post_day"),
        explode(extract_hashtags(col("text"))).alias("hashtag"),
        "author_id",
    )
    return for_each_batch(usage_df, process_batch, trends_table.path, interval)


def _get_offset_days(df: DataFrame, *offsets: int) -> DataFrame:
    days = array(*(date_add("post_day", offset) for offset in offsets))
    return df.select(explode(days).alias("post_day")).distinct()


def _rank_trending_hashtags(authors: DataFrame, k: int) -> DataFrame:
    previous_day_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-1, -1)
    )
    previous_authors = coalesce(F.max("authors").over(previous_day_window), lit(0))
    growth = col("authors") - col("previous_authors")
    trending_df = authors.withColumn("previous_authors", previous_authors).filter(
        growth > 0
    )
    return top_k_per_group(trending_df, ["post_day"], [growth.desc(), "hashtag"], k)
