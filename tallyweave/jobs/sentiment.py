"""Streaming sentiment aggregations over posts.

Posts are filtered on the stream and scored inside each micro-batch. This supports any scorer,
including those that join or run a model, and lets several outputs share one scoring pass.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tallyweave import files
from tallyweave.functions.numbers import band
from tallyweave.functions.times import utc_date
from tallyweave.learning.sentiment_model import SentimentModel
from tallyweave.operators.pruning import cluster_by_key, prune_by_keys
from tallyweave.operators.sentiment import (
    NO_TEXT_CLASS,
    Scorer,
    add_sentiment_labels,
    count_sentiments,
)
from tallyweave.scratch import materialize
from tallyweave.sinks.connector import ConnectorTable
from tallyweave.sinks.preview import get_preview_rows, show_preview
from tallyweave.sinks.store import KeyedStore, StoreTable
from tallyweave.sinks.tables import AppendTable, TotalsTable
from tallyweave.sources.posts import TrackingFilter
from tallyweave.streaming.per_event import update_running_totals
from tallyweave.streaming.runner import cached, for_each_batch

DEFAULT_INTERVAL = "1 second"

_COUNTS_SCHEMA = (
    "country string, cls int, country_key string, label string, post_count bigint"
)
_CLASSES_SCHEMA = "seq bigint, country string, cls int, label string"


def _open_counts_table(posts: DataFrame, output: str) -> TotalsTable:
    key_cols = ["country", "cls", "country_key", "label"]
    return TotalsTable(
        posts.sparkSession, f"{output}/sentiment_count", _COUNTS_SCHEMA, key_cols
    )


def start_sentiment_counts(
    posts: DataFrame,
    scorer: Scorer,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
    mirror: ConnectorTable | StoreTable | None = None,
    preview: bool = True,
) -> StreamingQuery:
    """Keep table `sentiment_count` at the number of tracked posts per country and class.

    With `preview`, each micro-batch prints its first ten countries with their class and with their
    text. Changed counts also go to `mirror`, if there is one.
    """
    counts_table = _open_counts_table(posts, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = add_sentiment_labels(batch_df, scorer)
        with cached(labelled_df) if preview else nullcontext():
            counts_table.upsert(count_sentiments(labelled_df), batch_id)
            if preview:
                column_sets = ["country", "cls"], ["country", "text"]
                show_preview(get_preview_rows(labelled_df), batch_id, *column_sets)
        if mirror is not None:
            changed_keys_df = counts_table.read_batch(batch_id).select(
                *counts_table.key
            )
            mirror.upsert(counts_table.read(matching=changed_keys_df), batch_id)

    tracked_df = tracking.select(posts).select("seq", "country", "text")
    return for_each_batch(tracked_df, process_batch, counts_table.path, interval)


def start_stored_sentiment(
    posts: DataFrame,
    scorer: Scorer,
    store: KeyedStore,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain post counts per country and class in a keyed store's `sentiment_count` table.

    The table is created if it does not exist. The job's own totals and checkpoint are written to
    `output`.
    """
    table = store.table(
        posts.sparkSession, "sentiment_count", _COUNTS_SCHEMA, ["country", "cls"]
    )
    return start_sentiment_counts(
        posts, scorer, output, tracking, interval, table, preview=False
    )


def start_model_sentiment(
    posts: DataFrame,
    rated_sentences: DataFrame,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each tracked post's predicted class to `post_classes` and update `sentiment_count`.

    The first run trains a model and saves it as `model`; later runs load the saved model.
    """
    spark = posts.sparkSession
    model_path = f"{output}/model"
    if not files.exists(spark, model_path):
        SentimentModel.train(rated_sentences).save(spark, model_path)
    model = SentimentModel.load(spark, model_path)
    classes_table = AppendTable(spark, f"{output}/post_classes", _CLASSES_SCHEMA)
    counts_table = _open_counts_table(posts, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classes_table.append(add_sentiment_labels(batch_df, model.score), batch_id)
        counts_table.upsert(
            count_sentiments(classes_table.read_batch(batch_id)), batch_id
        )

    tracked_df = tracking.select(posts).select("seq", "country", "text")
    return for_each_batch(tracked_df, process_batch, classes_table.path, interval)


def start_counts_per_event(
    posts: DataFrame,
    scorer: Scorer,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """For each tracked post, append the running count for its country and class to `events`."""
    spark = posts.sparkSession
    events_table = AppendTable(
        spark, f"{output}/events", f"{_CLASSES_SCHEMA}, post_count bigint"
    )
    totals_table = TotalsTable(
        spark,
        f"{output}/totals",
        "country string, cls int, post_count bigint",
        ["country", "cls"],
    )
    increment = (col("cls") != NO_TEXT_CLASS).cast("bigint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = (
            add_sentiment_labels(batch_df, scorer)
            .drop("text")
            .withColumn("post_count", increment)
        )
        with cached(labelled_df):
            events_table.append(
                update_running_totals(labelled_df, batch_id, totals_table, "seq"),
                batch_id,
            )

    tracked_df = tracking.select(posts).select("seq", "country", "text")
    return for_each_batch(tracked_df, process_batch, events_table.path, interval)


def start_post_preview(
    posts: DataFrame,
    scorer: Scorer,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Print the first ten tracked posts of every micro-batch, and log them in table `previews`."""
    schema = (
        "batch_day date, row_no int, seq bigint, country string, cls int, text string"
    )
    previews_table = AppendTable(posts.sparkSession, f"{output}/previews", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previews_table.append(
            add_sentiment_labels(get_preview_rows(batch_df), scorer), batch_id
        )
        show_preview(
            previews_table.read_batch(batch_id), batch_id, ["country", "cls", "text"]
        )

    batch_day = utc_date(col("received_at")).alias("batch_day")
    tracked_df = tracking.select(posts).select(batch_day, "seq", "country", "text")
    return for_each_batch(tracked_df, process_batch, previews_table.path, interval)


def start_sliding_sentiment(
    posts: DataFrame,
    scorer: Scorer,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the post count and class sum per country and event-time window in `windows`.

    Late posts update their windows no matter how late they arrive. No watermark could close the
    windows, so the totals are stored only in the table rather than in executor state.
    """
    schema = (
        "country string, window_start timestamp_ltz, post_count bigint, cls_sum bigint"
    )
    windows_table = TotalsTable(
        posts.sparkSession, f"{output}/windows", schema, ["country", "window_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            add_sentiment_labels(batch_df, scorer)
            .groupBy("country", window("created_at", length, slide))
            .agg(count("*").alias("post_count"), F.sum("cls").alias("cls_sum"))
        )
        windows_table.upsert(
            totals_df.withColumn("window_start", col("window.start")), batch_id
        )

    timestamped_df = tracking.select(posts).filter(col("created_at").isNotNull())
    tracked_df = timestamped_df.select("country", "created_at", "text")
    return for_each_batch(tracked_df, process_batch, windows_table.path, interval)


def start_sentiment_by_age(
    posts: DataFrame,
    authors: DataFrame,
    scorer: Scorer,
    output: str,
    tracking: TrackingFilter = TrackingFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Keep table `age_counts` at the tracked posts per class and ten-year band of author age.

    `authors` has one row of `id` and `age` per author, and is read when the job starts. Posts are
    counted per author before the join, so a prolific author brings at most five rows to it, and
    only the batch's authors are looked up.
    """
    schema = "age_band int, cls int, post_count bigint"
    counts_table = TotalsTable(
        posts.sparkSession, f"{output}/age_counts", schema, ["age_band", "cls"]
    )
    age_bands_df = authors.select(
        col("id").alias("author_id"), band(col("age")).alias("age_band")
    )
    age_lookup_df = materialize(cluster_by_key(age_bands_df, ["author_id"]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        author_counts_df = materialize(
            add_sentiment_labels(batch_df, scorer).groupBy("author_id", "cls").count()
        )
        author_ids_df = author_counts_df.select("author_id")
        matched_df = prune_by_keys(age_lookup_df, author_ids_df).join(
            author_ids_df, "author_id", "left_semi"
        )
        grouped_by_band = author_counts_df.join(
            matched_df, "author_id", "left"
        ).groupBy("age_band", "cls")
        counts_table.upsert(
            grouped_by_band.agg(F.sum("count").alias("post_count")), batch_id
        )

    tracked_df = tracking.select(posts).select("author_id", "text")
    return for_each_batch(tracked_df, process_batch, counts_table.path, interval)
