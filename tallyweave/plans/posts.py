"""Queries over the posts, the raw post feed and the rated sentences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    rank,
    unix_date,
    when,
)

from tallyweave.functions.text import extract_first_sentence, contains_keyword, words
from tallyweave.functions.times import utc_date, to_utc_epoch_day
from tallyweave.jobs import post_feed, sentiment
from tallyweave.jobs.training import train_sentiment_model
from tallyweave.jobs.trends import start_trending_hashtags
from tallyweave.learning.sentiment_model import select_valid_sentences
from tallyweave.learning.tree_model import classify_trees
from tallyweave.operators.ranking import top_k_per_group
from tallyweave.operators.sentiment import (
    NEUTRAL_CLASS,
    NO_TEXT_CLASS,
    Scorer,
    sentiment_label,
    add_sentiment_labels,
    lexicon_scorer,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.plans.backfill import backfill, backfill_in_order
from tallyweave.scratch import create_scratch_folder
from tallyweave.sinks.store import KeyedStore
from tallyweave.sinks.tables import read_output
from tallyweave.sources import posts as post_source
from tallyweave.sources.posts import PANDEMIC_KEYWORDS, TrackingFilter
from tallyweave.sources.social import member_vertices
from tallyweave.sources.tables import read_table, table_path
from tallyweave.streaming.replay import replay

_CLASS_COLUMNS = ("very_negative", "negative", "neutral", "positive", "very_positive")
_TONE_WORDS = 10
_MIN_WORD_SENTENCES = 5
_AUTHOR_SKETCH_BITS = 14


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_source.read_post_stream(spark, table_path(data_dir, "posts"))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_source.read_feed_stream(spark, table_path(data_dir, "post_feed"))


def _scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return lexicon_scorer(read_table(spark, data_dir, "sentiment_lexicon"))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain a pandemic keyword, regardless of language or location."""
    return post_source.filter_by_keywords(_table(spark, data_dir)).select(
        "seq", "post_id", "text"
    )


def has_place_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a non-null `place`, even if its country and town are null."""
    return post_source.filter_has_place(_table(spark, data_dir)).select(
        "seq", "post_id", "place.*"
    )


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose language code is exactly `en`."""
    return post_source.filter_by_language(_table(spark, data_dir)).select(
        "seq", "post_id", "text"
    )


def country_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, sentiment class and text of each tracked post."""
    labelled = add_sentiment_labels(
        TrackingFilter().select(_table(spark, data_dir)), _scorer(spark, data_dir)
    )
    return labelled.select("seq", "country", "cls", "text")


def post_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed and return the typed posts table, with one row per post line."""
    return backfill(
        post_feed.start_feed_ingest, _read_feed_stream(spark, data_dir), "posts"
    )


def post_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each post in the raw feed, after applying edits and deletes."""
    return backfill(
        post_feed.start_post_store, _read_feed_stream(spark, data_dir), "current_posts"
    )


def tracked_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the post stream to geotagged English posts that contain a pandemic keyword."""
    return backfill(
        post_feed.start_tracked_posts,
        _read_post_stream(spark, data_dir),
        "tracked_posts",
    )


def post_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment class and label of each post, based on its first sentence."""
    labelled = add_sentiment_labels(_table(spark, data_dir), _scorer(spark, data_dir))
    return labelled.select("seq", "post_id", "cls", "label")


def sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count of tracked posts per country and class once the stream has been consumed."""
    job = sentiment.start_sentiment_counts
    scorer = _scorer(spark, data_dir)
    return backfill(
        job, _read_post_stream(spark, data_dir), "sentiment_count", scorer=scorer
    )


def sentiment_counts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored counts per country and class for geotagged posts of any topic or language."""
    return backfill(
        sentiment.start_sentiment_counts,
        _read_post_stream(spark, data_dir),
        "sentiment_count",
        scorer=_scorer(spark, data_dir),
        tracking=TrackingFilter(keywords=None, language=None),
        preview=False,
    )


def feed_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw feed and return the counts per country and class from the keyed store."""
    scratch_dir = create_scratch_folder(spark, "feed_sentiment").path
    scorer = _scorer(spark, data_dir)
    posts = post_source.read_post_stream(
        spark, table_path(data_dir, "post_feed"), "feed"
    )
    store = KeyedStore(f"{scratch_dir}/store")
    sentiment.start_stored_sentiment(
        posts, scorer, store, scratch_dir
    ).awaitTermination()
    return read_output(spark, f"{store.namespace}/sentiment_count")


def trending_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pandemic hashtags by day-over-day gain in distinct authors."""
    return backfill(
        start_trending_hashtags, _read_post_stream(spark, data_dir), "trends"
    )


def parse_tree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify posts with the pretrained tree model; posts without a tree get `NO_TEXT_CLASS`."""
    trees, word_vectors, weights = (
        read_table(spark, data_dir, name)
        for name in ("post_trees", "tree_words", "tree_weights")
    )
    predictions = classify_trees(
        trees.withColumnRenamed("post_id", "id"), word_vectors, weights
    )
    posts = _table(spark, data_dir).select("seq", "post_id")
    return (
        lookup_join(
            posts, predictions.withColumnRenamed("id", "post_id"), "post_id", "left"
        )
        .fillna(NO_TEXT_CLASS, ["cls"])
        .select(
            "seq",
            "post_id",
            "cls",
            sentiment_label(col("cls")).alias("label"),
            "probability",
        )
    )


def sentiment_counts_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per country and class as of each tracked post in the stream."""
    job = sentiment.start_counts_per_event
    scorer = _scorer(spark, data_dir)
    return backfill_in_order(
        job, _table(spark, data_dir), "seq", "events", scorer=scorer
    )


def post_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the posts one day at a time and return the ten-post preview of each micro-batch."""
    output_dir = create_scratch_folder(spark, "previews").path
    scorer = _scorer(spark, data_dir)
    job = partial(sentiment.start_post_preview, scorer=scorer, output=output_dir)
    posts = _table(spark, data_dir).withColumn(
        "day", to_utc_epoch_day(col("received_at"))
    )
    replay(posts, "day", job)
    return read_output(spark, f"{output_dir}/previews")


def sliding_country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mean class over 24-hour event-time windows sliding every six hours."""
    job = sentiment.start_sliding_sentiment
    scorer = _scorer(spark, data_dir)
    windows = backfill(
        job, _read_post_stream(spark, data_dir), "windows", scorer=scorer
    )
    return windows.withColumn("mean_cls", col("cls_sum") / col("post_count")).drop(
        "cls_sum"
    )


def sentiment_by_author_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count of tracked posts per class and ten-year band of their author's age."""
    return backfill(
        sentiment.start_sentiment_by_age,
        _read_post_stream(spark, data_dir),
        "age_counts",
        authors=member_vertices(read_table(spark, data_dir, "members")),
        scorer=_scorer(spark, data_dir),
    )


def country_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five class counts, mean class and rank by mean sentiment."""
    class_counts = [
        count_if(col("cls") == cls).alias(name)
        for cls, name in enumerate(_CLASS_COLUMNS)
    ]
    # The unpartitioned window is safe because its input has only one row per country.
    return (
        country_projection(spark, data_dir)
        .groupBy("country")
        .agg(
            *class_counts, count("*").alias("post_count"), avg("cls").alias("mean_cls")
        )
        .withColumn("mood_rank", rank().over(Window.orderBy(desc("mean_cls"))))
    )


def keyword_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily English post counts and mean class per keyword, with the previous day's mean."""
    dated_posts = post_source.filter_by_language(_table(spark, data_dir)).filter(
        col("created_at").isNotNull()
    )
    keyword_matches = [
        when(contains_keyword(col("text"), [word]), word) for word in PANDEMIC_KEYWORDS
    ]
    previous_day_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-1, -1)
    )
    return (
        add_sentiment_labels(
            post_source.filter_by_keywords(dated_posts), _scorer(spark, data_dir)
        )
        .withColumn("keyword", explode(array(*keyword_matches)))
        .filter(col("keyword").isNotNull())
        .groupBy("keyword", utc_date(col("created_at")).alias("post_day"))
        .agg(count("*").alias("post_count"), avg("cls").alias("mean_cls"))
        .withColumn("previous_mean_cls", F.max("mean_cls").over(previous_day_window))
    )


def country_top_tone_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per country and polarity in the posts' first sentences."""
    word_polarities = (
        read_table(spark, data_dir, "sentiment_lexicon")
        .filter(col("weight") != 0)
        .select(
            "word",
            when(col("weight") > 0, "positive").otherwise("negative").alias("tone"),
        )
    )
    tracked_posts = TrackingFilter().select(_table(spark, data_dir))
    tokens = tracked_posts.select(
        "country", explode(words(extract_first_sentence(col("text")))).alias("word")
    )
    word_counts = (
        lookup_join(tokens, word_polarities, "word")
        .groupBy("country", "tone", "word")
        .agg(count("*").alias("occurrences"))
    )
    sort_order = [desc("occurrences"), "word"]
    top_words = top_k_per_group(
        word_counts, ["country", "tone"], sort_order, _TONE_WORDS
    )
    return top_words.select("country", "tone", "rank", "word", "occurrences")


def approx_country_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors of tracked posts per country and day; a null day means all days."""
    daily_sketches = (
        TrackingFilter()
        .select(_table(spark, data_dir))
        .groupBy("country", utc_date(col("received_at")).alias("day"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("author_id", _AUTHOR_SKETCH_BITS).alias("authors"),
        )
    )
    return (
        daily_sketches.withColumn("post_day", explode(array("day", lit(None))))
        .groupBy("country", "post_day")
        .agg(
            F.sum("posts").alias("post_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("est_authors"),
        )
    )


def learned_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each common word's mean tone in the training sentences, next to its curated weight."""
    sentences = select_valid_sentences(
        read_table(spark, data_dir, "rated_sentences"), "train"
    )
    learned_weights = (
        sentences.select(
            "cls", explode(array_distinct(words(col("text")))).alias("word")
        )
        .groupBy("word")
        .agg(
            count("*").alias("sentence_count"),
            avg(col("cls") - NEUTRAL_CLASS).alias("learned_weight"),
        )
        .filter(col("sentence_count") >= _MIN_WORD_SENTENCES)
    )
    lexicon = read_table(spark, data_dir, "sentiment_lexicon").toDF(
        "word", "lexicon_weight"
    )
    return learned_weights.join(lexicon, "word", "left")


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each held-out sentence's actual and predicted class."""
    rated_sentences = read_table(spark, data_dir, "rated_sentences")
    return train_sentiment_model(
        rated_sentences, create_scratch_folder(spark, "training").path
    )


def model_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tracked post in the stream with a model trained on the rated sentences."""
    job = sentiment.start_model_sentiment
    rated_sentences = read_table(spark, data_dir, "rated_sentences")
    return backfill(
        job,
        _read_post_stream(spark, data_dir),
        "post_classes",
        rated_sentences=rated_sentences,
    )
