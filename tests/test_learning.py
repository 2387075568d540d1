"""Test models for data leakage, save/load round trips and behaviour on very small datasets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallyweave.jobs import sentiment, training
from tallyweave.learning.hashing import build_term_hasher
from tallyweave.learning.sentiment_model import SentimentModel
from tallyweave.learning.styles import cluster_by_power_iteration, cluster_by_tags
from tallyweave.learning.tag_suggestions import hold_out_one_tag, suggest_tags
from tallyweave.operators.sentiment import count_sentiments
from tallyweave.plans.social import member_age_estimates
from tallyweave.sinks.tables import read_output
from tallyweave.sources.tables import SCHEMAS, stream_with_schema
from tests.odd_tables import TABLES
from tests.support import (
    assert_rows_equal,
    frame,
    collect_rows,
    write_parquet,
    write_tables,
)

SETS_SCHEMA = "id bigint, elements array<bigint>"
SENTIMENT_WORDS = ["awful", "bad", "plain", "good", "great"]


def rated(spark, sentiment_words, test_rows=()):
    """Build training sentences with the n-th sentiment word labelled class n, plus `test_rows`."""
    train_rows = [
        (n, f"the day {n % 7} was {sentiment_words[n % 5]}", n % 5, "train")
        for n in range(140)
    ]
    return frame(spark, [*train_rows, *test_rows], SCHEMAS["rated_sentences"])


def test_training_ignores_test_labels_and_reports_accuracy(spark, tmp_path):
    mislabelled_rows = [(1_000 + n, "GREAT day", 0, "test") for n in range(300)]
    test_rows = [
        *mislabelled_rows,
        *((2_000 + n, "a bad day", 1, "test") for n in range(100)),
    ]
    training.train_sentiment_model(
        rated(spark, SENTIMENT_WORDS, test_rows), str(tmp_path)
    )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/confusion"),
        [(0, 4, 300, 0.25), (1, 1, 100, 0.25)],
    )

    sentences_df = frame(
        spark, zip([*SENTIMENT_WORDS, "", "never seen"]), "sentence string"
    )
    scored_df = training.load_latest_model(spark, str(tmp_path)).score(sentences_df)
    assert_rows_equal(
        scored_df, [*zip(SENTIMENT_WORDS, range(5)), ("", 2), ("never seen", 2)]
    )


def test_training_raises_without_usable_sentences(spark):
    unusable_rows = [
        (1, None, 2, "train"),
        (2, "text", 9, "train"),
        (3, "text", 2, "test"),
    ]
    with pytest.raises(ValueError, match="no usable training sentences"):
        SentimentModel.train(frame(spark, unusable_rows, SCHEMAS["rated_sentences"]))


def test_restarted_stream_reuses_original_model(spark, tmp_path):
    received_at = TABLES["posts"][0][1]
    for seq, sentiment_words in enumerate((SENTIMENT_WORDS, SENTIMENT_WORDS[::-1])):
        post = (
            seq,
            received_at,
            seq,
            1,
            None,
            "great pandemic. awful",
            "en",
            ("Aland", None),
        )
        write_parquet(tmp_path / "in" / f"{seq}.parquet", [post], SCHEMAS["posts"])
        posts_df = stream_with_schema(spark, f"{tmp_path}/in", "posts")
        query = sentiment.start_model_sentiment(
            posts_df, rated(spark, sentiment_words), f"{tmp_path}/out"
        )
        query.awaitTermination()
    classes_df = read_output(spark, f"{tmp_path}/out/post_classes")
    assert_rows_equal(classes_df.select("seq", "cls"), [(0, 4), (1, 4)])
    counts_df = read_output(spark, f"{tmp_path}/out/sentiment_count")
    assert_rows_equal(counts_df, collect_rows(count_sentiments(classes_df)))


def test_held_out_ages_do_not_leak_into_estimates(spark, odd_dir, tmp_path):
    perturbed_members = [
        (member, name, age + 500 if age is not None and member % 5 == 0 else age)
        for member, name, age in TABLES["members"]
    ]
    perturbed_dir = write_tables(tmp_path, {**TABLES, "members": perturbed_members})
    before_df, after_df = (
        member_age_estimates(spark, data_dir) for data_dir in (odd_dir, perturbed_dir)
    )
    assert_rows_equal(
        after_df.drop("known_age"), collect_rows(before_df.drop("known_age"))
    )


@pytest.mark.parametrize("cluster", [cluster_by_tags, cluster_by_power_iteration])
def test_clustering_with_fewer_distinct_songs_than_clusters(spark, cluster):
    songs_df = frame(spark, [(1, [1, 2]), (2, [1, 2]), (3, [3, 4])], SETS_SCHEMA)
    clusters = dict(collect_rows(cluster(songs_df).select("id", "cluster_id")))
    assert clusters[1] == clusters[2] != clusters[3]


def test_held_out_tag_is_suggested_from_other_songs(spark):
    other_songs = [(n, [1, 2] if n < 3 else [9]) for n in range(8)]
    songs_df = hold_out_one_tag(
        frame(spark, [(-2, [1, 2, 3]), *other_songs], SETS_SCHEMA), min_tags=3
    )
    test_df = songs_df.filter(col("hidden").isNotNull())
    assert_rows_equal(test_df, [(-2, [1, 3], 2)])
    assert_rows_equal(suggest_tags(songs_df, test_df), [(-2, 1, 2), (-2, 2, 9)])


def test_hasher_counts_rare_term_when_vocabulary_exceeds_max_slots(spark):
    common_df = spark.range(600_000).selectExpr("array(string(id % 300000)) AS terms")
    rare_df = frame(spark, [(["rarest"],)], "terms array<string>")
    hasher = build_term_hasher(
        common_df.union(rare_df), "terms", "counts", 1, max_slots=2**18
    )
    counts = hasher.transform(rare_df).first().counts
    assert (counts.size, counts.numNonzeros()) == (2**18, 1)
