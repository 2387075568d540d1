"""Test loading dumps and raw feeds into keyed stores by reading the output directly."""

from __future__ import annotations

import json
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyweave.jobs import leaderboard, post_feed, sentiment
from tallyweave.operators.sentiment import lexicon_scorer
from tallyweave.sinks.store import KeyedStore
from tallyweave.sinks.topics import publish, to_messages
from tallyweave.sources.posts import FEED_TOPIC, read_feed_stream, read_post_stream
from tallyweave.sources.tables import LINE_SCHEMA, SCHEMAS
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    delete_last_commit,
    frame,
    settings,
)


def post(post_id, text, lang="en", **extra_fields):
    return json.dumps({"id": post_id, "text": text, "lang": lang, **extra_fields})


# These posts are synthetic test data.
FEED = [
    post(1, "good covid19. bad", place={"country": "Aland"}),
    post(1, "a good pandemic", place={"country": "Aland"}),
    post(2, "bad coronavirus", place={}),
    post(3, "good covid19"),
    post(4, "good covid19", "sv", place={"country": "Aland"}),
    post("five", "good covid19", place={"country": "Aland"}),
    '{"delete": {"id": 1}}',
    "not json",
]


def dump(spark, *exports):
    lines = []
    for scores in exports:
        lines.append("<?xml?>")
        lines += [
            f'<row Id="{user}" Reputation="{score}"/>' for user, score in scores.items()
        ]
    return frame(spark, enumerate(lines), LINE_SCHEMA)


def stored_scores(cells):
    scores = cells.filter("qualifier = 'reputation'")
    return scores.selectExpr(
        "string(row_key)", "int(conv(hex(value), 16, 10))", "export_no"
    )


def test_cell_files_have_disjoint_key_ranges_after_reruns(spark, tmp_path):
    lines = dump(spark, {user: 1 for user in range(500)})
    with settings(spark, LARGE_INPUT_CONF):
        for _ in range(3):
            leaderboard.export_user_cells(lines, str(tmp_path))
    cells = pq.ParquetDataset(tmp_path / "user_cells")
    assert cells.read().num_rows == 1_000
    keys_per_file = sorted(
        pq.ParquetFile(file).read()["row_key"].to_pylist() for file in cells.files
    )
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_sync_upserts_cells_and_preserves_others(spark, tmp_path):
    store = KeyedStore(f"{tmp_path}/forum")
    first_dump = dump(spark, {"a": 9, "b": 5}, {"a": 1, "c": 2})
    second_dump = dump(spark, {"b": 3})
    for lines in (first_dump, first_dump, second_dump):
        leaderboard.sync_cell_store(lines, store, k=1)
    users, leaders = (
        spark.read.parquet(f"{store.namespace}/{n}") for n in ("users", "topten")
    )
    assert_rows_equal(stored_scores(users), [("a", 1, 2), ("b", 3, 1), ("c", 2, 2)])
    assert_rows_equal(stored_scores(leaders), [("a", 9, 1), ("b", 3, 1), ("c", 2, 2)])


def test_sync_creates_missing_catalog_namespace_and_tables(spark):
    store = KeyedStore("forum_cells", connector="parquet")
    for lines in (dump(spark), dump(spark, {"a": 9})):
        leaderboard.sync_cell_store(lines, store)
    assert_rows_equal(stored_scores(spark.table("forum_cells.topten")), [("a", 9, 1)])


@pytest.mark.parametrize("file_format", ["feed", "topic", "parquet"])
def test_stored_counts_match_for_every_source_format(spark, tmp_path, file_format):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    scorer = lexicon_scorer(
        frame(spark, [("good", 1), ("bad", -1)], SCHEMAS["sentiment_lexicon"])
    )

    def write_feed(batch_no):
        if file_format == "topic":
            lines = frame(spark, zip(FEED), "line string")
            publish(
                to_messages(lines, lit(None), col("line"), FEED_TOPIC), str(landing_dir)
            )
            return str(landing_dir)
        (landing_dir / f"{batch_no}.json").write_text("\n".join(FEED))
        if file_format == "feed":
            return str(landing_dir)
        feed = read_feed_stream(spark, str(landing_dir))
        post_feed.start_feed_ingest(feed, str(tmp_path)).awaitTermination()
        return f"{tmp_path}/posts"

    for num_batches in (1, 2):
        posts = read_post_stream(spark, write_feed(num_batches), file_format)
        store = KeyedStore(f"{tmp_path}/store")
        sentiment.start_stored_sentiment(
            posts, scorer, store, str(job_dir)
        ).awaitTermination()
        assert_rows_equal(
            spark.read.parquet(f"{store.namespace}/sentiment_count").drop("batch_id"),
            [
                ("Aland", 3, "Aland3", "Positive", 2 * num_batches),
                (None, 1, "null1", "Negative", num_batches),
            ],
        )
        delete_last_commit(job_dir / "sentiment_count")


def test_rejects_posts_without_place_columns(spark, tmp_path):
    assert read_post_stream(spark, str(tmp_path)).isStreaming
    frame(spark, [("covid19", "en")], "text string, lang string").write.parquet(
        f"{tmp_path}/posts"
    )
    with pytest.raises(ValueError, match="neither place nor"):
        read_post_stream(spark, f"{tmp_path}/posts")
