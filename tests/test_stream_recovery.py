"""Test that streaming jobs match batch results after restarts, crashes and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweave.files import ManagedDirectory
from tallyweave.jobs import (
    averages,
    leaderboard,
    post_feed,
    sentiment,
    social,
    song_stream,
)
from tallyweave.operators.sentiment import lexicon_scorer
from tallyweave.plans import messages_sql, posts_sql, social_sql, songs_sql, users_sql
from tallyweave.sinks.tables import read_output
from tallyweave.sources import songs
from tallyweave.sources.social import like_edges, member_vertices
from tallyweave.sources.tables import SCHEMAS, read_table, stream_with_schema
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    delete_last_commit,
    run_cases_concurrently,
    write_parquet,
)


@dataclass(frozen=True)
class RecoveryCase:
    job: Callable
    source: str
    table: str
    sql: str
    needs: tuple[str, ...] = ()
    any_order: bool = False
    present: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)


def _start_like_degrees(likes, **options):
    return social.start_live_degrees(like_edges(likes), **options)


def _with_warm_start_mean(totals):
    return averages.with_mean(totals, col("archive_count") + col("live_count"))


def _with_mean_class(windows):
    return windows.withColumn("mean_cls", col("cls_sum") / col("post_count")).drop(
        "cls_sum"
    )


CASES = {
    "leaderboard": RecoveryCase(
        leaderboard.start_live_leaderboard,
        "user_dump",
        "leaders",
        users_sql.LIVE_LEADERBOARD,
    ),
    "running average": RecoveryCase(
        averages.start_running_average,
        "kv_messages",
        "avg",
        messages_sql.RUNNING_AVERAGE_JOB,
        any_order=True,
    ),
    "deduplicated average": RecoveryCase(
        averages.start_deduplicated_average,
        "kv_messages",
        "totals",
        messages_sql.RUNNING_AVERAGE_DEDUPLICATED,
        present=averages.with_mean,
    ),
    "warm average": RecoveryCase(
        lambda stream, archive, output: averages.start_warm_average(
            stream.filter("sent_at IS NULL OR sent_at >= '2021-04-08T00:00:00Z'"),
            archive,
            output,
        ),
        "kv_messages",
        "totals",
        messages_sql.RUNNING_AVERAGE_WARM_START,
        needs=("archive",),
        present=_with_warm_start_mean,
    ),
    "sessions": RecoveryCase(
        averages.start_session_averages,
        "kv_messages",
        "sessions",
        messages_sql.KEY_SESSION_AVERAGES,
        any_order=True,
        present=averages.with_mean,
    ),
    "average per event": RecoveryCase(
        averages.start_average_per_event,
        "kv_messages",
        "events",
        messages_sql.RUNNING_AVERAGE_PER_EVENT,
    ),
    "smoothed average": RecoveryCase(
        averages.start_smoothed_average,
        "kv_messages",
        "events",
        messages_sql.SMOOTHED_AVERAGE_PER_EVENT,
    ),
    "feed ingest": RecoveryCase(
        post_feed.start_feed_ingest, "post_feed", "posts", posts_sql.POST_FEED_INGEST
    ),
    "post store": RecoveryCase(
        post_feed.start_post_store,
        "post_feed",
        "current_posts",
        posts_sql.POST_STORE_MERGE,
        any_order=True,
    ),
    "tracked posts": RecoveryCase(
        post_feed.start_tracked_posts,
        "posts",
        "tracked_posts",
        posts_sql.TRACKED_POSTS_STREAM,
    ),
    "sentiment counts": RecoveryCase(
        sentiment.start_sentiment_counts,
        "posts",
        "sentiment_count",
        posts_sql.SENTIMENT_JOB,
        needs=("scorer",),
        any_order=True,
    ),
    "counts per event": RecoveryCase(
        sentiment.start_counts_per_event,
        "posts",
        "events",
        posts_sql.SENTIMENT_COUNTS_PER_EVENT,
        needs=("scorer",),
    ),
    "sliding sentiment": RecoveryCase(
        sentiment.start_sliding_sentiment,
        "posts",
        "windows",
        posts_sql.SLIDING_COUNTRY_SENTIMENT,
        needs=("scorer",),
        any_order=True,
        present=_with_mean_class,
    ),
    "sentiment by age": RecoveryCase(
        sentiment.start_sentiment_by_age,
        "posts",
        "age_counts",
        posts_sql.SENTIMENT_BY_AUTHOR_AGE,
        needs=("scorer", "authors"),
    ),
    "degrees": RecoveryCase(
        _start_like_degrees,
        "like_edges",
        "degrees",
        social_sql.LIVE_MEMBER_DEGREES,
        present=lambda df: df.withColumnRenamed("id", "member_id"),
    ),
    "song matches": RecoveryCase(
        song_stream.start_song_matching,
        "song_tag_lines",
        "matches",
        songs_sql.NEW_SONG_MATCHES,
        needs=("catalogue", "dictionary"),
        present=lambda df: df.withColumnRenamed("id", "song_id"),
    ),
}

SIDE_INPUTS = {
    "archive": (
        "kv_messages",
        lambda df: df.filter("sent_at < '2021-04-08T00:00:00Z'"),
    ),
    "scorer": ("sentiment_lexicon", lexicon_scorer),
    "authors": ("members", member_vertices),
    "catalogue": ("song_lines", songs.catalogue),
    "dictionary": ("tag_lines", songs.dictionary),
}


class JobHarness:
    """Run a job with isolated landing and output directories and its input split in three parts."""

    def __init__(self, spark, odd_dir: str, base_dir: Path, case: RecoveryCase) -> None:
        self.spark = spark
        self.odd_dir = odd_dir
        self.case = case
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        rows = TABLES[case.source]
        self.parts = [
            rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)
        ]
        if case.any_order:
            self.parts = [rows[2::3], rows[0::3], rows[1::3]]
        self.arguments = {}
        for name in case.needs:
            table, transform = SIDE_INPUTS[name]
            self.arguments[name] = transform(read_table(spark, odd_dir, table))

    def land(self, part: int) -> None:
        write_parquet(
            self.landing / f"{part}.parquet",
            self.parts[part],
            SCHEMAS[self.case.source],
        )

    def catch_up(self) -> None:
        stream = stream_with_schema(self.spark, str(self.landing), self.case.source)
        self.case.job(
            stream, output=str(self.output), **self.arguments
        ).awaitTermination()

    def check(self) -> None:
        output_df = read_output(self.spark, str(self.output / self.case.table))
        assert_matches_sql(self.case.present(output_df), self.case.sql, self.odd_dir)


@pytest.fixture(scope="module")
def restarted(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarted")

    def run_case(name):
        harness = JobHarness(spark, odd_dir, base_dir / name, CASES[name])
        for part in range(3):
            harness.land(part)
            harness.catch_up()
            if part == 1:
                delete_last_commit(harness.output / harness.case.table)
        harness.check()

    return run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_job_recovers_from_restarts_and_batch_replay(case, restarted):
    restarted[case].result()


@pytest.mark.parametrize(
    ("name", "lost_table"),
    [
        ("leaderboard", "leaders"),
        ("deduplicated average", "totals"),
        ("average per event", "events"),
        ("smoothed average", "state"),
    ],
)
def test_job_recovers_from_crash_between_writes(
    spark, odd_dir, tmp_path, monkeypatch, name, lost_table
):
    harness = JobHarness(spark, odd_dir, tmp_path, CASES[name])
    harness.land(0)
    harness.catch_up()
    harness.land(1)
    harness.land(2)
    original_publish = ManagedDirectory.publish

    def crash_before_publishing(directory, target):
        if f"/{lost_table}/" in target:
            raise OSError("simulated crash")
        original_publish(directory, target)

    with monkeypatch.context() as patch:
        patch.setattr(ManagedDirectory, "publish", crash_before_publishing)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            harness.catch_up()
    harness.catch_up()
    harness.check()
