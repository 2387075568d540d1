"""Test the stored state and output of streaming jobs across micro-batches."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyweave.jobs import (
    averages,
    hot_keys,
    leaderboard,
    post_feed,
    sentiment,
    song_stream,
)
from tallyweave.jobs.trends import start_trending_hashtags
from tallyweave.operators.heavy_keys import find_heavy_hitters
from tallyweave.operators.sentiment import lexicon_scorer
from tallyweave.operators.stateful import StatefulStep, make_rowwise_apply
from tallyweave.plans import songs_sql
from tallyweave.plans.messages import hourly_average_closed_windows
from tallyweave.sinks.connector import ConnectorTable
from tallyweave.sinks.tables import read_output
from tallyweave.sinks.topics import publish, to_messages
from tallyweave.sources import songs
from tallyweave.sources.messages import from_kafka_records, read_message_stream
from tallyweave.sources.posts import TrackingFilter, read_feed_stream
from tallyweave.sources.tables import (
    SCHEMAS,
    read_table,
    stream_with_schema,
    stream_table,
)
from tallyweave.streaming.replay import replay_in_order
from tallyweave.streaming.runner import for_each_batch
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    collect_rows,
    settings,
    write_parquet,
)

NOON = datetime(2021, 4, 1, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


class StreamFeeder:
    """Write one input file at a time and run a streaming job until it has been processed."""

    def __init__(self, spark, base_dir: Path, source: str, job) -> None:
        self.spark = spark
        self.folder = base_dir
        self.source = source
        self.job = job
        self.files = self.rows = 0

    def feed(self, rows) -> None:
        self.files += 1
        write_parquet(
            self.folder / "in" / f"{self.files}.parquet", rows, SCHEMAS[self.source]
        )
        stream = stream_with_schema(self.spark, str(self.folder / "in"), self.source)
        self.job(stream, output=str(self.folder / "out")).awaitTermination()

    def send(self, *messages) -> None:
        """Feed messages given as `(key, value)` or `(key, value, minutes after noon)`."""
        indexed_messages = list(enumerate(messages, start=self.rows))
        self.rows += len(messages)
        self.feed(
            (n, "avg", 0, n, at(sum(minutes)), key, str(value))
            for n, (key, value, *minutes) in indexed_messages
        )

    def table(self, name: str):
        return read_output(self.spark, str(self.folder / "out" / name))


def test_running_average_upserts_only_changed_keys(spark, tmp_path):
    mirror = ConnectorTable(
        "parquet",
        {"path": str(tmp_path / "mirror")},
        columns={"word": "msg_key", "count": "float(avg_value)"},
    )
    start_job = partial(averages.start_running_average, mirror=mirror)
    feeder = StreamFeeder(spark, tmp_path, "kv_messages", start_job)
    feeder.send()
    assert_rows_equal(feeder.table("avg"), [])
    feeder.send(("a", 1), ("b", 10), ("a", 3))
    assert_rows_equal(feeder.table("avg"), [("a", 2.0), ("b", 10.0)])
    feeder.send(("a", 8), ("c", 0), ("b", "ten"))
    assert_rows_equal(feeder.table("avg"), [("a", 4.0), ("b", 10.0), ("c", 0.0)])

    mirror_df = spark.read.parquet(str(tmp_path / "mirror"))
    assert mirror_df.dtypes == [("word", "string"), ("count", "float")]
    assert_rows_equal(mirror_df, [("a", 2.0), ("b", 10.0), ("a", 4.0), ("c", 0.0)])


def test_evicted_user_reenters_top_k_when_leader_score_drops(spark, tmp_path):
    def make_line(line_no, user, score):
        return line_no, f'<row Id="{user}" Reputation="{score}" />'

    feeder = StreamFeeder(
        spark, tmp_path, "user_dump", partial(leaderboard.start_live_leaderboard, k=2)
    )
    feeder.feed([make_line(0, 1, 30), make_line(1, 2, 20), make_line(2, 3, 10)])
    feeder.feed([make_line(3, 4, 25), make_line(4, 1, 31)])
    assert_rows_equal(feeder.table("leaders"), [(1, "1", 31), (2, "4", 25)])
    feeder.feed([make_line(5, 1, 5)])
    assert_rows_equal(feeder.table("leaders"), [(1, "4", 25), (2, "2", 20)])


def test_late_message_merges_two_sessions(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, "kv_messages", averages.start_session_averages
    )
    feeder.send(("a", 1, 0), ("a", 3, 60), ("a", 9, 90.001))
    assert feeder.table("sessions").count() == 3
    feeder.send(("a", 2, 30), ("a", 4, -30))
    assert_rows_equal(
        feeder.table("sessions"),
        [("a", at(-30), at(60), 4, 10.0), ("a", at(90.001), at(90.001), 1, 9.0)],
    )


def test_closed_hourly_window_ignores_late_data(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "kv_messages", averages.start_hourly_average)
    feeder.send(("a", 1, 10), ("b", 5, 119), ("c", "not a number", 999))
    assert_rows_equal(feeder.table("hourly"), [])
    feeder.send(("a", 3, 59.5), ("b", 7, 120))
    assert_rows_equal(feeder.table("hourly"), [("a", at(0), 2, 2.0)])
    feeder.send(("a", 100, 20), ("b", 9, 180))
    assert_rows_equal(
        feeder.table("hourly"), [("a", at(0), 2, 2.0), ("b", at(60), 1, 5.0)]
    )


def test_hourly_average_includes_pre_epoch_windows(spark, tmp_path):
    hours = [datetime(1969, 12, 31, 20) + timedelta(hours=n) for n in range(8)]
    feeder = StreamFeeder(spark, tmp_path, "kv_messages", averages.start_hourly_average)
    feeder.feed(
        (n, "avg", 0, n, hour.replace(minute=30), "a", "1")
        for n, hour in enumerate(hours)
    )
    assert_rows_equal(
        feeder.table("hourly"), [("a", hour, 1, 1.0) for hour in hours[:6]]
    )


def test_hourly_average_is_independent_of_shuffle_partitions(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("tallyweave.sizing._BYTES_PER_TASK", 500)
    results = []
    for num_partitions in ("1", "9"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(hourly_average_closed_windows(spark, odd_dir))
    assert_rows_equal(results[0], collect_rows(results[1]))


@pytest.mark.parametrize(
    "job", [averages.start_average_per_event, averages.start_smoothed_average]
)
def test_per_event_jobs_reject_messages_without_seq(spark, tmp_path, job):
    with pytest.raises(StreamingQueryException, match="without seq"):
        StreamFeeder(spark, tmp_path, "kv_messages", job).feed(
            [(None, "avg", 0, 0, NOON, "a", "1")]
        )


def test_late_post_updates_trends_for_same_and_next_day(spark, tmp_path):
    def make_post(day, author, text):
        return 0, NOON, 0, author, at(day * 24 * 60), text, None, None

    first_day = NOON.date()
    second_day = at(24 * 60).date()
    feeder = StreamFeeder(
        spark, tmp_path, "posts", partial(start_trending_hashtags, k=2)
    )
    # These posts are synthetic test data.
    feeder.feed(
        [
            make_post(1, 1, "#Masks#glued ##é_1 pandemic x#no 𐐀#no #masks"),
            make_post(1, 2, "#masks #zinc covid19"),
            make_post(1, 2, "#MASKS covid19"),
            make_post(1, None, "#masks covid19"),
            make_post(1, 3, "#masks off topic"),
        ]
    )
    assert_rows_equal(
        feeder.table("trends"),
        [(second_day, 1, "masks", 2, 0), (second_day, 2, "zinc", 1, 0)],
    )
    feeder.feed([make_post(day, 2, "#masks #zinc covid19") for day in (0, 1)])
    feeder.feed([make_post(0, 7, "#masks covid19")])
    assert_rows_equal(
        feeder.table("trends"),
        [
            (first_day, 1, "masks", 2, 0),
            (first_day, 2, "zinc", 1, 0),
            (second_day, 1, "é_1", 1, 0),
        ],
    )


def test_key_summary_respects_size_and_error_bounds(spark, tmp_path):
    rng = random.Random(1)
    feeder = StreamFeeder(
        spark, tmp_path, "kv_messages", partial(hot_keys.start_key_summary, counters=40)
    )
    exact_counts = Counter()
    for burst_key in ("early", "middle", "late"):
        keys = [
            rng.choice(["hot", burst_key, str(rng.randrange(900))]) for _ in range(1500)
        ]
        exact_counts.update(keys)
        feeder.send(*((key, "any") for key in keys))
        assert feeder.table("key_summary").count() == 40

    heavy_hitters = collect_rows(
        find_heavy_hitters(feeder.table("key_summary"), "msg_key", min_share=0.1)
    )
    assert {key for key, *_ in heavy_hitters} == {"hot", "early", "middle", "late"}
    for key, estimate, total in heavy_hitters:
        assert total == 4500
        assert 0 <= estimate - exact_counts[key] <= total / 40


def test_step_without_combine_persists_state_across_batches(spark, tmp_path):
    def track_last_two(state, value):
        recent = [*(state[0] if state else []), value][-2:]
        return (recent,), (" ".join(f"{number:g}" for number in recent),)

    step = StatefulStep(
        ["value"],
        "recent array<double>",
        "last_two string",
        make_rowwise_apply(track_last_two),
    )
    start_job = partial(averages.start_smoothed_average, step=step)
    feeder = StreamFeeder(spark, tmp_path, "kv_messages", start_job)
    feeder.send(("a", 1), ("b", 2), ("a", 3))
    feeder.send(("a", 4))
    expected = [(0, "a", "1"), (1, "b", "2"), (2, "a", "1 3"), (3, "a", "3 4")]
    assert_rows_equal(feeder.table("events"), expected)


def test_deduplication_rejects_messages_without_offsets(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, "kv_messages", averages.start_deduplicated_average
    )
    with pytest.raises(StreamingQueryException, match="without a log offset"):
        feeder.feed([(None, "avg", None, None, NOON, "a", "1")])


def test_sentiment_job_prints_previews_and_mirrors_totals(
    spark, odd_dir, tmp_path, capsys
):
    def make_post(seq, text):
        return seq, NOON, seq, 1, NOON, text, "sv", ("Sweden", None)

    start_job = partial(
        sentiment.start_sentiment_counts,
        scorer=lexicon_scorer(read_table(spark, odd_dir, "sentiment_lexicon")),
        tracking=TrackingFilter(["c++"], "sv"),
        mirror=ConnectorTable("parquet", {"path": str(tmp_path / "mirror")}),
    )
    feeder = StreamFeeder(spark, tmp_path, "posts", start_job)
    # These posts are synthetic test data.
    feeder.feed(
        [make_post(seq, f"good C++ {seq}") for seq in range(12)]
        + [make_post(12, "good ccc")]
    )
    assert capsys.readouterr().out.splitlines() == [
        "Batch 0: country, cls",
        *["('Sweden', 3)"] * 10,
        "Batch 0: country, text",
        *(f"('Sweden', 'good C++ {seq}')" for seq in range(10)),
    ]
    feeder.feed([make_post(13, "good c++")])
    mirror_df = spark.read.parquet(str(tmp_path / "mirror")).select(
        "country_key", "post_count"
    )
    assert_rows_equal(mirror_df, [("Sweden3", 12), ("Sweden3", 13)])


def test_feed_lines_from_text_files_are_numbered_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for name, texts in (
        ("z.json", ["first", "second"]),
        ("a.json", ["third", "fourth"]),
    ):
        lines = [json.dumps({"id": 1, "text": text}) for text in texts]
        (landing_dir / name).write_text("\n".join([*lines, f" not json in {name}"]))
        for start_job in (post_feed.start_feed_ingest, post_feed.start_post_store):
            start_job(
                read_feed_stream(spark, str(landing_dir)), output_dir
            ).awaitTermination()

    posts = read_output(spark, f"{output_dir}/posts").orderBy("seq")
    assert [row.text for row in posts.collect()] == [
        "first",
        "second",
        "third",
        "fourth",
    ]
    assert_rows_equal(
        read_output(spark, f"{output_dir}/current_posts").select("text"), [("fourth",)]
    )
    assert_rows_equal(
        read_output(spark, f"{output_dir}/quarantine").select("line"),
        [(" not json in z.json",), (" not json in a.json",)],
    )


def test_session_averages_consume_published_messages(spark, tmp_path):
    df = frame(spark, [(1, 4), (1, -2), (2, None)], "receiver bigint, likes int")
    topics_dir = str(tmp_path / "topics")
    for topic in ("avg", "other", "unread"):
        publish(to_messages(df, col("receiver"), col("likes"), topic), topics_dir)
    stream = read_message_stream(spark, topics_dir, "avg, other")
    averages.start_session_averages(
        stream, str(tmp_path), "avg, other"
    ).awaitTermination()
    sessions = read_output(spark, str(tmp_path / "sessions"))
    assert_rows_equal(
        sessions.select("msg_key", "msg_count", "value_sum"), [("1", 4, 4.0)]
    )

    with pytest.raises(ValueError, match="both a table and a stream"):
        publish(stream, topics_dir, str(tmp_path / "checkpoint"))


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = from_kafka_records(
        frame(spark, [("é".encode(), b"7", "avg", 2, 40, NOON)], schema)
    )
    assert messages.dtypes == frame(spark, [], SCHEMAS["kv_messages"]).dtypes
    assert_rows_equal(messages, [(40, "avg", 2, 40, NOON, "é", "7")])


def test_replay_delivers_each_row_once_in_ordered_batches(spark, tmp_path):
    batches = []

    def start_query(stream, interval):
        def record_batch(batch_df, _):
            batches.append(sorted(row.seq for row in batch_df.collect()))

        return for_each_batch(stream, record_batch, str(tmp_path), interval)

    df = spark.range(500).selectExpr("(id - 100) * abs(id - 100) AS seq").repartition(3)
    replay_in_order(df, "seq", start_query, batches=5)
    assert len(batches) == 5
    assert sum(batches, []) == sorted(row.seq for row in df.collect())


def test_streaming_song_graph_matches_batch_graph(spark, odd_dir, tmp_path):
    song_stream.start_song_matching(
        stream_table(spark, odd_dir, "song_tag_lines"),
        songs.catalogue(read_table(spark, odd_dir, "song_lines")),
        songs.dictionary(read_table(spark, odd_dir, "tag_lines")),
        str(tmp_path),
    ).awaitTermination()
    links = song_stream.StoredSongGraph(spark, str(tmp_path)).read().pairs()
    sql = f"SELECT src_id, dst_id FROM ({songs_sql.SIMILARITY_GRAPH_JOB}) WHERE src_id < dst_id"
    assert_matches_sql(links.select("src_id", "dst_id"), sql, odd_dir)

    with pytest.raises(ValueError, match="threshold"):
        song_stream.StoredSongGraph(spark, str(tmp_path), threshold=0.5)
