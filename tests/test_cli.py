"""End-to-end tests for every CLI command: argument parsing, output tables and exit status."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyweave.cli import build_parser, main
from tallyweave.sinks.tables import read_output
from tests.odd_tables import TABLES
from tests.support import assert_rows_equal, collect_rows, run_cases_concurrently

SONG_FILES = "song_lines song_tag_lines tag_lines"

# Maps each command line (table names are path placeholders) to an output table it must populate.
COMMANDS = {
    "user-cells user_dump OUT": "user_cells",
    "sync-cells user_dump OUT": "topten",
    "load-users user_dump OUT": "quarantine",
    "live-leaderboard user_dump OUT --once -k 3": "leaders",
    "running-average kv_messages OUT --once --topics avg,AVG": "avg",
    "deduplicated-average kv_messages OUT --once": "totals",
    "warm-average kv_messages kv_messages OUT --once": "totals",
    "hourly-average kv_messages OUT --once": "hourly",
    "session-averages kv_messages OUT --once": "sessions",
    "average-per-event kv_messages OUT --once": "events",
    "smoothed-average kv_messages OUT --once": "events",
    "key-summary kv_messages OUT --once": "key_summary",
    "ingest-feed post_feed OUT --once": "quarantine",
    "post-store post_feed OUT --once": "current_posts",
    "track-posts posts OUT --once --keywords good bad --language EN": "tracked_posts",
    "sentiment posts OUT --once --lexicon sentiment_lexicon": "sentiment_count",
    "feed-sentiment post_feed STORE OUT --once --lexicon sentiment_lexicon": "db/sentiment_count",
    "sentiment-per-event posts OUT --once --lexicon sentiment_lexicon": "events",
    "sliding-sentiment posts OUT --once --lexicon sentiment_lexicon": "windows",
    "post-preview posts OUT --once --lexicon sentiment_lexicon": "previews",
    "sentiment-by-age posts members OUT --once --lexicon sentiment_lexicon": "age_counts",
    "model-sentiment posts rated_sentences OUT --once": "sentiment_count",
    "train-sentiment rated_sentences OUT": "confusion",
    "social-graph members like_edges OUT --age-limit 40": "report_lines",
    "store-graph members like_edges OUT": "edges",
    "live-degrees like_edges OUT --once": "degrees",
    f"tag-songs {SONG_FILES} OUT": "tagged_songs",
    f"merge-songs {SONG_FILES} OUT": "song_ids",
    f"match-songs {SONG_FILES} OUT --once": "matches",
    "query mutual_likes DATA --output OUT": "",
}


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def commands_run(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")

    def check_command(command):
        output_dir = str(base_dir / command.split()[0])
        paths = {name: f"{odd_dir}/{name}.parquet" for name in TABLES}
        paths.update(OUT=output_dir, STORE=f"{output_dir}/db", DATA=odd_dir)
        assert main([paths.get(arg, arg) for arg in command.split()], spark) == 0
        assert not read_output(spark, f"{output_dir}/{COMMANDS[command]}").isEmpty()

    return run_cases_concurrently(request, check_command)


@pytest.mark.parametrize("case", COMMANDS)
def test_command_populates_output_table(case, commands_run):
    commands_run[case].result()


def test_leaderboard_from_text_dump_is_idempotent(spark, tmp_path):
    dump = write_lines(
        tmp_path / "users.xml",
        "<users>",
        '<row Id="7" Reputation="900" />',
        '<row Id="10" Reputation="300" />',
        '<row Id="9" Reputation="-1" />',
        '<row Id="7" Reputation="-2" />',
    )
    for _ in range(3):
        assert main(["leaderboard", dump, str(tmp_path), "-k", "2"], spark) == 0
    cells = spark.read.parquet(f"{tmp_path}/topten")
    assert_rows_equal(
        cells.select(
            col("row_key").cast("string"), "family", "qualifier", F.hex("value")
        ),
        [
            ("10", "info", "id", "3130"),
            ("10", "info", "reputation", "0000012C"),
            ("9", "info", "id", "39"),
            ("9", "info", "reputation", "FFFFFFFF"),
        ],
    )


def test_load_users_upserts_by_id_and_is_idempotent(spark, tmp_path):
    first_export = write_lines(
        tmp_path / "first.xml",
        "junk",
        '<row Id="1" Reputation="1"/>',
        '<row Id="2" Reputation="2"/>',
    )
    second_export = write_lines(
        tmp_path / "second.xml", '<row Id="2" Reputation="20"/>', '<row Id="3"/>'
    )
    for export in (first_export, second_export, first_export):
        assert main(["load-users", export, str(tmp_path)], spark) == 0
    users = read_output(spark, f"{tmp_path}/users").select("id", "reputation")
    assert_rows_equal(users, [("1", 1), ("2", 20)])
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/quarantine").drop("export"),
        [(0, "no_attributes", "junk"), (1, "no_reputation", '<row Id="3"/>')],
    )


def test_similarity_graph_from_three_text_files(spark, tmp_path):
    # These songs are synthetic test data.
    inputs = [
        write_lines(
            tmp_path / "songs.txt",
            '0\t"Open\tAda',
            "2\tShut \\/\tBo",
            "3\tFew\tBo",
            "x",
        ),
        write_lines(tmp_path / "tags.txt", "0 1 2", "#", "0 1 2 3", "0 1"),
        write_lines(tmp_path / "names.txt", "0, rock", "1, pop", "2, 80's", "3, r&b"),
    ]
    options = ["--threshold", "0.6", "--min-tags", "3"]
    assert main(["similarity-graph", *inputs, str(tmp_path), *options], spark) == 0
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/edges").select("src_title", "dst_id", "weight"),
        [('"Open', 2, 0.75), ("Shut \\/", 0, 0.75)],
    )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/vertices").select("id", "tags"),
        [(0, ["80's", "pop", "rock"]), (2, ["80's", "pop", "r&b", "rock"])],
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_running_average_consumes_published_rows(spark, odd_dir, tmp_path, streamed):
    options = ["--once", "--checkpoint", f"{tmp_path}/checkpoint"] if streamed else []
    likes_path = f"{odd_dir}/like_edges.parquet"
    topic_path = f"{tmp_path}/topic"
    assert main(["publish", likes_path, topic_path, *options], spark) == 0
    assert main(["running-average", topic_path, str(tmp_path), "--once"], spark) == 0
    liked_ids = {dst for _, dst, count in TABLES["like_edges"] if count is not None}
    assert read_output(spark, f"{tmp_path}/avg").count() == len(liked_ids)


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("leaderboard {data}/user_dump.parquet {out} -k 1", "string(row_key)", "11"),
        ("user-cells {data}/user_dump.parquet {out}", "qualifier", "reputation"),
        (
            "running-average {data}/kv_messages.parquet {out} --once",
            "upper(msg_key)",
            "RARE",
        ),
        (
            "sentiment {data}/posts.parquet {out} --once"
            " --lexicon {data}/sentiment_lexicon.parquet",
            "country_key",
            "Aland2",
        ),
    ],
)
def test_results_can_be_mirrored_through_a_connector(
    spark, odd_dir, tmp_path, command, column, expected
):
    args = [arg.format(data=odd_dir, out=tmp_path) for arg in command.split()]
    mirror_args = ["--mirror", "parquet", "--mirror-option", f"path={tmp_path}/mirror"]
    assert main([*args, *mirror_args, "--mirror-column", f"key={column}"], spark) == 0
    assert (expected,) in collect_rows(spark.read.parquet(f"{tmp_path}/mirror"))


def test_default_batch_intervals():
    parse = build_parser().parse_args
    assert parse(["running-average", "in", "out"]).interval == "2 seconds"
    assert (
        parse(["sentiment", "in", "out", "--lexicon", "words"]).interval == "1 second"
    )
    assert parse(["running-average", "in", "out", "--once"]).interval is None


def test_failures_exit_with_status_one(spark, tmp_path):
    assert main(["leaderboard", f"{tmp_path}/missing.xml", str(tmp_path)], spark) == 1
    incomplete_command = [sys.executable, "-m", "tallyweave", "leaderboard"]
    result = subprocess.run(
        incomplete_command, cwd=Path(__file__).parents[1], capture_output=True
    )
    assert result.returncode == 1
    assert b"required" in result.stderr
