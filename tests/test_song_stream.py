"""Test incremental song matching and scan pruning against the stored similarity graph."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyweave.jobs import song_stream
from tallyweave.jobs.song_stream import StoredSongGraph
from tallyweave.operators import pruning, skew
from tests.support import assert_rows_equal, frame, physical_plan, settings

SONGS_SCHEMA = "id bigint, title string, artist string, elements array<string>"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_first_batch_is_joined_once_and_stored_sorted_for_pruning(spark, tmp_path):
    rng = random.Random(1)
    songs = [
        (n, f"title {n}", "band", sorted(rng.sample("abcdefghijklm", 9)))
        for n in range(60)
    ]
    graph = StoredSongGraph(spark, str(tmp_path))
    match_fn = song_stream.matching_signatures
    with patch.object(song_stream, "matching_signatures", wraps=match_fn) as join_spy:
        graph.add(frame(spark, songs, SONGS_SCHEMA), 0)
    assert join_spy.call_count == 1

    tables = [
        pq.read_table(file) for file in (tmp_path / "signatures").rglob("*.parquet")
    ]
    keys_per_file = [
        list(zip(*t.select(["as_smaller", "signature"]).to_pydict().values()))
        for t in tables
    ]
    assert {as_smaller for keys in keys_per_file for as_smaller, _ in keys} == {
        False,
        True,
    }
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert physical_plan(graph.read().directed_links()).count("FileScan") == 1


def test_links_are_counted_once_across_empty_and_replayed_batches(spark, tmp_path):
    short_tags = list("abcdef")
    medium_tags = list("abcdefgh")
    long_tags = list("abcdefghij")
    batches = [
        [(1, "one", "band", short_tags), (2, None, "band", medium_tags)],
        [],
        [
            (3, "three", "band", short_tags),
            (3, "three", "band", short_tags),
            (4, "one", "band", medium_tags),
        ],
        [
            (5, "", "band", long_tags),
            (6, "six", "band", medium_tags),
            (7, "seven", "band", list("uvwxyz")),
        ],
    ]
    graph = StoredSongGraph(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id in (0, 0, 1, 2, 3):
            graph.add(frame(spark, batches[batch_id], SONGS_SCHEMA), batch_id)
    expected = [
        (2, 1, 1, 0.75),
        (3, 2, 1, 1.0),
        (4, 2, 2, 1.0),
        (5, 2, 2, 0.8),
        (6, 5, 2, 1.0),
    ]
    assert_rows_equal(graph.matches.read(), expected)


def test_large_batches_detect_hot_signatures_and_key_ranges_without_extra_passes(
    spark, tmp_path
):
    def make_song(song_id, shared_tags=""):
        unique_tags = [f"{song_id}-{i}" for i in range(6 - len(shared_tags))]
        return song_id, f"title {song_id}", "band", sorted([*unique_tags, *shared_tags])

    # Tags absent from the first batch rank as the rarest, so these three form a hot signature.
    second_batch = [make_song(song_id, "!#$") for song_id in range(2_500, 6_000)]
    second_batch += [
        (6_000 + n, "cover", "band", [*make_song(n)[3], "live"]) for n in range(2_500)
    ]
    graph = StoredSongGraph(spark, str(tmp_path))
    original_grids = skew._grids
    grids = []

    def spy_grids(*args):
        grids.append(original_grids(*args))
        return grids[-1]

    with (
        settings(spark, NO_BROADCAST_CONF),
        patch.object(skew, "_grids", spy_grids),
        patch.object(skew, "_sampled_hashes", wraps=skew._sampled_hashes) as sample_spy,
        patch.object(pruning, "_summary", wraps=pruning._summary) as summary_spy,
    ):
        graph.add(frame(spark, map(make_song, range(2_500)), SONGS_SCHEMA), 0)
        graph.add(frame(spark, second_batch, SONGS_SCHEMA), 1)
    assert_rows_equal(
        graph.matches.read(), [(6_000 + n, 1, n, 6 / 7) for n in range(2_500)]
    )
    assert [grid is not None for grid in grids[:2]] == [False, True]
    assert ["signature"] not in [call.args[1] for call in sample_spy.call_args_list]
    assert summary_spy.call_count == 1


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([], []),
        ([(7, 3), (7, 3), (None, 90)], [None, 3, 7, 90]),
        ([(n, n + 5) for n in range(10, 3_000)], range(10, 3_005)),
        ([(n, None) for n in range(10, 3_000)], [None, *range(10, 3_000)]),
        ([(4, n) for n in range(10, 3_000)], range(4, 3_000)),
    ],
)
def test_keys_observed_during_write_prune_stored_rows(spark, links, expected):
    stored_df = frame(spark, [(key,) for key in (None, *range(4_000))], "id bigint")
    links_df = frame(spark, links, "src bigint, dst bigint")
    with settings(spark, NO_BROADCAST_CONF):
        written_df, pruned_df = pruning.materialize_and_prune(
            links_df, ["src", "dst"], stored_df, "id"
        )
    assert_rows_equal(written_df, links)
    assert_rows_equal(pruned_df, [(key,) for key in expected])
