"""Tests for output tables and scratch storage: batch replay, compaction, and cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyweave.operators.pruning import prune_by_hashes, prune_by_keys
from tallyweave.scratch import materialize, scratch_scope, get_shared_folder, stage
from tallyweave.sinks import batches
from tallyweave.sinks.tables import (
    AppendTable,
    IndexTable,
    KeyedTable,
    SnapshotTable,
    TotalsTable,
    VersionedTable,
    read_output,
    write_output,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    frame,
    count_spark_jobs,
    settings,
)

SCHEMA = "key string, value bigint"
CHANGES_SCHEMA = f"{SCHEMA}, _deleted boolean"


@pytest.fixture
def fold_often(monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD", 2)
    monkeypatch.setattr(batches, "GRACE_SECONDS", 0)


def list_batch_ids(folder: Path) -> list[int]:
    return sorted(int(entry.name.split("=")[1]) for entry in folder.glob("batch_id=*"))


def test_upserts_replace_and_delete_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert_rows_equal(read_output(spark, str(tmp_path)), [])
    table.upsert(frame(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA), 0)
    table.upsert(
        frame(
            spark,
            [("a", None, False), ("b", 2, True), (None, 4, False)],
            CHANGES_SCHEMA,
        ),
        1,
    )
    table.upsert(frame(spark, [("replayed", 9)], SCHEMA), 1)

    assert_rows_equal(read_output(spark, str(tmp_path)), [("a", None), (None, 4)])
    assert_rows_equal(table.read(before=1), [("a", 1), ("b", 2), (None, 3)])
    assert_rows_equal(
        table.read(matching=frame(spark, [(None,), ("b",)], "key string")), [(None, 4)]
    )
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.upsert(frame(spark, [], SCHEMA), 0)


def test_compaction_preserves_totals_and_deletes_only_current_run_folders(
    spark, tmp_path, fold_often
):
    increment_df = frame(spark, [("a", 1)], SCHEMA)
    previous_run_table = TotalsTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (-1, 0):
        previous_run_table.upsert(increment_df, batch_id)
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (1, 2, 3, 4, 4, 5, 6):
        table.upsert(increment_df, batch_id)
        assert_rows_equal(table.read(), [("a", batch_id + 2)])
    assert_rows_equal(table.read(before=6), [("a", 7)])
    assert list_batch_ids(tmp_path / "changes") == [-1, 6]
    retired_dir = tmp_path / "changes" / batches.RETIRED
    assert [folder.name for folder in retired_dir.iterdir()] == ["0"]
    assert list_batch_ids(tmp_path / "folded") == [3, 5]


def test_index_compaction_preserves_all_rows_and_reduces_folder_count(
    spark, tmp_path, fold_often
):
    table = IndexTable(spark, str(tmp_path), SCHEMA, ["key"])
    rows_by_batch = [[("a", 1), ("a", 1), (None, batch_id)] for batch_id in range(9)]
    for batch_id in (*range(9), 8):
        table.upsert(frame(spark, rows_by_batch[batch_id], SCHEMA), batch_id)
    assert_rows_equal(read_output(spark, str(tmp_path)), sum(rows_by_batch, []))
    assert_rows_equal(table.read(before=8), sum(rows_by_batch[:8], []))
    assert_rows_equal(table.read_batch(8), rows_by_batch[8])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_key_lookup_scan_size_does_not_grow_with_table_size(spark, tmp_path):
    def count_scanned_rows(num_rows):
        table = KeyedTable(
            spark, f"{tmp_path}/{num_rows}", "key bigint, value bigint", ["key"]
        )
        table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "id AS key", "-id AS value"
            )
        )
        matched_df = table.read(
            matching=spark.range(num_rows - 10, num_rows + 10).toDF("key")
        )
        assert len(matched_df.collect()) == 10
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert 10 <= count_scanned_rows(2_000_000) <= count_scanned_rows(20_000)


@pytest.mark.parametrize("wanted", [0, 3, 2_000])
def test_prune_by_keys_keeps_all_requested_keys_including_null(spark, wanted):
    stored_df = spark.range(9_000).selectExpr("nullif(id, 100) AS key")
    keys_df = spark.range(100, 100 + wanted).selectExpr("nullif(id, 100) AS key")
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(prune_by_keys(stored_df, keys_df), keys_df.collect())


def test_prune_by_keys_computes_all_column_ranges_in_one_job(spark):
    stored_df = spark.range(9_000).selectExpr("id AS key", "nullif(-id, -100) AS other")
    keys_df = stored_df.filter("key BETWEEN 100 AND 5000")
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert count_spark_jobs(spark, lambda: prune_by_keys(stored_df, keys_df)) == 1
        assert_rows_equal(prune_by_keys(stored_df, keys_df), keys_df.collect())


@pytest.mark.parametrize(("distinct", "kept"), [(3, 3), (5_000, 9_000)])
def test_prune_by_hashes_filters_only_at_low_cardinality(spark, distinct, kept):
    stored_df = spark.range(9_000).selectExpr("IF(id > 0, xxhash64(id), NULL) AS hash")
    ids_df = spark.range(5_000).selectExpr(f"id % {distinct} AS id")
    with settings(spark, LARGE_INPUT_CONF):
        pruned_df = prune_by_hashes(
            stored_df, ids_df.selectExpr("IF(id > 0, xxhash64(id), NULL) AS hash")
        )
        assert_rows_equal(pruned_df, stored_df.take(kept))


def test_tombstone_in_small_compacted_batch_masks_row_in_larger_one(
    spark, tmp_path, fold_often
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, key in enumerate("abbbabb"):
        table.upsert(frame(spark, [(key, batch_id, batch_id == 4)], CHANGES_SCHEMA))
    assert_rows_equal(table.read(), [("b", 6)])


def test_replaced_snapshots_are_retained_for_grace_period(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for value in range(3):
        table.replace(frame(spark, [("a", value)], SCHEMA))
    assert list_batch_ids(tmp_path) == [0, 1, 2]
    monkeypatch.setattr(batches, "GRACE_SECONDS", 0)
    table.replace(frame(spark, [("a", 3)], SCHEMA))
    assert list_batch_ids(tmp_path) == [2, 3]


def test_tombstone_survives_compaction_and_newer_versions(spark, tmp_path, fold_often):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], version="value")
    for row in [
        ("a", 1, True),
        ("b", 5, False),
        ("b", 3, False),
        ("c", 1, False),
        ("a", 9, False),
    ]:
        table.upsert(frame(spark, [row], CHANGES_SCHEMA))
    assert_rows_equal(read_output(spark, str(tmp_path)), [("b", 5), ("c", 1)])


def test_failed_write_is_not_visible_to_plain_parquet_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(frame(spark, [("a", 1)], SCHEMA), 0)
    with pytest.raises(Exception, match="simulated failure"):
        table.append(
            spark.sql("SELECT raise_error('simulated failure') key, 1 value"), 1
        )
    table.append(frame(spark, [("b", 2)], SCHEMA), 1)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("a", 1, 0), ("b", 2, 1)])


def test_write_output_overwrites_data_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    write_output(frame(spark, [("old", 1)], SCHEMA), str(tmp_path))
    write_output(frame(spark, [("new", 2)], SCHEMA), str(tmp_path))
    assert_rows_equal(read_output(spark, str(tmp_path)), [("new", 2)])
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(ValueError, match="holds"):
        write_output(spark.range(1), str(tmp_path))


def test_scratch_data_is_stored_in_checkpoint_dir_until_released(spark, tmp_path):
    def count_staging_dirs() -> int:
        return len(list(tmp_path.glob("*/stage-*")))

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            staged = stage(spark.range(5), total=F.sum("id"))
            with scratch_scope():
                materialize(staged.rows)
                assert count_staging_dirs() == 2
    assert (staged.count, staged.metrics, count_staging_dirs()) == (5, {"total": 10}, 1)
    staged.release()
    assert count_staging_dirs() == 0


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
