"""Parquet tables with idempotent writes, safe for job reruns and micro-batch replays.

Plain Parquet has no merge, so every write adds a numbered batch, and the table type determines how
batches are merged on read. Passing `before` reads the table as it was just before that batch.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyweave import files
from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.pruning import cluster_by_key, prune_by_keys
from tallyweave.sinks.batches import BATCH, Batches

DELETED_COL = "_deleted"

_METADATA_FILE = "_table.json"


class Table:
    """A table directory. Opening it creates it if missing, or else validates its metadata."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, **properties
    ) -> None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.path = path
        self.schema = schema.toNullable()
        metadata = {
            "kind": type(self).__name__,
            "schema": self.schema.toDDL(),
            **properties,
        }
        stored_metadata = _read_metadata(spark, path)
        if stored_metadata is None:
            files.write_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata))
        elif stored_metadata != metadata:
            raise ValueError(f"{path} holds {stored_metadata}, not {metadata}")


class AppendTable(Table):
    """An append-only table that any Parquet reader can read.

    Batches are never compacted, since a streaming reader would treat compacted files as new rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._batches = Batches(spark, path, self.schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._batches.add(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        return self._batches.read(self._batches.ids(before)).drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._batches.read([batch_id]).drop(BATCH)


class SnapshotTable(Table):
    """A table that is fully overwritten on each write. Readers see the latest complete version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._versions = Batches(spark, path, self.schema)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        batch_id = _resolve_batch_id(self.path, self._versions, batch_id)
        self._versions.add(batch_id, df)
        # Retain the previous version, which is needed if this batch is replayed.
        self._versions.tidy_up(needed=self._versions.ids()[-2:])

    def keep_only_newest(self) -> None:
        """Expire all earlier versions, so that any Parquet reader can read the directory."""
        for batch_id in self._versions.ids()[:-1]:
            self._versions.retire(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self._versions.read(self._versions.ids(before)[-1:]).drop(BATCH)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where later batches replace or delete rows.

    An upsert writes only the changed rows. To keep reads fast, every `FOLD` batches are compacted
    into one, every `FOLD` of those are compacted again, and so on. A row is thus rewritten only a
    logarithmic number of times, however large the table grows. Files are sorted by key, so that
    looking up a few keys reads only a few Parquet pages.
    """

    FOLD = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        **properties,
    ) -> None:
        super().__init__(spark, path, schema, key=list(key), **properties)
        self.key = list(key)
        storage_schema = StructType(
            [*self.schema, StructField(DELETED_COL, BooleanType())]
        )
        self._changes = Batches(spark, f"{path}/changes", storage_schema)
        self._folds = Batches(spark, f"{path}/folded", storage_schema)

    def is_new(self) -> bool:
        """Return whether nothing has been upserted yet."""
        return not self._changes.ids()

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert at most one row per key. A true `DELETED_COL`, if present, deletes the key."""
        batch_id = _resolve_batch_id(self.path, self._changes, batch_id)
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, lit(False))
        self._changes.add(batch_id, df.sortWithinPartitions(*self.key))
        if (
            batch_id > 0
            and batch_id % self.FOLD == 0
            and batch_id - 1 not in self._folds
        ):
            self._fold(last=batch_id - 1)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        scan_filter: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, semi-joined to `matching` if it is given.

        The columns of `matching` must be key columns, and the join is null-safe. `scan_filter` is
        applied before merging, so once a key's row passes it, all its later versions must too.
        """
        compacted_ids, change_ids = self._parts(before)
        df = self._read_parts(compacted_ids, change_ids)
        if scan_filter is not None:
            df = df.filter(scan_filter)
        if matching is not None:
            df = prune_by_keys(df, matching)
            keys_df = matching.toDF(
                *(f"_wanted_{name}" for name in matching.columns)
            ).distinct()
            conditions = (
                col(name).eqNullSafe(col(f"_wanted_{name}"))
                for name in matching.columns
            )
            df = df.join(keys_df, reduce(operator.and_, conditions), "left_semi")
        if len(compacted_ids) + len(change_ids) > 1:
            df = self._merge(df)
        return df.filter(~col(DELETED_COL)).select(*self.schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by `batch_id`, which must be the latest batch."""
        return (
            self._changes.read([batch_id])
            .filter(~col(DELETED_COL))
            .select(*self.schema.names)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, BATCH)

    def _span(self, last: int) -> range:
        """Return the batch range of the compaction ending at `last`, sized to a power of `FOLD`."""
        length = self.FOLD
        while (last + 1) % (length * self.FOLD) == 0:
            length *= self.FOLD
        return range(last + 1 - length, last + 1)

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the compacted and uncompacted ids that together cover each batch exactly once."""
        spans: list[range] = []
        for last in reversed(self._folds.ids(before)):
            if not spans or last < spans[-1].start:
                spans.append(self._span(last))
        change_ids = [
            n for n in self._changes.ids(before) if not any(n in span for span in spans)
        ]
        return [span[-1] for span in spans], change_ids

    def _read_parts(self, compacted_ids: list[int], change_ids: list[int]) -> DataFrame:
        changes_df = self._changes.read(change_ids)
        return (
            changes_df.union(self._folds.read(compacted_ids))
            if compacted_ids
            else changes_df
        )

    def _fold(self, last: int) -> None:
        span = self._span(last)
        ids_in_span = (
            [n for n in ids if n in span] for ids in self._parts(before=span.stop)
        )
        self._folds.add(
            last, cluster_by_key(self._merge(self._read_parts(*ids_in_span)), self.key)
        )
        compacted_ids, change_ids = self._parts()
        self._folds.tidy_up(needed=compacted_ids)
        self._changes.tidy_up(needed=change_ids)


class TotalsTable(KeyedTable):
    """A table with one row of counters per key, where an upsert increments the stored values."""

    def _merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*sum_exprs).withColumn(DELETED_COL, lit(False))


class VersionedTable(KeyedTable):
    """A table that keeps the row with the highest `version` per key. Deletes are permanent.

    The contents do not depend on the order in which rows arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: str,
    ) -> None:
        super().__init__(spark, path, schema, key, version=version)
        self.version = version

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, struct(DELETED_COL, self.version))


class IndexTable(KeyedTable):
    """A table with any number of rows per key, where an upsert appends to the stored rows.

    Unlike an `AppendTable` it is compacted, so a lookup opens few files after many batches. Files
    are sorted by `leading_sort_cols` before the key, so a filter on those columns skips pages too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        leading_sort_cols: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, key)
        # Rows are never merged, so the key only sets the sort order, which may differ across files.
        self.key = [*leading_sort_cols, *key]

    def starts_with(self, batch_id: int) -> bool:
        """Return whether no batch before `batch_id` has been upserted."""
        return not any(self._parts(before=batch_id))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df


_TABLE_TYPES = {
    table_cls.__name__: table_cls
    for table_cls in (
        AppendTable,
        SnapshotTable,
        KeyedTable,
        TotalsTable,
        VersionedTable,
        IndexTable,
    )
}


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a job's output table, whatever its type."""
    metadata = _read_metadata(spark, path)
    if metadata is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return _TABLE_TYPES[metadata.pop("kind")](spark, path, **metadata).read()


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, expire older versions and return the stored rows."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    table.keep_only_newest()
    return table.read()


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    metadata_path = f"{path}/{_METADATA_FILE}"
    return (
        json.loads(files.read_text(spark, metadata_path))
        if files.exists(spark, metadata_path)
        else None
    )


def _resolve_batch_id(path: str, batches: Batches, batch_id: int | None) -> int:
    """Return the batch id to write. Only the latest batch can be replayed; an older id raises."""
    latest_id = max(batches.ids(), default=-1)
    if batch_id is not None and batch_id < latest_id:
        raise ValueError(
            f"{path} is at batch {latest_id} and cannot take batch {batch_id}"
        )
    return latest_id + 1 if batch_id is None else batch_id
