"""Atomic writes of micro-batches to Parquet directories partitioned by batch id.

Each batch is written to a hidden directory and committed by renaming it. Writing an existing
batch id is a no-op, which makes micro-batch replays idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tallyweave import files

BATCH = "batch_id"

# Archive for superseded batches from earlier runs. Parquet readers skip it due to the underscore.
RETIRED = "_retired"

# How long to retain an obsolete batch directory so that in-flight reads can finish.
GRACE_SECONDS = 30 * 60


class Batches:
    """Manage the `batch_id=N` partition directories under a path. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: dict[int, files.ManagedDirectory] = {}
        self._unneeded_since: dict[int, float] = {}

    def __contains__(self, batch_id: int) -> bool:
        return files.exists(self._spark, self._folder(batch_id))

    def ids(self, before: int | None = None) -> list[int]:
        batch_ids = files.list_partition_values(self._spark, self._path, BATCH)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows`, projected and cast to the schema, unless the batch already exists."""
        if batch_id in self:
            # A stateful stream commits its state only after the whole batch has been consumed.
            rows.write.format("noop").mode("append").save()
            return
        typed_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        staging_folder = files.ManagedDirectory(self._spark, self._path, "_unfinished")
        rows.select(*typed_columns).write.parquet(staging_folder.path)
        staging_folder.publish(self._folder(batch_id))
        self._written[batch_id] = staging_folder

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` partition column."""
        schema = StructType([*self._schema, StructField(BATCH, LongType())])
        folders = [self._folder(batch_id) for batch_id in batch_ids]
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_columns).filter(lit(False))
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )

    def tidy_up(self, needed: Collection[int]) -> None:
        """Retire batches that are not in `needed` once their grace period has expired."""
        now = time.monotonic()
        for batch_id in set(self.ids()) - set(needed):
            if now - self._unneeded_since.setdefault(batch_id, now) >= GRACE_SECONDS:
                self.retire(batch_id)
                del self._unneeded_since[batch_id]

    def retire(self, batch_id: int) -> None:
        """Delete the batch if this instance wrote it; otherwise archive it under `RETIRED`."""
        if batch_id in self._written:
            self._written.pop(batch_id).remove()
        else:
            files.make_directory(self._spark, f"{self._path}/{RETIRED}")
            files.move(
                self._spark,
                self._folder(batch_id),
                f"{self._path}/{RETIRED}/{batch_id}",
            )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{BATCH}={batch_id}"
