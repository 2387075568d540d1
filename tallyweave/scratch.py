"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss and gives the optimizer accurate size
statistics, so that small intermediate results are broadcast and large ones are not.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
from collections.abc import Iterator
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweave.files import ManagedDirectory
from tallyweave.session import is_local
from tallyweave.sizing import is_expensive

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, ManagedDirectory] = {}
_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; it is optional in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a directory on shared storage, removed when its scope ends or the process exits."""
    parent = get_shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = ManagedDirectory(spark, parent, "tallyweave")
        atexit.register(_remove_at_exit, _run_folders[parent])
    folder = ManagedDirectory(spark, _run_folders[parent].path, label)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories that this thread created inside the block."""
    folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _remove_at_exit(folder: ManagedDirectory) -> None:
    with contextlib.suppress(Py4JError, ConnectionError):
        folder.remove()


@dataclass(frozen=True)
class StagedResult:
    """A materialized intermediate result, with metrics collected during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedDirectory

    def release(self) -> None:
        """Delete the staged files. Call only when `rows` will not be read again."""
        self.folder.remove()


def stage(rows: DataFrame, **metrics: Column) -> StagedResult:
    """Write `rows` to scratch storage, computing the `metrics` aggregates in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(
        observation, F.count("*").alias("_rows"), *metric_columns
    ).write.parquet(folder.path)
    observed_metrics = dict(observation.get)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    return StagedResult(
        staged_df, observed_metrics.pop("_rows"), observed_metrics, folder
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read it back, so later steps do not recompute it."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "stage").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless it is a simple scan that is already cheap to read twice."""
    return materialize(rows) if is_expensive(rows) else rows
