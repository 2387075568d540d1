"""Helpers for estimating DataFrame sizes and choosing parallelism and batch sizes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_MEBIBYTE = 2**20
_BYTES_PER_TASK = 256 * _MEBIBYTE
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|MapIn\w+|\w+EvalPython) ", re.MULTILINE
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input size that gives each shuffle partition `_BYTES_PER_TASK`."""
    return _BYTES_PER_TASK * get_shuffle_partitions(spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a stored table, inflated after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_expensive(df: DataFrame) -> bool:
    """Return whether the plan of `df` contains a join, aggregation, window or Python UDF."""
    return bool(
        _EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` if it is worth parsing in parallel but too small for one split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MEBIBYTE < estimate_size_bytes(df) < 2 * _MEBIBYTE * num_cores:
        return df.repartition(num_cores, key)
    return df
