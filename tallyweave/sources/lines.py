"""Read text files as DataFrames of `line_no` and `line`.

The files of a directory are ordered by name. Splits are read in parallel, and results do not depend
on split boundaries. A path that ends in `.parquet` holds lines that are already numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tallyweave.operators.ranking import number_rows
from tallyweave.sizing import repartition_for_parallelism
from tallyweave.sources.tables import LINE_SCHEMA, is_parquet

_FILE_SPLIT_COLS = ("_metadata.file_path", "_metadata.file_block_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines numbered from 0. Numbering text input materializes it to scratch storage once."""
    if is_parquet(path):
        return repartition_for_parallelism(
            spark.read.schema(LINE_SCHEMA).parquet(path), "line_no"
        )
    return number_rows(
        spark.read.text(path), struct(*_FILE_SPLIT_COLS), "line_no"
    ).toDF("line_no", "line")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in a single lazy pass, for jobs that only need their relative order.

    For text input, `line_no` is a struct that sorts in line order rather than an integer.
    """
    if is_parquet(path):
        return read_lines(spark, path)
    position = struct(*_FILE_SPLIT_COLS, monotonically_increasing_id().alias("row"))
    return spark.read.text(path).select(
        position.alias("line_no"), col("value").alias("line")
    )
