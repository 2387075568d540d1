"""Schemas and readers for input tables, each a `<name>.parquet` file or directory in `data_dir`."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave import files
from tallyweave.sizing import get_target_batch_bytes

LINE_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "user_dump": LINE_SCHEMA,
    "kv_messages": (
        "seq bigint, topic string, shard_no int, log_offset bigint, sent_at timestamp_ltz,"
        " msg_key string, msg_value string"
    ),
    "posts": (
        "seq bigint, received_at timestamp_ltz, post_id bigint, author_id bigint,"
        " created_at timestamp_ltz, text string, lang string,"
        " place struct<country: string, town: string>"
    ),
    "post_feed": "seq bigint, line string",
    "sentiment_lexicon": "word string, weight int",
    "rated_sentences": "sentence_id bigint, text string, cls int, fold string",
    "members": "member_id bigint, name string, age int",
    "like_edges": "src_id bigint, dst_id bigint, likes int",
    "song_lines": LINE_SCHEMA,
    "song_tag_lines": LINE_SCHEMA,
    "tag_lines": LINE_SCHEMA,
    "post_trees": "post_id bigint, tree string",
    "tree_words": "word string, vector array<double>",
    "tree_weights": "weight_id bigint, layer string, out_no int, i int, j int, weight double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at any path with the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and newly arriving files at `path`.

    `options` are passed to the file source. Unless they set their own rate limit, a backlog is
    processed in micro-batches that are sized to the cluster.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file to a glob.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, "{" + file_name + "}")
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(get_target_batch_bytes(spark)))
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def stream_with_schema(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files at any path with the declared schema of table `name`."""
    return stream_files(spark, path, SCHEMAS[name], file_format, **options)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, for jobs whose result does not depend on arrival order."""
    return stream_with_schema(spark, table_path(data_dir, name), name)
