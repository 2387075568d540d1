"""Parsers for the three files of a tagged song catalogue, each given as `line_no` and `line`.

Records are deduplicated by id, keeping the last well-formed line. Malformed lines are dropped, or
raise an error if `strict` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.numbers import numeric_id
from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.skew import lookup_join
from tallyweave.sources.lines import read_lines, scan_lines
from tallyweave.sources.validation import filter_valid_rows

NO_TAGS_MARKER = "#"


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated id, title and artist. `id` is null for a malformed line.

    There is no quoting or trimming. The title may be empty, the artist may not.
    """
    song_id, title, artist = (get("fields", index) for index in range(3))
    return lines.withColumn("fields", evaluate_once(split("line", "\t", 4))).select(
        "line_no",
        when(artist != "", numeric_id(song_id)).alias("id"),
        title.alias("title"),
        artist.alias("artist"),
    )


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Parse `id, name` lines, splitting at the first comma. `id` is null for a malformed line."""
    tag_id, name = (trim(get("fields", index)) for index in range(2))
    return lines.withColumn("fields", evaluate_once(split("line", ",", 2))).select(
        "line_no", when(name != "", numeric_id(tag_id)).alias("id"), name.alias("name")
    )


def _get_latest_valid_records(parsed_df: DataFrame, strict: bool) -> DataFrame:
    error_message = concat(lit("malformed line "), col("line_no").cast("string"))
    valid_df = filter_valid_rows(
        parsed_df, col("id").isNotNull(), error_message, strict
    )
    return latest_per_key(valid_df, ["id"], "line_no").drop("line_no")


def catalogue(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the `id`, `title` and `artist` of every song."""
    return _get_latest_valid_records(parse_catalogue_lines(lines), strict)


def dictionary(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the `tag_id` and `name` of every tag."""
    return _get_latest_valid_records(
        parse_dictionary_lines(lines), strict
    ).withColumnRenamed("id", "tag_id")


def tokenize_tag_line(line: Column) -> Column:
    """Split a line of the tag file on spaces, dropping empty tokens."""
    return array_remove(split(line, " "), "")


def parse_tag_id_sets(lines: DataFrame) -> DataFrame:
    """Parse each line into a song `id` (the line number) and its sorted distinct `tag_ids`."""
    id_tokens = regexp_extract_all("line", lit("(?<![^ ])[0-9]{1,18}(?![^ ])"), 0)
    tag_ids = sort_array(array_distinct(id_tokens.cast("array<bigint>")))
    return lines.select(
        col("line_no").alias("id"), evaluate_once(tag_ids).alias("tag_ids")
    )


def encode_tag_names(tag_dictionary: DataFrame) -> DataFrame:
    """Replace each name in the dictionary with its lowest tag id, which is cheaper to compare."""
    return tag_dictionary.withColumn("name", _tag_code())


def _tag_code() -> Column:
    return F.min("tag_id").over(Window.partitionBy("name"))


def resolve_tag_names(
    tag_file_lines: DataFrame, tag_dictionary: DataFrame
) -> DataFrame:
    """Return the sorted distinct `tags` of every song `id` that has a tag in `tag_dictionary`.

    The short raw lines are shuffled up front, so that both the aggregation here and a later join
    to the catalogue can reuse their partitioning.
    """
    tag_ids_df = parse_tag_id_sets(tag_file_lines.repartition("line_no"))
    joined_df = lookup_join(
        tag_ids_df.select("id", explode("tag_ids").alias("tag_id")),
        tag_dictionary,
        "tag_id",
    )
    return joined_df.groupBy("id").agg(sort_array(collect_set("name")).alias("tags"))


def with_tags(
    songs: DataFrame, tag_file_lines: DataFrame, tag_dictionary: DataFrame
) -> DataFrame:
    """Add a `tags` array of names from `tag_dictionary` to every song, empty if it is untagged."""
    empty_tags = array().cast(ArrayType(tag_dictionary.schema["name"].dataType))
    tagged_df = songs.join(
        resolve_tag_names(tag_file_lines, tag_dictionary), "id", "left"
    )
    return tagged_df.withColumn("tags", coalesce("tags", empty_tags))


def with_tags_and_codes(
    songs: DataFrame, tag_file_lines: DataFrame, tag_dictionary: DataFrame
) -> DataFrame:
    """Add `tags` as in `with_tags`, plus the `codes` that `encode_tag_names` assigns to them."""
    dictionary_with_codes = tag_dictionary.withColumn(
        "name", struct("name", _tag_code().alias("code"))
    )
    tagged_df = with_tags(songs, tag_file_lines, dictionary_with_codes)
    return tagged_df.withColumns({"tags": col("tags.name"), "codes": col("tags.code")})


def read_tagged_songs(
    spark: SparkSession, catalogue_path: str, tag_file_path: str, dictionary_path: str
) -> DataFrame:
    """Read the three files and return the `id`, `title`, `artist` and `tags` of every song."""
    return with_tags(
        catalogue(scan_lines(spark, catalogue_path)),
        read_lines(spark, tag_file_path),
        dictionary(scan_lines(spark, dictionary_path)),
    )
