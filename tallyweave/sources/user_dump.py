"""Parse users from a forum's XML dump, which has one `<row ... />` element per line.

All functions take a DataFrame of `line_no` and `line`. A dump may hold several concatenated
exports, so a user's last line takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.numbers import whole_number
from tallyweave.functions.times import utc_time_with_millis
from tallyweave.functions.xml import (
    get_attribute,
    to_attribute_map,
    extract_attribute_pairs,
    decode_entities,
)
from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.running import compute_running_totals
from tallyweave.scratch import materialize
from tallyweave.sources.validation import filter_valid_rows


def _get_attribute(name: str) -> Column:
    return get_attribute(col("pairs"), name)


def _with_attribute_pairs(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "pairs", evaluate_once(extract_attribute_pairs(col("line")))
    )


def parse_xml_rows(lines: DataFrame) -> DataFrame:
    """Parse each line into a map of all its raw `attributes`."""
    attributes = evaluate_once(to_attribute_map(col("pairs")))
    return _with_attribute_pairs(lines).select(
        "line_no", attributes.alias("attributes")
    )


def validate_user_lines(lines: DataFrame) -> DataFrame:
    """Add `id` and `reputation` to each line, plus a `problem` code if it is not a valid user."""
    raw_fields = struct(
        _get_attribute("Id").alias("id"), _get_attribute("Reputation").alias("score")
    )
    error_code = (
        when(size("pairs") == 0, "no_attributes")
        .when(coalesce("id", lit("")) == "", "no_id")
        .when(col("_fields.score").isNull(), "no_reputation")
        .when(col("reputation").isNull(), "bad_reputation")
    )
    return (
        _with_attribute_pairs(lines)
        .withColumn("_fields", evaluate_once(raw_fields))
        .withColumn("id", col("_fields.id"))
        .withColumn("reputation", whole_number(col("_fields.score"), "int"))
        .withColumn("problem", error_code)
        .drop("_fields")
    )


def user_lines(lines: DataFrame, strict: bool = False, **attributes: str) -> DataFrame:
    """Return `line_no`, `id` and `reputation` for valid user lines. Supports streaming input.

    Each extra keyword adds a column with the raw value of an attribute: `location="Location"`.
    If `strict`, a non-numeric score raises an error.
    """
    extra_cols = [
        _get_attribute(name).alias(column) for column, name in attributes.items()
    ]
    error_code = col("problem")
    error_message = when(
        error_code == "bad_reputation", format_string("bad score of user %s", "id")
    )
    valid_df = filter_valid_rows(
        validate_user_lines(lines), error_code.isNull(), error_message, strict
    )
    return valid_df.select("line_no", "id", "reputation", *extra_cols)


def get_latest_scores(lines: DataFrame) -> DataFrame:
    """Return `id` and `reputation` from each user's last line. Supports streaming input."""
    latest_reputation = max_by("reputation", "line_no").alias("reputation")
    return user_lines(lines).groupBy("id").agg(latest_reputation)


def get_scores_by_export(lines: DataFrame) -> DataFrame:
    """Return `export_no`, `id` and `reputation` from each user's last line in each export.

    A line that starts with an XML declaration begins a new export. Lines before the first
    declaration belong to export 0.
    """
    is_export_start = col("line").startswith("<?xml")
    flagged_df = materialize(
        validate_user_lines(lines)
        .filter(is_export_start | col("problem").isNull())
        .select(
            "line_no",
            "id",
            "reputation",
            "problem",
            is_export_start.cast("bigint").alias("export_no"),
        )
    )
    return (
        compute_running_totals(flagged_df, [], "line_no", {"export_no": F.sum})
        .filter(col("problem").isNull())
        .groupBy("export_no", "id")
        .agg(max_by("reputation", "line_no").alias("reputation"))
    )


def get_latest_users(lines: DataFrame, **attributes: str) -> DataFrame:
    """Return the latest record for each user, with the columns of `user_lines`."""
    return latest_per_key(user_lines(lines, **attributes), ["id"], "line_no")


def parse_typed_users(lines: DataFrame) -> DataFrame:
    """Return one typed row per user with decoded text. Invalid timestamps and counts are null."""
    parsers = {
        "display_name": ("DisplayName", decode_entities),
        "location": ("Location", decode_entities),
        "about_me": ("AboutMe", decode_entities),
        "created_at": ("CreationDate", utc_time_with_millis),
        "last_access_at": ("LastAccessDate", utc_time_with_millis),
        "views": ("Views", whole_number),
        "up_votes": ("UpVotes", whole_number),
        "down_votes": ("DownVotes", whole_number),
    }
    raw_df = get_latest_users(
        lines, **{column: name for column, (name, _) in parsers.items()}
    )
    typed_cols = [
        parse(col(column)).alias(column) for column, (_, parse) in parsers.items()
    ]
    return raw_df.select("id", "reputation", *typed_cols)
