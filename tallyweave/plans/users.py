"""Queries over the XML user dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from tallyweave.jobs import leaderboard
from tallyweave.jobs.leaderboard import LEADERBOARD_SIZE, leaderboard_ordering
from tallyweave.jobs.user_table import load_user_export
from tallyweave.operators import ranking
from tallyweave.operators.skew import lookup_join
from tallyweave.plans.backfill import backfill_in_order
from tallyweave.scratch import create_scratch_folder, stage
from tallyweave.sinks.store import KeyedStore
from tallyweave.sources import user_dump
from tallyweave.sources.lines import read_lines
from tallyweave.sources.tables import table_path


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "user_dump"))


def _hex_cell_columns() -> list[Column | str]:
    row_key, value = (F.hex(name).alias(f"{name}_hex") for name in ("row_key", "value"))
    return [row_key, "family", "qualifier", value]


def user_dump_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per raw XML attribute, regardless of attribute name."""
    parsed_lines = user_dump.parse_xml_rows(_read_dump_lines(spark, data_dir))
    return parsed_lines.select(
        "line_no", explode("attributes").alias("attr_name", "attr_value")
    )


def required_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and reputation of every line that has both, including superseded lines."""
    return user_dump.user_lines(_read_dump_lines(spark, data_dir))


def user_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by status: current, superseded, or the reason for rejection."""
    problem = col("problem")
    line_count = col("lines")
    first_line_no = col("first")
    line_stats = (
        user_dump.validate_user_lines(_read_dump_lines(spark, data_dir))
        .groupBy(problem, when(problem.isNull(), col("id")))
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    status_schema = "array<struct<status: string, lines: bigint, first: bigint>>"
    rejected_statuses = array(struct(problem, line_count, first_line_no)).cast(
        status_schema
    )
    valid_statuses = concat(
        array(struct(lit("current"), lit(1), "last")).cast(status_schema),
        array(struct(lit("superseded"), line_count - 1, first_line_no)).cast(
            status_schema
        ),
    )
    return (
        line_stats.select(
            inline(when(problem.isNull(), valid_statuses).otherwise(rejected_statuses))
        )
        .filter(line_count > 0)
        .groupBy("status")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.min(first_line_no).alias("first_line_no"),
        )
    )


def user_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into the typed user table and return the latest row for each user."""
    return load_user_export(
        _read_dump_lines(spark, data_dir), create_scratch_folder(spark, "users").path
    )


def user_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users as wide-column cells and return them with binary columns hex-encoded."""
    output_path = create_scratch_folder(spark, "user_cells").path
    return leaderboard.export_user_cells(
        _read_dump_lines(spark, data_dir), output_path
    ).select(*_hex_cell_columns())


def cell_store_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export's users and top ten into a keyed store in order; return its cells."""
    store = KeyedStore(create_scratch_folder(spark, "store").path)
    cells = leaderboard.sync_cell_store(_read_dump_lines(spark, data_dir), store)
    return cells.select("table_name", *_hex_cell_columns(), "export_no")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by reputation, with their latest display name and line number."""
    users = user_dump.get_latest_users(
        _read_dump_lines(spark, data_dir), display_name="DisplayName"
    )
    return ranking.top_k(users, leaderboard_ordering(), LEADERBOARD_SIZE)


def leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top ten users by reputation as wide-column cells and read them back."""
    output_path = create_scratch_folder(spark, "leaderboard").path
    return leaderboard.export_leaderboard(
        _read_dump_lines(spark, data_dir), output_path
    )


def leaderboard_distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct scores, each with the user id from its latest line."""
    lines = user_dump.user_lines(_read_dump_lines(spark, data_dir))
    top_scores = ranking.top_k_distinct_scores(
        lines, "reputation", "line_no", LEADERBOARD_SIZE
    )
    return top_scores.select("rank", "id", "reputation")


def leaderboard_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per location, after trimming and lowercasing locations."""
    users_with_location = (
        user_dump.get_latest_users(
            _read_dump_lines(spark, data_dir), location="Location"
        )
        .withColumn("location", lower(trim("location")))
        .filter(col("location") != "")
    )
    top_users = ranking.top_k_per_group(
        users_with_location, ["location"], leaderboard_ordering(), LEADERBOARD_SIZE
    )
    return top_users.select("location", "rank", "id", "reputation")


def live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump and return the stored top ten; updates may raise or lower scores."""
    lines = _read_dump_lines(spark, data_dir)
    return backfill_in_order(
        leaderboard.start_live_leaderboard, lines, "line_no", "leaders"
    )


def reputation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unique rank, rank with ties, and fraction of users scoring lower."""
    staged_users = stage(user_dump.get_latest_scores(_read_dump_lines(spark, data_dir)))
    ranked_users = ranking.rank_all(staged_users.rows, leaderboard_ordering())
    score_stats = ranked_users.groupBy("reputation").agg(
        F.min("rank").alias("shared_rank"),
        try_divide(staged_users.count - F.max("rank"), lit(staged_users.count)).alias(
            "share_below"
        ),
    )
    return lookup_join(
        ranked_users, stage(score_stats).rows, "reputation", keys_like=staged_users.rows
    ).select("id", "reputation", "rank", "shared_rank", "share_below")
