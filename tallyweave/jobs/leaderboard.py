"""Leaderboards and exports of the users in an XML dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.binary import (
    bytes_to_int,
    bytes_to_text,
    int_to_bytes,
    text_to_bytes,
)
from tallyweave.functions.numbers import whole_number
from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.ranking import take_ordered, top_k, top_k_per_group
from tallyweave.scratch import materialize, scratch_scope
from tallyweave.sinks.cells import (
    CELL_KEY,
    CELL_SCHEMA,
    from_cells,
    to_cells,
    write_cells,
)
from tallyweave.sinks.store import KeyedStore
from tallyweave.sinks.tables import KeyedTable, SnapshotTable
from tallyweave.sources.user_dump import get_latest_scores, get_scores_by_export
from tallyweave.streaming.runner import for_each_batch

LEADERBOARD_SIZE = 10
COLUMN_FAMILY = "info"


def leaderboard_ordering() -> list[Column]:
    """Return the sort order: reputation descending, then numeric id, then id as a string."""
    return [desc("reputation"), whole_number(col("id")).asc_nulls_last(), asc("id")]


def users_to_cells(users_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert users to `info:id` and `info:reputation` cells, keyed by user id."""
    user_id = text_to_bytes(col("id"))
    values = {"id": user_id, "reputation": int_to_bytes(col("reputation"))}
    return to_cells(users_df, user_id, COLUMN_FAMILY, values, *passthrough_cols)


def users_from_cells(cells_df: DataFrame) -> DataFrame:
    """Convert cells back to user rows; the inverse of `users_to_cells`."""
    return from_cells(cells_df, COLUMN_FAMILY, ["id", "reputation"]).select(
        bytes_to_text(col("id")).alias("id"),
        bytes_to_int(col("reputation")).alias("reputation"),
    )


def export_leaderboard(
    lines: DataFrame, output: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Write the top `k` users as cells to the `topten` table and return its ranked contents."""
    top_users_df = take_ordered(get_latest_scores(lines), leaderboard_ordering(), k)
    stored_cells_df = write_cells(users_to_cells(top_users_df), f"{output}/topten")
    return top_k(users_from_cells(stored_cells_df), leaderboard_ordering(), k)


def export_user_cells(lines: DataFrame, output: str) -> DataFrame:
    """Write all users as cells to the `user_cells` table and return the stored cells."""
    return write_cells(users_to_cells(get_latest_scores(lines)), f"{output}/user_cells")


@scratch_scope()
def sync_cell_store(
    lines: DataFrame, store: KeyedStore, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Upsert each export's users into `users` and its top `k` users into `topten`, as cells.

    Exports are applied in order and never delete rows, so former top users remain in `topten`.
    Only the latest version of each cell is written, along with its `export_no`. Returns the
    stored cells with their `table_name`.
    """
    scores_df = materialize(get_scores_by_export(lines))
    top_users_df = top_k_per_group(scores_df, ["export_no"], leaderboard_ordering(), k)

    def upsert_cells(table_name: str, users_df: DataFrame) -> DataFrame:
        table = store.table(
            lines.sparkSession, table_name, f"{CELL_SCHEMA}, export_no bigint", CELL_KEY
        )
        table.upsert(
            users_to_cells(latest_per_key(users_df, ["id"], "export_no"), "export_no")
        )
        return table.read().withColumn("table_name", lit(table_name))

    return upsert_cells("users", scores_df).unionByName(
        upsert_cells("topten", top_users_df)
    )


def start_live_leaderboard(
    lines: DataFrame,
    output: str,
    k: int = LEADERBOARD_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top `k` users in the `leaders` table and each user's latest score in `scores`.

    If no leader's score decreases, only the previous leaders and the users in the micro-batch
    need ranking. Otherwise any user could enter the top `k`, so all scores are re-ranked.
    """
    spark = lines.sparkSession
    updates_df = get_latest_scores(lines)
    scores_table = KeyedTable(spark, f"{output}/scores", updates_df.schema, key=["id"])
    leaders_table = SnapshotTable(
        spark, f"{output}/leaders", "rank int, id string, reputation int"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.upsert(batch_df, batch_id)
        changed_df = scores_table.read_batch(batch_id)
        prev_leaders_df = leaders_table.read(before=batch_id).drop("rank")
        leader_changes_df = changed_df.join(
            prev_leaders_df.withColumnRenamed("reputation", "was"), "id"
        )
        if leader_changes_df.filter(col("reputation") < col("was")).isEmpty():
            combined_df = take_ordered(
                changed_df, leaderboard_ordering(), k
            ).unionByName(prev_leaders_df)
            candidates_df = combined_df.groupBy("id").agg(
                F.max("reputation").alias("reputation")
            )
        else:
            candidates_df = scores_table.read(before=batch_id + 1)
        leaders_table.replace(top_k(candidates_df, leaderboard_ordering(), k), batch_id)

    return for_each_batch(
        updates_df, process_batch, leaders_table.path, interval, mode="update"
    )
