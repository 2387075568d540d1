"""Preview the first rows of each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyweave.operators.ranking import top_k

PREVIEW_ROWS = 10


def get_preview_rows(
    batch_df: DataFrame, order_by: str = "seq", limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` rows by `order_by` (default: arrival), with a 1-based `row_no`."""
    return top_k(batch_df, [order_by], limit).withColumnRenamed("rank", "row_no")


def show_preview(
    preview_df: DataFrame, batch_id: int, *projections: Sequence[str]
) -> None:
    """Print `get_preview_rows` output untruncated, once per column list in `projections`."""
    rows = sorted(preview_df.collect(), key=lambda row: row["row_no"])
    for columns in projections if rows else ():
        print(f"Batch {batch_id}: {', '.join(columns)}")
        for row in rows:
            print(tuple(row[column] for column in columns))
