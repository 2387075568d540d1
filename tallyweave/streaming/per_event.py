"""Stateful streams that emit one row per event from the running state of its key.

Spark's built-in stateful functions send all of a key's rows in a micro-batch to one task, in no
particular order. These helpers instead run the batch operators, which sort and split hot keys, on
each micro-batch, and persist one row of state per key in a table between batches. Batches must
arrive in ascending `order_col` order, and an event with a null `order_col` fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyweave.operators.running import compute_running_totals
from tallyweave.operators.stateful import StatefulStep, map_with_state
from tallyweave.sinks.tables import AppendTable, KeyedTable, TotalsTable
from tallyweave.streaming.runner import cached, for_each_batch


def _require_order_value(events: DataFrame, order_col: str) -> DataFrame:
    null_order_error = raise_error(
        f"an event without {order_col} has no place in its key's history"
    )
    return events.filter(coalesce(order_col, null_order_error).isNotNull())


def update_running_totals(
    batch_df: DataFrame, batch_id: int, totals: TotalsTable, order_col: str
) -> DataFrame:
    """Add a batch to `totals`, and return its rows with each counter as a running total."""
    counter_cols = [name for name in totals.schema.names if name not in totals.key]
    sum_exprs = [F.sum(name).alias(name) for name in counter_cols]
    increments_df = (
        _require_order_value(batch_df, order_col).groupBy(*totals.key).agg(*sum_exprs)
    )
    totals.upsert(increments_df, batch_id)
    initial_totals_df = totals.read(
        before=batch_id, matching=totals.read_batch(batch_id).select(*totals.key)
    )
    return compute_running_totals(
        batch_df,
        totals.key,
        order_col,
        dict.fromkeys(counter_cols, F.sum),
        initial_totals_df,
    )


def start_map_with_state(
    stream_df: DataFrame,
    key: Sequence[str],
    order_col: str,
    step: StatefulStep,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the outputs of `step` to the `events` table, storing per-key state in `state`."""
    spark = stream_df.sparkSession
    event_schema = StructType(
        [*stream_df.select(order_col, *key).schema, *step.output_fields()]
    )
    state_schema = StructType([*stream_df.select(*key).schema, *step.state_fields()])
    events_table = AppendTable(spark, f"{output}/events", event_schema)
    state_table = KeyedTable(spark, f"{output}/state", state_schema, key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            initial_state_df = state_table.read(
                before=batch_id, matching=batch_df.select(*key)
            )
            result = map_with_state(batch_df, key, order_col, step, initial_state_df)
            events_table.append(result.outputs, batch_id)
            state_table.upsert(result.closing, batch_id)

    input_df = _require_order_value(stream_df, order_col).select(
        *key, order_col, *step.inputs
    )
    return for_each_batch(input_df, process_batch, events_table.path, interval)
