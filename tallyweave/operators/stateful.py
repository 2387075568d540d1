"""Apply a user-defined, order-dependent function to each row, maintaining state per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyweave.operators.groups import flat_map_sorted_groups
from tallyweave.operators.running import BLOCK, with_order_blocks
from tallyweave.scratch import materialize

State = tuple
ApplyFn = Callable[..., tuple[State, Sequence]]

_STATE_COL = "_state"
_START_COL = "_start"


@dataclass(frozen=True)
class StatefulStep:
    """Defines how a slice of consecutive rows updates the state of their key.

    `apply(state, *columns)` receives the current state (None at a key's first row) and one numpy
    array per name in `inputs`, holding the key's next rows. It returns the new state as a tuple
    matching `state_schema`, and one array per output with a value for each row. Rows may be
    sliced at any point and processed more than once, so it must have no side effects.

    `combine(earlier, later)` is optional. It merges the state after some rows with the state
    that the following rows produce when starting from None, and returns the state after both.
    This lets a hot key be processed in parallel across tasks. Without it, each key's rows are
    streamed sequentially through a single task.
    """

    inputs: Sequence[str]
    state_schema: str
    output_schema: str
    apply: ApplyFn
    combine: Callable[[State, State], State] | None = None

    def state_fields(self) -> StructType:
        return StructType.fromDDL(self.state_schema)

    def output_fields(self) -> StructType:
        return StructType.fromDDL(self.output_schema)


def make_rowwise_apply(row_fn: Callable[..., tuple[State, tuple]]) -> ApplyFn:
    """Wrap a per-row function as a `StatefulStep.apply`. Slow; prefer a vectorized function."""

    def apply(state: State | None, *columns: np.ndarray) -> tuple[State, Sequence]:
        output_rows = []
        for values in zip(*(column.tolist() for column in columns)):
            state, outputs = row_fn(state, *values)
            output_rows.append(outputs)
        return state, [np.fromiter(column, object) for column in zip(*output_rows)]

    return apply


@dataclass(frozen=True)
class StepResult:
    """One output row per input row, and the final state of every key that was seen."""

    outputs: DataFrame
    closing: DataFrame


def map_with_state(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    step: StatefulStep,
    initial_states: DataFrame | None = None,
) -> StepResult:
    """Run `step` over each key's rows in ascending `order_col`, starting from `initial_states`.

    If the step defines `combine`, a first pass computes the start state of each block of rows and
    a second processes the blocks in parallel. Otherwise a single pass is used. Spark sorts the
    rows and Python receives one Arrow batch at a time, so no key has to fit in memory.
    """
    state_cols = step.state_fields().names
    with_blocks = with_order_blocks(df, order_col, blocks=None if step.combine else 1)
    events = with_blocks.select(*key, BLOCK, order_col, *step.inputs)
    if initial_states is not None:
        initial_states = initial_states.select(*key, lit(0).alias(BLOCK), *state_cols)

    def select_end_states(results: DataFrame) -> DataFrame:
        return results.where(col(_STATE_COL).isNotNull()).select(
            *key, BLOCK, f"{_STATE_COL}.*"
        )

    if step.combine:
        summaries = select_end_states(_summarize_blocks(events, key, order_col, step))
        states = materialize(
            _propagate_block_states(summaries, initial_states, key, step)
        )
        start_states = states.where(col(BLOCK).isNotNull()).select(
            *key, BLOCK, f"{_START_COL}.*"
        )
        results = _apply_step_to_blocks(events, start_states, key, order_col, step)
        final_states = select_end_states(states)
    else:
        results = materialize(
            _apply_step_to_blocks(events, initial_states, key, order_col, step)
        )
        final_states = select_end_states(results)
    return StepResult(results.drop(BLOCK, _STATE_COL), final_states.drop(BLOCK))


def _apply_step_to_blocks(
    events: DataFrame,
    start_states: DataFrame | None,
    key: Sequence[str],
    order_col: str,
    step: StatefulStep,
) -> DataFrame:
    """Apply the step per block, emitting each row's outputs and the state on the last row."""
    group_cols = [*key, BLOCK]
    state_fields = step.state_fields()
    df = events.withColumn(_STATE_COL, lit(None).cast(state_fields))
    if start_states is not None:
        state_rows = start_states.select(
            *group_cols, struct(*state_fields.names).alias(_STATE_COL)
        )
        df = df.unionByName(state_rows, allowMissingColumns=True)
    # The start state sorts first, so `lag` attaches it to the block's first event.
    window = Window.partitionBy(*group_cols).orderBy(
        col(_STATE_COL).isNull(), order_col
    )
    boundary_cols = {
        "_opening": lag(_STATE_COL).over(window),
        "_closes": _is_last_row(window),
    }
    marked = (
        df.withColumns(boundary_cols).where(col(_STATE_COL).isNull()).drop(_STATE_COL)
    )

    passthrough_schema = events.select(*group_cols, order_col).schema
    schema = StructType(
        [
            *passthrough_schema,
            *step.output_fields(),
            StructField(_STATE_COL, state_fields),
        ]
    )
    arrow_schema = to_arrow_schema(schema.toNullable())
    *output_types, state_type = arrow_schema.types[len(passthrough_schema) :]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            start_indices = np.flatnonzero(batch["_opening"].is_valid())
            states_by_index = dict(
                zip(start_indices, batch["_opening"].take(start_indices).to_pylist())
            )
            slice_outputs = []
            end_states = [None] * len(batch)
            for start, stop, columns, is_block_end in _iter_block_slices(batch, step):
                if start in states_by_index:
                    state = tuple(states_by_index[start].values())
                state, outputs = step.apply(state, *columns)
                slice_outputs.append(outputs)
                if is_block_end:
                    end_states[stop - 1], state = state, None
            outputs = map(
                pa.array, map(np.concatenate, zip(*slice_outputs)), output_types
            )
            arrays = [
                *batch.select(passthrough_schema.names).columns,
                *outputs,
                pa.array(end_states, state_type),
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return marked.mapInArrow(process_batches, schema.toNullable())


def _summarize_blocks(
    events: DataFrame, key: Sequence[str], order_col: str, step: StatefulStep
) -> DataFrame:
    """Return one row per block with its end state, computed from a start state of None."""
    group_cols = [*key, BLOCK]
    marked = events.withColumn(
        "_closes", _is_last_row(Window.partitionBy(*group_cols).orderBy(order_col))
    )
    schema = StructType(
        [
            *events.select(*group_cols).schema,
            StructField(_STATE_COL, step.state_fields()),
        ]
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            end_states = []
            for _, _, columns, is_block_end in _iter_block_slices(batch, step):
                state, _ = step.apply(state, *columns)
                if is_block_end:
                    end_states.append(state)
                    state = None
            block_keys = batch.select(group_cols).filter(batch["_closes"])
            state_array = pa.array(end_states, arrow_schema.types[-1])
            yield pa.record_batch(
                [*block_keys.columns, state_array], schema=arrow_schema
            )

    return marked.mapInArrow(process_batches, schema.toNullable())


def _is_last_row(window: WindowSpec) -> Column:
    return lead(lit(False), 1, True).over(window)


def _iter_block_slices(
    batch: pa.RecordBatch, step: StatefulStep
) -> Iterator[tuple[int, int, list[np.ndarray], bool]]:
    """Yield `(start, stop, input columns, is_block_end)` for each block's slice of `batch`."""
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in step.inputs]
    is_block_end = batch["_closes"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(
        [0, *np.flatnonzero(is_block_end[:-1]) + 1, len(batch)]
    ):
        yield start, stop, [column[start:stop] for column in columns], is_block_end[
            stop - 1
        ]


def _propagate_block_states(
    summaries: DataFrame,
    initial_states: DataFrame | None,
    key: Sequence[str],
    step: StatefulStep,
) -> DataFrame:
    """Return one row per block that has a start state, with the final state on each key's last row.

    A new key with a single block has no start state, so it gets one row with a null block.
    """
    combine = step.combine
    if initial_states is not None:
        summaries = summaries.unionByName(initial_states.withColumn(BLOCK, lit(-1)))

    def scan_blocks(records: Iterable[tuple]) -> Iterator[tuple]:
        state, block_start = None, (None, None)
        for block, *summary in records:
            if block_start[0] is not None:
                yield *block_start, None
            if state is not None:
                block_start = block, state
            state = tuple(summary if state is None else combine(state, tuple(summary)))
        yield *block_start, state

    state_structs = [
        StructField(name, step.state_fields()) for name in (_START_COL, _STATE_COL)
    ]
    output_schema = StructType([summaries.schema[BLOCK], *state_structs])
    return flat_map_sorted_groups(summaries, key, BLOCK, scan_blocks, output_schema)
