"""Apply Python functions to sorted groups of rows without loading a whole group into memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ARROW_BATCH_SIZE = 10_000
_PRIMITIVE_TYPES = (pa.bool_(), pa.int32(), pa.int64(), pa.float64(), pa.string())


def flat_map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    func: Callable[[Iterable[tuple]], Iterator[tuple]],
    result_schema: StructType,
) -> DataFrame:
    """Stream each group's non-key columns through `func` by ascending `order_by`, nulls first.

    The output has `group_cols` plus the `result_schema` fields of each tuple `func` yields. Unlike
    `applyInPandas`, many small groups share an Arrow batch and a large one spans several.
    """
    num_keys = len(group_cols)
    schema = StructType([*df.select(*group_cols).schema, *result_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_keyed_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, tuple]]:
        for batch in batches:
            columns = [_to_list(column) for column in batch.columns]
            yield from zip(zip(*columns[:num_keys]), zip(*columns[num_keys:]))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (*group_key, *result)
            for group_key, records in groupby(
                iter_keyed_records(batches), key=itemgetter(0)
            )
            for result in func(map(itemgetter(1), records))
        )
        while chunk := list(islice(results, _ARROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    value_cols = [name for name in df.columns if name not in group_cols]
    sorted_df = (
        df.select(*group_cols, *value_cols)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, order_by)
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _to_list(column: pa.Array) -> list:
    """Convert to a list like `to_pylist`, but via NumPy where possible, which is much faster."""
    if column.null_count:
        non_null_values = iter(_to_list(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _to_list(column.is_valid())
        ]
    if column.type in _PRIMITIVE_TYPES:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
