"""Convert rows to and from wide-column cells: row key, column family, qualifier and value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyweave.operators.pruning import cluster_by_key
from tallyweave.sinks.tables import write_output

CELL_SCHEMA = "row_key binary, family string, qualifier string, value binary"
CELL_KEY = ("row_key", "family", "qualifier")


def to_cells(
    df: DataFrame,
    row_key: Column,
    family: str,
    values: Mapping[str, Column],
    *passthrough_columns: str,
) -> DataFrame:
    """Unpivot `df` into cells, keeping `passthrough_columns`. Keys and values are binary."""
    value_columns = [value.alias(qualifier) for qualifier, value in values.items()]
    wide_df = df.select(
        row_key.alias("row_key"),
        lit(family).alias("family"),
        *passthrough_columns,
        *value_columns,
    )
    return wide_df.unpivot(
        ["row_key", "family", *passthrough_columns], list(values), "qualifier", "value"
    )


def from_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Pivot the cells of `family` into one row per row key, with a binary column per qualifier."""
    value_columns = [
        F.max(when(col("qualifier") == qualifier, col("value"))).alias(qualifier)
        for qualifier in qualifiers
    ]
    return cells.filter(col("family") == family).groupBy("row_key").agg(*value_columns)


def write_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write cells to sorted files with disjoint key ranges for bulk loading, and return them."""
    return write_output(cluster_by_key(cells, ["row_key"], "family", "qualifier"), path)
