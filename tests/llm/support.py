"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyweave.llm.tables import SCHEMAS
from tests.support import assert_rows_equal, frame, collect_rows, write_parquet

# Column names that the operators use internally, plus two that need quoting.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "found",
    "_work",
    "_salt",
    "rank",
    "line",
    "part",
    "a.b",
    "x y",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words, varied enough that no word trigram repeats by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 11)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document_rows(
    texts: Iterable[str | None], source: str | None = "site"
) -> list[tuple]:
    return [
        (i, text, "en", source, text and len(text) or 0) for i, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, rows, SCHEMAS["documents"])


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*INTERNAL_COLUMN_NAMES, *extra_cols), lit("mine"))
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = actual_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
