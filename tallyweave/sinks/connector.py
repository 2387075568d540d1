"""Upserts into an external keyed store through its Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class ConnectorTable:
    """An existing table in an external store where appends upsert by primary key.

    `columns` maps each target column to a SQL expression over the input rows, so that columns
    can be renamed, cast or dropped. If it is empty, rows are written unchanged. The
    connector JAR must be on the classpath.
    """

    format: str
    options: Mapping[str, str]
    columns: Mapping[str, str] = field(default_factory=dict)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert full rows. The write is idempotent, so `batch_id` is not recorded."""
        if self.columns:
            df = df.select(
                *(expr(sql).alias(name) for name, sql in self.columns.items())
            )
        df.write.format(self.format).options(**self.options).mode("append").save()
