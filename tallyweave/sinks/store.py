"""Tables in one namespace of a keyed store, created on first access."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.pruning import cluster_by_key
from tallyweave.sinks.tables import SnapshotTable


@dataclass(frozen=True)
class KeyedStore:
    """A Spark catalog namespace backed by `connector`, or a Parquet directory if none is set."""

    namespace: str
    connector: str | None = None

    def table(
        self, spark: SparkSession, name: str, schema: str, key: Sequence[str]
    ) -> StoreTable:
        """Open a table with the primary `key`, creating it and the namespace if missing."""
        if self.connector is None:
            return ParquetTable(
                SnapshotTable(spark, f"{self.namespace}/{name}", schema), key
            )
        full_name = f"{self.namespace}.{name}"
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self.namespace])
        table_ddl = (
            f"({schema}) USING {self.connector} PARTITIONED BY ({', '.join(key)})"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {table_ddl}", [full_name])
        return CatalogTable(spark, full_name)


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table whose underlying store treats inserts as upserts by primary key."""

    spark: SparkSession
    name: str

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        df.select(*self.read().columns).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table with one row per key, at the cost of a full rewrite per upsert."""

    versions: SnapshotTable
    key: Sequence[str]

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        existing_df = self.read().withColumn("_is_new", lit(False))
        combined_df = existing_df.unionByName(df.withColumn("_is_new", lit(True)))
        latest_df = latest_per_key(combined_df, self.key, "_is_new")
        self.versions.replace(cluster_by_key(latest_df, self.key[:1], *self.key[1:]))
        self.versions.keep_only_newest()

    def read(self) -> DataFrame:
        return self.versions.read()


StoreTable = CatalogTable | ParquetTable
