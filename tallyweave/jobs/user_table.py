"""Upsert successive dump exports into a typed user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tallyweave.sinks.tables import KeyedTable
from tallyweave.sources.user_dump import validate_user_lines, parse_typed_users

_QUARANTINE_SCHEMA = "export string, line_no bigint, reason string, line string"


def load_user_export(lines: DataFrame, output: str) -> DataFrame:
    """Upsert one export into the `users` table by id and return the table's rows.

    Invalid lines are written to `quarantine` with their line number and rejection reason. The
    `exports` table records the checksum of each completed load, which makes loads idempotent:
    reloading an export is a no-op, even after newer exports, while an interrupted load is rerun.
    """
    spark = lines.sparkSession
    incoming_df = parse_typed_users(lines)
    users_table = KeyedTable(spark, f"{output}/users", incoming_df.schema, key=["id"])
    quarantine_table = KeyedTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, key=["export", "line_no"]
    )
    exports_table = KeyedTable(
        spark, f"{output}/exports", "export string", key=["export"]
    )

    checksum = lit(_compute_checksum(lines))
    if exports_table.read().filter(col("export") == checksum).isEmpty():
        rejected_df = validate_user_lines(lines).filter(col("problem").isNotNull())
        quarantine_table.upsert(
            rejected_df.withColumns({"export": checksum, "reason": col("problem")})
        )
        users_table.upsert(incoming_df)
        exports_table.upsert(
            spark.range(1, numPartitions=1).select(checksum.alias("export"))
        )
    return users_table.read()


def _compute_checksum(lines: DataFrame) -> str:
    """Return a checksum of the line count and a hash of all lines, independent of partitioning."""
    count, digest = lines.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("line_no", "line")))
    ).first()
    return f"{count}-{digest or 0}"
