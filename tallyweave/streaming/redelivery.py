"""Deduplicate redelivered log messages by offset, with no limit on the time between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    shiftright,
)

from tallyweave.sinks.tables import KeyedTable

LOG_POSITION_COLS = ["topic", "shard_no", "log_offset"]

_BITMAP_WORD_KEY = ["topic", "shard_no", "word_no"]
_BITMAP_SCHEMA = (
    "topic string, shard_no int, word_no bigint, seen bigint, seen_before bigint"
)


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that tracks a message's `log_offset`."""
    return shiftright("log_offset", 6)


def offset_bit_mask() -> Column:
    """Return the bit mask for a message's `log_offset` within its bitmap word."""
    return expr("shiftleft(1L, int(log_offset & 63))")


class OffsetDeduplicator:
    """Track the offsets a job has processed in a bitmap, with 64 consecutive offsets per row.

    The state can never expire, so it has to be compact: `dropDuplicates` would store one row
    per message, whereas the bitmap needs about one bit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._words = KeyedTable(spark, path, _BITMAP_SCHEMA, _BITMAP_WORD_KEY)

    def keep_unseen(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's log positions and return the messages not seen in earlier batches."""
        null_offset_error = raise_error(
            "a message without a log offset cannot be deduplicated"
        )
        word_index = coalesce(offset_word_index(), null_offset_error)
        indexed_df = messages_df.withColumns(
            {"word_no": word_index, "_bit": offset_bit_mask()}
        )
        batch_bitmap_df = indexed_df.groupBy(*_BITMAP_WORD_KEY).agg(
            bit_or("_bit").alias("arrived")
        )
        state_df = self._words.read(
            before=batch_id, matching=batch_bitmap_df.select(*_BITMAP_WORD_KEY)
        )
        seen_bits = coalesce("seen", lit(0))
        updated_df = batch_bitmap_df.join(state_df, _BITMAP_WORD_KEY, "left").select(
            *_BITMAP_WORD_KEY,
            seen_bits.bitwiseOR(col("arrived")).alias("seen"),
            seen_bits.alias("seen_before"),
        )
        self._words.upsert(updated_df, batch_id)

        seen_before_df = self._words.read_batch(batch_id).filter(
            col("seen_before") != 0
        )
        is_unseen = coalesce("seen_before", lit(0)).bitwiseAND(col("_bit")) == 0
        return (
            indexed_df.join(seen_before_df, _BITMAP_WORD_KEY, "left")
            .filter(is_unseen)
            .select(*messages_df.columns)
        )
