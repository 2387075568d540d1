"""UTC timestamp and date functions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)
_SECONDS_PER_DAY = 86_400


def utc_time_with_millis(text: Column) -> Column:
    """Parse a UTC timestamp like `2019-12-02T18:26:11.287`, returning null if it is invalid."""
    well_formed = text.rlike(_ISO_DATETIME_PATTERN + r"\.[0-9]{3}\z")
    return when(well_formed, concat(text, lit("Z")).try_cast("timestamp_ltz"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp like `2021-04-01T04:20:00Z`, returning null if it is invalid."""
    return when(
        text.rlike(_ISO_DATETIME_PATTERN + r"Z\z"), text.try_cast("timestamp_ltz")
    )


def to_utc_epoch_day(instant: Column) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(to_utc_epoch_day(instant))


def add_duration(instant: Column, duration: timedelta) -> Column:
    """Add an exact `duration` to a timestamp, regardless of DST in the session time zone."""
    return timestamp_micros(
        unix_micros(instant) + duration // timedelta(microseconds=1)
    )
