"""Truncate timestamps to UTC hours and days, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    pmod,
    timestamp_micros,
    unix_micros,
)

from topicmill.functions.expressions import ColumnOrName

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def round_down(value: Column, step: int) -> Column:
    """Round an integer column down to the nearest multiple of ``step``."""
    return value - pmod(value, step)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(round_down(unix_micros(timestamp), MICROS_PER_HOUR))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (round_down(unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_DAY).cast(
            "int"
        )
    )
