"""Date and time arithmetic in UTC, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
)

from bookmill.functions import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def fixed_timestamp(epoch_micros: int | None = None) -> Column:
    """Return a timestamp literal, defaulting to now. Unlike current_timestamp, it is constant across writes."""
    return timestamp_micros(
        lit(time.time_ns() // 1000 if epoch_micros is None else epoch_micros)
    )
