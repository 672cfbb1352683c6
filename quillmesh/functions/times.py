"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR = timedelta(minutes=30)


def _periods_since_epoch(timestamp: Column | str, duration: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / int(duration.total_seconds()))


def window_start(timestamp: Column | str, duration: timedelta = HALF_HOUR) -> Column:
    """Return the start of the tumbling window [start, end) that contains ``timestamp``."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, duration) * int(duration.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _periods_since_epoch(timestamp, timedelta(days=1)).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, a partition value independent of time zone."""
    return _periods_since_epoch(timestamp, timedelta(hours=1)).cast("int")
