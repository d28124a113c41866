"""Arithmetic on timezone-naive timestamps.

Spark's ``date_format``, ``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert a
``timestamp_ntz`` to the session time zone, which shifts timestamps that fall in a daylight saving
gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_day(value: date) -> Column:
    """Return a date literal. Unlike ``lit``, accepts any year and ignores JVM zone and calendar."""
    return F.lit(value.isoformat()).cast("date")


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of complete periods between 0001-01-01 and ``timestamp``."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), F.lit(period)
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return period_index(timestamp, MICROSECOND)


def truncate_to_hour(timestamp: Column) -> Column:
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")


def interval_conditions(
    timestamp: Column, boundaries: Sequence[datetime]
) -> list[Column]:
    """Return one predicate per ``[start, end)`` interval defined by ascending ``boundaries``.

    The first and last intervals are unbounded.
    """
    lower_bounds = [
        F.lit(True),
        *(timestamp >= timestamp_ntz_lit(bound) for bound in boundaries),
    ]
    upper_bounds = [
        *(timestamp < timestamp_ntz_lit(bound) for bound in boundaries),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
