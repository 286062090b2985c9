"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from tallyward.functions.logic import ColumnOrName, column

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def days_to_micros(num_days: float) -> int:
    """Convert a number of 24-hour days to microseconds."""
    return round(num_days * DAY)


def temporal_literal(value: date | datetime) -> Column:
    """Create a date or ``TIMESTAMP_NTZ`` literal.

    Passing the value directly to ``lit`` would apply a time zone and fail on very early years.
    """
    data_type = TimestampNTZType() if isinstance(value, datetime) else DateType()
    return F.lit(value.isoformat()).cast(data_type)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", column(end) - column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def time_bucket(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Return the start of the fixed-width bucket containing ``timestamp``, in epoch microseconds."""
    micros = to_micros(timestamp)
    return micros - F.pmod(micros, F.lit(bucket_micros))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return column(timestamp).cast(DateType())


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def quarter_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(day_of(timestamp), "quarter")
