"""Time keys that do not depend on the session time zone.

Spark's ``window()`` aligns tumbling windows to the UTC epoch for TIMESTAMP
columns.  The helpers below give the same alignment, and the UTC calendar day,
from epoch microseconds, so results are identical whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def floor_to(ts: Column, size_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    us = F.unix_micros(ts)
    return F.call_function("div", us - F.pmod(us, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def hours(n: int) -> int:
    """``n`` hours in microseconds."""
    return n * MICROS_PER_HOUR
