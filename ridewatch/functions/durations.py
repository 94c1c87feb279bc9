"""Trip durations and the two long-trip rules.

* documented rule: a trip is long when ``dropoff - pickup`` is at least 20 minutes;
* hour-wrapped rule: take the whole seconds of the
  duration (truncated toward zero), keep the remainder modulo 3600 with the
  dividend's sign, divide by 60 truncating toward zero, and call the trip long
  when that is at least 20.  So 65 minutes reads as 5, 80 minutes as 20, and
  -35 minutes stays -35.

Spark's ``div`` truncates toward zero and ``%`` keeps the dividend's sign, which
is exactly the arithmetic wanted (``pmod`` would turn -35 into 25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
LONG_TRIP_MINUTES = 20


def duration_us(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def duration_ms(start: Column, end: Column) -> Column:
    """``end - start`` in milliseconds, truncated toward zero."""
    return div(duration_us(start, end), 1000)


def whole_minutes(start: Column, end: Column) -> Column:
    """Duration in whole minutes, truncated toward zero."""
    return div(duration_ms(start, end), 60_000)


def wrapped_minutes(start: Column, end: Column) -> Column:
    """Hour-wrapped minutes: ((whole seconds) % 3600) div 60, signs kept."""
    seconds = div(duration_ms(start, end), 1000)
    return div(seconds % 3600, 60).cast("int")


def is_long(start: Column, end: Column, min_minutes: int = LONG_TRIP_MINUTES) -> Column:
    """Documented rule: the trip lasts at least ``min_minutes`` minutes."""
    return duration_us(start, end) >= F.lit(min_minutes * MICROS_PER_MINUTE)


def is_long_wrapped(start: Column, end: Column, min_minutes: int = LONG_TRIP_MINUTES) -> Column:
    """Hour-wrapped rule: the wrapped minutes are at least ``min_minutes``."""
    return wrapped_minutes(start, end) >= F.lit(min_minutes)


def div(value: Column, divisor: int) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", value, F.lit(divisor))
