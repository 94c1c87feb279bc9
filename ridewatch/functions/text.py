"""Tuple text of report rows: ``(v1,v2,...)``.

Report files hold one row per line as ``(`` + values joined by ``,`` + ``)`` with no
spaces.  Integers print in plain decimal, dates as ``yyyy-mm-dd``, and timestamps as
``yyyy-mm-dd hh:mm:ss.f`` where ``f`` is the fraction of a second without trailing
zeros, or ``0`` when the time is whole (``2019-06-01 00:05:00.0``).  Timestamps
print in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import MICROS_PER_DAY, utc_date


def timestamp_text(ts: Column) -> Column:
    """``yyyy-mm-dd hh:mm:ss.f`` of a timestamp, in UTC."""
    time_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    hour = F.call_function("div", time_of_day, F.lit(3_600_000_000))
    minute = F.call_function("div", time_of_day, F.lit(60_000_000)) % 60
    second = F.call_function("div", time_of_day, F.lit(1_000_000)) % 60
    micros = time_of_day % 1_000_000
    fraction = F.when(micros == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    )
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        F.format_string("%02d:%02d:%02d", hour, minute, second),
        F.lit("."),
        fraction,
    )


def value_text(col: Column, kind: str) -> Column:
    """Text of one report value; ``kind`` is 'int', 'date' or 'ts'."""
    if kind == "ts":
        return timestamp_text(col)
    return col.cast("string")


def tuple_text(*values: tuple[Column, str]) -> Column:
    """``(v1,v2,...)`` of (column, kind) pairs."""
    return F.concat(F.lit("("), F.concat_ws(",", *[value_text(c, k) for c, k in values]), F.lit(")"))
