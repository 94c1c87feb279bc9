"""Tuple text of report rows, and the two duration rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridewatch.functions.text import timestamp_text, tuple_text
from ridewatch.operators.airport import airport_trips
from ridewatch.operators.durations import trip_durations
from ridewatch.operators.long_trips import long_trips
from ridewatch.plans.report_files import report_lines
from tests.helpers import trips_frame
from tests.test_reports import _airport, _long


def test_report_lines_format(spark):
    lines = report_lines(airport_trips(_airport(spark)), long_trips(_long(spark)))
    got = {(r["report"], r["line"]) for r in lines.collect()}
    assert ("jfkTrips.csv", "(1,2019-06-01 00:05:00.0,2019-06-01 01:30:00.0,7)") in got
    assert ("largeTrips.csv", "(1,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 00:55:00.0)") in got
    assert len(got) == 3 + 6


def test_timestamp_text_fraction_and_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2019, 6, 1, 0, 5, 0, 500000, tzinfo=dt.timezone.utc),),
             (dt.datetime(1969, 12, 31, 23, 59, 59, 120, tzinfo=dt.timezone.utc),)],
            "t timestamp",
        )
        got = [r[0] for r in df.select(timestamp_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2019-06-01 00:05:00.5", "1969-12-31 23:59:59.00012"]


def test_tuple_text(spark):
    df = spark.createDataFrame([(3, dt.date(2019, 6, 2))], "a int, d date")
    assert df.select(tuple_text((F.col("a"), "int"), (F.col("d"), "date"))).first()[0] == "(3,2019-06-02)"


def test_durations(spark):
    base = "2019-06-01 00:00:00"
    cases = {
        "2019-06-01 01:05:00": (65, 5, True, False),
        "2019-06-01 01:20:00": (80, 20, True, True),
        "2019-06-01 00:20:00": (20, 20, True, True),
        "2019-06-01 00:19:59": (19, 19, False, False),
        "2019-05-31 23:25:00": (-35, -35, False, False),
        "2019-06-01 00:00:00": (0, 0, False, False),
        "2019-06-02 00:30:00": (1470, 30, True, True),
    }
    df = trips_frame(spark, [dict(vendor_id=1, pickup_ts=base, dropoff_ts=d) for d in cases])
    got = {
        r["dropoff_ts"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"): (
            r["minutes"], r["wrapped_minutes"], r["is_long"], r["is_long_as_coded"]
        )
        for r in trip_durations(df).collect()
    }
    assert got == cases
