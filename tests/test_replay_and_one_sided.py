"""Replayed file streams, one-sided quarantines, late trips of any vendor and arrival order."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ridewatch.operators import disorder
from ridewatch.operators.long_trips import long_trips, long_trips_sliding
from ridewatch.sources.tables import read_taxi_trips
from ridewatch.streaming import jobs as stream_jobs
from ridewatch.streaming.replay import replay_lines
from ridewatch.streaming.reports import END_OF_INPUT_PICKUP, LateRowRecorder
from tests.helpers import rows_of, trips_frame

VALID = "1,2019-06-01 10:00:00,2019-06-01 10:30:00,2,3.5,2,N,132,48,1,52.0,0.0,0.5,5.0,0.0,0.3,57.8,0.0"


def test_each_hour_of_file_times_is_one_batch_across_a_restart(spark, scratch, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "trip_lines.parquet"))
    times = [r[0] for r in lines.select("file_mtime").distinct().orderBy("file_mtime").limit(7).collect()]
    lines = lines.where(F.col("file_mtime").isin(times))
    got = replay_lines(spark, lines, scratch, period_hours=1)
    assert sorted(r[0] for r in got.select("line_id").collect()) == sorted(r[0] for r in lines.select("line_id").collect())
    assert len(glob.glob(f"{scratch}/checkpoint/commits/[0-9]*")) == len(times)


def test_late_trip_of_vendor_minus_one_is_recorded(spark, scratch):
    recorder = LateRowRecorder(f"{scratch}/late", f"{scratch}/marks", 1, columns=("vendor_id", "pickup_ts"))
    recorder(trips_frame(spark, [{"vendor_id": 1, "pickup_ts": "2019-06-01 12:00:00"}]), 0)
    marker = trips_frame(spark, [{"vendor_id": -1, "pickup_ts": END_OF_INPUT_PICKUP}])
    recorder(trips_frame(spark, [{"vendor_id": -1, "pickup_ts": "2019-06-01 09:30:00"}]).unionByName(marker), 1)
    assert [r[0] for r in rows_of(spark.read.parquet(f"{scratch}/late/batch_id=1"), "vendor_id")] == [-1]


def test_commands_that_would_mislead_are_refused(scratch):
    paths = ["--source", scratch, "--output", f"{scratch}/o", "--checkpoint", f"{scratch}/c"]
    for wrong in (["ingest", *paths, "--end-of-input"], ["reports", *paths, "--late", f"{scratch}/l"]):
        with pytest.raises(SystemExit):
            stream_jobs.main(wrong)
    assert os.listdir(scratch) == []


def test_disorder_does_not_depend_on_exchange_reuse(spark, data_dir):
    trips = read_taxi_trips(spark, os.path.join(data_dir, "sf0.01"))
    expected = rows_of(disorder.pickup_order_violations(trips), "arrival_hour", "rows", "behind_rows", "max_behind_us")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rows_of(disorder.pickup_order_violations(trips, 5), "arrival_hour", "rows", "behind_rows", "max_behind_us")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == expected


def test_sliding_windows_hold_the_fixed_ones(spark, small_tables):
    trips = read_taxi_trips(spark, small_tables)
    sliding = long_trips_sliding(trips).where(F.hour("window_start") % 3 == 0)
    columns = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")
    assert rows_of(sliding, *columns) == rows_of(long_trips(trips), *columns)
