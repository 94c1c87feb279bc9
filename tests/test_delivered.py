"""Report streams over replayed arrivals: the same rows for any batches, late trips aside."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ridewatch.operators.airport import airport_condition, airport_trips
from ridewatch.operators.lateness import arrival_hour, on_time, split_late
from ridewatch.operators.long_trips import long_trips_as_coded
from ridewatch.functions.timekeys import hours
from ridewatch.sources.tables import read_taxi_trips
from ridewatch.streaming.delivered import airport_job, long_trips_job
from ridewatch.streaming.replay import replay_trips
from tests.helpers import rows_of, trips_frame

AIRPORT = ("vendor_id", "first_pickup_ts", "last_dropoff_ts", "passengers")
LONG = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")


@pytest.mark.parametrize("period_hours", [60, 24 * 60])
def test_reports_do_not_depend_on_the_batches(spark, scratch, small_tables, period_hours):
    trips = read_taxi_trips(spark, small_tables)
    arrivals = trips.withColumn("hour", arrival_hour())
    job = replay_trips(spark, trips, airport_job(f"{scratch}/airport", arrival_hour()), period_hours)
    kept = arrivals.where(airport_condition())
    assert rows_of(job.read(spark), *AIRPORT) == rows_of(airport_trips(on_time(kept, "hour", hours(1))), *AIRPORT)
    late = ("record_id", "window_start", "watermark_ts")
    assert rows_of(job.read(spark, "late"), *late) == rows_of(split_late(kept, "hour", hours(1)).where("is_late"), *late)
    assert (len(glob.glob(f"{scratch}/airport/report/batch=*")) > 5) == (period_hours == 60)
    if period_hours == 60:
        job = replay_trips(spark, trips, long_trips_job(f"{scratch}/long", arrival_hour(), as_coded=True), period_hours)
        assert rows_of(job.read(spark), *LONG) == rows_of(long_trips_as_coded(on_time(arrivals, "hour", hours(3))), *LONG)


def test_a_batch_that_runs_again_writes_the_same(spark, scratch):
    row = {"vendor_id": 1, "passenger_count": 2, "rate_code_id": 2}
    trips = [row | {"pickup_ts": f"2019-06-01 {h}:10:00", "dropoff_ts": f"2019-06-01 {h}:50:00", "arrival_ts": f"2019-06-01 {a}:00:00"}
             for h, a in (("10", "11"), ("12", "13"), ("10", "14"), ("12", "14"), ("15", "16"))]
    job = airport_job(scratch, F.col("arrival_ts"))
    job(trips_frame(spark, trips[:2]), 0)
    for _ in range(2):
        job(trips_frame(spark, trips[2:]), 1)
    assert [r[1:] for r in rows_of(job.read(spark), "first_pickup_ts", "vendor_id", "passengers")] == [(1, 2), (1, 4)]
    assert [r[1].hour for r in rows_of(job.read(spark, "late"), "vendor_id", "watermark_ts")] == [12]
    assert job.read(spark, "open").count() == 2  # the last trip of each batch
