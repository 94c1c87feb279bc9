"""Corrections, refunds, peaks, shifts and travel times on crowded trips, where ties and neighbours abound."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from ridewatch.operators import fleets, rides
from ridewatch.streaming import silence
from tests.helpers import rows_of, trips_frame

START = dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc)
CASES = {
    "corrected": (rides.corrected_trips, rides.CORRECTED_TRIPS_SQL),
    "refunds": (rides.refund_charges, rides.REFUND_CHARGES_SQL),
    "peaks": (fleets.peak_cars_on_road, fleets.PEAK_CARS_SQL),
    "shifts": (fleets.fleet_shifts, fleets.FLEET_SHIFTS_SQL),
    "times": (fleets.route_travel_times, fleets.ROUTE_TRAVEL_TIMES_SQL),
}


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Trips of three vendors on few routes, at times that are multiples of five minutes; some rows come twice."""
    rng, rows = random.Random(2), []
    for i in range(600):
        pickup = START + dt.timedelta(minutes=5 * rng.choice([rng.randrange(60), rng.randrange(900)]))
        rows.append({
            "record_id": i, "vendor_id": rng.randint(1, 3), "pu_location_id": rng.randint(1, 3), "do_location_id": 7, "pickup_ts": pickup,
            "dropoff_ts": pickup + dt.timedelta(minutes=5 * rng.randint(-1, 9)), "fare_amount": rng.choice([-9.0, 0.0, 9.5, 12.0, float("nan")]),
            "total_amount": float(i), "arrival_ts": START + dt.timedelta(minutes=rng.randrange(300)),
        })
        if i % 9 == 0:
            rows += [rows[-1], rows[-1] | {"record_id": 1000 + i, "arrival_ts": START}]
    path = str(tmp_path_factory.mktemp("crowded") / "trips")
    trips_frame(spark, rows).repartition(3).write.parquet(path)
    return path


def test_reach_is_close_to_the_exact_number(spark):
    trips = spark.range(60_000).select(
        (F.col("id") % 2).cast("int").alias("vendor_id"), (F.col("id") % 251).cast("int").alias("pu_location_id"),
        (F.xxhash64("id") % 200).cast("int").alias("do_location_id"), F.timestamp_seconds(F.col("id") % 9 * F.lit(2 * 86_400)).alias("pickup_ts"),
    )
    exact = {}
    for vendor, day, pu, do in trips.select("vendor_id", F.to_date("pickup_ts"), "pu_location_id", "do_location_id").collect():
        exact.setdefault((vendor, day), set()).add((pu, do))
    found = fleets.vendor_route_reach(fleets.route_summaries(trips)).collect()
    assert {(r.vendor_id, r.last_day) for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        for span, estimate in zip((1, 7, 30), r[2:]):
            days = [exact.get((r.vendor_id, r.last_day - dt.timedelta(days=ago)), set()) for ago in range(span)]
            assert estimate == pytest.approx(len(set().union(*days)), rel=0.05)


def test_silence_whatever_the_batches(spark, scratch):
    arrivals = [("1", "10:00"), ("2", "10:30"), ("2", "11:00"), ("1", "11:00"), ("2", "11:30"), ("2", "12:01"), ("1", "14:00"), ("2", "14:00"), ("1", "15:00")]
    rows = [{"vendor_id": int(v), "arrival_ts": f"2019-06-01 {a}:00"} for v, a in arrivals]
    expected = [(1, 11), (2, 12)]
    for name, cuts in (("one", [9]), ("each", list(range(1, 10))), ("few", [5, 6, 9])):
        job, at = silence.SilenceAlerts(f"{scratch}/{name}"), 0
        for batch, cut in enumerate(cuts):
            for _ in range(2 if cut == 6 else 1):  # a batch may run again
                job(trips_frame(spark, rows[at:cut]), batch)
            at = cut
        alerts = rows_of(spark.read.parquet(f"{scratch}/{name}/alerts"), "vendor_id", "silent_since_ts")
        assert [(v, t.hour) for v, t in alerts] == expected


def test_trips_alone_on_their_route_are_not_compared(spark):
    edge = START.replace(hour=0) - dt.timedelta(microseconds=int(START.timestamp() * 1e6) % (100 * rides.TOLERANCE_US))  # where two stretches meet
    minutes = {1: -5, 2: 4, 3: 300, 4: 308, 5: 400}
    route = {"vendor_id": 1, "pu_location_id": 2, "do_location_id": 3, "arrival_ts": START}
    times = {i: edge + dt.timedelta(minutes=m) for i, m in minutes.items()}
    rows = [route | {"record_id": i, "pickup_ts": t, "dropoff_ts": t + dt.timedelta(minutes=9), "total_amount": float(i)} for i, t in times.items()]
    trips = trips_frame(spark, rows + rows[-1:])
    assert rows_of(rides._with_neighbours(trips, rides.TOLERANCE_US), "total_amount") == [(1.0,), (2.0,), (3.0,), (4.0,)]
    assert rows_of(rides.corrected_trips(trips), "record_id", "new_record_id") == [(1, 2), (3, 4)]
