"""The as-coded fold against a plain Python fold over every row.

The library counts copies and keeps only a group's last short row before sorting; the
stream folds each window once it has closed.  Both must match the
rule applied literally to every row in order.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridewatch.operators.long_trips import ARRIVAL_ORDER, PICKUP_ORDER, long_trips_as_coded
from ridewatch.streaming.delivered import long_trips_job
from ridewatch.streaming.reports import end_of_input_trip
from tests.helpers import rows_of, trips_frame

EPOCH = dt.datetime(2019, 6, 1)
WINDOW = dt.timedelta(hours=3)
# Durations around every edge of the wrapped rule, in seconds.
DURATIONS = [-35 * 60, 0, 60, 1199, 1200, 1500, 3599, 3600, 3900, 4799, 4800, 5000, 7500, 90000]


def wrapped_minutes(seconds: int) -> int:
    sign = -1 if seconds < 0 else 1
    return sign * ((abs(seconds) % 3600) // 60)


def brute_force(rows, order_key, min_trips=5):
    groups = {}
    for r in rows:
        w = EPOCH + ((r["pickup"] - EPOCH) // WINDOW) * WINDOW
        groups.setdefault((r["vendor"], w), []).append(r)
    out = []
    for (vendor, _), members in groups.items():
        members.sort(key=order_key)
        state = None
        for r in members:
            lg = wrapped_minutes(int((r["dropoff"] - r["pickup"]).total_seconds())) >= 20
            row_state = [r["pickup"], r["dropoff"], 1 if lg else 0, lg]
            if state is None or not state[3]:
                state = row_state
            elif not lg:
                continue
            else:
                lo, hi = min(state[0], r["pickup"]), max(state[1], r["dropoff"])
                state = [lo, hi, state[2] + 1, wrapped_minutes(int((hi - lo).total_seconds())) >= 20]
        if state[2] >= min_trips:
            out.append((vendor, state[0].date(), state[2], state[0], state[1]))
    return sorted(out, key=repr)


def random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pickup = EPOCH + dt.timedelta(seconds=rnd.randrange(0, 9 * 3600, 30))
        dur = rnd.choice(DURATIONS) if rnd.random() < 0.6 else rnd.randrange(-600, 8000)
        rows.append(
            dict(
                vendor=rnd.choice([1, 2, 3]),
                pickup=pickup,
                dropoff=pickup + dt.timedelta(seconds=dur),
                arrival=EPOCH + dt.timedelta(seconds=rnd.randrange(0, 12 * 3600)),
                record_id=i + 1,
            )
        )
    # exact copies keep their record id
    rows += [dict(r) for r in rnd.sample(rows, 20)]
    return rows


def frame(spark, rows):
    utc = dt.timezone.utc
    return trips_frame(
        spark,
        [
            dict(
                record_id=r["record_id"],
                vendor_id=r["vendor"],
                pickup_ts=r["pickup"].replace(tzinfo=utc),
                dropoff_ts=r["dropoff"].replace(tzinfo=utc),
                arrival_ts=r["arrival"].replace(tzinfo=utc),
            )
            for r in rows
        ],
    )


REPORT = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pickup_order_fold(spark, seed):
    rows = random_rows(seed)
    want = brute_force(rows, lambda r: (r["pickup"], r["dropoff"]), min_trips=2)
    got = rows_of(long_trips_as_coded(frame(spark, rows), PICKUP_ORDER, min_trips=2), *REPORT)
    assert got == want and want


@pytest.mark.parametrize("seed", [4, 5])
def test_arrival_order_fold(spark, seed):
    rows = random_rows(seed)
    want = brute_force(rows, lambda r: (r["arrival"], r["record_id"]), min_trips=2)
    got = rows_of(long_trips_as_coded(frame(spark, rows), ARRIVAL_ORDER, min_trips=2), *REPORT)
    assert got == want and want


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_trips_that_come_many_times(spark, seed):
    rnd = random.Random(seed)
    rows = random_rows(seed, 60)
    rows += [dict(r) for r in rnd.sample(rows, 12) for _ in range(rnd.choice([1, 2, 3, 200]))]
    for order, key in ((PICKUP_ORDER, ("pickup", "dropoff")), (ARRIVAL_ORDER, ("arrival", "record_id"))):
        want = brute_force(rows, lambda r: tuple(r[k] for k in key), min_trips=2)
        got = rows_of(long_trips_as_coded(frame(spark, rows), order, min_trips=2), *REPORT)
        assert got == want and want


def test_the_fold_reads_its_trips_once(spark, tmp_path):
    frame(spark, random_rows(1, 20)).write.parquet(str(tmp_path / "trips"))
    plan = long_trips_as_coded(spark.read.parquet(str(tmp_path / "trips")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("seed", [6, 7])
def test_fold_of_the_stream(spark, tmp_path, seed):
    rows = random_rows(seed)
    want = brute_force(rows, lambda r: (r["pickup"], r["dropoff"]), min_trips=2)
    job, trips = long_trips_job(str(tmp_path), F.lit(0), as_coded=True, min_trips=2), frame(spark, rows)
    job(trips, 0)
    job(end_of_input_trip(spark), 1)  # closes the last window
    got = rows_of(job.read(spark), *REPORT)
    assert got == want and want
