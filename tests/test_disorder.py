"""Arrival disorder against a plain running maximum."""

from __future__ import annotations

import datetime as dt
import random

from ridewatch.operators.disorder import pickup_order_violations
from tests.helpers import naive, trips_frame

UTC = dt.timezone.utc


def test_disorder_matches_running_max(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 4, 1, tzinfo=UTC)
    rows = []
    for i in range(600):
        arrival = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        pickup = arrival - dt.timedelta(seconds=rnd.randrange(0, 2 * 3600))
        rows.append(dict(record_id=i, vendor_id=1, pickup_ts=pickup, dropoff_ts=pickup, arrival_ts=arrival))
    rows += [dict(r) for r in rnd.sample(rows, 40)]  # exact copies
    rows.sort(key=lambda r: (r["arrival_ts"], r["record_id"]))
    want = {}
    seen = None
    for r in rows:
        hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
        n, behind, lag = want.get(hour, (0, 0, 0))
        if seen is not None and r["pickup_ts"] < seen:
            behind += 1
            lag = max(lag, int((seen - r["pickup_ts"]).total_seconds() * 1_000_000))
        want[hour] = (n + 1, behind, lag)
        seen = r["pickup_ts"] if seen is None else max(seen, r["pickup_ts"])
    df = trips_frame(spark, rows)
    got = {
        naive(r["arrival_hour"]): (r["rows"], r["behind_rows"], r["max_behind_us"])
        for r in pickup_order_violations(df.repartition(5), partitions=4).collect()
    }
    assert got == want
