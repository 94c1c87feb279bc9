"""Properties over generated trips: order and partitioning never change the reports,
and the as-coded reading never reports more than the documented one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridewatch.operators.airport import airport_trips
from ridewatch.operators.long_trips import (
    long_trip_groups,
    long_trips,
    long_trips_as_coded,
    long_trips_as_coded_groups,
)
from tests.helpers import rows_of, trips_frame

UTC = dt.timezone.utc
BASE = dt.datetime(2019, 6, 1, tzinfo=UTC)

trip = st.tuples(
    st.integers(1, 3),  # vendor
    st.integers(0, 8 * 60),  # pickup minute
    st.sampled_from([-35, 0, 19, 20, 45, 59, 60, 65, 79, 80, 125, 1500]),  # duration minutes
    st.integers(0, 4),  # passengers
    st.sampled_from([1, 2]),  # rate code
)


def frame(spark, trips):
    return trips_frame(
        spark,
        [
            dict(
                record_id=i + 1,
                vendor_id=v,
                pickup_ts=BASE + dt.timedelta(minutes=p),
                dropoff_ts=BASE + dt.timedelta(minutes=p + d),
                passenger_count=n,
                rate_code_id=r,
                arrival_ts=BASE + dt.timedelta(minutes=p + max(d, 0)),
            )
            for i, (v, p, d, n, r) in enumerate(trips)
        ],
    )


AIRPORT = ("vendor_id", "first_pickup_ts", "last_dropoff_ts", "passengers")
LONG = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(trip, min_size=1, max_size=80), st.integers(1, 6))
def test_reports_ignore_order_and_partitioning(spark, trips, parts):
    df = frame(spark, trips)
    shuffled = frame(spark, list(reversed(trips))).repartition(parts)
    assert rows_of(airport_trips(df), *AIRPORT) == rows_of(airport_trips(shuffled), *AIRPORT)
    assert rows_of(long_trips(df, min_trips=2), *LONG) == rows_of(long_trips(shuffled, min_trips=2), *LONG)
    assert rows_of(long_trips_as_coded(df, min_trips=2), *LONG) == rows_of(
        long_trips_as_coded(shuffled, min_trips=2), *LONG
    )


@SETTINGS
@given(st.lists(trip, min_size=1, max_size=80))
def test_as_coded_never_reports_more(spark, trips):
    df = frame(spark, trips)
    documented = {
        (r["vendor_id"], r["window_start_us"]): r["trips"] for r in long_trip_groups(df, min_trips=1).collect()
    }
    for r in long_trips_as_coded_groups(df, min_trips=1).collect():
        assert r["trips"] <= documented[(r["vendor_id"], r["window_start_us"])]
