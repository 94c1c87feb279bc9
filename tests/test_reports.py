"""Hand-traced cases for the airport and long-trips reports."""

from __future__ import annotations

import datetime as dt

from ridewatch.operators.airport import airport_trip_filter, airport_trips
from ridewatch.operators.long_trips import ARRIVAL_ORDER, long_trips, long_trips_as_coded, reading_diff
from ridewatch.operators.long_trips import long_trip_groups, long_trips_as_coded_groups
from tests.helpers import rows_of, trips_frame

AIRPORT_ROWS = [
    # vendor, pickup, dropoff, passengers, rate code
    (1, "2019-06-01 00:05:00", "2019-06-01 00:50:00", 2, 2),
    (1, "2019-06-01 00:10:00", "2019-06-01 01:30:00", 3, 2),
    (2, "2019-06-01 00:15:00", "2019-06-01 00:55:00", 2, 2),
    (2, "2019-06-01 00:16:00", "2019-06-01 02:00:00", 0, 2),
    (1, "2019-06-01 00:20:00", "2019-06-01 02:40:00", 1, 2),
    (1, "2019-06-01 00:30:00", "2019-06-01 02:45:00", 4, 1),
    (1, "2019-06-01 00:59:59", "2019-06-01 01:20:00", 2, 2),
    (1, "2019-06-01 01:00:00", "2019-06-01 01:45:00", 6, 2),
    # nulls never qualify
    (3, "2019-06-01 00:05:00", "2019-06-01 00:50:00", None, 2),
    (3, "2019-06-01 00:05:00", "2019-06-01 00:50:00", 4, None),
]


def _airport(spark):
    return trips_frame(
        spark,
        [
            dict(vendor_id=v, pickup_ts=p, dropoff_ts=d, passenger_count=n, rate_code_id=r)
            for v, p, d, n, r in AIRPORT_ROWS
        ],
    )


def T(text):
    return dt.datetime.fromisoformat(text)


def test_airport_report(spark):
    got = rows_of(airport_trips(_airport(spark)), "vendor_id", "first_pickup_ts", "last_dropoff_ts", "passengers")
    assert got == [
        (1, T("2019-06-01 00:05:00"), T("2019-06-01 01:30:00"), 7),
        (1, T("2019-06-01 01:00:00"), T("2019-06-01 01:45:00"), 6),
        (2, T("2019-06-01 00:15:00"), T("2019-06-01 00:55:00"), 2),
    ]


def test_airport_filter_keeps_repeats_and_drops_rate(spark):
    df = _airport(spark)
    doubled = df.unionByName(df)
    out = airport_trip_filter(doubled)
    assert out.columns == ["record_id", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count"]
    assert out.count() == 2 * 5


LONG_ROWS = [
    # seq, vendor, pickup, dropoff
    (1, 1, "2019-06-01 00:00:00", "2019-06-01 00:20:00"),
    (2, 1, "2019-06-01 00:05:00", "2019-06-01 00:30:00"),
    (3, 1, "2019-06-01 00:10:00", "2019-06-01 00:29:59"),
    (4, 1, "2019-06-01 00:12:00", "2019-06-01 00:55:00"),
    (5, 1, "2019-06-01 00:15:00", "2019-06-01 00:40:00"),
    (6, 1, "2019-06-01 00:20:00", "2019-06-01 00:45:00"),
    (7, 2, "2019-06-01 02:40:00", "2019-06-01 03:05:00"),
    (8, 2, "2019-06-01 02:45:00", "2019-06-01 03:10:00"),
    (9, 2, "2019-06-01 02:50:00", "2019-06-01 03:15:00"),
    (10, 2, "2019-06-01 02:59:59", "2019-06-01 03:25:00"),
    (11, 2, "2019-06-01 03:00:00", "2019-06-01 03:25:00"),
    (12, 3, "2019-06-01 06:00:00", "2019-06-01 06:25:00"),
    (13, 3, "2019-06-01 06:01:00", "2019-06-01 06:26:00"),
    (14, 3, "2019-06-01 06:02:00", "2019-06-01 06:27:00"),
    (15, 3, "2019-06-01 06:03:00", "2019-06-01 06:28:00"),
    (16, 3, "2019-06-01 06:04:00", "2019-06-01 07:09:00"),
    (17, 4, "2019-06-01 09:00:00", "2019-06-01 09:25:00"),
    (18, 4, "2019-06-01 09:40:00", "2019-06-01 10:05:00"),
    (19, 4, "2019-06-01 10:10:00", "2019-06-01 10:35:00"),
    (20, 4, "2019-06-01 10:11:00", "2019-06-01 10:36:00"),
    (21, 4, "2019-06-01 10:12:00", "2019-06-01 10:37:00"),
    (22, 4, "2019-06-01 10:13:00", "2019-06-01 10:38:00"),
    (23, 4, "2019-06-01 10:14:00", "2019-06-01 10:39:00"),
    (24, 5, "2019-06-01 12:00:00", "2019-06-01 12:25:00"),
    (25, 5, "2019-06-01 12:01:00", "2019-06-01 12:26:00"),
    (26, 5, "2019-06-01 12:02:00", "2019-06-01 12:27:00"),
    (27, 5, "2019-06-01 12:03:00", "2019-06-01 12:28:00"),
    (28, 5, "2019-06-01 12:40:00", "2019-06-01 13:05:00"),
    (29, 6, "2019-06-01 15:00:00", "2019-06-01 15:25:00"),
    (30, 6, "2019-06-01 15:01:00", "2019-06-01 15:26:00"),
    (31, 6, "2019-06-01 15:02:00", "2019-06-01 15:27:00"),
    (32, 6, "2019-06-01 15:03:00", "2019-06-01 15:28:00"),
    (33, 6, "2019-06-01 15:40:00", "2019-06-01 16:05:00"),
    (34, 6, "2019-06-01 15:50:00", "2019-06-01 15:55:00"),
    (35, 7, "2019-06-01 18:00:00", "2019-06-01 18:25:00"),
    (36, 7, "2019-06-01 18:01:00", "2019-06-01 18:26:00"),
    (37, 7, "2019-06-01 18:02:00", "2019-06-01 18:27:00"),
    (38, 7, "2019-06-01 18:03:00", "2019-06-01 18:28:00"),
    (39, 7, "2019-06-01 18:40:00", "2019-06-01 18:05:00"),
    (40, 8, "2019-06-01 23:40:00", "2019-06-02 00:05:00"),
    (41, 8, "2019-06-01 23:41:00", "2019-06-02 00:06:00"),
    (42, 8, "2019-06-01 23:42:00", "2019-06-02 00:07:00"),
    (43, 8, "2019-06-01 23:43:00", "2019-06-02 00:08:00"),
    (44, 8, "2019-06-01 23:44:00", "2019-06-02 00:09:00"),
]

REPORT = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")
D = dt.date(2019, 6, 1)


def _long(spark):
    return trips_frame(
        spark,
        [
            dict(record_id=s, vendor_id=v, pickup_ts=p, dropoff_ts=d, arrival_ts=p)
            for s, v, p, d in LONG_ROWS
        ],
    )


def test_long_trips_documented(spark):
    assert rows_of(long_trips(_long(spark)), *REPORT) == [
        (1, D, 5, T("2019-06-01 00:00:00"), T("2019-06-01 00:55:00")),
        (3, D, 5, T("2019-06-01 06:00:00"), T("2019-06-01 07:09:00")),
        (4, D, 7, T("2019-06-01 09:00:00"), T("2019-06-01 10:39:00")),
        (5, D, 5, T("2019-06-01 12:00:00"), T("2019-06-01 13:05:00")),
        (6, D, 5, T("2019-06-01 15:00:00"), T("2019-06-01 16:05:00")),
        (8, D, 5, T("2019-06-01 23:40:00"), T("2019-06-02 00:09:00")),
    ]


AS_CODED = [
    (1, D, 5, T("2019-06-01 00:00:00"), T("2019-06-01 00:55:00")),
    (4, D, 5, T("2019-06-01 10:10:00"), T("2019-06-01 10:39:00")),
    (5, D, 5, T("2019-06-01 12:00:00"), T("2019-06-01 13:05:00")),
    (8, D, 5, T("2019-06-01 23:40:00"), T("2019-06-02 00:09:00")),
]


def test_long_trips_as_coded(spark):
    assert rows_of(long_trips_as_coded(_long(spark)), *REPORT) == AS_CODED


def test_long_trips_as_coded_ignores_partitioning(spark):
    shuffled = _long(spark).repartition(7).orderBy("dropoff_ts")
    assert rows_of(long_trips_as_coded(shuffled), *REPORT) == AS_CODED


def test_arrival_order_equals_pickup_order_when_they_agree(spark):
    # arrival_ts is the pickup here, and record ids follow pickups.
    assert rows_of(long_trips_as_coded(_long(spark), ARRIVAL_ORDER), *REPORT) == AS_CODED


def test_reading_diff(spark):
    trips = _long(spark)
    diff = reading_diff(long_trip_groups(trips), long_trips_as_coded_groups(trips))
    got = rows_of(diff, "vendor_id", "documented_trips", "as_coded_trips", "same_row")
    assert got == [
        (1, 5, 5, True),
        (3, 5, None, False),
        (4, 7, 5, False),
        (5, 5, 5, True),
        (6, 5, None, False),
        (8, 5, 5, True),
    ]
