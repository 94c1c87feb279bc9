"""Two feeds of the same trips, reconciled as both arrive."""

from __future__ import annotations

import pytest

from ridewatch.sources.schema import TRIP_COLUMNS
from ridewatch.sources.tables import read_taxi_trips, read_trip_lines
from ridewatch.streaming.reconciliation import LINES, RECORDS, FeedReconciliation, replay_feeds
from tests.helpers import rows_of, trips_frame

COUNTS = ("vendor_id", "matched_trips", "records_only", "lines_only")
# (trip, feed, day and hour of delivery), made up for the test
ARRIVALS = [
    (1, RECORDS, "01 00"), (1, LINES, "04 00"),  # just in time
    (2, RECORDS, "01 00"), (2, LINES, "04 01"),  # an hour too late
    (3, LINES, "01 02"), (3, RECORDS, "02 00"), (3, LINES, "09 00"), (3, RECORDS, "09 00"),  # later copies change nothing
    (4, RECORDS, "01 05"), (4, RECORDS, "08 00"), (4, LINES, "08 00"),  # the first record counts, not the one near the line
    (5, LINES, "09 00"), (6, RECORDS, "09 00"), (6, RECORDS, "09 00"),
]
EXPECTED = [(1, 1, 0, 0), (2, 0, 1, 1), (3, 1, 0, 0), (4, 0, 1, 1), (5, 0, 0, 1), (6, 0, 1, 0)]


def _deliveries(spark, arrivals):
    rows = [{"vendor_id": trip, "store_and_fwd_flag": feed, "arrival_ts": f"2019-06-{at}:00:00"} for trip, feed, at in arrivals]
    frame = trips_frame(spark, rows).withColumnRenamed("arrival_ts", "seen_ts")
    return frame.withColumn("feed", frame.store_and_fwd_flag).selectExpr("feed", *(c if c != "store_and_fwd_flag" else "'' AS store_and_fwd_flag" for c in TRIP_COLUMNS), "seen_ts")


@pytest.mark.parametrize("order", ["together", "records first", "lines first"])
@pytest.mark.parametrize("size", [3, 20])
def test_counts_whatever_the_batches(spark, scratch, order, size):
    by_time = sorted(ARRIVALS, key=lambda a: a[2])
    if order != "together":
        by_time.sort(key=lambda a: a[1] != order.split()[0])  # one feed lags behind the other throughout
    job = FeedReconciliation(scratch)
    for batch, at in enumerate(range(0, len(by_time), size)):
        for _ in range(2 if batch == 1 else 1):  # a batch may run again
            job(_deliveries(spark, by_time[at : at + size]), batch)
    for _ in range(2):
        job.finish(spark)
    assert rows_of(job.summary(spark), *COUNTS) == EXPECTED


def test_a_trip_is_settled_once_its_time_is_over(spark, scratch):
    job = FeedReconciliation(scratch)
    job(_deliveries(spark, [(1, RECORDS, "01 00"), (2, RECORDS, "09 00")]), 0)
    assert job.summary(spark).count() == 0  # no line has come yet, so trip 1 may still be matched
    job(_deliveries(spark, [(3, LINES, "04 01")]), 1)
    assert rows_of(job.summary(spark), *COUNTS) == [(1, 0, 1, 0), (3, 0, 0, 1)]


def test_a_feed_without_rows(spark, scratch, small_tables):
    trips, lines = read_taxi_trips(spark, small_tables), read_trip_lines(spark, small_tables)
    job = replay_feeds(spark, trips, lines.limit(0), f"{scratch}/one", 24 * 60)
    totals = job.summary(spark).groupBy().sum("matched_trips", "records_only", "lines_only").first()
    assert tuple(totals) == (0, trips.select(*TRIP_COLUMNS).distinct().count(), 0)
    assert replay_feeds(spark, trips.limit(0), lines.limit(0), f"{scratch}/none").summary(spark).count() == 0


def test_a_batch_moves_each_trip_once(spark, scratch):
    job = FeedReconciliation(scratch)
    job(_deliveries(spark, [(1, RECORDS, "01 00")]), 0)
    trips = job.by_trip(_deliveries(spark, [(1, LINES, "02 00"), (2, LINES, "02 00")]), 1)
    rows = job.outcomes(trips, job._seen(spark, [], 1), {RECORDS: None, LINES: None})
    assert rows_of(rows, "vendor_id", "outcome") == [(1, "matched"), (2, "waiting")]
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan
    shuffles = [line for line in rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2  # the trips, and the keys of earlier ones
