"""Reports published in several runs, and alerts whatever the batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridewatch.operators.long_trips import long_trips
from ridewatch.plans.corrections import latest_publication, publish_days
from ridewatch.sources.tables import read_taxi_trips
from ridewatch.streaming.alerts import replay_alerts
from tests.helpers import rows_of

LOG = ("publish_day", "report", "vendor_id", "window_start", "first_pickup_ts", "last_dropoff_ts", "amount")


def test_publishing_in_two_runs_logs_the_same_as_in_one(spark, scratch, small_tables):
    trips = read_taxi_trips(spark, small_tables)
    publish_days(trips, f"{scratch}/all", f"{scratch}/log-of-one")
    later = F.col("arrival_ts") >= F.lit("2025-04-12").cast("timestamp")
    publish_days(trips.where(~later), f"{scratch}/first", f"{scratch}/log")
    publish_days(trips.where(later), f"{scratch}/second", f"{scratch}/log", earlier_totals=f"{scratch}/first")
    one, two = (spark.read.parquet(f"{scratch}/{name}").fillna(-1, "previous_amount") for name in ("log-of-one", "log"))
    assert rows_of(one, *LOG, "previous_amount") == rows_of(two, *LOG, "previous_amount")
    assert two.where("previous_amount > 0").count() > 0
    totals = spark.read.parquet(f"{scratch}/second")
    assert rows_of(totals, *LOG[1:]) == rows_of(spark.read.parquet(f"{scratch}/all"), *LOG[1:])
    report = latest_publication(totals).where("report = 'largeTrips.csv'").withColumnRenamed("amount", "trips")
    columns = ("vendor_id", "trips", "first_pickup_ts", "last_dropoff_ts")
    assert rows_of(report, *columns) == rows_of(long_trips(trips), *columns)


def test_alerts_do_not_depend_on_the_batches(spark, scratch, small_tables):
    trips = read_taxi_trips(spark, small_tables)
    columns = ("vendor_id", "window_start", "alert_ts", "record_id", "first_pickup_ts", "last_dropoff_ts")
    weekly = rows_of(replay_alerts(spark, trips, f"{scratch}/weekly", 24 * 7), *columns)
    monthly = rows_of(replay_alerts(spark, trips, f"{scratch}/monthly", 24 * 60), *columns)
    assert weekly == monthly and len(weekly) == long_trips(trips).count()
