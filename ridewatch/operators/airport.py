"""Airport trips: per vendor and UTC hour of pickup, passengers on airport-rate trips.

A trip qualifies when it carries at least two passengers at rate code 2 (the
airport flat rate); a null in either column excludes it.  Per vendor and 1-hour
pickup window (start included, end excluded, aligned to whole UTC hours) the
report gives the earliest pickup, the latest dropoff (which may belong to another
trip and fall after the window) and the passenger total.

Plan: scan (5 columns, filters pushed into Parquet) -> partial aggregate ->
one exchange on (vendor, window) -> final aggregate.  Grouping on the window as
well as the vendor spreads a hot vendor over many reducers, and the partial
aggregate means no raw row of a hot vendor crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import floor_to, hours

AIRPORT_RATE_CODE = 2
MIN_PASSENGERS = 2
AIRPORT_WINDOW_HOURS = 1

AIRPORT_FILTER_COLUMNS = ("record_id", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count")
AIRPORT_REPORT_COLUMNS = ("vendor_id", "first_pickup_ts", "last_dropoff_ts", "passengers")


def airport_condition(min_passengers: int = MIN_PASSENGERS, rate_code: int = AIRPORT_RATE_CODE):
    """The qualifying-trip predicate (null-safe: a null fails)."""
    return (F.col("passenger_count") >= min_passengers) & (F.col("rate_code_id") == rate_code)


def airport_trip_filter(
    trips: DataFrame, min_passengers: int = MIN_PASSENGERS, rate_code: int = AIRPORT_RATE_CODE
) -> DataFrame:
    """Qualifying trips narrowed to the report's fields (rate code dropped).

    Keeps ``record_id`` when the input has it, so rows can be traced back.
    """
    keep = [c for c in AIRPORT_FILTER_COLUMNS if c in trips.columns]
    return trips.where(airport_condition(min_passengers, rate_code)).select(*keep)


def airport_trips(
    trips: DataFrame,
    min_passengers: int = MIN_PASSENGERS,
    rate_code: int = AIRPORT_RATE_CODE,
    window_hours: int = AIRPORT_WINDOW_HOURS,
    watermark_delay: str = "0 seconds",
) -> DataFrame:
    """The airport report: vendor_id, first_pickup_ts, last_dropoff_ts, passengers.

    Works on batch and streaming input.  On a stream the filter is applied before
    the zero-delay watermark, so only qualifying trips move event time, and each
    window is appended once, when the watermark passes its end.
    """
    kept = trips.where(airport_condition(min_passengers, rate_code)).select(
        "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count"
    )
    if kept.isStreaming:
        # Streaming state is evicted by the event-time window struct.
        kept = kept.withWatermark("pickup_ts", watermark_delay)
        grouped = kept.groupBy(F.col("vendor_id"), F.window("pickup_ts", f"{window_hours} hours").alias("window"))
    else:
        # Batch groups on the window start in epoch microseconds: a cheap hash key.
        start_us = F.unix_micros(floor_to(F.col("pickup_ts"), hours(window_hours)))
        grouped = kept.groupBy(F.col("vendor_id"), start_us.alias("window_start_us"))
    agg = grouped.agg(
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("dropoff_ts").alias("last_dropoff_ts"),
        F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
    )
    return agg.select(*AIRPORT_REPORT_COLUMNS)


# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
AIRPORT_TRIP_FILTER_SQL = """
SELECT record_id, vendor_id, timezone('UTC', pickup_ts) AS pickup_ts,
       timezone('UTC', dropoff_ts) AS dropoff_ts, passenger_count
FROM taxi_trips
WHERE passenger_count >= 2 AND rate_code_id = 2
"""

AIRPORT_TRIPS_HOURLY_SQL = """
WITH t AS (
  SELECT vendor_id, timezone('UTC', pickup_ts) AS pickup_ts,
         timezone('UTC', dropoff_ts) AS dropoff_ts, passenger_count
  FROM taxi_trips
  WHERE passenger_count >= 2 AND rate_code_id = 2)
SELECT vendor_id, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM t
GROUP BY vendor_id, time_bucket(INTERVAL 1 HOUR, pickup_ts, TIMESTAMP '1970-01-01')
"""
