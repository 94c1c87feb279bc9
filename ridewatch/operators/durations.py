"""Per-trip durations and both long-trip flags (a narrow projection, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.durations import (
    LONG_TRIP_MINUTES,
    duration_ms,
    whole_minutes,
    wrapped_minutes,
)

TRIP_DURATION_COLUMNS = (
    "record_id",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "duration_ms",
    "minutes",
    "wrapped_minutes",
    "is_long",
    "is_long_as_coded",
)


def trip_durations(trips: DataFrame, min_minutes: int = LONG_TRIP_MINUTES) -> DataFrame:
    """record_id, vendor_id, pickup_ts, dropoff_ts, duration_ms, minutes,
    wrapped_minutes, is_long (documented rule) and is_long_as_coded (wrapped rule)."""
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    with_minutes = trips.select(
        "record_id",
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        duration_ms(pickup, dropoff).alias("duration_ms"),
        whole_minutes(pickup, dropoff).alias("minutes"),
        wrapped_minutes(pickup, dropoff).alias("wrapped_minutes"),
    )
    return with_minutes.select(
        "*",
        (F.col("minutes") >= min_minutes).alias("is_long"),
        (F.col("wrapped_minutes") >= min_minutes).alias("is_long_as_coded"),
    )


# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
TRIP_DURATIONS_SQL = """
SELECT record_id, vendor_id, timezone('UTC', pickup_ts) AS pickup_ts,
       timezone('UTC', dropoff_ts) AS dropoff_ts,
       CAST(trunc((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1000.0) AS BIGINT) AS duration_ms,
       CAST(trunc(duration_ms / 60000.0) AS BIGINT) AS minutes,
       CAST(trunc(CAST(trunc(duration_ms / 1000.0) AS BIGINT) % 3600 / 60.0) AS INTEGER) AS wrapped_minutes,
       minutes >= 20 AS is_long,
       wrapped_minutes >= 20 AS is_long_as_coded
FROM taxi_trips
"""
