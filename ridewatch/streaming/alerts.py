"""Alerts on long trips: raised as soon as a vendor's fifth long trip of a 3-hour window arrives.

The report waits until a window has closed; an alert does not.  The state of a window is
its count and span, so it stays a few numbers however many trips arrive.  There is no
watermark: a window of any age can still raise its alert, once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridewatch.functions.durations import is_long
from ridewatch.operators.long_trips import MIN_LONG_TRIPS, window_start_us
from ridewatch.sources.tables import read_taxi_trips
from ridewatch.streaming.replay import PERIOD_HOURS, replay
from ridewatch.streaming.reports import read_trip_stream, start_append
from ridewatch.workspace import new_work_dir, use_utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALERT = "vendor_id int, window_us long, arrival_us long, record_id long, first_us long, last_us long"
_STATE = "trips long, first_us long, last_us long"


def _count_up(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, needed: int) -> Iterator[pd.DataFrame]:
    """Adds a batch's long trips, in arrival order, to a window's count; yields its alert when that reaches ``needed``."""
    trips, first, last = state.get if state.exists else (0, None, None)
    missing = needed - trips
    if missing <= 0:
        return
    earliest = None
    for chunk in chunks:  # only the first few arrivals matter, so no more are held
        both = chunk if earliest is None else pd.concat([earliest, chunk])
        earliest = both.sort_values(["arrival_us", "record_id"]).head(missing)
    if earliest is None or earliest.empty:
        return
    starts, ends = int(earliest["pickup_us"].min()), int(earliest["dropoff_us"].max())
    first, last = (starts, ends) if first is None else (min(first, starts), max(last, ends))
    state.update((trips + len(earliest), first, last))
    if len(earliest) == missing:
        fifth = earliest.iloc[-1]
        row = (key[0], key[1], int(fifth["arrival_us"]), int(fifth["record_id"]), first, last)
        yield pd.DataFrame([row], columns=[c.split()[0] for c in _ALERT.split(", ")])


def long_trip_alerts(trips: DataFrame, min_trips: int = MIN_LONG_TRIPS) -> DataFrame:
    """One alert per vendor and 3-hour window of a trip stream, when its ``min_trips``-th long trip arrives.

    Batches come in arrival order; within one, trips are ordered by arrival_ts and record_id.
    """
    long_rows = trips.where(is_long(F.col("pickup_ts"), F.col("dropoff_ts"))).select(
        "vendor_id",
        window_start_us(F.col("pickup_ts")).alias("window_us"),
        F.unix_micros("arrival_ts").alias("arrival_us"),
        "record_id",
        F.unix_micros("pickup_ts").alias("pickup_us"),
        F.unix_micros("dropoff_ts").alias("dropoff_us"),
    )
    alerts = long_rows.groupBy("vendor_id", "window_us").applyInPandasWithState(
        lambda key, chunks, state: _count_up(key, chunks, state, min_trips),
        _ALERT, _STATE, "append", GroupStateTimeout.NoTimeout,
    )
    return alerts.select(
        "vendor_id",
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros("arrival_us").alias("alert_ts"),
        "record_id",
        F.timestamp_micros("first_us").alias("first_pickup_ts"),
        F.timestamp_micros("last_us").alias("last_dropoff_ts"),
    )


def replay_alerts(spark: SparkSession, trips: DataFrame, work: str, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Replay stored ``trips`` as arriving files under the new folder ``work``, stopping after each period; the alerts raised."""

    def start(source: str):
        stream = read_trip_stream(spark, source, max_files_per_trigger=None)
        return [start_append(long_trip_alerts(stream), f"{work}/alerts", f"{work}/checkpoint")]

    replay(spark, trips, work, start, period_hours, "arrival_ts")
    return spark.read.parquet(f"{work}/alerts")


def long_trip_alerts_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts that a stream over taxi_trips raises, with one micro-batch for each week of arrivals."""
    use_utc(spark)
    return replay_alerts(spark, read_taxi_trips(spark, tables_dir), new_work_dir(spark, "alerts"))


# The same alerts as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
LONG_TRIP_ALERTS_SQL = """
WITH l AS (
  SELECT vendor_id, record_id, timezone('UTC', pickup_ts) AS p, timezone('UTC', dropoff_ts) AS d,
         timezone('UTC', arrival_ts) AS a,
         time_bucket(INTERVAL 3 HOUR, timezone('UTC', pickup_ts), TIMESTAMP '1970-01-01') AS window_start
  FROM taxi_trips WHERE epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000),
n AS (SELECT *, row_number() OVER (PARTITION BY vendor_id, window_start ORDER BY a, record_id) AS i FROM l)
SELECT vendor_id, window_start, max(a) AS alert_ts, arg_max(record_id, i) AS record_id,
       min(p) AS first_pickup_ts, max(d) AS last_dropoff_ts
FROM n WHERE i <= 5 GROUP BY vendor_id, window_start HAVING count(*) = 5
"""
