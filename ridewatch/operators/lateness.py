"""What an event-time stream drops as late, computed over the whole input at once.

A stream reads its input in micro-batches (here: rows grouped by a batch key such
as the UTC hour of arrival, or the file modification time), in batch-key order.
With a zero-delay watermark, the watermark in force for a batch is the latest
event time (pickup) among the rows of all *earlier* batches.  A row is late when
its tumbling window ends at or before that watermark; late rows are dropped, and
rows of the same batch never make each other late.

This module computes that split exactly as a batch job:

1. per batch key, the latest pickup (partial aggregate: one row per batch);
2. an exclusive running maximum over batch keys gives each batch its watermark
   (:func:`watermark_table`; several streams' watermarks come from one
   aggregate); the table has one row per batch, is materialized to the
   checkpoint folder and counted, and is broadcast only when that count is
   within a bound (otherwise a shuffle join is used);
3. each row is joined to its batch's watermark and compared with its window end.

It states exactly what the Structured Streaming jobs in
:mod:`ridewatch.streaming` emit, and it serves audits of late data on tables
that were delivered with arrival times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import MICROS_PER_HOUR, floor_to
from ridewatch.operators.airport import AIRPORT_TRIPS_HOURLY_SQL
from ridewatch.operators.long_trips import AS_CODED_SQL_TEMPLATE, LONG_TRIPS_3H_SQL

# Largest watermark table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_BATCHES = 2_000_000


def arrival_hour(col: str = "arrival_ts") -> Column:
    """Batch key of a table read as a stream of hourly deliveries: the UTC hour."""
    return floor_to(F.col(col), MICROS_PER_HOUR)


def watermark_table(
    rows: DataFrame, batch_key: str, streams: dict[str, Column | None], event_col: str = "pickup_ts"
) -> DataFrame:
    """Watermarks of one or more streams over the same batches, from one aggregate.

    ``streams`` maps a column name to the filter of the rows that move that
    stream's watermark (None: every row).  Each watermark is the latest
    ``event_col`` over all earlier batches (null for the first batch: nothing is
    late yet).  The table has one row per batch and one column per stream; it
    is materialized in the checkpoint folder, so callers that join it several
    times read it once.
    """
    maxes = [
        F.max(F.col(event_col) if keep is None else F.when(keep, F.col(event_col))).alias(f"_max_{name}")
        for name, keep in streams.items()
    ]
    per_batch = rows.groupBy(batch_key).agg(*maxes)
    earlier = Window.orderBy(batch_key).rowsBetween(Window.unboundedPreceding, -1)
    table = per_batch.select(batch_key, *[F.max(f"_max_{name}").over(earlier).alias(name) for name in streams])
    return table.checkpoint(eager=True)


def with_watermark(rows: DataFrame, marks: DataFrame, batch_key: str, mark: str) -> DataFrame:
    """``rows`` with ``watermark_ts``: the watermark column ``mark`` of their batch.

    The watermark table has one row per batch; it is broadcast when it holds at
    most ``MAX_BROADCAST_BATCHES`` rows, else joined with a shuffle.
    """
    side = marks.select(batch_key, F.col(mark).alias("watermark_ts"))
    if marks.count() <= MAX_BROADCAST_BATCHES:
        side = F.broadcast(side)
    return rows.join(side, batch_key, "left")


def _window_start_and_end(event_col: str, window_us: int) -> tuple[Column, Column]:
    start = floor_to(F.col(event_col), window_us)
    return start, F.timestamp_micros(F.unix_micros(start) + F.lit(window_us))


def on_time_by(
    rows: DataFrame,
    marks: DataFrame,
    batch_key: str,
    mark: str,
    window_us: int,
    event_col: str = "pickup_ts",
) -> DataFrame:
    """Rows of ``rows`` not late under watermark column ``mark`` of a :func:`watermark_table`."""
    _, end = _window_start_and_end(event_col, window_us)
    joined = with_watermark(rows, marks, batch_key, mark)
    return joined.where(~F.coalesce(end <= F.col("watermark_ts"), F.lit(False))).select(*rows.columns)


def split_late(
    rows: DataFrame,
    batch_key: str,
    window_us: int,
    event_col: str = "pickup_ts",
) -> DataFrame:
    """``rows`` with ``window_start``, ``watermark_ts`` and ``is_late`` added.

    ``rows`` must already be the rows that move the watermark (for example, only
    qualifying trips for a report that filters before its watermark).
    """
    marks = watermark_table(rows, batch_key, {"watermark_ts": None}, event_col)
    joined = with_watermark(rows, marks, batch_key, "watermark_ts")
    start, end = _window_start_and_end(event_col, window_us)
    late = F.coalesce(end <= F.col("watermark_ts"), F.lit(False))
    return joined.withColumn("window_start", start).withColumn("is_late", late)


def on_time(
    rows: DataFrame,
    batch_key: str,
    window_us: int,
    event_col: str = "pickup_ts",
) -> DataFrame:
    """The rows the stream keeps (original columns only)."""
    marks = watermark_table(rows, batch_key, {"watermark_ts": None}, event_col)
    return on_time_by(rows, marks, batch_key, "watermark_ts", window_us, event_col)


def delay_tradeoff(rows: DataFrame, batch_key: str, window_us: int, matters: Column | None = None) -> DataFrame:
    """delay_hours, late_trips, incomplete_windows: what a stream loses at each watermark delay.

    A delay of d hours holds every batch's watermark back by d hours.  There is a row for
    no delay, and one for each delay that saves trips an hour less would lose.  A window is
    incomplete when it loses a row for which ``matters`` is true (None: any row).

    Rows of one vendor, window and batch share their fate, so they are summed up first; the
    watermarks come from those sums, and the input is read once.
    """
    _, end = _window_start_and_end("pickup_ts", window_us)
    counted = F.lit(1) if matters is None else F.when(matters, 1)
    groups = rows.groupBy("vendor_id", end.alias("window_end"), F.col(batch_key).alias("batch")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(counted).alias("counted"), F.max("pickup_ts").alias("pickup_ts")
    ).checkpoint(eager=True)
    marks = watermark_table(groups, "batch", {"watermark_ts": None})
    behind_us = F.unix_micros("watermark_ts") - F.unix_micros("window_end")
    # A group is late at every delay below this one.
    late = with_watermark(groups, marks, "batch", "watermark_ts").where(behind_us >= 0).select(
        "vendor_id", "window_end", "trips", "counted", (F.floor(behind_us / MICROS_PER_HOUR) + 1).alias("delay_hours")
    )
    trips = late.groupBy("delay_hours").agg(F.sum("trips").alias("trips"))
    windows = late.where("counted > 0").groupBy("vendor_id", "window_end").agg(F.max("delay_hours").alias("delay_hours"))
    windows = windows.groupBy("delay_hours").agg(F.count(F.lit(1)).alias("windows"))
    none = rows.sparkSession.range(1).select(F.col("id").alias("delay_hours"), F.lit(0).cast("bigint").alias("trips"))
    longer = Window.orderBy(F.desc("delay_hours")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour of delay at most
    lost = lambda name: F.coalesce(F.sum(name).over(longer), F.lit(0).cast("bigint"))
    return trips.unionByName(none).join(windows, "delay_hours", "left").select(
        "delay_hours", lost("trips").alias("late_trips"), lost("windows").alias("incomplete_windows")
    )


# Each delay tried on every late row, as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
WATERMARK_DELAY_TRADEOFF_SQL = """
WITH k AS (
  SELECT 'jfkTrips.csv' AS report, 1 AS size, true AS counted, * FROM taxi_trips WHERE passenger_count >= 2 AND rate_code_id = 2
  UNION ALL
  SELECT 'largeTrips.csv', 3, epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000, * FROM taxi_trips),
b AS (
  SELECT report, counted, vendor_id, timezone('UTC', pickup_ts) AS p, date_trunc('hour', timezone('UTC', arrival_ts)) AS b,
         to_timestamp((epoch_us(pickup_ts) // (size * 3600000000) + 1) * size * 3600)::TIMESTAMP AS e FROM k),
m AS (
  SELECT report, b, max(max(p)) OVER (PARTITION BY report ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM b GROUP BY report, b),
late AS (SELECT * FROM b JOIN m USING (report, b) WHERE e <= wm),
delays AS (
  SELECT report, unnest(range(0, CAST(coalesce(max(date_diff('hour', e, wm)), 0) + 2 AS BIGINT))) AS delay_hours
  FROM (SELECT DISTINCT report FROM k) LEFT JOIN late USING (report) GROUP BY report),
lost AS (
  SELECT d.report, delay_hours, count(vendor_id) AS late_trips,
         count(DISTINCT CASE WHEN counted THEN (vendor_id, e) END) AS incomplete_windows
  FROM delays d LEFT JOIN late l ON l.report = d.report AND e <= wm - to_hours(delay_hours)
  GROUP BY d.report, delay_hours)
SELECT * FROM lost
QUALIFY delay_hours = 0 OR late_trips < lag(late_trips) OVER (PARTITION BY report ORDER BY delay_hours)
"""

# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests:
# hourly arrival batches, zero-delay watermark over earlier batches.
AIRPORT_LATE_TRIPS_SQL = """
WITH k AS (
  SELECT record_id, vendor_id, timezone('UTC', pickup_ts) AS pickup_ts,
         timezone('UTC', dropoff_ts) AS dropoff_ts, passenger_count,
         timezone('UTC', arrival_ts) AS arrival_ts,
         time_bucket(INTERVAL 1 HOUR, timezone('UTC', arrival_ts), TIMESTAMP '1970-01-01') AS b
  FROM taxi_trips WHERE passenger_count >= 2 AND rate_code_id = 2),
m AS (
  SELECT b, max(max(pickup_ts)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM k GROUP BY b)
SELECT record_id, vendor_id, pickup_ts, arrival_ts,
       time_bucket(INTERVAL 1 HOUR, pickup_ts, TIMESTAMP '1970-01-01') AS window_start,
       wm AS watermark_ts
FROM k JOIN m USING (b)
WHERE time_bucket(INTERVAL 1 HOUR, pickup_ts, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR <= wm
"""

LONG_TRIPS_LATE_TRIPS_SQL = """
WITH k AS (
  SELECT record_id, vendor_id, timezone('UTC', pickup_ts) AS pickup_ts,
         timezone('UTC', dropoff_ts) AS dropoff_ts,
         timezone('UTC', arrival_ts) AS arrival_ts,
         time_bucket(INTERVAL 1 HOUR, timezone('UTC', arrival_ts), TIMESTAMP '1970-01-01') AS b
  FROM taxi_trips),
m AS (
  SELECT b, max(max(pickup_ts)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM k GROUP BY b)
SELECT record_id, vendor_id, pickup_ts, dropoff_ts, arrival_ts,
       time_bucket(INTERVAL 3 HOUR, pickup_ts, TIMESTAMP '1970-01-01') AS window_start,
       wm AS watermark_ts,
       epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000 AS is_long
FROM k JOIN m USING (b)
WHERE time_bucket(INTERVAL 3 HOUR, pickup_ts, TIMESTAMP '1970-01-01') + INTERVAL 3 HOUR <= wm
"""

# Rows a stream keeps: {KEEP} filters the rows that move the watermark, {BATCH}
# is the micro-batch key and {HOURS} the window size.
ON_TIME_SQL_TEMPLATE = """
SELECT * EXCLUDE (b, wm) FROM (
  SELECT k.*, m.wm FROM (
    SELECT *, {BATCH} AS b
    FROM taxi_trips WHERE {KEEP}) k
  JOIN (
    SELECT b, max(max(pickup_ts)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
    FROM (SELECT pickup_ts, {BATCH} AS b
          FROM taxi_trips WHERE {KEEP})
    GROUP BY b) m USING (b))
WHERE wm IS NULL
   OR time_bucket(INTERVAL {HOURS} HOUR, timezone('UTC', pickup_ts), TIMESTAMP '1970-01-01')
      + INTERVAL {HOURS} HOUR > timezone('UTC', wm)
"""

ARRIVAL_HOUR_SQL = "time_bucket(INTERVAL 1 HOUR, timezone('UTC', arrival_ts), TIMESTAMP '1970-01-01')"
AIRPORT_KEEP_SQL = "passenger_count >= 2 AND rate_code_id = 2"
AIRPORT_ON_TIME_SQL = ON_TIME_SQL_TEMPLATE.format(KEEP=AIRPORT_KEEP_SQL, HOURS=1, BATCH=ARRIVAL_HOUR_SQL)
LONG_TRIPS_ON_TIME_SQL = ON_TIME_SQL_TEMPLATE.format(KEEP="true", HOURS=3, BATCH=ARRIVAL_HOUR_SQL)

# What each hourly-batch report stream emits, over its on-time rows.
AIRPORT_TRIPS_STREAM_SQL = AIRPORT_TRIPS_HOURLY_SQL.replace("FROM taxi_trips", f"FROM ({AIRPORT_ON_TIME_SQL})")
LONG_TRIPS_STREAM_SQL = LONG_TRIPS_3H_SQL.replace("FROM taxi_trips", f"FROM ({LONG_TRIPS_ON_TIME_SQL})")
LONG_TRIPS_STREAM_AS_CODED_SQL = AS_CODED_SQL_TEMPLATE.format(
    ORDER="pickup_ts, dropoff_ts", SOURCE=f"({LONG_TRIPS_ON_TIME_SQL})"
)
