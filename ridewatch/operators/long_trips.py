"""Long trips: vendors with five or more long trips in a fixed 3-hour pickup window.

Two readings of the same report:

``long_trips`` (documented)
    A trip is long when it lasts at least 20 minutes.  Long trips are grouped by
    vendor and 3-hour pickup window (UTC 00:00, 03:00, ...; start included, end
    excluded).  Groups with at least five long trips are reported with their
    count, earliest pickup, latest dropoff and the UTC day of the earliest pickup.
    Plan: scan 3 columns -> filter -> partial aggregate -> exchange -> final
    aggregate -> HAVING.  Fully associative, so a hot vendor is pre-aggregated.

``long_trips_as_coded`` (the hour-wrapped reading)
    Every row of a group takes part in an order-dependent fold.  Flags use
    hour-wrapped minutes (65 minutes reads as 5).  The state starts as the first
    row; a short state is replaced by the next row; a long state skips short rows
    and merges long ones (earliest start, latest end, counts added), and the merged
    span's flag is recomputed, so the count restarts when the span lands in the
    first 20 minutes of an hour.  Groups whose final count is at least five are
    reported with the final span.

The fold is not associative, so it cannot be partially aggregated.  One aggregate over
one scan first removes what the fold does not need: copies of a long trip become one
row with a count, and of a group's short rows only the last stays.  (A short row in a
long state is skipped, and in a short state it is replaced by whatever comes next, so
only one that follows the last long row can matter.)  What is left is shuffled on the
group key and sorted by Spark's external sorter, and ``mapInPandas`` walks the sorted
batches with the current group's state alone, so no group is ever held in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.durations import LONG_TRIP_MINUTES, is_long, is_long_wrapped
from ridewatch.functions.timekeys import floor_to, hours, utc_date

MIN_LONG_TRIPS = 5
LONG_WINDOW_HOURS = 3

LONG_REPORT_COLUMNS = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")

# Orders of the as-coded fold: by pickup (the batch job) or by arrival (the stream).
PICKUP_ORDER = ("pickup_ts", "dropoff_ts")
ARRIVAL_ORDER = ("arrival_ts", "record_id")


def long_trip_groups(
    trips: DataFrame,
    min_minutes: int = LONG_TRIP_MINUTES,
    min_trips: int = MIN_LONG_TRIPS,
    window_hours: int = LONG_WINDOW_HOURS,
    watermark_delay: str = "0 seconds",
) -> DataFrame:
    """Documented report with the window kept: report columns + window_start
    (+ window_start_us, the grouping key, on batch input)."""
    base = trips.select("vendor_id", "pickup_ts", "dropoff_ts")
    if base.isStreaming:
        # The watermark sits below the long filter, so every trip moves event time.
        base = base.withWatermark("pickup_ts", watermark_delay)
    long_rows = base.where(is_long(F.col("pickup_ts"), F.col("dropoff_ts"), min_minutes))
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("dropoff_ts").alias("last_dropoff_ts"),
    ]
    report = [
        "vendor_id",
        utc_date(F.col("first_pickup_ts")).alias("trip_day"),
        "trips",
        "first_pickup_ts",
        "last_dropoff_ts",
    ]
    if base.isStreaming:
        # Streaming state is evicted by the event-time window struct.
        grouped = long_rows.groupBy(F.col("vendor_id"), F.window("pickup_ts", f"{window_hours} hours").alias("window"))
        agg = grouped.agg(*aggs)
        return agg.where(F.col("trips") >= min_trips).select(*report, F.col("window.start").alias("window_start"))
    # Batch groups on the window start in epoch microseconds: a cheap hash key,
    # and the same partitioning the as-coded fold uses, so joins of the two
    # readings need no further exchange.
    keyed = long_rows.withColumn("window_start_us", window_start_us(F.col("pickup_ts"), window_hours))
    agg = keyed.groupBy("vendor_id", "window_start_us").agg(*aggs)
    return agg.where(F.col("trips") >= min_trips).select(
        *report, F.timestamp_micros("window_start_us").alias("window_start"), "window_start_us"
    )


def window_start_us(pickup, window_hours: int = LONG_WINDOW_HOURS):
    """Epoch microseconds of the start of the UTC-aligned window holding ``pickup``."""
    return F.unix_micros(floor_to(pickup, hours(window_hours)))


def long_trips(
    trips: DataFrame,
    min_minutes: int = LONG_TRIP_MINUTES,
    min_trips: int = MIN_LONG_TRIPS,
    window_hours: int = LONG_WINDOW_HOURS,
    watermark_delay: str = "0 seconds",
) -> DataFrame:
    """The documented long-trips report (batch or streaming input)."""
    groups = long_trip_groups(trips, min_minutes, min_trips, window_hours, watermark_delay)
    return groups.select(*LONG_REPORT_COLUMNS)


def long_trips_sliding(
    trips: DataFrame, min_minutes: int = LONG_TRIP_MINUTES, min_trips: int = MIN_LONG_TRIPS, window_hours: int = LONG_WINDOW_HOURS
) -> DataFrame:
    """The documented report over windows that start at every whole UTC hour.

    Long trips are first summed up per vendor and hour of pickup; each hour's sums then
    count towards the ``window_hours`` windows that hold it, so rows are never multiplied.
    """
    long_rows = trips.select("vendor_id", "pickup_ts", "dropoff_ts").where(
        is_long(F.col("pickup_ts"), F.col("dropoff_ts"), min_minutes)
    )
    hourly = long_rows.groupBy("vendor_id", window_start_us("pickup_ts", 1).alias("hour_us")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_ts").alias("first"), F.max("dropoff_ts").alias("last")
    )
    starts = F.array(*(F.col("hour_us") - hours(h) for h in range(window_hours)))
    windows = hourly.withColumn("start_us", F.explode(starts)).groupBy("vendor_id", "start_us").agg(
        F.sum("trips").alias("trips"), F.min("first").alias("first_pickup_ts"), F.max("last").alias("last_dropoff_ts")
    )
    return windows.where(F.col("trips") >= min_trips).select(
        "vendor_id",
        F.timestamp_micros("start_us").alias("window_start"),
        utc_date(F.col("first_pickup_ts")).alias("trip_day"),
        "trips",
        "first_pickup_ts",
        "last_dropoff_ts",
    )


# The same result as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
LONG_TRIPS_SLIDING_SQL = """
WITH l AS (
  SELECT vendor_id, timezone('UTC', pickup_ts) AS p, timezone('UTC', dropoff_ts) AS d FROM taxi_trips
  WHERE epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000),
w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, p, TIMESTAMP '1970-01-01') - to_hours(h) AS window_start
  FROM l, (SELECT unnest([0, 1, 2]) AS h))
SELECT vendor_id, window_start, CAST(min(p) AS DATE) AS trip_day, count(*) AS trips,
       min(p) AS first_pickup_ts, max(d) AS last_dropoff_ts
FROM w GROUP BY vendor_id, window_start HAVING count(*) >= 5
"""


# --- the as-coded fold -------------------------------------------------------

# The fold runs in Python workers; ship this module's functions by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOLD_SCHEMA = "vendor_id int, window_start_us bigint, span_start_us bigint, span_end_us bigint, trips bigint"


def _wrapped_long_us(span_us: int, min_minutes: int) -> bool:
    """Hour-wrapped rule on a span in microseconds, with truncation toward zero."""
    sign = -1 if span_us < 0 else 1
    seconds = (abs(span_us) // 1_000_000) * sign
    remainder = (abs(seconds) % 3600) * sign
    minutes = (abs(remainder) // 60) * sign
    return minutes >= min_minutes


def _fold_sorted(batches: Iterator[pd.DataFrame], min_minutes: int) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by (vendor_id, window_start_us, _key) into one row per group.

    A row with ``copies`` acts as so many equal rows, in constant work.
    """
    key = None
    start = end = count = 0
    long_state = False
    out: dict[str, list] = {k: [] for k in ("vendor_id", "window_start_us", "span_start_us", "span_end_us", "trips")}

    def emit() -> None:
        out["vendor_id"].append(key[0])
        out["window_start_us"].append(key[1])
        out["span_start_us"].append(start)
        out["span_end_us"].append(end)
        out["trips"].append(count)

    for pdf in batches:
        vendors = pdf["vendor_id"].astype("object").where(pdf["vendor_id"].notna(), None).tolist()
        windows = pdf["window_start_us"].tolist()
        starts = pdf["start_us"].tolist()
        ends = pdf["end_us"].tolist()
        longs = pdf["is_long"].tolist()
        copies = pdf["copies"].tolist()
        for v, w, s, e, lg, n in zip(vendors, windows, starts, ends, longs, copies):
            row_key = (v, w)
            if row_key != key:
                if key is not None:
                    emit()
                key, start, end, count, long_state = row_key, s, e, n if lg else 0, lg
            elif not long_state:
                start, end, count, long_state = s, e, n if lg else 0, lg
            elif lg:
                start = min(start, s)
                end = max(end, e)
                long_state = _wrapped_long_us(end - start, min_minutes)
                if long_state or n == 1:
                    count += n
                else:  # the first copy makes the span short, the second starts afresh
                    start, end, count, long_state = s, e, n - 1, True
        if out["trips"]:
            yield _fold_frame(out)
            out = {k: [] for k in out}
    if key is not None:
        emit()
        yield _fold_frame(out)


def _fold_frame(out: dict[str, list]) -> pd.DataFrame:
    frame = pd.DataFrame(out)
    frame["vendor_id"] = frame["vendor_id"].astype("Int32")
    return frame


def _decimal_lit(value: int, digits: int):
    return F.lit(Decimal(value)).cast(f"decimal({digits},0)")


def packed_order_key(trips: DataFrame, order: Sequence[str]):
    """One ``decimal(38,0)`` that sorts like the tuple of ``order`` columns.

    Timestamps take 18 digits (epoch microseconds shifted to be non-negative),
    integers 20 (shifted by 2^63).  A single decimal keeps the aggregate that
    picks a window's last short row hash-based (a struct maximum would force a
    sort-based aggregate) and gives the fold one sort key.
    """
    parts = []
    for name in order:
        dtype = trips.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            parts.append((F.unix_micros(F.col(name)).cast("decimal(18,0)") + _decimal_lit(10**17, 18), 18))
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            parts.append((F.col(name).cast("decimal(20,0)") + _decimal_lit(2**63, 20), 20))
        else:
            raise TypeError(f"cannot order the fold by {name} of type {dtype.simpleString()}")
    if sum(d for _, d in parts) > 38:
        raise ValueError(f"order columns {list(order)} do not fit one decimal(38,0) key")
    key, _ = parts[0]
    for part, digits in parts[1:]:
        key = key * _decimal_lit(10**digits, digits + 1) + part
    return key.cast("decimal(38,0)")


def long_trips_as_coded_groups(
    trips: DataFrame,
    order_by: Sequence[str] = PICKUP_ORDER,
    min_minutes: int = LONG_TRIP_MINUTES,
    min_trips: int = MIN_LONG_TRIPS,
    window_hours: int = LONG_WINDOW_HOURS,
) -> DataFrame:
    """As-coded report with the window kept: report columns + window_start, window_start_us.

    ``order_by`` names the columns that order each group's rows for the fold
    (timestamps or integers); ties between rows equal in those columns must be
    rows that are equal for the fold (exact copies, or equal pickup and dropoff).
    """
    order = list(order_by)
    needed = list(dict.fromkeys(["vendor_id", "pickup_ts", "dropoff_ts", *order]))
    base = trips.select(*needed).where(F.col("pickup_ts").isNotNull())
    rows = base.select(
        "vendor_id",
        window_start_us(F.col("pickup_ts"), window_hours).alias("window_start_us"),
        packed_order_key(base, order).alias("_key"),
        F.unix_micros("pickup_ts").alias("start_us"),
        F.unix_micros("dropoff_ts").alias("end_us"),
        F.coalesce(is_long_wrapped(F.col("pickup_ts"), F.col("dropoff_ts"), min_minutes), F.lit(False)).alias(
            "is_long"
        ),
    )
    # Long rows are grouped with their copies, short rows all together.
    own = [F.when(F.col("is_long"), F.col(c)).alias(f"long_{c}") for c in ("_key", "start_us", "end_us")]
    needed_rows = rows.groupBy("vendor_id", "window_start_us", "is_long", *own).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("_key").alias("_key"),
        F.max_by("start_us", "_key").alias("last_start_us"),
        F.max_by("end_us", "_key").alias("last_end_us"),
    )
    needed_rows = needed_rows.withColumns(
        {c: F.when(F.col("is_long"), F.col(f"long_{c}")).otherwise(F.col(f"last_{c}")) for c in ("start_us", "end_us")}
    )
    # repartition (not rebalance): adaptive execution may coalesce these
    # partitions but never splits one, so a window's rows stay in one task.
    sequence = (
        needed_rows.select("vendor_id", "window_start_us", "_key", "start_us", "end_us", "is_long", "copies")
        .repartition("vendor_id", "window_start_us")
        .sortWithinPartitions("vendor_id", "window_start_us", "_key")
    )
    folded = sequence.mapInPandas(lambda it: _fold_sorted(it, min_minutes), _FOLD_SCHEMA)
    return folded.where(F.col("trips") >= min_trips).select(
        "vendor_id",
        utc_date(F.timestamp_micros("span_start_us")).alias("trip_day"),
        "trips",
        F.timestamp_micros("span_start_us").alias("first_pickup_ts"),
        F.timestamp_micros("span_end_us").alias("last_dropoff_ts"),
        F.timestamp_micros("window_start_us").alias("window_start"),
        "window_start_us",
    )


def long_trips_as_coded(
    trips: DataFrame,
    order_by: Sequence[str] = PICKUP_ORDER,
    min_minutes: int = LONG_TRIP_MINUTES,
    min_trips: int = MIN_LONG_TRIPS,
    window_hours: int = LONG_WINDOW_HOURS,
) -> DataFrame:
    """The as-coded long-trips report (batch input)."""
    groups = long_trips_as_coded_groups(trips, order_by, min_minutes, min_trips, window_hours)
    return groups.select(*LONG_REPORT_COLUMNS)


def reading_diff(documented: DataFrame, as_coded: DataFrame) -> DataFrame:
    """Reconcile the two readings per vendor and window.

    Both inputs carry report columns plus ``window_start_us`` (as given by
    :func:`long_trip_groups` and :func:`long_trips_as_coded_groups` on batch
    input).  Output: vendor_id, window_start, documented_trips, as_coded_trips,
    same_row (true only when both rows exist and agree on all five report
    columns).  Both sides come out of exchanges on (vendor_id, window_start_us),
    so the full outer join reuses that partitioning.
    """
    d = documented.select(
        "vendor_id", "window_start_us", *[F.col(c).alias(f"d_{c}") for c in LONG_REPORT_COLUMNS[1:]]
    )
    a = as_coded.select(
        "vendor_id", "window_start_us", *[F.col(c).alias(f"a_{c}") for c in LONG_REPORT_COLUMNS[1:]]
    )
    joined = d.join(a, ["vendor_id", "window_start_us"], "full_outer")
    both = F.col("d_trips").isNotNull() & F.col("a_trips").isNotNull()
    same = both
    for c in LONG_REPORT_COLUMNS[1:]:
        same = same & F.col(f"d_{c}").eqNullSafe(F.col(f"a_{c}"))
    return joined.select(
        "vendor_id",
        F.timestamp_micros("window_start_us").alias("window_start"),
        F.col("d_trips").alias("documented_trips"),
        F.col("a_trips").alias("as_coded_trips"),
        F.coalesce(same, F.lit(False)).alias("same_row"),
    )


# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
LONG_TRIPS_3H_SQL = """
WITH t AS (
  SELECT vendor_id, timezone('UTC', pickup_ts) AS pickup_ts, timezone('UTC', dropoff_ts) AS dropoff_ts
  FROM taxi_trips
  WHERE epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000)
SELECT vendor_id, CAST(min(pickup_ts) AS DATE) AS trip_day, count(*) AS trips,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM t
GROUP BY vendor_id, time_bucket(INTERVAL 3 HOUR, pickup_ts, TIMESTAMP '1970-01-01')
HAVING count(*) >= 5
"""

# The fold as a list reduction; {ORDER} is the order of each group's rows and
# {SOURCE} the relation holding the trips.
AS_CODED_SQL_TEMPLATE = """
WITH t AS (
  SELECT vendor_id, record_id, arrival_ts,
         timezone('UTC', pickup_ts) AS pickup_ts, timezone('UTC', dropoff_ts) AS dropoff_ts,
         CAST(trunc(CAST(trunc((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1000000.0) AS BIGINT) % 3600 / 60.0)
              AS INTEGER) >= 20 AS lg
  FROM {SOURCE}),
f AS (
  SELECT vendor_id,
         time_bucket(INTERVAL 3 HOUR, pickup_ts, TIMESTAMP '1970-01-01') AS window_start,
         list_reduce(
           list({{'lo': pickup_ts, 'hi': dropoff_ts, 'n': CAST(lg AS BIGINT), 'lg': lg}} ORDER BY {ORDER}),
           lambda a, x: CASE
             WHEN NOT a.lg THEN x
             WHEN NOT x.lg THEN a
             ELSE {{'lo': least(a.lo, x.lo), 'hi': greatest(a.hi, x.hi), 'n': a.n + 1,
                    'lg': CAST(trunc(CAST(trunc((epoch_us(greatest(a.hi, x.hi)) - epoch_us(least(a.lo, x.lo)))
                                                / 1000000.0) AS BIGINT) % 3600 / 60.0) AS INTEGER) >= 20}}
             END) AS r
  FROM t
  GROUP BY vendor_id, window_start)
SELECT vendor_id, CAST(r.lo AS DATE) AS trip_day, r.n AS trips,
       r.lo AS first_pickup_ts, r.hi AS last_dropoff_ts
FROM f
WHERE r.n >= 5
"""

LONG_TRIPS_AS_CODED_SQL = AS_CODED_SQL_TEMPLATE.format(ORDER="pickup_ts, dropoff_ts", SOURCE="taxi_trips")

LONG_TRIPS_AS_CODED_ARRIVAL_ORDER_SQL = AS_CODED_SQL_TEMPLATE.format(
    ORDER="arrival_ts, record_id", SOURCE="taxi_trips"
)

LONG_TRIPS_READING_DIFF_SQL = f"""
WITH d AS ({LONG_TRIPS_3H_SQL}),
a AS ({LONG_TRIPS_AS_CODED_SQL}),
dk AS (SELECT *, time_bucket(INTERVAL 3 HOUR, first_pickup_ts, TIMESTAMP '1970-01-01') AS w FROM d),
ak AS (SELECT *, time_bucket(INTERVAL 3 HOUR, first_pickup_ts, TIMESTAMP '1970-01-01') AS w FROM a)
SELECT coalesce(dk.vendor_id, ak.vendor_id) AS vendor_id, coalesce(dk.w, ak.w) AS window_start,
       dk.trips AS documented_trips, ak.trips AS as_coded_trips,
       coalesce(dk.trips IS NOT NULL AND ak.trips IS NOT NULL
                AND dk.trip_day = ak.trip_day AND dk.trips = ak.trips
                AND dk.first_pickup_ts = ak.first_pickup_ts
                AND dk.last_dropoff_ts = ak.last_dropoff_ts, false) AS same_row
FROM dk FULL OUTER JOIN ak ON dk.vendor_id = ak.vendor_id AND dk.w = ak.w
"""
