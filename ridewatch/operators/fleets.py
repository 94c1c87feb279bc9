"""What fleets do over time: cars on the road, shifts, routes and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.durations import duration_ms
from ridewatch.functions.timekeys import MICROS_PER_HOUR, floor_to, utc_date
from ridewatch.operators.rides import DIFFERENT_TRIPS_SQL, different_trips

#: Registers of a route summary, as a power of two: an error of 0.8 % is usual.
SUMMARY_BITS = 14


def peak_cars_on_road(trips: DataFrame) -> DataFrame:
    """vendor_id, peak_cars, peak_start_ts, peak_end_ts: the most trips under way at once, and when that first was.

    A trip is under way from its pickup up to, but not at, its dropoff.

    Starts and ends are summed up by moment, and moments by day; a running count over a
    vendor's days carries into each day, so a large fleet is counted day by day at once.
    """
    driven = different_trips(trips).where("dropoff_ts > pickup_ts")
    events = driven.select("vendor_id", F.explode(F.array(
        F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("dropoff_ts").alias("ts"), F.lit(-1).alias("change"))
    )).alias("e"))
    moments = events.groupBy("vendor_id", "e.ts").agg(F.sum("e.change").alias("change")).where("change <> 0")
    moments = moments.withColumn("day", utc_date(F.col("ts"))).checkpoint()
    earlier = Window.partitionBy("vendor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("vendor_id", "day").agg(F.sum("change").alias("change"))
    days = days.select("vendor_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("vendor_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    cars = moments.withColumn("within", F.sum("change").over(so_far)).join(days, ["vendor_id", "day"])
    cars = cars.select("vendor_id", "ts", (F.col("before") + F.col("within")).alias("cars"))
    peak = cars.groupBy("vendor_id").agg(F.max("cars").alias("peak_cars"), F.min_by("ts", F.struct(-F.col("cars"), "ts")).alias("peak_start_ts"))
    # After the peak the number can only fall, so the next moment with a change ends it.
    after = moments.join(peak, "vendor_id").where("ts > peak_start_ts")
    return after.groupBy("vendor_id", "peak_cars", "peak_start_ts").agg(F.min("ts").alias("peak_end_ts")).select("vendor_id", "peak_cars", "peak_start_ts", "peak_end_ts")


def fleet_shifts(trips: DataFrame) -> DataFrame:
    """vendor_id, shift_start_ts, shift_end_ts, trips: the stretches of a fleet's trips without an idle hour.

    Trips picked up in the same clock hour always share a shift, so each vendor's hours are
    summed up first and shifts are cut between hours.
    """
    end = F.greatest("pickup_ts", "dropoff_ts")
    hourly = different_trips(trips).groupBy("vendor_id", floor_to(F.col("pickup_ts"), MICROS_PER_HOUR).alias("hour")).agg(
        F.min("pickup_ts").alias("first"), F.max(end).alias("last"), F.count("*").alias("trips")
    )
    order = Window.partitionBy("vendor_id").orderBy("hour")
    busy_until = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    idle_us = F.unix_micros("first") - F.unix_micros(busy_until)
    marked = hourly.withColumn("new", F.coalesce((idle_us >= MICROS_PER_HOUR).cast("int"), F.lit(1)))
    shifts = marked.withColumn("shift", F.sum("new").over(order)).groupBy("vendor_id", "shift")
    return shifts.agg(F.min("first").alias("shift_start_ts"), F.max("last").alias("shift_end_ts"), F.sum("trips").alias("trips")).drop("shift")


def route_travel_times(trips: DataFrame) -> DataFrame:
    """pu_location_id, do_location_id, trips, median_ms, p90_ms: typical and slow travel times of each route.

    The median is the least duration that half of the trips or more don't exceed, p90 the
    least that nine tenths don't; trips that take no time are left out.  Equal durations are
    counted before a route's are put in order.
    """
    route = ("pu_location_id", "do_location_id")
    taken = different_trips(trips).select(*route, duration_ms(F.col("pickup_ts"), F.col("dropoff_ts")).alias("ms")).where("ms > 0")
    counted = taken.groupBy(*route, "ms").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*route).orderBy("ms").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumns({"up_to": up_to, "all": F.sum("n").over(Window.partitionBy(*route))})
    least = lambda share: F.min(F.when(10 * F.col("up_to") >= share * F.col("all"), F.col("ms")))
    return ranked.groupBy(*route).agg(F.sum("n").alias("trips"), least(5).alias("median_ms"), least(9).alias("p90_ms"))


def route_summaries(trips: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """vendor_id, day, routes: a sketch of the routes that each vendor served on each day; sketches of several days can be merged."""
    route = F.shiftleft(F.col("pu_location_id").cast("bigint"), 32) + F.col("do_location_id")
    return trips.groupBy("vendor_id", utc_date(F.col("pickup_ts")).alias("day")).agg(F.hll_sketch_agg(route, bits).alias("routes"))


def vendor_route_reach(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """vendor_id, last_day and, for each span, an estimate of the different routes in the days that end with last_day.

    Reads stored ``route_summaries`` only, whatever the spans.
    """
    days = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    spread = summaries.select("vendor_id", "day", "routes", days).withColumn("last_day", F.date_add("day", F.col("ago")))
    merged = spread.groupBy("vendor_id", "last_day").agg(F.min("ago").alias("least"), *(
        F.hll_union_agg(F.when(F.col("ago") < span, F.col("routes"))).alias(f"merged_{span}") for span in spans
    )).where("least = 0")  # only days with trips of their own
    names = [f"routes_{span}_day{'s' if span > 1 else ''}" for span in spans]
    return merged.select("vendor_id", "last_day", *(F.hll_sketch_estimate(f"merged_{span}").cast("double").alias(name) for span, name in zip(spans, names)))


# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
_TIMED = f"SELECT *, timezone('UTC', pickup_ts) AS p, timezone('UTC', dropoff_ts) AS d FROM ({DIFFERENT_TRIPS_SQL})"

PEAK_CARS_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMED}) WHERE d > p),
e AS (SELECT vendor_id, p AS ts, 1 AS c FROM t UNION ALL SELECT vendor_id, d, -1 FROM t),
m AS (SELECT vendor_id, ts, sum(c) AS c FROM e GROUP BY ALL),
n AS (SELECT vendor_id, ts, sum(c) OVER (PARTITION BY vendor_id ORDER BY ts) AS cars FROM m),
k AS (SELECT vendor_id, max(cars) AS peak_cars FROM n GROUP BY vendor_id),
s AS (SELECT vendor_id, peak_cars, min(ts) AS peak_start_ts FROM n JOIN k USING (vendor_id) WHERE cars = peak_cars GROUP BY ALL)
SELECT vendor_id, CAST(peak_cars AS BIGINT) AS peak_cars, peak_start_ts, min(ts) AS peak_end_ts
FROM s JOIN n USING (vendor_id) WHERE ts > peak_start_ts AND cars < peak_cars GROUP BY ALL
"""

FLEET_SHIFTS_SQL = f"""
WITH t AS (SELECT vendor_id, p, greatest(p, d) AS e FROM ({_TIMED})),
b AS (SELECT *, max(e) OVER (PARTITION BY vendor_id ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS until FROM t),
s AS (SELECT *, sum(CASE WHEN until IS NULL OR p >= until + INTERVAL 1 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY vendor_id ORDER BY p) AS shift FROM b)
SELECT vendor_id, min(p) AS shift_start_ts, max(e) AS shift_end_ts, count(*) AS trips FROM s GROUP BY vendor_id, shift
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
WITH t AS (SELECT pu_location_id, do_location_id, (epoch_us(d) - epoch_us(p)) // 1000 AS ms FROM ({_TIMED}) WHERE epoch_us(d) - epoch_us(p) >= 1000)
SELECT pu_location_id, do_location_id, count(*) AS trips, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.9) AS p90_ms
FROM t GROUP BY ALL
"""
