"""Rides behind the records: trips that came twice, were corrected, or were refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.sources.schema import TRIP_COLUMNS

ROUTE = ("vendor_id", "pu_location_id", "do_location_id")
#: How far the meter times of two records of one ride may lie apart.
TOLERANCE_US = 10 * 60 * 1_000_000


def different_trips(trips: DataFrame) -> DataFrame:
    """One row for all deliveries that agree in every trip field."""
    return trips.dropDuplicates(list(TRIP_COLUMNS))


def _with_neighbours(trips: DataFrame, tolerance_us: int) -> DataFrame:
    """Each different trip, under its first delivery, that may start within ``tolerance_us`` of another on its route.

    Routes are cut into stretches of time, so that a busy one is shared out; a trip near the
    edge of its stretch always stays.  One shuffle serves both the copies and the neighbours.
    """
    start, length = F.unix_micros("pickup_ts"), 100 * tolerance_us
    stretch = [*ROUTE, "stretch"]
    dealt = trips.select(*TRIP_COLUMNS, "arrival_ts", "record_id", F.floor(start / F.lit(length)).alias("stretch")).repartition(*stretch)
    rides = dealt.groupBy("stretch", *TRIP_COLUMNS).agg(F.min(F.struct("arrival_ts", "record_id")).alias("at"))
    rides = rides.select(*stretch, "at", "total_amount", start.alias("start"), F.unix_micros("dropoff_ts").alias("end"))
    by_start = Window.partitionBy(*stretch).orderBy("start")
    near = lambda time, edge: F.abs(F.col("start") - F.coalesce(time, edge)) <= tolerance_us
    before, after = near(F.lag("start").over(by_start), F.col("stretch") * length), near(F.lead("start").over(by_start), (F.col("stretch") + 1) * length)
    return rides.withColumn("near", before | after).where("near").drop("stretch", "near")


def corrected_trips(trips: DataFrame, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """record_id, new_record_id, total_amount, new_total_amount of every trip that a later record of the same ride replaces.

    A trip stands for all deliveries with the same trip fields, under the arrival and record_id
    of the first.  A later trip of the same vendor and zones replaces it when pickup and
    dropoff are each at most ``tolerance_us`` apart; of several, the last one to arrive counts.

    Most trips have no other on their route that starts within the tolerance, and are left out
    first.  For the rest, both times are cut into cells as long as the tolerance, so only trips
    in neighbouring cells are compared.  All trips of one cell replace each other: the latest of
    a cell stands for it there, and a crowded cell needs no pairs within it.
    """
    rides = _with_neighbours(trips, tolerance_us)
    cell = lambda time: F.floor(F.col(time) / F.lit(tolerance_us))
    rides = rides.withColumns({"start_cell": cell("start"), "end_cell": cell("end")}).checkpoint()
    cells = [*ROUTE, "start_cell", "end_cell"]
    own = F.struct("at", "total_amount")
    replaced = rides.select(own.alias("ride"), F.max(own).over(Window.partitionBy(*cells)).alias("newest"))

    # Two cells that touch meet once: half of the cells around each one lie ahead of it.
    ahead = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))))
    moved = rides.withColumn("to", F.explode(ahead)).withColumns({"start_cell": F.col("start_cell") + F.col("to.i"), "end_cell": F.col("end_cell") + F.col("to.j")})
    here, other = (rides_of.select(*cells, own.alias(name), F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end")) for rides_of, name in ((rides, "here"), (moved, "other")))
    close = (F.abs(F.col("here_start") - F.col("other_start")) <= tolerance_us) & (F.abs(F.col("here_end") - F.col("other_end")) <= tolerance_us)
    across = here.join(other, cells).where(close).select(F.least("here", "other").alias("ride"), F.greatest("here", "other").alias("newest"))
    pairs = replaced.unionByName(across).where("newest.at > ride.at")
    return pairs.groupBy("ride").agg(F.max("newest").alias("newest")).select(
        F.col("ride.at.record_id").alias("record_id"), F.col("newest.at.record_id").alias("new_record_id"),
        F.col("ride.total_amount").alias("total_amount"), F.col("newest.total_amount").alias("new_total_amount"),
    )


def refund_charges(trips: DataFrame) -> DataFrame:
    """Each refund with the charge it most likely takes back: the vendor's latest on the same route up to then.

    A refund has a fare below zero, a charge one above zero.  Of charges with the same pickup,
    the lowest record_id counts.  Rows that share a record_id are copies of one.

    Refunds and charges are put in one order by pickup, and each refund takes the charge
    before it; only routes that have refunds are sorted.
    """
    named = trips.select("record_id", *ROUTE, "pickup_ts", "fare_amount")
    refunds = named.where("fare_amount < 0").dropDuplicates(["record_id"])
    charges = named.where((F.col("fare_amount") > 0) & ~F.isnan("fare_amount"))
    charges = charges.join(refunds.select(*ROUTE).distinct(), list(ROUTE), "left_semi")
    charges = charges.groupBy(*ROUTE, "pickup_ts").agg(F.min(F.struct("record_id", "pickup_ts", "fare_amount")).alias("charge"))
    both = charges.withColumn("refund", F.lit(None).cast("struct<record_id: bigint, fare_amount: float>")).unionByName(
        refunds.select(*ROUTE, "pickup_ts", F.lit(None).cast(charges.schema["charge"].dataType).alias("charge"), F.struct("record_id", "fare_amount").alias("refund"))
    )
    before = Window.partitionBy(*ROUTE).orderBy("pickup_ts", F.col("refund").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("charge", F.last("charge", ignorenulls=True).over(before)).where("refund is not null")
    return found.select(
        "refund.record_id", "vendor_id", "pickup_ts", "refund.fare_amount", F.col("charge.record_id").alias("charge_record_id"),
        F.col("charge.pickup_ts").alias("charge_pickup_ts"), F.col("charge.fare_amount").alias("charge_fare_amount"),
    )


_FIELDS = ", ".join(TRIP_COLUMNS)
DIFFERENT_TRIPS_SQL = f"SELECT DISTINCT {_FIELDS} FROM taxi_trips"

# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
CORRECTED_TRIPS_SQL = f"""
WITH t AS (
  SELECT {_FIELDS}, epoch_us(pickup_ts) AS p, epoch_us(dropoff_ts) AS d, min(arrival_ts) AS a,
         arg_min(record_id, {{'a': epoch_us(arrival_ts), 'r': record_id}}) AS record_id
  FROM taxi_trips GROUP BY {_FIELDS})
SELECT x.record_id, arg_max(y.record_id, {{'a': epoch_us(y.a), 'r': y.record_id}}) AS new_record_id, any_value(x.total_amount) AS total_amount,
       arg_max(y.total_amount, {{'a': epoch_us(y.a), 'r': y.record_id}}) AS new_total_amount
FROM t x JOIN t y USING (vendor_id, pu_location_id, do_location_id)
WHERE (y.a, y.record_id) > (x.a, x.record_id) AND abs(y.p - x.p) <= 600000000 AND abs(y.d - x.d) <= 600000000
GROUP BY x.record_id
"""

REFUND_CHARGES_SQL = """
WITH t AS (
  SELECT DISTINCT record_id, vendor_id, pu_location_id, do_location_id, timezone('UTC', pickup_ts) AS pickup_ts, fare_amount
  FROM taxi_trips WHERE NOT isnan(fare_amount)),
r AS (SELECT * FROM t WHERE fare_amount < 0), c AS (SELECT * FROM t WHERE fare_amount > 0)
SELECT r.record_id, any_value(r.vendor_id) AS vendor_id, any_value(r.pickup_ts) AS pickup_ts, any_value(r.fare_amount) AS fare_amount,
       arg_max(c.record_id, {'p': c.pickup_ts, 'r': -c.record_id}) AS charge_record_id, max(c.pickup_ts) AS charge_pickup_ts,
       arg_max(c.fare_amount, {'p': c.pickup_ts, 'r': -c.record_id}) AS charge_fare_amount
FROM r LEFT JOIN c ON r.vendor_id = c.vendor_id AND r.pu_location_id = c.pu_location_id AND r.do_location_id = c.do_location_id
  AND c.pickup_ts <= r.pickup_ts
GROUP BY r.record_id
"""
