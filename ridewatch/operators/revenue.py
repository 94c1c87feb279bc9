"""Revenue by vendor, day and pickup zone, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import utc_date

#: Amounts beyond this are faults of a meter: the trip counts, its amount doesn't.
LARGEST_AMOUNT = 1e12


def revenue_statements(trips: DataFrame) -> DataFrame:
    """vendor_id, trip_day, pu_location_id, trips, revenue: a row for each combination and each subtotal.

    A null in one of the first three means all of them; ``trips`` must have no nulls there.
    Each amount is rounded to whole cents, halves away from zero, and summed exactly.  Trips
    are summed up by the finest combination first, so only its rows are repeated for the
    subtotals.
    """
    sound = F.abs("total_amount") <= LARGEST_AMOUNT  # not so for NaN
    cents = F.when(sound, F.col("total_amount").cast("double").cast("decimal(16,2)")).otherwise(F.lit(0).cast("decimal(16,2)"))
    keys = ("vendor_id", "trip_day", "pu_location_id")
    finest = trips.withColumn("trip_day", utc_date(F.col("pickup_ts"))).groupBy(*keys).agg(
        F.count("*").alias("trips"), F.sum(cents.cast("decimal(38,2)")).alias("revenue")
    )
    return finest.cube(*keys).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))


# The same statements as DuckDB SQL over a relation {TRIPS} that holds every trip once, used by the tests.
REVENUE_STATEMENTS_SQL = """
SELECT vendor_id, CAST(pickup_ts AS DATE) AS trip_day, pu_location_id, count(*) AS trips,
       CAST(sum(CASE WHEN isfinite(total_amount) AND abs(total_amount) <= 1e12
                THEN CAST(CAST(total_amount AS DOUBLE) AS DECIMAL(38,2)) ELSE 0 END) AS DECIMAL(38,2)) AS revenue
FROM ({TRIPS}) GROUP BY CUBE (vendor_id, CAST(pickup_ts AS DATE), pu_location_id)
"""
