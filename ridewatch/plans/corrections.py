"""Both reports published day by day, with a log of what each publication adds or corrects.

A trip that arrives late changes a report that is already out.  Every publication covers
all trips that arrived up to its day, so nothing is ever too late to count; the log tells
the reports' users which rows changed.

Running totals per report, vendor and window carry over from one run to the next, so a
run reads only the trips that arrived since, for one day or for many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.durations import is_long
from ridewatch.functions.timekeys import floor_to, hours, utc_date
from ridewatch.operators.airport import AIRPORT_WINDOW_HOURS, airport_condition
from ridewatch.operators.long_trips import LONG_WINDOW_HOURS, MIN_LONG_TRIPS
from ridewatch.plans.report_files import AIRPORT_REPORT_FILE, LONG_TRIPS_REPORT_FILE
from ridewatch.workspace import scratch_dir

KEY = ("report", "vendor_id", "window_start")
TOTALS = (*KEY, "first_pickup_ts", "last_dropoff_ts", "amount")


def _daily_sums(trips: DataFrame) -> DataFrame:
    """What each arrival day adds to each row of the two reports."""

    def sums(rows: DataFrame, report: str, window_hours: int, amount) -> DataFrame:
        keys = (
            utc_date(F.col("arrival_ts")).alias("publish_day"),
            F.lit(report).alias("report"),
            F.col("vendor_id"),
            floor_to(F.col("pickup_ts"), hours(window_hours)).alias("window_start"),
        )
        return rows.groupBy(*keys).agg(
            F.min("pickup_ts").alias("first_pickup_ts"), F.max("dropoff_ts").alias("last_dropoff_ts"), amount.alias("amount")
        )

    passengers = F.sum(F.col("passenger_count").cast("bigint"))
    airport = sums(trips.where(airport_condition()), AIRPORT_REPORT_FILE, AIRPORT_WINDOW_HOURS, passengers)
    long_rows = trips.where(is_long(F.col("pickup_ts"), F.col("dropoff_ts")))
    return airport.unionByName(sums(long_rows, LONG_TRIPS_REPORT_FILE, LONG_WINDOW_HOURS, F.count(F.lit(1))))


def _published(amount):
    """Whether a window's total is in its report: the long-trips report leaves small windows out."""
    return (F.col("report") != LONG_TRIPS_REPORT_FILE) | (amount >= MIN_LONG_TRIPS)


def publish_days(trips: DataFrame, totals_dir: str, log_dir: str, earlier_totals: str | None = None) -> None:
    """Publish both reports once for each UTC arrival day of ``trips``.

    ``earlier_totals`` is the ``totals_dir`` of the run before; ``trips`` then holds later
    arrival days only.  ``totals_dir``, a new folder, gets the totals of every window up to the
    last day (:func:`latest_publication` reads the reports from it), and the new and
    corrected report rows are appended to ``log_dir``.
    """
    spark = trips.sparkSession
    sums = _daily_sums(trips)
    if earlier_totals:
        before = spark.read.parquet(earlier_totals).withColumn("publish_day", F.lit(None).cast("date"))
        sums = sums.unionByName(before)
    by_day = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("publish_day"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    history = sums.select(
        "publish_day",
        *KEY,
        F.min("first_pickup_ts").over(so_far).alias("first_pickup_ts"),
        F.max("last_dropoff_ts").over(so_far).alias("last_dropoff_ts"),
        F.sum("amount").over(so_far).alias("amount"),
        (F.sum("amount").over(so_far) - F.col("amount")).alias("amount_before"),
        F.lead(F.lit(True)).over(by_day).isNull().alias("is_latest"),
    )
    with scratch_dir(spark, "report-history") as work:
        history.write.parquet(work)
        stored = spark.read.schema(history.schema).parquet(work)
        stored.where("is_latest").select(*TOTALS).write.parquet(totals_dir)
        # Every arrival raises its window's amount, so each row of a new day is new or corrected.
        was_out = (F.col("amount_before") > 0) & _published(F.col("amount_before"))
        changed = stored.where(F.col("publish_day").isNotNull() & _published(F.col("amount")))
        changed.select(
            "publish_day", *TOTALS, F.when(was_out, F.col("amount_before")).alias("previous_amount")
        ).write.mode("append").parquet(log_dir)


def latest_publication(totals: DataFrame) -> DataFrame:
    """The rows of both reports as last published."""
    return totals.where(_published(F.col("amount")))


# The log as DuckDB SQL over a ``taxi_trips`` view, used by the tests: each day's reports
# are worked out afresh from all trips up to that day, then compared with the day before.
DAILY_REPORT_CORRECTIONS_SQL = """
WITH t AS (
  SELECT *, timezone('UTC', pickup_ts) AS p, timezone('UTC', dropoff_ts) AS d,
         CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day
  FROM taxi_trips),
r AS (
  SELECT arrival_day, 'jfkTrips.csv' AS report, vendor_id, p, d, passenger_count AS amount, 1 AS least,
         time_bucket(INTERVAL 1 HOUR, p, TIMESTAMP '1970-01-01') AS window_start
  FROM t WHERE passenger_count >= 2 AND rate_code_id = 2
  UNION ALL
  SELECT arrival_day, 'largeTrips.csv', vendor_id, p, d, 1, 5,
         time_bucket(INTERVAL 3 HOUR, p, TIMESTAMP '1970-01-01')
  FROM t WHERE epoch_us(d) - epoch_us(p) >= 1200000000),
published AS (
  SELECT publish_day, report, vendor_id, window_start, min(p) AS first_pickup_ts, max(d) AS last_dropoff_ts,
         CAST(sum(amount) AS BIGINT) AS amount
  FROM (SELECT DISTINCT arrival_day AS publish_day FROM t) JOIN r ON arrival_day <= publish_day
  GROUP BY publish_day, report, vendor_id, window_start, least HAVING sum(amount) >= least)
SELECT *, lag(amount) OVER k AS previous_amount FROM published
WINDOW k AS (PARTITION BY report, vendor_id, window_start ORDER BY publish_day)
QUALIFY lag(amount) OVER k IS NULL
     OR (lag(amount) OVER k, lag(first_pickup_ts) OVER k, lag(last_dropoff_ts) OVER k)
        IS DISTINCT FROM (amount, first_pickup_ts, last_dropoff_ts)
"""
