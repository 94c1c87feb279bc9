"""Report files: one tuple-text file per report, replaced on every run.

The reports are small (one row per vendor and window), so each is written by a
single task after a ``repartition(1)``; the aggregation above it keeps its full
parallelism (``coalesce(1)`` would have pulled the final aggregate into one
task).  Files are first written to a staging folder made by this run inside the
output folder and then moved into place, so a failed run never leaves a partial
report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.text import tuple_text
from ridewatch.workspace import list_files, publish_file, remove_own_dir

AIRPORT_REPORT_FILE = "jfkTrips.csv"
LONG_TRIPS_REPORT_FILE = "largeTrips.csv"


def airport_report_lines(report: DataFrame) -> DataFrame:
    """Airport report rows as ``(vendor,first_pickup,last_dropoff,passengers)`` lines."""
    return report.select(
        tuple_text(
            (F.col("vendor_id"), "int"),
            (F.col("first_pickup_ts"), "ts"),
            (F.col("last_dropoff_ts"), "ts"),
            (F.col("passengers"), "int"),
        ).alias("line")
    )


def long_trips_report_lines(report: DataFrame) -> DataFrame:
    """Long-trips report rows as ``(vendor,day,trips,first_pickup,last_dropoff)`` lines."""
    return report.select(
        tuple_text(
            (F.col("vendor_id"), "int"),
            (F.col("trip_day"), "date"),
            (F.col("trips"), "int"),
            (F.col("first_pickup_ts"), "ts"),
            (F.col("last_dropoff_ts"), "ts"),
        ).alias("line")
    )


def report_lines(airport: DataFrame, long_trips: DataFrame) -> DataFrame:
    """Both reports as (report, line) rows, report being the file name."""
    a = airport_report_lines(airport).select(F.lit(AIRPORT_REPORT_FILE).alias("report"), "line")
    b = long_trips_report_lines(long_trips).select(F.lit(LONG_TRIPS_REPORT_FILE).alias("report"), "line")
    return a.unionByName(b)


def write_report_files(spark: SparkSession, reports: dict[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Write each ``{file name: DataFrame of 'line'}`` as exactly one text file.

    All files are staged first; only when every report has been written are they
    moved to ``output_dir/<file name>``, replacing earlier files of that name.
    Returns the published paths.
    """
    staging = f"{output_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        staged = {}
        for name, lines in reports.items():
            folder = f"{staging}/{name}"
            lines.select("line").repartition(1).write.mode("errorifexists").text(folder)
            parts = list_files(spark, folder)
            if len(parts) != 1:
                raise RuntimeError(f"expected one file for {name}, found {len(parts)}")
            staged[name] = parts[0]
        published = {}
        for name, part in staged.items():
            target = f"{output_dir.rstrip('/')}/{name}"
            publish_file(spark, part, target)
            published[name] = target
        return published
    finally:
        remove_own_dir(spark, staging)


def read_report_files(
    spark: SparkSession,
    output_dir: str,
    names: tuple[str, ...] = (AIRPORT_REPORT_FILE, LONG_TRIPS_REPORT_FILE),
) -> DataFrame:
    """Read report files back as (report, line) rows."""
    paths = [f"{output_dir.rstrip('/')}/{n}" for n in names]
    raw = spark.read.text(paths)
    return raw.select(F.col("_metadata.file_name").alias("report"), F.col("value").alias("line"))


# --- the same results as DuckDB SQL, used by the tests ---------------------------


def _ts_text_sql(x: str) -> str:
    return (
        f"strftime({x}, '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN microsecond({x}) % 1000000 = 0 THEN '0' "
        f"ELSE rtrim(lpad(CAST(microsecond({x}) % 1000000 AS VARCHAR), 6, '0'), '0') END"
    )


def report_lines_sql(airport_sql: str, long_trips_sql: str, trips_sql: str | None = None) -> str:
    """(report, line) rows of two report queries; ``trips_sql``, when given,
    stands in for the ``taxi_trips`` relation they read."""
    head = f"WITH taxi_trips AS ({trips_sql}),\n" if trips_sql else "WITH "
    return f"""
{head}a AS ({airport_sql}),
l AS ({long_trips_sql})
SELECT 'jfkTrips.csv' AS report,
       '(' || vendor_id || ',' || {_ts_text_sql('first_pickup_ts')} || ','
           || {_ts_text_sql('last_dropoff_ts')} || ',' || passengers || ')' AS line
FROM a
UNION ALL
SELECT 'largeTrips.csv' AS report,
       '(' || vendor_id || ',' || strftime(trip_day, '%Y-%m-%d') || ',' || trips || ','
           || {_ts_text_sql('first_pickup_ts')} || ',' || {_ts_text_sql('last_dropoff_ts')} || ')' AS line
FROM l
"""


# trip_lines (all lines valid) as trips: the report fields, times as UTC, plus
# the file time as the arrival time.
TRIP_LINES_AS_TRIPS_SQL = """
SELECT CAST(p[1] AS INTEGER) AS vendor_id,
       timezone('UTC', CAST(p[2] AS TIMESTAMP)) AS pickup_ts,
       timezone('UTC', CAST(p[3] AS TIMESTAMP)) AS dropoff_ts,
       CAST(p[4] AS INTEGER) AS passenger_count,
       CAST(p[6] AS INTEGER) AS rate_code_id,
       file_mtime AS arrival_ts,
       line_id AS record_id
FROM (SELECT string_split(line, ',') AS p, file_mtime, line_id FROM trip_lines)
"""
