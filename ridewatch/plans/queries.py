"""Query entry points over a folder of tables: ``f(spark, tables_dir) -> DataFrame``.

Each function reads the tables it needs from ``tables_dir`` (``<name>.parquet``)
and returns a DataFrame; nothing is collected.  Jobs that write files put them
in a fresh folder under the session's checkpoint folder and return what they
wrote, read back.  All of them pin the session time zone to UTC so timestamps
come back as stored; none of the computations depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.durations import is_long
from ridewatch.functions.timekeys import MICROS_PER_HOUR, hours
from ridewatch.operators import airport as A
from ridewatch.operators import disorder, durations, fleets, lateness, revenue, rides
from ridewatch.operators import long_trips as LT
from ridewatch.operators.airport import AIRPORT_TRIPS_HOURLY_SQL
from ridewatch.operators.lateness import AIRPORT_KEEP_SQL, ON_TIME_SQL_TEMPLATE
from ridewatch.operators.long_trips import AS_CODED_SQL_TEMPLATE, LONG_TRIPS_3H_SQL, LONG_TRIPS_AS_CODED_SQL
from ridewatch.plans import corrections
from ridewatch.plans.report_files import (
    AIRPORT_REPORT_FILE,
    LONG_TRIPS_REPORT_FILE,
    TRIP_LINES_AS_TRIPS_SQL,
    read_report_files,
    report_lines,
    report_lines_sql,
)
from ridewatch.sources.schema import TRIP_COLUMNS
from ridewatch.sources.tables import read_inbox_lines, read_taxi_trips, read_trip_lines, table_path
from ridewatch.streaming import replay
from ridewatch.workspace import new_work_dir, use_utc


# Window sizes of the two reports, in microseconds.
AIRPORT_WINDOW_US = MICROS_PER_HOUR
LONG_WINDOW_US = hours(LT.LONG_WINDOW_HOURS)


# --- ingest and validation ---------------------------------------------------


# --- reports over typed trips -------------------------------------------------


def airport_trip_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-rate trips with two or more passengers, narrowed to the report's fields."""
    use_utc(spark)
    return A.airport_trip_filter(read_taxi_trips(spark, tables_dir))


def airport_trips_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and UTC hour: first pickup, last dropoff and passengers of airport trips."""
    use_utc(spark)
    return A.airport_trips(read_taxi_trips(spark, tables_dir))


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: duration, minutes, hour-wrapped minutes and both long-trip flags.

    Puts the two long-trip rules side by side, so a reader can see why a trip
    counts under one reading and not the other (65 minutes wraps to 5).
    """
    use_utc(spark)
    return durations.trip_durations(read_taxi_trips(spark, tables_dir))


def long_trips_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented long-trips report: vendors with 5+ trips of 20+ minutes per 3-hour window."""
    use_utc(spark)
    return LT.long_trips(read_taxi_trips(spark, tables_dir))


def long_trips_3h_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-trips report with hour-wrapped durations and a restarting count, in pickup order."""
    use_utc(spark)
    return LT.long_trips_as_coded(read_taxi_trips(spark, tables_dir), LT.PICKUP_ORDER)


def long_trips_3h_as_coded_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-coded long-trips report with each window folded in arrival order."""
    use_utc(spark)
    return LT.long_trips_as_coded(read_taxi_trips(spark, tables_dir), LT.ARRIVAL_ORDER)


def long_trips_reading_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and 3-hour window, where the documented and as-coded reports differ.

    One row per window reported by either reading, with both counts and whether
    the rows agree: the size and place of the gap between the two readings.
    """
    use_utc(spark)
    trips = read_taxi_trips(spark, tables_dir)
    return LT.reading_diff(LT.long_trip_groups(trips), LT.long_trips_as_coded_groups(trips))


def pickup_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: rows, rows arriving behind event time, and the largest lag.

    Measures the disorder an event-time stream must absorb: how many records
    arrive with a pickup earlier than one already seen, and by how much, which
    is what a watermark delay would have to cover.
    """
    use_utc(spark)
    return disorder.pickup_order_violations(read_taxi_trips(spark, tables_dir))


def vendor_disorder_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and UTC arrival hour: rows, rows behind event time, their mean and largest lag.

    Tells which fleets hold records back; event time is that of the whole stream.
    """
    use_utc(spark)
    return disorder.vendor_disorder(read_taxi_trips(spark, tables_dir))


def long_trip_windows_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors with 5+ long trips in any 3-hour window that starts on the hour.

    Finds bursts of long trips that the fixed 3-hour windows cut in two.
    """
    use_utc(spark)
    return LT.long_trips_sliding(read_taxi_trips(spark, tables_dir))


def corrected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that a later, slightly different record of the same ride replaces, so that none is billed twice."""
    return rides.corrected_trips(read_taxi_trips(spark, tables_dir))


def refund_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund with the charge it most likely takes back."""
    use_utc(spark)
    return rides.refund_charges(read_taxi_trips(spark, tables_dir))


def peak_cars_on_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cars each fleet ever had on the road at once, and when: what its size and permits must cover."""
    use_utc(spark)
    return fleets.peak_cars_on_road(read_taxi_trips(spark, tables_dir))


def fleet_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches without an idle hour in which each fleet works."""
    use_utc(spark)
    return fleets.fleet_shifts(read_taxi_trips(spark, tables_dir))


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow travel times of each route, to plan rides and tell which trips are long for their route."""
    return fleets.route_travel_times(read_taxi_trips(spark, tables_dir))


def vendor_route_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different routes each fleet served in the last day, week and 30 days, from stored daily summaries."""
    summaries = _side_table(fleets.route_summaries(read_taxi_trips(spark, tables_dir)), "route-summaries")
    return fleets.vendor_route_reach(summaries)


def daily_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports published after every arrival day: each new or corrected row.

    Trips that arrive after their window was reported still reach the reports' users.
    """
    use_utc(spark)
    log = new_work_dir(spark, "report-log")
    corrections.publish_days(read_taxi_trips(spark, tables_dir), new_work_dir(spark, "report-totals"), log)
    return spark.read.parquet(log)


def watermark_delay_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report stream and watermark delay, the trips lost and the windows left incomplete.

    A longer delay loses fewer trips but reports each window later; this shows what each
    further hour of waiting would save.
    """
    use_utc(spark)
    rows = _arrival_batches(spark, tables_dir)
    long = is_long(F.col("pickup_ts"), F.col("dropoff_ts"))
    airport = lateness.delay_tradeoff(rows.where(A.airport_condition()), "arrival_hour", AIRPORT_WINDOW_US)
    longs = lateness.delay_tradeoff(rows, "arrival_hour", LONG_WINDOW_US, long)
    named = lambda df, report: df.select(F.lit(report).alias("report"), "*")
    return named(airport, AIRPORT_REPORT_FILE).unionByName(named(longs, LONG_TRIPS_REPORT_FILE))


# --- report files ----------------------------------------------------------


# --- what the streams drop and emit ---------------------------------------------


def _arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = read_taxi_trips(spark, tables_dir)
    return trips.withColumn("arrival_hour", lateness.arrival_hour())


def _side_table(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a table of its own, and read back."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def airport_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-rate trips that arrived after their hour was reported, with the watermark that closed it.

    The side table of the airport stream: trips that would otherwise vanish silently.
    """
    late = replay.airport_report(spark, tables_dir).read(spark, "late")
    return late.select("record_id", "vendor_id", "pickup_ts", "arrival_ts", "window_start", "watermark_ts")


def long_trips_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that arrived after their 3-hour window was reported, with the watermark that closed it.

    Every trip moves this stream's watermark, so short trips can be late too;
    ``is_long`` tells which late trips the report would have counted.
    """
    late = replay.long_trips_report(spark, tables_dir).read(spark, "late")
    long = F.coalesce(is_long(F.col("pickup_ts"), F.col("dropoff_ts")), F.lit(False))
    return late.select("record_id", "vendor_id", "pickup_ts", "dropoff_ts", "arrival_ts", "window_start", "watermark_ts", long.alias("is_long"))


def airport_trips_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport report as a stream over arriving trips emits it, without late trips."""
    return replay.airport_report(spark, tables_dir).read(spark)


def long_trips_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented long-trips report as a stream over arriving trips emits it."""
    return replay.long_trips_report(spark, tables_dir).read(spark)


def long_trips_stream_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-coded long-trips report as a stream over arriving trips emits it, each window folded in pickup order."""
    return replay.long_trips_report(spark, tables_dir, as_coded=True).read(spark)


def trip_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports as streams over arriving trip files write them, as (report, line)."""
    use_utc(spark)
    return replay.replay_line_reports(spark, read_trip_lines(spark, tables_dir), new_work_dir(spark, "report-streams"))


def trip_reports_stream_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`trip_reports_stream`, with the as-coded long-trips rule."""
    use_utc(spark)
    return replay.replay_line_reports(spark, read_trip_lines(spark, tables_dir), new_work_dir(spark, "report-streams"), as_coded=True)


# --- the same results as DuckDB SQL, used by the tests -------------------------------

REPORT_LINES_SQL = report_lines_sql(AIRPORT_TRIPS_HOURLY_SQL, LONG_TRIPS_3H_SQL)
TRIP_REPORTS_JOB_SQL = report_lines_sql(AIRPORT_TRIPS_HOURLY_SQL, LONG_TRIPS_3H_SQL, TRIP_LINES_AS_TRIPS_SQL)
TRIP_REPORTS_JOB_AS_CODED_SQL = report_lines_sql(
    AIRPORT_TRIPS_HOURLY_SQL, LONG_TRIPS_AS_CODED_SQL, TRIP_LINES_AS_TRIPS_SQL
)

_FILE_BATCH = "arrival_ts"
_AIRPORT_ON_TIME_LINES = ON_TIME_SQL_TEMPLATE.format(KEEP=AIRPORT_KEEP_SQL, HOURS=1, BATCH=_FILE_BATCH)
_LONG_ON_TIME_LINES = ON_TIME_SQL_TEMPLATE.format(KEEP="true", HOURS=3, BATCH=_FILE_BATCH)
TRIP_REPORTS_STREAM_SQL = report_lines_sql(
    AIRPORT_TRIPS_HOURLY_SQL.replace("FROM taxi_trips", f"FROM ({_AIRPORT_ON_TIME_LINES})"),
    LONG_TRIPS_3H_SQL.replace("FROM taxi_trips", f"FROM ({_LONG_ON_TIME_LINES})"),
    TRIP_LINES_AS_TRIPS_SQL,
)
TRIP_REPORTS_STREAM_AS_CODED_SQL = report_lines_sql(
    AIRPORT_TRIPS_HOURLY_SQL.replace("FROM taxi_trips", f"FROM ({_AIRPORT_ON_TIME_LINES})"),
    AS_CODED_SQL_TEMPLATE.format(ORDER="pickup_ts, dropoff_ts", SOURCE=f"({_LONG_ON_TIME_LINES})"),
    TRIP_LINES_AS_TRIPS_SQL,
)

_ALL_FIELDS = ", ".join(TRIP_COLUMNS)
_SEEN_LINES = "SELECT {f}, file_mtime AS seen FROM ({judged}) JOIN {table} USING (line_id) WHERE bad_field IS NULL"
