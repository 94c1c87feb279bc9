"""Replay a stored table as files that arrive in a folder, and read them as a stream.

A table holds what arrived, not arriving files, so a replay first writes the rows of each
period of arrival as files of their own.  These are then delivered period by period; the
stream runs after each delivery, stops when it has read it, and resumes for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.timekeys import floor_to, hours
from ridewatch.operators.ingest import strict_trips
from ridewatch.operators.lateness import arrival_hour
from ridewatch.plans.report_files import report_lines
from ridewatch.sources.schema import LINE_TABLE_SCHEMA
from ridewatch.sources.tables import read_taxi_trips, read_trip_lines
from ridewatch.streaming.delivered import DeliveredReport, airport_job, long_trips_job
from ridewatch.streaming.jobs import start_trip_lines_ingest
from ridewatch.streaming.reports import end_of_input_line, end_of_input_trip, read_trip_stream, write_end_of_input
from ridewatch.workspace import list_files, list_folders, move_file, new_work_dir, use_utc

#: A month of arrivals in a few runs: each costs a second or more besides its rows.
PERIOD_HOURS = 24 * 7


def stage_files(spark: SparkSession, rows: DataFrame, folder: str, period_hours: int, time_column: str) -> list[list[str]]:
    """Write ``rows`` as Parquet files that hold one period of ``time_column`` each: the files of every period, oldest first.

    A long period has many files, written by as many tasks.
    """
    timed = rows.withColumn("replay_period", F.unix_micros(floor_to(F.col(time_column), hours(period_hours))))
    timed.repartitionByRange(time_column).write.partitionBy("replay_period").parquet(folder)
    periods = sorted(list_folders(spark, folder), key=lambda path: int(path.rsplit("=", 1)[1]))
    return [list_files(spark, path, ".parquet") for path in periods]


def replay(
    spark: SparkSession,
    rows: DataFrame,
    work: str,
    start: Callable[[str], list[StreamingQuery]],
    period_hours: int = PERIOD_HOURS,
    time_column: str = "file_mtime",
    end_of_input: DataFrame | None = None,
) -> None:
    """Stage ``rows`` under the new folder ``work`` and stream them period by period, each run resuming the last.

    ``start`` takes the folder in which the files arrive and starts queries that end when
    they have read them all.  ``end_of_input`` is a last row, delivered with the last period.
    """
    staged = stage_files(spark, rows, f"{work}/staged", period_hours, time_column)
    for nth, files in enumerate(staged):
        for path in files:
            move_file(spark, path, f"{work}/source/{nth}-{path.rsplit('/', 1)[1]}")
        if end_of_input is not None and nth == len(staged) - 1:
            write_end_of_input(end_of_input, f"{work}/source")
        for query in start(f"{work}/source"):
            query.awaitTermination()


def replay_trips(spark: SparkSession, trips: DataFrame, job: DeliveredReport, period_hours: int = PERIOD_HOURS) -> DeliveredReport:
    """Stream typed trips through a report job as they arrived, to the end of the input."""

    def start(source: str) -> list[StreamingQuery]:
        return [job.start(read_trip_stream(spark, source, max_files_per_trigger=None))]

    replay(spark, trips, f"{job.folder}/replay", start, period_hours, "arrival_ts", end_of_input_trip(spark))
    return job


def airport_report(spark: SparkSession, tables_dir: str) -> DeliveredReport:
    """The airport report over taxi_trips as a stream, judged by the hour of arrival."""
    use_utc(spark)
    return replay_trips(spark, read_taxi_trips(spark, tables_dir), airport_job(new_work_dir(spark, "airport-stream"), arrival_hour()))


def long_trips_report(spark: SparkSession, tables_dir: str, as_coded: bool = False) -> DeliveredReport:
    """The long-trips report over taxi_trips as a stream, judged by the hour of arrival."""
    use_utc(spark)
    return replay_trips(spark, read_taxi_trips(spark, tables_dir), long_trips_job(new_work_dir(spark, "long-trips-stream"), arrival_hour(), as_coded))


def replay_line_reports(spark: SparkSession, lines: DataFrame, work: str, as_coded: bool = False, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Both reports over raw trip files as they arrive, one streaming query each, as (report, line)."""
    jobs = [airport_job(f"{work}/airport", F.col("file_mtime")), long_trips_job(f"{work}/long", F.col("file_mtime"), as_coded)]

    def start(source: str) -> list[StreamingQuery]:
        return [job.start(strict_trips(spark.readStream.schema(LINE_TABLE_SCHEMA).parquet(source), carry=("file_mtime",))) for job in jobs]

    replay(spark, lines, work, start, period_hours, end_of_input=end_of_input_line(spark))
    return report_lines(*(job.read(spark) for job in jobs))


def trip_lines_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trip_lines as arriving files into a typed trips table.

    The stream stops after each week of files and resumes from its checkpoint.  The table
    equals a one-shot strict ingest: every line exactly once.
    """
    use_utc(spark)
    return replay_lines(spark, read_trip_lines(spark, tables_dir), new_work_dir(spark, "stream-ingest"))


def replay_lines(spark: SparkSession, lines: DataFrame, work: str, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Stage ``lines``, ingest them period by period under the new folder ``work``, and read the table back."""

    def start(source: str) -> list[StreamingQuery]:
        return [start_trip_lines_ingest(spark, source, f"{work}/trips", f"{work}/checkpoint")]

    replay(spark, lines, work, start, period_hours)
    return spark.read.parquet(f"{work}/trips")
