"""Streaming jobs over folders that receive trip files.

* :func:`start_trip_lines_ingest` turns arriving raw line files into a typed
  trips table (Parquet file sink, exactly once through the checkpoint); an
  invalid line fails its micro-batch.
* :func:`start_trip_report_streams` runs the two reports as two streaming
  queries, each with its own checkpoint, writing tuple-text lines into
  ``<out>/jfkTrips.csv/`` and ``<out>/largeTrips.csv/``.

Both resume from their checkpoints after a stop: a restarted query picks up the
files it has not committed, so no file is lost or delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.operators.ingest import strict_trips
from ridewatch.sources.text import stream_text_lines
from ridewatch.plans.report_files import (
    AIRPORT_REPORT_FILE,
    LONG_TRIPS_REPORT_FILE,
    airport_report_lines,
    long_trips_report_lines,
)
from ridewatch.operators.airport import airport_condition
from ridewatch.streaming.delivered import long_trips_job
from ridewatch.streaming.reports import (
    LateRowRecorder,
    airport_stream,
    long_trips_stream,
    prepare_session,
    read_line_stream,
    start_append,
    start_side_output,
)


def start_trip_lines_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the strictly parsed lines of arriving files to the trips table."""
    lines = read_line_stream(spark, source_dir, max_files_per_trigger, options)
    return start_append(strict_trips(lines), table_dir, checkpoint_dir, "parquet", available_now)


def start_trip_report_streams(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    as_coded: bool = False,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    input_format: str = "line_table",
    options: dict[str, str] | None = None,
    late_dir: str | None = None,
) -> list[StreamingQuery]:
    """Start the airport and long-trips report streams over arriving line files.

    ``input_format`` is 'line_table' (Parquet files of line_id, file_name,
    line_no, line) or 'text' (raw trip files).  With ``late_dir``, two more
    queries record the trips each report drops as late, with the watermark that
    closed their window, under ``late_dir/airport`` and ``late_dir/long``.
    """
    if late_dir and max_files_per_trigger != 1:
        raise ValueError("late_dir needs one file per batch, so that each query cuts the same batches")
    prepare_session(spark)
    out_dir, checkpoint_dir = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")

    def trips(carry: tuple[str, ...] = ()) -> DataFrame:
        if input_format == "text":
            lines = stream_text_lines(spark, source_dir, max_files_per_trigger, options)
        else:
            lines = read_line_stream(spark, source_dir, max_files_per_trigger, options)
        return strict_trips(lines, carry)

    airport = airport_report_lines(airport_stream(trips()))
    queries = [start_append(airport, f"{out_dir}/{AIRPORT_REPORT_FILE}", f"{checkpoint_dir}/airport", "text", available_now)]
    longs_dir = f"{out_dir}/{LONG_TRIPS_REPORT_FILE}"
    if as_coded:  # its fold needs a window's trips in order, so they are kept as rows until the window closes
        job = long_trips_job(f"{checkpoint_dir}/long", F.col("file_mtime"), as_coded=True, lines_dir=longs_dir)
        queries.append(job.start(trips(("file_mtime",)), available_now))
    else:
        queries.append(start_append(long_trips_report_lines(long_trips_stream(trips())), longs_dir, f"{checkpoint_dir}/long", "text", available_now))
    if late_dir:
        late_dir = late_dir.rstrip("/")
        columns = ("line_id", "file_name", "line_no", "vendor_id", "pickup_ts", "dropoff_ts")
        recorders = {
            "airport": LateRowRecorder(
                f"{late_dir}/airport", f"{late_dir}/_airport_marks", 1, keep=airport_condition(), columns=columns
            ),
            "long": LateRowRecorder(f"{late_dir}/long", f"{late_dir}/_long_marks", 3, columns=columns),
        }
        for name, recorder in recorders.items():
            queries.append(start_side_output(trips(), recorder, f"{checkpoint_dir}/late-{name}", available_now))
    return queries


def read_stream_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines written by :func:`start_trip_report_streams`, as (report, line)."""
    out_dir = out_dir.rstrip("/")
    parts = [
        spark.read.text(f"{out_dir}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in (AIRPORT_REPORT_FILE, LONG_TRIPS_REPORT_FILE)
    ]
    return parts[0].unionByName(parts[1])


def main(argv: list[str] | None = None) -> None:
    """Run the streaming ingest or the two report streams from the command line.

    ``--available-now`` processes what is in the source folder and stops
    (catch-up runs, tests); otherwise the queries run until stopped.
    ``--end-of-input`` drops the end-of-input marker first, so a finite replay
    emits its last open windows.
    """
    import argparse

    from ridewatch.streaming.reports import end_of_input_line, write_end_of_input

    parser = argparse.ArgumentParser(description="Streaming trip ingest and reports over a folder of arriving files.")
    parser.add_argument("mode", choices=("ingest", "reports"))
    parser.add_argument("--source", required=True, help="folder that receives trip line files")
    parser.add_argument("--output", required=True, help="typed trips table (ingest) or report folder (reports)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    parser.add_argument("--as-coded", action="store_true", help="long trips with the hour-wrapped, restarting rule")
    parser.add_argument("--input-format", default="line_table", choices=("line_table", "text"))
    parser.add_argument("--files-per-batch", type=int, default=None, help="files per micro-batch (default: all new)")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    parser.add_argument("--end-of-input", action="store_true", help="mark the end of a finite replay first")
    parser.add_argument("--late", help="folder for the trips each report drops as late (reports mode)")
    args = parser.parse_args(argv)
    if args.mode == "ingest" and args.end_of_input:
        parser.error("--end-of-input is for reports; in a trips table the marker would stand as a trip")
    if args.late and args.files_per_batch != 1:
        parser.error("--late needs --files-per-batch 1, so that it judges lateness by the same batches as the reports")
    spark = SparkSession.builder.appName(f"ridewatch-stream-{args.mode}").getOrCreate()
    if args.end_of_input:
        write_end_of_input(end_of_input_line(spark), args.source, "text" if args.input_format == "text" else "parquet")
    if args.mode == "ingest":
        if args.input_format != "line_table":
            raise SystemExit("ingest reads line files (line_id, file_name, line_no, line)")
        queries = [
            start_trip_lines_ingest(
                spark, args.source, args.output, args.checkpoint, args.files_per_batch, args.available_now
            )
        ]
    else:
        queries = start_trip_report_streams(
            spark,
            args.source,
            args.output,
            args.checkpoint,
            as_coded=args.as_coded,
            available_now=args.available_now,
            max_files_per_trigger=args.files_per_batch,
            input_format=args.input_format,
            late_dir=args.late,
        )
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
