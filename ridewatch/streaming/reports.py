"""Structured Streaming versions of the two reports and of strict ingest.

Sources are folders that receive files over time (Parquet trip or line files, or
raw text files).  Each report is its own streaming query with its own checkpoint:

* event time is the pickup; the watermark has zero delay;
* the airport report filters before its watermark, so only qualifying trips move
  event time; the long-trips reports put the watermark first, so every trip does;
* windowed state is kept by Spark's state store and each window is appended once,
  when the watermark passes its end;
* late rows are the ones whose window ends at or before the watermark in force for
  their micro-batch.  Spark judges late rows by the previous batch's watermark when
  several stateful operators may be chained; :func:`prepare_session` turns that
  off so a row is judged by the watermark of its own batch;
* :func:`write_end_of_input` drops a marker trip far in the future into the source
  folder.  The marker moves the watermark past every real window, so the next
  micro-batch flushes them all; its own window is never emitted.  Use it only to
  close a finite replay: later real data would be late on that checkpoint.

:class:`LateRowRecorder` is a ``foreachBatch`` side output that writes the late
rows with the watermark that closed their window, instead of dropping them
silently.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.durations import is_long
from ridewatch.functions.timekeys import floor_to, hours
from ridewatch.operators.airport import airport_condition, airport_trips
from ridewatch.operators.long_trips import long_trips
from ridewatch.sources.schema import LINE_TABLE_SCHEMA, TAXI_TRIPS_SCHEMA
from ridewatch.workspace import write_single_file

# Pickup of the end-of-input marker: later than any real trip, and still within
# the range pandas timestamps can hold, should a Python step ever see it.
END_OF_INPUT_PICKUP = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
END_OF_INPUT_VENDOR = -1


def prepare_session(spark: SparkSession) -> None:
    """Judge late rows by the watermark in force for their own micro-batch."""
    spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")


def read_trip_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = 1,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of typed trips from Parquet files arriving in ``source_dir``.

    Files are taken oldest first (by modification time); with
    ``max_files_per_trigger=1`` each file is one micro-batch.  ``options`` go to
    the file source (for example a larger ``maxFileAge`` when replaying files
    whose modification times span more than the default week).
    """
    reader = spark.readStream.schema(TAXI_TRIPS_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_line_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = 1,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of raw trip lines from Parquet line files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    delivered = F.coalesce("file_mtime", "_metadata.file_modification_time").alias("file_mtime")
    return reader.parquet(source_dir).select("line_id", "file_name", "line_no", "line", delivered)


def airport_stream(trips: DataFrame) -> DataFrame:
    """Airport report over a trip stream (filter, then zero-delay watermark)."""
    return airport_trips(trips)


def long_trips_stream(trips: DataFrame) -> DataFrame:
    """Documented long-trips report over a trip stream (watermark over every trip)."""
    return long_trips(trips)


def start_append(
    df: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` as an append-mode stream into ``sink_dir`` with its own checkpoint."""
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def end_of_input_trip(spark: SparkSession) -> DataFrame:
    """The end-of-input marker as a one-row trip: qualifies for the airport report,
    is never long, and lies after any real trip."""
    marker = {c.name: None for c in TAXI_TRIPS_SCHEMA.fields}
    marker.update(
        record_id=-1,
        vendor_id=END_OF_INPUT_VENDOR,
        pickup_ts=END_OF_INPUT_PICKUP,
        dropoff_ts=END_OF_INPUT_PICKUP,
        passenger_count=2,
        rate_code_id=2,
        arrival_ts=END_OF_INPUT_PICKUP,
    )
    return spark.createDataFrame([tuple(marker[c.name] for c in TAXI_TRIPS_SCHEMA.fields)], TAXI_TRIPS_SCHEMA)


def end_of_input_line(spark: SparkSession) -> DataFrame:
    """The end-of-input marker as a valid raw trip line (see :func:`end_of_input_trip`)."""
    stamp = END_OF_INPUT_PICKUP.strftime("%Y-%m-%d %H:%M:%S")
    text = f"{END_OF_INPUT_VENDOR},{stamp},{stamp},2,0,2,N,1,1,1,0,0,0,0,0,0,0,0"
    return spark.createDataFrame(
        [(-1, "end-of-input", 1, text, END_OF_INPUT_PICKUP)], LINE_TABLE_SCHEMA
    )


def write_end_of_input(marker: DataFrame, source_dir: str, fmt: str = "parquet") -> str:
    """Drop the end-of-input marker into a stream's source folder as one new file.

    For a folder of raw text files (``fmt='text'``) the marker is written as its
    line text.
    """
    if fmt == "text":
        marker = marker.select("line")
    suffix = "csv" if fmt == "text" else fmt
    return write_single_file(marker, f"{source_dir.rstrip('/')}/end-of-input-{uuid.uuid4().hex}.{suffix}", fmt)


class LateRowRecorder:
    """``foreachBatch`` side output: the rows a zero-delay watermark drops as late.

    For each micro-batch it reads the watermark in force (the latest event time of
    all earlier batches; each batch records the running value as one small row
    under ``state_dir``, and only the latest earlier one is read), writes the
    batch's late rows with that watermark under ``side_dir``, then records the
    new watermark.  Writes are keyed by batch id and overwrite, so a
    batch replayed after a failure writes the same rows again, never twice.
    """

    def __init__(self, side_dir: str, state_dir: str, window_hours: int, keep=None, columns=()):
        self.side_dir = side_dir.rstrip("/")
        self.state_dir = state_dir.rstrip("/")
        self.window_us = hours(window_hours)
        self.keep = keep
        self.columns = tuple(columns)

    def _watermark_before(self, spark: SparkSession, batch_id: int):
        """The running watermark recorded by the latest batch before ``batch_id``."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.state_dir)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"batch={batch_id - 1}")):  # ids follow one another
            return spark.read.parquet(f"{self.state_dir}/batch={batch_id - 1}").first()["watermark_ts"]
        if not fs.exists(root):
            return None
        earlier = [
            int(name.split("=", 1)[1])
            for name in (status.getPath().getName() for status in fs.listStatus(root))
            if name.startswith("batch=") and int(name.split("=", 1)[1]) < batch_id
        ]
        if not earlier:
            return None
        return spark.read.parquet(f"{self.state_dir}/batch={max(earlier)}").first()["watermark_ts"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(self.keep) if self.keep is not None else batch
        marker = (F.col("vendor_id") == END_OF_INPUT_VENDOR) & (F.col("pickup_ts") == F.lit(END_OF_INPUT_PICKUP))
        rows = rows.where(~F.coalesce(marker, F.lit(False)))
        mark = self._watermark_before(spark, batch_id)
        start = floor_to(F.col("pickup_ts"), self.window_us)
        end = F.timestamp_micros(F.unix_micros(start) + F.lit(self.window_us))
        if mark is not None:
            late = rows.where(end <= F.lit(mark).cast("timestamp")).select(
                *self.columns,
                start.alias("window_start"),
                F.lit(mark).cast("timestamp").alias("watermark_ts"),
            )
            late.write.mode("overwrite").parquet(f"{self.side_dir}/batch_id={batch_id}")
        kept = batch.where(self.keep) if self.keep is not None else batch
        batch_max = kept.agg(F.max("pickup_ts")).first()[0]
        new_mark = max([m for m in (mark, batch_max) if m is not None], default=None)
        spark.createDataFrame([(batch_id, new_mark)], "batch_id long, watermark_ts timestamp").write.mode(
            "overwrite"
        ).parquet(f"{self.state_dir}/batch={batch_id}")


def airport_late_recorder(side_dir: str, state_dir: str) -> LateRowRecorder:
    """Late-row side output of the airport stream."""
    return LateRowRecorder(
        side_dir,
        state_dir,
        1,
        keep=airport_condition(),
        columns=("record_id", "vendor_id", "pickup_ts", "arrival_ts"),
    )


def long_trips_late_recorder(side_dir: str, state_dir: str) -> LateRowRecorder:
    """Late-row side output of the long-trips stream."""
    return LateRowRecorder(
        side_dir,
        state_dir,
        3,
        columns=(
            "record_id",
            "vendor_id",
            "pickup_ts",
            "dropoff_ts",
            "arrival_ts",
            F.coalesce(is_long(F.col("pickup_ts"), F.col("dropoff_ts")), F.lit(False)).alias("is_long"),
        ),
    )


def start_side_output(
    trips: DataFrame, recorder: LateRowRecorder, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a :class:`LateRowRecorder` over a trip stream with its own checkpoint."""
    writer = trips.writeStream.foreachBatch(recorder).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

