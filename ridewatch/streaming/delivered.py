"""Report streams that give the same rows however the stream is cut into batches.

Spark's own watermark moves from one micro-batch to the next.  A stream that catches up
after an outage in one large batch would therefore drop fewer trips than one that kept up.
:class:`DeliveredReport` judges each trip by its *delivery* instead, the hour in which it
arrived or the time of the file that held it:

* the watermark of a delivery is the latest pickup of all earlier deliveries;
* a trip is late when its window ends at or before that watermark.  Late trips go to a side
  table, with the watermark that closed their window;
* once all deliveries of a batch are read, the windows that end at or before the latest
  pickup are reported, once and for all.

The trips of open windows are a table of rows, so a window of any size is spread over tasks
and is reported by the same operator as a stored table.  Every table of a batch is written
under the batch's number and replaced if the batch runs again after a failure; the batch
reads the open trips of the one before.  A batch may hold any number of deliveries, but a
delivery must not be split over two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.timekeys import floor_to, hours
from ridewatch.operators.airport import AIRPORT_WINDOW_HOURS, airport_condition, airport_trips
from ridewatch.operators.long_trips import LONG_WINDOW_HOURS, MIN_LONG_TRIPS, PICKUP_ORDER, long_trips, long_trips_as_coded
from ridewatch.plans.report_files import long_trips_report_lines

#: What the reports read of a trip, and what is kept of it while its window is open.
OPEN_COLUMNS = ("vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "rate_code_id")


class DeliveredReport:
    """A ``foreachBatch`` job that writes ``report``, ``late`` and ``open`` tables under ``folder``.

    ``delivery``: the time at which a trip was delivered.  ``keep``: the trips that take part
    and move the watermark; None: all.  ``columns``: what ``report`` reads of a trip.
    ``lines_dir``: another folder for the report, which then has one text column.
    """

    def __init__(
        self,
        folder: str,
        delivery: Column,
        window_hours: int,
        report: Callable[[DataFrame], DataFrame],
        keep: Column | None = None,
        columns: Sequence[str] = OPEN_COLUMNS,
        lines_dir: str | None = None,
    ):
        self.folder, self.lines_dir = folder.rstrip("/"), lines_dir
        self.delivery, self.report, self.keep, self.columns = delivery, report, keep, columns
        self.window_start = floor_to(F.col("pickup_ts"), hours(window_hours))
        self.window_end = F.timestamp_micros(F.unix_micros(self.window_start) + F.lit(hours(window_hours)))

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch if self.keep is None else batch.where(self.keep)).withColumn("delivery", self.delivery).persist()
        held, mark = None, None
        if batch_id:
            held = spark.read.parquet(f"{self.folder}/open/batch={batch_id - 1}")
            mark = held.agg(F.max("pickup_ts")).first()[0]  # the latest trip's own window is always open
        latest = max(filter(None, [mark, rows.agg(F.max("pickup_ts")).first()[0]]), default=None)

        earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)  # one row for each delivery
        marks = rows.groupBy("delivery").agg(F.max("pickup_ts").alias("latest"))
        before = F.greatest(F.max("latest").over(earlier), F.lit(mark).cast("timestamp"))
        judged = rows.join(marks.select("delivery", before.alias("watermark_ts")), "delivery")
        late = F.coalesce(self.window_end <= F.col("watermark_ts"), F.lit(False))
        self._write(judged.where(late).select(*batch.columns, self.window_start.alias("window_start"), "watermark_ts"), "late", batch_id)

        trips = judged.where(~late).select(*self.columns)
        trips = trips if held is None else trips.unionByName(held)
        closed = F.coalesce(self.window_end <= F.lit(latest).cast("timestamp"), F.lit(False))
        report = self.report(trips.where(closed))
        if self.lines_dir:
            report.write.mode("overwrite").text(f"{self.lines_dir}/batch={batch_id}")
        else:
            self._write(report, "report", batch_id)
        self._write(trips.where(~closed), "open", batch_id)
        rows.unpersist()

    def start(self, trips: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Run over a stream of trips, with a checkpoint of its own; started again, it resumes."""
        writer = trips.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read(self, spark: SparkSession, table: str = "report") -> DataFrame:
        """All rows reported so far, or those of the table ``late``."""
        return spark.read.parquet(f"{self.folder}/{table}").drop("batch")


def airport_job(folder: str, delivery: Column) -> DeliveredReport:
    """The airport report; only qualifying trips move its watermark."""
    return DeliveredReport(folder, delivery, AIRPORT_WINDOW_HOURS, airport_trips, airport_condition())


def long_trips_job(
    folder: str, delivery: Column, as_coded: bool = False, order_by: Sequence[str] = PICKUP_ORDER, min_trips: int = MIN_LONG_TRIPS, lines_dir: str | None = None
) -> DeliveredReport:
    """The long-trips report, in either reading; every trip moves its watermark.

    ``order_by``: the order in which the as-coded reading folds a window's trips.
    """

    def report(trips: DataFrame) -> DataFrame:
        rows = long_trips_as_coded(trips, order_by, min_trips=min_trips) if as_coded else long_trips(trips, min_trips=min_trips)
        return long_trips_report_lines(rows) if lines_dir else rows

    columns = tuple(dict.fromkeys([*OPEN_COLUMNS, *(order_by if as_coded else ())]))
    return DeliveredReport(folder, delivery, LONG_WINDOW_HOURS, report, columns=columns, lines_dir=lines_dir)
