"""Alerts on fleets that fall silent: no record of a vendor has arrived for an hour.

Time passes with the arrivals of all vendors, so an alert does not wait for the silent
vendor's next record.  Arrivals of one vendor in the same clock hour are less than an hour
apart, so a batch is first summed up by vendor and hour, and gaps are looked for between
hours.  What the next batch needs is one row for each vendor: its latest arrival, and whether
an alert was raised for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.timekeys import floor_to, hours
from ridewatch.sources.tables import read_taxi_trips
from ridewatch.streaming.replay import PERIOD_HOURS, replay
from ridewatch.streaming.reports import read_trip_stream
from ridewatch.workspace import new_work_dir, use_utc


class SilenceAlerts:
    """A ``foreachBatch`` job over trips in order of arrival; writes ``alerts`` and ``latest`` tables under ``folder``.

    Each batch's tables are replaced if it runs again after a failure.
    """

    def __init__(self, folder: str, patience_hours: int = 1):
        self.folder, self.patience = folder.rstrip("/"), hours(patience_hours)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slot = floor_to(F.col("arrival_ts"), self.patience)
        seen = batch.groupBy("vendor_id", slot.alias("slot")).agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
        seen = seen.select("vendor_id", "first", "last", F.lit(False).alias("told"))
        if batch_id:
            seen = seen.unionByName(spark.read.parquet(f"{self.folder}/latest/batch={batch_id - 1}"))
        seen = seen.persist()
        now = F.lit(seen.agg(F.max("last")).first()[0]).cast("timestamp")
        by_vendor = Window.partitionBy("vendor_id").orderBy("last", "first")
        until = F.timestamp_micros(F.unix_micros("last") + F.lit(self.patience))
        judged = seen.withColumns({"next": F.lead("first").over(by_vendor), "alert_ts": until})
        judged = judged.withColumn("silent", F.coalesce("next", now) > F.col("alert_ts"))
        alerts = judged.where("silent and not told").select("vendor_id", F.col("last").alias("silent_since_ts"), "alert_ts")
        alerts.write.mode("overwrite").parquet(f"{self.folder}/alerts/batch={batch_id}")
        latest = judged.where("next is null").select("vendor_id", F.col("last").alias("first"), "last", F.col("silent").alias("told"))
        latest.write.mode("overwrite").parquet(f"{self.folder}/latest/batch={batch_id}")
        seen.unpersist()

    def start(self, trips: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Run over a stream of trips, with a checkpoint of its own; started again, it resumes."""
        writer = trips.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def replay_silence_alerts(spark: SparkSession, trips: DataFrame, folder: str, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """The alerts that stored ``trips`` raise when they stream in as they arrived."""
    job = SilenceAlerts(folder)

    def start(source: str) -> list[StreamingQuery]:
        return [job.start(read_trip_stream(spark, source, max_files_per_trigger=None))]

    replay(spark, trips, f"{folder}/replay", start, period_hours, "arrival_ts")
    return spark.read.parquet(f"{folder}/alerts").drop("batch")


def fleet_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vendor_id, silent_since_ts, alert_ts: every hour's silence of a fleet in taxi_trips, noticed as the trips stream in."""
    use_utc(spark)
    return replay_silence_alerts(spark, read_taxi_trips(spark, tables_dir), new_work_dir(spark, "silence"))


# The same alerts as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
FLEET_SILENCE_SQL = """
WITH t AS (SELECT DISTINCT vendor_id, timezone('UTC', arrival_ts) AS a FROM taxi_trips),
n AS (SELECT *, lead(a) OVER (PARTITION BY vendor_id ORDER BY a) AS next, max(a) OVER () AS latest FROM t)
SELECT vendor_id, a AS silent_since_ts, a + INTERVAL 1 HOUR AS alert_ts FROM n WHERE coalesce(next, latest) > a + INTERVAL 1 HOUR
"""
