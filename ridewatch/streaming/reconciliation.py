"""Reconcile two feeds of the same trips as both arrive: typed records and raw file lines.

A trip that both feeds deliver within three days of each other is matched.  One that only one
of them has delivered by then goes to a side table, so that the missing half can be asked for.

What is kept from batch to batch:

* ``trips``: the first deliveries that a batch looked at, by outcome: matched, unmatched, or
  waiting if their three days are not over.  The next batch looks at the waiting ones again;
* ``seen``: a key of every first delivery, by pickup day, so that a later copy is known for one.
  Copies of a trip share its pickup, so a batch reads the days of its own trips alone;
* ``latest``: how far each feed has come.  A trip's time is over when the *other* feed has
  passed it, so a feed that lags behind makes no trip of the other one unmatched.

Trip records are what takes time, so a batch moves each of them once, to where the deliveries of
its trip meet.  Every table of a batch is written under the batch's number and replaced if the batch runs again.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from ridewatch.functions.timekeys import hours, utc_date
from ridewatch.operators.ingest import judged_lines_sql, strict_trips
from ridewatch.sources.schema import LINE_TABLE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from ridewatch.sources.tables import read_taxi_trips, read_trip_lines
from ridewatch.streaming.replay import PERIOD_HOURS, stage_files
from ridewatch.streaming.reports import read_trip_stream
from ridewatch.workspace import list_folders, move_file, new_work_dir, use_utc

PATIENCE_HOURS = 72
RECORDS, LINES = "records", "lines"
KEY = ("trip_a", "trip_b")
#: When each feed first delivered a trip.
TIMES = {RECORDS: "record_ts", LINES: "line_ts"}
OUTCOME_SCHEMA = StructType([StructField(c, LongType()) for c in KEY] + [*TRIP_SCHEMA] + [StructField(t, TimestampType()) for t in TIMES.values()]
                            + [StructField(f"new_{f}", BooleanType()) for f in TIMES] + [StructField("outcome", StringType())])
LATEST_SCHEMA = "records long, lines long"
SEEN_SCHEMA = "trip_a long, trip_b long, new_records boolean, new_lines boolean, batch int, trip_day date"


def _trip_hash(salt: int) -> Column:
    """Half of a 128-bit key of all trip fields; null flags tell apart what a hash that skips nulls would not.

    Hashed as structs, the fields take little generated code: with the parsing of lines, it stays
    under the 8,000 bytes up to which the JVM compiles a method.
    """
    return F.xxhash64(F.lit(salt), F.struct(*TRIP_COLUMNS), F.struct(*(F.col(c).isNull() for c in TRIP_COLUMNS)))


def deliveries(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Both feeds as one: feed, the trip fields and ``seen_ts``.  An invalid line fails the query."""
    typed = records.select(F.lit(RECORDS).alias("feed"), *TRIP_COLUMNS, F.col("arrival_ts").alias("seen_ts"))
    parsed = strict_trips(lines, carry=("file_mtime",))
    return typed.unionByName(parsed.select(F.lit(LINES).alias("feed"), *TRIP_COLUMNS, F.col("file_mtime").alias("seen_ts")))


class FeedReconciliation:
    """A ``foreachBatch`` job over :func:`deliveries`; writes trips by outcome under ``folder``.

    Each feed comes in order of ``seen_ts``; how the two interleave does not matter.
    """

    def __init__(self, folder: str, patience_hours: int = PATIENCE_HOURS):
        self.folder, self.patience = folder.rstrip("/"), hours(patience_hours)

    def _write(self, rows: DataFrame, table: str, batch_id: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.folder}/{table}/batch={batch_id}")

    def _trips(self, spark: SparkSession, outcome: str, batch: str = "") -> DataFrame:
        """The trips of one outcome, of all batches or one."""
        return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{self.folder}/trips{batch}").where(F.col("outcome") == outcome)

    def by_trip(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each trip of the batch and each that waits: its first and last delivery by each feed, and since when it waits."""
        trip = F.struct(*TRIP_COLUMNS).alias("trip")
        at = {feed: F.when(F.col("feed") == feed, F.col("seen_ts")) for feed in TIMES}
        none = F.lit(None).cast("timestamp")
        rows = batch.select(_trip_hash(1).alias("trip_a"), _trip_hash(2).alias("trip_b"), trip, *(at[f].alias(f) for f in TIMES), *(none.alias(t) for t in TIMES.values()))
        if batch_id:
            waiting = self._trips(batch.sparkSession, "waiting", f"/batch={batch_id - 1}")
            rows = rows.unionByName(waiting.select(*KEY, trip, *(none.alias(f) for f in TIMES), *TIMES.values()))
        times = [F.min(c).alias(c) for c in (*TIMES, *TIMES.values())] + [F.max(f).alias(f"last_{f}") for f in TIMES]
        return rows.groupBy(*KEY).agg(F.first("trip").alias("trip"), *times).withColumn("trip_day", utc_date(F.col("trip.pickup_ts")))

    def _progress(self, trips: DataFrame, batch_id: int) -> tuple[dict[str, int | None], list]:
        """The latest delivery of each feed so far, in microseconds, and the pickup days of the batch."""
        spark, delivered = trips.sparkSession, F.coalesce(*TIMES).isNotNull()
        *latest, days = trips.agg(*(F.unix_micros(F.max(f"last_{f}")) for f in TIMES), F.collect_set(F.when(delivered, F.col("trip_day")))).first()
        if batch_id:
            before = spark.read.schema(LATEST_SCHEMA).parquet(f"{self.folder}/latest/batch={batch_id - 1}").first()
            latest = [max((t for t in pair if t is not None), default=None) for pair in zip(latest, before)]
        row = spark.range(1, numPartitions=1).select(*(F.lit(t).cast("long").alias(f) for f, t in zip(TIMES, latest)))
        self._write(row, "latest", batch_id)
        return dict(zip(TIMES, latest)), days

    def _seen(self, spark: SparkSession, days: list, batch_id: int) -> DataFrame:
        """Which feeds had delivered a trip of these days before the batch."""
        seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{self.folder}/seen")
        same_days = F.col("trip_day").isin(days) | F.col("trip_day").isNull()
        return seen.where((F.col("batch") < batch_id) & same_days).groupBy(*KEY).agg(*(F.max(f"new_{f}").alias(f"seen_{f}") for f in TIMES))

    def outcomes(self, trips: DataFrame, seen: DataFrame | None, reached: dict[str, int | None]) -> DataFrame:
        """The trips that are not copies of earlier ones, with an outcome: one row if matched, else one for each feed."""
        if seen is not None:
            trips = trips.join(seen, [*KEY], "left")
        is_seen = {f: F.lit(False) if seen is None else F.coalesce(f"seen_{f}", F.lit(False)) for f in TIMES}
        trips = trips.withColumns({f"new_{f}": F.col(f).isNotNull() & F.col(t).isNull() & ~is_seen[f] for f, t in TIMES.items()})
        trips = trips.withColumns({t: F.when(F.col(f"new_{f}"), F.col(f)).otherwise(F.col(t)) for f, t in TIMES.items()})

        def part(outcome: str | Column, *feeds: str) -> Column:
            own = [(F.col(t) if f in feeds else F.lit(None).cast("timestamp")).alias(t) for f, t in TIMES.items()]
            new = [(F.col(f"new_{f}") if f in feeds else F.lit(False)).alias(f"new_{f}") for f in TIMES]
            return F.struct(*own, *new, (F.lit(outcome) if isinstance(outcome, str) else outcome).alias("outcome"))

        def alone(feed: str, other: str) -> Column:
            is_over = F.unix_micros(TIMES[feed]) + self.patience < F.lit(reached[other]).cast("long")
            return F.when(F.col(TIMES[feed]).isNotNull(), part(F.when(is_over, "unmatched").otherwise("waiting"), feed))

        apart = F.abs(F.unix_micros(TIMES[RECORDS]) - F.unix_micros(TIMES[LINES]))
        parts = F.when(apart <= self.patience, F.array(part("matched", *TIMES))).otherwise(F.array_compact(F.array(alone(RECORDS, LINES), alone(LINES, RECORDS))))
        return trips.select(*KEY, "trip", F.explode(parts).alias("part")).select(*KEY, "trip.*", "part.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trips = self.by_trip(batch, batch_id).persist()
        reached, days = self._progress(trips, batch_id)
        self._write(self.outcomes(trips, self._seen(spark, days, batch_id) if batch_id else None, reached), "trips", batch_id, "outcome")
        trips.unpersist()
        new = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{self.folder}/trips/batch={batch_id}").where("new_records or new_lines")
        keys = new.select(*KEY, "new_records", "new_lines", utc_date(F.col("pickup_ts")).alias("trip_day"))
        self._write(keys.repartitionByRange("trip_day", *KEY), "seen", batch_id, "trip_day")

    def start(self, rows: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Run over a stream of deliveries, with a checkpoint of its own; started again, it resumes."""
        writer = rows.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def finish(self, spark: SparkSession) -> None:
        """Once both feeds have ended for good: what still waits is unmatched.  May be repeated."""
        last = max(int(path.rsplit("=", 1)[1]) for path in list_folders(spark, f"{self.folder}/seen"))
        waiting = self._trips(spark, "waiting", f"/batch={last}")
        self._write(waiting.withColumn("outcome", F.lit("unmatched")), "trips", last + 1, "outcome")

    def summary(self, spark: SparkSession) -> DataFrame:
        """vendor_id, trip_day, matched_trips, records_only, lines_only: the trips settled so far."""
        settled = self._trips(spark, "matched").unionByName(self._trips(spark, "unmatched"))
        is_matched = F.col("outcome") == "matched"
        counts = {"matched_trips": is_matched, "records_only": ~is_matched & F.col("record_ts").isNotNull(), "lines_only": ~is_matched & F.col("line_ts").isNotNull()}
        return settled.groupBy("vendor_id", utc_date(F.col("pickup_ts")).alias("trip_day")).agg(*(F.count(F.when(c, 1)).alias(name) for name, c in counts.items()))


def replay_feeds(spark: SparkSession, trips: DataFrame, lines: DataFrame, work: str, period_hours: int = PERIOD_HOURS) -> FeedReconciliation:
    """Stream stored records and lines as they arrived, stopping and resuming after each period, to the end of both."""
    job, staged = FeedReconciliation(f"{work}/reconciliation"), []
    for feed, rows, time_column in ((RECORDS, trips, "arrival_ts"), (LINES, lines, "file_mtime")):
        rows.limit(0).write.parquet(f"{work}/{feed}")  # the folder exists even if nothing arrives
        staged.append(stage_files(spark, rows, f"{work}/staged/{feed}", period_hours, time_column))
    for nth, arriving in enumerate(list(zip_longest(*staged, fillvalue=())) or [((), ())]):
        for feed, files in zip((RECORDS, LINES), arriving):
            for path in files:
                move_file(spark, path, f"{work}/{feed}/{nth}-{path.rsplit('/', 1)[1]}")
        records = read_trip_stream(spark, f"{work}/{RECORDS}", max_files_per_trigger=None)
        job.start(deliveries(records, spark.readStream.schema(LINE_TABLE_SCHEMA).parquet(f"{work}/{LINES}"))).awaitTermination()
    job.finish(spark)
    return job


def feed_reconciliation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and day, the trips that both taxi_trips and trip_lines delivered, and those that only one did."""
    use_utc(spark)
    work = new_work_dir(spark, "feed-reconciliation")
    return replay_feeds(spark, read_taxi_trips(spark, tables_dir), read_trip_lines(spark, tables_dir), work).summary(spark)


# The same counts as DuckDB SQL over ``taxi_trips`` and ``trip_lines`` views, used by the tests.
_FIELDS = ", ".join(TRIP_COLUMNS)
_UTC_FIELDS = ", ".join(f"timezone('UTC', {c}) AS {c}" if c.endswith("_ts") else c for c in TRIP_COLUMNS)
FEED_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT {_FIELDS}, epoch_us(min(r)) AS r, epoch_us(min(l)) AS l
  FROM (
    SELECT {_UTC_FIELDS}, arrival_ts AS r, NULL AS l FROM taxi_trips
    UNION ALL SELECT {_FIELDS}, NULL, file_mtime FROM ({judged_lines_sql("trip_lines")}) JOIN trip_lines USING (line_id))
  GROUP BY {_FIELDS}),
m AS (SELECT *, coalesce(abs(r - l) <= {hours(PATIENCE_HOURS)}, false) AS matched FROM t)
SELECT vendor_id, CAST(pickup_ts AS DATE) AS trip_day, count(*) FILTER (WHERE matched) AS matched_trips,
       count(r) FILTER (WHERE NOT matched) AS records_only, count(l) FILTER (WHERE NOT matched) AS lines_only
FROM m GROUP BY ALL
"""
