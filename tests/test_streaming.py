"""Structured Streaming jobs against the batch model of what they emit and drop."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import MICROS_PER_HOUR
from ridewatch.operators import lateness
from ridewatch.operators.airport import airport_condition, airport_trips
from ridewatch.operators.long_trips import long_trips, long_trips_as_coded
from ridewatch.streaming import reports as S
from ridewatch.streaming.delivered import long_trips_job
from ridewatch.streaming.jobs import start_trip_lines_ingest, start_trip_report_streams
from ridewatch.workspace import write_single_file
from tests.helpers import rows_of, trips_frame

UTC = dt.timezone.utc
AIRPORT = ("vendor_id", "first_pickup_ts", "last_dropoff_ts", "passengers")
LONG = ("vendor_id", "trip_day", "trips", "first_pickup_ts", "last_dropoff_ts")

# One key, 1-hour windows; each inner list is one arrival batch (pickup, passengers).
LATE_BATCHES = [
    [("2019-06-01 00:10:00", 2), ("2019-06-01 01:30:00", 3)],
    [("2019-06-01 00:20:00", 4)],
    [("2019-06-01 00:30:00", 5), ("2019-06-01 01:10:00", 6)],
    [("2019-06-01 02:30:00", 2)],
]


def _batch_frames(spark, batches):
    frames = []
    rid = 0
    for b, rows in enumerate(batches):
        arrival = f"2019-06-01 {10 + b:02d}:00:00"
        spec = []
        for pickup, n in rows:
            rid += 1
            spec.append(dict(record_id=rid, vendor_id=1, pickup_ts=pickup, dropoff_ts=pickup,
                             passenger_count=n, rate_code_id=2, arrival_ts=arrival))
        frames.append(trips_frame(spark, spec))
    return frames


def _stage(frames, folder, marker=None, now=None):
    """Write one file per batch with increasing modification times, then the marker."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() if now is None else now
    for i, frame in enumerate(frames):
        path = write_single_file(frame, f"{folder}/batch-{i:04d}.parquet")
        os.utime(path, (now + i, now + i))
    if marker is not None:
        path = S.write_end_of_input(marker, folder)
        os.utime(path, (now + len(frames), now + len(frames)))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_batch_model_of_late_rows(spark):
    trips = _union(_batch_frames(spark, LATE_BATCHES)).withColumn("arrival_hour", lateness.arrival_hour())
    kept = lateness.on_time(trips, "arrival_hour", MICROS_PER_HOUR)
    got = sorted(r["passengers"] for r in airport_trips(kept).collect())
    assert got == [2, 2, 9]
    late = lateness.split_late(trips, "arrival_hour", MICROS_PER_HOUR).where("is_late")
    assert sorted(r["passenger_count"] for r in late.collect()) == [4, 5]


def test_airport_stream_emits_the_batch_model(spark, scratch):
    frames = _batch_frames(spark, LATE_BATCHES)
    source = f"{scratch}/source"
    _stage(frames, source, S.end_of_input_trip(spark))
    S.prepare_session(spark)
    report = S.airport_stream(S.read_trip_stream(spark, source))
    q = S.start_append(report, f"{scratch}/out", f"{scratch}/ck")
    side = S.start_side_output(
        S.read_trip_stream(spark, source), S.airport_late_recorder(f"{scratch}/late", f"{scratch}/marks"), f"{scratch}/ck-late"
    )
    q.awaitTermination()
    side.awaitTermination()
    got = sorted(r["passengers"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [2, 2, 9]
    late = spark.read.parquet(f"{scratch}/late")
    assert sorted(r["record_id"] for r in late.collect()) == [3, 4]
    assert {r["watermark_ts"].astimezone(UTC).hour for r in late.collect()} == {1}


def _random_batches(seed, batches=6, per_batch=40):
    rnd = random.Random(seed)
    base = dt.datetime(2019, 6, 1, tzinfo=UTC)
    out = []
    for b in range(batches):
        rows = []
        for _ in range(per_batch):
            pickup = base + dt.timedelta(minutes=rnd.randrange(b * 60 - 180, b * 60 + 120))
            dur = rnd.choice([5, 19, 20, 25, 40, 59, 65, 80, 130])
            rows.append((pickup, pickup + dt.timedelta(minutes=dur), rnd.choice([1, 2])))
        out.append(rows)
    return out


def _frames_of(spark, batches):
    frames = []
    rid = 0
    base = dt.datetime(2019, 6, 2, tzinfo=UTC)
    for b, rows in enumerate(batches):
        spec = []
        for pickup, dropoff, vendor in rows:
            rid += 1
            spec.append(dict(record_id=rid, vendor_id=vendor, pickup_ts=pickup, dropoff_ts=dropoff,
                             passenger_count=2, rate_code_id=2, arrival_ts=base + dt.timedelta(hours=b)))
        frames.append(trips_frame(spark, spec))
    return frames


def test_as_coded_stream_in_arrival_order(spark, scratch):
    from ridewatch.operators.long_trips import ARRIVAL_ORDER

    frames = _frames_of(spark, _random_batches(21, batches=6, per_batch=40))
    source = f"{scratch}/source"
    _stage(frames, source, S.end_of_input_trip(spark))
    job = long_trips_job(f"{scratch}/out", lateness.arrival_hour(), as_coded=True, order_by=ARRIVAL_ORDER, min_trips=2)
    job.start(S.read_trip_stream(spark, source)).awaitTermination()
    trips = _union(frames).withColumn("arrival_hour", lateness.arrival_hour())
    kept = lateness.on_time(trips, "arrival_hour", 3 * MICROS_PER_HOUR)
    want = rows_of(long_trips_as_coded(kept, ARRIVAL_ORDER, min_trips=2), *LONG)
    assert rows_of(job.read(spark), *LONG) == want and want


def test_long_trip_streams_emit_the_batch_model(spark, scratch):
    frames = _frames_of(spark, _random_batches(3))
    source = f"{scratch}/source"
    _stage(frames, source, S.end_of_input_trip(spark))
    S.prepare_session(spark)
    q1 = S.start_append(S.long_trips_stream(S.read_trip_stream(spark, source)), f"{scratch}/doc", f"{scratch}/ck1")
    job = long_trips_job(f"{scratch}/coded", lateness.arrival_hour(), as_coded=True, min_trips=2)
    q2 = job.start(S.read_trip_stream(spark, source))
    q1.awaitTermination()
    q2.awaitTermination()
    trips = _union(frames).withColumn("arrival_hour", lateness.arrival_hour())
    kept = lateness.on_time(trips, "arrival_hour", 3 * MICROS_PER_HOUR)
    assert kept.count() < trips.count()
    assert rows_of(spark.read.parquet(f"{scratch}/doc"), *LONG) == rows_of(long_trips(kept), *LONG)
    coded = rows_of(job.read(spark), *LONG)
    assert coded == rows_of(long_trips_as_coded(kept, min_trips=2), *LONG) and coded


def _line_frames(spark, frames):
    out = []
    for i, f in enumerate(frames):
        text = F.concat_ws(
            ",",
            F.col("vendor_id").cast("string"),
            F.date_format("pickup_ts", "yyyy-MM-dd HH:mm:ss"),
            F.date_format("dropoff_ts", "yyyy-MM-dd HH:mm:ss"),
            F.lit("2,1.5,2,N,1,1,1,10,0,0.5,0,0,0.3,11,2.5"),
        )
        out.append(
            f.select(
                F.col("record_id").alias("line_id"),
                F.lit(f"file-{i}.csv").alias("file_name"),
                F.col("record_id").cast("int").alias("line_no"),
                text.alias("line"),
                F.col("arrival_ts").alias("file_mtime"),
            )
        )
    return out


def test_ingest_stream_resumes_without_loss_or_repeats(spark, scratch):
    frames = _line_frames(spark, _frames_of(spark, _random_batches(9, batches=4, per_batch=25)))
    source, table, ck = f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck"
    _stage(frames[:2], source)
    start_trip_lines_ingest(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(table).count()
    now = time.time() + 100
    for i, frame in enumerate(frames[2:]):
        path = write_single_file(frame, f"{source}/late-{i}.parquet")
        os.utime(path, (now + i, now + i))
    start_trip_lines_ingest(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    ids = [r[0] for r in spark.read.parquet(table).select("line_id").collect()]
    assert 0 < first < len(ids)
    assert sorted(ids) == sorted(r[0] for r in _union(frames).select("line_id").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_real_trips_replayed_hour_by_hour(spark, scratch, data_dir, scale):
    """The first day of real arrivals, one file per arrival hour, through the real streams."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, scale, "taxi_trips.parquet"))
    hours = pc.floor_temporal(table["arrival_ts"], unit="hour")
    first = pc.min(hours).as_py()
    source = f"{scratch}/source"
    os.makedirs(source)
    now = time.time()
    kept_hours = 24
    for h in range(kept_hours):
        start = first + dt.timedelta(hours=h)
        part = table.filter(pc.equal(hours, pa.scalar(start, type=hours.type)))
        if part.num_rows == 0:
            continue
        path = f"{source}/hour-{h:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (now + h, now + h))
    marker = S.write_end_of_input(S.end_of_input_trip(spark), source)
    os.utime(marker, (now + kept_hours, now + kept_hours))

    S.prepare_session(spark)
    q1 = S.start_append(S.airport_stream(S.read_trip_stream(spark, source)), f"{scratch}/air", f"{scratch}/ck1")
    q2 = S.start_append(S.long_trips_stream(S.read_trip_stream(spark, source)), f"{scratch}/long", f"{scratch}/ck2")
    q3 = S.start_side_output(
        S.read_trip_stream(spark, source), S.long_trips_late_recorder(f"{scratch}/late", f"{scratch}/marks"), f"{scratch}/ck3"
    )
    for q in (q1, q2, q3):
        q.awaitTermination()

    hour_files = [f"{source}/hour-{h:03d}.parquet" for h in range(kept_hours)]
    trips = spark.read.parquet(*[f for f in hour_files if os.path.exists(f)])
    trips = trips.withColumn("arrival_hour", lateness.arrival_hour())
    air = airport_trips(lateness.on_time(trips.where(airport_condition()), "arrival_hour", MICROS_PER_HOUR))
    assert rows_of(spark.read.parquet(f"{scratch}/air"), *AIRPORT) == rows_of(air, *AIRPORT)
    longs = long_trips(lateness.on_time(trips, "arrival_hour", 3 * MICROS_PER_HOUR), min_trips=5)
    assert rows_of(spark.read.parquet(f"{scratch}/long"), *LONG) == rows_of(longs, *LONG)
    late = lateness.split_late(trips, "arrival_hour", 3 * MICROS_PER_HOUR).where("is_late")
    assert late.count() > 0
    recorded = spark.read.parquet(f"{scratch}/late")
    assert sorted(r[0] for r in recorded.select("record_id").collect()) == sorted(
        r[0] for r in late.select("record_id").collect()
    )


def test_report_stream_fails_on_an_invalid_line(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    # a deliberately broken line: 17 fields only
    bad = spark.createDataFrame(
        [(1, "feed.csv", 7, "1,2019-06-01 00:05:00,2019-06-01 00:50:00,2,1.5,2,N,1,1,1,10,0,0.5,0,0,0.3,11", None)],
        "line_id long, file_name string, line_no int, line string, file_mtime timestamp",
    )
    write_single_file(bad, f"{source}/batch-0.parquet")
    queries = start_trip_report_streams(spark, source, f"{scratch}/out", f"{scratch}/ck")
    for q in queries:
        with pytest.raises(StreamingQueryException, match="file feed.csv line 7"):
            q.awaitTermination()
