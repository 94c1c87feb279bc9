"""Arrival disorder: how far behind the stream's event time records arrive.

Rows are ordered by (arrival_ts, record_id).  A row is *behind* when its pickup
is strictly earlier than the latest pickup among rows before it; its lag is the
difference.  Per UTC hour of arrival the operator reports the rows, the rows
behind and the largest lag: the disorder an event-time stream must absorb.

The running maximum is a global prefix scan, computed without a global sort in
one task:

1. range-partition rows on (arrival_ts, record_id), so partition ``i`` holds a
   contiguous slice of the order (a hot hour is split across partitions by the
   sampled range bounds), and sort each partition;
2. in each partition, a vectorized running maximum gives every row the latest
   pickup before it *within its partition* (``mapInPandas``, numpy);
3. the largest pickup of each partition, turned into an exclusive running
   maximum over partition ids, is the carry into each partition: a table with
   one row per partition (bounded by the partition count), broadcast to all;
4. the row's latest earlier pickup is the larger of the two, and an hourly
   aggregate (partial, then final) gives the report.

Exact copies share the key and the pickup, so counting a copy as "before" its
twin never changes whether a row is behind or by how much.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.timekeys import MICROS_PER_HOUR, floor_to
from ridewatch.workspace import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = np.iinfo(np.int64).min

_LOCAL_SCHEMA = "vendor_id int, arrival_us bigint, pickup_us bigint, part int, prev_max_us bigint"


def _local_running_max(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Latest pickup strictly before each row inside one sorted partition."""
    carry = _NONE
    for pdf in batches:
        if pdf.empty:
            continue
        pickup = pdf["pickup_us"].to_numpy(dtype=np.int64)
        running = np.maximum.accumulate(np.concatenate(([carry], pickup)))
        prev = running[:-1]
        carry = int(running[-1])
        yield pd.DataFrame(
            {
                "vendor_id": pdf["vendor_id"],
                "arrival_us": pdf["arrival_us"].to_numpy(dtype=np.int64),
                "pickup_us": pickup,
                "part": pdf["part"].to_numpy(dtype=np.int32),
                "prev_max_us": prev,
            }
        )


def _lags(trips: DataFrame, partitions: int | None) -> DataFrame:
    """vendor_id, arrival_hour and lag_us (null when the row is not behind) of every row.

    ``partitions`` sets the number of range partitions; by default there are two for
    each core, at any size of input: a partition is sorted with spills, so it may be large.
    """
    spark = trips.sparkSession
    n = partitions or 2 * spark.sparkContext.defaultParallelism
    # The row id breaks ties between exact copies (same arrival and record id),
    # so the range bounds can split even a huge group of copies; copies share
    # their pickup, so their relative order never changes a result.
    keyed = trips.select("vendor_id", "arrival_ts", "record_id", "pickup_ts").where(
        F.col("arrival_ts").isNotNull() & F.col("pickup_ts").isNotNull()
    ).withColumn("_row", F.monotonically_increasing_id())
    local = (
        keyed.repartitionByRange(n, "arrival_ts", "record_id", "_row")
        .sortWithinPartitions("arrival_ts", "record_id", "_row")
        .select(
            "vendor_id",
            F.unix_micros("arrival_ts").alias("arrival_us"),
            F.unix_micros("pickup_ts").alias("pickup_us"),
            F.spark_partition_id().alias("part"),
        )
        .mapInPandas(_local_running_max, _LOCAL_SCHEMA)
    )
    # Range bounds come from a sample, so the rows and their partition numbers are
    # stored once, and both the carries and the lags read what is stored.
    path = new_work_dir(spark, "arrival-order")
    local.write.parquet(path)
    rows = spark.read.schema(_LOCAL_SCHEMA).parquet(path)
    part_max = rows.groupBy("part").agg(F.max("pickup_us").alias("part_max_us"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select("part", F.max("part_max_us").over(before).alias("carry_us"))
    # The carry table has one row per partition: a proven bound for broadcast.
    prev = F.greatest(
        F.when(F.col("prev_max_us") != F.lit(_NONE), F.col("prev_max_us")),
        F.col("carry_us"),
    )
    return rows.join(F.broadcast(carry), "part", "left").select(
        "vendor_id",
        floor_to(F.timestamp_micros("arrival_us"), MICROS_PER_HOUR).alias("arrival_hour"),
        F.when(F.col("pickup_us") < prev, prev - F.col("pickup_us")).alias("lag_us"),
    )


def _counts():
    return (
        F.count(F.lit(1)).alias("rows"),
        F.count("lag_us").alias("behind_rows"),
        F.coalesce(F.max("lag_us"), F.lit(0).cast("bigint")).alias("max_behind_us"),
    )


def pickup_order_violations(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """arrival_hour, rows, behind_rows, max_behind_us per UTC hour of arrival."""
    return _lags(trips, partitions).groupBy("arrival_hour").agg(*_counts())


def vendor_disorder(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same per vendor and hour, with the mean lag of the rows behind (null when there are none)."""
    rows, behind, most = _counts()
    return _lags(trips, partitions).groupBy("vendor_id", "arrival_hour").agg(
        rows, behind, F.avg("lag_us").alias("mean_behind_us"), most
    )


# The same results as DuckDB SQL over a ``taxi_trips`` view, used by the tests.
PICKUP_ORDER_VIOLATIONS_SQL = """
WITH o AS (
  SELECT timezone('UTC', arrival_ts) AS arrival_ts, epoch_us(pickup_ts) AS p,
         max(epoch_us(pickup_ts)) OVER (ORDER BY arrival_ts, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM taxi_trips)
SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts, TIMESTAMP '1970-01-01') AS arrival_hour,
       count(*) AS rows,
       count(*) FILTER (WHERE p < prev) AS behind_rows,
       coalesce(max(prev - p) FILTER (WHERE p < prev), 0) AS max_behind_us
FROM o
GROUP BY arrival_hour
"""

VENDOR_DISORDER_SQL = """
WITH o AS (
  SELECT vendor_id, timezone('UTC', arrival_ts) AS arrival_ts, epoch_us(pickup_ts) AS p,
         max(epoch_us(pickup_ts)) OVER (ORDER BY arrival_ts, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM taxi_trips)
SELECT vendor_id, time_bucket(INTERVAL 1 HOUR, arrival_ts, TIMESTAMP '1970-01-01') AS arrival_hour,
       count(*) AS rows, count(*) FILTER (WHERE p < prev) AS behind_rows,
       avg(prev - p) FILTER (WHERE p < prev) AS mean_behind_us,
       coalesce(max(prev - p) FILTER (WHERE p < prev), 0) AS max_behind_us
FROM o
GROUP BY vendor_id, arrival_hour
"""
