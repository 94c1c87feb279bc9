"""Physical plans: pushdown, pruning, one shuffle per report, JVM-only hot paths."""

from __future__ import annotations

import os
import re

from ridewatch.operators.airport import airport_trips
from ridewatch.operators.disorder import pickup_order_violations
from ridewatch.operators.long_trips import long_trips, long_trips_as_coded


def executed(df) -> str:
    """The final (adaptive) plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def shuffles(plan: str) -> list[str]:
    own = [line for line in plan.splitlines() if "ReusedExchange" not in line]
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", "\n".join(own))


def trips(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "taxi_trips.parquet"))


def test_airport_report_pushes_filters_and_shuffles_once(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed(airport_trips(trips(spark, data_dir)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert shuffles(plan) == ["hashpartitioning"]
    assert "GreaterThanOrEqual(passenger_count,2)" in plan and "EqualTo(rate_code_id,2)" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scan.split(",")) == sorted(
        ["vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "rate_code_id"]
    )
    assert "PartialAggregate" in plan or "partial_" in plan
    assert "Python" not in plan and "Pandas" not in plan


def test_long_trips_reads_three_columns_and_shuffles_once(spark, data_dir):
    plan = executed(long_trips(trips(spark, data_dir)))
    assert shuffles(plan) == ["hashpartitioning"]
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scan.split(",")) == ["dropoff_ts", "pickup_ts", "vendor_id"]
    assert "Python" not in plan and "Pandas" not in plan


def test_as_coded_fold_uses_hash_aggregates_only(spark, data_dir):
    plan = executed(long_trips_as_coded(trips(spark, data_dir)))
    assert "SortAggregate" not in plan
    assert plan.count("MapInPandas") == 1


def test_disorder_orders_its_rows_once(spark, data_dir):
    """Both passes read the stored order; neither sorts or shuffles the trips again."""
    plan = executed(pickup_order_violations(trips(spark, data_dir), partitions=8))
    assert "rangepartitioning" not in plan and "taxi_trips" not in plan
    assert "MapInPandas" not in plan and "SortMergeJoin" not in plan
