"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridewatch.sources.schema import TAXI_TRIPS_SCHEMA


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'yyyy-mm-dd hh:mm:ss'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def naive(value: dt.datetime) -> dt.datetime:
    """A collected timestamp as naive UTC (the session zone is UTC)."""
    if value.tzinfo is None:
        return value
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def trips_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A taxi_trips-shaped frame; missing fields are null, times given as text."""
    out = []
    for i, r in enumerate(rows):
        full = {f.name: None for f in TAXI_TRIPS_SCHEMA.fields}
        full["record_id"] = i + 1
        full["arrival_ts"] = ts("2019-06-01 00:00:00")
        for k, v in r.items():
            full[k] = ts(v) if k.endswith("_ts") and isinstance(v, str) else v
        out.append(tuple(full[f.name] for f in TAXI_TRIPS_SCHEMA.fields))
    return spark.createDataFrame(out, TAXI_TRIPS_SCHEMA)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Sorted tuples of the given columns, timestamps as naive UTC."""
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=repr)
