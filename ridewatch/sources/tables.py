"""Readers for the typed trip table and raw line tables stored as Parquet.

Readers only declare the scan; Catalyst prunes the columns each report needs and
pushes filters into the Parquet reader, so a report that uses five columns reads
five columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ``taxi_trips`` table: one row per delivered trip record."""
    return spark.read.parquet(table_path(tables_dir, "taxi_trips"))


def read_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``trip_lines``: the raw comma-separated trip files, one row per line."""
    return spread_small_input(spark.read.parquet(table_path(tables_dir, "trip_lines")))


def read_inbox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``inbox_lines``: raw lines from partner feeds of mixed quality."""
    return spread_small_input(spark.read.parquet(table_path(tables_dir, "inbox_lines")))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than cores over all cores.

    Parsing is CPU-bound per line, so a table held in one small file would parse
    in a single task.  The round-robin shuffle is taken only when the scan has
    fewer splits than the default parallelism, which bounds its size by
    (cores x split size); a large input keeps its splits and never shuffles here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
