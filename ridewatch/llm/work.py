"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewatch.workspace import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read the stored rows: a lost executor repeats only the step it
    was working on, and a table that is used twice is computed once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, each query's shuffle files are removed when it ends, not when the driver next collects its garbage.

    This is for steps that store what they make, so that many of them take no more disk than the largest.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def own_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that further columns never clash with an operator's own."""
    return documents.select(*(F.col(f"`{n}`") for n in names))


def batches_of(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-empty batches."""
    return (b for b in rows if b.num_rows)


def spread(df: DataFrame) -> DataFrame:
    """Deals a table that comes in fewer splits than there are cores over all cores.

    A larger table keeps its splits, so this never moves more than one split for each core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
