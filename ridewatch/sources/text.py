"""Raw text folders of trip lines.

The ingest operators take a DataFrame with a ``line`` column and, when known, the
line's provenance (``line_id``, ``file_name``, ``line_no``).  A folder of raw text
files gives ``line`` and ``file_name``; line numbers are not recoverable from a
split text scan, so they are null there and errors name the file and the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as (line_id, file_name, line_no, line).

    ``line_id`` is unique within the scan but not stable across scans.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def stream_text_lines(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of the lines of raw text files arriving under ``path``:
    (line_id, file_name, line_no, line, file_mtime) with line ids and numbers unknown (null)."""
    reader = spark.readStream.format("text").options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
    )
