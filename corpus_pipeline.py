"""From raw documents to packed training sequences, in stages that each store their result.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents``.  Each stage takes
(spark, docs, tables_dir) and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewatch.llm.decontaminate import without_contaminated
from ridewatch.llm.line_dedup import without_repeated_lines
from ridewatch.llm.near_dedup import without_near_duplicates
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.queries import word_tokenizer
from ridewatch.llm.toxicity import without_toxic
from ridewatch.llm.work import saved
from ridewatch.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return without_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document without lines that stand, alike, in an earlier place; a document that loses all its text goes."""
    cleaned = without_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))  # else a copy of earlier lines throughout
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its 5-word shingles."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 4096."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
