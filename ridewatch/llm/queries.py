"""The corpus operators over a folder of tables.

Each function takes (spark, tables_dir) and returns one row for each document, piece
or match, with digests in place of texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewatch.llm.decontaminate import contamination
from ridewatch.llm.filter_audit import failures, filter_audit
from ridewatch.llm.language_id import page_languages
from ridewatch.llm.line_dedup import without_repeated_lines
from ridewatch.llm.near_dedup import near_duplicates
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.repeats import without_repeats
from ridewatch.llm.simhash import simhash_groups
from ridewatch.llm.suffix_lm import language_model_scores
from ridewatch.llm.token_store import new_store
from ridewatch.llm.top_k import nearest, quantized
from ridewatch.llm.toxicity import held_out, toxicity
from ridewatch.sources.tables import table_path
from ridewatch.workspace import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def word_tokenizer() -> str:
    """The tokenizer file that the queries use, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in a binary token store, read back by key."""
    path = new_work_dir(spark, "token-store")
    read = new_store(spark, _table(spark, tables_dir, "documents"), path, word_tokenizer())
    return read.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and of which items."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_join("item_ids", ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding."""
    return nearest(quantized(_table(spark, tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels outside one fold in five."""
    return toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines stay and go when each group of similar lines keeps its first one."""
    cleaned = without_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a model that learned from four documents in five."""
    return language_model_scores(_table(spark, tables_dir, "documents"), held_out(1))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without 100-byte strings that stand earlier in the corpus."""
    return without_repeats(_table(spark, tables_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page by its text, its declaration and its address."""
    return page_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, for each order in which they can run."""
    return filter_audit(failures(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "labels"))


def alike_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return simhash_groups(_table(spark, tables_dir, "documents"))
