"""Near-duplicate documents: odd sketches over MinHash bands, confirmed on full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewatch.llm.arrays import LOWER, NOT_SPACE, shingle_hashes, span_hashes, word_spans
from ridewatch.llm.links import SetRule, signatures, similar_components
from ridewatch.llm.work import own_columns, saved, spread


def word_rule(words: int, percent: int) -> SetRule:
    """Sets of ``words``-word shingles over lower-cased words without white space."""

    def shingles(data, offsets):
        data = LOWER[data]
        starts, ends, texts = word_spans(data, offsets, NOT_SPACE)
        return shingle_hashes(span_hashes(data, starts, ends), texts, words)

    # 16 bands of 4: a pair at 80 % is missed once in 5,000 times, one at 85 % once in 100,000.
    # The wide sketches tell documents that share half their text, such as a long header, from similar ones.
    return SetRule(shingles, percent, bands=16, rows=4, samples=256, words=8)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents whose sets of ``words``-word shingles overlap by at least ``percent`` of
    their union are linked; ``component_id`` is the smallest doc_id that links lead to,
    and only that document is kept.  A text of fewer words has one shingle, all its
    words.  A null or blank text has no shingle and stands alone, so it is kept.
    Repeated rows of one doc_id give equal result rows.
    """
    rule = word_rule(words, percent)
    items = own_columns(documents, "doc_id", "text").withColumnRenamed("doc_id", "id")
    signed = saved(signatures(spread(items), rule), "signatures")
    groups = similar_components(items, signed, rule)
    return groups.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are kept, with all their columns."""
    kept = near_duplicates(documents, words, percent).where("kept").select("doc_id")
    return documents.join(kept.distinct(), "doc_id", "left_semi")
