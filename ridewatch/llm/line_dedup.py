"""Fuzzy deduplication of lines: boilerplate that many documents repeat with small changes.

Lines that share most of their character shingles are one component; the first line of
each component, by doc_id and line number, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ridewatch.llm.arrays import column_bytes, mix, seeds, span_hashes, text_blocks
from ridewatch.llm.links import SIGNATURE, SetRule, signature_batch, similar_components
from ridewatch.llm.work import own_columns, saved, spread

#: Bytes in a shingle; a shorter line is one shingle.
SHINGLE = 8


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every SHINGLE bytes in a row of each line; a shorter line's bytes are hashed by a seed of their number."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([data, np.zeros(SHINGLE, np.uint8)])
    codes = np.ndarray(len(data), "<u8", padded, strides=(1,))  # the SHINGLE bytes from each byte on, as one number
    at = np.arange(edges[-1]) + np.repeat(offsets[:-1] - edges[:-1], counts)
    left = np.minimum(np.repeat(offsets[1:], counts) - at, SHINGLE)
    kept = ~np.uint64(0) >> (np.uint64(64) - left.astype(np.uint64) * np.uint64(8))
    return mix((codes[at] & kept) ^ seeds(SHINGLE, 11)[SHINGLE - left]), edges


#: A pair of lines at 80 % is missed once in 1,300 times, one at 90 % once in 500,000.
RULE = SetRule(_shingles, percent=80, bands=10, rows=3, samples=30, words=4)


def _lines(texts: pa.Array, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of at least ``least`` bytes: the lines, a 64-bit key of each, its text's row and its number in the text."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    number = np.arange(len(lines)) - np.searchsorted(row, row)
    data, offsets = column_bytes(lines)
    long = np.diff(offsets) >= least
    keys = span_hashes(data, offsets[:-1], offsets[1:])[long].view(np.int64)
    return lines.filter(pa.array(long)), keys, row[long], number[long]


def _blocks(column: pa.Array):
    return ((first, column.slice(first, stop - first)) for first, stop, _, _ in text_blocks(column))


def _distinct_lines(documents: DataFrame, least: int, sign: bool) -> DataFrame:
    """(id, text) of the distinct lines of each block of documents, or their signatures."""

    def run(batches):
        for b in batches:
            for _, texts in _blocks(b.column(0)):
                lines, keys, _, _ = _lines(texts, least)
                keys, first = np.unique(keys, return_index=True)
                ids, lines = pa.array(keys), lines.take(pa.array(first))
                if sign:
                    yield from signature_batch(ids, lines, RULE, exact=False)
                else:
                    yield pa.RecordBatch.from_arrays([ids, lines], ["id", "text"])

    return documents.select("text").mapInArrow(run, SIGNATURE if sign else "id long, text string")


def _occurrences(documents: DataFrame, least: int) -> DataFrame:
    def run(batches):
        for b in batches:
            for first, texts in _blocks(b.column(1)):
                _, keys, row, number = _lines(texts, least)
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row + first)), pa.array(number), pa.array(keys)], ["doc_id", "line", "id"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, line long, id long")


def repeated_lines(documents: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, line) of every line that is like a line in an earlier place.

    "Like" means that their 8-byte shingles overlap by 80 % of their union, or that other
    lines link the two so; a line under 8 bytes is like its exact copies only.  Lines are
    numbered from 0.  Empty lines stay, and so do lines under ``least`` bytes if that is given.
    """
    documents = spread(own_columns(documents, "doc_id", "text"))
    signed = saved(_distinct_lines(documents, least, sign=True), "line-signatures")
    parts = similar_components(_distinct_lines(documents, least, sign=False), signed, RULE)
    parts = parts.where("id <> component_id").select("id", "component_id").distinct()
    placed = saved(_occurrences(documents, least), "lines")
    place = F.struct("doc_id", "line")
    by_line = placed.groupBy("id").agg(F.count("*").alias("n"), F.min(place).alias("first")).join(parts, "id", "left")
    by_line = saved(by_line.withColumn("component_id", F.coalesce("component_id", "id")), "line-groups")
    groups = by_line.groupBy("component_id").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1")
    repeated = by_line.select("id", "component_id").join(groups, "component_id").select("id", "first")
    return placed.join(repeated, "id").where(place != F.col("first")).select("doc_id", "line")


def without_repeated_lines(documents: DataFrame, least: int = 1) -> DataFrame:
    """Every document with its repeated lines taken out of ``text``, and with n_lines and n_dropped.

    Columns that already have these two names are replaced; all others stay as they are.  A null text stays null and has no lines.  Rows that
    share a doc_id lose the same line numbers.
    """
    gone = "repeated lines of this doc_id"  # dropped again below; no column of the input should be called so
    found = repeated_lines(documents, least).groupBy("doc_id").agg(F.collect_set("line").alias(gone))
    lines, repeated = F.split("text", "\n", -1), F.col(f"`{gone}`")
    numbers = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), repeated)
    # As the only element of an array, the lines are split once, not once for each number.
    kept = F.transform(F.array(lines), lambda split: F.transform(numbers, lambda i: split[i]))[0]
    joined = documents.join(found, "doc_id", "left").withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_dropped": F.when(repeated.isNull(), 0).otherwise(F.size(repeated)).cast("long"),
        "text": F.when(repeated.isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    })
    return joined.drop(gone)
