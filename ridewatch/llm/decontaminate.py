"""Benchmark decontamination: documents that hold passages of benchmark items.

A window of an item can only occur where its rarest shingle occurs, so that one shingle
is its necessary prefix under an order by rarity.  Documents name the places of such
shingles; a join finds the windows that could stand there, the shingle's position in the
window gives the place, and the words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridewatch.llm.arrays import ALPHANUMERIC, LOWER, shingle_hashes, span_hashes, text_blocks, word_spans
from ridewatch.llm.work import own_columns, saved, spread

#: Words in a shingle.  A shorter item is one shingle.
SHINGLE = 3
#: Bits in the filter that tasks hold of the shingles they look for; the size is fixed.
FILTER_BITS = 1 << 23

WINDOWS = "item_id string, window string, n int, shingle array<long>"
PLACES = "doc_id long, n_words long, places array<struct<shingle: long, at: int, before: array<string>, after: array<string>>>"


def _words(column: pa.Array):
    """Blocks of texts as (first row, last row + 1, lower-case bytes, word starts, word ends, first word of each text)."""
    for first, stop, data, offsets in text_blocks(column):
        data = LOWER[data]
        yield first, stop, data, *word_spans(data, offsets, ALPHANUMERIC)


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each item's runs of ``size`` words (a shorter item's words as one run), with the hashes of their shingles."""

    def run(batches):
        for b in batches:
            keys, rows = b.column(0).to_pylist(), []
            for first, _, data, starts, ends, texts in _words(b.column(1)):
                hashes, offsets = shingle_hashes(span_hashes(data, starts, ends), texts, SHINGLE)
                raw = data.tobytes()
                for i, (a, z) in enumerate(zip(texts[:-1], texts[1:])):
                    words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:z], ends[a:z])]
                    own = hashes[offsets[i] : offsets[i + 1]].view(np.int64)
                    for at in range(max(1, len(words) - size + 1) if words else 0):
                        part = words[at : at + size]
                        rows.append((keys[first + i], " ".join(part), len(part), own[at : at + max(1, len(part) - SHINGLE + 1)]))
            if rows:
                kinds = (pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["item_id", "window", "n", "shingle"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, WINDOWS)


def _filter(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the first bits of every hash in ``shingles``, of fixed size."""
    bit = F.shiftrightunsigned("shingle", 64 - 23) + 1
    rows = shingles.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for k, bits in rows.collect():  # 256 rows of 4 KB at most
        out[(k - 1) * 4096 : k * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - 23)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _widths(windows: DataFrame) -> list[int]:
    """How many words the windows' shingles have: SHINGLE, or all words of a shorter window."""
    return sorted(r.w for r in windows.select(F.least("n", F.lit(SHINGLE)).alias("w")).distinct().collect())  # 3 rows at most


def _counts(documents: DataFrame, bitmap: np.ndarray, widths: list[int]) -> DataFrame:
    """How often shingles of ``widths`` words that pass the filter occur in each batch of documents."""
    sent = documents.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for b in batches:
            for _, _, data, starts, ends, texts in _words(b.column(0)):
                words = span_hashes(data, starts, ends)
                for width in widths:
                    hashes, _ = shingle_hashes(words, texts, width)
                    values, n = np.unique(hashes[_passes(sent.value, hashes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return documents.select("text").mapInArrow(run, "shingle long, n long")


def _places(documents: DataFrame, bitmap: np.ndarray, size: int, widths: list[int]) -> DataFrame:
    """Each document's number of words, and the places of shingles that pass the filter with the words around them."""
    sent = documents.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for b in batches:
            for first, stop, data, starts, ends, texts in _words(b.column(1)):
                words = span_hashes(data, starts, ends)
                raw, found = data.tobytes(), [[] for _ in range(stop - first)]
                for width in widths:
                    hashes, offsets = shingle_hashes(words, texts, width)
                    for i in np.flatnonzero(_passes(sent.value, hashes)):
                        doc = int(np.searchsorted(offsets, i, "right")) - 1
                        word = texts[doc] + i - offsets[doc]
                        cut = lambda a, z: [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:z], ends[a:z])]
                        found[doc].append({
                            "shingle": int(hashes[i].view(np.int64)), "at": int(i - offsets[doc]),
                            "before": cut(max(texts[doc], word - size + 1), word), "after": cut(word, min(texts[doc + 1], word + size)),
                        })
                strings = pa.list_(pa.string())
                kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", strings), ("after", strings)]))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(first, stop - first), pa.array(np.diff(texts).astype(np.int64)), pa.array(found, kind)], ["doc_id", "n_words", "places"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, PLACES)


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every document.

    A window is ``size`` words of an item in a row, or all words of a shorter item.  A
    document word inside any occurrence of a window counts as hit.  ``item_ids``: the
    sorted ids, as strings, of the items with such windows.  Words are runs of letters
    and digits, lower-cased; a null text has none.  Items without words match nothing.
    Rows that share a doc_id share their hits.
    """
    documents = spread(own_columns(documents, "doc_id", "text"))
    windows = saved(item_windows(own_columns(benchmark, "item_id", "text"), size), "windows")
    shingles = windows.select(F.explode("shingle").alias("shingle")).distinct()
    counts = _counts(documents, _filter(shingles), _widths(windows)).groupBy("shingle").agg(F.sum("n").alias("seen"))

    # Of each window, the rarest shingle; a window with a shingle that no document has cannot occur.
    parts = windows.select("window", "n", F.posexplode("shingle").alias("pos", "shingle")).distinct()
    parts = parts.join(counts, "shingle", "left").fillna(0, ["seen"])
    rarest = F.row_number().over(Window.partitionBy("window").orderBy("seen", "shingle", "pos"))
    prefixes = saved(parts.withColumn("r", rarest).where("r = 1 and seen > 0").drop("r", "seen"), "prefixes")

    placed = saved(_places(documents, _filter(prefixes), size, _widths(prefixes)), "places")
    place = placed.select("doc_id", "n_words", F.explode("places").alias("p")).select("doc_id", "n_words", "p.*")
    start = F.col("at") - F.col("pos")
    text = F.array_join(F.concat(F.slice("before", F.size("before") - F.col("pos") + 1, F.col("pos")), F.slice("after", F.lit(1), F.col("n") - F.col("pos"))), " ")
    hits = place.join(prefixes, "shingle").where((start >= 0) & (start + F.col("n") <= F.col("n_words")) & (F.size("before") >= F.col("pos")))
    hits = hits.where(text == F.col("window")).select("doc_id", start.alias("start"), "n", "window").distinct()

    spans = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    spans = spans.select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    items = hits.select("doc_id", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = spans.join(items, "doc_id")
    return placed.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    hit = contamination(documents, benchmark, size).where("contaminated").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti")
