"""Removal of long byte strings that already stand earlier in the corpus.

Which ``length``-byte strings occur twice?  A distributed step narrows the question, and a
Burrows-Wheeler transform answers it.

1. Every string has an anchor: its 32 bytes of least hash.  Equal strings have equal
   anchors at the same place, so strings only need comparing where anchors agree.
   Neighbouring strings mostly share one, and form a *stretch* of text.
2. Equal stretches are settled by their hash: all but the first are repeats throughout.
3. Different stretches with one anchor meet in a unit of bounded size.  There, intervals of
   the transform are extended backwards, breadth first, which finds the common prefixes of
   neighbouring suffixes in increasing order.  What has none by the time ``length`` is reached
   has a longer one: those suffixes start with the same string.
4. An anchor with too many stretches for one unit says too little about its neighbours.
   Its stretches are cut again, at anchors that are longer by half of what is left of
   ``length``, and go through the same steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridewatch.llm.arrays import column_bytes, span_hashes, text_blocks
from ridewatch.llm.work import own_columns, saved, spread

ANCHOR = 32
_PLACE_BITS, _SLICE = 24, 8 << 20
STRETCHES = "anchor long, stretch long, doc_id long, at long, n int"


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor hash, hash of the stretch, start, number of strings) of every stretch in a block of texts."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    at = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(data, at, at + anchor)
    least = (hashes & ~np.uint64((1 << _PLACE_BITS) - 1)) | at.astype(np.uint64)
    width, span = length - anchor + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: n], least[width - span : width - span + n])
    place = (least[:n] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    start = np.flatnonzero(np.arange(n) + length <= offsets[1:][text])
    if not len(start):
        return stretches(data[:0], offsets[:1], length, anchor)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place[start]) != 0) | (np.diff(start) != 1)]))
    first, count = start[new], np.diff(np.append(new, len(start)))
    return hashes[place[first]], span_hashes(data, first, first + count + length - 1), first, count


def _stretch_rows(documents: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for b in batches:
            for row, stop, data, offsets in text_blocks(b.column(1)):
                for low in range(0, max(1, len(data)), _SLICE):  # more than one slice only within a single huge text
                    part = data[low : low + _SLICE + length - 1]
                    own = offsets if len(data) <= _SLICE else np.array([0, len(part)])
                    anchor, stretch, first, count = stretches(part, own, length)
                    text = np.searchsorted(own, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), b.column(0).take(pa.array(text + row)),
                         pa.array(first - own[text] + low), pa.array(count.astype(np.int32))],
                        ["anchor", "stretch", "doc_id", "at", "n"],
                    )

    return documents.mapInArrow(run, STRETCHES)


def _cut_again(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """The same strings in stretches with anchors of ``anchor`` bytes, and the bytes of each stretch."""

    def run(batches):
        for b in batches:
            for row, _, data, offsets in text_blocks(b.column(2)):
                anchors, own, first, count = stretches(data, offsets, length, anchor)
                before = np.searchsorted(offsets, first, "right") - 1
                raw, ends = data.tobytes(), first + count + length - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(own.view(np.int64)), b.column(0).take(pa.array(before + row)),
                     pa.array(b.column(1).to_numpy()[before + row] + first - offsets[before]), pa.array(count.astype(np.int32)),
                     pa.array([raw[a:z] for a, z in zip(first, ends)], pa.binary())],
                    ["anchor", "stretch", "doc_id", "at", "n", "bytes"],
                )

    return rows.select("doc_id", "at", "bytes").mapInArrow(run, f"{STRETCHES}, bytes binary")


def _sifted(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that equal an earlier one, and the first of each kind where an anchor has several."""
    by_anchor = Window.partitionBy("anchor")
    first = F.row_number().over(Window.partitionBy("anchor", "stretch").orderBy("doc_id", "at")) == 1
    rows = rows.repartition("anchor").withColumn("first", first).withColumns({
        "rows": F.count("*").over(by_anchor), "kinds": F.count(F.when(F.col("first"), 1)).over(by_anchor),
    })
    rows = saved(rows.where("rows > 1"), "stretches")
    equal = rows.where("not first").select("doc_id", F.col("at").alias("low"), (F.col("at") + F.col("n") + length - 1).alias("high"))
    return equal, rows.where("first and kinds > 1").drop("stretch", "first", "rows")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling.  The last symbol must occur once only; symbols stay below 2^21 - 1."""
    padded = np.concatenate([symbols + 1, [0, 0]]).astype(np.int64)  # three symbols of 21 bits to begin with
    rank, span = np.unique(padded[:-2] << 42 | padded[1:-1] << 21 | padded[2:], return_inverse=True)[1].astype(np.int64), 3
    while True:
        key = rank * (len(rank) + 1)
        key[:-span] += rank[span:] + 1
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        span *= 2
        if new[-1] == len(new) - 1:
            return order


def repeat_classes(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols before each text, class of each place): places of one class start with the same ``length`` bytes.

    The texts stand one after the other, each closed by a symbol of its own.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    symbols = np.empty(sizes.sum(), np.int64)
    closing = starts + sizes - 1
    inside = np.ones(len(symbols), bool)
    inside[closing] = False
    symbols[inside] = np.concatenate(texts).astype(np.int64) + len(texts)
    symbols[closing] = np.arange(len(texts))
    order = suffix_order(symbols)
    before = symbols[order - 1]  # the transform
    n = len(symbols)
    found = np.zeros(n + 1, bool)  # whether the prefix shared with the suffix before is known, hence short
    found[[0, n]] = True
    found[: len(texts) + 1] = True
    letters = np.unique(symbols[inside])
    base = np.searchsorted(np.sort(symbols), letters)
    seen = np.zeros((n + 1, len(letters)), np.int32)  # how often each letter stands in the transform so far
    texts_before = np.flatnonzero(before >= len(texts))
    seen[texts_before + 1, np.searchsorted(letters, before[texts_before])] = 1
    np.cumsum(seen, axis=0, out=seen)
    low, high = np.array([0]), np.array([n])
    for step in range(length):  # the interval of each string w, then of each cw: their ends bound prefixes one longer each time
        start = seen[low]
        count = seen[high] - start
        interval, letter = np.nonzero(count)
        low = base[letter] + start[interval, letter]
        high = low + count[interval, letter]
        fresh = ~found[high]
        low, high = low[fresh], high[fresh]
        found[high] = True
        if step == 0:  # closing symbols are strings of one symbol too
            low = np.concatenate([low, np.arange(len(texts))])
            high = np.concatenate([high, np.arange(len(texts)) + 1])
        if not len(low):
            break
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(found[:n])
    return starts, classes


def _repeated_in_unit(table: pa.Table, length: int) -> pa.Table:
    """(doc_id, low, high) of the strings in a unit's stretches that stand in an earlier one."""
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
    data, offsets = column_bytes(table.column("bytes"))
    starts, classes = repeat_classes([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])], length)
    counts = np.diff(offsets) - length + 1
    stretch = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    _, first = np.unique(classes[starts[stretch] + nth], return_index=True)
    later = np.ones(len(stretch), bool)
    later[first] = False
    later = np.flatnonzero(later)
    new = np.concatenate([[True], (np.diff(later) != 1) | (np.diff(stretch[later]) != 0)])[: len(later)]
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(later)))
    low = table.column("at").to_numpy()[stretch[later[head]]] + nth[later[head]]
    return pa.table({"doc_id": table.column("doc_id").take(pa.array(stretch[later[head]])), "low": low, "high": low + size + length - 1})


def repeated_spans(documents: DataFrame, length: int = 100, unit_bytes: int = 1 << 18) -> DataFrame:
    """(doc_id, low, high): byte ranges, possibly overlapping, of ``length``-byte strings that start earlier too."""
    documents = spread(own_columns(documents, "doc_id", "text"))
    equal, mixed = _sifted(_stretch_rows(documents, length), length)
    cut = F.expr(f"substring(cast(text as binary), cast(at + 1 as int), n + {length - 1})")
    mixed = saved(mixed.join(documents, "doc_id").select("anchor", "kinds", "doc_id", "at", "n", cut.alias("bytes")), "mixed-stretches")
    small, anchor = F.col("kinds") * 2 * length <= unit_bytes, ANCHOR
    while True:
        met, left = mixed.agg(F.sum(F.when(small, F.length("bytes"))), F.count(F.when(~small, 1))).first()
        unit = F.pmod(F.xxhash64("anchor"), F.lit((met or 0) // (unit_bytes // 2) + 1))
        met = mixed.where(small).select(unit.alias("unit"), "doc_id", "at", "bytes").groupBy("unit")
        equal = equal.unionByName(met.applyInArrow(lambda t: _repeated_in_unit(t, length), "doc_id long, low long, high long"))
        if not left:
            return equal
        anchor = (anchor + length + 1) // 2  # at last a whole string, so that all stretches of an anchor are equal
        again, mixed = _sifted(_cut_again(mixed.where(~small), length, anchor), length)
        equal = equal.unionByName(again)


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    Texts are UTF-8 bytes; a null is empty.  A byte goes if a ``length``-byte string over it also
    starts earlier: in a document of smaller doc_id, or earlier in the same one.  ``n_spans``
    counts maximal removed runs, ``kept`` is what remains, as bytes.  Strings are judged on the
    input and never cross documents.  doc_id must be unique.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def run(batches):
        for b in batches:
            data, offsets = column_bytes(b.column(1))
            out = []
            for i, spans in enumerate(b.column(2).to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                if not spans:
                    out.append((len(text), 0, 0, text.tobytes()))
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, [s["low"] for s in spans], 1)
                np.add.at(depth, [s["high"] for s in spans], -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = own_columns(documents, "doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
