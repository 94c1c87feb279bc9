"""How filters interact: what each one removes before, after and without the others.

Each range of documents has one sorted posting list per filter, with the documents that
fail it.  Merging the lists of earlier filters and taking them out of the next one tells
what that filter removes in any order, so the documents are read once for all orders.
Ranges are counted apart and summed, whatever part of the corpus they hold.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridewatch.llm.work import batches_of, own_columns, saved

#: Runs of white space: a space or one of the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, shouting, or with symbols of markup and code."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(documents: DataFrame, repeated: str = "E") -> DataFrame:
    """(doc_id, part, one boolean for each filter) of every row; part is the source.

    The filters are those of ``text_filters`` and ``repeated``: the same text has a smaller
    doc_id.  A null text or source counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = own_columns(documents, "doc_id", "source", "text").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        *(failed.alias(name) for name, failed in text_filters(text).items()),
        F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b"),
    )
    rows = saved(rows, "failures")
    # The first row of each text is looked up by its own id, so a text that is everywhere has no hot key.
    first = rows.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "hash_a", "hash_b"], "left").withColumn(repeated, later).drop("hash_a", "hash_b", "first")


def _without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted list ``a`` without members of the sorted list ``b``; the shorter one leaps through the longer."""
    if len(a) <= len(b):
        at = np.searchsorted(b, a)
        return a[b[np.minimum(at, len(b) - 1)] != a] if len(b) else a
    at = np.searchsorted(a, b)
    return np.delete(a, at[a[np.minimum(at, len(a) - 1)] == b])


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    new = _without(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def range_counts(lists: dict[str, np.ndarray], cuts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """(filter, filters before it, one array for each measure) for every filter and set of earlier ones.

    ``lists`` are sorted posting lists over places; part ``i`` has the places from ``cuts[i]``
    to ``cuts[i + 1]``, and each array has one number for each part.
    """
    names = sorted(lists)
    sizes = lambda places: np.diff(np.searchsorted(places, cuts))
    merged = {(): np.zeros(0, np.int64)}
    for n in range(1, len(names)):
        merged |= {s: _union(merged[s[:-1]], lists[s[-1]]) for s in combinations(names, n)}
    out = []
    for name in names:
        others = [n for n in names if n != name]
        left = {s: _without(lists[name], merged[s]) for n in range(len(names)) for s in combinations(others, n)}
        fails, alone = sizes(lists[name]), sizes(left[tuple(others)])
        share = sum(factorial(len(s)) * factorial(len(others) - len(s)) * sizes(places) for s, places in left.items())
        for before, places in left.items():
            removed = sizes(places)
            kept = np.diff(cuts) - sizes(merged[before]) - removed
            lost = (sizes(places[flags[places]]) for flags in (good, toxic))
            out.append((name, "".join(before), kept, removed, fails - removed, alone, *lost, share))
    return out


def filter_audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    ``failed`` has doc_id, part and one boolean column for each filter, named by one letter;
    every order of the filters gives one row for each part and step.  ``kept`` and ``removed``:
    documents after and at this step; ``redundant``: those that fail its filter but went
    earlier; ``unique_fails``: those that fail no other filter; ``good_lost`` and
    ``toxic_lost``: those of the removed that ``labels`` call good or toxic; ``shapley``: what
    the filter removes, summed over all orders.  Rows with the same doc_id count each; a
    document with several labels is what any of them says; a null flag counts as passed.
    """
    names = sorted(c for c in failed.columns if c not in ("doc_id", "part"))
    marks = own_columns(labels, "doc_id", "quality", "toxic").groupBy("doc_id")
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in (*names, "good", "bad")]
    rows = saved(failed.join(marks, "doc_id", "left").select("doc_id", "part", *flags), "flags")

    def run(batches):
        for b in batches_of(batches):  # a batch is a range of doc_id
            parts = b.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            cuts = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
            flag = {c: b.column(c).to_numpy(zero_copy_only=False)[order] for c in (*names, "good", "bad")}
            lists = {c: np.flatnonzero(flag[c]) for c in names}
            for name, before, *counts in range_counts(lists, cuts, flag["good"], flag["bad"]):
                same = [pa.array([value] * len(parts.dictionary)) for value in (name, before)]
                yield pa.RecordBatch.from_arrays([parts.dictionary, *same, *map(pa.array, counts)], ["part", "filter", "before", *MEASURES])

    longs = ", ".join(f"{m} long" for m in MEASURES)
    ranges = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    counts = ranges.mapInArrow(run, f"part string, filter string, before string, {longs}")
    counts = counts.groupBy("part", "filter", "before").agg(*(F.sum(m).alias(m) for m in MEASURES))
    steps = [("".join(o), i + 1, o[i], "".join(sorted(o[:i]))) for o in permutations(names) for i in range(len(names))]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    return counts.join(F.broadcast(steps), ["filter", "before"]).select("part", "filter_order", "step", *MEASURES)
