"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Four differing bits over three segments leave one segment with one of them at most.  Each
fingerprint is therefore indexed under its segments with any single bit deleted; equal
entries meet in a bucket, and whole fingerprints are compared there.  The members of a
bucket too large for that are indexed again by the bits outside its segment, in the same
way, so every link is found however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ridewatch.llm.arrays import mix, seeds
from ridewatch.llm.components import connected_components
from ridewatch.llm.work import batches_of, own_columns, saved, spread

WORDS, SEED = 4, 42
MOST_BITS = 4
SEGMENTS = MOST_BITS // 2 + 1  # the fewest that leave one with at most one differing bit
#: Buckets of more members are indexed again, while more than LEAST_LEFT bits are left for it.
BUCKET, LEAST_LEFT = 8192, 12
ENTRY = "key long, unused long, a long, b long"
_HASHES = 1 << 16


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the hashes of all runs of four words; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    runs = max(1, len(words) - WORDS + 1)
    starts = [0, *(ends[: runs - 1] + 1).tolist()]
    ends = ends[min(WORDS, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, _HASHES):
        spans = zip(starts[at : at + _HASHES], ends[at : at + _HASHES])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big")


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, print) of every row; the fingerprint is a long with the same 64 bits."""

    def run(batches):
        for b in batches_of(batches):
            prints = np.array([fingerprint(t or b"") for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, print long")


def _entries(key: np.ndarray, unused: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index entries of fingerprints in a bucket ``key``: the bits not used so far, in segments with one bit deleted."""
    for bits in np.unique(unused):
        rows = unused == bits
        own, old = prints[rows], key[rows]
        places = np.flatnonzero((bits >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.uint64)
        for segment in np.array_split(places, SEGMENTS):
            mask = np.bitwise_or.reduce(np.uint64(1) << segment)
            for place in segment:
                with np.errstate(over="ignore"):
                    value = mix((own & mask & ~(np.uint64(1) << place)) + seeds(64, 8)[int(place)])
                    new = mix(old * np.uint64(3) + value)
                left = np.full(len(own), bits & ~mask)
                yield _batch(new, left, own, None)


def _batch(key, unused, a, b) -> pa.RecordBatch:
    n = len(a)
    longs = [pa.nulls(n, pa.int64()) if c is None else pa.array(c.view(np.int64)) for c in (key, unused, a, b)]
    return pa.RecordBatch.from_arrays(longs, ["key", "unused", "a", "b"])


def _forest(apart: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints, found from member to member: one for each but a component's first."""
    while len(apart) > 1:
        queue, apart = [apart[0]], apart[1:]
        while queue and len(apart):
            x = queue.pop()
            near = np.bitwise_count(apart ^ x) <= MOST_BITS
            found, apart = apart[near], apart[~near]
            queue += list(found)
            yield np.full(len(found), x), found


def _bucket_links(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    sizes = np.diff(edges)
    links = [part for i in np.flatnonzero(sizes > 16) for part in _forest(prints[edges[i] : edges[i + 1]])]
    ends = np.repeat(np.where(sizes > 16, 0, edges[1:]), sizes)  # small buckets all at once: each member and its n-th follower
    at = np.arange(len(key))
    for n in range(1, 16):
        at = at[at + n < ends[at]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + n]) <= MOST_BITS]
        links.append((prints[near], prints[near + n]))
    a, b = (np.concatenate([np.zeros(0, np.uint64), *side]) for side in ([x for x, _ in links], [y for _, y in links]))
    a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return _batch(None, None, np.ascontiguousarray(a), np.ascontiguousarray(b))


def _compare(batches) -> Iterator[pa.RecordBatch]:
    """Links (a, b) in buckets of index entries that come sorted by key; new entries (key, unused, a) for a bucket too large."""
    held, large = [np.zeros(0, np.uint64)] * 3, None
    for b in batches_of(batches):
        rows = [b.column(c).to_numpy().view(np.uint64) for c in ("key", "unused", "a")]
        if large is not None:
            more = int(np.count_nonzero(rows[0] == large))
            yield from _entries(*(c[:more] for c in rows))
            rows = [c[more:] for c in rows]
            if not len(rows[0]):
                continue
            large = None
        rows = [np.concatenate(pair) for pair in zip(held, rows)]
        last = int(np.argmax(rows[0] == rows[0][-1]))
        if last:
            yield _bucket_links(rows[0][:last], rows[2][:last])
        held = [c[last:] for c in rows]
        if len(held[0]) > BUCKET and int(held[1][0]).bit_count() > LEAST_LEFT:
            large = held[0][0]
            yield from _entries(*held)
            held = [c[:0] for c in held]
    if len(held[0]):
        yield _bucket_links(held[0], held[2])


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column ``print``) at four differing bits or fewer."""

    def first(batches):
        for b in batches_of(batches):
            own = b.column(0).to_numpy().view(np.uint64)
            yield from _entries(np.zeros_like(own), np.full_like(own, 2**64 - 1), own)

    entries = prints.select("print").mapInArrow(first, ENTRY)
    links = None
    while links is None or not entries.isEmpty():  # each round uses up a third of the bits that were left
        found = saved(entries.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, ENTRY), "simhash-links")
        part = found.where("b is not null").select("a", "b").distinct()
        links = part if links is None else links.unionByName(part)
        entries = found.where("b is null")
    return links


def simhash_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Words are lower-cased runs without white space; a text of fewer than four words has one
    run, all its words.  Texts without words, null ones too, have fingerprint zero and are
    linked like any others.  ``component_id`` is the smallest doc_id that links lead to,
    through any number of documents.  Repeated rows of one doc_id give equal result rows; a
    null doc_id never names a group that has another member with an id.
    """
    printed = saved(fingerprints(spread(own_columns(documents, "doc_id", "text"))), "fingerprints")
    prints = saved(printed.groupBy("print").agg(F.min("doc_id").alias("low")), "prints")
    groups = connected_components(near_prints(prints)).withColumnRenamed("id", "print")
    named = prints.join(groups, "print", "left").withColumn("group", F.coalesce("component_id", "print"))
    lowest = named.groupBy("group").agg(F.min("low").alias("component_id"))
    named = named.select("print", "group").join(lowest, "group").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
