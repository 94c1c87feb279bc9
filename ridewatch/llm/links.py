"""Similar sets: MinHash banding for candidates, odd sketches to sift them, full sets to confirm.

Items are texts with a long ``id``; a ``SetRule`` says which shingles a text has
and when two sets count as similar.  The steps:

1. ``signatures`` makes one small row for each item: the size and a key of its set,
   its MinHash bands and its odd sketch.
2. Items with equal sets are one *representative* from here on, so thousands of
   copies weigh as much as one.
3. Representatives that share a band meet in a bucket.  A bucket is cut into units of
   bounded size, each with a few common members, so that one task never holds a
   large bucket.  What such a cut can miss is found in a second pass over the
   members that are still apart.
4. Within a unit, a search from member to member confirms links on full sets and
   gives the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridewatch.llm.arrays import mix, seeds, text_blocks
from ridewatch.llm.components import connected_components
from ridewatch.llm.work import saved

#: Ids that are sent to every task to pick texts by: about 60 MB.
MOST_SENT = 2_000_000
#: Bytes of text that are signed at once, so that their hashes stay in a core's cache.
SIGNED_BYTES = 1 << 18
SIGNATURE = "id long, n long, set_a long, set_b long, sketch binary, bands array<long>"


@dataclass(frozen=True)
class SetRule:
    """``shingles``: (bytes, offsets of texts) to (hashes, offsets).  ``percent``: the least
    intersection as a share of the union.  ``bands`` of ``rows`` MinHashes each.  Odd sketches
    fold ``samples`` MinHashes, those of the bands among them, into ``words`` 64-bit words."""

    shingles: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    percent: int
    bands: int
    rows: int
    samples: int
    words: int

    @property
    def most_differing_bits(self) -> int:
        """No similar pair's sketches differ in more bits, but for one in millions.

        Each MinHash that differs flips one bit of either sketch, and flips of one bit cancel.
        Five standard deviations above the expected number of differing bits are allowed for.
        """
        m, p = 64 * self.words, 1 - self.percent / 100
        one, two = ((1 - p + p * (1 - 2 * bits / m) ** 2) ** self.samples for bits in (1, 2))  # mean sign of a bit, and of two bits' product
        variance = m * (1 - one**2) / 4 + m * (m - 1) * (two - one**2) / 4
        return int(m * (1 - one) / 2 + 5 * variance**0.5) + 1


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """``k`` MinHashes of each set, as an array (sets, k); an empty set has zeros."""
    out = np.zeros((len(offsets) - 1, k), np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        starts = offsets[:-1][full]
        scaled = np.empty_like(hashes)
        with np.errstate(over="ignore"):
            for i, factor in enumerate(seeds(k, 4) | np.uint64(1)):
                out[full, i] = np.minimum.reduceat(np.multiply(hashes, factor, out=scaled), starts)
    return out


def odd_sketches(samples: np.ndarray, words: int) -> np.ndarray:
    """Folds each set's MinHashes into a parity bitmap: a bit is set if an odd number of them falls on it."""
    with np.errstate(over="ignore"):
        spots = mix(samples + seeds(samples.shape[1], 5)) % np.uint64(64 * words)
    out = np.zeros((len(samples), words), np.uint64)
    rows = np.arange(len(samples))
    for column in spots.T:
        out[rows, column >> np.uint64(6)] ^= np.uint64(1) << (column & np.uint64(63))
    return out


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each set and drops repeats."""
    hashes = hashes.copy()
    for a, b in zip(offsets[:-1], offsets[1:]):
        hashes[a:b].sort()  # several times as fast as np.unique
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def signature_batch(ids: pa.Array, texts: pa.Array, rule: SetRule, exact: bool = True) -> Iterator[pa.RecordBatch]:
    """One signature row for each text, in blocks.

    If not ``exact``, repeated shingles count each time in the size and the key of a set.
    That saves sorting; texts of equal sets may then differ in key, and are linked like any others.
    """
    for first, stop, data, offsets in text_blocks(texts, SIGNED_BYTES):
        hashes, offsets = rule.shingles(data, offsets)
        if exact:
            hashes, offsets = _distinct(hashes, offsets)
        sizes = np.diff(offsets)
        with np.errstate(over="ignore"):
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)]) for h in (hashes, mix(hashes))]
            keys = [s[offsets[1:]] - s[offsets[:-1]] for s in sums]
        samples = min_hashes(hashes, offsets, rule.samples)
        raw = odd_sketches(samples, rule.words).tobytes()
        with np.errstate(over="ignore"):
            grouped = samples[:, : rule.bands * rule.rows].reshape(len(samples), rule.bands, rule.rows) * (seeds(rule.rows, 6) | np.uint64(1))
            bands = mix(grouped.sum(axis=2, dtype=np.uint64) + seeds(rule.bands, 7)).view(np.int64)
        band_offsets = np.arange(len(sizes) + 1, dtype=np.int32) * rule.bands
        width = 8 * rule.words
        sketches = pa.Array.from_buffers(
            pa.binary(), len(sizes),
            [None, pa.py_buffer(np.arange(len(sizes) + 1, dtype=np.int32) * width), pa.py_buffer(raw)],
        )
        yield pa.RecordBatch.from_arrays(
            [ids.slice(first, stop - first), pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
             sketches, pa.ListArray.from_arrays(pa.array(band_offsets), pa.array(bands.ravel()))],
            ["id", "n", "set_a", "set_b", "sketch", "bands"],
        )


def signatures(items: DataFrame, rule: SetRule) -> DataFrame:
    """Signature rows of items (id long, text string)."""

    def run(batches):
        for b in batches:
            yield from signature_batch(b.column(0), b.column(1), rule)

    return items.select("id", "text").mapInArrow(run, SIGNATURE)


def representatives(signed: DataFrame) -> DataFrame:
    """For each set that occurs, the smallest id that has it; empty sets are left out."""
    nth = F.row_number().over(Window.partitionBy("n", "set_a", "set_b").orderBy("id"))
    return signed.where("n > 0").withColumn("nth", nth).where("nth = 1").select("n", "set_a", "set_b", "id", "sketch", "bands")


def unit_links(table: pa.Table, rule: SetRule) -> pa.Table:
    """Links of a spanning forest of each unit (unit, id, sketch, text), confirmed on full sets."""
    table = table.combine_chunks()
    ids, units = table.column("id").to_numpy(), table.column("unit").to_numpy()
    sets = []
    for _, _, data, offsets in text_blocks(table.column("text").combine_chunks()):
        hashes, offsets = _distinct(*rule.shingles(data, offsets))
        sets += [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, rule.words)
    marked = np.zeros(len(values), bool)
    order = np.lexsort((ids, units))
    links = []
    for members in np.split(order, np.flatnonzero(np.diff(units[order])) + 1):
        links += _forest(members, ids, sizes, starts, flat, sketches, marked, rule)
    a, b = (pa.array([int(pair[i]) for pair in links], pa.int64()) for i in (0, 1))
    return pa.table({"a": a, "b": b})


def _forest(apart, ids, sizes, starts, flat, sketches, marked, rule: SetRule) -> list[tuple[int, int]]:
    """Links among the rows ``apart``, found from member to member: one for each row but a component's first."""
    links = []
    while len(apart) > 1:
        queue, apart = [apart[0]], apart[1:]
        while queue and len(apart):
            x = queue.pop()
            near = np.bitwise_count(sketches[apart] ^ sketches[x]).sum(axis=1) <= rule.most_differing_bits
            near &= 100 * np.minimum(sizes[apart], sizes[x]) >= rule.percent * np.maximum(sizes[apart], sizes[x])
            if not near.any():
                continue
            own = flat[starts[x] : starts[x + 1]]
            marked[own] = True
            for at in np.flatnonzero(near):
                y = apart[at]
                common = int(np.count_nonzero(marked[flat[starts[y] : starts[y + 1]]]))
                near[at] = 100 * common >= rule.percent * (sizes[x] + sizes[y] - common)
            marked[own] = False
            found = apart[near]
            links += [(ids[y], ids[x]) for y in found]
            queue += found.tolist()
            apart = apart[~near]
    return links


def _confirmed(units: DataFrame, items: DataFrame, rule: SetRule) -> DataFrame:
    """Links found in units (unit, id, sketch); each unit's texts come from ``items``, whose ids may repeat."""
    wanted = units.select("id").distinct()
    if wanted.count() <= MOST_SENT:  # else every text is shuffled once, to find those that are wanted
        wanted = F.broadcast(wanted)
    items = items.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    units = units.withColumn("unit", F.xxhash64("unit")).distinct()
    rows = units.join(items.select("id", "text"), "id").select("unit", "id", "sketch", "text")
    # Most units are small: a task's call takes many of them, about a thousand rows in all.
    together = F.pmod("unit", F.lit(units.count() // 1000 + 1))
    return rows.groupBy(together.alias("together")).applyInArrow(lambda t: unit_links(t, rule), "a long, b long")


def similar_components(items: DataFrame, signed: DataFrame, rule: SetRule, unit_size: int = 1024) -> DataFrame:
    """(id, n, component_id) of every item: the smallest id that similar sets lead to, itself included.

    ``signed`` are the stored signatures of ``items``.  An item with an empty set is
    linked with nothing.  ``unit_size``: how many members of a bucket meet in one task.
    """
    reps = saved(representatives(signed), "sets")
    banded = reps.select("id", F.explode("bands").alias("band"))
    # Most bands are in one set only: these rows move once and are gone.
    shared = saved(banded.withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1"), "shared-bands")
    buckets = shared.groupBy("band", "size").agg(F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("key"))
    # Copies with few changes share most of their bands: buckets of the same members are one.
    buckets = buckets.groupBy("size", "low", "key").agg(F.min("band").alias("band")).select("band")
    members = shared.join(buckets, "band").join(reps.select("id", "sketch"), "id")
    members = saved(members.withColumn("units", F.ceil(F.col("size") / unit_size)), "buckets")

    own = F.pmod(F.xxhash64("id"), F.col("units"))
    common = F.pmod(F.xxhash64(F.lit(1), "id"), F.ceil(F.col("size") / 32)) == 0
    places = F.when((F.col("units") > 1) & common, F.sequence(F.lit(0).cast("long"), F.col("units") - 1)).otherwise(F.array(own))
    units = members.withColumn("place", F.explode(places)).withColumn("unit", F.struct("band", "place"))
    links = saved(_confirmed(units, items, rule), "links")
    parts = connected_components(links)

    large = members.where("units > 1")
    if not large.isEmpty():
        parts = connected_components(links.unionByName(saved(_confirmed(_units_apart(large, parts), items, rule), "links")))
    return (
        signed.select("id", "n", "set_a", "set_b")
        .join(reps.select("n", "set_a", "set_b", F.col("id").alias("rep")), ["n", "set_a", "set_b"], "left")
        .join(parts.select(F.col("id").alias("rep"), "component_id"), "rep", "left")
        .select("id", "n", F.coalesce("component_id", "rep", "id").alias("component_id"))
    )


def _units_apart(large: DataFrame, parts: DataFrame) -> DataFrame:
    """Units in which the members outside a large bucket's main component meet all its other members."""
    part = F.coalesce("component_id", "id").alias("part")
    placed = saved(large.join(parts, "id", "left").select("band", "units", "id", "sketch", part), "apart")
    sizes = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "part")).alias("m"), F.sum("n").alias("all"))
    main = main.where("all > m.n").select("band", F.col("m.part").alias("main"), F.ceil((F.col("all") - F.col("m.n")) * F.lit(1.0)).alias("outside"))
    placed = placed.join(main, "band")
    column = F.pmod(F.xxhash64("id"), F.col("units"))
    rows = F.least(F.col("outside"), F.col("units"))
    row = F.pmod(F.xxhash64(F.lit(2), "id"), rows)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    across = placed.withColumn("i", every(rows)).withColumn("j", column)
    outside = placed.where("part <> main").withColumn("j", every(F.col("units"))).withColumn("i", row)
    return across.unionByName(outside).select(F.struct("band", "i", "j").alias("unit"), "id", "sketch")
