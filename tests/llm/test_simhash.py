"""SimHash groups against fingerprints and links found by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ridewatch.llm import simhash
from ridewatch.llm.simhash import fingerprint, near_prints, simhash_groups


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: dict) -> dict:
    """The smallest key that steps of four bits or fewer lead to, for every key."""
    out = {}
    for key in sorted(prints):
        if key in out:
            continue
        queue = [key]
        out[key] = key
        while queue:
            x = prints[queue.pop()]
            near = [k for k, p in prints.items() if k not in out and (p ^ x).bit_count() <= 4]
            out |= dict.fromkeys(near, key)
            queue += near
    return out


def test_groups_equal_brute_force(spark, corpus, texts):
    expected = {doc: _fingerprint(t) for doc, t in texts.items()}
    groups = _groups(expected)
    rows = simhash_groups(corpus).collect()
    assert sorted(rows) == sorted((doc, f"{p:016x}", groups[doc]) for doc, p in expected.items())
    assert len(set(groups.values())) < len(groups)


def test_repeated_rows_and_no_rows(spark, no_documents):
    assert simhash_groups(no_documents).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, None), (5, "")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash_groups(rows).collect()) == [3, 3, 3, 4, 4]


def test_long_text_in_parts(monkeypatch):
    text = " ".join(str(i * i) for i in range(500))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_HASHES", 7)
    assert fingerprint(text.encode()) == whole == _fingerprint(text)


@pytest.mark.parametrize("bucket", [8192, 10])
def test_every_link_in_small_and_large_buckets(monkeypatch, bucket):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for centre in rng.sample(sorted(prints), 20):  # clouds of prints near each other
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 9))))
    prints = np.array(sorted(prints), np.uint64)
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    entries = list(simhash._entries(np.zeros_like(prints), np.full_like(prints, 2**64 - 1), prints))
    links, rounds = set(), 0
    while entries:
        rounds += 1
        table = simhash.pa.Table.from_batches(entries).sort_by("key")
        found = simhash.pa.Table.from_batches(simhash._compare(table.to_batches(max_chunksize=50)))
        rows = found.to_pylist()
        links |= {(r["a"] % 2**64, r["b"] % 2**64) for r in rows if r["b"] is not None}
        entries = found.filter(simhash.pa.compute.is_null(found["b"])).to_batches()
    assert (rounds > 1) == (bucket == 10)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    members = {int(p): int(p) for p in prints}
    near = {p: [] for p in members}
    for a, b in links:
        near[a].append(b), near[b].append(a)
    reached = {}
    for p in sorted(near):
        queue = [] if p in reached else [p]
        while queue:
            x = queue.pop()
            if x not in reached:
                reached[x] = p
                queue += near[x]
    assert reached == _groups(members)
