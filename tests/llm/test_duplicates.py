"""Near-duplicate documents, lines and byte strings against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ridewatch.llm import links
from ridewatch.llm.components import connected_components
from ridewatch.llm.line_dedup import repeated_lines, without_repeated_lines
from ridewatch.llm.near_dedup import near_duplicates, without_near_duplicates, word_rule
from ridewatch.llm.repeats import repeat_classes, repeated_spans, without_repeats
from ridewatch.llm.work import saved


def components(sets: dict, percent: int) -> dict:
    """The smallest key that links of at least ``percent`` lead to, for every key."""
    parent = {k: k for k in sets}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {k: top(k) for k in sets}


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates(corpus, texts, words, percent):
    sets = {k: shingles(t, words) for k, t in texts.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(corpus, words, percent).collect()}
    assert got == {k: (len(sets[k]), c, c == k) for k, c in components(sets, percent).items()}


def test_large_buckets_are_cut_without_losing_links(spark, corpus, texts):
    items = corpus.selectExpr("doc_id as id", "text")
    rule = word_rule(3, 85)
    got = links.similar_components(items, links.signatures(items, rule), rule, unit_size=2)
    expected = components({k: shingles(t, 3) for k, t in texts.items()}, 85)
    assert {r.id: r.component_id for r in got.collect()} == expected


def test_bands_are_unfolded_once(spark, corpus, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return saved(df, purpose)

    monkeypatch.setattr(links, "saved", noted)
    near_duplicates(corpus).collect()
    assert sum(len(re.findall(r"explode\(bands", p)) for p in plans) == 1


def test_kept_documents_have_all_columns(corpus, no_documents):
    assert without_near_duplicates(corpus).columns == corpus.columns
    assert without_near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("words, percent, most", [(3, 85, 0.01), (5, 80, 0.1)])
def test_sketches_tell_half_alike_sets_from_similar_ones(words, percent, most):
    rule, rng = word_rule(words, percent), np.random.default_rng(3)

    def passing(share):
        common = int(share * 200)
        own = (200 - common) // 2
        draws = rng.integers(1 << 63, size=(300, 200)).astype(np.uint64)
        sides = [draws[:, : common + own], np.delete(draws, np.s_[common : common + own], axis=1)[:, : common + own]]
        a, b = (links.odd_sketches(links.min_hashes(s.ravel(), np.arange(301) * s.shape[1], rule.samples), rule.words) for s in sides)
        return (np.bitwise_count(a ^ b).sum(axis=1) <= rule.most_differing_bits).mean()

    assert passing(percent / 100) == 1 and passing(0.55) <= most


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_repeated_lines(corpus, texts, no_documents):
    lines = {(k, i): line.encode() for k, t in texts.items() if t for i, line in enumerate(t.split("\n")) if line}
    sets = {k: frozenset(v[i : i + 8] for i in range(max(1, len(v) - 7))) for k, v in lines.items()}
    expected = {k for k, c in components(sets, 80).items() if c != k}
    assert {tuple(r) for r in repeated_lines(corpus).collect()} == expected
    cleaned = {r.doc_id: r for r in without_repeated_lines(corpus).collect()}
    for k, t in texts.items():
        kept = None if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if (k, i) not in expected)
        assert cleaned[k].text == kept and cleaned[k].spans == "z"
    assert without_repeated_lines(no_documents).count() == 0


def test_short_lines_repeat_too(spark):
    texts = ["Menu\n\nab\nabc", "Menu\n\nab\0\nMenu.", "Read more here\nabc\nab", "Read more here\n \nMenu"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(table).collect()} == {(1, 0), (2, 1), (2, 2), (3, 0), (3, 2)}
    assert repeated_lines(table, least=20).count() == 0


def test_a_text_of_very_many_repeated_lines(spark):
    lines = [f"{i * 7919:x}" for i in range(100_000)]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["first", *lines, "", "last"])), (2, None)], "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in without_repeated_lines(table).collect()}
    assert got == {(1, "\n".join(lines)), (2, "first\n\nlast"), (2, None)}


def test_one_of_each_group_of_copies_is_packed(spark, scratch, tokenizer_file):
    copied = "Title\n\n\nby me\n \nThis line is long enough to be told from others"
    texts = {1: copied, 2: "another text stands alone", 3: copied, 4: copied, 5: "\n", 6: None}
    tables = {
        "documents": spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 2, 5, 6}


def test_classes_of_the_transform():
    rng = np.random.default_rng(1)
    for length in (1, 2, 3, 5) * 10:
        texts = [rng.integers(97, 100, rng.integers(1, 30)).astype(np.uint8) for _ in range(4)]
        starts, classes = repeat_classes(texts, length)
        strings = {}
        for start, text in zip(starts, texts):
            for i in range(len(text) - length + 1):
                strings.setdefault(text[i : i + length].tobytes(), set()).add(classes[start + i])
        assert all(len(c) == 1 for c in strings.values())
        assert len(set().union(*strings.values())) == len(strings) if strings else True


def test_repeated_strings(corpus, texts, no_documents):
    seen, expected = set(), {}
    for k in sorted(texts):
        text = (texts[k] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        expected[k] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(text, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(corpus).collect()}
    assert got == expected
    assert without_repeats(no_documents).count() == 0
    marks = lambda spans: {(r.doc_id, i) for r in spans.collect() for i in range(r.low, r.high)}
    assert marks(repeated_spans(corpus, unit_bytes=300)) == marks(repeated_spans(corpus))


def test_strings_around_a_frequent_passage_are_not_listed_one_by_one(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passage = word(60)
    around = [word(25) + passage + word(25) for _ in range(20)]
    texts = [word(50) + around[i % 20] + word(50) for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeated_spans(table, unit_bytes=2000).collect()
    first = {}
    strings = [(d, i, first.setdefault(t[i : i + 100], (d, i))) for d, t in enumerate(texts) for i in range(len(t) - 99)]
    expected = {(d, k) for d, i, place in strings if place != (d, i) for k in range(i, i + 100)}
    assert {(r.doc_id, i) for r in spans for i in range(r.low, r.high)} == expected
    assert len(spans) < 50  # for more than 200 strings
