"""Decontamination, top-k search, the language model, toxicity and languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridewatch.llm import top_k
from ridewatch.llm.decontaminate import contamination, without_contaminated
from ridewatch.llm.language_id import declared_language, page_languages, visible_text
from ridewatch.llm.suffix_lm import language_model_scores
from ridewatch.llm.top_k import nearest, quantized
from ridewatch.llm.toxicity import toxicity, without_toxic


def test_contamination(spark, corpus, texts, passages, no_documents):
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = {}
    for item, text in passages:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    expected = {}
    for k, text in texts.items():
        own, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if own[i] == window[0] and tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        expected[k] = (len(own), len(hit), sorted(items), bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(corpus, benchmark).collect()}
    assert got == expected and any(e[3] for e in expected.values())
    assert without_contaminated(corpus, benchmark).count() == sum(not e[3] for e in expected.values())
    assert contamination(no_documents, benchmark).count() == 0
    assert without_contaminated(corpus, benchmark.limit(0)).count() == len(texts)


def test_short_items_inside_longer_documents(spark):
    documents = spark.createDataFrame([(1, "a red fox ran off"), (2, "red and fox"), (3, "the owl"), (4, "an old owl sat")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Red fox"), (8, "owl")], "item_id long, text string")
    got = {(r.doc_id, r.n_hit, *r.item_ids) for r in contamination(documents, benchmark).collect()}
    assert got == {(1, 2, "7"), (2, 0), (3, 1, "8"), (4, 1, "8")}


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(6)]) for i in range(90)]
    rows += [(90 + i, [0.25] * 6) for i in range(8)] + [(100, None), (101, [0.1, None] * 3), (102, [float("nan")] * 6), (150, [0.25] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    whole = [(i, [math.floor(256 * spark_float) for spark_float in v]) for i, v in
             [(r.vec_id, r.embedding) for r in table.collect()] if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for q, v in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:5]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = nearest(quantized(table), F.col("vec_id") % 50 == 0, block=16)
    assert {tuple(r) for r in got.collect()} == expected


def test_nearest_vectors_in_a_single_block(spark, monkeypatch):
    monkeypatch.setattr(top_k, "spread", lambda df: df)
    table = spark.createDataFrame([(i, [i + 1, 1]) for i in range(9)], "vec_id long, vector array<long>").coalesce(1)
    got = nearest(table, F.col("vec_id") == 8).collect()
    assert sorted(map(tuple, got)) == [(8, rank, 8 - rank, 9 * (9 - rank) + 1) for rank in range(1, 6)]


def test_language_model(corpus, texts, no_documents):
    held = F.col("doc_id") % 3 == 0
    rows = {r.doc_id: r for r in language_model_scores(corpus, held).collect()}
    tokens = {k: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b""] for k, t in texts.items()}
    seen = Counter(w for k, ws in tokens.items() if k % 3 for w in ws)
    total = sum(seen.values())
    for k, own in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and math.isfinite(rows[k].score) and rows[k].score < 0
    assert language_model_scores(no_documents, held).count() == 0


def test_rare_contexts_of_a_large_vocabulary_count(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    common = " ".join(word(12) for _ in range(80_000))
    rare = " ".join(word(5) + "zw" + word(4) for _ in range(40))  # 40 of a million symbols
    documents = spark.createDataFrame([(1, common), (2, rare), (3, "abcazwcab"), (4, "abcazacab")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model_scores(documents, F.col("doc_id") > 2).collect()}
    assert score[3] > score[4] + 1


def test_toxicity_on_held_out_rows(spark, no_documents):
    rng = random.Random(5)
    plain = ["".join(rng.choice("bdfgklm") + rng.choice("aeiou") for _ in range(3)) for _ in range(300)]
    rows = []
    for i in range(400):  # made-up words stand for abuse
        own = rng.choices(plain, k=rng.randint(5, 80))
        if i % 4 == 0:
            own[rng.randrange(len(own))] = "zzrude" + rng.choice(["", "ly", "st"])
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    rows += [(900, None, None), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents, labels = table.drop("toxic").withColumn("score", F.lit("x")), table.select("doc_id", "toxic")
    got = toxicity(documents, labels).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in got) >= 0.9 * len(got)
    assert toxicity(no_documents, labels).count() == 0
    assert without_toxic(documents, labels.limit(0)).count() == len(rows)


def test_page_languages(spark):
    english, german = "the house and the garden with a little dog that sleeps", "das haus und der garten mit einem kleinen hund der schläft"
    documents = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    page = lambda text, lang: f'<html lang="{lang}"><head><title>{english}</title></head><body><p>{text}</p></body></html>'
    pages = spark.createDataFrame(
        [(i, f"https://a{i % 3}.example.de/x", page(german, "de")) for i in range(12)]
        + [(20 + i, f"https://b{i % 3}.example.org/", page(english, "en-US")) for i in range(12)]
        + [(40, "https://a1.example.de/empty", "<html></html>"), (41, None, None), (42, "http://a2.example.de/", page(english, "de"))],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.lang for r in page_languages(pages, documents).collect()}
    assert {got[i] for i in range(12)} == {"de"} and {got[20 + i] for i in range(12)} == {"en"}
    assert got[40] == "de" and got[41] in ("de", "en") and len(got) == pages.count()
    assert page_languages(pages.limit(0), documents).count() == 0
    assert {r.lang for r in page_languages(pages, documents.limit(0)).collect()} == {None}


def test_visible_text_of_pages():
    page = b"<html><HEAD><title>x</title></head ><header>a</header><!-- <b> -->b<script>1 < 2 > 0</SCRIPT>c<!-- d> e < f"
    assert visible_text(page).split() == [b"a", b"b", b"c", b"e", b"<", b"f"]
    assert visible_text(b"") == b""


@pytest.mark.parametrize("piece", [b"<!-- a ", b"<!-- a> ", b"<script ", b"<html lang"])
def test_pages_with_very_many_unclosed_tags(piece):
    page = piece * 200_000  # would take hours if each were looked for to the end of the page
    assert len(visible_text(page)) <= len(page) and declared_language(page) is None
