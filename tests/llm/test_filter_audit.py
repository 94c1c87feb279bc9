"""The filter audit against a plain walk through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from ridewatch.llm.filter_audit import failures, filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(documents, labels):
    """Rows of the audit by walking through each order, document by document."""
    texts = [(doc, source or "", text or "") for doc, source, text in documents]
    fails = []
    for doc, _, text in texts:
        words = WORDS.findall(text)
        earlier = doc is not None and any(t == text and d is not None and d < doc for d, _, t in texts)
        tests = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), earlier,
        ]
        fails.append({name for name, failed in zip("ABCDE", tests) if failed})
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    rows, shapley = {}, Counter()
    for part in {source for _, source, _ in texts}:
        own = [(doc, failed) for (doc, source, _), failed in zip(texts, fails) if source == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                failing = sum(name in f for _, f in own)
                alone = sum(f == {name} for _, f in own)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), alone,
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone),
                ]
                shapley[part, name] += len(gone)
    return {(p, o, s, *row, shapley[p, o[s - 1]]) for (p, o, s), row in rows.items()}


def test_every_order_equals_a_plain_walk(spark, texts):
    documents = [(doc, f"s{doc % 3}" if doc % 7 else None, text) for doc, text in texts.items()]
    documents += [(100 + i, "s0", t) for i, t in enumerate(["A B # c", "word " * 60, "word " * 60, "", None, "x|y" * 30, "AB c\x0bd"])]
    documents += [(101, "s0", "word " * 60), (None, "s1", "word " * 60), (200, "", "a & b")]
    labels = [(100, 1, 0), (101, 1, 1), (101, 0, 0), (104, None, 1), (10, 1, None), (11, 0, 1), (999, 1, 1)]
    table = spark.createDataFrame([(*row, 1, True) for row in documents], "doc_id long, source string, text string, part int, first boolean")
    marked = spark.createDataFrame([(*row, "x") for row in labels], "doc_id long, quality int, toxic int, good string")
    rows = [tuple(r) for r in filter_audit(failures(table.repartition(3)), marked).collect()]
    assert len(rows) == len(set(rows)) == 4 * 600
    assert set(rows) == _plain(documents, labels)


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(failures(table), labels).collect() == []
