"""The language model's tree over words against the same tree stated word by word."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from ridewatch.llm import suffix_lm
from ridewatch.llm.suffix_lm import language_model_scores

START, END = "<", ">"


def _texts(rng: random.Random) -> list[list[str]]:
    """Texts in which the word after "of" depends on the word before it; each has a rare word, some of which come twice."""
    out = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += rng.choice([["red", "of", "fox"], ["blue", "of", "owl"], ["and"]])
        out.append([*words, f"rare{i % 100}"])
    return out


def _stated(learned: list[list[str]]):
    """The log10 probability of a text of seen words, as a function."""
    counts = Counter(w for t in learned for w in t)
    after = defaultdict(Counter)
    for text in learned:
        row = [START, *text, END]
        for i in range(1, len(row)):
            for length in range(1, min(3, i) + 1):
                after[tuple(row[i - length : i])][row[i]] += 1
    kinds = list(counts.values())
    less = (kinds.count(1) + 1) / (kinds.count(1) + 2 * kinds.count(2) + 2)
    tokens = sum(kinds) + len(learned)

    @cache
    def chance(context: tuple, word: str) -> float:
        if not context:
            return ((len(learned) + 1 if word == END else counts[word]) - less) / (tokens + 1)
        shorter = lambda w: chance(context[1:], w)
        seen, total = after[context], sum(after[context].values())
        own = lambda w: (seen[w] + 5 * shorter(w)) / (total + 5)
        rest = 5 / (total + 5)
        gain = sum(own(w) * math.log(own(w) / shorter(w)) for w in list(seen) if seen[w])
        gain += (1 - sum(shorter(w) for w in list(seen) if seen[w])) * rest * math.log(rest)
        return own(word) if total * gain >= 10 else shorter(word)

    def score(text: list[str]) -> float:
        row = [START, *text, END]
        return sum(math.log10(chance(tuple(row[max(0, i - 3) : i]), row[i])) for i in range(1, len(row)))

    return score


@pytest.mark.parametrize("grouped", [200_000, 5])
def test_scores_of_seen_words(spark, monkeypatch, grouped):
    monkeypatch.setattr(suffix_lm, "GROUPED", grouped)
    learned = _texts(random.Random(4))
    asked = [["red", "of", "fox"], ["red", "of", "owl"], ["and", "rare7", "and"], [], ["blue", "of", "owl", "and", "red", "of"]]
    rows = [(i, " ".join(t)) for i, t in enumerate([*learned, *asked])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in language_model_scores(documents, F.col("doc_id") >= len(learned)).collect()}
    score = _stated(learned)
    for i, text in enumerate([*learned, *asked]):
        assert math.isclose(got[i], score(text), rel_tol=1e-6)
    fox, owl = got[len(learned)], got[len(learned) + 1]
    assert fox > owl + 0.5  # "of" alone does not tell them apart


def test_rare_words_are_contexts_of_their_own(spark):
    rng = random.Random(5)
    filler = [" ".join(rng.choices(["one", "two", "three"], k=1000)) for _ in range(10)]
    pairs = ["amber lynx", "cobalt heron"] * 6  # each word 6 times in 10,000
    rows = list(enumerate([*filler, *pairs, "amber lynx", "amber heron"]))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    score = {r.doc_id: r.score for r in language_model_scores(documents, F.col("doc_id") >= len(rows) - 2).collect()}
    assert score[len(rows) - 2] > score[len(rows) - 1] + 0.5
