"""A small corpus with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, id string, n long, unit long, component_id string, spans string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by doc_id: null, empty, blank and short ones, copies, near copies, shared passages and lines, a very long one."""
    rng = random.Random(7)
    base, passage, line = _words(rng, 120), _words(rng, 40), " ".join(_words(rng, 12))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "Ab", 4: "ab", 5: "one two", 6: "ONE  two", 7: "ÄÖ ß 漢字 🙂 x"}
    out |= {10 + i: " ".join(base) for i in range(5)}
    for i in range(8):  # each with a few words changed
        changed = list(base)
        for _ in range(i):
            changed[rng.randrange(120)] = "changed"
        out[20 + i] = " ".join(changed)
    for i in range(6):
        out[30 + i] = "\n".join([" ".join(_words(rng, 30)), line + "." * i, " ".join(_words(rng, 9) + passage + _words(rng, 9))])
    out[40] = " ".join(_words(rng, 20_000))
    out[41] = "ab" * 400
    return out


@pytest.fixture(scope="session")
def passages() -> list[tuple[int | None, str | None]]:
    """Benchmark items: one passage of the corpus twice, a short item, one of no document, an empty one, a null."""
    rng = random.Random(7)
    _words(rng, 120)
    passage = " ".join(_words(rng, 40))
    return [(1, passage.upper()), (2, passage), (10, "one two"), (3, "words that no document has"), (4, "?!"), (5, None)]


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The texts as a table with further columns, whose names operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, 2, "y", "z") for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
