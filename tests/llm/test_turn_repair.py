"""Repaired conversations against every way to edit short ones, and one program over long ones."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, pairwise

import pytest

from ridewatch.llm import turn_repair
from ridewatch.llm.turn_repair import conversation_digests, repair_conversations

FULL = {"u": "user", "a": "assistant"}


def _best(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """(cost, audit, lines) of the best edits of (role, text, fault) rows: all prefixes of the result are kept, with their cheapest audit."""
    ways = {"": (0, "", [])}  # by the roles so far, cut to what decides what may follow

    def put(out, roles, cost, audit, lines):
        if re.fullmatch("(s?(ua)*u?)?", roles):
            key = "" if not roles else "s" if roles == "s" else roles[-1]
            out[key] = min(out.get(key, (10**9, "", [])), (cost, audit, lines))

    def inserted(ways):
        for _ in range(4):
            out = dict(ways)
            for roles, (cost, audit, lines) in ways.items():
                for r in "ua":
                    put(out, _whole(roles) + r, cost + 5, audit + "I", [*lines, FULL[r] + ":"])
            ways = out
        return ways

    def _whole(key):
        return {"": "", "s": "s", "u": "u", "a": "ua"}[key]

    for role, text, fault in rows:
        out, extra = {}, 5 * (fault == "truncated")
        for key, (cost, audit, lines) in inserted(ways).items():
            out[key] = min(out.get(key, (10**9, "", [])), (cost + 2, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                put(out, _whole(key) + (role[:1] or "?"), cost + extra, audit + "K", [*lines, f"{role}:{text}"])
                for r in "ua":
                    put(out, _whole(key) + r, cost + extra + 1, audit + "R", [*lines, f"{FULL[r]}:{text}"])
        ways = out
    ways = inserted(ways)
    return min(ways[k] for k in ("", "a") if k in ways)


def _plain(rows: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text) rows, with its digest."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(x[1][:1] + y[1][:1] not in ("su", "ua", "au") for x, y in pairwise(rows))
    cost, audit, lines = _best([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _conversations(sizes: list[int]) -> list[tuple]:
    """Made-up conversations with odd roles, blank, repeated and cut texts, and repeated or missing turns."""
    rng, rows = random.Random(11), []
    for conv, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice([f"Yes {turn}.", f"No {turn}!\n ", f"Why {turn}", "Same?", " \x0b\n", None, f"Ja {turn}?"] + [f"So {turn}."] * 6)
            rows += [(conv, None if rng.random() < 0.05 else turn + (turn > 3), role, text)] * (1 + (rng.random() < 0.1))
    return rows


@pytest.mark.parametrize("chunk", [1024, 3])
def test_reports_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)
    rows = _conversations([1, 2, 3, 4, 5, 6, 7, 8] * 6 + [60, 90])
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, code string, part int")
    report, messages = repair_conversations(table.repartition(3))
    digests = dict(map(tuple, conversation_digests(messages).collect()))
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in report.collect()}
    assert got == {conv: _plain([r[1:] for r in own]) for conv, own in groupby(rows, key=lambda r: r[0])}


def test_no_conversations(spark):
    report, messages = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == messages.collect() == conversation_digests(messages).collect() == []
