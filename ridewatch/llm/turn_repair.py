"""Repair of conversation structure: the cheapest edits after which users and assistants take turns.

A conversation may open with a system message; then user and assistant alternate, and the
assistant has the last word.  The costs of reaching such an end are a dynamic program that
runs backward over the messages with one cost for each of four states.  Long conversations
are cut into chunks that run at the same time: each starts from guessed costs, and is run
again from those of the next chunk until the two differ by a constant only, which changes no
decision.  With all costs in place, every chunk reads off its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridewatch.llm.work import batches_of, own_columns, saved

CHUNK = 1024
WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: 0 no message yet, 1 after the system's, 2 after a user's, 3 after an assistant's.
#: DUE: the state after the message that is due, and who sends it.
DUE = ((2, "user"), (2, "user"), (3, "assistant"), (2, "user"))
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: Costs at the end of a conversation, insertions included.
END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}
ENDS = "conv_id long, no long, codes string, after array<int>, before array<int>"


def _choices(code: str, state: int) -> Iterator[tuple[str, int, int, str | None]]:
    """(edit, cost, next state, new role) of each way to deal with a message, by letter.

    A code is the role's initial, in upper case if the text is truncated, or x if the message must go.
    """
    yield "D", DELETE, state, None
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        kept = KEPT.get((code.lower(), state))
        if kept is not None:
            yield "K", KEEP + extra, kept, None
        yield "R", REROLE + extra, *DUE[state]


#: For each code and state, its (cost, next state) pairs.
MOVES = {code: [[c[1:3] for c in _choices(code, s)] for s in range(4)] for code in "suaoSUAOx"}


def _before(code: str, after: tuple) -> tuple:
    """Costs before a message, from those after it; messages may be inserted before it too."""
    v = [min(cost + after[to] for cost, to in moves) for moves in MOVES[code]]
    u = min(v[2], INSERT + v[3])
    return min(v[0], INSERT + u), min(v[1], INSERT + u), u, min(v[3], INSERT + u)


def _relative(costs: tuple) -> tuple:
    least = min(costs)
    return tuple(c - least for c in costs)


def run_back(codes: str, after: tuple, was_after: tuple | None = None, was_before: tuple | None = None) -> tuple:
    """Costs before a chunk, less their minimum.

    With the costs of an earlier run, stops where the two runs differ by a constant: they agree from there on.
    """
    for code in reversed(codes):
        if was_after is not None:
            if _relative(after) == _relative(was_after):
                return was_before
            was_after = _before(code, was_after)
        after = _before(code, after)
    return _relative(after)


def read_off(codes: str, after: tuple, state: int, last: bool) -> tuple[list[tuple], int, int]:
    """The cheapest edits (letter, place or none, new role or none) of a chunk, the least by letter, with their cost and the last state."""
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1]))
    costs.reverse()
    at, total, edits = 0, 0, []
    while at < len(codes) or (last and state in (1, 2)):
        due, role = DUE[state]
        moves = [(*c, at) for c in _choices(codes[at], state)] if at < len(codes) else []
        moves.append(("I", INSERT, due, role, None))
        for letter, cost, to, role, place in sorted(moves, key=lambda m: m[0]):
            if cost + costs[at + (place is not None)][to] == costs[at][state]:
                break
        edits.append((letter, place, role))
        at, total, state = at + (place is not None), total + cost, to
    return edits, total, state


def _messages(conversations: DataFrame) -> DataFrame:
    """Every message with its faults, its code and its place: (part, piece, at) within the conversation."""
    rows = own_columns(conversations, "conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    text, initial = F.rtrim("text", F.lit(WHITE)), F.substring("role", 1, 1)
    turn = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(turn)
    rows = rows.withColumn("again", F.row_number().over(same) > 1).withColumn("end", F.substring(text, -1, 1))
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    rows = rows.withColumn("fault", fault).withColumn("initial", F.when(initial.isin(*"sua"), initial).otherwise("o"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(2**62))))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(turn, "role", "text", "again")) - 1
    return rows.select(
        "conv_id", "turn", "role", "text", "fault", "initial", code.alias("code"), "part",
        F.floor(place / CHUNK).alias("piece"), (place % CHUNK).alias("at"),
    )


def _converged(chunks: DataFrame) -> DataFrame:
    """(conv_id, no, codes, after, before) of chunks of long conversations, with the costs after each up to a constant."""

    def run(batches):
        for b in batches_of(batches):
            rows = b.to_pylist()
            for r in rows:
                wanted = r.pop("wanted")
                if r["before"] is None:
                    r["after"], r["before"] = END, run_back(r["codes"], END)
                elif wanted is not None and tuple(wanted) != tuple(r["after"]):
                    r["before"] = run_back(r["codes"], wanted, r["after"], r["before"])
                    r["after"] = wanted
            yield pa.RecordBatch.from_pylist(rows, schema)

    ints = pa.list_(pa.int32())
    schema = pa.schema([("conv_id", pa.int64()), ("no", pa.int64()), ("codes", pa.string()), ("after", ints), ("before", ints)])
    none = F.lit(None).cast("array<int>")
    costs = chunks.select("conv_id", "no", "codes", none.alias("after"), none.alias("before"), none.alias("wanted"))
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("no"))
    while True:
        costs = saved(costs.mapInArrow(run, ENDS), "costs").withColumn("wanted", following)
        if costs.where("wanted <> after").isEmpty():
            return costs.drop("wanted")


def _entries(costs: DataFrame) -> DataFrame:
    """(conv_id, no, after, state): the state in which each chunk is entered.

    A chunk maps each state to another; the maps of all chunks before one are joined in doubling steps.
    """

    def run(batches):
        for b in batches_of(batches):
            exits = [[read_off(codes, tuple(after), s, False)[2] for s in range(4)] for codes, after in zip(*(b.column(c).to_pylist() for c in ("codes", "after")))]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("conv_id", "no", "after")), pa.array(exits, pa.list_(pa.int32()))], ["conv_id", "no", "after", "exits"])

    order = Window.partitionBy("conv_id").orderBy("no")
    maps = saved(costs.select("conv_id", "no", "codes", "after").mapInArrow(run, "conv_id long, no long, after array<int>, exits array<int>"), "exits")
    step, most = 1, maps.agg(F.max("no")).first()[0] or 0
    while step < most:
        earlier = F.lag("exits", step).over(order)
        maps = maps.withColumn("earlier", earlier)
        maps = maps.withColumn("exits", F.when(F.col("earlier").isNull(), F.col("exits")).otherwise(F.transform("earlier", lambda s: F.get("exits", s))))
        step *= 2
    return maps.select("conv_id", "no", "after", F.coalesce(F.get(F.lag("exits").over(order), F.lit(0)), F.lit(0)).alias("state"))


def _edits(chunks: DataFrame) -> DataFrame:
    """The edits of every chunk, their letters and cost, and its illegal neighbours."""

    def run(batches):
        for b in batches_of(batches):
            out = []
            for r in b.to_pylist():
                edits, cost, _ = read_off(r["codes"], tuple(r["after"] or END), r["state"] or 0, r["no"] == r["chunks"])
                illegal = sum(x + y not in LEGAL for x, y in pairwise((r["previous"] or "") + r["initials"]))
                own = {c: r[c] for c in ("conv_id", "no", "part", "piece")}
                out.append(own | {"audit": "".join(e[0] for e in edits), "cost": cost, "illegal": illegal, "edits": [dict(zip(("edit", "at", "role"), e)) for e in edits]})
            yield pa.RecordBatch.from_pylist(out, schema)

    edit = pa.struct([("edit", pa.string()), ("at", pa.int32()), ("role", pa.string())])
    longs = [(c, pa.int64()) for c in ("conv_id", "no", "part", "piece")]
    schema = pa.schema([*longs, ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("edits", pa.list_(edit))])
    return chunks.mapInArrow(
        run, "conv_id long, no long, part long, piece long, audit string, cost long, illegal long, edits array<struct<edit: string, at: int, role: string>>"
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row for each conversation, and the repaired messages.

    The report: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (messages by their first fault), illegal (neighbours of which the
    second may not follow the first), cost and audit, the initials of the cheapest edits in
    order: Keep, Rerole, Delete or Insert; of equally cheap ones, the first in ASCII order.
    The messages: conv_id, no, place (their order), role and text.

    Messages are ordered by turn, nulls first, then by role and text.  A null role or text
    counts as empty.  Roles are told by their initial.  A blank message and a repeat of an
    earlier role and text must go; one that does not end in a full stop, exclamation or
    question mark may stay at a cost.  A conversation without rows has no report.
    """
    messages = saved(_messages(conversations), "messages")
    text = lambda column: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", column))), lambda x: x[column]), "")
    chunks = messages.groupBy("conv_id", "part", "piece").agg(text("code").alias("codes"), text("initial").alias("initials"))
    own = Window.partitionBy("conv_id")
    order = own.orderBy("part", "piece")
    chunks = chunks.withColumn("no", F.row_number().over(order).cast("long")).withColumn("chunks", F.count("*").over(own))
    chunks = saved(chunks.withColumn("previous", F.substring(F.lag("initials").over(order), -1, 1)), "chunks")
    long = chunks.where("chunks > 1")
    none = F.lit(None).cast("array<int>").alias("after"), F.lit(0).alias("state")
    traced = chunks.where("chunks = 1").select("*", *none)
    if not long.isEmpty():
        traced = traced.unionByName(long.join(_entries(_converged(long)), ["conv_id", "no"]))
    traced = saved(_edits(traced), "edits")

    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("no", "audit"))), lambda x: x["audit"]), "")
    report = messages.groupBy("conv_id").agg(gaps.alias("gaps"), *faults).join(
        traced.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit")), "conv_id"
    )
    edits = traced.select("conv_id", "no", "part", "piece", F.posexplode("edits").alias("place", "e")).where("e.edit <> 'D'")
    edits = edits.select("conv_id", "no", "part", "piece", "place", F.col("e.at").alias("at"), F.col("e.role").alias("new"))
    repaired = edits.join(messages.select("conv_id", "part", "piece", "at", "role", "text"), ["conv_id", "part", "piece", "at"], "left")
    return report, repaired.select("conv_id", "no", "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by newlines.

    A digest reads its lines in order, so one task reads a conversation, message by message.
    """

    def run(batches):
        key, digest = None, None
        for b in batches_of(batches):
            done = []
            for conv, line in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if digest is not None and conv == key:
                    digest.update(b"\n")
                else:
                    done += [] if digest is None else [(key, digest.hexdigest())]
                    key, digest = conv, hashlib.sha256()
                digest.update(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.repartition("conv_id").sortWithinPartitions("conv_id", "no", "place")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, "conv_id long, sha256 string")
