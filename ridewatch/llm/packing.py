"""Best-fit packing of tokenized documents into sequences of a fixed length.

The plan is made on the histogram of lengths, which has at most ``capacity`` entries
however many documents there are.  Documents then take the planned slots by a join on
their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridewatch.llm.arrays import text_blocks
from ridewatch.llm.tokens import WordEncoder
from ridewatch.llm.work import own_columns, saved, spread

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
SLOTS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and end id, cut only where a document is longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers; (task, nth) names the row.
    """
    sent = documents.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_file))

    def run(batches):
        from pyspark import TaskContext

        encoder, end, nth, task = sent.value, end_id.to_bytes(4, "little"), 0, TaskContext.get().partitionId()
        for b in batches:
            keys = b.column(0).to_pylist()
            for first, stop, data, offsets in text_blocks(b.column(1)):
                raw = data.tobytes()
                rows = []
                encoded = encoder.encode([raw[i:j] for i, j in zip(offsets[:-1], offsets[1:])])
                for key, ids in zip(keys[first:stop], encoded):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, part, task, nth))
                        nth += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in PIECES.split(", ")])

    return spread(own_columns(documents, "doc_id", "text")).mapInArrow(run, PIECES)


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first_rank, last_rank, first_sequence, offset) for a histogram of lengths.

    Longest first, pieces go where they leave the least room.  Sequences filled alike are
    one run of numbers with one count, so the work depends on the number of lengths, not
    of pieces.  The piece of rank r goes to sequence first_sequence + r - first_rank.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free places -> runs (first sequence, number of sequences)
    order: list[int] = []
    slots, used = [], 0

    def free(places: int, run: tuple[int, int]) -> None:
        if places:
            if places not in room:
                room[places] = []
                insort(order, places)
            room[places].append(run)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                places = order[at]
                first, n = room[places].pop()
                if not room[places]:
                    del room[places], order[at]
                taken = min(n, left)
                slots.append((length, rank, rank + taken - 1, first, capacity - places))
                free(places - length, (first, taken))
                if n > taken:
                    free(places, (first + taken, n - taken))
                rank, left = rank + taken, left - taken
                continue
            each = capacity // length
            n, layers = (left // each, each) if left >= each else (1, left)
            for layer in range(layers):
                slots.append((length, rank, rank + n - 1, used, layer * length))
                rank, left = rank + n, left - n
            free(capacity - layers * length, (used, n))
            used += n
    return slots


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): all documents in few full sequences.

    A document is its token ids and ``end_id``; a null or empty text is the end id alone.
    Only a document longer than ``capacity`` is cut.  The pieces of one sequence_id stand at
    offsets without gaps from 0.  Repeated rows are packed as often as they come.
    """
    spark = documents.sparkSession
    pieces = saved(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces")
    counts = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    slots = spark.createDataFrame(best_fit_plan(histogram, capacity), SLOTS)

    # A rank within a length is the rank within its task plus the pieces of that length in earlier tasks.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_task = Window.partitionBy("task", "length").orderBy("nth")
    ranked = pieces.select("task", "length", "nth", (F.row_number().over(in_task) - 1).alias("own"))
    ranked = ranked.join(before, ["task", "length"]).withColumn("rank", F.col("own") + F.col("before"))
    placed = ranked.join(F.broadcast(slots), "length").where("rank between first_rank and last_rank")
    placed = placed.select("task", "nth", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
    return pieces.join(placed, ["task", "nth"]).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
