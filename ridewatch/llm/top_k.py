"""Exact top-k search by inner product: term-at-a-time accumulation in dense score arrays.

Candidates lie in blocks; for each dimension a block has a posting list of the vectors
that are not zero there.  A block of queries goes through the dimensions one by one and
scatters its weights, times the postings, into a dense array of scores.  The best of each
block are selected there, and merged over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ridewatch.llm.work import saved, spread

BLOCK = "part long, ids binary, vectors binary"


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector array<long>): floor(scale * x) of each component.

    Vectors that are null, or hold a null or non-finite component, are left out.
    Components must stay below 2^31 after scaling.
    """
    x = F.col("embedding")
    whole = x.isNotNull() & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(whole).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packs rows into blocks of ``size`` vectors of one dimension each: ids and a matrix of 64-bit integers."""

    def run(batches):
        for b in batches:
            lengths = np.array([len(v) for v in b.column(1)])
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                for at in range(0, len(rows), size):
                    own = b.take(pa.array(rows[at : at + size]))
                    ids = own.column(0).to_numpy().astype(np.int64)
                    values = own.column(1).flatten().to_numpy().astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([int(n)]), pa.array([ids.tobytes()]), pa.array([values.tobytes()])], ["part", "ids", "vectors"])

    return vectors.mapInArrow(run, BLOCK)


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products (queries, candidates), one dimension after the other."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for weights, column in zip(queries.T, candidates.T):
        postings, asking = np.flatnonzero(column), np.flatnonzero(weights)
        if len(postings) == len(column) and len(asking) == len(weights):
            scores += weights[:, None] * column
        elif len(postings) and len(asking):
            scores[np.ix_(asking, postings)] += weights[asking, None] * column[postings]
    return scores


def _best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best candidates of each query in one block, ties by id; a query never finds itself."""
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    least = np.iinfo(np.int64).min + 1  # the minimum itself has no negative
    scores[query_ids[:, None] == ids] = least
    if k < len(ids):
        bound = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    else:
        bound = np.full(len(scores), least + 1)
    rows, columns = [], []
    for q, (line, limit) in enumerate(zip(scores, np.maximum(bound, least + 1))):
        above, equal = np.flatnonzero(line > limit), np.flatnonzero(line == limit)
        found = np.concatenate([above, equal[: max(0, k - len(above))]]) if k < len(ids) else np.flatnonzero(line >= limit)
        rows.append(np.full(len(found), q))
        columns.append(found)
    q, c = np.concatenate(rows), np.concatenate(columns)
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of the largest inner product with each query.

    ``vectors`` are rows (vec_id, vector array<long>); ``is_query`` picks the queries among
    them.  All other rows of the table are candidates, the query's own id excepted.
    Equal scores go to the smaller id.  Vectors of another length are not compared.
    """
    vectors = saved(vectors, "vectors")
    candidates = saved(_blocks(spread(vectors), block), "candidates").withColumn("place", F.monotonically_increasing_id())
    candidates = saved(candidates, "candidates")
    queries = saved(_blocks(vectors.where(is_query), 256), "queries").select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def run(batches):
        matrix = lambda value, n: np.frombuffer(value, np.int64).reshape(n, -1)
        for b in batches:
            for i in range(b.num_rows):
                ids, query_ids = (np.frombuffer(b.column(c)[i].as_py(), np.int64) for c in ("ids", "query_ids"))
                scores = block_scores(matrix(b.column("queries")[i].as_py(), len(query_ids)), matrix(b.column("vectors")[i].as_py(), len(ids)))
                yield _best(scores, query_ids, ids, k)

    # Every block of queries meets every block of candidates: the queries are a stated set.
    places = candidates.select("part", "place")
    asked = queries.join(places, "part").repartition("place").join(candidates, ["part", "place"])
    found = asked.select("ids", "vectors", "query_ids", "queries").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
