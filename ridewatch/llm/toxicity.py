"""Toxicity scores from a bidirectional gated recurrent network over overlapping word windows.

A word's inputs are its own evidence and that of its character sequences: smoothed log
odds of standing in a toxic document, learned from a bounded sample of labelled rows.  The
network reads windows in both directions, pools the states by attention, and a document
scores as its worst window.  Training runs in numpy inside one task; scoring is a narrow
pass over all documents with a small model that every task holds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridewatch.llm.arrays import ALPHANUMERIC, LOWER, mix, seeds, span_hashes, text_blocks, word_spans
from ridewatch.llm.work import batches_of, own_columns, spread

#: Words in a window, words from one window's start to the next, and bytes in a character sequence.
WINDOW, STEP, GRAMS = 32, 16, (4, 5)
STATES, INPUTS = 8, 1 + 2 * len(GRAMS)


class Block:
    """Words of a block of texts: the distinct ones, and which of them stands at each place."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        starts, ends, self.texts = word_spans(data, offsets, ALPHANUMERIC)
        self.words, first, self.at = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        starts, sizes = starts[first], ends[first] - starts[first]
        self.grams = []
        for n in GRAMS:
            # Each word's sequences of n bytes, or all its bytes if it is shorter.
            counts = np.maximum(sizes - n + 1, 1)
            edges = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(edges[-1]) - np.repeat(edges[:-1] - starts, counts)
            code = np.zeros(len(at), np.uint64)
            end = np.repeat(starts + sizes, counts)
            for j in range(n):
                code = (code << np.uint64(8)) | np.where(at + j < end, data[np.minimum(at + j, len(data) - 1)], 0).astype(np.uint64)
            self.grams.append((mix(code + seeds(1, n)[0]), edges))

    def features(self, evidence: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """(INPUTS, distinct words): a word's log odds, and the largest and the mean of its sequences'."""
        out = np.zeros((INPUTS, len(self.words)), np.float32)
        if len(self.words):
            out[0] = _look_up(evidence, self.words)
            for i, (grams, edges) in enumerate(self.grams):
                odds = _look_up(evidence, grams)
                out[1 + 2 * i] = np.maximum.reduceat(odds, edges[:-1])
                out[2 + 2 * i] = np.add.reduceat(odds, edges[:-1]) / np.diff(edges)
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, end) of every window; a text without words has one empty window."""
        sizes = np.diff(self.texts)
        counts = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        return text, self.texts[text] + nth * STEP, self.texts[text + 1]

    def places(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """(WINDOW, windows) distinct-word numbers, one beyond the last where a window has no word."""
        at = first + np.arange(WINDOW)[:, None]
        return np.where(at < end, np.append(self.at, 0)[np.minimum(at, len(self.at))], len(self.words))


def _look_up(evidence: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, odds = evidence
    if not len(known):
        return np.zeros(len(keys), np.float32)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, odds[at], np.float32(0))


def _padded(features: np.ndarray) -> np.ndarray:
    """With a last column of zeros, for places without a word."""
    return np.pad(features, ((0, 0), (0, 1)))


def _gate(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid, several times as fast as the smooth one."""
    return np.clip(x * np.float32(0.25) + np.float32(0.5), 0, 1)


def _squash(x: np.ndarray) -> np.ndarray:
    """A cheap stand-in for the hyperbolic tangent, with the slope (1 - |y|)^2."""
    return x / (1 + np.abs(x))


def _read(x: np.ndarray, there: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Gated recurrent states (steps, STATES, windows) over projected inputs, and what their gradient needs."""
    h, states, kept = np.zeros((STATES, x.shape[2]), x.dtype), np.empty((len(x), STATES, x.shape[2]), x.dtype), []
    for t in range(len(x)):
        g = u.T @ h
        gates = _gate(x[t, : 2 * STATES] + g[: 2 * STATES])
        z, r = gates[:STATES], gates[STATES:]
        n = _squash(x[t, 2 * STATES :] + r * g[2 * STATES :])
        if keep:
            kept.append((h, z, r, n, g[2 * STATES :]))
        new = n + z * (h - n)
        h = new if there[t].all() else np.where(there[t], new, h)
        states[t] = h
    return states, kept


def _read_back(d_states: np.ndarray, there: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by the projected inputs and by ``u``."""
    carry, du = np.zeros_like(d_states[0]), np.zeros_like(u)
    dx = np.empty((len(d_states), 3 * STATES, d_states.shape[2]), d_states.dtype)
    for t in reversed(range(len(d_states))):
        h, z, r, n, gn = kept[t]
        total = d_states[t] + carry
        new = total * there[t]
        dn = new * (1 - z) * (1 - np.abs(n)) ** 2
        dz = new * (h - n) * 0.25 * ((z > 0) & (z < 1))
        dr = dn * gn * 0.25 * ((r > 0) & (r < 1))
        dg = np.concatenate([dz, dr, dn * r])
        dx[t] = np.concatenate([dz, dr, dn])
        du += h @ dg.T
        carry = total * ~there[t] + new * z + u @ dg
    return dx, du


class Network:
    """Both directions' input weights, state weights and offsets, the attention and the output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"w": (2, INPUTS, 3 * STATES), "u": (2, STATES, 3 * STATES), "b": (2, 3 * STATES), "attention": (2 * STATES,), "out": (2 * STATES,), "offset": (1,)}
        self.p = {k: (rng.normal(0, 0.3, s) if k not in ("b", "offset") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def score(self, features: np.ndarray, places: np.ndarray, labels: np.ndarray | None = None):
        """Each window's probability; with labels, the gradients of the log loss instead."""
        p, there = self.p, places < features.shape[1] - 1
        seen = np.stack([np.take(line, places) for line in features], axis=1)
        ways = (slice(None), slice(None, None, -1))
        read = [_read(p["w"][i].T @ seen[way] + p["b"][i][:, None], there[way], p["u"][i], labels is not None) for i, way in enumerate(ways)]
        states = np.concatenate([read[0][0], read[1][0][::-1]], axis=1)
        weight = np.where(there, p["attention"] @ states, np.float32(-30))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        values = p["out"] @ states
        result = 1 / (1 + np.exp(-(weight * values).sum(axis=0) - p["offset"]))
        if labels is None:
            return result
        d = (result - labels).astype(states.dtype) / len(labels)
        d_values = weight * d
        d_weight = d_values * (values - (weight * values).sum(axis=0))
        grads = {"offset": d.sum(keepdims=True), "out": np.einsum("tsb,tb->s", states, d_values), "attention": np.einsum("tsb,tb->s", states, d_weight)}
        d_states = d_values[:, None] * p["out"][:, None] + d_weight[:, None] * p["attention"][:, None]
        parts = []
        for i, way in enumerate(ways):
            dx, du = _read_back(d_states[way][:, i * STATES : (i + 1) * STATES], there[way], p["u"][i], read[i][1])
            parts.append(((seen[way] @ dx.transpose(0, 2, 1)).sum(axis=0), du, dx.sum(axis=(0, 2))))
        return grads | {k: np.stack([part[j] for part in parts]) for j, k in enumerate(("w", "u", "b"))}

    def train(self, batches, rate: float = 0.02) -> None:
        """One step of Adam for each batch (features, places, labels)."""
        self.moments = getattr(self, "moments", None) or {k: [np.zeros_like(v), np.zeros_like(v), 0] for k, v in self.p.items()}
        for features, places, labels in batches:
            for k, g in self.score(features, places, labels).items():
                m = self.moments[k]
                m[0], m[1], m[2] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g, m[2] + 1
                self.p[k] -= (rate * (m[0] / (1 - 0.9 ** m[2])) / (np.sqrt(m[1] / (1 - 0.99 ** m[2])) + 1e-8)).astype(np.float32)


def _counted(blocks: list[Block], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts by label) of the words and character sequences of one-text blocks, once for each text."""
    keys = [np.unique(np.concatenate([b.words, *(g for g, _ in b.grams)])) for b in blocks]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros((0, 2))
    values, at = np.unique(np.concatenate(keys), return_inverse=True)
    marks = np.repeat(labels, [len(k) for k in keys])
    return values, np.stack([np.bincount(at[marks == y], minlength=len(values)) for y in (0, 1)], axis=1)


def _odds(keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, least: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log odds of what at least ``least`` documents have."""
    rates = (counts + 1) / (totals + 2)
    seen = counts.sum(axis=1) >= least
    return keys[seen], np.log(rates[seen, 1] / rates[seen, 0]).astype(np.float32)


def train(texts: list[str], labels: list[int], steps: int = 600, seed: int = 0) -> bytes:
    """Learns a model from labelled texts.  Without both labels, every text scores the share of toxic ones."""
    rng, labels = np.random.default_rng(seed), np.array(labels, np.int64)
    network = Network(seed)
    if len(set(labels.tolist())) < 2:
        network.p["out"][:] = 0
        network.p["offset"][:] = 4.0 if len(labels) and labels[0] else -4.0
        return pickle.dumps(((np.zeros(0, np.uint64), np.zeros(0, np.float32)), network.p))
    raw = [np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8) for t in texts]
    blocks = [Block(r, np.array([0, len(r)])) for r in raw]
    totals = np.bincount(labels, minlength=2)
    keys, counts = _counted(blocks, labels)
    # A text's own words must not vouch for its label: its inputs come from the other folds' counts.
    fold, features = rng.integers(0, 5, len(texts)), [None] * len(texts)
    for f in range(5):
        own = np.flatnonzero(fold == f)
        if len(own):
            known, part = _counted([blocks[i] for i in own], labels[own])
            rest = counts.copy()
            rest[np.searchsorted(keys, known)] -= part
            evidence = _odds(keys, rest, totals - np.bincount(labels[own], minlength=2))
            for i in own:
                features[i] = blocks[i].features(evidence)

    sizes = np.array([f.shape[1] for f in features])
    base, table = np.cumsum(sizes) - sizes, _padded(np.concatenate(features, axis=1))
    places, text = [], []
    for i, b in enumerate(blocks):
        _, first, end = b.windows()
        own = b.places(first, end)
        places.append(np.where(own < sizes[i], own + base[i], table.shape[1] - 1))
        text.append(np.full(len(first), i))
    places, text = np.concatenate(places, axis=1), np.concatenate(text)
    # A toxic text need not be toxic throughout: it teaches by its worst windows, a clean one by its worst and by others.
    worst = table[:2].max(axis=0)[places].max(axis=0)
    while steps > 0:
        order = np.lexsort((-worst, text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = order[(rank < 3) | ((labels[text[order]] == 0) & (rng.random(len(order)) < 0.1))]
        rng.shuffle(chosen)
        parts = np.array_split(chosen, len(chosen) // 128 + 1)
        network.train((table, places[:, part], labels[text[part]]) for part in parts)
        steps -= len(parts)
        worst = np.concatenate([network.score(table, places[:, at : at + 2048]) for at in range(0, len(text), 2048)])
    if len(text):
        network.p["offset"] += _shift(np.maximum.reduceat(worst, np.flatnonzero(np.diff(text, prepend=-1))), labels[np.unique(text)])
    return pickle.dumps((_odds(keys, counts, totals), network.p))


def _shift(scores: np.ndarray, labels: np.ndarray) -> float:
    """What to add to the offset: windows are trained one by one, but a text scores as the highest of many."""
    scores = np.clip(scores.astype(np.float64), 1e-7, 1 - 1e-7)
    logits, shifts = np.log(scores / (1 - scores)), np.linspace(-8, 8, 161)
    losses = [np.logaddexp(0, np.where(labels == 1, -1, 1) * (logits + shift)).mean() for shift in shifts]
    return float(shifts[int(np.argmin(losses))])


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 4000) -> bytes:
    """A model from the texts that ``labels`` (doc_id, toxic) mark, at most ``max_documents``, half of each label if there are so many.

    They are picked by a hash of their ids, before any text is read.  They meet in one task,
    so the driver sees the model only.  Rows without a label are left out; a document with
    both labels teaches both.
    """
    ids = labels.where("toxic in (0, 1)").join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
    pick = lambda y: ids.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
    rows = F.broadcast(pick(0).unionByName(pick(1)))  # max_documents rows at most
    sample = documents.select("doc_id", "text").join(rows, "doc_id").select("doc_id", "text", "toxic").repartition(1).sortWithinPartitions("doc_id", "toxic")

    def run(batches):
        texts, labels = [], []
        for b in batches:
            texts += b.column("text").to_pylist()
            labels += b.column("toxic").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([train(texts, labels)], pa.binary())], ["model"])

    found = sample.mapInArrow(run, "model binary").first()
    return found.model if found else train([], [])


def score_block(data: np.ndarray, offsets: np.ndarray, model: tuple) -> np.ndarray:
    """The worst window's probability for each text of a block."""
    evidence, weights = model
    network, block = Network(), Block(data, offsets)
    network.p = weights
    features = _padded(block.features(evidence))
    text, first, end = block.windows()
    parts = [network.score(features, block.places(first[at : at + 2048], end[at : at + 2048])) for at in range(0, len(text), 2048)]
    return np.maximum.reduceat(np.concatenate(parts), np.searchsorted(text, np.arange(len(offsets) - 1)))


def _scores(texts: pa.Array, model: tuple) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, scores) of each block of texts."""
    for first, _, data, offsets in text_blocks(texts):
        yield first, score_block(data, offsets, model).astype(np.float64)


def score(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1.

    Every window of every text counts.  A null or empty text scores as an empty window.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = pickle.loads(sent.value)
        for b in batches:
            for first, scores in _scores(b.column(1), own):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return spread(own_columns(documents, "doc_id", "text")).mapInArrow(run, "doc_id long, score double")


def held_out(fold: int, folds: int = 5):
    """Whether a row belongs to the fold that a model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity(documents: DataFrame, labels: DataFrame, fold: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted), learned from the labels outside ``fold`` only."""
    known = own_columns(labels, "doc_id", "toxic").where(~held_out(fold))
    model = fit(own_columns(documents, "doc_id", "text"), known)
    return score(documents, model).select("doc_id", held_out(fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, fold: int = 0) -> DataFrame:
    """The documents that score below one half, with all their columns; each is judged where it is read."""
    known = own_columns(labels, "doc_id", "toxic").where(~held_out(fold))
    model = fit(own_columns(documents, "doc_id", "text"), known)
    sent, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def run(batches):
        own = pickle.loads(sent.value)
        for b in batches_of(batches):
            scores = np.concatenate([part for _, part in _scores(b.column(at), own)])
            yield b.filter(pa.array(scores < 0.5))

    return spread(documents).mapInArrow(run, documents.schema)
