"""A language model: a probabilistic suffix tree over words, and one over spellings for words it has not seen.

A text is a row of words and one end of text.  The next word depends on the longest stored
suffix of the up to three words before it.  A context is stored only if its next-word distribution
diverges enough from that of its own suffix, and each distribution is smoothed towards its
suffix's.  Every word is a symbol of its own, however rare, and every context that occurs is
looked at.

A word that was not seen is scored by its bytes, with a tree of the same kind.

Documents are read once, in chunks: a chunk keeps a dictionary of its words, and its documents
as places in it.  The tree over words is never in one place.  Each chunk asks how often its
different runs of words occur in all chunks, and how much their contexts diverge, by sorted
hashes in packed blocks; the sums are made where equal hashes meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridewatch.llm.arrays import LOWER, NOT_SPACE, column_bytes, mix, seeds, span_hashes, text_blocks, word_spans
from ridewatch.llm.work import own_columns, saved, shuffles_removed, spread


@dataclass(frozen=True)
class Tree:
    """How events are coded: the ``depth`` symbols before, the last one on top, then the next symbol, at ``bits`` each.

    A symbol counts one more as a context, where 0 is the start of the word or text.
    """

    bits: int
    depth: int
    symbols: int

    def codes(self, symbols: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The event of each symbol; ``nth``: its place in its own word or text."""
        code = np.zeros(len(symbols), np.uint64)
        for back in range(1, self.depth + 1):
            before = np.zeros(len(symbols), np.uint64)
            before[back:] = symbols[: max(0, len(symbols) - back)] + 1
            code = code << np.uint64(self.bits) | np.where(nth >= back, before, np.uint64(0))
        return code << np.uint64(self.bits) | symbols.astype(np.uint64)

    def before(self, events: np.ndarray, length: int) -> np.ndarray:
        """The last ``length`` symbols before each event."""
        return events >> np.uint64(self.bits * (self.depth + 1 - length))

    def after_one(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probabilities of each symbol after contexts of one symbol, whatever the corpus: a table (symbols, symbols).

        ``pairs``: the symbol before, then the next one, with their counts ``n``.
        """
        before, symbol = (v.ravel() for v in np.meshgrid(*[np.arange(self.symbols, dtype=np.uint64)] * 2, indexing="ij"))
        counts = np.zeros((self.symbols, self.symbols))
        counts[pairs >> self.bits, pairs & (2**self.bits - 1)] = n
        events, counts = before << np.uint64(self.bits * self.depth) | symbol, counts.ravel()
        start = next_level(events, counts, np.full(len(counts), 1 / self.symbols), 0, self, divergence=-np.inf)
        return next_level(events, counts, start, 1, self).reshape(self.symbols, self.symbols)

    def chances(self, events: np.ndarray, n: np.ndarray, after_one: np.ndarray) -> np.ndarray:
        """The probability of each event after its longest stored context; all events with the same two symbols before are given."""
        chance = after_one[self.before(events, 1), events & np.uint64(2**self.bits - 1)]
        for length in range(2, self.depth + 1):
            chance = next_level(events, n, chance, length, self)
        return chance


#: Bytes and the end of a word.
SPELLING, WORD_END = Tree(bits=9, depth=6, symbols=257), 256
#: Words before a token that can be its context.
DEPTH = 3
#: Counts that a shorter context's distribution stands for in a longer one's, and the nats by which a stored context diverges.
STRENGTH, DIVERGENCE = 5.0, 10.0
#: Blocks of text in a chunk, of a million or so bytes each, that share a dictionary.
BLOCKS = 12
CHUNKS = "chunk string, doc_ids array<long>, held_out array<boolean>, sizes array<long>, places binary, words array<binary>, counts array<long>"
ANSWERS = "part string, step int, nth int, numbers binary"
_ASKED = pa.schema({"part": pa.string(), "step": pa.int32(), "nth": pa.int32(), "keys": pa.binary(), "adds": pa.binary()})
_NEXT = seeds(1, 4)[0] | np.uint64(1)
#: Words in a list, and events in each group of contexts; ten times as many tokens are in each group of runs.
LISTED, GROUPED = 100_000, 200_000


def _chunks(documents: DataFrame) -> DataFrame:
    """One row for each chunk: its documents, their words as places in the chunk's dictionary, and the dictionary.

    The dictionary ends with the empty word, for the end of text.  ``counts`` are occurrences in documents that are not held out.
    """

    def pack(name, blocks):
        hashes = np.concatenate([b[0] for b in blocks])
        keys, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        sizes, held = np.concatenate([np.diff(b[3]) for b in blocks]), np.concatenate([b[5] for b in blocks])
        counts = np.bincount(at[np.repeat(~held, sizes)], minlength=len(keys))
        edges = np.cumsum([0, *(len(b[0]) for b in blocks)])
        words, block = [], np.searchsorted(edges, first, "right") - 1
        for i, k in zip(first, block):
            _, starts, ends, _, _, _, raw = blocks[k]
            words.append(raw[starts[i - edges[k]] : ends[i - edges[k]]])
        ids = [i for b in blocks for i in b[4].to_pylist()]
        planes = at.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()  # low bytes first, high ones last: these compress well
        row = [name, ids, held, sizes, planes, [*words, b""], np.append(counts, (~held).sum())]
        types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        names = ["chunk", "doc_ids", "held_out", "sizes", "places", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    def run(batches):
        from pyspark import TaskContext

        task, nth, blocks = TaskContext.get().partitionId(), 0, []
        for b in batches:
            held = b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, stop, data, offsets in text_blocks(b.column(1)):
                data = LOWER[data]
                starts, ends, texts = word_spans(data, offsets, NOT_SPACE)
                blocks.append((span_hashes(data, starts, ends), starts, ends, texts, b.column(0).slice(first, stop - first), held[first:stop], data.tobytes()))
                if len(blocks) == BLOCKS:
                    yield pack(f"{task}-{nth}", blocks)
                    nth, blocks = nth + 1, []
        if blocks:
            yield pack(f"{task}-{nth}", blocks)

    return documents.mapInArrow(run, CHUNKS)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes, all first bytes first: those of small numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a chunk, with a start before each text.

    ``at``: places in the dictionary, where the last word is the end of text and one more the start.
    ``nth``: places in the text, 0 for the start.  ``learn``: those of texts that are not held out.
    """

    at: np.ndarray
    nth: np.ndarray
    learn: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, places: bytes, sizes: np.ndarray, held_out: np.ndarray, words: pa.Array) -> _Tokens:
        own = np.frombuffer(places, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        edges = np.concatenate([[0], np.cumsum(sizes + 2)])
        at, inner = np.full(edges[-1], len(words)), np.ones(edges[-1], bool)
        at[edges[1:] - 1] = len(words) - 1
        inner[edges[:-1]] = inner[edges[1:] - 1] = False
        at[inner] = own
        data, offsets = column_bytes(words)
        hashes = np.append(span_hashes(data, offsets[:-1], offsets[1:]), np.uint64(2**64 - 1))  # in order, as the dictionary is
        hashes[-2] = 2**64 - 2
        return cls(at, np.arange(len(at)) - np.repeat(edges[:-1], sizes + 2), np.repeat(~held_out, sizes + 2), edges[:-1], hashes)

    def chances(self, n: np.ndarray, chance: np.ndarray, answers: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Each token's probability after its longest stored context, and what must be asked before that is known.

        ``n`` and ``chance``: the count of each word of the dictionary, and its probability without a context.
        Step 2k asks for the counts of runs of k + 1 tokens, step 2k + 1 for the divergence of contexts of k:
        (sorted hashes, what this chunk adds to each).  ``answers`` holds the sums over all chunks by step.
        """
        asked, keys, count, place = {}, self.hashes, n, self.at  # the run that ends at each token, as a place in ``keys``
        seen, chance = n[self.at], chance[self.at]
        for step in range(2, 2 * DEPTH + 2, 2):
            before = np.roll(place, 1)
            total = np.where(self.nth > 0, count[before], 0)
            # A context that occurs once never diverges enough, nor does a longer one around it.
            again = total > 1
            wanted = np.flatnonzero(again & (seen > 0))
            longer, at = np.unique(mix(keys[before[wanted]] * _NEXT + self.hashes[self.at[wanted]]), return_inverse=True)
            if step not in answers:
                asked[step] = longer, np.bincount(at, weights=self.learn[wanted], minlength=len(longer))
                break
            seen = np.zeros(len(total), np.int64)
            seen[wanted] = answers[step][at]
            own = (seen + STRENGTH * chance) / (total + STRENGTH)
            if step + 1 in answers:
                stored = np.zeros(len(keys), bool)
                stored[count > 1] = answers[step + 1]
                chance = np.where(again & stored[before], own, chance)
            else:  # each occurrence adds its part of n * D(context || suffix); symbols that never follow keep ``rest`` of their probability
                i = np.flatnonzero(again & self.learn)
                own, chance_i, rest = own[i], chance[i], STRENGTH / (total[i] + STRENGTH)
                rest *= np.log(rest)
                gain = total[i] / seen[i] * (own * np.log(own / chance_i) - chance_i * rest) + rest
                asked[step + 1] = keys[count > 1], np.bincount(before[i], weights=gain, minlength=len(keys))[count > 1]
            place = np.full(len(total), len(longer))
            place[wanted] = at
            keys, count = np.append(longer, np.uint64(0)), np.append(answers[step], 0)
        return chance, asked


def _summed(asked: DataFrame) -> DataFrame:
    """The sums over all chunks of what each adds to a hash, in the order in which it asked; for divergences, if they are enough."""

    def add(table: pa.Table) -> pa.Table:
        keys, adds = ([_unpacked(v, kind) for v in table.column(c).to_pylist()] for c, kind in (("keys", np.uint64), ("adds", np.float64)))
        keys = [np.cumsum(k, dtype=np.uint64) for k in keys]
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, weights=np.concatenate(adds), minlength=len(different))
        if table.column("step")[0].as_py() % 2:
            sums = (sums >= DIVERGENCE).astype(float)
        split = np.split(sums[at].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
        return table.select(["part", "step", "nth"]).append_column("numbers", pa.array([_packed(v) for v in split], pa.binary()))

    return asked.groupBy("step", "nth").applyInArrow(add, ANSWERS)


def _asked_rows(chunk: str, asked: dict[int, tuple[np.ndarray, np.ndarray]], groups: int) -> pa.Table:
    """What a chunk asks, cut by ranges of hashes that are the same for all chunks."""
    rows = []
    for step, (keys, adds) in asked.items():
        group = (keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        found, first = np.unique(group, return_index=True)
        adds = adds.astype(np.float32).astype(float) if step % 2 else adds  # of divergences, nearly half the bytes are zero then
        for nth, a, z in zip(found.tolist(), first, [*first[1:], len(keys)]):
            rows.append((chunk, step, nth, _packed(np.diff(keys[a:z], prepend=np.uint64(0))), _packed(adds[a:z])))
    return pa.Table.from_pylist([dict(zip(_ASKED.names, r)) for r in rows], _ASKED)


def _events(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The spelling event of every byte and end of every word, and each word's first."""
    data, offsets = column_bytes(words)
    sizes = np.diff(offsets) + 1
    edges = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.full(edges[-1], WORD_END, np.int64)
    inner = np.ones(edges[-1], bool)
    inner[edges[1:] - 1] = False
    symbols[inner] = data
    return SPELLING.codes(symbols, np.arange(edges[-1]) - np.repeat(edges[:-1], sizes)), edges


def next_level(events: np.ndarray, n: np.ndarray, parent: np.ndarray, length: int, tree: Tree, strength: float = STRENGTH, divergence: float = DIVERGENCE) -> np.ndarray:
    """The probability of each event after its last ``length`` symbols, or ``parent`` where these are not stored.

    ``events`` are all events of their contexts that occur, ``n`` their counts and ``parent`` their
    probabilities after the longest stored shorter context.  A context is stored if its smoothed
    distribution diverges: n * D(context || suffix) of ``divergence`` or more, in nats.
    """
    bits, symbol = np.uint64(tree.bits), np.uint64(2**tree.bits - 1)
    keys, first, at = np.unique(tree.before(events, length) << bits | events & symbol, return_index=True, return_inverse=True)
    if not len(keys):
        return parent
    seen, parent = np.bincount(at, weights=n), parent[first]
    new = np.concatenate([[True], np.diff(keys >> bits) > 0])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    total = np.add.reduceat(seen, starts)
    own = (seen + strength * parent) / (total + strength)[group]
    # Symbols that never follow keep this part of their probability.
    rest = strength / (total + strength)
    unseen = np.maximum(0, 1 - np.add.reduceat(parent, starts))
    stored = total * (np.add.reduceat(own * np.log(own / parent), starts) + unseen * rest * np.log(rest)) >= divergence
    if length > 1:  # a start is the first symbol of a context, never a later one
        stored &= tree.before(events[first[starts]], length - 1) & symbol > 0
    return np.where(stored[group], own, parent)[at]


def _spelling_after_one(seen: DataFrame) -> np.ndarray:
    def run(batches):
        for b in batches:
            events, _ = _events(b.column(0))
            pairs, n = np.unique(SPELLING.before(events, 1) << np.uint64(SPELLING.bits) | events & np.uint64(511), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = seen.select("word").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return SPELLING.after_one(pairs.column("pair").to_numpy(), pairs.column("n").to_numpy())


def _lists(words: DataFrame) -> DataFrame:
    """Words in lists of LISTED words or a little more."""

    def pack(name, held):
        column = pa.chunked_array(held).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)], names=["part", "words"])

    def run(batches):
        from pyspark import TaskContext

        task, nth, held = TaskContext.get().partitionId(), 0, []
        for b in batches:
            held.append(b.column(0))
            if sum(map(len, held)) >= LISTED:
                yield pack(f"{task}-{nth}", held)
                nth, held = nth + 1, []
        if held:
            yield pack(f"{task}-{nth}", held)

    return words.select("word").mapInArrow(run, "part string, words array<binary>")


def _grouped(words: pa.Array, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The events of a list but for words' first symbols, ordered by group: (event, its word in the list, group).

    Events with the same two symbols before them share a group, and so do all longer contexts with all their events.
    """
    events, edges = _events(words)
    at = np.repeat(np.arange(len(words)), np.diff(edges))
    longer = SPELLING.before(events, 1) > 0
    events, at = events[longer], at[longer]
    group = (mix(SPELLING.before(events, 2)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    return events[order], at[order], group[order]


def spelled(seen: DataFrame, unseen: DataFrame, symbols: int) -> DataFrame:
    """(word, score): the log10 probability of the spelling of each unseen ``word``.

    The tree learns from each seen word once, as it stands in for words that were not
    seen.  Every context of up to six symbols is looked at, however rare.  The tree is never in
    one place: each group of contexts is counted and asked where its events meet.  ``symbols``: of all seen words.
    """
    after_one = seen.sparkSession.sparkContext.broadcast(_spelling_after_one(seen))
    asked, groups = saved(_lists(unseen), "spellings"), symbols // GROUPED + 1

    def deal(batches):
        for b in batches:
            for i in range(b.num_rows):
                events, _, group = _grouped(b.column(1)[i].values, groups)
                found, first = np.unique(group, return_index=True)
                own = pa.array([e.tobytes() for e in np.split(events, first[1:])][: len(found)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(found), b.column(0).take(pa.array([i] * len(found), pa.int64())), own], names=["group", "part", "events"])

    def rate(table: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(e, np.uint64) for e in table.column("events").to_pylist()]
        is_asked = table.column("part").is_valid().to_numpy()
        sizes = np.array([len(b) for b in blocks])
        events, at = np.unique(np.concatenate(blocks), return_inverse=True)
        wanted = np.repeat(is_asked, sizes)
        n = np.bincount(at[~wanted], minlength=len(events))
        scores = np.log10(SPELLING.chances(events, n, after_one.value)).astype(np.float32)[at[wanted]]
        own = table.filter(pa.array(is_asked))
        split = np.split(scores, np.cumsum(sizes[is_asked])[:-1])[: own.num_rows]
        return pa.table({"group": own.column("group"), "part": own.column("part"), "scores": pa.array([s.tobytes() for s in split], pa.binary())})

    def add_up(own: pa.Table, scored: pa.Table) -> pa.Table:
        words = own.column("words").combine_chunks().flatten()
        scores = np.frombuffer(b"".join(scored.sort_by("group").column("scores").to_pylist()), np.float32)  # as _grouped orders them
        events, edges = _events(words)
        first = np.log10(after_one.value[0, events[edges[:-1]] & np.uint64(511)])
        return pa.table({"word": words, "score": first + np.bincount(_grouped(words, groups)[1], weights=scores, minlength=len(words))})

    learned = _lists(seen).withColumn("part", F.lit(None).cast("string"))
    scored = learned.unionByName(asked).mapInArrow(deal, "group long, part string, events binary").groupBy("group").applyInArrow(rate, "group long, part string, scores binary")
    return asked.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(add_up, "word binary, score double")


def language_model_scores(documents: DataFrame, is_held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are lower-cased words between white space, then one end of text; a null text is
    the end alone.  The model learns from rows where ``is_held_out`` is false.  ``score`` is the
    log10 probability of the text, each token's after those before it.  Words that were seen, and
    the end, give up a part of a count each, which unseen words share by their spelling.
    ``base_score`` is that of word counts with a half added.
    """
    rows = spread(own_columns(documents, "doc_id", "text")).select("doc_id", "text", F.coalesce(is_held_out, F.lit(False)).alias("held_out"))
    chunks = saved(_chunks(rows), "chunks")
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "e")).select("chunk", "at", F.col("e.words").alias("word"), "e.counts")
    vocabulary = saved(entries.groupBy("word").agg(F.sum("counts").alias("n")), "vocabulary")
    is_word = F.length("word") > 0
    seen, unseen = vocabulary.where(is_word & (F.col("n") > 0)), vocabulary.where(is_word & (F.col("n") == 0))
    tokens, distinct = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    one, two = (F.count(F.when(F.col("n") == k, 1)) for k in (1, 2))
    kinds, one, two, symbols = seen.agg(F.count("*"), one, two, F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()
    less = (one + 1) / (one + 2 * two + 2)

    rated = vocabulary.where(~is_word | (F.col("n") > 0)).withColumn("spelling", F.lit(0.0)).unionByName(spelled(seen, unseen, symbols).select("word", F.lit(0).alias("n"), F.col("score").alias("spelling")))

    def pack(words: pa.Table) -> pa.Table:
        words = words.sort_by("at")
        numbers = [_packed(words.column(c).to_numpy().astype(kind)) for c, kind in (("n", np.int64), ("spelling", np.float64))]
        return pa.table({"part": [words.column("chunk")[0].as_py()] * 2, "step": pa.array([0, 1], pa.int32()), "nth": pa.array([0, 0], pa.int32()), "numbers": pa.array(numbers, pa.binary())})

    answers = saved(entries.select("chunk", "at", "word").join(rated, "word").drop("word").groupBy("chunk").applyInArrow(pack, ANSWERS), "words")
    texts = chunks.select("chunk", "doc_ids", "held_out", "sizes", "places", "words")
    groups = (chunks.select(F.sum(F.length("places"))).first()[0] or 0) // (4 * 10 * GROUPED) + 1

    def scored(chunk: pa.Table, answers: pa.Table):
        found = {}
        for r in answers.sort_by([("step", "ascending"), ("nth", "ascending")]).to_pylist():
            found.setdefault(r["step"], []).append(_unpacked(r["numbers"], np.float64 if r["step"] == 1 else np.int64))
        found = {step: np.concatenate(v) for step, v in found.items()}
        n, spelling = found.pop(0), found.pop(1)
        sizes, held, words = (chunk.column(c).combine_chunks().flatten() for c in ("sizes", "held_out", "words"))
        own = _Tokens.of(chunk.column("places")[0].as_py(), sizes.to_numpy(), held.to_numpy(zero_copy_only=False), words)
        start = np.append(n, n[-1])  # as many starts as ends
        is_end = np.arange(len(start)) == len(n) - 1
        chance = np.where(start > 0, start - less, less * (kinds + 1)) / (tokens + 1)
        chance[is_end] = (n[-1] + 1 - less) / (tokens + 1)
        return own, n, spelling, *own.chances(start, chance, found)

    def ask(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _asked_rows(chunk.column("chunk")[0].as_py(), scored(chunk, answers)[-1], groups)

    def add_up(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        own, n, spelling, chance, _ = scored(chunk, answers)
        total = lambda of_words: np.add.reduceat(np.append(of_words, 0)[own.at], own.starts)
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": chunk.column("doc_ids").combine_chunks().flatten(), "held_out": chunk.column("held_out").combine_chunks().flatten(), "n_tokens": total(np.ones(len(n), np.int64)),
            "n_known": total((n > 0).astype(np.int64)), "base_score": total(base), "score": total(spelling) + np.add.reduceat(np.where(own.nth > 0, np.log10(chance), 0), own.starts),
        })

    with shuffles_removed(documents.sparkSession):
        for _ in range(DEPTH + 1):
            asked = texts.groupBy("chunk").cogroup(answers.groupBy("part")).applyInArrow(ask, "part string, step int, nth int, keys binary, adds binary")
            answers = answers.unionByName(saved(_summed(asked), "runs"))
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scores = texts.groupBy("chunk").cogroup(answers.groupBy("part")).applyInArrow(add_up, result)
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))
