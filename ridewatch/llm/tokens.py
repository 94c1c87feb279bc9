"""Token ids from a tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from ridewatch.llm.arrays import column_bytes, table_of

_MARKS = string.punctuation.encode()
_ENDS_STEM = table_of((string.ascii_letters + string.digits).encode())
#: Bytes that a word and its ids take beside their own: two objects and a place in the table.
_EACH = 100 + 2 * sys.getsizeof(b"")


def _stem(word: bytes) -> tuple[bytes, bytes]:
    """A lower-cased word without the ASCII punctuation at its end, and that punctuation.

    A word that may hold a special token, whose case matters, stays as it is.  So does one
    that has no letter or digit before the punctuation: the two could be one run of marks.
    """
    if b"<" in word:
        return word, b""
    word = word.lower()
    stem = word.rstrip(_MARKS)
    if len(stem) < len(word) and stem[-4:].decode(errors="ignore").lower()[-1:].isalnum():
        return stem, word[len(stem) :]
    return word, b""


def _without_marks(words: pa.Array) -> tuple[list[bytes], list[int], list[bytes]]:
    """Words without the punctuation after an ASCII letter or digit at their end, the places of those that had some, and it.

    So a word is learned once, whatever stands after it.  Other words stay whole.
    """
    data, offsets = column_bytes(words)
    starts, ends = offsets[:-1], offsets[1:]
    cut = starts + pc.binary_length(pc.ascii_rtrim(words, string.punctuation)).to_numpy()
    parts = (cut > starts) & (cut < ends) & ~pc.match_substring(words, "<").to_numpy(zero_copy_only=False)
    parts[parts] = _ENDS_STEM[data[cut[parts] - 1]]
    marked, raw = np.flatnonzero(parts), data.tobytes()
    stems = [raw[a:z] for a, z in zip(starts.tolist(), np.where(parts, cut, ends).tolist())]
    return stems, marked.tolist(), [raw[a:z] for a, z in zip(cut[marked].tolist(), ends[marked].tolist())]


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and parts letters from punctuation.

    For such a tokenizer the ids of a text are the ids of its words (split at ASCII
    white space) in a row, so a word that comes again costs one look-up.
    A call that finds over ``remember`` bytes in the memory of words keeps only those it needs.
    An encoder sent as a broadcast is one for each worker process, whatever number of tasks
    it runs.
    """

    def __init__(self, tokenizer_file: str, remember: int = 64_000_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._bare = Tokenizer.from_file(tokenizer_file)  # for words that are in normal form already
        self._bare.normalizer = normalizers.Sequence([])
        vocabulary = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}
        self._remember, self.held = remember, 0

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _learn(self, words: Iterable[bytes], ids: Iterable[bytes]) -> None:
        new = dict(zip(words, ids))
        self._known |= new
        self.held += _EACH * len(new) + sum(map(len, new)) + sum(map(len, new.values()))

    def _encode_alone(self, words: list[str]) -> None:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self._learn((w.encode() for w in words), (np.array(e.ids, "<u4").tobytes() for e in found))

    def _encode_together(self, groups: list[list[str]]) -> None:
        """Words of lower-case letters only, many in one text: each ends at the next id that closes a word."""
        for words, e in zip(groups, self._bare.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = 4 * (np.flatnonzero(self._closes[ids]) + 1)
            if len(ends) == len(words):
                ids, ends = ids.tobytes(), ends.tolist()
                self._learn((w.encode() for w in words), (ids[a:z] for a, z in zip([0, *ends], ends)))
            else:  # a letter to Python is none to the tokenizer, which parts its word
                self._encode_alone(words)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """For each UTF-8 text, its ids as little-endian unsigned 32-bit numbers."""
        split = pc.ascii_split_whitespace(pa.array([t if b"<" in t else t.lower() for t in texts], pa.binary()).cast(pa.string()))
        found = split.flatten().dictionary_encode()  # each different word is looked up once
        words, marked, marks = _without_marks(found.dictionary)
        different = {*words, *marks}
        if self.held > self._remember:  # what comes again now is likely to come again later
            before, self._known, self.held = self._known, {}, 0
            again = different.intersection(before)
            self._learn(again, [before[w] for w in again])
        self._known[b""] = b""
        self._encode_fresh(list(different.difference(self._known)))
        ids = [self._known[w] for w in words]
        for i, mark in zip(marked, marks):
            ids[i] += self._known[mark]

        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = found.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        first = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        joined = np.frombuffer(b"".join(ids), "<u4")[np.arange(ends[-1]) + np.repeat(first, sizes[at])].tobytes()
        edges = 4 * ends[split.offsets.to_numpy()]
        return [joined[a:z] for a, z in zip(edges[:-1], edges[1:])]

    def _encode_fresh(self, fresh: list[bytes]) -> None:
        parts = [(w, b"") if w.isalpha() and w.islower() else _stem(w) for w in fresh]
        stems = list(set(p for pair in parts for p in pair if p).difference(self._known))
        texts_of_stems = [w.decode() for w in stems]
        plain = [w for w in texts_of_stems if w.isalpha() and (w.isascii() or w == w.lower() and unicodedata.is_normalized("NFC", w))]
        self._encode_alone(list(set(texts_of_stems).difference(plain)))
        self._encode_together([plain[at : at + 256] for at in range(0, len(plain), 256)])
        joined = [(w, stem, mark) for w, (stem, mark) in zip(fresh, parts) if w != stem]
        self._learn([w for w, _, _ in joined], [self._known[stem] + self._known[mark] for _, stem, mark in joined])
