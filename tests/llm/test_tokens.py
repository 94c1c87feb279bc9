"""Packing and the token store: exact round trips."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridewatch.llm.packing import best_fit_plan, pack_documents
from ridewatch.llm.token_store import perfect_hash, read_documents, write_store, _groups, _slots
from ridewatch.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def ids(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}


#: Made up for the test: letters that change length in lower case, marks after letters, composed and decomposed forms.
ODD_TEXTS = [
    "", "  \n", "İ!! x", "e\u0301!! É, a\u0338=", "€!! 3.5%, l'été's 'S ²³!! Ⅷ. ١٢, ΑΣ. ΑΣ σ", "ǅ Ǆ, ß. ẞ!", "A\u030a. 한글! \u1112\u1161\u11ab.",
    "don't, DON'T!! it'sx 's x'!! y'.", "<|endoftext|>. a<b. ʰ! ª. ﬁ. K Ω", "<|ENDOFTEXT|>", "か\u3099か\u3099.", "word,*** word,%%% ---",
]


@pytest.mark.parametrize("remember", [5, 1_000_000])
def test_words_encode_as_in_their_text(tokenizer_file, remember):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file), WordEncoder(tokenizer_file, remember)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], *([t] for t in ODD_TEXTS)):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_fills_every_slot_once():
    histogram = {4096: 3, 3000: 7, 1096: 5, 1000: 22, 7: 900, 1: 13}
    slots, used = best_fit_plan(histogram, 4096), defaultdict(list)
    for length, low, high, sequence, offset in slots:
        for r in range(high - low + 1):
            used[sequence + r].append((offset, length))
    assert sum(map(len, used.values())) == sum(histogram.values())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(used) <= -(-sum(k * n for k, n in histogram.items()) // 4096) + 1


def test_packed_pieces_hold_all_ids(corpus, ids, tokenizer_file, no_documents):
    rows = pack_documents(corpus, tokenizer_file, capacity=512).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(ids[r.doc_id]) <= 512 or r.start == 512 * r.piece
    assert {k: sum((p[s] for s in sorted(p)), []) for k, p in pieces.items()} == ids
    assert all(sum(n for _, n in s) <= 512 and min(s)[0] == 0 for s in sequences.values())
    assert pack_documents(no_documents, tokenizer_file).count() == 0


def test_store_round_trip(spark, corpus, ids, tokenizer_file, scratch, no_documents):
    write_store(corpus, f"{scratch}/store", tokenizer_file, shard_bytes=30_000)
    asked = spark.createDataFrame([(k,) for k in [*ids, 999, None]], "doc_id long")
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_documents(asked, f"{scratch}/store").collect()}
    start, expected = 0, {}
    for k in sorted(ids):
        expected[k] = (start, ids[k])
        start += len(ids[k])
    assert got == expected
    write_store(no_documents, f"{scratch}/none", tokenizer_file)
    assert read_documents(asked, f"{scratch}/none").count() == 0


def test_perfect_hash_leaves_no_slot_over():
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, 3000)
    slots = _slots(keys, perfect_hash(keys)[_groups(keys, len(keys))], len(keys))
    assert sorted(slots) == list(range(3000))


def test_memory_of_words_is_bounded(tokenizer_file):
    encoder, held = WordEncoder(tokenizer_file, remember=200_000), []
    for i in range(20):
        encoder.encode([" ".join(f"w{i}x{j}." for j in range(500)).encode()])
        held.append(encoder.held)
    assert max(held) < 200_000 + 500 * 600 and sorted(held) != held  # one call's words at most beyond the bound


def test_blank_texts_and_repeated_words_keep_their_places(tokenizer_file):
    texts = ["", " \t", "  a cat, a cat,\n", "", "Cat", "Été été."]
    stated = Tokenizer.from_file(tokenizer_file)
    expected = [stated.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(tokenizer_file, remember=0)
    for some in (texts, texts[:2], texts):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode([t.encode() for t in some])] == expected[: len(some)]


def test_a_word_is_learned_once_whatever_stands_after_it(tokenizer_file):
    encoder = WordEncoder(tokenizer_file)
    encoder.encode([b"Owl, owl. owl!?", b"owl owl's. 7, --"])
    assert set(encoder._known) == {b"", b"owl", b",", b".", b"!?", b"owl's", b"7", b"--"}
