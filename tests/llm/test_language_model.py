"""The trie against dictionaries, and scores against a plain model that holds all counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridepulse.llm import language_model, ngram_trie


def test_rising_numbers_are_found_at_their_places():
    rng = np.random.default_rng(1)
    for _ in range(300):
        top = 1 << int(rng.integers(1, 64))
        numbers = np.unique(rng.integers(0, top, int(rng.integers(0, 60)), dtype=np.uint64))
        coded = ngram_trie.Rising(*ngram_trie.Rising.arrays(numbers), len(numbers))
        asked = np.concatenate([numbers, numbers + np.uint64(1), rng.integers(0, top, 20, dtype=np.uint64)])
        places = {int(n): i for i, n in enumerate(numbers)}
        assert coded.place_of(asked).tolist() == [places.get(int(n), -1) for n in asked]
        if len(numbers):
            assert (coded.at(np.arange(len(numbers))) == numbers).all()


def test_levels_give_back_their_counts():
    rng = np.random.default_rng(2)

    def keys(n: int) -> np.ndarray:
        return (rng.integers(0, 12, n, dtype=np.uint64) << np.uint64(ngram_trie.WORD_BITS)) | rng.integers(0, 9, n, dtype=np.uint64)

    for _ in range(200):
        words, pairs = np.unique(keys(30)), np.unique(keys(int(rng.integers(0, 80))))
        counts, pair_counts = rng.integers(1, 1 << 40, len(words)), rng.integers(1, 1000, len(pairs))
        levels = [ngram_trie.Words.arrays(words, counts), ngram_trie.Sequences.arrays(pairs, pair_counts)]
        read = ngram_trie.from_file(pa.BufferReader(ngram_trie.to_bytes(levels)))
        asked = keys(60)
        for level, known in zip(read, (dict(zip(words.tolist(), counts.tolist())), dict(zip(pairs.tolist(), pair_counts.tolist())))):
            assert level.counts(asked).tolist() == [known.get(int(k), 0) for k in asked]


def test_many_different_counts_are_rounded_a_little():
    counts = np.arange(1, 200_000) ** 2
    level = ngram_trie.Sequences.arrays(np.arange(len(counts), dtype=np.uint64), counts)
    read = ngram_trie.from_file(pa.BufferReader(ngram_trie.to_bytes([ngram_trie.Words.arrays(np.zeros(0, np.uint64), np.zeros(0, int)), level])))
    found = read[1].counts(np.arange(len(counts), dtype=np.uint64))
    assert np.abs(found / counts - 1).max() < 0.1 and (found[:3] == counts[:3]).all()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_those_of_a_plain_model(odd_documents, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", 200)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 500)
    scored, _ = language_model.score_texts(odd_documents.repartition(3), trained=F.col("doc_id") % 5 != 1, order=order)
    texts = [(r.doc_id, [*re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").encode().split(), None]) for r in odd_documents.collect()]
    counts = Counter()
    for doc_id, words in texts:
        if doc_id is not None and doc_id % 5 != 1:
            padded = [""] * (order - 1) + words
            for n in range(1, order + 1):
                counts.update(tuple(padded[i - n + 1 : i + 1]) for i in range(order - 1, len(padded)))
                counts[("",) * n] += n < order
    single = {k[0]: n for k, n in counts.items() if len(k) == 1 and k != ("",)}
    total, distinct, weight = sum(single.values()), len(single), language_model.SHORTER
    wanted = []
    for doc_id, words in texts:
        padded, base, score = [""] * (order - 1) + words, 0.0, 0.0
        for i in range(order - 1, len(padded)):
            p = (single.get(padded[i], 0) + 1) / (total + distinct + 1)
            base += math.log10(p)
            for n in range(2, order + 1):
                p = (counts[tuple(padded[i - n + 1 : i + 1])] + weight * p) / (counts[tuple(padded[i - n + 1 : i])] + weight)
            score += math.log10(p)
        wanted.append((doc_id, len(words), sum(w in single for w in words), total, base, score))
    rows = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in scored.collect()]

    def by_value(r):
        return (r[0] is not None, r[0] or 0, round(r[4], 6))

    for found, plain in zip(sorted(rows, key=by_value), sorted(wanted, key=by_value), strict=True):
        assert found[:4] == plain[:4] and found[4:] == pytest.approx(plain[4:], rel=1e-9)


def test_nothing_learnt_and_nothing_to_score(odd_documents):
    scored, _ = language_model.score_texts(odd_documents, trained=F.lit(False))
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == 0 for r in scored.collect())
    scored, _ = language_model.score_texts(odd_documents.where(F.lit(False)), trained=F.lit(True))
    assert scored.collect() == []
