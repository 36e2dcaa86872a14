"""Periodic runs against a search that compares every word at every distance."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.llm import periodic_runs
from ridepulse.llm.texts import mixed


def plain_runs(words: list, exponent: int, shortest: int = 0) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - begin
            if end > begin and length >= max(shortest, exponent * period):
                run = words[begin : end + period]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((begin, length, period))
            begin = max(end, begin) + 1
    return sorted(found)


def codes(words: list[int]) -> np.ndarray:
    return mixed(np.array(words, dtype=np.uint64) + np.uint64(1))


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            for i in range(start, min(len(words), start + rng.randint(period, 8 * period))):
                words[i] = words[start + (i - start) % period]
        assert [tuple(r) for r in periodic_runs.find_runs(codes(words)).tolist()] == plain_runs(words, 3)


def test_words_in_the_order_of_even_and_odd_bit_counts_hold_no_run():
    assert not len(periodic_runs.find_runs(codes([i.bit_count() % 2 for i in range(1 << 14)])))


def test_long_run_in_a_long_text():
    words = [*range(5_000), *(list(range(7_000, 7_900)) * 40), *range(9_000, 12_000)]
    assert periodic_runs.find_runs(codes(words)).tolist() == [[5_000, 36_000, 900]]


def test_texts_keep_their_rows_and_lose_repeated_words(spark, odd_documents):
    extra = [(50, "x y x y x y x y z", "a"), (51, "no no no no no", "b"), (52, "no " * 6 + " no", None), (53, "a b c " * 30_000, "long")]
    docs = odd_documents.unionByName(spark.createDataFrame(extra, odd_documents.schema))
    rows = periodic_runs.with_runs(docs, name="spans").collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = (r.text or "").encode().split()
        if len(words) > 1000:
            assert [tuple(x) for x in r.spans.runs] == [(0, 90_000, 3)] and r.spans.collapsed == "a b c"
            continue
        runs = plain_runs(words, 4, shortest=6)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.spans.n_words, [tuple(x) for x in r.spans.runs]) == (len(words), runs)
        assert r.spans.collapsed.encode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_empty_table_and_low_exponents(spark, odd_documents):
    assert periodic_runs.with_runs(odd_documents.where(F.lit(False))).collect() == []
    with pytest.raises(ValueError):
        periodic_runs.with_runs(odd_documents, least_exponent=2)
