"""Benchmark passages in training texts, found with a suffix automaton of the test items.

The automaton holds every run of words of every item. A training text is read
word by word while the automaton tracks the longest run that ends there and
occurs in an item. Where it reaches the length limit, or covers a whole item
that is shorter than the limit, the words of the run are contaminated.

Items are dealt into groups of a bounded size. Tasks build a group's automaton and
store it as arrays, and a scan of the texts takes several of them at once.

Most words of a corpus are in no item, and a stretch of known words shorter than
every window can't hold one, so only longer stretches reach the automaton.
"""

from __future__ import annotations

import pickle
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.groups import bounds, map_groups
from ridepulse.llm.texts import LOWER, slices, texts_as_bytes, values, word_codes, written

#: ASCII characters other than letters and digits.
NOT_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_AS_BLANKS = bytes(32 if NOT_WORDS[b] else int(LOWER[b]) for b in range(256))
#: Words of the items that share an automaton, about: some 60 MB while it is built and 6 MB as arrays.
AUTOMATON_WORDS = 100_000
#: Automata that a worker holds at once; more are taken in several passes.
AUTOMATA_AT_ONCE = 8
#: Most words of an item that stay together; parts of longer ones overlap, so that each window is in one.
PART_WORDS = 10_000


class Automaton:
    """Suffix automaton of several word sequences, with the items below each window."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int):
        self.window = window
        self.words = np.unique(np.concatenate([codes for _, codes in items] or [np.zeros(0, np.uint64)]))
        self.shortest = min([window, *(len(codes) for _, codes in items)])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        runs = [np.searchsorted(self.words, codes).tolist() for _, codes in items]
        for run in runs:
            last = 0
            for word in run:
                last = self._grow(last, word)
        #: Items that hold a window, by the window's state and length.
        self.items: dict[tuple[int, int], list[int]] = {}
        for i, run in enumerate(runs):
            need, state = min(window, len(run)), 0
            for n, word in enumerate(run, 1):
                state = self.next[state][word]
                if n >= need:
                    top = state
                    while self.size[self.link[top]] >= need:
                        top = self.link[top]
                    self._note(top, need, i)

    def _note(self, state: int, need: int, item: int) -> None:
        known = self.items.setdefault((state, need), [])
        if not known or known[-1] != item:
            known.append(item)

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of ``state``'s longest run and ``word``; split off where longer runs share it."""
        old = self.next[state][word]
        if self.size[old] == self.size[state] + 1:
            return old
        new = self._state(self.size[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _grow(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


def _numbers(values: Iterable[int]) -> array:
    return array("i", values)


def _starts(sizes: Iterable[int]) -> array:
    """Where each of several lists begins once they are joined, and the end."""
    return _numbers(accumulate(sizes, initial=0))


class Scanner:
    """An automaton as arrays, for reading texts.

    A holder is a state in which windows end; each state knows the first holder among itself and its suffixes.
    """

    def __init__(self, names: list[str], automaton: Automaton):
        self.names, self.known, self.shortest = names, automaton.words, automaton.shortest
        steps = [sorted(step.items()) for step in automaton.next]
        self.first = _starts(map(len, steps))
        self.word, self.to = (_numbers(s[i] for step in steps for s in step) for i in (0, 1))
        self.link, self.size = _numbers(automaton.link), _numbers(automaton.size)
        windows = sorted(automaton.items.items())
        own: dict[int, int] = {}  # the windows that end in a state
        for (state, _), _ in windows:
            own[state] = own.get(state, 0) + 1
        numbers = {state: n for n, state in enumerate(own, 1)}
        self.holder = _numbers([0]) * len(automaton.size)
        self.shorter = _numbers([0]) * (len(own) + 1)
        for state in sorted(range(1, len(automaton.size)), key=automaton.size.__getitem__):  # suffixes come first
            below = self.holder[automaton.link[state]]
            self.holder[state] = numbers.get(state, below)
            if state in numbers:
                self.shorter[numbers[state]] = below
        self.windows = _starts([0, *own.values()])
        self.need = _numbers(need for (_, need), _ in windows)
        self.items_from = _starts(len(items) for _, items in windows)
        self.items = _numbers(i for _, items in windows for i in items)

    def scan(self, codes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of contaminated words of a text, in order, and the names of the items found."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        if len(codes) < self.shortest:
            return spans, set()
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        change = np.diff(np.concatenate([[False], self.known[at] == codes, [False]]).astype(np.int8))
        begins, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        first, words = self.first, self.word
        for i in np.flatnonzero(ends - begins >= self.shortest):
            begin = int(begins[i])
            state = length = 0
            for place, word in enumerate(at[begin : ends[i]].tolist(), begin + 1):
                # Every known word follows the empty run, so this ends there at the latest.
                while (step := bisect_left(words, word, first[state], first[state + 1])) == first[state + 1] or words[step] != word:
                    state = self.link[state]
                    length = self.size[state]
                state, length = self.to[step], length + 1
                if length < self.shortest:
                    continue
                holder = self.holder[state]
                while holder:
                    for window in range(self.windows[holder], self.windows[holder + 1]):
                        if self.need[window] <= length:
                            found.update(self.items[self.items_from[window] : self.items_from[window + 1]])
                            spans.append((place - self.need[window], place))
                    holder = self.shorter[holder]
        return _merged(spans), {self.names[i] for i in found}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _codes(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(texts):
        codes, cuts = word_codes(data, offsets, NOT_WORDS, LOWER)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield codes[a:b]


def _parts(window: int):
    """Word codes of each item, in parts."""
    size = max(PART_WORDS, 2 * window)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, codes in zip(values(batch["item"]), _codes(batch["text"])):
                starts = range(0, max(1, len(codes) - window + 1), size - window + 1) if len(codes) else ()
                own = [codes[i : i + size].tobytes() for i in starts]
                yield pa.RecordBatch.from_pydict({"item": pa.array([item] * len(own), pa.string()), "codes": pa.array(own, pa.binary())})

    return parts


def _built(window: int):
    """The automaton of a group of items."""

    def build(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cuts = bounds(batch["group"].to_numpy())
        for begin, end in zip(cuts[:-1], cuts[1:]):
            own = batch.slice(begin, end - begin)
            items = [np.frombuffer(codes, np.uint64) for codes in values(own["codes"])]
            scanner = Scanner(own["item"].to_pylist(), Automaton(list(enumerate(items)), window))
            yield pa.RecordBatch.from_pydict({"scanner": pa.array([pickle.dumps(scanner)], pa.binary())})

    return build


def _scanners(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[list[Scanner]]:
    """Scanners for the items, as many at a time as a worker holds; at least one list, which may be empty."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"), F.col(text).alias("text"))
    parts = written(items.mapInArrow(_parts(window), "item string, codes binary").distinct(), "benchmark_items")
    words = parts.agg(F.sum(F.octet_length("codes") / 8)).first()[0] or 0
    group = F.pmod(F.xxhash64("item", "codes"), F.lit(int(words // AUTOMATON_WORDS) + 1)).alias("group")
    built = written(map_groups(parts.select(group, "item", "codes"), "group", _built(window), "scanner binary"), "automata")
    some: list[Scanner] = []
    for row in built.toLocalIterator():
        if len(some) == AUTOMATA_AT_ONCE:
            yield some
            some = []
        some.append(pickle.loads(row.scanner))
    yield some


_PASSAGES = "struct<n_words: long, spans: array<struct<begin: int, end: int>>, items: array<string>>"


def _scan(shared):
    """Adds what some automata find to what earlier ones found."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct({"begin": pa.int32(), "end": pa.int32()})
        kind = pa.struct({"n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())})
        for texts, before in batches:
            rows = []
            for codes, old in zip(_codes(texts), before.to_pylist()):
                spans = [(s["begin"], s["end"]) for s in old["spans"]] if old else []
                items = set(old["items"]) if old else set()
                for scanner in shared.value:
                    more, hits = scanner.scan(codes)
                    spans += more
                    items |= hits
                spans = _merged(spans)
                rows.append({"n_words": len(codes), "spans": [{"begin": a, "end": b} for a, b in spans], "items": sorted(items)})
            yield pa.array(rows, kind)

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``passages``: n_words, spans (ranges of contaminated words) and items (ids as text, sorted).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A
    passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    Null texts and items have no words; items without words are never found. Repeated items
    and ids count once. A column named ``passages`` is replaced.
    """
    context, found, before = docs.sparkSession.sparkContext, docs.drop("passages"), None
    for scanners in _scanners(benchmark, item_id, item_text, window):
        if before is not None:  # few automata at a time in a worker's memory
            found = written(found, "passages")
        shared = context.broadcast(scanners)
        before = F.lit(None).cast(_PASSAGES) if before is None else F.col("passages")
        # Marked as not deterministic, a scan isn't repeated for each later use of its result.
        scan = F.arrow_udf(_scan(shared), _PASSAGES).asNondeterministic()
        found = found.withColumn("passages", scan(F.col(text), before))
    return found


def _remove(text: bytes, spans: list[dict]) -> str:
    """The text without the characters from the first to the last word of each span."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~NOT_WORDS[data], [False]]).astype(np.int8)
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : starts[span["begin"]]])
        at = int(ends[span["end"] - 1])
    return b"".join([*parts, text[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **named) -> DataFrame:
    """``docs`` with benchmark passages cut out of the text; a text that holds none is unchanged.

    A document that has no other word than those of passages goes. Takes the arguments of
    :func:`find_passages`.
    """
    found = find_passages(docs, benchmark, text, **named)
    hit = F.size("passages.spans") > 0
    whole = (F.size("passages.spans") == 1) & (
        F.element_at("passages.spans", 1)["end"] - F.element_at("passages.spans", 1)["begin"] == F.col("passages.n_words")
    )

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [_remove(t, s) if s else t.decode() for t, s in zip(texts_as_bytes(texts), spans.to_pylist())], pa.string()
        )

    clean = F.when(hit, F.arrow_udf(cut, "string")(F.col(text), F.col("passages.spans"))).otherwise(F.col(text))
    return found.where(~F.coalesce(hit & whole, F.lit(False))).withColumn(text, clean).select(*docs.columns)
