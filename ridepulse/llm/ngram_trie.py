"""Counts of word sequences in a compact trie whose levels are flat arrays.

Rising numbers are kept by the method of Elias and Fano: of each number the low bytes
stand in an array, and the high part is given by a bit string in which every number is a one
and every step of the high part a zero.

A level holds sequences of one length. Its contexts, all words but the last, are such
rising numbers, and so are the pointers to where each context's successors begin. Successors
are numbered on from the last one of the context before, which keeps them rising; a word is
looked for relative to that, among its context's successors only. Each sequence has one byte,
its place in a code book of up to 256 counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bits of a sequence's key that tell the last word; the bits above tell the context.
WORD_BITS = 24
_CODES = 256


class Rising:
    """Strictly or weakly rising unsigned numbers, without decoding them all."""

    def __init__(self, low: np.ndarray, steps: np.ndarray, size: int):
        self.low, self.steps, self.size = low, steps, size
        self.low_bytes = len(low) // size if size else 0
        bits = np.unpackbits(steps, bitorder="little")
        ends = np.flatnonzero(bits == 0)
        # Numbers whose high part is h have the places starts[h] to starts[h + 1] - 1.
        self.starts = np.concatenate([[0], np.minimum(ends - np.arange(len(ends)), size)])

    @staticmethod
    def arrays(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(low bytes, high parts as bits) of ``numbers``."""
        if not len(numbers):
            return np.zeros(0, np.uint8), np.zeros(0, np.uint8)
        spare = max(int(numbers[-1]) // len(numbers), 1).bit_length() - 1
        low_bytes = min(-(-spare // 8), 7)
        high = (numbers >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(len(numbers) + int(high[-1]) + 1, np.uint8)
        bits[high + np.arange(len(numbers))] = 1
        low = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
        return np.ascontiguousarray(low).reshape(-1), np.packbits(bits, bitorder="little")

    def _low(self, places: np.ndarray) -> np.ndarray:
        low = np.zeros(len(places), np.uint64)
        for b in range(self.low_bytes):
            low |= self.low[places * self.low_bytes + b].astype(np.uint64) << np.uint64(8 * b)
        return low

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        high = np.searchsorted(self.starts, places, side="right") - 1
        return (high.astype(np.uint64) << np.uint64(8 * self.low_bytes)) | self._low(places)

    def place_of(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each of ``numbers``, or -1."""
        if not self.size:
            return np.full(len(numbers), -1)
        high = np.minimum(numbers >> np.uint64(8 * self.low_bytes), np.uint64(len(self.starts) - 2)).astype(np.int64)
        begin, end = self.starts[high], self.starts[high + 1]
        last, wanted = end, numbers & np.uint64((1 << 8 * self.low_bytes) - 1)
        while (open_ := begin < end).any():
            middle = (begin + end) // 2
            less = open_ & (self._low(np.minimum(middle, self.size - 1)) < wanted)
            begin = np.where(less, middle + 1, begin)
            end = np.where(open_ & ~less, middle, end)
        place = np.minimum(begin, self.size - 1)
        return np.where((begin < last) & (self.at(place) == numbers), place, -1)


class Words:
    """Exact counts of single words, by the 64-bit codes of the words."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.size = int(arrays["size"][0])
        self.codes = Rising(arrays["codes.low"], arrays["codes.steps"], self.size)
        self.sums = Rising(arrays["sums.low"], arrays["sums.steps"], self.size + 1)

    @staticmethod
    def arrays(codes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Arrays of a level of distinct, sorted ``codes``."""
        sums = np.concatenate([[0], np.cumsum(counts)]).astype(np.uint64)
        return {"size": np.array([len(codes)])} | _named("codes", codes) | _named("sums", sums)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Count of each word; 0 where it isn't known."""
        place = self.codes.place_of(codes)
        known = np.maximum(place, 0)
        return np.where(place >= 0, self.sums.at(known + 1) - self.sums.at(known) if self.size else 0, 0).astype(np.int64)


class Sequences:
    """Quantised counts of sequences of two or more words, by keys of context and last word."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        contexts, self.size = (int(x) for x in arrays["size"])
        self.contexts = Rising(arrays["contexts.low"], arrays["contexts.steps"], contexts)
        self.pointers = Rising(arrays["pointers.low"], arrays["pointers.steps"], contexts + 1)
        self.successors = Rising(arrays["successors.low"], arrays["successors.steps"], self.size)
        self.book, self.places = arrays["book"], arrays["places"]

    @staticmethod
    def arrays(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Arrays of a level of distinct, sorted ``keys``."""
        context, word = keys >> np.uint64(WORD_BITS), keys & np.uint64((1 << WORD_BITS) - 1)
        new = np.ones(len(keys), bool)
        new[1:] = context[1:] != context[:-1]
        pointers = np.append(np.flatnonzero(new), len(keys))
        # Each context's successors go on from the last one of the context before.
        spans = word[pointers[1:] - 1] + np.uint64(1)
        base = np.cumsum(spans, dtype=np.uint64) - spans
        book = np.unique(counts)
        if len(book) > _CODES:
            book = np.unique(np.geomspace(book[0], book[-1], _CODES).round())
        middles = (book[1:] + book[:-1]) / 2
        return (
            {"size": np.array([len(pointers) - 1, len(keys)]), "book": book.astype(np.int64)}
            | {"places": np.searchsorted(middles, counts, side="right").astype(np.uint8)}
            | _named("contexts", context[new]) | _named("pointers", pointers.astype(np.uint64))
            | _named("successors", np.repeat(base, np.diff(pointers)) + word)
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Count of each sequence as the code book gives it; 0 where it isn't known."""
        out = np.zeros(len(keys), np.int64)
        context = self.contexts.place_of(keys >> np.uint64(WORD_BITS))
        asked = np.flatnonzero(context >= 0)
        if not len(asked):
            return out
        begin, end = (self.pointers.at(context[asked] + i).astype(np.int64) for i in (0, 1))
        base = np.where(begin > 0, self.successors.at(np.maximum(begin - 1, 0)) + np.uint64(1), np.uint64(0))
        place = self.successors.place_of(base + (keys[asked] & np.uint64((1 << WORD_BITS) - 1)))
        own = (place >= begin) & (place < end)
        out[asked[own]] = self.book[self.places[place[own]]]
        return out


def _named(name: str, numbers: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip((f"{name}.low", f"{name}.steps"), Rising.arrays(numbers)))


def to_bytes(levels: list[dict[str, np.ndarray]]) -> pa.Buffer:
    """All levels as one Arrow file, a column for each array."""
    columns = {f"{i}.{name}": a for i, level in enumerate(levels) for name, a in level.items()}
    batch = pa.record_batch({name: pa.array([a.tobytes()], pa.large_binary()) for name, a in columns.items()})
    out = pa.BufferOutputStream()
    with pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue()


def from_file(source: pa.NativeFile) -> list[Words | Sequences]:
    """The levels of a file; the arrays of a memory-mapped one stay in the file."""
    batch = pa.ipc.open_file(source).get_batch(0)
    levels: dict[int, dict[str, np.ndarray]] = {}
    for column in batch.schema.names:
        level, name = column.split(".", 1)
        kind = np.int64 if name in ("size", "book") else np.uint8
        levels.setdefault(int(level), {})[name] = np.frombuffer(batch[column][0].as_buffer(), kind)
    return [(Sequences if i else Words)(levels[i]) for i in sorted(levels)]
