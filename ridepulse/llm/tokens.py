"""Token ids of whole texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ridepulse.llm.texts import LOWER, codes_of, places_of, slices

#: Words whose ids a worker keeps.
KEPT_WORDS = 500_000
_BYTES_AT_ONCE = 1 << 20

#: Space and line feed; other white space is left to the tokenizer.
_GAPS = np.isin(np.arange(256), [0x20, 0x0A])
#: A comma or full stop that ends a word after one of these letters is a word of its own.
_MARKS = np.isin(np.arange(256), [ord(","), ord(".")])
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Words of letters, digits and signs that lower-casing and splitting treat one by one.
_PLAIN = re.compile(r"(?:(?!<\|)[!-~¡-¬®-±´-¸º»¿-ſ‐-‧€])+")
#: How the vocabulary splits such words: English endings, runs of letters, single digits, runs of signs.
_SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Byte-level vocabularies write each byte as a printable character; these are the ones that aren't themselves.
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class WordTokens:
    """Encodes texts word by word and keeps the ids of words it has met.

    For lower-case byte-level vocabularies that drop white space and keep letters, digits and
    signs apart: there the ids of a text are those of its words, in order. Known words are a
    sorted table of word codes, each with its place in one long row of ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merges = self._tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self._codes = np.array([np.iinfo(np.uint64).max])  # ends the table
        self._first, self._count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit numbers; none for a null."""
        for _, data, offsets in slices(texts):
            if len(offsets) == 2:  # perhaps a very long text
                yield np.concatenate([self._encode(part, np.array([0, len(part)]))[0] for part in _parts(data)])
            else:
                ids, cuts = self._encode(data, offsets)
                yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of some texts, offsets of the texts in ids, with the end)."""
        raw = data.tobytes()
        start, end = places_of(data, offsets, _GAPS)
        marks = end[_MARKS[data[end - 1]] & _LETTERS[data[end - 2]] & (end - start > 1)] - 1
        start, end = (np.sort(np.concatenate([x, marks]), kind="stable") for x in (start, end))
        # Special tokens, which hold "<|", are the only words whose case matters.
        codes, first, word = np.unique(
            codes_of(data, start, end, None if b"<|" in raw else LOWER), return_index=True, return_inverse=True
        )
        if len(self._codes) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._codes, codes)
        new = np.flatnonzero(self._codes[at] != codes)
        self._learn(at[new], codes[new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        known = np.searchsorted(self._codes, codes)[word]
        count = self._count[known]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(self._first[known] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]

    def _learn(self, at: np.ndarray, codes: np.ndarray, words: list[str]) -> None:
        """Add words at their places in the table, in the order of their codes."""
        found = [self._ids_of(w) for w in words]
        count = np.array([len(f) for f in found], np.int64)
        self._first = np.insert(self._first, at, len(self._ids) + np.cumsum(count) - count)
        self._count = np.insert(self._count, at, count)
        self._codes = np.insert(self._codes, at, codes)
        self._ids = np.concatenate([self._ids, np.array([i for f in found for i in f], "<u4")])

    def _ids_of(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [t.id for t in self._merges(word.lower())]
        if not _PLAIN.fullmatch(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = []
        for part in _SPLIT.findall(word.lower()):
            signs = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids += [t.id for t in self._merges(signs)]
        return ids


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a worker, which its later tasks use again."""
    return WordTokens(path)


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in parts of about _BYTES_AT_ONCE that end before a space."""
    raw, at = data.tobytes(), 0
    while len(raw) - at > _BYTES_AT_ONCE and (end := raw.find(b" ", at + _BYTES_AT_ONCE)) >= 0:
        yield data[at:end]
        at = end
    yield data[at:]
