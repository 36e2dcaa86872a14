"""A character language model and a decoder for disguised words.

Toxic words are often written with look-alike signs, gaps or repeated letters.
Such a string is a noisy channel's output: each of its characters has a few
possible readings, which form a lattice. The decoder finds the reading that is
likeliest under a language model of letters, counted over the whole corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.texts import slices

#: Symbols of the model: 0 between words, 1-26 for a-z, 27 for any other letter.
SYMBOLS, OTHER = 28, 27
ORDER = 4

#: Letters that a sign may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "#": "h",
}
_GAPS = " .-_*~'"
# Costs of the channel, in nats.
_SIGN, _GAP, _DOUBLE, _AGAIN, _STARRED = 0.7, 0.3, 2.0, 0.1, 1.0
#: Readings that a decoder keeps, of strings up to _LONGEST characters. No word is longer, so only these have starred letters.
_STRINGS_KEPT, _LONGEST = 50_000, 40


def folded(text: str) -> str:
    """Lower case without accents."""
    text = text.lower()
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else OTHER if letter.isalpha() else 0


def _byte_symbols() -> tuple[np.ndarray, np.ndarray]:
    """Symbols of single bytes, and of bytes after the lead byte of accented Latin letters; -1: no symbol of its own."""
    one = np.array([_symbol(chr(b).lower()) if b < 128 else OTHER if b >= 0xC2 else -1 for b in range(256)], np.int8)
    one[0xC3] = -1
    accented = [_symbol(folded(bytes([0xC3, b]).decode())[:1]) if 0x80 <= b < 0xC0 else 0 for b in range(256)]
    return one, np.array(accented, np.int8)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one, accented = _byte_symbols()
    total = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch[0]):
            symbols = one[data]
            after = np.flatnonzero(data[:-1] == 0xC3) + 1
            symbols[after] = accented[data[after]]
            symbols = np.insert(symbols, offsets[1:-1], 0)  # texts don't run into each other
            symbols = symbols[symbols >= 0].astype(np.int32)
            symbols = np.concatenate([[0], symbols, [0]])
            symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
            if len(symbols) >= ORDER:
                grams = symbols[: len(symbols) - ORDER + 1]
                for i in range(1, ORDER):
                    grams = grams * SYMBOLS + symbols[i : len(symbols) - ORDER + 1 + i]
                total += np.bincount(grams, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"gram": seen.astype(np.int32), "n": total[seen]})


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Cost of each symbol after the three before it, in nats, from the texts of all ``docs``.

    Tasks send their counts of runs of four symbols, at most SYMBOLS**4 rows each.
    """
    counts = docs.select(text).mapInArrow(_grams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SYMBOLS**ORDER)
    seen[counts["gram"].to_numpy()] = counts["n"].to_numpy()
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):  # each order leans on the one below where it has seen little
        own = seen.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
        below = np.tile(chance.reshape(-1, SYMBOLS), (max(1, len(own) // max(1, chance.size // SYMBOLS)), 1))
        chance = (own + 5 * below) / (own.sum(axis=1, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32).reshape(-1)


class Decoder:
    """Restores words from their disguised spelling."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs.tolist()
        self._known = lru_cache(_STRINGS_KEPT)(self._likeliest)

    def read(self, disguised: str) -> list[str]:
        """The likeliest words behind a string, lower-case and without accents."""
        return self._known(disguised) if len(disguised) <= _LONGEST else self._likeliest(disguised)

    def _likeliest(self, disguised: str) -> list[str]:
        text, costs = folded(disguised) + "\n", self._costs
        lettered = any(map(str.isalpha, text))
        starred = {i for m in _STARS.finditer(text) for i in range(*m.span())} if len(text) <= _LONGEST + 1 else ()
        # Context of three symbols -> (cost, reading so far as a chain).
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        i, last = 0, ""
        while i < len(text):
            sign = text[i]
            if len(best) == 1 and (run := _ONE_READING.match(text, i)) and sign != last:
                [(context, (cost, chain))] = best.items()  # nothing to choose: costs don't matter
                for letter in run[0][-3:]:
                    context = (context * SYMBOLS + _symbol(letter)) % SYMBOLS**3
                best, i, last = {context: (cost, (run[0], chain))}, run.end(), run[0][-1]
                continue
            readings: list[tuple[str, int, float]] = []
            if sign.isalpha():
                readings.append((sign, _symbol(sign), 0.0))
                if sign == last:
                    long = text[i - 2 : i - 1] == sign or text[i + 1] == sign
                    readings.append(("", 0, _AGAIN if long else _DOUBLE))
            else:
                readings += [(c, _symbol(c), _SIGN) for c in LOOKS_LIKE.get(sign, "")]
                if i in starred:
                    readings += [(chr(96 + symbol), symbol, _STARRED) for symbol in range(1, OTHER)]
                if lettered or not readings:  # without any letter, the signs are the word
                    readings.append((" ", 0, 0.0))
                if sign in _GAPS:
                    readings.append(("", 0, _GAP))
            reached: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, chain) in best.items():
                for letter, symbol, extra in readings:
                    if letter == "" or letter == " " and context % SYMBOLS == 0:
                        to, total, path = context, cost + extra, chain
                    else:
                        gram = context * SYMBOLS + symbol
                        to, total, path = gram % SYMBOLS**3, cost + extra + costs[gram], (letter, chain)
                    if to not in reached or total < reached[to][0]:
                        reached[to] = (total, path)
            best, last = reached, sign
            i += 1
        chain, letters = min(best.values(), key=lambda r: r[0])[1], []
        while chain:
            letter, chain = chain
            letters.append(letter)
        return "".join(reversed(letters)).split()


#: Letters of which none is followed by itself.
_ONE_READING = re.compile(r"(?:([^\W\d_])(?!\1))+")
_WORD = re.compile(r"[^\W\d_]+")
_LOOKALIKES = re.escape("".join(LOOKS_LIKE))
#: A look-alike sign, a letter twice in a row, or a gap sign inside. Anything else has one reading.
_AMBIGUOUS = re.compile(rf"[{_LOOKALIKES}]|([^\W\d_])\1|[^\W_][.\-_*~']+[^\W_]")
#: One or two stars between letters; where letters stand one by one between stars, the stars are gaps.
_STARS = re.compile(r"(?<=[^\W_])(?<!\*[^\W_])\*{1,2}(?=[^\W_])(?![^\W_]\*)")
#: A word of three letters or more, all of them written as signs.
_SIGNS_ONLY = re.compile(rf"(?:[{_LOOKALIKES}][.\-_*~']*){{3,}}")
#: Three or more single letters or signs in a row, with any blanks between them and other signs around.
_SPACED = re.compile(rf"(?<!\S)[(\[\"']*[\w{_LOOKALIKES}](?:\s+[\w{_LOOKALIKES}]){{2,}}[^\w\s]*(?!\S)")
_AFTER_WORDS = "?.,;:%*&#)[]\"'"


def words_of(token: str, decoder: Decoder) -> list[str]:
    """The words of a string without white space, restored where it has several readings."""
    token = folded(token).rstrip(_AFTER_WORDS)
    words = _WORD.findall(token)
    disguised = _AMBIGUOUS.search(token) if words else _SIGNS_ONLY.fullmatch(token)
    return decoder.read(token) if disguised else words


def spaced_words(text: str, decoder: Decoder) -> Iterator[str]:
    """The words of a text that are written letter by letter, with blanks between the letters."""
    for letters in _SPACED.findall(text):
        yield from decoder.read(" ".join(letters.split()).rstrip(_AFTER_WORDS))
