"""Runs of words that repeat with a fixed period, found while the words go by.

Blocks of b = 1, 2, 4, 8 ... words are completed one after another. Each completed
block is a catcher: it watches for its own words to come again b to 2b - 1 words
after its start. Two windows of b words then tell whether a square, the same words
twice in a row, begins with the block. A run of period q that holds its period three
times begins such a square at some block of b words, b <= q < 2b, so none is
missed. Squares of one period in neighbouring blocks are parts of one run.

A slice of texts is taken through one size of block at a time, so the cost is that of
a few numpy operations for each doubling of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridepulse.llm.texts import mixed, slices, word_codes

_TEXTS_AT_ONCE = 512

_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(_RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
)


def _squares(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of each square that begins with a block and has a period of ``size`` to 2 ``size`` - 1.

    ``windows`` holds a code of the ``size`` words from each word on.
    """
    blocks = -(-len(windows) // size)
    if blocks < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = windows
    if len(windows) < blocks * size:
        padded = np.zeros(blocks * size, np.uint64)
        padded[: len(windows)] = windows
    rows = padded.reshape(blocks, size)
    block, beyond = np.nonzero(rows[1:] == rows[:-1, :1])
    start, period = block * size, size + beyond
    inside = start + 2 * period - size < len(windows)
    start, period = start[inside], period[inside]
    same = windows[start + period - size] == windows[start + 2 * period - size]
    return start[same], period[same]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, length, period) of every maximal run that holds its smallest period three times or more.

    ``words`` are numbers, equal where the words are. ``longest`` bounds the length of a run.
    Rows are sorted by start and period.
    """
    found: list[tuple[int, int, int]] = []
    windows, size, reach = words, 1, None
    while 3 * size <= min(len(words), longest or len(words)):
        start, period = _squares(windows, size)
        if len(start) and reach is not None:
            # Inside a run of a smaller period, a square only repeats that period.
            new = reach[start] < start + 2 * period
            start, period = start[new], period[new]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.ones(len(start), bool)
            first[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
            last = np.roll(first, -1)
            level = [_widened(words, *run, size) for run in zip(start[first].tolist(), start[last].tolist(), period[first].tolist())]
            level = [(b, e - b, q) for b, e, q in level if e - b >= 3 * q]
            found += level
            reach = np.zeros(len(words), np.int64) if reach is None else reach
            for begin, length, _ in level:
                reach[begin] = max(reach[begin], begin + length)
            reach = np.maximum.accumulate(reach)
        if len(windows) <= size:
            break
        windows = mixed(windows[:-size] * np.uint64(0x9E3779B97F4A7C15) + mixed(windows[size:]))
        size *= 2
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def _widened(words: np.ndarray, first: int, last: int, period: int, size: int) -> tuple[int, int, int]:
    """(start, end, period) of the run around the squares that begin at ``first`` to ``last``."""
    low = max(first - size, 0)
    differs = np.flatnonzero(words[low:first] != words[low + period : first + period])
    begin = low + int(differs[-1]) + 1 if len(differs) else low
    end = last + 2 * period
    high = min(end + size, len(words))
    differs = np.flatnonzero(words[end:high] != words[end - period : high - period])
    return begin, end + int(differs[0]) if len(differs) else high, period


def _runs_of_texts(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text of each run, runs counted from the start of their text) of one slice."""
    texts = len(offsets) - 1
    of_text = np.repeat(np.arange(texts), np.diff(offsets))
    # One number of its own after each text keeps runs from crossing into the next.
    apart = np.empty(len(codes) + texts, np.uint64)
    apart[np.arange(len(codes)) + of_text] = codes
    apart[offsets[1:] + np.arange(texts)] = mixed(np.arange(1, texts + 1, dtype=np.uint64))
    runs = find_runs(apart, int(np.diff(offsets).max(initial=0)))
    text = np.searchsorted(offsets[1:] + np.arange(texts), runs[:, 0], side="right")
    runs[:, 0] -= offsets[text] + text
    return text, runs


def with_runs(docs: DataFrame, text: str = "text", name: str = "periodic", least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """``docs`` with a column ``name``: n_words, runs and collapsed.

    Words lie between blanks and count from 0. A run is a stretch of words with smallest
    period q that no neighbouring word extends; those of ``least_length`` words and
    ``least_exponent`` (3 or more) periods count, ordered by start and period. ``collapsed``
    are the words, joined by a space, without those that lie in a run after its first q words.

    A null or empty text has no words, no runs and an empty ``collapsed``. Every row is kept,
    repeated ones too. All other columns stay; one called ``name`` is replaced.
    """
    if least_exponent < 3:
        raise ValueError("least_exponent must be 3 or more")
    others = [c for c in docs.columns if c != name]
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(name, RESULT)])
    column = docs.columns.index(text)

    def of_batch(texts: pa.Array) -> pa.Array:
        n_words, all_runs, collapsed = [], [], []
        for first, data, offsets in slices(texts):
            codes, ends = word_codes(data, offsets)
            of_text, runs = _runs_of_texts(codes, ends)
            counted = runs[:, 1] >= np.maximum(least_length, least_exponent * runs[:, 2])
            of_text, runs = of_text[counted], runs[counted]
            bounds = np.searchsorted(of_text, np.arange(len(offsets)))
            raw = data.tobytes()
            for i in range(len(offsets) - 1):
                words, own = raw[offsets[i] : offsets[i + 1]].split(), runs[bounds[i] : bounds[i + 1]]
                n_words.append(len(words))
                all_runs.append([dict(zip(_RUN.names, run)) for run in own.tolist()])
                if len(own):
                    kept = np.ones(len(words), bool)
                    for start, length, period in own.tolist():
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [
                pa.array(n_words, pa.int64()),
                pa.array(all_runs, pa.list_(pa.struct([(n, pa.int64()) for n in _RUN.names]))),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            names=RESULT.names,
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                kept = [part.column(batch.schema.names.index(c)) for c in others]
                yield pa.RecordBatch.from_arrays([*kept, of_batch(part.column(column))], names=schema.names)

    return docs.mapInArrow(add, schema)

