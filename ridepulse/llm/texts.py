"""Words and word codes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes outside a separator set. Its code is a 64-bit
polynomial hash of its bytes, so runs of equal words can be compared as runs of
equal numbers without building a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridepulse.sources.workspace import new_run_dir

#: Texts are taken in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18
_VALUES_AT_ONCE = 256
#: Size of the batches in which Spark hands rows to Python; its own default is 64 MB.
BATCH_SIZE = "1m"
#: Bytes of rows that a task holds while it writes them; Parquet's own default is 128 MB.
WRITTEN_AT_ONCE = 16 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F

#: Space, tab, line feed, vertical tab, form feed and carriage return: what bytes.split() splits on.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z become a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def use_small_batches(spark: SparkSession) -> None:
    """Bound what workers hold of long texts, from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared store and read it back.

    Costly columns are then computed once, and a lost executor costs a reread only.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", WRITTEN_AT_ONCE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def values(column: pa.Array) -> Iterator:
    """The values of a column as Python objects, few at a time, so that a batch isn't held twice."""
    for i in range(0, len(column), _VALUES_AT_ONCE):
        yield from column.slice(i, _VALUES_AT_ONCE).to_pylist()


def texts_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return values(texts.cast(pa.large_binary()).fill_null(b""))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets of its texts with the end) per slice, without copying."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield first, content[part[0] : part[-1]], part - part[0]
        first = last


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to size-1 of an odd base and of its inverse, modulo 2**64."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        factors = np.full(size, b, dtype=np.uint64)
        factors[:1] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _table(base: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, max(SLICE_BYTES, 1 << max(needed, 1).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def places_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of one slice."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[offsets < len(data)]
    first[begins] = inside[begins]
    ends = offsets[offsets > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def codes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Code of each word, given the places of the words.

    ``fold`` maps bytes before hashing, for example A-Z to a-z.
    """
    powers, inverse = _table(_BYTE_BASE, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    values = (data if fold is None else fold[data]).astype(np.uint64)
    values += np.uint64(1)
    values *= powers[: len(data)]
    np.cumsum(values, out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


def word_codes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS, fold: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(code of each word, offsets of the texts in words, with the end) of one slice."""
    start, end = places_of(data, offsets, separators)
    return codes_of(data, start, end, fold), np.searchsorted(start, offsets)


def gram_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Code of the ``length`` words that start at each word, for every start that has as many."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _table(_WORD_BASE, len(codes))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=total[1:])
    return mixed((total[length:] - total[:n]) * inverse[:n])
