"""Passages that occur more than once in a corpus, by prefix-partitioned suffix trees.

A passage of ``window`` words that occurs twice has the same words from any
point on, so its copies meet as suffixes that share a long prefix. Only chosen
suffixes are kept: in each window, the one whose first words have the smallest
hash, which is the same one in every copy. The search has three steps.

1. Count the prefixes of all chosen suffixes. A prefix that occurs once can't
   begin a repeat, and most do.
2. Deal the other suffixes, with the words around them, into groups of a size
   that fits in memory. Within a group, sorting the suffixes and taking the
   common prefix of neighbours gives the suffix tree as an array; its internal
   nodes that are deep enough, together with the words shared to their left,
   are the repeats.
3. Where one prefix alone would overfill a group, its suffixes are told apart by
   a longer prefix, the whole window. They are then the leaves of one node,
   which is counted and joined like any other key and never held in one task.

Which prefixes are repeated or crowded is passed to the tasks as bit maps of a
fixed size. A false hit there costs work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.groups import map_groups
from ridepulse.llm.texts import gram_codes, mixed, slices, texts_as_bytes, word_codes, written

#: Suffixes that a group should hold, and the most of one prefix.
GROUP_ROWS = 1 << 14
#: Bits of the maps of prefixes: 16 MB each.
MAP_BITS = 27
_ROWS_AT_ONCE = 1 << 16


def _sliding(values: np.ndarray, width: int, of) -> np.ndarray:
    """Smallest or largest of ``width`` values from each position on."""
    reach = 1
    while 2 * reach <= width:
        values = of(values[:-reach], values[reach:])
        reach *= 2
    return of(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _chosen(codes: np.ndarray, window: int, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen suffixes of one text: their first words and the code of their prefix.

    Among the first ``before + 1`` suffixes of every window, those with the smallest prefix code.
    """
    prefixes = gram_codes(codes, window - before)
    if len(prefixes) <= before:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _sliding(prefixes, before + 1, np.minimum)
    edge = np.zeros(before, np.uint64)
    best = _sliding(np.concatenate([edge, least, edge]), before + 1, np.maximum)
    at = np.flatnonzero(best == prefixes)
    return at, prefixes[at]


def _suffixes(texts: pa.Array, window: int, before: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, its word codes, first words and prefix codes of its chosen suffixes)."""
    for first, data, offsets in slices(texts):
        codes, cuts = word_codes(data, offsets)
        for i in np.flatnonzero(np.diff(cuts) >= window):
            own = codes[cuts[i] : cuts[i + 1]]
            yield (first + int(i), own, *_chosen(own, window, before))


def _counted(window: int, before: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for *_, p in _suffixes(batch[0], window, before)]
            if found:
                prefix, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"prefix": prefix.view(np.int64), "n": n})

    return prefixes


def _bit_map(prefixes: DataFrame) -> np.ndarray:
    """Bit map of the high bits of the prefixes; at most 2**MAP_BITS / 64 rows reach the driver."""
    place = F.shiftrightunsigned("prefix", 64 - MAP_BITS)
    words = prefixes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(prefix, {64 - MAP_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _in_map(bits: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    place = prefixes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _around(codes: np.ndarray, at: np.ndarray, window: int, before: int) -> dict[str, np.ndarray]:
    """The ``before`` words left of each suffix, nearest first, and those right of its prefix; 32 bits a word."""
    gap = np.zeros(before, np.uint64)
    padded = np.concatenate([gap, codes, gap]) >> np.uint64(32)
    steps = np.arange(before)
    left = padded[(at + before - 1)[:, None] - steps]
    right = padded[(at + window)[:, None] + steps]
    return {
        "around": np.concatenate([left, right], axis=1).astype(np.uint32),
        "left": np.minimum(at, before),
        "right": np.minimum(len(codes) - at - (window - before), before),
    }


def _dealt(window: int, before: int, repeated, crowded, groups: int):
    """A row for each suffix that may begin a repeat; one per window where its prefix is crowded."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k: batch.column(k).to_numpy() for k in ("text_high", "text_low")}
            out, size = [], 0
            for index, codes, at, prefixes in _suffixes(batch.column("text"), window, before):
                live = _in_map(repeated.value, prefixes)
                at, prefixes = at[live], prefixes[live]
                many = _in_map(crowded.value, prefixes)
                own = {k: v[index] for k, v in keys.items()}
                if not many.all():
                    few, first = prefixes[~many], at[~many]
                    group = (few >> np.uint64(20)) % np.uint64(groups)
                    out.append(own | {"group": group, "prefix": few, "start": first} | _around(codes, first, window, before))
                    size += len(few)
                if many.any():
                    starts = (at[many][:, None] - np.arange(before + 1)).ravel()
                    starts = np.unique(starts[(starts >= 0) & (starts + window <= len(codes))])
                    whole = gram_codes(codes, window)[starts]
                    out.append(own | {"group": np.full(len(starts), -1), "prefix": whole, "start": starts})
                    size += len(starts)
                if size > _ROWS_AT_ONCE:
                    yield _suffix_rows(out)
                    out, size = [], 0
            if out:
                yield _suffix_rows(out)

    return rows


def _suffix_rows(parts: list[dict]) -> pa.RecordBatch:
    sizes = [len(p["prefix"]) for p in parts]

    def column(name: str, kind) -> np.ndarray:
        return np.concatenate([np.broadcast_to(p.get(name, 0), n).astype(kind) for p, n in zip(parts, sizes)])

    around = [p["around"].tobytes() if "around" in p else b"" for p in parts]
    widths = np.repeat([len(a) // n if n else 0 for a, n in zip(around, sizes)], sizes)
    offsets = np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)
    return pa.RecordBatch.from_pydict(
        {
            "group": column("group", np.int64),
            "prefix": column("prefix", np.uint64).view(np.int64),
            "text_high": column("text_high", np.int64),
            "text_low": column("text_low", np.int64),
            "start": column("start", np.int32),
            "left": column("left", np.int16),
            "right": column("right", np.int16),
            "around": pa.Array.from_buffers(
                pa.binary(), len(widths), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(around))]
            ),
        }
    )


def _tree(window: int, before: int):
    """Repeats below the suffix trees of whole groups: word ranges of each text."""

    def spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = batch.num_rows
        prefix = batch["prefix"].to_numpy()
        column = batch["around"].cast(pa.large_binary())
        begin = np.frombuffer(column.buffers()[1], np.int64)[column.offset]
        around = np.frombuffer(column.buffers()[2], np.uint32, n * 2 * before, begin).reshape(n, 2 * before)
        left, right = around[:, :before], around[:, before:]
        order = np.lexsort([*right.T[::-1], prefix])
        # Words that each suffix shares with the one before it, past the prefix; -1: not even the prefix.
        same = right[order[1:]] == right[order[:-1]]
        shared = np.where(same.all(axis=1), before, same.argmin(axis=1))
        shared[prefix[order[1:]] != prefix[order[:-1]]] = -1
        has_left, has_right = batch["left"].to_numpy()[order], batch["right"].to_numpy()[order]
        lowest, highest = np.full(n, before + 1), np.full(n, -1)
        path = np.zeros(n, np.uint64)
        for back in range(before + 1):  # windows that begin so many words before the suffix
            if back:
                path = mixed(path + left[order, back - 1].astype(np.uint64) + np.uint64(back))
            node = np.concatenate([[0], np.cumsum(shared < before - back)]).astype(np.uint64)
            full = np.flatnonzero((has_left >= back) & (has_right >= before - back))
            _, member, size = np.unique(mixed(node[full]) ^ path[full], return_inverse=True, return_counts=True)
            repeat = full[size[member] > 1]
            lowest[repeat] = np.minimum(lowest[repeat], back)
            highest[repeat] = back
        hit = np.flatnonzero(highest >= 0)
        start = batch["start"].to_numpy()[order][hit]
        yield pa.RecordBatch.from_pydict(
            {
                "text_high": batch["text_high"].take(pa.array(order[hit])),
                "text_low": batch["text_low"].take(pa.array(order[hit])),
                "begin": (start - highest[hit]).astype(np.int32),
                "end": (start - lowest[hit] + window).astype(np.int32),
            }
        )

    return spans


def repeated_spans(texts: DataFrame, window: int = 35) -> DataFrame:
    """Word ranges covered by windows of ``window`` words that start more than once in ``texts``.

    ``texts`` has the columns text_high, text_low (a 128-bit key of the text) and text.
    The result has a row for each text with repeats: the key and ``spans``, an array of
    (begin, end) in words that may overlap.
    """
    session, before = texts.sparkSession, max(1, window // 3)
    counts = written(
        texts.select("text").mapInArrow(_counted(window, before), "prefix long, n long")
        .groupBy("prefix").agg(F.sum("n").alias("n")).where("n > 1"),
        "prefix_counts",
    )
    live = counts.where(F.col("n") <= GROUP_ROWS).agg(F.sum("n")).first()[0] or 0
    repeated = session.sparkContext.broadcast(_bit_map(counts))
    crowded = session.sparkContext.broadcast(_bit_map(counts.where(F.col("n") > GROUP_ROWS)))
    dealt = written(
        texts.mapInArrow(
            _dealt(window, before, repeated, crowded, live // GROUP_ROWS + 1),
            "group long, prefix long, text_high long, text_low long, start int, left short, right short, around binary",
        ),
        "suffixes",
    )
    span = "text_high long, text_low long, begin int, end int"
    trees = map_groups(dealt.where("group >= 0"), "group", _tree(window, before), span)
    whole = dealt.where("group < 0").select("prefix", "text_high", "text_low", "start")
    nodes = whole.groupBy("prefix").count().where("count > 1").select("prefix")
    leaves = whole.join(nodes, "prefix").select(
        "text_high", "text_low", F.col("start").alias("begin"), (F.col("start") + window).alias("end")
    )
    return (
        trees.unionByName(leaves).distinct()
        .groupBy("text_high", "text_low").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )


def _cut(text: bytes, spans: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    if not len(spans):
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    kept = [w for w, k in zip(words, keep.tolist()) if k]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cuts = [
        _cut(t, np.array([(x["begin"], x["end"]) for x in s or ()], np.int64))
        for t, s in zip(texts_as_bytes(texts), spans.to_pylist())
    ]
    n_words, n_removed, kept = zip(*cuts) if cuts else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
        names=["n_words", "n_removed", "kept"],
    )


def _key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_high"), F.xxhash64(F.lit(1), text).alias("text_low")]


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with ``repeats``: n_words, n_removed and kept, the words that are no part of a repeat.

    Words are split at ASCII white space and compared unchanged. Every occurrence of a
    repeated window goes, the first one too, also within one document. Kept words are
    joined by one space. A null text has no words. A column named ``repeats`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = repeated_spans(docs.select(*_key(body), body.alias("text")), window)
    keyed = docs.select("*", F.struct(*_key(body)).alias("_text_key"))
    found = found.select(F.struct("text_high", "text_low").alias("_text_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(found, "_text_key", "left")
    without = F.arrow_udf(_without, "struct<n_words: long, n_removed: long, kept: string>")
    return joined.withColumn("repeats", without(body, F.col("_spans"))).drop("_text_key", "_spans")
