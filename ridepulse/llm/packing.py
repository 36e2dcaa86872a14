"""Packing token pieces into sequences of fixed capacity with little padding.

Only lengths matter for a good packing, so it is planned on the counts of each
length: as many numbers as the capacity, whatever the corpus. For each length,
taken from the longest, the plan looks for one, two or three available lengths
that fill the rest of the sequence exactly, and uses that combination as often
as the counts allow. What has no exact complement is filled with the longest
piece that fits, again and again, with an exact complement taken as soon as
there is one. Pieces are numbered within their length and look up their place
in the plan, each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.texts import written
from ridepulse.llm.tokens import word_tokens

_RANK_BITS = 45
_TEXTS_AT_ONCE = 256


def _pair(free: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths that sum to ``gap``, the longer one as long as possible."""
    ok = np.flatnonzero(free[1 : gap // 2 + 1] & free[gap - 1 : gap - gap // 2 - 1 : -1]) if gap > 1 else ()
    return (int(gap - ok[0] - 1), int(ok[0] + 1)) if len(ok) else None


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``."""
    if free[gap]:
        return (gap,)
    if two := _pair(free, gap):
        return two
    for longest in np.flatnonzero(free[1:gap])[::-1] + 1:
        if 3 * longest < gap:
            break
        if two := _pair(free, gap - int(longest)):
            return (int(longest), *two)
    return None


def _take(left: np.ndarray, lengths: tuple[int, ...]) -> int:
    """How many sequences of these lengths the counts allow; they are taken."""
    uses = Counter(lengths)
    times = min(int(left[n]) // k for n, k in uses.items())
    for n, k in uses.items():
        left[n] -= k * times
    return times


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, number of such sequences), using every piece once.

    Exact fills come first. Where pieces are few, they can leave poor residuals, so the
    plan that mixes both steps from the start is made too, and the shorter one is used.
    """
    made = [_plan(counts, capacity, steps) for steps in ((True, False), (False,))]
    return min(made, key=lambda m: sum(times for _, times in m))


def _plan(counts: dict[int, int], capacity: int, steps: tuple[bool, ...]) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    made = []
    for exact_only in steps:
        longest = capacity
        while longest:
            if not left[longest]:
                longest -= 1
                continue
            lengths, gap = (longest,), capacity - longest
            while gap:
                free = left > 0
                for n, k in Counter(lengths).items():
                    free[n] = left[n] > k
                rest = _complement(free, gap)
                if rest and all(left[n] >= k for n, k in Counter(lengths + rest).items()):
                    lengths, gap = lengths + rest, 0
                elif exact_only or not free[1 : gap + 1].any():
                    break
                else:
                    fits = int(np.flatnonzero(free[: gap + 1])[-1])
                    lengths, gap = (*lengths, fits), gap - fits
            if gap and exact_only:
                longest -= 1
            else:
                made.append((lengths, _take(left, lengths)))
    return made


def _places(made: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Runs of pieces, by length and first number: first sequence and offset."""
    numbered, runs, sequence = Counter(), [], 0
    for lengths, times in made:
        offset = 0
        for length in lengths:
            runs.append(((length << _RANK_BITS) + numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T)


def _numbered(pieces: DataFrame, length: str) -> DataFrame:
    """``pieces`` with ``_task`` and ``_number``: the task that made a row, and its number there among rows of its length."""

    @F.arrow_udf("struct<task: int, number: long>")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task, met = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            numbers = []
            for n in batch.to_pylist():
                numbers.append(met[n])
                met[n] += 1
            yield pa.StructArray.from_arrays([pa.array([task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())], names=["task", "number"])

    made = pieces.withColumn("_made", number.asNondeterministic()(F.col(length)))
    return made.select(*pieces.columns, F.col("_made.task").alias("_task"), F.col("_made.number").alias("_number"))


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity``.

    Lengths lie between 1 and ``capacity``; other rows, null lengths among them, take no
    place and get nulls. The pieces are stored once, with their numbers, and stay where they
    are: only counts are gathered, one for each length and task. Columns of the new names are
    replaced; ``_task`` and ``_number`` are reserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    stored = written(_numbered(pieces, length), "pieces")
    valid = stored.where(F.col(length).between(1, capacity))
    per_task = written(valid.groupBy(length, "_task").count(), "piece_counts")
    counts = {r[0]: r[1] for r in per_task.groupBy(length).agg(F.sum("count")).collect()}  # capacity rows at most
    starts, sequences, offsets = _places(plan(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        none = numbers.is_null()
        key = (lengths.fill_null(0).to_numpy().astype(np.int64) << _RANK_BITS) + numbers.fill_null(0).to_numpy()
        run = np.maximum(np.searchsorted(starts, key, side="right") - 1, 0)
        at = [x[run] if len(x) else np.zeros(len(key), np.int64) for x in (sequences, starts, offsets)]
        return pa.StructArray.from_arrays(
            [pa.array(at[0] + key - at[1], mask=none.to_numpy(False)), pa.array(at[2], mask=none.to_numpy(False))], names=["sequence_id", "offset"]
        )

    # Numbers go on from task to task. The shifts are stored, so Spark knows their size and sends
    # them to all tasks only if they are few.
    before = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = written(per_task.select(length, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")), "piece_shifts")
    placed = stored.join(shifts, [length, "_task"], "left").withColumn("_place", place(F.col(length), F.col("_number") + F.col("_shift")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pieces_of(docs: DataFrame, tokenizer: str, text: str = "text", size: int = 2048, end_id: int = 0) -> DataFrame:
    """A row for each piece of each document, with ``piece``, ``start``, ``length`` and ``ids`` in place of the text.

    A document is its token ids and ``end_id``; one longer than ``size`` is cut into pieces
    of that size, the last of which may be shorter. ``ids`` holds little-endian unsigned
    32-bit numbers. A null text is empty, and so a document of one token.
    Columns of the new names are replaced.
    """
    end = np.array([end_id], dtype="<u4")

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = word_tokens(tokenizer)
        kind = pa.list_(pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}))
        for batch in batches:
            rows, done = [], [pa.array([], kind)]
            for content in tokens.encode(batch):
                ids = np.concatenate([content, end]).tobytes()
                rows.append(
                    [
                        {"piece": i // size, "start": i, "length": min(size, len(ids) // 4 - i), "ids": ids[4 * i : 4 * (i + size)]}
                        for i in range(0, len(ids) // 4, size)
                    ]
                )
                if len(rows) == _TEXTS_AT_ONCE:
                    done.append(pa.array(rows, kind))
                    rows = []
            yield pa.concat_arrays([*done, pa.array(rows, kind)])

    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return docs.select(*kept, F.explode(cut(F.col(text))).alias("_piece")).select(*kept, "_piece.*")
