"""Arrow functions over the groups of a long key, many small groups to a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, key: str, each: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``each`` with batches that hold whole groups of ``key``, sorted by it.

    Suits very many small groups, for which a call each would cost more than the
    work. A group must fit in a task's memory; callers bound its rows.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[key].to_numpy()
            if held and held[-1][key][-1].as_py() != keys[0]:
                yield from each(_joined(held))
                held = []
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield from each(_joined([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from each(_joined(held))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(whole, schema)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
