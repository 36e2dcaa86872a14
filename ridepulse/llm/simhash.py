"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Each text gets a 64-bit fingerprint: the bits set in over half of the hashes of
its word shingles. Distinct fingerprints are laid out in tiles by the number of
ones in their two halves. Two fingerprints whose counts of ones differ by more
than the radius can't be within it, so only tiles with close counts meet; there
numpy compares every pair by exclusive-or and bit count. A task reports which
fingerprints hang together, not every pair, so a large group of near copies
costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import Forest, components
from ridepulse.llm.groups import bounds, map_groups
from ridepulse.llm.texts import texts_as_bytes, written

HASH_SEED = 42
#: Most fingerprints of a tile; two tiles meet in a task.
TILE_ROWS = 1 << 15
_TILE_BITS = 20
_PAIRS_AT_ONCE = 1 << 20
_SHINGLES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes, words_each: int) -> int:
    words = text.lower().split()  # both look at ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= words_each:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-words_each].tolist()]
    ends = (ends[words_each - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprint(text: str | Column, words_each: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number.

    A-Z are lower-cased; words are split at ASCII white space; repeated shingles
    count each time. A text of fewer words is one shingle. A null text or one
    without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = [_fingerprint(t, words_each) for t in texts_as_bytes(batch)]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return hashed(F.col(text) if isinstance(text, str) else text)


def _meetings(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every pair of tiles that its tile is part of.

    ``pair`` holds the numbers of both tiles, the smaller one in the high bits.
    """
    halves = prints.select(
        "print",
        F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF)).cast("long").alias("low"),
        F.bit_count(F.shiftrightunsigned("print", 32)).cast("long").alias("high"),
    )
    # One row per pair of counts of ones in 32 bits: 33 x 33 at most.
    tiles = F.broadcast(halves.groupBy("low", "high").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")))
    steps = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
        for x in range(-radius, radius + 1)
        for y in range(-radius, radius + 1)
        if abs(x) + abs(y) <= radius
    ]

    def number(tile: Column) -> Column:
        return (F.col("low") * 33 + F.col("high")) * (1 << _TILE_BITS) + tile

    own = halves.join(tiles, ["low", "high"]).select(
        "print", "low", "high", number(F.pmod(F.xxhash64("print"), F.col("tiles"))).alias("own")
    )
    near = own.select("print", "own", "low", "high", F.explode(F.array(*steps)).alias("step")).select(
        "print", "own", (F.col("low") + F.col("step.x")).alias("low"), (F.col("high") + F.col("step.y")).alias("high")
    )
    met = near.join(tiles, ["low", "high"]).select(
        "print", "own", "low", "high", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")
    ).select("print", "own", number(F.col("tile")).alias("other"))
    return met.select(
        "print",
        (F.shiftleft(F.least("own", "other"), 31) + F.greatest("own", "other")).alias("pair"),
        (F.col("own") <= F.col("other")).alias("is_left"),
    )


def _close(radius: int):
    """Ties between the fingerprints of both tiles of each pair that are within ``radius``."""

    def links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prints = batch["print"].to_numpy().view(np.uint64)
        is_left = batch["is_left"].to_numpy(zero_copy_only=False)
        pairs = batch["pair"].to_numpy()
        forest, cuts = Forest(len(prints)), bounds(pairs)
        for begin, end in zip(cuts[:-1], cuts[1:]):
            left = begin + np.flatnonzero(is_left[begin:end])
            alone = pairs[begin] >> 31 == pairs[begin] & ((1 << 31) - 1)
            right = left if alone else begin + np.flatnonzero(~is_left[begin:end])
            rows = max(1, _PAIRS_AT_ONCE // max(1, len(right)))
            for i in range(0, len(left), rows):
                some = left[i : i + rows]
                apart = np.bitwise_count(prints[some][:, None] ^ prints[right][None, :])
                a, b = np.nonzero(apart <= radius)
                forest.link(some[a], right[b])
        a, b = forest.edges()
        signed = prints.view(np.int64)
        yield pa.RecordBatch.from_pydict({"a": signed[a], "b": signed[b]})

    return links


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """(node, component) of the fingerprints in column ``print`` that have another within ``radius`` bits."""
    meetings = _meetings(prints.where("print is not null").distinct(), radius)
    return components(map_groups(meetings, "pair", _close(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_each: int = 3, radius: int = 3, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) and ``component_id``, the smallest id reachable by links.

    Fingerprints link when at most ``radius`` bits differ; equal ones always do, so
    empty and null texts form one group. Null ids take part in links and are
    ignored for the smallest id; the id of a group that has no other is null.
    Columns of these names are replaced; without ``keep_text`` the text is left out. An empty
    table gives an empty result.
    """
    marked = docs.withColumn("fingerprint", fingerprint(text, words_each))
    marked = written(marked if keep_text else marked.drop(text), "fingerprints")
    groups = linked_prints(marked.select(F.col("fingerprint").alias("print")), radius)
    least = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("_least"))
    least = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("component", "fingerprint")
    roots = least.groupBy(root.alias("_root")).agg(F.min("_least").alias("component_id"))
    named = least.select("fingerprint", root.alias("_root")).join(roots, "_root").select("fingerprint", "component_id")
    return marked.drop("component_id").join(named, "fingerprint")


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_each: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id are kept, since no other row stands for them by name; of rows
    that repeat the smallest id, each is kept.
    """
    found = near_duplicates(docs, text, doc_id, words_each, radius)
    return found.where(F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True))).select(*docs.columns)
