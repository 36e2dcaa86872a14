"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, so a cosine is a distance. Each hash table
projects them on random directions, shifts and cuts the lines into cells of one
width, and takes the cells of several directions as the bucket. Close vectors
share a bucket in at least one table with high probability; pairs that do are
then compared exactly. A pair counts in the first table that joins it, so tasks
return the number of links of each vector and which vectors hang together,
never all pairs of a crowded bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import Forest, components
from ridepulse.llm.groups import bounds, map_groups
from ridepulse.llm.texts import mixed, written

CELL_WIDTH = 1.5
#: Unrelated vectors that a bucket should hold, about, and the largest share of close pairs to miss.
BUCKET_ROWS = 256
MISSED = 0.005
#: Vectors of a tile; larger buckets are compared in pairs of tiles.
TILE_ROWS = 4096
_PAIRS_AT_ONCE = 1 << 20


def _same_cell(distance: float) -> float:
    """Probability that two vectors at a distance share the cell of one direction."""
    x = CELL_WIDTH / distance
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """(directions of a bucket, tables) for so many vectors.

    More vectors need finer buckets, and finer buckets more tables to miss as few pairs.
    """
    near, far = _same_cell(math.sqrt(2 - 2 * cosine)), _same_cell(math.sqrt(2))
    directions = max(1, math.ceil(math.log(max(vectors / BUCKET_ROWS, 1)) / -math.log(far)))
    return directions, math.ceil(math.log(MISSED) / math.log(1 - near**directions))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of double precision and length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _buckets(matrix: np.ndarray, directions: int, tables: int, seed: int) -> np.ndarray:
    """The bucket of each row in each table."""
    random = np.random.default_rng(seed)
    lines = random.standard_normal((matrix.shape[1], tables * directions))
    cells = np.floor((matrix @ lines) / CELL_WIDTH + random.random(tables * directions)).astype(np.int64)
    cells = cells.view(np.uint64).reshape(len(matrix), tables, directions)
    keys = np.broadcast_to(np.arange(1, tables + 1, dtype=np.uint64), cells.shape[:2])
    for i in range(directions):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return keys.view(np.int64)


def _hashes(directions: int, tables: int, seed: int):
    def hashes(vectors: pa.Array) -> pa.Array:
        keys = _buckets(_matrix(vectors), directions, tables, seed)
        return pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), tables).cast(pa.list_(pa.int64()))

    return hashes


def _links(cosine: float):
    """Links within the buckets, or pairs of tiles, of each key."""

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = batch.num_rows
        keys, table = batch["pair"].to_numpy(), batch["table"].to_numpy()
        buckets = batch["buckets"].flatten().to_numpy().reshape(n, -1)
        copies, node = batch["copies"].to_numpy(), batch["node"]
        is_left, alone = (batch[c].to_numpy(zero_copy_only=False) for c in ("is_left", "alone"))
        matrix = _matrix(batch["vector"])
        forest, links, cuts = Forest(n), np.zeros(n, np.int64), bounds(keys)
        for begin, end in zip(cuts[:-1], cuts[1:]):
            left = begin + np.flatnonzero(is_left[begin:end])
            right = left if alone[begin] else begin + np.flatnonzero(~is_left[begin:end])
            rows = max(1, _PAIRS_AT_ONCE // max(1, len(right)))
            for i in range(0, len(left), rows):
                some = left[i : i + rows]
                a, b = np.nonzero(matrix[some] @ matrix[right].T >= cosine)
                a, b = some[a], right[b]
                if alone[begin]:
                    a, b = a[a < b], b[a < b]
                for t in range(int(table[begin])):  # joined by an earlier table
                    apart = buckets[a, t] != buckets[b, t]
                    a, b = a[apart], b[apart]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                forest.link(a, b)
        root = forest.root
        hit = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [node.take(pa.array(hit)), node.take(pa.array(root[hit])), pa.array(links[hit])], names=["a", "b", "links"]
        )

    return compare


def _tiled(hashed: DataFrame) -> DataFrame:
    """A row for each vector, table and pair of tiles in which it is compared; vectors alone in a bucket drop out."""
    keyed = hashed.select("node", F.posexplode("buckets").alias("table", "bucket"))
    tiles = keyed.groupBy("table", "bucket").count().where("count > 1").select(
        "table", "bucket", F.ceil(F.col("count") / TILE_ROWS).alias("tiles")
    )
    own = keyed.join(tiles, ["table", "bucket"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return met.select(
        "node",
        "table",
        F.xxhash64("table", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        (F.col("own") <= F.col("other")).alias("is_left"),
        (F.col("own") == F.col("other")).alias("alone"),
    )


def link_vectors(rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id", cosine: float = 0.95, seed: int = 7) -> DataFrame:
    """``rows`` with ``n_links``, ``component_id`` and ``kept``.

    Two rows link where the cosine of their vectors is at least ``cosine``; equal vectors
    always do. n_links counts the other rows linked directly, component_id is the smallest id
    reachable by links and kept tells whether that is the row's own id. A vector that is null,
    empty, zero or holds a null or a number that isn't finite links with nothing. Vectors of
    different lengths don't link. Columns of the new names are replaced.
    """
    rows = rows.drop("n_links", "component_id", "kept")
    usable = (
        F.col(vector).isNotNull()
        & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
        & F.exists(vector, lambda x: x != 0)
    )
    node = F.when(F.coalesce(usable, F.lit(False)), F.concat(F.hex(F.xxhash64(vector)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), vector))))
    named = written(rows.withColumn("_node", node), "vectors")
    distinct = named.where("_node is not null").groupBy(F.col("_node").alias("node"), F.size(vector).alias("size")).agg(
        F.count("*").alias("copies"), F.min(row_id).alias("least"), F.first(vector).alias("vector")
    )
    distinct = written(distinct, "distinct_vectors")
    sizes = [tuple(r) for r in distinct.groupBy("size").count().collect()]  # one row per model, as a rule
    session = rows.sparkSession
    found = session.createDataFrame([], "a string, b string, links long")
    for size, count in sizes:
        directions, tables = tables_for(count, cosine)
        buckets = F.arrow_udf(_hashes(directions, tables, seed), "array<long>")("vector").alias("buckets")
        hashed = written(distinct.where(F.col("size") == size).select("node", "copies", "vector", buckets), "buckets")
        compared = map_groups(_tiled(hashed).join(hashed, "node"), "pair", _links(cosine), "a string, b string, links long")
        found = found.unionByName(compared)
    found = written(found, "vector_links")
    groups = components(found.select("a", "b")).withColumnRenamed("node", "_node")
    direct = found.groupBy(F.col("a").alias("_node")).agg(F.sum("links").alias("_links"))
    classes = distinct.select(F.col("node").alias("_node"), "copies", "least").join(direct, "_node", "left").join(groups, "_node", "left")
    root = F.coalesce("component", "_node").alias("_root")
    classes = classes.select("_node", root, "least", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = classes.groupBy("_root").agg(F.min("least").alias("component_id"))
    linked = named.join(classes.join(least, "_root").drop("_root", "least"), "_node", "left")
    component = F.when(F.col("_node").isNull(), F.col(row_id)).otherwise(F.col("component_id"))
    return linked.select(
        *rows.columns,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col(row_id), F.lit(False)).alias("kept"),
    )
