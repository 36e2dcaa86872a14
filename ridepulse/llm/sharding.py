"""Shards of near equal size by way of many fixed virtual slots.

A record's slot is a hash of its id and never changes. Which shard a slot
belongs to is written in a small map, so data are balanced, and shards added,
by editing the map: only records of the slots that moved change their shard.
Each version of the map is kept.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots; their number is fixed for the life of a data set.
SLOTS = 8192


def virtual_slot(doc_id: str, text: str) -> Column:
    """The slot of a record, by its id; where the id is null, by its text."""
    key = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(text))
    return F.pmod(key, F.lit(SLOTS)).cast("int")


def balanced(sizes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot, for slots of the given bytes.

    Without ``current``, the largest slot goes to the lightest shard, again and again.
    With it, slots move from the heaviest shard to the lightest, each time the one that
    evens them out most, until no single move helps; all others stay where they are.
    """
    if current is None:
        heap, found = [(0, s) for s in range(shards)], [0] * len(sizes)
        for slot in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            load, shard = heap[0]
            found[slot] = shard
            heapq.heapreplace(heap, (load + sizes[slot], shard))
        return found
    found = list(current)
    loads, members = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in enumerate(found):
        loads[shard] += sizes[slot]
        members[shard].add(slot)
    while True:
        heavy, light = max(range(shards), key=lambda s: (loads[s], -s)), min(range(shards), key=lambda s: (loads[s], s))
        gap = loads[heavy] - loads[light]
        fit = [i for i in members[heavy] if 0 < sizes[i] < gap]
        if not fit:
            return found
        slot = min(fit, key=lambda i: (abs(gap - 2 * sizes[i]), i))
        members[heavy].remove(slot)
        members[light].add(slot)
        loads[heavy] -= sizes[slot]
        loads[light] += sizes[slot]
        found[slot] = light


def _map_at(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def save_map(spark: SparkSession, folder: str, version: int, shards: list[int]) -> DataFrame:
    """Write a version of the map; an existing one is never replaced."""
    spark.createDataFrame(list(enumerate(shards)), "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")
    return _map_at(spark, folder, version)


def rebalance(records: DataFrame, folder: str, shards: int, size: str = "size", slot: str = "virtual_slot", version: int | None = None) -> tuple[DataFrame, int]:
    """Balance the bytes of ``records`` over the shards; returns the new map and its version.

    ``version`` is the one in force, which is edited; without it, the first is made.
    """
    spark = records.sparkSession
    sizes = [0] * SLOTS
    for row in records.groupBy(slot).agg(F.sum(size)).collect():  # SLOTS rows at most
        sizes[row[0]] = row[1] or 0
    current = None
    if version is not None:
        current = [r.shard for r in _map_at(spark, folder, version).orderBy("slot").collect()]
    latest = (version or 0) + 1
    return save_map(spark, folder, latest, balanced(sizes, shards, current)), latest


def with_shards(records: DataFrame, slot_map: DataFrame, doc_id: str = "doc_id", slot: str = "virtual_slot") -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Columns of these names are replaced.
    """
    records = records.drop("shard", "slot")
    row = Window.partitionBy(slot).orderBy(doc_id, F.xxhash64(*records.columns))
    earlier = Window.partitionBy("shard").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    # SLOTS rows at most.
    bases = (
        records.groupBy(slot).count().join(F.broadcast(slot_map.withColumnRenamed("slot", slot)), slot)
        .select(slot, "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    )
    placed = records.withColumn("_row", F.row_number().over(row) - 1).join(F.broadcast(bases), slot)
    return placed.select(*records.columns, "shard", (F.col("_base") + F.col("_row")).alias("slot"))
