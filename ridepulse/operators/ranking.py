"""Distributed global numbering.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task. Here the rows are range-partitioned by the sort (a sampled,
distributed shuffle), numbered within each partition, and shifted by the
number of rows in all earlier partitions. The per-partition counts are one row
per partition, so the offsets table has a proven size bound and is broadcast.

The numbered data is checkpointed to the shared folder before counting:
partition ids are only meaningful for one materialisation of the sort, and a
reliable checkpoint also cuts the lineage so a lost executor does not force a
re-sort with different range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.sources.workspace import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    The caller includes a unique tie-breaker in ``order``; ties would make the
    numbering depend on arrival order.
    """
    tagged = df.orderBy(*order).withColumn("_rp_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged)
    tagged = tagged.withColumn("_rp_part", F.shiftright("_rp_mid", _LOCAL_BITS)).withColumn(
        "_rp_pos", F.col("_rp_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_rp_part").agg(F.count(F.lit(1)).alias("_rp_n"))
    # One row per partition: a running sum over a few hundred rows at most.
    offsets = counts.select(
        "_rp_part",
        (
            F.sum("_rp_n").over(Window.orderBy("_rp_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_rp_offset"),
    ).fillna(0, subset=["_rp_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_rp_part").withColumn(
        name, (F.col("_rp_offset") + F.col("_rp_pos") + 1).cast("long")
    )
    return numbered.drop("_rp_mid", "_rp_part", "_rp_pos", "_rp_offset")
