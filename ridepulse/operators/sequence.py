"""Previous-row values over one global order, computed block by block.

A ``lag`` over a window without ``partitionBy`` runs in a single task. Here the
rows are split into blocks of the ordering index (for hourly rows, one block
per month); ``lag`` runs inside each block in parallel, and only the first row
of a block needs the last row of the nearest earlier non-empty block, which
is found on the block summaries (one row per block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.sources.workspace import materialize


def previous_row_value(df: DataFrame, order: str, value: str, block: Column, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the row just before in ``order`` (null on the first row).

    ``order`` must be unique. ``block`` must be monotone in ``order``
    (every row of an earlier block orders before every row of a later one).
    """
    # Read twice below (the rows and the block tails): materialise once.
    blocked = materialize(df.withColumn("_rp_block", block))
    inner = Window.partitionBy("_rp_block").orderBy(order)
    with_lag = blocked.withColumn(name, F.lag(value).over(inner)).withColumn(
        "_rp_first", F.row_number().over(inner) == 1
    )
    tails = blocked.groupBy("_rp_block").agg(
        F.max_by(F.col(value), F.col(order)).alias("_rp_tail")
    )
    # One row per block: the running "last value of the previous block".
    carried = tails.select(
        "_rp_block", F.lag("_rp_tail").over(Window.orderBy("_rp_block")).alias("_rp_carry")
    )
    return (
        with_lag.join(F.broadcast(carried), "_rp_block", "left")
        .withColumn(name, F.when(F.col("_rp_first"), F.col("_rp_carry")).otherwise(F.col(name)))
        .drop("_rp_block", "_rp_first", "_rp_carry")
    )


def last_before(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: the last non-null one of earlier rows of the same ``key``.

    ``order`` is unique within a key. Rows are dealt by ranges of key and order, so a key with many
    rows spans several tasks. Each range is looked through on its own. What it needs from
    before is the last value of its first key in earlier ranges: one row for each range.
    """
    rows = materialize(df.repartitionByRange(key, *order).withColumn("_rp_range", F.spark_partition_id()))
    earlier = Window.partitionBy("_rp_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", *[F.last(v, ignorenulls=True).over(earlier).alias(f"{v}_before") for v in values])
    last = [F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_rp_{v}") for v in values]
    # Only the largest key of a range goes on in the next one.
    ends = rows.groupBy("_rp_range").agg(F.max(key).alias(key)).join(
        rows.groupBy("_rp_range", key).agg(*last), ["_rp_range", key]
    )
    ranges = rows.groupBy("_rp_range").agg(F.min(key).alias(key)).withColumn("_rp_first", F.lit(True))
    so_far = Window.partitionBy(key).orderBy("_rp_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.join(ends, ["_rp_range", key], "full").select(
        "_rp_range", key, *[F.last(f"_rp_{v}", ignorenulls=True).over(so_far).alias(f"_rp_{v}") for v in values]
    )
    return found.join(F.broadcast(carried), ["_rp_range", key], "left").select(
        *df.columns, *[F.coalesce(f"{v}_before", f"_rp_{v}").alias(f"{v}_before") for v in values]
    )
