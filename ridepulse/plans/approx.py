"""Approximate dashboards for large data: sketch-based distinct counts and
quantiles with stated error bounds, computed in one pass with map-side
merging of the sketches (no exact distinct or sort of all values)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.schema import COMPLETED

SPEND_PROBS = (0.25, 0.5, 0.75)
SPEED_PROBS = (0.5, 0.9, 0.95, 0.99, 0.999)


def approx_hourly_riders(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per date and hour of completed trips.

    A distinct count ignores exact repeats, so the trips need no dedup pass.
    HyperLogLog++ with relative standard deviation ``rsd``; never below 1.
    """
    return (
        trips.filter(F.col("status") == COMPLETED)
        .groupBy(F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("riders_estimate"))
        .select("date", "hour", F.greatest(F.col("riders_estimate"), F.lit(1)).cast("long").alias("riders_estimate"))
    )


def _percentiles(df: DataFrame, column: str, probs, accuracy: int, out: str) -> DataFrame:
    sketch = df.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(probs), accuracy).alias("_v")
    )
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_v").alias("v")))
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias(out))


def approx_spend_quartiles(spend: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile of customer spend (rank error <= n / accuracy)."""
    return _percentiles(spend, "total_spend", SPEND_PROBS, accuracy, "edge").select(
        "p", F.col("edge").cast("decimal(18,2)").alias("edge")
    )


def approx_speed_percentiles(speeds: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate speed percentiles of completed trips (rank error <= n / accuracy)."""
    return _percentiles(speeds, "speed_kmh", SPEED_PROBS, accuracy, "speed_kmh")


# Sketches of 2^14 registers: a standard error of about 1%, in 8 KB where an hour has many riders.
REACH_BITS = 14


def hourly_reach(trips: DataFrame) -> DataFrame:
    """A mergeable sketch of the riders of each date and hour; repeated trips leave it as it is."""
    done = trips.filter(F.col("status") == COMPLETED)
    return done.groupBy(F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour")).agg(
        F.hll_sketch_agg("customer_id", REACH_BITS).alias("riders")
    )


def rider_reach(hours: DataFrame) -> DataFrame:
    """Distinct riders per day and month, estimated from the hours' sketches alone."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders_estimate")
    days = hours.groupBy(F.lit("day").alias("period"), F.col("date").alias("period_start")).agg(merged)
    months = hours.groupBy(F.lit("month").alias("period"), F.trunc("date", "month").alias("period_start")).agg(merged)
    return days.unionByName(months)
