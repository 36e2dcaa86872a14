"""Demand shape: weekday/weekend and hour bands, and a gap-free hourly series
over the service period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.columns import hour_index
from ridepulse.operators.trips import completed_trips, distinct_trips

SERVICE_PERIOD = (dt.date(2026, 6, 1), dt.date(2026, 9, 30))

# Hour-of-day bands, inclusive ranges; every other hour is off-peak.
PEAK_HOURS = ((7, 9), (17, 19))
NORMAL_HOURS = ((10, 16), (20, 22))


def _in_ranges(h, ranges) -> "F.Column":
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | h.between(lo, hi)
    return cond


def demand_bands(trips: DataFrame) -> DataFrame:
    """Trips of any status per (weekday/weekend, peak/normal/off-peak)."""
    t = distinct_trips(trips, "start_ts")
    h = F.hour("start_ts")
    day_type = F.when(F.dayofweek("start_ts").isin(1, 7), "weekend").otherwise("weekday")
    band = F.when(_in_ranges(h, PEAK_HOURS), "peak").when(_in_ranges(h, NORMAL_HOURS), "normal").otherwise("off_peak")
    return t.groupBy(day_type.alias("day_type"), band.alias("band")).agg(F.count(F.lit(1)).alias("trips"))


def hour_spine(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per clock hour from ``first_day`` 00:00 to ``last_day`` 23:00."""
    hours = ((last_day - first_day).days + 1) * 24
    start = dt.datetime.combine(first_day, dt.time())
    ts = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz"))
    return spark.range(hours).select(F.to_date(ts).alias("date"), F.hour(ts).alias("hour"))


def hourly_demand_filled(trips: DataFrame, period: tuple[dt.date, dt.date] = SERVICE_PERIOD) -> DataFrame:
    """Completed trips for every hour of the period, zero when there were none."""
    first, last = period
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    in_period = trips.filter(
        (F.col("start_ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("start_ts") < F.lit(hi).cast("timestamp_ntz"))
    )
    counts = (
        completed_trips(in_period, "start_ts")
        .groupBy(F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    spine = hour_spine(trips.sparkSession, first, last)
    return (
        spine.join(counts, ["date", "hour"], "left")
        .select("date", "hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
        .orderBy("date", "hour")
    )


def with_hour_index(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_index", hour_index("date", "hour"))


# Reference queries (DuckDB).

DEMAND_BANDS_SQL = """
SELECT CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CASE WHEN hour(start_ts) BETWEEN 7 AND 9 OR hour(start_ts) BETWEEN 17 AND 19 THEN 'peak'
            WHEN hour(start_ts) BETWEEN 10 AND 16 OR hour(start_ts) BETWEEN 20 AND 22 THEN 'normal'
            ELSE 'off_peak' END AS band,
       count(*)::BIGINT AS trips
FROM (SELECT DISTINCT trip_id, start_ts FROM trips)
GROUP BY 1, 2
"""

HOURLY_DEMAND_FILLED_SQL = """
WITH spine AS (
  SELECT ts FROM generate_series(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-09-30 23:00:00', INTERVAL 1 HOUR) g(ts)
),
c AS (
  SELECT date_trunc('hour', start_ts) AS ts, count(*) AS n
  FROM (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed')
  GROUP BY 1
)
SELECT CAST(spine.ts AS DATE) AS date, hour(spine.ts)::INTEGER AS hour, coalesce(c.n, 0)::BIGINT AS trips
FROM spine LEFT JOIN c ON c.ts = spine.ts
ORDER BY 1, 2
"""
