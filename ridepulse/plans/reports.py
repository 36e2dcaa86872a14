"""Revenue and driver reports.

Driver reports reach the driver through the vehicle's current owner. Ratings
are combined per trip before they meet the trips (a trip may carry more than
one rating row, and every row counts toward the mean), and trips are combined
per vehicle before they meet the vehicle and driver tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import full_name
from ridepulse.functions.sqltext import duck_mean, duck_ratio
from ridepulse.operators.trips import completed_trips, distinct_trips, mean_half_up, vehicle_owners
from ridepulse.schema import CANCELLED, COMPLETED


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Per start date over completed and cancelled trips: count, revenue,
    mean fare and cancellations. Ordered by day."""
    both = distinct_trips(
        trips, "start_ts", "final_fare", "status", where=F.col("status").isin(COMPLETED, CANCELLED)
    )
    return (
        both.groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("final_fare").cast("decimal(18,2)").alias("revenue"),
            F.avg("final_fare").cast("decimal(12,6)").alias("avg_fare"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_trips"),
        )
        .orderBy("day")
    )


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Completed trips and mean fare per hour of day, all days together."""
    return (
        completed_trips(trips, "start_ts", "final_fare")
        .groupBy(F.hour("start_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.avg("final_fare").cast("decimal(12,6)").alias("avg_fare"),
        )
        .orderBy("hour")
    )


def _period_filter(start: dt.date | None, end: dt.date | None):
    """``start <= start_ts < end + 1 day`` on the bare column, so Parquet can skip."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("start_ts") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        upper = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col("start_ts") < F.lit(upper).cast("timestamp_ntz"))
    return cond


def revenue_report(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Completed trips per day between two dates, both included; mean to cents."""
    in_range = trips.filter(_period_filter(start, end))
    return (
        completed_trips(in_range, "start_ts", "final_fare")
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("completed_trips"),
            F.sum("final_fare").alias("revenue"),
            F.count("final_fare").alias("fare_n"),
        )
        .select(
            "day",
            "completed_trips",
            F.col("revenue").cast("decimal(18,2)").alias("revenue"),
            mean_half_up("revenue", "fare_n", 2).cast("decimal(12,2)").alias("avg_fare"),
        )
        .orderBy("day")
    )


def driver_totals(
    trips: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    ratings: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Per driver: distinct completed trips, revenue, and rating sum and count.

    Ratings join by trip; each rating row of a counted trip contributes.
    """
    if start is not None or end is not None:
        trips = trips.filter(_period_filter(start, end))
    done = completed_trips(trips, "vehicle_id", "final_fare")
    per_trip_rating = ratings.groupBy("trip_id").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )
    per_vehicle = (
        done.join(per_trip_rating, "trip_id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("final_fare").alias("revenue"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    people = drivers
    if active_only:
        people = people.filter(F.col("status") == "active")
    people = people.select("driver_id", full_name().alias("full_name"))
    return (
        per_vehicle.join(vehicle_owners(vehicles), "vehicle_id")
        .groupBy("driver_id")
        .agg(
            F.sum("trips").cast("long").alias("trips"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
        .join(people, "driver_id")
    )


def top_drivers(trips, vehicles, drivers, ratings) -> DataFrame:
    """Active drivers with a completed trip, by revenue (nulls last), with mean rating."""
    t = driver_totals(trips, vehicles, drivers, ratings)
    return t.select(
        "driver_id",
        "full_name",
        F.col("trips").alias("completed_trips"),
        "revenue",
        mean_half_up("score_sum", "score_n", 2, "decimal(18,0)").cast("decimal(7,2)").alias("avg_rating"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "driver_id")


def best_drivers(trips, vehicles, drivers, ratings, start: dt.date, end: dt.date, top_n: int = 10) -> DataFrame:
    """Top ``top_n`` drivers of any status by revenue in a date range; unrated is 0.00."""
    t = driver_totals(trips, vehicles, drivers, ratings, start, end, active_only=False)
    return (
        t.select(
            "driver_id",
            "full_name",
            "trips",
            "revenue",
            F.coalesce(
                mean_half_up("score_sum", "score_n", 2, "decimal(18,0)"), F.lit(0)
            ).cast("decimal(7,2)").alias("avg_rating"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "driver_id")
        .limit(top_n)
    )


# Reference queries (DuckDB) stating what each report returns.

DAILY_REVENUE_SQL = f"""
SELECT CAST(start_ts AS DATE) AS day, count(*)::BIGINT AS total_trips,
       sum(final_fare)::DECIMAL(18,2) AS revenue,
       {duck_mean('sum(final_fare)', 'count(final_fare)', 6)}::DECIMAL(12,6) AS avg_fare,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled_trips
FROM (SELECT DISTINCT trip_id, start_ts, final_fare, status FROM trips
      WHERE status IN ('completed', 'cancelled'))
GROUP BY 1 ORDER BY 1
"""

DEMAND_BY_HOUR_SQL = f"""
SELECT hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS total_trips,
       {duck_mean('sum(final_fare)', 'count(final_fare)', 6)}::DECIMAL(12,6) AS avg_fare
FROM (SELECT DISTINCT trip_id, start_ts, final_fare FROM trips WHERE status = 'completed')
GROUP BY 1 ORDER BY 1
"""

REVENUE_REPORT_JULY_2026_SQL = f"""
SELECT CAST(start_ts AS DATE) AS day, count(*)::BIGINT AS completed_trips,
       sum(final_fare)::DECIMAL(18,2) AS revenue,
       {duck_mean('sum(final_fare)', 'count(final_fare)', 2)}::DECIMAL(12,2) AS avg_fare
FROM (SELECT DISTINCT trip_id, start_ts, final_fare FROM trips
      WHERE status = 'completed'
        AND start_ts >= TIMESTAMP '2026-07-01 00:00:00' AND start_ts < TIMESTAMP '2026-08-01 00:00:00')
GROUP BY 1 ORDER BY 1
"""

_DRIVER_RATED_TRIPS = """
  SELECT v.driver_id, t.trip_id, t.final_fare
  FROM (SELECT DISTINCT trip_id, vehicle_id, final_fare FROM trips
        WHERE status = 'completed' {period}) t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
"""

TOP_DRIVERS_SQL = f"""
WITH dt AS ({_DRIVER_RATED_TRIPS.format(period='')}),
per_driver AS (
  SELECT driver_id, count(*) AS trips, sum(final_fare) AS revenue FROM dt GROUP BY driver_id
),
rated AS (
  SELECT dt.driver_id, sum(r.score) AS s, count(r.score) AS n
  FROM dt JOIN ratings r ON r.trip_id = dt.trip_id GROUP BY dt.driver_id
)
SELECT d.driver_id, d.first_name || ' ' || d.last_name AS full_name,
       p.trips::BIGINT AS completed_trips, p.revenue::DECIMAL(18,2) AS revenue,
       {duck_ratio('rated.s', 'rated.n', 2)}::DECIMAL(7,2) AS avg_rating
FROM per_driver p
JOIN drivers d ON d.driver_id = p.driver_id AND d.status = 'active'
LEFT JOIN rated ON rated.driver_id = p.driver_id
ORDER BY revenue DESC NULLS LAST, d.driver_id
"""

_JULY = (
    "AND start_ts >= TIMESTAMP '2026-07-01 00:00:00' AND start_ts < TIMESTAMP '2026-08-01 00:00:00'"
)

BEST_DRIVERS_JULY_2026_SQL = f"""
WITH dt AS ({_DRIVER_RATED_TRIPS.format(period=_JULY)}),
per_driver AS (
  SELECT driver_id, count(*) AS trips, sum(final_fare) AS revenue FROM dt GROUP BY driver_id
),
rated AS (
  SELECT dt.driver_id, sum(r.score) AS s, count(r.score) AS n
  FROM dt JOIN ratings r ON r.trip_id = dt.trip_id GROUP BY dt.driver_id
)
SELECT d.driver_id, d.first_name || ' ' || d.last_name AS full_name,
       p.trips::BIGINT AS trips, p.revenue::DECIMAL(18,2) AS revenue,
       coalesce({duck_ratio('rated.s', 'rated.n', 2)}, 0)::DECIMAL(7,2) AS avg_rating
FROM per_driver p
JOIN drivers d ON d.driver_id = p.driver_id
LEFT JOIN rated ON rated.driver_id = p.driver_id
ORDER BY revenue DESC NULLS LAST, d.driver_id
LIMIT 10
"""
