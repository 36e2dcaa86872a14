"""Combined operating reports: driver scorecards, revenue by vehicle type,
customer value and the monthly operations summary.

Each report reduces trips to the granularity of its smallest join key first
(vehicle and month, or customer) and only then meets the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import month_label
from ridepulse.functions.sqltext import duck_mean
from ridepulse.operators.trips import completed_trips, distinct_trips, mean_half_up, vehicle_owners
from ridepulse.plans.analyses import VIP_CUSTOMERS_SQL, driver_activity_drop, vip_customers
from ridepulse.plans.notebook import SPEND_QUARTILES_SQL, spend_quartiles
from ridepulse.schema import CANCELLED, COMPLETED, TRIP_STATUSES
from ridepulse.sources.workspace import materialize


def _ratings_per_trip(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("trip_id").agg(F.sum("score").alias("score_sum"), F.count("score").alias("score_n"))


def driver_scorecard(trips, vehicles, drivers, ratings) -> DataFrame:
    """Per driver and month: completed trips, revenue, mean rating, and whether
    the month is a drop of more than 5% on the previous calendar month."""
    per_vehicle = (
        completed_trips(trips, "vehicle_id", "start_ts", "final_fare")
        .join(_ratings_per_trip(ratings), "trip_id", "left")
        .groupBy("vehicle_id", month_label("start_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("final_fare").alias("revenue"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    known = drivers.select("driver_id").distinct()
    base = (
        per_vehicle.join(vehicle_owners(vehicles), "vehicle_id")
        .join(known, "driver_id", "left_semi")
        .groupBy("driver_id", "month")
        .agg(
            F.sum("trips").cast("long").alias("trips"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    base = materialize(base)  # one row per driver and month, read twice
    drops = driver_activity_drop(base.select("driver_id", F.lit(None).cast("string").alias("full_name"), "month", "trips"))
    flags = drops.select("driver_id", "month", F.lit(True).alias("_drop"))
    return base.join(flags, ["driver_id", "month"], "left").select(
        "driver_id",
        "month",
        "trips",
        "revenue",
        mean_half_up("score_sum", "score_n", 2, "decimal(18,0)").cast("decimal(7,2)").alias("avg_rating"),
        F.coalesce("_drop", F.lit(False)).alias("dropped"),
    )


def revenue_by_vehicle_type(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Completed trips, revenue and mean fare per vehicle type (as stored) and month."""
    per_vehicle = (
        completed_trips(trips, "vehicle_id", "start_ts", "final_fare")
        .groupBy("vehicle_id", month_label("start_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("final_fare").alias("fare_sum"), F.count("final_fare").alias("fare_n"))
    )
    return (
        per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
        .groupBy("vehicle_type", "month")
        .agg(F.sum("n").alias("trips"), F.sum("fare_sum").alias("fare_sum"), F.sum("fare_n").alias("fare_n"))
        .select(
            "vehicle_type",
            "month",
            F.col("trips").cast("long").alias("trips"),
            F.col("fare_sum").cast("decimal(18,2)").alias("revenue"),
            mean_half_up("fare_sum", "fare_n", 6).cast("decimal(12,6)").alias("avg_fare"),
        )
    )


def customer_value_report(trips: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Every spending customer: spend, completed trips, rank-based VIP flag and value quartile."""
    spend = materialize(spend)  # one row per customer, read three times
    counts = completed_trips(trips, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_trips")
    )
    vip = vip_customers(spend).select("customer_id", F.lit(True).alias("_vip"))
    quart = spend_quartiles(spend).select("customer_id", "quartile")
    return (
        spend.select("customer_id", "total_spend")
        .join(counts, "customer_id", "left")
        .join(vip, "customer_id", "left")
        .join(quart, "customer_id", "left")
        .select(
            "customer_id",
            "total_spend",
            F.coalesce("completed_trips", F.lit(0)).cast("long").alias("completed_trips"),
            F.coalesce("_vip", F.lit(False)).alias("is_vip"),
            F.col("quartile").cast("int").alias("quartile"),
        )
    )


def monthly_operations_summary(trips: DataFrame, vehicles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per month of start: trips by status, revenue, active drivers and
    customers, and the rated share of completed trips."""
    base = distinct_trips(trips, "start_ts", "status", "final_fare", "vehicle_id", "customer_id").withColumn(
        "month", month_label("start_ts")
    )
    status = F.col("status")
    done = status == COMPLETED
    by_status = base.groupBy("month").agg(
        F.count_if(done).alias("completed"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status == "in_progress").alias("in_progress"),
        F.count_if(status.isNull() | ~status.isin(*TRIP_STATUSES)).alias("other_status"),
        F.sum(F.when(done, F.col("final_fare"))).cast("decimal(18,2)").alias("revenue"),
    )
    rated_ids = ratings.select("trip_id").distinct().withColumn("_rated", F.lit(True))
    finished = base.filter(done).join(rated_ids, "trip_id", "left")
    by_completed = finished.groupBy("month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.coalesce("_rated", F.lit(False))).alias("rated"),
    )
    by_driver = (
        finished.select("month", "vehicle_id").distinct()
        .join(vehicle_owners(vehicles), "vehicle_id")
        .groupBy("month")
        .agg(F.count_distinct("driver_id").alias("drivers"))
    )
    return (
        by_status.join(by_completed, "month", "left")
        .join(by_driver, "month", "left")
        .select(
            "month",
            "completed",
            "cancelled",
            "in_progress",
            "other_status",
            "revenue",
            F.coalesce("drivers", F.lit(0)).cast("long").alias("drivers"),
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.when(F.col("completed") > 0, F.col("rated").cast("double") / F.col("completed")).alias("rated_share"),
        )
        .orderBy("month")
    )


# Reference queries (DuckDB).

_RATINGS_PER_TRIP = "SELECT trip_id, sum(score) AS s, count(score) AS n FROM ratings GROUP BY trip_id"

_SCORE_BASE = f"""
  SELECT v.driver_id, strftime(t.start_ts, '%Y-%m') AS month, count(*) AS trips,
         sum(t.final_fare) AS revenue, sum(r.s) AS s, sum(r.n) AS n
  FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts, final_fare FROM trips WHERE status = 'completed') t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
  JOIN drivers d ON d.driver_id = v.driver_id
  LEFT JOIN ({_RATINGS_PER_TRIP}) r ON r.trip_id = t.trip_id
  GROUP BY 1, 2
"""

DRIVER_SCORECARD_SQL = f"""
WITH b AS ({_SCORE_BASE})
SELECT cur.driver_id, cur.month, cur.trips::BIGINT AS trips, cur.revenue::DECIMAL(18,2) AS revenue,
       (CASE WHEN cur.n IS NULL OR cur.n = 0 THEN NULL ELSE
          (CASE WHEN cur.s >= 0 THEN 1 ELSE -1 END * ((2 * abs(cur.s) * 100 + cur.n) // (2 * cur.n)))::DECIMAL(38,0)
          * 0.01::DECIMAL(3,2) END)::DECIMAL(7,2) AS avg_rating,
       coalesce(prev.trips IS NOT NULL AND cur.trips * 100 < prev.trips * 95, false) AS dropped
FROM b cur LEFT JOIN b prev
  ON prev.driver_id = cur.driver_id
 AND prev.month = strftime(CAST(cur.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

REVENUE_BY_VEHICLE_TYPE_SQL = f"""
SELECT v.vehicle_type, strftime(t.start_ts, '%Y-%m') AS month, count(*)::BIGINT AS trips,
       sum(t.final_fare)::DECIMAL(18,2) AS revenue,
       {duck_mean('sum(t.final_fare)', 'count(t.final_fare)', 6)}::DECIMAL(12,6) AS avg_fare
FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts, final_fare FROM trips WHERE status = 'completed') t
JOIN vehicles v ON v.vehicle_id = t.vehicle_id
GROUP BY 1, 2
"""

MONTHLY_OPERATIONS_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT trip_id, start_ts, status, final_fare, vehicle_id, customer_id FROM trips),
m AS (
  SELECT strftime(start_ts, '%Y-%m') AS month,
         count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
         count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
         count(*) FILTER (WHERE status = 'in_progress')::BIGINT AS in_progress,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'cancelled', 'in_progress'))::BIGINT
           AS other_status,
         sum(final_fare) FILTER (WHERE status = 'completed')::DECIMAL(18,2) AS revenue,
         count(DISTINCT customer_id) FILTER (WHERE status = 'completed')::BIGINT AS customers,
         count(*) FILTER (WHERE status = 'completed' AND trip_id IN (SELECT trip_id FROM ratings)) AS rated
  FROM b GROUP BY 1
),
d AS (
  SELECT strftime(b.start_ts, '%Y-%m') AS month, count(DISTINCT v.driver_id) AS drivers
  FROM b JOIN vehicles v ON v.vehicle_id = b.vehicle_id WHERE b.status = 'completed' GROUP BY 1
)
SELECT m.month, completed, cancelled, in_progress, other_status, revenue,
       coalesce(d.drivers, 0)::BIGINT AS drivers, customers,
       CASE WHEN completed > 0 THEN rated::DOUBLE / completed END AS rated_share
FROM m LEFT JOIN d ON d.month = m.month
ORDER BY m.month
"""

CUSTOMER_VALUE_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, customer_id, final_fare FROM trips WHERE status = 'completed'),
s AS (
  SELECT c.customer_id, sum(t.final_fare)::DECIMAL(18,2) AS total_spend, count(*)::BIGINT AS completed_trips
  FROM t JOIN customers c ON c.customer_id = t.customer_id GROUP BY c.customer_id
)
SELECT s.customer_id, s.total_spend, s.completed_trips,
       (vip.customer_id IS NOT NULL) AS is_vip, q.quartile
FROM s
LEFT JOIN ({VIP_CUSTOMERS_SQL}) vip ON vip.customer_id = s.customer_id
LEFT JOIN ({SPEND_QUARTILES_SQL}) q ON q.customer_id = s.customer_id
"""
