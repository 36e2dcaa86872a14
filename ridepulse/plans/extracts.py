"""The five analysis extracts: hourly, per driver and month, per customer,
per trip speed, and per date and hour.

Joins to dimension tables happen after the trips are aggregated to the
granularity of the join key, so a hot customer or vehicle (one may hold a
third of all trips) is combined map-side before any shuffle on that key, and
the join carries one row per (key, group) instead of one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import full_name, month_label, whole_minutes
from ridepulse.functions.sqltext import duck_mean
from ridepulse.operators.trips import completed_trips, mean_half_up, vehicle_owners


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Completed trips per hour of day (hours without trips have no row)."""
    return (
        completed_trips(trips, "start_ts")
        .groupBy(F.hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def driver_monthly_trips(trips: DataFrame, vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Completed trips per driver (the vehicle's owner) and calendar month."""
    per_vehicle = (
        completed_trips(trips, "vehicle_id", "start_ts")
        .groupBy("vehicle_id", month_label("start_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    names = drivers.select("driver_id", full_name().alias("full_name"))
    return (
        per_vehicle.join(vehicle_owners(vehicles), "vehicle_id")
        .groupBy("driver_id", "month")
        .agg(F.sum("trips").alias("trips"))
        .join(names, "driver_id")
        .select("driver_id", "full_name", "month", F.col("trips").cast("long").alias("trips"))
    )


def customer_spend(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum of completed fares per known customer; null when every fare is null."""
    spend = completed_trips(trips, "customer_id", "final_fare").groupBy("customer_id").agg(
        F.sum("final_fare").alias("total_spend")
    )
    names = customers.select("customer_id", full_name().alias("full_name"))
    return spend.join(names, "customer_id").select(
        "customer_id", "full_name", F.col("total_spend").cast("decimal(18,2)").alias("total_spend")
    )


def trip_speeds(trips: DataFrame) -> DataFrame:
    """Distance, whole minutes and average speed of completed trips lasting a minute or more."""
    timed = completed_trips(trips, "start_ts", "end_ts", "distance_km").filter(
        F.col("end_ts").isNotNull()
    )
    return (
        timed.withColumn("duration_min", whole_minutes())
        .filter(F.col("duration_min") >= 1)
        .select(
            "trip_id",
            "distance_km",
            "duration_min",
            (F.col("distance_km") * F.lit(60) / F.col("duration_min"))
            .cast("double")
            .alias("speed_kmh"),
        )
    )


def hourly_demand(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Completed trips per date and hour with weekday, mean fare and distinct drivers.

    Trips are first reduced to (date, hour, vehicle) groups, then joined to
    the owners; a driver with several vehicles is counted once per hour.
    """
    per_vehicle = (
        completed_trips(trips, "vehicle_id", "start_ts", "final_fare")
        .groupBy(
            F.to_date("start_ts").alias("date"),
            F.hour("start_ts").alias("hour"),
            "vehicle_id",
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("final_fare").alias("fare_sum"),
            F.count("final_fare").alias("fare_n"),
        )
    )
    return (
        per_vehicle.join(vehicle_owners(vehicles), "vehicle_id")
        .groupBy("date", "hour")
        .agg(
            F.sum("n").alias("trips"),
            F.sum("fare_sum").alias("fare_sum"),
            F.sum("fare_n").alias("fare_n"),
            F.count_distinct("driver_id").alias("distinct_drivers"),
        )
        .select(
            "date",
            "hour",
            F.dayofweek("date").alias("day_of_week"),
            F.col("trips").cast("long").alias("trips"),
            mean_half_up("fare_sum", "fare_n", 6).cast("decimal(12,6)").alias("avg_fare"),
            "distinct_drivers",
        )
    )


# Reference queries (DuckDB) stating what each extract returns.

TRIPS_BY_HOUR_SQL = """
SELECT hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS total_trips
FROM (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed')
GROUP BY 1
"""

DRIVER_MONTHLY_TRIPS_SQL = """
SELECT d.driver_id, d.first_name || ' ' || d.last_name AS full_name,
       strftime(t.start_ts, '%Y-%m') AS month, count(*)::BIGINT AS trips
FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts FROM trips WHERE status = 'completed') t
JOIN vehicles v ON v.vehicle_id = t.vehicle_id
JOIN drivers d ON d.driver_id = v.driver_id
GROUP BY d.driver_id, d.first_name, d.last_name, strftime(t.start_ts, '%Y-%m')
"""

CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       sum(t.final_fare)::DECIMAL(18,2) AS total_spend
FROM (SELECT DISTINCT trip_id, customer_id, final_fare FROM trips WHERE status = 'completed') t
JOIN customers c ON c.customer_id = t.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

TRIP_SPEEDS_SQL = """
SELECT trip_id, distance_km, minutes::BIGINT AS duration_min,
       (distance_km * 60 / minutes)::DOUBLE AS speed_kmh
FROM (
  SELECT trip_id, distance_km, date_sub('minute', start_ts, end_ts) AS minutes
  FROM (SELECT DISTINCT trip_id, start_ts, end_ts, distance_km FROM trips
        WHERE status = 'completed' AND end_ts IS NOT NULL)
)
WHERE minutes >= 1
"""

HOURLY_DEMAND_SQL = f"""
SELECT CAST(t.start_ts AS DATE) AS date, hour(t.start_ts)::INTEGER AS hour,
       (dayofweek(t.start_ts) + 1)::INTEGER AS day_of_week, count(*)::BIGINT AS trips,
       {duck_mean('sum(t.final_fare)', 'count(t.final_fare)', 6)}::DECIMAL(12,6) AS avg_fare,
       count(DISTINCT v.driver_id)::BIGINT AS distinct_drivers
FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts, final_fare FROM trips WHERE status = 'completed') t
JOIN vehicles v ON v.vehicle_id = t.vehicle_id
GROUP BY 1, 2, 3
"""
