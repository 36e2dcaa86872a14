"""The five analytical queries: peak hours, driver activity drop, VIP
customers, speed outliers and hourly demand features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import hour_index
from ridepulse.functions.sqltext import duck_mean
from ridepulse.operators.ranking import global_row_number
from ridepulse.sources.workspace import materialize


def peak_hours(by_hour: DataFrame) -> DataFrame:
    """Number the hours of day by trip count, busiest first, earlier hour on ties.

    ``by_hour`` has at most 24 rows, so one ordered window is enough.
    """
    w = Window.orderBy(F.col("total_trips").desc(), F.col("hour").asc())
    return by_hour.select("hour", "total_trips", F.row_number().over(w).cast("int").alias("rank"))


def _month_number(month: str = "month"):
    """``yyyy-MM`` as a running month count, so the calendar predecessor is n - 1."""
    return F.substring(F.col(month), 1, 4).cast("int") * 12 + F.substring(F.col(month), 6, 2).cast("int")


def driver_activity_drop(monthly: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Driver months whose trips fell by more than ``threshold_pct`` percent from
    the immediately preceding calendar month. Both months must have trips.

    The test is ``trips * 100 < prev * (100 - threshold)`` in integers, so an
    exact threshold drop is not reported.
    """
    w = Window.partitionBy("driver_id").orderBy("_m").rangeBetween(-1, -1)
    with_prev = monthly.withColumn("_m", _month_number()).withColumn(
        "prev_trips", F.max("trips").over(w)
    )
    drops = with_prev.filter(
        F.col("prev_trips").isNotNull()
        & (F.col("trips") * 100 < F.col("prev_trips") * (100 - threshold_pct))
    )
    pct = F.round(
        ((F.col("trips") - F.col("prev_trips")) * 100).cast("decimal(20,0)")
        / F.col("prev_trips").cast("decimal(19,0)"),
        2,
    ).cast("decimal(10,2)")
    return drops.select(
        "driver_id", "full_name", "month", "trips", "prev_trips", pct.alias("pct_change")
    ).orderBy("pct_change", "driver_id", "month")


def vip_customers(spend: DataFrame, fraction_denominator: int = 4) -> DataFrame:
    """The top ``floor(n / 4)`` customers by spend (null spend last, ties by id).

    Numbering is the distributed global row number; ``n`` is a scalar count.
    """
    numbered = global_row_number(
        spend.select("customer_id", "full_name", "total_spend"),
        [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()],
        "row_num",
    )
    n = numbered.agg(F.max("row_num")).first()[0] or 0
    return (
        numbered.filter(F.col("row_num") <= n // fraction_denominator)
        .select(
            "customer_id",
            "full_name",
            "total_spend",
            "row_num",
            F.lit(n).cast("long").alias("total_customers"),
            F.lit("VIP").alias("segment"),
        )
        .orderBy("row_num")
    )


def speed_outliers(speeds: DataFrame, k: int = 2) -> DataFrame:
    """Trips faster than mean + k population standard deviations (upper tail)."""
    measured = speeds.filter(F.col("speed_kmh").isNotNull())
    threshold = measured.agg(F.avg("speed_kmh") + F.lit(k) * F.stddev_pop("speed_kmh")).first()[0]
    if threshold is None:
        measured = measured.limit(0)
        threshold = 0.0
    return measured.filter(F.col("speed_kmh") > F.lit(threshold)).select(
        "trip_id",
        "distance_km",
        "duration_min",
        "speed_kmh",
        F.round("speed_kmh", 1).alias("speed_rounded"),
    )


def demand_features(hourly: DataFrame) -> DataFrame:
    """Hourly rows plus the trip count of the clock hour just before (0 if none).

    An equi-join on the hour index against the same rows shifted by one hour.
    """
    # One row per hour: materialise once, since both sides of the join read it.
    keyed = materialize(hourly.withColumn("_h", hour_index("date", "hour")))
    prev = keyed.select((F.col("_h") + 1).alias("_h"), F.col("trips").alias("prev_hour_trips"))
    return (
        keyed.join(prev, "_h", "left")
        .select(
            "date",
            "hour",
            "day_of_week",
            "trips",
            "avg_fare",
            "distinct_drivers",
            F.coalesce("prev_hour_trips", F.lit(0)).cast("long").alias("prev_hour_trips"),
        )
        .orderBy("date", "hour")
    )


# Reference queries (DuckDB) stating what each analysis returns. They take
# a different shape from the jobs (self-joins and correlated counts where the
# jobs use windows).

PEAK_HOURS_SQL = """
WITH h AS (
  SELECT hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS total_trips
  FROM (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed') GROUP BY 1
)
SELECT a.hour, a.total_trips,
       (SELECT count(*) FROM h b
        WHERE b.total_trips > a.total_trips OR (b.total_trips = a.total_trips AND b.hour <= a.hour))::INTEGER AS rank
FROM h a
"""

_MONTHLY = """
  SELECT d.driver_id, d.first_name || ' ' || d.last_name AS full_name,
         strftime(t.start_ts, '%Y-%m') AS month, count(*)::BIGINT AS trips
  FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts FROM trips WHERE status = 'completed') t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
  JOIN drivers d ON d.driver_id = v.driver_id
  GROUP BY d.driver_id, d.first_name, d.last_name, strftime(t.start_ts, '%Y-%m')
"""

_DRIVER_DROPS = f"""
WITH m AS ({_MONTHLY})
SELECT cur.driver_id, cur.full_name, cur.month, cur.trips, prev.trips AS prev_trips,
       (CASE WHEN cur.trips >= prev.trips THEN 1 ELSE -1 END *
        ((2 * abs(cur.trips - prev.trips) * 10000 + prev.trips) // (2 * prev.trips))
       )::DECIMAL(38,0) * 0.01::DECIMAL(3,2) AS pct_raw
FROM m cur JOIN m prev
  ON prev.driver_id = cur.driver_id
 AND prev.month = strftime(CAST(cur.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE cur.trips * 100 < prev.trips * 95
"""

DRIVER_ACTIVITY_DROP_SQL = f"""
SELECT driver_id, full_name, month, trips, prev_trips, pct_raw::DECIMAL(10,2) AS pct_change
FROM ({_DRIVER_DROPS})
ORDER BY pct_change, driver_id, month
"""

_SPEND = """
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
         sum(t.final_fare)::DECIMAL(18,2) AS total_spend
  FROM (SELECT DISTINCT trip_id, customer_id, final_fare FROM trips WHERE status = 'completed') t
  JOIN customers c ON c.customer_id = t.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name
"""

VIP_CUSTOMERS_SQL = f"""
WITH s AS ({_SPEND}),
n AS (SELECT count(*) AS total_customers FROM s),
ranked AS (
  SELECT s.*, row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id) AS row_num FROM s
)
SELECT customer_id, full_name, total_spend, row_num::BIGINT AS row_num,
       total_customers::BIGINT AS total_customers, 'VIP' AS segment
FROM ranked, n
WHERE row_num <= total_customers // 4
ORDER BY row_num
"""

_SPEEDS = """
  SELECT trip_id, distance_km, minutes::BIGINT AS duration_min,
         (distance_km * 60 / minutes)::DOUBLE AS speed_kmh
  FROM (
    SELECT trip_id, distance_km, date_sub('minute', start_ts, end_ts) AS minutes
    FROM (SELECT DISTINCT trip_id, start_ts, end_ts, distance_km FROM trips
          WHERE status = 'completed' AND end_ts IS NOT NULL)
  )
  WHERE minutes >= 1
"""

SPEED_OUTLIERS_SQL = f"""
WITH s AS ({_SPEEDS}),
st AS (SELECT avg(speed_kmh) + 2 * stddev_pop(speed_kmh) AS threshold FROM s WHERE speed_kmh IS NOT NULL)
SELECT trip_id, distance_km, duration_min, speed_kmh, round(speed_kmh, 1) AS speed_rounded
FROM s, st WHERE speed_kmh > threshold
"""

_HOURLY = """
  SELECT CAST(t.start_ts AS DATE) AS date, hour(t.start_ts)::INTEGER AS hour,
         (dayofweek(t.start_ts) + 1)::INTEGER AS day_of_week, count(*)::BIGINT AS trips,
         {avg}::DECIMAL(12,6) AS avg_fare,
         count(DISTINCT v.driver_id)::BIGINT AS distinct_drivers
  FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts, final_fare FROM trips WHERE status = 'completed') t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
  GROUP BY 1, 2, 3
"""

DEMAND_FEATURES_SQL = f"""
WITH h AS ({_HOURLY.format(avg=duck_mean('sum(t.final_fare)', 'count(t.final_fare)', 6))})
SELECT a.*, coalesce((SELECT b.trips FROM h b
                      WHERE b.date + make_time(b.hour, 0, 0) = a.date + make_time(a.hour, 0, 0) - INTERVAL 1 HOUR), 0)::BIGINT
            AS prev_hour_trips
FROM h a ORDER BY a.date, a.hour
"""
