"""Fleet planning: waiting times, vehicles in use, zone balance and suspicious drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.operators.trips import completed_trips, vehicle_owners
from ridepulse.plans.analyses import SPEED_OUTLIERS_SQL

EARTH_RADIUS_KM = 6371
HOUR_SECONDS = 3600


def _seconds(start: str, end: str) -> Column:
    """Whole seconds between two times of the clock, truncated."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def pickup_waiting_times(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Requests, unserved requests and waits until the trip starts, per date and hour of the request.

    A trip's wait runs from its earliest request and belongs to that request's hour. The 90th
    percentile is the smallest wait that at least nine in ten of the hour's waits don't exceed.
    """
    hour = [F.to_date("requested_at").alias("date"), F.hour("requested_at").alias("hour")]
    asked = requests.groupBy(*hour).agg(
        F.count("*").alias("requests"), F.count_if(F.col("trip_id").isNull()).alias("unserved")
    )
    earliest = requests.filter("trip_id IS NOT NULL").groupBy("trip_id").agg(F.min("requested_at").alias("requested_at"))
    waits = (
        completed_trips(trips, "start_ts").join(earliest, "trip_id").filter("start_ts >= requested_at")
        .select(*hour, _seconds("requested_at", "start_ts").alias("wait"))
        .groupBy("date", "hour", "wait").agg(F.count("*").alias("n"))
    )
    whole = Window.partitionBy("date", "hour")
    ranked = waits.withColumn("total", F.sum("n").over(whole)).withColumn("upto", F.sum("n").over(whole.orderBy("wait")))
    picked = ranked.groupBy("date", "hour").agg(
        F.sum("n").alias("pickups"),
        (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("mean_wait_s"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("wait"))).alias("p90_wait_s"),
    )
    return asked.join(picked, ["date", "hour"], "left").select(
        "date", "hour", "requests", "unserved", F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        "mean_wait_s", "p90_wait_s",
    )


def zone_balance(trips: DataFrame) -> DataFrame:
    """Trips that start and end in each cell of 0.01 degrees, per day type and hour; negative where vehicles run short."""

    def stop(lat: str, lon: str, at: str, pickup: int) -> Column:
        return F.struct(
            *((F.floor(F.col(c) * 100) / 100).cast("decimal(6,2)").alias(n) for c, n in ((lat, "zone_lat"), (lon, "zone_lon"))),
            F.when(F.dayofweek(at).isin(1, 7), "weekend").otherwise("weekday").alias("day_type"),
            F.hour(at).alias("hour"),
            F.lit(pickup).alias("pickup"),
        )

    done = completed_trips(trips, "start_ts", "end_ts", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    stops = done.select(
        F.inline(F.array(stop("origin_lat", "origin_lon", "start_ts", 1), stop("dest_lat", "dest_lon", "end_ts", 0)))
    ).filter("hour IS NOT NULL")
    counted = stops.groupBy("zone_lat", "zone_lon", "day_type", "hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    )
    return counted.withColumn("balance", F.col("dropoffs") - F.col("pickups"))


def _great_circle_km() -> Column:
    """Distance between origin and destination by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(F.col(c).cast("double")) for c in ("origin_lat", "origin_lon", "dest_lat", "dest_lon"))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def driver_anomaly_report(trips: DataFrame, vehicles: DataFrame, outliers: DataFrame) -> DataFrame:
    """Drivers with trips of outlying speed, or recorded as shorter than the straight line between their ends."""
    done = completed_trips(trips, "vehicle_id", "distance_km", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    flagged = done.join(outliers.select("trip_id", F.lit(True).alias("fast")), "trip_id", "left").select(
        "vehicle_id",
        F.coalesce("fast", F.lit(False)).alias("fast"),
        F.coalesce(F.col("distance_km").cast("double") < _great_circle_km(), F.lit(False)).alias("short"),
    )
    names = ("trips", "fast_trips", "short_trips", "anomalous_trips")
    per_vehicle = flagged.groupBy("vehicle_id").agg(
        F.count("*").alias("trips"), F.count_if("fast").alias("fast_trips"), F.count_if("short").alias("short_trips"),
        F.count_if(F.col("fast") | F.col("short")).alias("anomalous_trips"),
    )
    per_driver = per_vehicle.join(vehicle_owners(vehicles), "vehicle_id").groupBy("driver_id").agg(
        *(F.sum(n).alias(n) for n in names)
    )
    return per_driver.filter("anomalous_trips > 0").withColumn("anomalous_share", F.col("anomalous_trips") / F.col("trips"))


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Vehicles on a trip at once, at the peak and on average, per clock hour.

    Trips are cut at full hours. Within a vehicle's hour, each trip counts only from where
    earlier ones have ended, so overlaps count once. Starts and ends are then summed per second,
    which leaves at most one row a second to run through.
    """
    used = completed_trips(trips, "vehicle_id", "start_ts", "end_ts").filter("end_ts > start_ts")
    first = F.date_trunc("hour", "start_ts").cast("timestamp_ntz")
    last = F.date_trunc("hour", F.col("end_ts") - F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz")
    hours = used.select(
        "vehicle_id", "start_ts", "end_ts",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("at"),
    )
    parts = hours.select(
        "vehicle_id", "at",
        F.greatest(F.lit(0), _seconds("at", "start_ts")).alias("begin"),
        F.least(F.lit(HOUR_SECONDS), _seconds("at", "end_ts")).alias("end"),
    ).distinct()
    earlier = Window.partitionBy("vehicle_id", "at").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = parts.withColumn("begin", F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))).filter("end > begin")
    turns = alone.select("at", F.inline(F.array(
        F.struct(F.col("begin").alias("second"), F.lit(1).alias("change")), F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")),
    ))).groupBy("at", "second").agg(F.sum("change").alias("change"))
    running = turns.withColumn("vehicles", F.sum("change").over(Window.partitionBy("at").orderBy("second")))
    return running.groupBy("at").agg(
        F.max("vehicles").alias("peak_vehicles"),
        (-F.sum(F.col("second") * F.col("change")) / HOUR_SECONDS).alias("mean_vehicles"),
    ).select(F.to_date("at").alias("date"), F.hour("at").alias("hour"), "peak_vehicles", "mean_vehicles")


PICKUP_WAITING_TIMES_SQL = """
WITH first AS (SELECT trip_id, min(requested_at) AS r FROM trip_requests WHERE trip_id IS NOT NULL GROUP BY 1),
w AS (SELECT date_trunc('hour', r) AS h, date_sub('second', r, start_ts) AS s
      FROM (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed') JOIN first USING (trip_id)
      WHERE start_ts >= r),
p AS (SELECT h, count(*) AS pickups, avg(s) AS mean_wait_s,
             list_sort(list(s))[CAST((count(*) * 9 + 9) // 10 AS BIGINT)] AS p90_wait_s FROM w GROUP BY h),
q AS (SELECT date_trunc('hour', requested_at) AS h, count(*) AS requests,
             count(*) FILTER (trip_id IS NULL) AS unserved FROM trip_requests GROUP BY 1)
SELECT CAST(h AS DATE) AS date, hour(h)::INTEGER AS hour, requests, unserved, coalesce(pickups, 0)::BIGINT AS pickups,
       mean_wait_s, p90_wait_s
FROM q LEFT JOIN p USING (h)
"""

ZONE_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips WHERE status = 'completed'),
s AS (SELECT origin_lat AS lat, origin_lon AS lon, start_ts AS stopped, 1 AS p FROM t
      UNION ALL SELECT dest_lat, dest_lon, end_ts, 0 FROM t WHERE end_ts IS NOT NULL)
SELECT (floor(lat * 100) / 100)::DECIMAL(6,2) AS zone_lat, (floor(lon * 100) / 100)::DECIMAL(6,2) AS zone_lon,
       CASE WHEN dayofweek(stopped) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, hour(stopped)::INTEGER AS hour,
       sum(p)::BIGINT AS pickups, sum(1 - p)::BIGINT AS dropoffs, (count(*) - 2 * sum(p))::BIGINT AS balance
FROM s GROUP BY ALL
"""

DRIVER_ANOMALY_REPORT_SQL = f"""
WITH fast AS ({SPEED_OUTLIERS_SQL}),
t AS (SELECT v.driver_id, t.trip_id IN (SELECT trip_id FROM fast) AS fast,
             coalesce(distance_km < 2 * 6371 * asin(least(1, sqrt(
               sin(radians(dest_lat - origin_lat) / 2) ** 2 + cos(radians(origin_lat)) * cos(radians(dest_lat))
               * sin(radians(dest_lon - origin_lon) / 2) ** 2))), false) AS short
      FROM (SELECT DISTINCT * FROM trips WHERE status = 'completed') t JOIN vehicles v USING (vehicle_id))
SELECT driver_id, count(*) AS trips, count(*) FILTER (fast) AS fast_trips, count(*) FILTER (short) AS short_trips,
       count(*) FILTER (fast OR short) AS anomalous_trips, anomalous_trips / trips AS anomalous_share
FROM t GROUP BY driver_id HAVING anomalous_trips > 0
"""
