"""Service and revenue assurance reports: where and when cancellations
concentrate, which fares depart from the tariff, how monthly customer cohorts
return, how much of each week a driver spends on trips, and what riders write
with each score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import metered_fare, month_label, whole_minutes
from ridepulse.operators.trips import completed_trips, distinct_trips, vehicle_owners
from ridepulse.plans.demand import NORMAL_HOURS, PEAK_HOURS, _in_ranges
from ridepulse.schema import CANCELLED, COMPLETED


def _hour_band(ts: str = "start_ts"):
    h = F.hour(ts)
    return F.when(_in_ranges(h, PEAK_HOURS), "peak").when(_in_ranges(h, NORMAL_HOURS), "normal").otherwise("off_peak")


def cancellation_rates(trips: DataFrame) -> DataFrame:
    """Per (weekday/weekend, hour band): finished bookings (completed or
    cancelled), cancellations and the cancelled share."""
    t = distinct_trips(trips, "start_ts", "status", where=F.col("status").isin(COMPLETED, CANCELLED))
    day_type = F.when(F.dayofweek("start_ts").isin(1, 7), "weekend").otherwise("weekday")
    band = _hour_band()
    return (
        t.groupBy(day_type.alias("day_type"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == CANCELLED).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("bookings"))
    )


def daily_service_quality(trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per start date: completed trips, how many of them riders rated, ratings and their mean score.

    Scores outside 1 to 5 don't count. Tables stored by trip_id are only shuffled by day.
    """
    scores = ratings.filter(F.col("score").between(1, 5)).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    return (
        completed_trips(trips, "start_ts")
        .join(scores, "trip_id", "left")
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("completed_trips"),
            F.count("n").alias("rated_trips"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ratings"),
            (F.sum("total").cast("double") / F.sum("n")).alias("mean_score"),
        )
    )


def cancellation_hotspots(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Per origin grid cell and hour band: finished bookings, cancellations and
    the cancelled share, most cancellations first.

    A cell is the square of ``1 / cells_per_degree`` degrees whose south-west
    corner is the origin rounded down (0.01 degrees is about 1.1 km). Trips
    without an origin, or with the (0, 0) placeholder, are left out. The
    aggregation combines map-side, so a cell holding a large share of the
    trips is a handful of partial rows per task.
    """
    known = (
        F.col("status").isin(COMPLETED, CANCELLED)
        & F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & ~((F.col("origin_lat") == 0) & (F.col("origin_lon") == 0))
    )
    t = distinct_trips(trips, "start_ts", "status", "origin_lat", "origin_lon", where=known)
    size = F.lit(cells_per_degree)

    def corner(c: str):
        return (F.floor(F.col(c) * size) / size).cast("decimal(12,6)")

    return (
        t.groupBy(corner("origin_lat").alias("cell_lat"), corner("origin_lon").alias("cell_lon"), _hour_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == CANCELLED).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("bookings"))
        .orderBy(F.col("cancelled").desc(), "cell_lat", "cell_lon", "band")
    )


def driver_utilisation(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per driver and week (starting Monday): completed trips, clock hours with
    at least one trip start, their share of the week's 168 hours, and whole
    minutes spent on trips that have a later end.

    A driver is the owner of the trip's vehicle; each distinct (vehicle, owner)
    pair counts once. Trips are first reduced per (vehicle, clock hour), so a
    busy driver is at most one row per vehicle and hour before the join, and
    the per-hour rows of a driver then collapse to one row per hour and week.
    """
    t = completed_trips(trips, "vehicle_id", "start_ts", "end_ts")
    minutes = F.when(F.col("end_ts") > F.col("start_ts"), whole_minutes()).otherwise(F.lit(0))
    per_vehicle_hour = t.groupBy("vehicle_id", F.date_trunc("hour", "start_ts").alias("slot")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(minutes).alias("minutes")
    )
    owners = vehicle_owners(vehicles).filter(F.col("driver_id").isNotNull()).distinct()
    per_driver_hour = (
        per_vehicle_hour.join(owners, "vehicle_id")
        .groupBy("driver_id", "slot")
        .agg(F.sum("trips").alias("trips"), F.sum("minutes").alias("minutes"))
    )
    return (
        per_driver_hour.groupBy("driver_id", F.date_trunc("week", "slot").cast("date").alias("week_start"))
        .agg(
            F.sum("trips").cast("long").alias("completed_trips"),
            F.count(F.lit(1)).alias("active_hours"),
            F.sum("minutes").cast("long").alias("trip_minutes"),
        )
        .withColumn("active_hour_share", F.col("active_hours").cast("double") / F.lit(168.0))
        .select("driver_id", "week_start", "completed_trips", "active_hours", "active_hour_share", "trip_minutes")
        .orderBy("driver_id", "week_start")
    )


# Lower edges, in km, of the distance bands for fare-per-km reporting.
DISTANCE_BAND_EDGES = (0, 2, 5, 10, 20)


def fare_per_km_by_distance_band(trips: DataFrame, edges=DISTANCE_BAND_EDGES) -> DataFrame:
    """Per distance band: completed trips, the priced ones (distance and final
    fare both known), their summed distance and fare, fare per km and mean fare.

    A band holds distances from its lower edge up to the next edge; the last
    band is open. Trips without a distance, or with a negative one, form the
    "unknown" band. Sums are combined map-side per band, so a band holding
    most trips adds no skew.
    """
    t = completed_trips(trips, "distance_km", "final_fare")
    km = F.col("distance_km")
    low = F.lit(None).cast("int")
    for e in edges:
        low = F.when(km >= e, F.lit(e)).otherwise(low)
    labels = {e: (f"{e}-{n}" if n is not None else f"{e}+") for e, n in zip(edges, list(edges[1:]) + [None])}
    label = F.lit("unknown")
    for e, text in labels.items():
        label = F.when(F.col("band_low_km") == e, F.lit(text)).otherwise(label)
    priced = km.isNotNull() & F.col("final_fare").isNotNull()
    return (
        t.groupBy(low.alias("band_low_km"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(priced).alias("priced_trips"),
            F.sum(F.when(priced, km)).cast("decimal(18,2)").alias("total_km"),
            F.sum(F.when(priced, F.col("final_fare"))).cast("decimal(18,2)").alias("total_fare"),
        )
        .select(
            label.alias("distance_band"),
            "band_low_km",
            "trips",
            "priced_trips",
            "total_km",
            "total_fare",
            (F.col("total_fare").cast("double") / F.nullif(F.col("total_km").cast("double"), F.lit(0.0))).alias("fare_per_km"),
            (F.col("total_fare").cast("double") / F.nullif(F.col("priced_trips"), F.lit(0))).alias("avg_fare"),
        )
        .orderBy(F.col("band_low_km").asc_nulls_last())
    )


# Any run of whitespace or Unicode separator (including the no-break space)
# separates words in a rating comment.
WORD_BREAK = "[\\t\\n\\x0B\\f\\r\\p{Z}]+"


def rating_comment_summary(ratings: DataFrame) -> DataFrame:
    """Per score band ("1" to "5", or "invalid" for a missing or out-of-range
    score): ratings, ratings with a non-blank comment, their share, and the
    mean and longest comment in characters and the mean in words.

    Exact repeats of a rating row count once. Whole comments are measured;
    blank ones (only separators) count as no comment. Every measure is a sum,
    count or maximum, so each task combines its rows before the shuffle and a
    band holding most of the ratings costs no more than the others.
    """
    rows = ratings.select("rating_id", "score", "comment").distinct()
    text = F.trim(F.regexp_replace("comment", WORD_BREAK, " "))
    has_comment = F.coalesce(F.char_length(text) > 0, F.lit(False))
    chars = F.when(has_comment, F.char_length("comment"))
    words = F.when(has_comment, F.size(F.split(text, " ")))
    band = F.when(F.col("score").between(1, 5), F.col("score").cast("string")).otherwise(F.lit("invalid"))
    return (
        rows.groupBy(band.alias("score_band"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_if(has_comment).alias("comments"),
            F.avg(chars).alias("avg_comment_chars"),
            F.max(chars).alias("max_comment_chars"),
            F.avg(words).alias("avg_comment_words"),
        )
        .withColumn("comment_share", F.col("comments").cast("double") / F.col("ratings"))
        .select("score_band", "ratings", "comments", "comment_share",
                "avg_comment_chars", "max_comment_chars", "avg_comment_words")
        .orderBy("score_band")
    )


def fare_mismatch_by_month(trips: DataFrame) -> DataFrame:
    """Per month: completed trips whose stored fare and metered fare are both
    known, how many differ, their share, and the total stored-minus-metered gap."""
    priced = (
        completed_trips(trips, "start_ts", "end_ts", "distance_km", "final_fare")
        .withColumn("metered", metered_fare())
        .filter(F.col("metered").isNotNull() & F.col("final_fare").isNotNull())
    )
    return (
        priced.groupBy(month_label("start_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if(F.col("final_fare") != F.col("metered")).alias("mismatched"),
            F.sum(F.col("final_fare") - F.col("metered")).cast("decimal(18,2)").alias("fare_gap"),
        )
        .withColumn("mismatch_share", F.col("mismatched").cast("double") / F.col("checked"))
        .select("month", "checked", "mismatched", "mismatch_share", "fare_gap")
        .orderBy("month")
    )


def customer_cohorts(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first completed trip, and how
    many of each cohort ride again in every later month.

    Trips are reduced to distinct (customer, month) pairs before anything
    else, so a customer with very many trips is a handful of rows.
    """
    active = (
        completed_trips(trips, "customer_id", "start_ts")
        .select("customer_id", month_label("start_ts").alias("month"))
        .distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    tagged = active.join(first, "customer_id")
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        tagged.groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort")
        .withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size"))
        .select("cohort", "month", "cohort_size", "active_customers", "retention")
        .orderBy("cohort", "month")
    )


# Reference queries (DuckDB).

CANCELLATION_RATES_SQL = """
SELECT CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CASE WHEN hour(start_ts) BETWEEN 7 AND 9 OR hour(start_ts) BETWEEN 17 AND 19 THEN 'peak'
            WHEN hour(start_ts) BETWEEN 10 AND 16 OR hour(start_ts) BETWEEN 20 AND 22 THEN 'normal'
            ELSE 'off_peak' END AS band,
       count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       (count(*) FILTER (WHERE status = 'cancelled'))::DOUBLE / count(*) AS cancel_rate
FROM (SELECT DISTINCT trip_id, start_ts, status FROM trips WHERE status IN ('completed', 'cancelled'))
GROUP BY 1, 2
"""

CANCELLATION_HOTSPOTS_SQL = """
SELECT (floor(origin_lat * 100) / 100)::DECIMAL(12,6) AS cell_lat,
       (floor(origin_lon * 100) / 100)::DECIMAL(12,6) AS cell_lon,
       CASE WHEN hour(start_ts) BETWEEN 7 AND 9 OR hour(start_ts) BETWEEN 17 AND 19 THEN 'peak'
            WHEN hour(start_ts) BETWEEN 10 AND 16 OR hour(start_ts) BETWEEN 20 AND 22 THEN 'normal'
            ELSE 'off_peak' END AS band,
       count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       (count(*) FILTER (WHERE status = 'cancelled'))::DOUBLE / count(*) AS cancel_rate
FROM (SELECT DISTINCT trip_id, start_ts, status, origin_lat, origin_lon FROM trips
      WHERE status IN ('completed', 'cancelled') AND origin_lat IS NOT NULL AND origin_lon IS NOT NULL
        AND NOT (origin_lat = 0 AND origin_lon = 0))
GROUP BY 1, 2, 3
ORDER BY cancelled DESC, cell_lat, cell_lon, band
"""

DRIVER_UTILISATION_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, vehicle_id, start_ts, end_ts FROM trips WHERE status = 'completed'
),
o AS (SELECT DISTINCT vehicle_id, driver_id FROM vehicles WHERE driver_id IS NOT NULL),
h AS (
  SELECT o.driver_id, date_trunc('hour', t.start_ts) AS slot, count(*) AS trips,
         sum(CASE WHEN t.end_ts > t.start_ts THEN date_sub('minute', t.start_ts, t.end_ts) ELSE 0 END) AS minutes
  FROM t JOIN o USING (vehicle_id)
  GROUP BY 1, 2
)
SELECT driver_id, date_trunc('week', slot)::DATE AS week_start, sum(trips)::BIGINT AS completed_trips,
       count(*)::BIGINT AS active_hours, count(*)::DOUBLE / 168.0 AS active_hour_share,
       sum(minutes)::BIGINT AS trip_minutes
FROM h GROUP BY 1, 2 ORDER BY 1, 2
"""

FARE_PER_KM_BY_DISTANCE_BAND_SQL = """
WITH t AS (
  SELECT distance_km AS km, final_fare,
         CASE WHEN distance_km >= 20 THEN 20 WHEN distance_km >= 10 THEN 10 WHEN distance_km >= 5 THEN 5
              WHEN distance_km >= 2 THEN 2 WHEN distance_km >= 0 THEN 0 END AS band_low_km,
         distance_km IS NOT NULL AND final_fare IS NOT NULL AS priced
  FROM (SELECT DISTINCT trip_id, distance_km, final_fare FROM trips WHERE status = 'completed')
),
g AS (
  SELECT band_low_km, count(*)::BIGINT AS trips, count(*) FILTER (WHERE priced)::BIGINT AS priced_trips,
         sum(km) FILTER (WHERE priced)::DECIMAL(18,2) AS total_km,
         sum(final_fare) FILTER (WHERE priced)::DECIMAL(18,2) AS total_fare
  FROM t GROUP BY 1
)
SELECT CASE band_low_km WHEN 0 THEN '0-2' WHEN 2 THEN '2-5' WHEN 5 THEN '5-10' WHEN 10 THEN '10-20'
            WHEN 20 THEN '20+' ELSE 'unknown' END AS distance_band,
       band_low_km::INTEGER AS band_low_km, trips, priced_trips, total_km, total_fare,
       total_fare::DOUBLE / nullif(total_km::DOUBLE, 0) AS fare_per_km,
       total_fare::DOUBLE / nullif(priced_trips, 0) AS avg_fare
FROM g ORDER BY band_low_km NULLS LAST
"""

RATING_COMMENT_SUMMARY_SQL = r"""
WITH r AS (
  SELECT score, comment, trim(regexp_replace(comment, '[\t\n\x0B\f\r\p{Z}]+', ' ', 'g')) AS text
  FROM (SELECT DISTINCT rating_id, score, comment FROM ratings)
),
m AS (
  SELECT CASE WHEN score BETWEEN 1 AND 5 THEN score::VARCHAR ELSE 'invalid' END AS score_band,
         coalesce(length(text) > 0, false) AS has_comment, comment, text
  FROM r
)
SELECT score_band, count(*)::BIGINT AS ratings, count(*) FILTER (WHERE has_comment)::BIGINT AS comments,
       (count(*) FILTER (WHERE has_comment))::DOUBLE / count(*) AS comment_share,
       avg(length(comment)) FILTER (WHERE has_comment) AS avg_comment_chars,
       max(length(comment)) FILTER (WHERE has_comment)::INTEGER AS max_comment_chars,
       avg(len(string_split(text, ' '))) FILTER (WHERE has_comment) AS avg_comment_words
FROM m GROUP BY 1 ORDER BY 1
"""

FARE_MISMATCH_BY_MONTH_SQL = """
WITH p AS (
  SELECT start_ts, final_fare,
         round(5.00 + 1.50 * distance_km + 0.20 * date_sub('minute', start_ts, end_ts), 2) AS metered
  FROM (SELECT DISTINCT trip_id, start_ts, end_ts, distance_km, final_fare FROM trips WHERE status = 'completed')
)
SELECT strftime(start_ts, '%Y-%m') AS month, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE final_fare <> metered)::BIGINT AS mismatched,
       (count(*) FILTER (WHERE final_fare <> metered))::DOUBLE / count(*) AS mismatch_share,
       sum(final_fare - metered)::DECIMAL(18,2) AS fare_gap
FROM p WHERE metered IS NOT NULL AND final_fare IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT t.customer_id, strftime(t.start_ts, '%Y-%m') AS month
  FROM (SELECT DISTINCT trip_id, customer_id, start_ts FROM trips WHERE status = 'completed') t
  WHERE t.customer_id IN (SELECT customer_id FROM customers)
),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, a.month, s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN s USING (cohort)
GROUP BY f.cohort, a.month, s.cohort_size
ORDER BY 1, 2
"""

DAILY_SERVICE_QUALITY_SQL = """
WITH done AS (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed'),
scores AS (SELECT trip_id, count(*) AS n, sum(score) AS total FROM ratings WHERE score BETWEEN 1 AND 5 GROUP BY trip_id)
SELECT CAST(start_ts AS DATE) AS day, count(*)::BIGINT AS completed_trips, count(n)::BIGINT AS rated_trips,
       coalesce(sum(n), 0)::BIGINT AS ratings, sum(total)::DOUBLE / sum(n) AS mean_score
FROM done LEFT JOIN scores USING (trip_id) GROUP BY 1
"""
