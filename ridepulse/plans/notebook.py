"""The notebook's analyses and the tables behind its charts.

They differ from the SQL analyses on purpose: the driver drop compares with
the previous *observed* month, VIPs are customers above the 75th percentile
of spend, outliers use the *sample* standard deviation, and the demand
feature is the previous *observed* hour.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import hour_index
from ridepulse.functions.sqltext import duck_mean
from ridepulse.operators.quantiles import interpolated_quantiles
from ridepulse.operators.sequence import previous_row_value
from ridepulse.plans.analyses import peak_hours
from ridepulse.sources.workspace import materialize

QUARTILES = (1, 2, 3, 4)


def top_hours(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest hours of ``peak_hours``."""
    return ranked.filter(F.col("rank") <= n).orderBy("rank")


def activity_drop_observed(monthly: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Change against the driver's previous observed month; keeps falls beyond the threshold."""
    w = Window.partitionBy("driver_id").orderBy("month")
    with_prev = monthly.withColumn("prev_trips", F.lag("trips").over(w))
    pct = (F.col("trips") - F.col("prev_trips")).cast("double") / F.col("prev_trips") * 100
    return (
        with_prev.filter(F.col("prev_trips").isNotNull())
        .withColumn("pct_change", pct)
        .filter(F.col("pct_change") < -threshold_pct)
        .select("driver_id", "full_name", "month", "trips", "prev_trips", "pct_change")
        .orderBy("driver_id", "month")
    )


def dropping_driver_history(monthly: DataFrame, drops: DataFrame, n: int = 5) -> DataFrame:
    """All monthly rows of the ``n`` lowest driver ids flagged in ``drops``."""
    chosen = drops.select("driver_id").distinct().orderBy("driver_id").limit(n)
    return (
        monthly.join(chosen, "driver_id", "left_semi")
        .select("driver_id", "full_name", "month", "trips")
        .orderBy("driver_id", "month")
    )


def quartile_edges(spend: DataFrame) -> list[Decimal | None]:
    """Interpolated 25th, 50th and 75th percentiles of total spend."""
    return interpolated_quantiles(spend, "total_spend", [0.25, 0.5, 0.75])


def label_quartiles(spend: DataFrame, edges: list[Decimal | None]) -> DataFrame:
    """Quartile 4 up to q25 (minimum included), 3 up to q50, 2 up to q75, 1 above.

    Bins are right-closed; when edges coincide the lowest-spend bin wins.
    """
    q25, q50, q75 = edges
    s = F.col("total_spend")
    if q25 is None:
        label = F.lit(None).cast("int")
    else:
        label = (
            F.when(s <= F.lit(q25), 4)
            .when(s <= F.lit(q50), 3)
            .when(s <= F.lit(q75), 2)
            .otherwise(1)
        )
    return spend.filter(s.isNotNull()).select("customer_id", "total_spend", label.cast("int").alias("quartile"))


def spend_quartiles(spend: DataFrame) -> DataFrame:
    """Each spending customer's value quartile, 1 being the highest.

    The spend table (one row per customer) is read twice, for the edges and
    for the labels, so it is materialised once.
    """
    spend = materialize(spend)
    return label_quartiles(spend, quartile_edges(spend))


def _quartile_spine(spark) -> DataFrame:
    return spark.range(1, 5).select(F.col("id").cast("int").alias("quartile"))


def quartile_shares(labelled: DataFrame) -> DataFrame:
    """Customers per quartile and their share in percent to one decimal."""
    spark = labelled.sparkSession
    counts = labelled.groupBy("quartile").agg(F.count(F.lit(1)).alias("customers"))
    total = labelled.count()
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    pct = (
        F.round((customers * 100).cast("decimal(20,0)") / F.lit(total).cast("decimal(19,0)"), 1)
        if total
        else F.lit(0)
    )
    return (
        _quartile_spine(spark)
        .join(counts, "quartile", "left")
        .select("quartile", customers.alias("customers"), pct.cast("decimal(4,1)").alias("pct"))
        .orderBy("quartile")
    )


def vip_by_quartile(labelled: DataFrame) -> DataFrame:
    """Customers above the 75th percentile of spend."""
    return labelled.filter(F.col("quartile") == 1).select("customer_id", "total_spend")


def quartile_mean_spend(labelled: DataFrame) -> DataFrame:
    """Mean spend per quartile as a double; empty quartiles give null."""
    means = labelled.groupBy("quartile").agg(
        (F.sum("total_spend").cast("double") / F.count("total_spend")).alias("mean_spend")
    )
    return _quartile_spine(labelled.sparkSession).join(means, "quartile", "left").orderBy("quartile")


def speed_summary(speeds: DataFrame, k: int = 2) -> dict:
    """Mean, sample standard deviation and threshold of the measured speeds (one row)."""
    row = (
        speeds.filter(F.col("speed_kmh").isNotNull())
        .agg(
            F.count("speed_kmh").alias("n"),
            F.avg("speed_kmh").alias("mean"),
            F.stddev_samp("speed_kmh").alias("std"),
            F.min("speed_kmh").alias("lo"),
            F.max("speed_kmh").alias("hi"),
        )
        .first()
    )
    n = row["n"]
    std = row["std"] if n >= 2 else None
    threshold = row["mean"] + k * std if std is not None else None
    return {"n": n, "mean": row["mean"], "std": std, "threshold": threshold, "lo": row["lo"], "hi": row["hi"]}


def _above(threshold) -> "F.Column":
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col("speed_kmh") > F.lit(float(threshold)), F.lit(False))


def speed_stats(speeds: DataFrame, k: int = 2, summary: dict | None = None) -> DataFrame:
    """One row: mean, sample σ, threshold = mean + kσ and the count above it."""
    s = summary or speed_summary(speeds, k)
    return speeds.agg(F.count_if(_above(s["threshold"])).alias("outliers")).select(
        F.lit(s["mean"]).cast("double").alias("mean_speed"),
        F.lit(s["std"]).cast("double").alias("std_speed"),
        F.lit(s["threshold"]).cast("double").alias("threshold"),
        F.col("outliers").cast("long").alias("outliers"),
    )


def speed_outliers_sample(speeds: DataFrame, k: int = 2, summary: dict | None = None) -> DataFrame:
    """Trips above the sample-σ threshold."""
    s = summary or speed_summary(speeds, k)
    return speeds.filter(_above(s["threshold"])).select("trip_id", "distance_km", "duration_min", "speed_kmh")


def flag_speed_outliers(speeds: DataFrame, k: int = 2, summary: dict | None = None) -> DataFrame:
    """Every trip's duration and distance with an outlier flag."""
    s = summary or speed_summary(speeds, k)
    return speeds.select("trip_id", "duration_min", "distance_km", _above(s["threshold"]).alias("is_outlier"))


def speed_histogram(speeds: DataFrame, bins: int = 50, summary: dict | None = None) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum speed.

    Bin b holds [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    The bin is first estimated from the quotient and then corrected against
    the computed edges, so values on an edge land in the bin the edge opens.
    """
    spark = speeds.sparkSession
    measured = speeds.filter(F.col("speed_kmh").isNotNull())
    s = summary or speed_summary(speeds)
    if not s["n"]:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, trips bigint")
    lo, hi = float(s["lo"]), float(s["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col("speed_kmh")

    def edge(b):
        return F.lit(lo) + b * F.lit(w)

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(x < edge(guess - 1), guess - 1)
        .when((x >= edge(guess)) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = measured.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("trips"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_low"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_high"),
            F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        )
        .orderBy("bin")
    )


def _kernel_sums(grid, h: float, chunk: int = 20_000):
    """Per-partition Gaussian kernel sums on the grid (numpy, chunked rows)."""
    import numpy as np
    import pandas as pd

    points = np.asarray(grid, dtype=float)

    def run(batches):
        acc = np.zeros(len(points))
        for pdf in batches:
            x = pdf["speed_kmh"].to_numpy(dtype=float)
            for start in range(0, len(x), chunk):
                c = x[start:start + chunk]
                acc += np.exp(-0.5 * ((points[:, None] - c[None, :]) / h) ** 2).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(1, len(points) + 1, dtype="int32"), "s": acc})

    return run


def speed_density(speeds: DataFrame, points: int = 200, summary: dict | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced speeds, Scott's bandwidth.

    Each partition sums its rows' kernels on the grid with numpy and emits one
    row per grid point; the partial sums are then added up by point, so the
    work is linear in the rows and no row is paired with the grid in Spark.
    """
    spark = speeds.sparkSession
    s = summary or speed_summary(speeds)
    empty = spark.createDataFrame([], "point int, x double, density double")
    if not s["n"] or s["n"] < 2 or not s["std"]:
        return empty
    n, lo, hi = s["n"], float(s["lo"]), float(s["hi"])
    h = s["std"] * n ** (-1 / 5)
    grid = [lo + k * (hi - lo) / (points - 1) for k in range(points)]
    scale = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = (
        speeds.filter(F.col("speed_kmh").isNotNull())
        .select("speed_kmh")
        .mapInPandas(_kernel_sums(grid, h), "point int, s double")
        .groupBy("point")
        .agg(F.sum("s").alias("s"))
    )
    xs = spark.createDataFrame([(i + 1, g) for i, g in enumerate(grid)], "point int, x double")
    return (
        xs.join(sums, "point", "left")
        .select("point", "x", (F.coalesce("s", F.lit(0.0)) * F.lit(scale)).alias("density"))
        .orderBy("point")
    )


def demand_features_observed(hourly: DataFrame) -> DataFrame:
    """Hourly rows plus the previous observed row's trips; the first row is dropped.

    Hourly rows are split into monthly blocks (see
    :func:`ridepulse.operators.sequence.previous_row_value`).
    """
    keyed = hourly.withColumn("_h", hour_index("date", "hour"))
    with_prev = previous_row_value(
        keyed, "_h", "trips", F.year("date") * 12 + F.month("date"), "prev_hour_trips"
    )
    return (
        with_prev.filter(F.col("prev_hour_trips").isNotNull())
        .select(
            "date", "hour", "day_of_week", "trips", "avg_fare", "distinct_drivers",
            F.col("prev_hour_trips").cast("long").alias("prev_hour_trips"),
        )
        .orderBy("date", "hour")
    )


def demand_first_week(features: DataFrame, n: int = 168) -> DataFrame:
    """The first ``n`` rows in (date, hour) order."""
    return features.orderBy("date", "hour").limit(n)


# Reference queries (DuckDB) stating what each notebook table holds.

_PEAK = """
  SELECT hour, total_trips, row_number() OVER (ORDER BY total_trips DESC, hour)::INTEGER AS rank
  FROM (SELECT hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS total_trips
        FROM (SELECT DISTINCT trip_id, start_ts FROM trips WHERE status = 'completed') GROUP BY 1)
"""

TOP_HOURS_SQL = f"SELECT * FROM ({_PEAK}) WHERE rank <= 10 ORDER BY rank"

_MONTHLY = """
  SELECT d.driver_id, d.first_name || ' ' || d.last_name AS full_name,
         strftime(t.start_ts, '%Y-%m') AS month, count(*)::BIGINT AS trips
  FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts FROM trips WHERE status = 'completed') t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
  JOIN drivers d ON d.driver_id = v.driver_id
  GROUP BY d.driver_id, d.first_name, d.last_name, strftime(t.start_ts, '%Y-%m')
"""

_OBSERVED_DROPS = f"""
  WITH m AS ({_MONTHLY}),
  p AS (
    SELECT cur.*, (SELECT prev.trips FROM m prev WHERE prev.driver_id = cur.driver_id
                   AND prev.month = (SELECT max(x.month) FROM m x
                                     WHERE x.driver_id = cur.driver_id AND x.month < cur.month)) AS prev_trips
    FROM m cur
  )
  SELECT driver_id, full_name, month, trips, prev_trips,
         (trips - prev_trips)::DOUBLE / prev_trips * 100 AS pct_change
  FROM p WHERE prev_trips IS NOT NULL AND (trips - prev_trips)::DOUBLE / prev_trips * 100 < -5
"""

ACTIVITY_DROP_OBSERVED_SQL = f"SELECT * FROM ({_OBSERVED_DROPS}) ORDER BY driver_id, month"

DROPPING_DRIVER_HISTORY_SQL = f"""
WITH m AS ({_MONTHLY}),
chosen AS (SELECT DISTINCT driver_id FROM ({_OBSERVED_DROPS}) ORDER BY driver_id LIMIT 5)
SELECT driver_id, full_name, month, trips FROM m WHERE driver_id IN (SELECT driver_id FROM chosen)
ORDER BY driver_id, month
"""

_LABELLED = """
  WITH s AS (
    SELECT c.customer_id, sum(t.final_fare)::DECIMAL(18,2) AS total_spend
    FROM (SELECT DISTINCT trip_id, customer_id, final_fare FROM trips WHERE status = 'completed') t
    JOIN customers c ON c.customer_id = t.customer_id
    GROUP BY c.customer_id
  ),
  v AS (SELECT * FROM s WHERE total_spend IS NOT NULL),
  o AS (SELECT total_spend AS x, row_number() OVER (ORDER BY total_spend) - 1 AS i FROM v),
  n AS (SELECT count(*) AS cnt FROM v),
  pos AS (
    SELECT p, (cnt - 1) * p AS at_pos, floor((cnt - 1) * p)::BIGINT AS lo_i, cnt
    FROM (VALUES (0.25::DECIMAL(3,2)), (0.50::DECIMAL(3,2)), (0.75::DECIMAL(3,2))) ps(p), n
  ),
  e AS (
    SELECT p, lo.x + (hi.x - lo.x) * (at_pos - lo_i) AS edge
    FROM pos JOIN o lo ON lo.i = pos.lo_i JOIN o hi ON hi.i = least(pos.lo_i + 1, pos.cnt - 1)
  ),
  q AS (
    SELECT max(edge) FILTER (WHERE p = 0.25) AS q25, max(edge) FILTER (WHERE p = 0.50) AS q50,
           max(edge) FILTER (WHERE p = 0.75) AS q75 FROM e
  )
  SELECT customer_id, total_spend,
         (CASE WHEN total_spend <= q25 THEN 4 WHEN total_spend <= q50 THEN 3
               WHEN total_spend <= q75 THEN 2 ELSE 1 END)::INTEGER AS quartile
  FROM v, q
"""

SPEND_QUARTILES_SQL = _LABELLED

QUARTILE_SHARES_SQL = f"""
WITH l AS ({_LABELLED}), n AS (SELECT count(*) AS total FROM l)
SELECT k.quartile::INTEGER AS quartile, count(l.customer_id)::BIGINT AS customers,
       (CASE WHEN max(n.total) = 0 THEN 0
             ELSE (2 * count(l.customer_id) * 1000 + max(n.total)) // (2 * max(n.total)) END
       )::DECIMAL(38,0) * 0.1::DECIMAL(2,1) AS pct_raw
FROM (VALUES (1), (2), (3), (4)) k(quartile) CROSS JOIN n
LEFT JOIN l ON l.quartile = k.quartile
GROUP BY k.quartile
"""

QUARTILE_SHARES_SQL = f"""
SELECT quartile, customers, pct_raw::DECIMAL(4,1) AS pct FROM ({QUARTILE_SHARES_SQL}) ORDER BY quartile
"""

VIP_BY_QUARTILE_SQL = f"SELECT customer_id, total_spend FROM ({_LABELLED}) WHERE quartile = 1"

QUARTILE_MEAN_SPEND_SQL = f"""
WITH l AS ({_LABELLED})
SELECT k.quartile::INTEGER AS quartile, (sum(l.total_spend)::DOUBLE / count(l.total_spend)) AS mean_spend
FROM (VALUES (1), (2), (3), (4)) k(quartile) LEFT JOIN l ON l.quartile = k.quartile
GROUP BY k.quartile ORDER BY 1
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

_SPEED_STATS = f"""
  SELECT avg(speed_kmh) AS mean_speed, stddev_samp(speed_kmh) AS std_speed,
         avg(speed_kmh) + 2 * stddev_samp(speed_kmh) AS threshold
  FROM ({_SPEEDS}) WHERE speed_kmh IS NOT NULL
"""

SPEED_STATS_SQL = f"""
SELECT st.mean_speed, st.std_speed, st.threshold,
       (SELECT count(*) FROM ({_SPEEDS}) s WHERE s.speed_kmh > st.threshold)::BIGINT AS outliers
FROM ({_SPEED_STATS}) st
"""

SPEED_OUTLIERS_SAMPLE_SQL = f"""
SELECT s.trip_id, s.distance_km, s.duration_min, s.speed_kmh
FROM ({_SPEEDS}) s, ({_SPEED_STATS}) st WHERE s.speed_kmh > st.threshold
"""

FLAG_SPEED_OUTLIERS_SQL = f"""
SELECT s.trip_id, s.duration_min, s.distance_km, coalesce(s.speed_kmh > st.threshold, false) AS is_outlier
FROM ({_SPEEDS}) s, ({_SPEED_STATS}) st
"""

SPEED_HISTOGRAM_SQL = f"""
WITH s AS (SELECT speed_kmh AS x FROM ({_SPEEDS}) WHERE speed_kmh IS NOT NULL),
r AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM s),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM b),
binned AS (
  SELECT 1 + (SELECT count(*) FROM range(1, 50) e(k) WHERE s.x >= w.lo + e.k * w.w) AS bin FROM s, w
)
SELECT k.bin::INTEGER AS bin, w.lo + (k.bin - 1) * w.w AS bin_low, w.lo + k.bin * w.w AS bin_high,
       (SELECT count(*) FROM binned WHERE binned.bin = k.bin)::BIGINT AS trips
FROM range(1, 51) k(bin), w ORDER BY 1
"""

SPEED_DENSITY_SQL = f"""
WITH s AS (SELECT speed_kmh AS x FROM ({_SPEEDS}) WHERE speed_kmh IS NOT NULL),
p AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM s),
h AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM p WHERE n >= 2 AND sd > 0),
g AS (SELECT k + 1 AS point, lo + k * (hi - lo) / 199 AS gx FROM h, range(0, 200) r(k))
SELECT g.point::INTEGER AS point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - s.x) / h.h, 2))) / (h.n * h.h * sqrt(2 * pi())) AS density
FROM g, s, h GROUP BY g.point, g.gx, h.n, h.h ORDER BY 1
"""

_HOURLY_TEXT = """
  SELECT CAST(t.start_ts AS DATE) AS date, hour(t.start_ts)::INTEGER AS hour,
         (dayofweek(t.start_ts) + 1)::INTEGER AS day_of_week, count(*)::BIGINT AS trips,
         {avg}::DECIMAL(12,6) AS avg_fare,
         count(DISTINCT v.driver_id)::BIGINT AS distinct_drivers
  FROM (SELECT DISTINCT trip_id, vehicle_id, start_ts, final_fare FROM trips WHERE status = 'completed') t
  JOIN vehicles v ON v.vehicle_id = t.vehicle_id
  GROUP BY 1, 2, 3
"""

_OBSERVED_FEATURES = f"""
  WITH h AS ({_HOURLY_TEXT.format(avg=duck_mean('sum(t.final_fare)', 'count(t.final_fare)', 6))})
  SELECT * FROM (
    SELECT h.*, lag(trips) OVER (ORDER BY date, hour) AS prev_hour_trips FROM h
  ) WHERE prev_hour_trips IS NOT NULL
"""

DEMAND_FEATURES_OBSERVED_SQL = f"SELECT * FROM ({_OBSERVED_FEATURES}) ORDER BY date, hour"

DEMAND_FIRST_WEEK_SQL = f"SELECT * FROM ({_OBSERVED_FEATURES}) ORDER BY date, hour LIMIT 168"


def run_all(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every notebook analysis on the loaded extracts; one row per analysis
    table with its row count."""
    # Parse each CSV extract once; every analysis then reads the checkpoint.
    loaded = {name: materialize(df) for name, df in extracts.items()}
    monthly = loaded["driver_monthly_trips"]
    spend = loaded["customer_spend"]
    speeds = loaded["trip_speeds"]
    summary = speed_summary(speeds)
    drops = activity_drop_observed(monthly)
    labelled = spend_quartiles(spend)
    observed = demand_features_observed(loaded["hourly_demand"])
    tables = {
        "top_hours": top_hours(peak_hours(loaded["trips_by_hour"])),
        "activity_drop_observed": drops,
        "dropping_driver_history": dropping_driver_history(monthly, drops),
        "spend_quartiles": labelled,
        "quartile_shares": quartile_shares(labelled),
        "vip_by_quartile": vip_by_quartile(labelled),
        "quartile_mean_spend": quartile_mean_spend(labelled),
        "speed_stats": speed_stats(speeds, summary=summary),
        "speed_outliers_sample": speed_outliers_sample(speeds, summary=summary),
        "speed_histogram": speed_histogram(speeds, summary=summary),
        "speed_density": speed_density(speeds, summary=summary),
        "flag_speed_outliers": flag_speed_outliers(speeds, summary=summary),
        "demand_features_observed": observed,
        "demand_first_week": demand_first_week(observed),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
