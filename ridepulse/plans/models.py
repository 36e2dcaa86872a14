"""Models over the demand and activity tables: an hourly demand forecast,
RFM customer scores and a driver churn classifier, trained with Spark ML on
features built by joins on period indexes and per-driver windows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import full_name, hour_index, month_label
from ridepulse.operators.trips import COMPLETED, completed_trips, vehicle_owners
from ridepulse.sources.workspace import materialize

FORECAST_START = dt.date(2026, 9, 17)
DEMAND_LAGS = (1, 2, 24, 168)


def demand_features_by_lag(filled: DataFrame, lags=DEMAND_LAGS) -> DataFrame:
    """Gap-free hourly counts with calendar features and lagged counts.

    Each lag is an equi-join on the hour index shifted by the lag, so every
    feature comes only from earlier hours.
    """
    base = filled.withColumn("h", hour_index("date", "hour")).withColumn("day_of_week", F.dayofweek("date"))
    out = base
    for lag in lags:
        shifted = base.select((F.col("h") + lag).alias("h"), F.col("trips").alias(f"lag_{lag}"))
        out = out.join(shifted, "h", "left")
    return out.withColumn("is_weekend", F.col("day_of_week").isin(1, 7).cast("int"))


def hourly_demand_forecast(filled: DataFrame, model_path: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Forecast trips per hour from ``start`` on, training only on earlier hours.

    A linear model on one indicator per (hour of day, weekday or weekend)
    slot plus the counts 1, 2, 24 and 168 hours earlier; the fitted model is
    saved to ``model_path``. Predictions are clipped at zero.
    """
    feats = demand_features_by_lag(filled).withColumn("slot", F.col("hour") * 2 + F.col("is_weekend"))
    # One row per hour of the period: materialise once for fitting and scoring.
    feats = materialize(feats)
    lag_cols = [f"lag_{lag}" for lag in DEMAND_LAGS]
    cutoff = F.lit(start).cast("date")
    train = feats.filter((F.col("date") < cutoff) & F.col(f"lag_{max(DEMAND_LAGS)}").isNotNull())
    test = feats.filter(F.col("date") >= cutoff)
    model = MLPipeline(stages=[
        OneHotEncoder(inputCols=["slot"], outputCols=["slot_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["slot_vec", *lag_cols], outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
    ]).fit(train.withColumn("label", F.col("trips").cast("double")))
    model.write().overwrite().save(model_path)
    return (
        model.transform(test)
        .select("date", "hour", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_trips"))
        .orderBy("date", "hour")
    )


def customer_segments_rfm(trips: DataFrame, customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5, 5 best) per customer with a completed trip.

    Score edges are approximate quintiles (sketches merged across partitions),
    broadcast as literals; no global sort of customers.
    """
    per_customer = (
        completed_trips(trips, "customer_id", "start_ts", "final_fare")
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date("start_ts")).alias("last_trip"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("final_fare"), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
        )
        .join(customers.select("customer_id", full_name().alias("full_name")), "customer_id")
    )
    if as_of is None:
        last = per_customer.agg(F.max("last_trip")).first()[0]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    scored = per_customer.withColumn("recency_days", F.date_diff(F.lit(as_of).cast("date"), F.col("last_trip")))
    probs = [0.2, 0.4, 0.6, 0.8]
    edges = scored.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("r"),
        F.percentile_approx("frequency", probs, 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, 10_000).alias("m"),
    ).first()

    def score(c, cuts, higher_is_better=True):
        s = F.lit(1)
        for cut in cuts or []:
            s = s + F.when(F.col(c).cast("double") > F.lit(float(cut)), 1).otherwise(0)
        return s if higher_is_better else F.lit(6) - s

    r, f, m = score("recency_days", edges["r"], False), score("frequency", edges["f"]), score("monetary", edges["m"])
    segment = (
        F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4), "champions")
        .when(F.col("f_score") >= 4, "loyal")
        .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), "new")
        .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), "at_risk")
        .when(F.col("r_score") <= 2, "hibernating")
        .otherwise("regular")
    )
    return (
        scored.select(
            "customer_id", "full_name", "recency_days", "frequency", "monetary",
            r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score"),
        )
        .withColumn("rfm_score", F.concat_ws("", "r_score", "f_score", "m_score"))
        .withColumn("segment", segment)
    )


def driver_month_activity(trips, vehicles, drivers, ratings) -> DataFrame:
    """Per driver and month with completed trips: trips, revenue and totals of the ratings given by the month's end."""
    rated = ratings.groupBy("trip_id", F.trunc("rated_at", "month").alias("rated_in")).agg(
        F.sum("score").alias("s"), F.count("score").alias("k")
    )
    done = completed_trips(trips, "vehicle_id", "start_ts", "final_fare")
    in_time = (
        done.select("trip_id", F.trunc("start_ts", "month").alias("month")).join(rated, "trip_id")
        .filter(F.col("rated_in") <= F.col("month")).groupBy("trip_id").agg(F.sum("s").alias("s"), F.sum("k").alias("k"))
    )
    per_vehicle = (
        done.join(in_time, "trip_id", "left")
        .groupBy("vehicle_id", month_label("start_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("final_fare").alias("revenue"),
             F.sum("s").alias("s"), F.sum("k").alias("k"))
    )
    m = (
        per_vehicle.join(vehicle_owners(vehicles), "vehicle_id")
        .join(drivers.select("driver_id", full_name().alias("full_name")), "driver_id")
        .groupBy("driver_id", "full_name", "month")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("s").alias("s"), F.sum("k").alias("k"))
    )
    return m.withColumn("m_idx", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))


def full_months(trips: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First days of the first and last month with completed trips on both their first and last day; None without any.

    A few stray trips before or after the recorded period don't make a month.
    """
    day = F.to_date("start_ts")
    months = (
        trips.filter(F.col("status") == COMPLETED).groupBy(F.trunc("start_ts", "month").alias("first"))
        .agg(F.min(day).alias("from"), F.max(day).alias("to"))
        .filter((F.col("from") == F.col("first")) & (F.col("to") == F.last_day("first")))
        .agg(F.min("first"), F.max("first")).first()
    )
    return (months[0], months[1]) if months[0] else None


def driver_churn_model(trips, vehicles, drivers, ratings, model_path: str, quality_path: str) -> DataFrame:
    """Probability that a driver churns after the last full month, and after the month before it.

    A driver churns after a month with fewer than half as many completed trips
    in the next calendar month (none at all included). The logistic regression
    learns from months whose next one is over before the last full month
    begins, so the month before the last is a fair test: ``quality_path`` gets
    its number of drivers, how many churned, and how often a churning driver
    has a higher probability than another (ties count half; null if all or
    none churned). Features: trips, revenue per trip, mean rating, change on the
    previous month and months active so far, each known by the month's end; trips
    and change as logarithms, since churn is a matter of ratios. The model is
    saved to ``model_path``. It learns from full months only. Without any to learn from, every
    probability is 0.5; without a full month at all there are no rows.
    """
    period = full_months(trips)
    if period is None:
        return trips.sparkSession.createDataFrame([], "driver_id bigint, month string, churn_probability double")
    first, last = (month.year * 12 + month.month for month in period)
    act = driver_month_activity(
        trips.filter(F.trunc("start_ts", "month") <= F.lit(period[1])), vehicles, drivers, ratings
    )
    nxt = act.select("driver_id", (F.col("m_idx") - 1).alias("m_idx"), F.col("trips").alias("next_trips"))
    prv = act.select("driver_id", (F.col("m_idx") + 1).alias("m_idx"), F.col("trips").alias("prev_trips"))
    history = Window.partitionBy("driver_id").orderBy("m_idx").rowsBetween(Window.unboundedPreceding, 0)
    feats = (
        act.withColumn("months_active", F.count(F.lit(1)).over(history))
        .join(nxt, ["driver_id", "m_idx"], "left")
        .join(prv, ["driver_id", "m_idx"], "left")
        .withColumn("avg_rating", F.coalesce(F.col("s") / F.col("k"), F.lit(0.0)))
        .withColumn("mean_fare", F.coalesce(F.col("revenue").cast("double") / F.col("trips"), F.lit(0.0)))
        .withColumn("log_trips", F.log1p("trips"))
        .withColumn(
            "change",
            F.when(F.col("m_idx") <= first, 0.0).otherwise(
                F.log1p("trips") - F.log1p(F.coalesce(F.col("prev_trips"), F.lit(0)))
            ),
        )
        .withColumn(
            "label",
            F.when(F.coalesce(F.col("next_trips"), F.lit(0)) * 2 < F.col("trips"), 1.0).otherwise(0.0),
        )
    )
    # One row per driver and month: materialise once for the several ML passes.
    feats = materialize(feats)
    train = feats.filter(F.col("m_idx").between(first, last - 2))
    scored = feats.filter(F.col("m_idx") >= last - 1)
    if train.isEmpty():
        scored = scored.withColumn("churn_probability", F.lit(0.5))
    else:
        cols = ["log_trips", "mean_fare", "avg_rating", "change", "months_active"]
        model = MLPipeline(stages=[
            VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
        ]).fit(train)
        model.write().overwrite().save(model_path)
        scored = model.transform(scored).withColumn("churn_probability", vector_to_array("probability")[1])
    held_out_quality(scored.filter(F.col("m_idx") == last - 1)).write.json(quality_path)
    return scored.select("driver_id", "month", "churn_probability")


def held_out_quality(scored: DataFrame) -> DataFrame:
    """One row: drivers, how many churned, and the share of pairs that the probability puts in the right order."""
    counts = scored.agg(F.count("*").alias("drivers"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("long").alias("churned"))
    drivers, churned = counts.first()
    ordered = None
    if 0 < churned < drivers:
        ordered = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", numBins=0).evaluate(scored)
    return counts.withColumn("ordered_pairs", F.lit(ordered).cast("double")).coalesce(1)
