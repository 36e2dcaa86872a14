"""Held-out accuracy of the demand forecast and sanity of the scoring models."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import drivers_df, trip, trips_df, vehicles_df
from helpers import data_dir
from ridepulse.functions.columns import hour_index
from ridepulse.plans import demand, models
from ridepulse.schema import SCHEMAS
from ridepulse.sources.tables import load_tables, read_table


def test_forecast_beats_same_hour_last_week(spark):
    trips = read_table(spark, data_dir("sf0.01"), "trips")
    filled = demand.hourly_demand_filled(trips)
    path = os.path.join(tempfile.mkdtemp(prefix="run-model-"), "model")
    pred = models.hourly_demand_forecast(filled, path)
    assert pred.count() == 336
    assert pred.filter(F.col("predicted_trips") < 0).isEmpty()
    keyed = filled.withColumn("h", hour_index("date", "hour"))
    naive = keyed.select((F.col("h") + 168).alias("h"), F.col("trips").alias("naive"))
    j = pred.withColumn("h", hour_index("date", "hour")).join(keyed.select("h", "trips"), "h").join(naive, "h")
    r = j.agg(
        F.avg(F.abs(F.col("predicted_trips") - F.col("trips"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("trips"))).alias("naive_mae"),
    ).first()
    assert r["mae"] <= r["naive_mae"]
    assert PipelineModel.load(path) is not None


def test_rfm_scores_are_in_range_and_frequency_counts_trips(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["trips", "customers"])
    rfm = models.customer_segments_rfm(t["trips"], t["customers"])
    bad = rfm.filter(~(F.col("r_score").between(1, 5) & F.col("f_score").between(1, 5) & F.col("m_score").between(1, 5)))
    assert bad.isEmpty()
    counts = (
        t["trips"].filter(F.col("status") == "completed").select("trip_id", "customer_id").distinct()
        .groupBy("customer_id").count()
    )
    diff = rfm.join(counts, "customer_id").filter(F.col("count") != F.col("frequency"))
    assert diff.isEmpty()


def test_churn_scores_every_driver_active_in_the_last_two_months(spark):
    folder = data_dir("sf0.1")
    t = load_tables(spark, folder, ["trips", "vehicles", "drivers", "ratings"])
    run = tempfile.mkdtemp(prefix="run-model-")
    scored = models.driver_churn_model(t["trips"], t["vehicles"], t["drivers"], t["ratings"], f"{run}/model", f"{run}/quality")
    assert scored.filter(~F.col("churn_probability").between(0.0, 1.0)).isEmpty()
    active = models.driver_month_activity(t["trips"], t["vehicles"], t["drivers"], t["ratings"])
    expected = active.filter(F.col("month").isin("2026-08", "2026-09")).select("driver_id", "month")
    assert sorted(scored.select("driver_id", "month").collect()) == sorted(expected.collect())
    assert PipelineModel.load(f"{run}/model") is not None
    [quality] = spark.read.json(f"{run}/quality").collect()
    assert quality.churned >= 20 and quality.ordered_pairs >= 0.65


def test_churn_without_earlier_months_gives_even_chances(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["trips", "vehicles", "drivers", "ratings"])
    trips = t["trips"].filter("start_ts >= '2026-08-01'")
    run = tempfile.mkdtemp(prefix="run-model-")
    scored = models.driver_churn_model(trips, t["vehicles"], t["drivers"], t["ratings"], f"{run}/model", f"{run}/quality")
    assert {(r.month, r.churn_probability) for r in scored.collect()} == {("2026-08", 0.5), ("2026-09", 0.5)}


def test_churn_scores_the_month_before_the_only_full_one(spark, tmp_path):
    days = ["2026-06-20", "2026-07-01", "2026-07-31", "2026-08-02"]
    trips = trips_df(spark, [trip(i, f"{d} 10:00:00", f"{d} 10:20:00") for i, d in enumerate(days)])
    tables = vehicles_df(spark, [(1, 1, "sedan")]), drivers_df(spark, [(1, "Ana", "Ruiz", "active")]), spark.createDataFrame([], SCHEMAS["ratings"])
    scored = models.driver_churn_model(trips, *tables, f"{tmp_path}/model", f"{tmp_path}/quality")
    assert sorted(r.month for r in scored.collect()) == ["2026-06", "2026-07"]
    assert models.driver_churn_model(trips.where("trip_id = 3"), *tables, f"{tmp_path}/m", f"{tmp_path}/q").collect() == []
