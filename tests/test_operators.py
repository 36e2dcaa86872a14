"""Distributed building blocks against brute-force answers, and the error
bounds of the sampled and approximate jobs."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ridepulse import jobs
from ridepulse.operators.ranking import global_row_number
from ridepulse.operators.sequence import previous_row_value
from ridepulse.plans import approx, batches, extracts
from ridepulse.schema import SCHEMAS
from ridepulse.sources import extracts as extracts_io
from ridepulse.sources.tables import SchemaMismatch, read_table, read_table_strict


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_global_row_number_matches_sorted_position(spark, parts):
    df = spark.range(0, 5000).select(
        F.col("id"), ((F.col("id") * 7919) % 613).alias("k")
    ).repartition(parts)
    numbered = global_row_number(df, [F.col("k").desc(), F.col("id").asc()], "rn")
    got = [(r["id"], r["rn"]) for r in numbered.collect()]
    want = sorted(((i * 7919) % 613, i) for i in range(5000))
    want = sorted(want, key=lambda t: (-t[0], t[1]))
    assert sorted(got, key=lambda t: t[1]) == [(i, n + 1) for n, (_, i) in enumerate(want)]


def test_previous_row_value_matches_shift(spark):
    idx = [3, 4, 9, 200, 201, 730, 731, 1500]
    df = spark.createDataFrame([(i, i * 10) for i in idx], "h long, v long")
    got = previous_row_value(df, "h", "v", F.floor(F.col("h") / 100), "prev").orderBy("h").collect()
    assert [r["prev"] for r in got] == [None] + [i * 10 for i in idx[:-1]]


def test_assigned_ids_continue_after_the_table(spark):
    trips = read_table(spark, data_dir("sf0.001"), "trips")
    table, batch = batches.split_by_start(trips)
    ids = batches.assign_trip_ids(table, batch).orderBy("new_trip_id").collect()
    top = table.agg(F.max("trip_id")).first()[0]
    assert [r["new_trip_id"] for r in ids] == list(range(top + 1, top + 1 + len(ids)))
    order = batch.select("trip_id", "start_ts").collect()
    rank = {tid: n for n, (tid, _) in enumerate(sorted(((r[0], r[1]) for r in order), key=lambda t: (t[1], t[0])))}
    assert [rank[r["source_trip_id"]] for r in ids] == list(range(len(ids)))


def test_rating_sample_is_repeatable_and_near_the_rate(spark):
    folder = data_dir("sf0.01")
    trips, vehicles = read_table(spark, folder, "trips"), read_table(spark, folder, "vehicles")
    a = {r[0] for r in batches.sample_rating_rows(trips, vehicles).collect()}
    b = {r[0] for r in batches.sample_rating_rows(trips.repartition(13), vehicles).collect()}
    assert a == b
    eligible = extracts.completed_trips(trips, "vehicle_id").join(vehicles.select("vehicle_id"), "vehicle_id").count()
    assert abs(len(a) - 0.85 * eligible) <= 4 * math.sqrt(0.1275 * eligible) + 1


def test_approximate_answers_stay_within_bounds(spark):
    folder = data_dir("sf0.01")
    trips = read_table(spark, folder, "trips")
    est = approx.approx_hourly_riders(trips)
    exact = (
        trips.filter(F.col("status") == "completed")
        .groupBy(F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    j = est.join(exact, ["date", "hour"]).select(
        (F.abs(F.col("riders_estimate") - F.col("exact")) <= 0.05 * F.col("exact")).alias("ok")
    )
    assert j.filter("ok").count() >= 0.95 * j.count()
    speeds = extracts.trip_speeds(trips).filter(F.col("speed_kmh").isNotNull())
    values = sorted(r["speed_kmh"] for r in speeds.collect())
    n = len(values)
    for r in approx.approx_speed_percentiles(speeds).collect():
        lo = sum(v < r["speed_kmh"] for v in values)
        hi = sum(v <= r["speed_kmh"] for v in values)
        assert lo - 0.001 * n <= r["p"] * n <= hi + 0.001 * n


def test_strict_read_rejects_a_changed_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-schema-")
    spark.range(3).select(F.col("id").cast("int").alias("driver_id")).write.parquet(os.path.join(folder, "drivers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table_strict(spark, folder, "drivers")


def test_extract_round_trip_keeps_nulls_quotes_and_values(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # Made-up names for the test, with a quote, a comma and an accent.
    rows = [(1, 'Ana "La" Ruiz, Jr', None), (2, None, None), (3, "Ñandú", None)]
    df = spark.createDataFrame(rows, "customer_id bigint, full_name string, total_spend decimal(18,2)")
    df = df.withColumn("total_spend", F.when(F.col("customer_id") == 3, F.lit("12.30").cast("decimal(18,2)")))
    path = extracts_io.write_extract(df, os.path.join(folder, "customer_spend"))
    extracts_io.write_extract(df, path)  # a rerun replaces, not appends
    back = extracts_io.read_extract(spark, path, extracts_io.EXTRACT_SCHEMAS["customer_spend"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"customer_id","full_name","total_spend"' in text
    assert '"2",,' in text
    assert '"1","Ana ""La"" Ruiz, Jr",' in text
    broken = spark.createDataFrame([(1, "two\nlines", None)], "customer_id bigint, full_name string, total_spend decimal(18,2)")
    path = extracts_io.write_extract(broken, os.path.join(folder, "broken"))
    assert [tuple(r) for r in extracts_io.read_extract(spark, path, broken.schema).collect()] == [(1, "two\nlines", None)]


def test_export_reports_rows_equal_to_queries(spark):
    folder = data_dir("sf0.001")
    got = {r["extract_name"]: r["rows"] for r in jobs.export_extracts(spark, folder).collect()}
    assert got["trips_by_hour"] == jobs.trips_by_hour(spark, folder).count()
    assert got["hourly_demand"] == jobs.hourly_demand(spark, folder).count()
    assert set(got) == set(extracts_io.EXTRACT_SCHEMAS)


def test_declared_schemas_match_the_tables(spark):
    folder = data_dir("sf0.001")
    for name in SCHEMAS:
        read_table_strict(spark, folder, name)
