"""Generic store operations: appends with defaults and new ids, batch gates,
restricted deletes and key changes that follow the foreign keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import customers_df, drivers_df, trip, trips_df, ts, vehicles_df
from ridepulse.plans import store
from ridepulse.schema import SCHEMAS


def _tables(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 1, 1, 5, None, ts("2026-07-01 12:00:00")), (2, 2, 2, 2, 4, "ok", ts("2026-07-01 12:00:00"))],
        SCHEMAS["ratings"],
    )
    return {
        "drivers": drivers_df(spark, [(1, "Ana", "Ruiz", "active"), (2, "Luis", "Paz", "inactive"), (3, "Eva", "Sol", "inactive")]),
        "vehicles": vehicles_df(spark, [(1, 1, "sedan"), (2, 2, "suv")]),
        "customers": customers_df(spark, [1, 2, 3]),
        "trips": trips_df(spark, [trip(1, "2026-07-01 10:00:00", customer=1), trip(2, "2026-07-01 11:00:00", customer=2, vehicle=2)]),
        "ratings": ratings,
        "fare_audit": spark.createDataFrame([], SCHEMAS["fare_audit"]),
    }


def test_append_fills_defaults_and_new_ids(spark):
    t = _tables(spark)
    batch = spark.createDataFrame([(1, 1, 1, 3)], "trip_id bigint, customer_id bigint, driver_id bigint, score tinyint")
    at = dt.datetime(2026, 10, 1, 8, 0, tzinfo=dt.timezone.utc)
    out = store.append_rows("ratings", t["ratings"], batch, as_of=at)
    new = out.filter(F.col("score") == 3).first()
    assert new["rating_id"] == 3 and new["comment"] is None and new["rated_at"] == dt.datetime(2026, 10, 1, 8, 0)
    trips = store.append_rows("trips", t["trips"], spark.createDataFrame([(9, 1, 1)], "trip_id bigint, customer_id bigint, vehicle_id bigint"))
    added = trips.filter(F.col("trip_id") == 9).first()
    assert added["status"] == "in_progress" and added["distance_km"] == Decimal("0.00")
    explicit = spark.createDataFrame([(10, None)], "trip_id bigint, status string")
    kept = store.append_rows("trips", t["trips"], explicit).filter(F.col("trip_id") == 10).first()
    assert kept["status"] is None  # an explicit null is not replaced by the default


def test_batch_gate_rejects_or_quarantines(spark):
    t = _tables(spark)
    # Made-up rows for the test: one clean driver, one with a bad status and an e-mail already taken.
    batch = drivers_df(spark, [(7, "Ada", "Lim", "active"), (8, "Bo", "Kim", "Activo")]).withColumn(
        "email", F.when(F.col("driver_id") == 8, F.lit("D1@Mail.test ")).otherwise(F.col("email"))
    )
    with pytest.raises(store.RejectedBatch):
        store.validate_batch("drivers", batch, t, mode="reject")
    good, bad = store.validate_batch("drivers", batch, t, mode="quarantine")
    assert [r["driver_id"] for r in good.collect()] == [7]
    rules = sorted(bad.first()["failed_rules"])
    assert rules == ["domain:status", "unique:email"]
    trips_batch = trips_df(spark, [trip(5, "2026-07-02 10:00:00", "2026-07-02 09:00:00", customer=99)])
    _, bad_trips = store.validate_batch("trips", trips_batch, t, mode="quarantine")
    assert sorted(bad_trips.first()["failed_rules"]) == ["end_not_after_start", "orphan:customer_id"]


def test_restricted_delete_reports_every_child(spark):
    t = _tables(spark)
    keys = spark.createDataFrame([(2,), (3,)], "driver_id bigint")
    report, table = store.delete_restrict(t, "drivers", keys)
    got = {r["driver_id"]: (r["vehicles_driver_id_refs"], r["ratings_driver_id_refs"], r["deletable"]) for r in report.collect()}
    assert got == {2: (1, 1, False), 3: (0, 0, True)}
    assert table is None
    report, table = store.delete_restrict(t, "drivers", spark.createDataFrame([(3,)], "driver_id bigint"))
    assert sorted(r["driver_id"] for r in table.collect()) == [1, 2]
    cust, _ = store.delete_restrict(t, "customers", spark.createDataFrame([(1,)], "customer_id bigint"))
    row = cust.first()
    assert (row["trips_customer_id_refs"], row["ratings_customer_id_refs"], row["deletable"]) == (1, 1, False)


def test_rekey_follows_children_but_not_the_audit(spark):
    t = _tables(spark)
    t["fare_audit"] = spark.createDataFrame(
        [(1, 1, Decimal("5.00"), Decimal("5.00"), Decimal("10.00"), Decimal("11.00"), dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc), "ops")],
        SCHEMAS["fare_audit"],
    )
    mapping = spark.createDataFrame([(1, 101)], "old_id bigint, new_id bigint")
    out = store.rekey_cascade(t, "trips", mapping)
    assert sorted(r["trip_id"] for r in out["trips"].collect()) == [2, 101]
    assert sorted(r["trip_id"] for r in out["ratings"].collect()) == [2, 101]
    assert [r["trip_id"] for r in out["fare_audit"].collect()] == [1]
    drivers = store.rekey_cascade(t, "drivers", spark.createDataFrame([(2, 20)], "old_id bigint, new_id bigint"))
    assert sorted(r["driver_id"] for r in drivers["vehicles"].collect()) == [1, 20]
    assert sorted(r["driver_id"] for r in drivers["ratings"].collect()) == [1, 20]
