from __future__ import annotations

import pytest
from builders import customers_df, drivers_df, trip, trips_df, ts, vehicles_df
from pyspark.sql import functions as F

from ridepulse.functions.text import fold_key
from ridepulse.plans import integrity
from ridepulse.plans.store import key_collisions
from ridepulse.schema import SCHEMAS


def test_accents_are_ignored_in_every_script(spark):
    pairs = [("ά", "α"), ("Й", "и"), ("Ñandú ", "nandu"), ("é", "e")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.filter(fold_key(F.col("a")) == fold_key(F.col("b"))).count() == len(pairs)


def test_keys_repeated_in_a_batch_and_second_ratings_collide(spark):
    columns = "rating_id long, trip_id long"
    table = spark.createDataFrame([(1, 10)], columns)
    batch = spark.createDataFrame([(2, 10), (3, 11), (3, 12), (4, 13), (5, 13), (6, 14)], columns)
    found = sorted(map(tuple, key_collisions("ratings", table, batch).collect()))
    assert found == [
        (2, "unique:trip_id"), (3, "unique:rating_id"), (3, "unique:rating_id"), (4, "unique:trip_id"), (5, "unique:trip_id"),
    ]


@pytest.fixture
def tables(spark):
    """Trip 20 is stored twice, trip 21 has two versions, and ratings 2 and 3 are for one trip."""
    trips = [trip(i, "2026-07-01 10:00:00") for i in range(1, 22)]
    trips += [trip(20, "2026-07-01 10:00:00"), trip(21, "2026-07-01 11:00:00")]
    rated = [(i, of, 1, 1, 5, None, ts("2026-07-01 12:00:00")) for i, of in ((1, 1), (2, 2), (3, 2), (4, 99))]
    return {
        "drivers": drivers_df(spark, [(1, "A", "B", "active")]),
        "vehicles": vehicles_df(spark, [(1, 1, "sedan")]),
        "customers": customers_df(spark, [1]),
        "trips": trips_df(spark, trips),
        "ratings": spark.createDataFrame(rated, SCHEMAS["ratings"]),
        "fare_audit": spark.createDataFrame([], SCHEMAS["fare_audit"]),
    }


SHARED = [("ratings", "trip_id", 2), ("ratings", "trip_id", 3), ("trips", "trip_id", 21)]


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Plans of what the checks store on their way, as made for tables that are too large to be sent to every task."""
    plans, store = [], integrity.materialize

    def noting(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(integrity, "materialize", noting)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("sent", [500_000, 0])
def test_rows_are_not_sorted_to_find_those_under_repeated_keys(tables, stored_plans, monkeypatch, sent):
    monkeypatch.setattr(integrity, "SENT_KEYS", sent, raising=False)
    found = integrity.check_unique(tables)
    assert stored_plans and not any("SortMergeJoin" in plan for plan in stored_plans)
    assert sorted(map(tuple, found.collect())) == SHARED


def test_more_keys_go_to_more_tasks(tables, stored_plans, monkeypatch):
    monkeypatch.setattr(integrity, "KEYS_PER_TASK", 10, raising=False)
    assert sorted(map(tuple, integrity.check_unique(tables).collect())) == SHARED
    assert any("_k" in line and ", 3)" in line for plan in stored_plans for line in plan.splitlines() if "hashpartitioning" in line)
    stored_plans.clear()
    missing = integrity.check_foreign_keys(tables).collect()
    assert [tuple(r) for r in missing] == [("ratings", 4, "trip_id", 99)]
    lookup = [line for line in stored_plans[0].splitlines() if "hashpartitioning(trip_id" in line]
    assert len(lookup) == 2 and all(", 3)" in line for line in lookup)
