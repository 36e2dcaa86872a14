from __future__ import annotations

import re

import pytest
from builders import customers_df, drivers_df, trip, trips_df, ts, vehicles_df

from ridepulse.plans import integrity
from ridepulse.schema import SCHEMAS


@pytest.fixture
def tables(spark):
    """Most trips belong to customer 1; customer 9, vehicle 8, driver 7 and trip 99 don't exist."""
    rows = [trip(i, "2026-07-01 10:00:00") for i in range(1, 21)]
    rows += [trip(21, "2026-07-01 10:00:00", customer=9), trip(22, "2026-07-01 10:00:00", vehicle=8), trip(22, "2026-07-01 10:00:00", vehicle=8)]
    rated = [(1, 1, 1, 1, 5, None, ts("2026-07-01 12:00:00")), (2, 99, 9, 7, 5, None, ts("2026-07-01 12:00:00"))]
    return {
        "drivers": drivers_df(spark, [(1, "A", "B", "active")]),
        "vehicles": vehicles_df(spark, [(1, 1, "sedan"), (2, 7, "sedan"), (3, None, "sedan")]),
        "customers": customers_df(spark, [1]),
        "trips": trips_df(spark, rows),
        "ratings": spark.createDataFrame(rated, SCHEMAS["ratings"]),
        "fare_audit": spark.createDataFrame([], SCHEMAS["fare_audit"]),
    }


ORPHANS = [
    ("ratings", 2, "customer_id", 9), ("ratings", 2, "driver_id", 7), ("ratings", 2, "trip_id", 99),
    ("trips", 21, "customer_id", 9), ("trips", 22, "vehicle_id", 8), ("vehicles", 2, "driver_id", 7),
]


@pytest.fixture
def large_tables(spark):
    """Plans joins as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sorted_joins(df) -> list[str]:
    """Keys of the joins that sort their rows."""
    return re.findall(r"SortMergeJoin \[(\w+)#", df._jdf.queryExecution().executedPlan().toString())


def test_rows_are_not_sorted_to_find_those_with_missing_parents(tables, large_tables):
    found = integrity.check_foreign_keys(tables)
    assert sorted_joins(found) == []
    assert sorted(map(tuple, found.collect())) == ORPHANS


def test_many_missing_parents_are_found_as_well(tables, large_tables, monkeypatch):
    monkeypatch.setattr(integrity, "SENT_ORPHANS", 0)
    assert sorted(map(tuple, integrity.check_foreign_keys(tables).collect())) == ORPHANS


def test_the_summary_counts_missing_parents_without_sorting_rows_by_reference(tables, large_tables):
    summary = integrity.integrity_summary(tables)
    assert set(sorted_joins(summary)) <= {"key_name"}  # the search for shared keys
    counts = {r["table_name"]: (r["violations"], r["rows_affected"]) for r in summary.collect() if r["rule"] == "check_foreign_keys"}
    assert counts == {"ratings": (3, 1), "trips": (2, 2), "vehicles": (1, 1)}
