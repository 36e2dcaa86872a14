"""Loading batches of trips: surrogate ids, store defaults, an all-or-nothing
gate, and a repeatable sample of trips to rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.ranking import global_row_number
from ridepulse.operators.trips import completed_trips, distinct_trip_rows, vehicle_owners
from ridepulse.plans import store
from ridepulse.plans.integrity import trip_rule_failures
from ridepulse.schema import TRIP_COLUMNS

SPLIT_DAY = dt.date(2026, 9, 1)


def before(day: dt.date) -> Column:
    return F.col("start_ts") < F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def split_by_start(trips: DataFrame, day: dt.date = SPLIT_DAY) -> tuple[DataFrame, DataFrame]:
    """(distinct trips starting before ``day``, distinct trips starting on or after it)."""
    d = distinct_trip_rows(trips)
    return d.filter(before(day)), d.filter(~before(day))


def with_defaults(batch: DataFrame) -> DataFrame:
    """Add any trips column the batch lacks: store defaults, else null."""
    return store.with_defaults("trips", batch)


def assign_ids(table: DataFrame, batch: DataFrame, order: list[Column]) -> DataFrame:
    """Batch rows with ``new_trip_id`` = max(table id) + 1, + 2, ... in ``order``."""
    top = table.agg(F.max("trip_id")).first()[0] or 0
    numbered = global_row_number(batch, order, "_n")
    return numbered.withColumn("new_trip_id", (F.lit(top) + F.col("_n")).cast("long")).drop("_n")


def assign_trip_ids(table: DataFrame, batch: DataFrame) -> DataFrame:
    """``source_trip_id`` -> ``new_trip_id``, ordered by start time then source id."""
    src = batch.select(F.col("trip_id").alias("source_trip_id"), "start_ts")
    ids = assign_ids(table, src, [F.col("start_ts").asc(), F.col("source_trip_id").asc()])
    return ids.select("source_trip_id", "new_trip_id")


def batch_violations(batch: DataFrame, customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per (batch trip, broken rule)."""
    judged = trip_rule_failures(with_defaults(batch), customers, vehicles)
    return judged.select(F.col("trip_id").alias("source_trip_id"), F.explode("failed_rules").alias("rule"))


def renumbered_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch with new ids continuing after the table's largest id."""
    b = with_defaults(batch).withColumnRenamed("trip_id", "source_trip_id")
    ids = assign_ids(table, b, [F.col("start_ts").asc(), F.col("source_trip_id").asc()])
    return ids.withColumn("trip_id", F.col("new_trip_id")).select(*TRIP_COLUMNS)


def sample_rating_rows(trips: DataFrame, vehicles: DataFrame, fraction: float = 0.85, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of completed trips with a vehicle, with
    their customer and the vehicle's owner.

    Membership is decided by a hash of the trip id and the seed, so it does
    not depend on data order, partitioning or retries.
    """
    eligible = completed_trips(trips, "customer_id", "vehicle_id").join(vehicle_owners(vehicles), "vehicle_id")
    bits = 52
    u = F.xxhash64(F.col("trip_id"), F.lit(seed)).bitwiseAND(F.lit((1 << bits) - 1)) / F.lit(float(1 << bits))
    return eligible.filter(u < F.lit(fraction)).select("trip_id", "customer_id", "driver_id")


# Reference queries (DuckDB).

ASSIGN_TRIP_IDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips),
top AS (SELECT max(trip_id) AS m FROM d WHERE start_ts < TIMESTAMP '2026-09-01 00:00:00')
SELECT trip_id AS source_trip_id,
       (top.m + row_number() OVER (ORDER BY start_ts, trip_id))::BIGINT AS new_trip_id
FROM d, top WHERE start_ts >= TIMESTAMP '2026-09-01 00:00:00'
"""

APPEND_TRIP_BATCH_SQL = """
WITH b AS (SELECT DISTINCT * FROM trips WHERE start_ts >= TIMESTAMP '2026-09-01 00:00:00')
SELECT trip_id AS source_trip_id, 'required' AS rule FROM b
 WHERE trip_id IS NULL OR customer_id IS NULL OR vehicle_id IS NULL OR start_ts IS NULL
    OR origin_lat IS NULL OR origin_lon IS NULL OR dest_lat IS NULL OR dest_lon IS NULL
    OR base_fare IS NULL OR status IS NULL
UNION ALL
SELECT trip_id, 'status_domain' FROM b
 WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'in_progress')
UNION ALL
SELECT trip_id, 'end_not_after_start' FROM b WHERE end_ts IS NOT NULL AND end_ts <= start_ts
UNION ALL
SELECT trip_id, 'unknown_customer' FROM b
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT trip_id, 'unknown_vehicle' FROM b
 WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
"""
