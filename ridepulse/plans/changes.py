"""Merging the trip change feed into the trips table.

Each trip ends in the state given by its latest change by ``changed_at``
(ties: larger ``change_id``), whatever order the changes arrived in. The
latest change per trip is a ``max_by`` aggregation, combined map-side, so the
merge is one join of the trips with at most one change row per trip. A
re-delivered change is an exact copy and cannot alter the maximum, so the
merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.schema import TRIP_COLUMNS, TRIP_IMAGE

APPLIED_OPS = ("update", "insert", "delete")
MUTABLE = tuple(TRIP_IMAGE.fieldNames())


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with re-delivered copies (exact repeats, same change_id) counted once."""
    return changes.distinct()


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per trip: the op and after-image of its latest change, and that change's order key."""
    return (
        changes.filter(F.col("op").isin(*APPLIED_OPS))
        .groupBy("trip_id")
        .agg(
            F.max_by(
                F.struct("op", "after", "changed_at", "change_id", "changed_by"),
                F.struct("changed_at", "change_id"),
            ).alias("latest")
        )
    )


def merge_latest(trips: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one latest change per trip: delete removes, update and insert overwrite
    the mutable columns with the after-image (nulls included)."""
    joined = trips.join(latest, "trip_id", "left")
    has_change = F.col("latest").isNotNull()
    kept = joined.filter(~has_change | (F.col("latest.op") != "delete"))
    cols = [
        F.when(has_change, F.col(f"latest.after.{c}")).otherwise(F.col(c)).alias(c) if c in MUTABLE else F.col(c)
        for c in TRIP_COLUMNS
    ]
    return kept.select(*cols)


def apply_trip_changes(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """The trips snapshot after the whole feed (changes for unknown trips are ignored)."""
    return merge_latest(distinct_trip_rows(trips), latest_changes(distinct_changes(changes)))


def rejected_changes(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes naming a trip the table does not hold."""
    known = trips.select("trip_id").distinct()
    return distinct_changes(changes).join(known, "trip_id", "left_anti")


# Reference query (DuckDB): a correlated "latest change" per trip.

APPLY_TRIP_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM trip_changes WHERE op IN ('update', 'insert', 'delete')),
t AS (SELECT DISTINCT * FROM trips),
last AS (
  SELECT c.* FROM c
  WHERE NOT EXISTS (
    SELECT 1 FROM c c2 WHERE c2.trip_id = c.trip_id
      AND (c2.changed_at > c.changed_at OR (c2.changed_at = c.changed_at AND c2.change_id > c.change_id))
  )
)
SELECT t.trip_id, t.customer_id, t.vehicle_id, t.start_ts,
       CASE WHEN last.trip_id IS NULL THEN t.end_ts ELSE last.after.end_ts END AS end_ts,
       t.origin_lat, t.origin_lon, t.dest_lat, t.dest_lon,
       CASE WHEN last.trip_id IS NULL THEN t.distance_km ELSE last.after.distance_km END AS distance_km,
       CASE WHEN last.trip_id IS NULL THEN t.base_fare ELSE last.after.base_fare END AS base_fare,
       CASE WHEN last.trip_id IS NULL THEN t.final_fare ELSE last.after.final_fare END AS final_fare,
       CASE WHEN last.trip_id IS NULL THEN t.status ELSE last.after.status END AS status
FROM t LEFT JOIN last ON last.trip_id = t.trip_id
WHERE last.op IS NULL OR last.op <> 'delete'
"""

AUDIT_FARE_CHANGES_SQL = f"""
WITH new AS ({APPLY_TRIP_CHANGES_SQL}),
old AS (SELECT DISTINCT trip_id, base_fare, final_fare FROM trips)
SELECT old.trip_id, old.base_fare AS old_base_fare, new.base_fare AS new_base_fare,
       old.final_fare AS old_final_fare, new.final_fare AS new_final_fare
FROM old JOIN new ON new.trip_id = old.trip_id
WHERE coalesce(old.base_fare <> new.base_fare, false) OR coalesce(old.final_fare <> new.final_fare, false)
"""
