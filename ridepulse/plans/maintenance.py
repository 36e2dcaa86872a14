"""Store maintenance: guarded deletes, cascades, re-keying and raw-table ingest.

Reference counts are aggregated per parent key first (map-side combined),
then joined to the requested parents, so a parent referenced by a third of
all rows costs one partial count, not a third of the rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.plans.store import references
from ridepulse.schema import CANCELLED

REKEY_OFFSET = 1_000_000_000_000_000


def _refs(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def delete_restrict(drivers: DataFrame, vehicles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inactive drivers and the vehicle and rating rows still naming them."""
    requested = drivers.filter(F.col("status") == "inactive").select("driver_id")
    report = references({"drivers": drivers, "vehicles": vehicles, "ratings": ratings}, "drivers", requested)
    return report.select(
        "driver_id",
        F.col("vehicles_driver_id_refs").cast("long").alias("vehicle_refs"),
        F.col("ratings_driver_id_refs").cast("long").alias("rating_refs"),
        "deletable",
    )


def drivers_without(drivers: DataFrame, report: DataFrame) -> DataFrame:
    """The drivers table without the requested drivers."""
    return drivers.join(report.select("driver_id"), "driver_id", "left_anti").select(*drivers.columns)


def delete_cascade(trips: DataFrame, ratings: DataFrame, fare_audit: DataFrame) -> DataFrame:
    """Cancelled trips to delete, with the ratings deleted and audit rows kept for each."""
    doomed = trips.filter(F.col("status") == CANCELLED).select("trip_id").distinct()
    return (
        doomed.join(_refs(ratings, "trip_id", "ratings_deleted"), "trip_id", "left")
        .join(_refs(fare_audit, "trip_id", "audit_rows_kept"), "trip_id", "left")
        .select(
            "trip_id",
            F.coalesce("ratings_deleted", F.lit(0)).cast("long").alias("ratings_deleted"),
            F.coalesce("audit_rows_kept", F.lit(0)).cast("long").alias("audit_rows_kept"),
        )
    )


def without_trips(df: DataFrame, doomed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose trip_id is not among ``doomed``."""
    return df.join(doomed.select("trip_id"), "trip_id", "left_anti").select(*df.columns)


def rekeyed_trips(trips: DataFrame, offset: int = REKEY_OFFSET) -> DataFrame:
    return trips.withColumn("trip_id", F.col("trip_id") + F.lit(offset))


def rekeyed_ratings(ratings: DataFrame, trips: DataFrame, offset: int = REKEY_OFFSET) -> DataFrame:
    """Ratings of known trips move to the new id; orphans keep theirs."""
    known = trips.select("trip_id").distinct().withColumn("_known", F.lit(True))
    return (
        ratings.join(known, "trip_id", "left")
        .withColumn("trip_id", F.when(F.col("_known"), F.col("trip_id") + F.lit(offset)).otherwise(F.col("trip_id")))
        .select(*ratings.columns)
    )


def rekey_report(trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows changed per re-keyed column; the fare audit never follows."""
    known = trips.select("trip_id").distinct()
    parts = [
        trips.agg(F.count("trip_id").alias("rows_changed")).select(
            F.lit("trips").alias("table_name"), F.lit("trip_id").alias("column_name"), "rows_changed"
        ),
        ratings.join(known, "trip_id", "left_semi").agg(F.count(F.lit(1)).alias("rows_changed")).select(
            F.lit("ratings").alias("table_name"), F.lit("trip_id").alias("column_name"), "rows_changed"
        ),
        trips.sparkSession.range(1).select(
            F.lit("fare_audit").alias("table_name"), F.lit("trip_id").alias("column_name"),
            F.lit(0).cast("long").alias("rows_changed"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference queries (DuckDB).

DELETE_RESTRICT_SQL = """
SELECT d.driver_id,
       (SELECT count(*) FROM vehicles v WHERE v.driver_id = d.driver_id)::BIGINT AS vehicle_refs,
       (SELECT count(*) FROM ratings r WHERE r.driver_id = d.driver_id)::BIGINT AS rating_refs,
       ((SELECT count(*) FROM vehicles v WHERE v.driver_id = d.driver_id) = 0
        AND (SELECT count(*) FROM ratings r WHERE r.driver_id = d.driver_id) = 0) AS deletable
FROM (SELECT DISTINCT driver_id FROM drivers WHERE status = 'inactive') d
"""

DELETE_CASCADE_SQL = """
SELECT t.trip_id,
       (SELECT count(*) FROM ratings r WHERE r.trip_id = t.trip_id)::BIGINT AS ratings_deleted,
       (SELECT count(*) FROM fare_audit a WHERE a.trip_id = t.trip_id)::BIGINT AS audit_rows_kept
FROM (SELECT DISTINCT trip_id FROM trips WHERE status = 'cancelled') t
"""

REKEY_CASCADE_SQL = """
SELECT 'trips' AS table_name, 'trip_id' AS column_name, count(trip_id)::BIGINT AS rows_changed FROM trips
UNION ALL
SELECT 'ratings', 'trip_id', count(*)::BIGINT FROM ratings WHERE trip_id IN (SELECT trip_id FROM trips)
UNION ALL
SELECT 'fare_audit', 'trip_id', 0::BIGINT
"""
