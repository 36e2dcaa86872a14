"""Replaying the trip change feed under the store's update rules.

The operational store refuses an update whose end time isn't after the trip's start, and
logs each fare change with the user who made it. A refused change leaves no trace, so what a
change meets depends on those before it: whether the trip was deleted, and the fares that the last
applied change left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.ranking import global_row_number
from ridepulse.operators.sequence import last_before
from ridepulse.operators.trips import distinct_trip_rows, distinct_trips
from ridepulse.plans.changes import distinct_changes, merge_latest

UNKNOWN, REJECTED, APPLIED = "unknown_trip", "rejected", "applied"


def replay(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change once, with ``outcome``, ``fare_logged`` and the fares before and after it.

    A change of a trip that isn't there, or no longer, is ``unknown_trip``; one that sets an end at
    or before the start is ``rejected``; all others are ``applied``.
    """
    own = distinct_trips(trips, "start_ts", "base_fare", "final_fare").withColumn("known", F.lit(True))
    is_delete = F.col("op") == "delete"
    impossible = F.coalesce(F.col("after.end_ts") <= F.col("start_ts"), F.lit(False))
    met = distinct_changes(changes).join(own, "trip_id", "left").withColumn(
        "deleted", F.when(is_delete, F.lit(True))
    ).withColumn(
        "fares", F.when(~is_delete & ~impossible, F.struct(F.col("after.base_fare").alias("base_fare"), F.col("after.final_fare").alias("final_fare")))
    )
    met = last_before(met, "trip_id", ["changed_at", "change_id"], ["deleted", "fares"])
    outcome = (
        F.when(F.col("known").isNull() | F.col("deleted_before").isNotNull(), UNKNOWN)
        .when(~is_delete & impossible, REJECTED).otherwise(APPLIED)
    )

    def old(fare: str) -> Column:
        return F.when(F.col("fares_before").isNotNull(), F.col(f"fares_before.{fare}")).otherwise(F.col(fare))

    judged = met.select(
        *changes.columns, outcome.alias("outcome"),
        old("base_fare").alias("old_base_fare"), F.col("after.base_fare").alias("new_base_fare"),
        old("final_fare").alias("old_final_fare"), F.col("after.final_fare").alias("new_final_fare"),
    )
    changed = (F.col("old_base_fare") != F.col("new_base_fare"), F.col("old_final_fare") != F.col("new_final_fare"))
    logged = (F.col("outcome") == APPLIED) & ~is_delete & (F.coalesce(changed[0], F.lit(False)) | F.coalesce(changed[1], F.lit(False)))
    return judged.withColumn("fare_logged", logged)


def replayed_trips(trips: DataFrame, replayed: DataFrame) -> DataFrame:
    """The trips after all applied changes."""
    latest = replayed.where(F.col("outcome") == APPLIED).groupBy("trip_id").agg(
        F.max_by(F.struct("op", "after"), F.struct("changed_at", "change_id")).alias("latest")
    )
    return merge_latest(distinct_trip_rows(trips), latest)


def audit_rows(replayed: DataFrame, logged_before: DataFrame, last_id: int) -> DataFrame:
    """Audit rows of logged changes that ``logged_before`` lacks, with each change's own time and user.

    They keep their ``change_id``, by which a later run knows them.
    """
    new = replayed.where("fare_logged").join(logged_before.select("change_id"), "change_id", "left_anti")
    numbered = global_row_number(new, [F.col("changed_at").asc(), F.col("change_id").asc()], "_n")
    return numbered.select(
        (F.lit(last_id) + F.col("_n")).cast("long").alias("audit_id"), "trip_id",
        "old_base_fare", "new_base_fare", "old_final_fare", "new_final_fare",
        F.col("changed_at").cast("timestamp").alias("changed_at"), "changed_by", "change_id",
    )


# Reference query (DuckDB): one window over each trip's changes.

REPLAY_TRIP_UPDATES_SQL = """
WITH c AS (SELECT DISTINCT * FROM trip_changes),
t AS (SELECT DISTINCT trip_id, start_ts, base_fare, final_fare FROM trips),
met AS (
  SELECT c.*, t.trip_id IS NOT NULL AS known, t.base_fare AS own_base, t.final_fare AS own_final,
         op <> 'delete' AND coalesce(after.end_ts <= t.start_ts, false) AS impossible
  FROM c LEFT JOIN t ON t.trip_id = c.trip_id
),
seen AS (
  SELECT *, coalesce(bool_or(op = 'delete') OVER earlier, false) AS gone,
         max(CASE WHEN op <> 'delete' AND NOT impossible THEN n END) OVER earlier AS last_applied
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY changed_at, change_id) AS n FROM met)
  WINDOW earlier AS (PARTITION BY trip_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
  SELECT s.*, CASE WHEN NOT s.known OR s.gone THEN 'unknown_trip' WHEN s.impossible THEN 'rejected' ELSE 'applied' END AS outcome,
         CASE WHEN p.n IS NULL THEN s.own_base ELSE p.after.base_fare END AS old_base,
         CASE WHEN p.n IS NULL THEN s.own_final ELSE p.after.final_fare END AS old_final
  FROM seen s LEFT JOIN seen p ON p.trip_id = s.trip_id AND p.n = s.last_applied
)
SELECT change_id, trip_id, changed_by, outcome,
       outcome = 'applied' AND op <> 'delete'
         AND (coalesce(old_base <> after.base_fare, false) OR coalesce(old_final <> after.final_fare, false)) AS fare_logged
FROM judged
"""
