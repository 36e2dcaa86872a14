"""Keeping a published table of hourly demand up to date with the trip change feed.

Only hours in which a changed trip starts are computed again. The published table is a first set of
rows and one small set for each refresh that changed anything; an hour counts as its latest set has
it. So hours without changes are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.plans.changes import APPLY_TRIP_CHANGES_SQL, latest_changes, merge_latest
from ridepulse.plans.extracts import HOURLY_DEMAND_SQL, hourly_demand

MEASURES = ("trips", "avg_fare", "distinct_drivers")
SETS_SCHEMA = (
    "date date, hour int, day_of_week int, trips bigint, avg_fare decimal(12,6), distinct_drivers bigint, action string, version bigint"
)


def as_first_set(demand: DataFrame) -> DataFrame:
    """Hourly demand as the first set of a published table."""
    return demand.select("*", F.lit("insert").alias("action"), F.lit(0).cast("long").alias("version"))


def current_rows(sets: DataFrame) -> DataFrame:
    """Hourly demand as the latest sets have it."""
    columns = [c for c in sets.columns if c not in ("date", "hour", "version")]
    latest = sets.groupBy("date", "hour").agg(F.max_by(F.struct(*columns), "version").alias("_latest"))
    return latest.where("_latest.action <> 'delete'").select(
        "date", "hour", *[f"_latest.{c}" for c in columns if c != "action"]
    )


def changed_hours(published: DataFrame, trips: DataFrame, changes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Hours whose demand differs from ``published`` after the change feed, with their new values and the action to take."""
    latest = latest_changes(changes)
    timed = trips.select("*", F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour"))
    hours = timed.join(latest, "trip_id", "left_semi").select("date", "hour").distinct()
    affected = distinct_trip_rows(timed.join(hours, ["date", "hour"], "left_semi").select(*trips.columns))
    new = hourly_demand(merge_latest(affected, latest), vehicles)
    old = published.join(hours, ["date", "hour"], "left_semi")
    both = old.select("date", "hour", F.struct(*MEASURES).alias("_old")).join(
        new.select("date", "hour", F.struct(*MEASURES).alias("_new")), ["date", "hour"], "full"
    )
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "date", "hour", action.alias("action"), *[F.col(f"_new.{m}").alias(m) for m in MEASURES]
    )


# Reference query (DuckDB): both whole tables, compared hour by hour.

REFRESH_HOURLY_DEMAND_SQL = f"""
WITH old AS ({HOURLY_DEMAND_SQL}),
after_changes AS ({APPLY_TRIP_CHANGES_SQL}),
new AS (WITH trips AS (SELECT * FROM after_changes) {HOURLY_DEMAND_SQL.strip()})
SELECT coalesce(old.date, new.date) AS date, coalesce(old.hour, new.hour) AS hour,
       CASE WHEN old.date IS NULL THEN 'insert' WHEN new.date IS NULL THEN 'delete' ELSE 'update' END AS action,
       new.trips, new.avg_fare, new.distinct_drivers
FROM old FULL JOIN new ON old.date = new.date AND old.hour = new.hour
WHERE old.date IS NULL OR new.date IS NULL OR old.trips <> new.trips OR old.avg_fare IS DISTINCT FROM new.avg_fare
   OR old.distinct_drivers <> new.distinct_drivers
"""
