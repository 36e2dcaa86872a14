"""Keeping stored integrity findings up to date with the trip change feed.

Only changed trips, and the ratings of those that were deleted, can gain or lose a finding through the
feed, so only they are checked again. Findings are stored as sets, the first one whole and each later one
with what changed; a finding holds if the latest set that names it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.plans import integrity
from ridepulse.plans.changes import APPLY_TRIP_CHANGES_SQL, latest_changes, merge_latest
from ridepulse.plans.store import row_rule_failures

FINDING = ("rule", "table_name", "row_id", "column_name")
SETS_SCHEMA = "rule string, table_name string, row_id bigint, column_name string, change string, version bigint"

# Names of the row rules of trips, and the checks that report them.
_CHECKS = {"required": "check_required", "domain": "check_domains", "orphan": "check_foreign_keys", "end_not_after_start": "check_trip_times"}


def all_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every finding of the four checks whose outcome the change feed can alter."""
    named = [
        check(tables).select(F.lit(check.__name__).alias("rule"), *FINDING[1:])
        for check in (integrity.check_required, integrity.check_domains, integrity.check_foreign_keys)
    ]
    times = integrity.check_trip_times(tables["trips"]).select(
        F.lit("check_trip_times").alias("rule"), F.lit("trips").alias("table_name"), F.col("trip_id").alias("row_id"), F.lit("end_ts").alias("column_name")
    )
    return named[0].unionByName(named[1]).unionByName(named[2]).unionByName(times).distinct()


def as_first_set(findings: DataFrame) -> DataFrame:
    return findings.select(*FINDING, F.lit("new").alias("change"), F.lit(0).cast("long").alias("version"))


def holding(sets: DataFrame) -> DataFrame:
    """The findings that hold after all sets."""
    return sets.groupBy(*FINDING).agg(F.max_by("change", "version").alias("change")).where("change = 'new'").select(*FINDING)


def _trip_findings(trips: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    failed = row_rule_failures("trips", trips, tables).select(F.col("trip_id").alias("row_id"), F.explode("failed_rules").alias("failed"))
    parts = F.split("failed", ":")
    rule: Column = F.element_at(F.create_map(*[F.lit(x) for pair in _CHECKS.items() for x in pair]), parts[0])
    return failed.select(rule.alias("rule"), F.lit("trips").alias("table_name"), "row_id", F.coalesce(F.get(parts, F.lit(1)), F.lit("end_ts")).alias("column_name"))


def changed_findings(published: DataFrame, tables: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Findings that the change feed adds to ``published`` (``new``) or takes from it (``resolved``)."""
    latest = latest_changes(changes)
    before = distinct_trip_rows(tables["trips"].join(latest, "trip_id", "left_semi"))
    after = merge_latest(before, latest)
    deleted = before.select("trip_id").join(after.select("trip_id"), "trip_id", "left_anti")
    orphaned = tables["ratings"].join(deleted, "trip_id", "left_semi").select(
        F.lit("check_foreign_keys").alias("rule"), F.lit("ratings").alias("table_name"), F.col("rating_id").alias("row_id"), F.lit("trip_id").alias("column_name")
    )
    now = _trip_findings(after, tables).unionByName(orphaned).distinct()
    # Findings on the rows that were checked again.
    held = published.where("table_name = 'trips'").join(before.select(F.col("trip_id").alias("row_id")), "row_id", "left_semi")
    known = held.unionByName(published.where("table_name = 'ratings' AND column_name = 'trip_id'").join(orphaned, list(FINDING), "left_semi"))
    return now.join(known, list(FINDING), "left_anti").select(*FINDING, F.lit("new").alias("change")).unionByName(
        known.join(now, list(FINDING), "left_anti").select(*FINDING, F.lit("resolved").alias("change"))
    )


# Reference query (DuckDB): all four checks on both whole sets of tables.

_ALL_SQL = f"""
SELECT 'check_required' AS rule, table_name, row_id, column_name FROM ({integrity.CHECK_REQUIRED_SQL})
UNION SELECT 'check_domains', table_name, row_id, column_name FROM ({integrity.CHECK_DOMAINS_SQL})
UNION SELECT 'check_foreign_keys', table_name, row_id, column_name FROM ({integrity.CHECK_FOREIGN_KEYS_SQL})
UNION SELECT 'check_trip_times', 'trips', trip_id, 'end_ts' FROM ({integrity.CHECK_TRIP_TIMES_SQL})
"""

REFRESH_INTEGRITY_FINDINGS_SQL = f"""
WITH changed AS ({APPLY_TRIP_CHANGES_SQL}), old AS ({_ALL_SQL}),
new AS (WITH trips AS (SELECT * FROM changed) {_ALL_SQL})
SELECT *, 'new' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL SELECT *, 'resolved' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""
