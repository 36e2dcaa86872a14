"""Fare updates and the fare audit log.

An update produces a new trips snapshot; the audit rows are the fare changes
between the old and the new snapshot, logged only when a fare changes between
two non-null values (a change from or to null is not logged).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.ranking import global_row_number
from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.schema import COMPLETED, TRIP_COLUMNS

RAISE_FACTOR = Decimal("1.10")
EVERY_NTH_TRIP = 20
SYSTEM_USER = "SYSTEM"


def default_selection() -> Column:
    """Completed trips whose id is divisible by 20."""
    return (F.col("status") == COMPLETED) & (F.col("trip_id") % EVERY_NTH_TRIP == 0)


def adjusted_trips(trips: DataFrame, factor: Decimal = RAISE_FACTOR, where: Column | None = None) -> DataFrame:
    """Distinct trips with ``final_fare`` scaled by ``factor`` where selected,
    rounded half-up to cents; also carries ``old_final_fare`` and ``selected``."""
    where = default_selection() if where is None else where
    factor_lit = F.lit(factor).cast("decimal(3,2)")
    return (
        distinct_trip_rows(trips)
        .withColumn("selected", F.coalesce(where, F.lit(False)))
        .withColumn("old_final_fare", F.col("final_fare"))
        .withColumn(
            "final_fare",
            F.when(F.col("selected"), F.round(F.col("final_fare") * factor_lit, 2)).otherwise(F.col("final_fare"))
            .cast("decimal(8,2)"),
        )
    )


def adjust_fares(trips: DataFrame, factor: Decimal = RAISE_FACTOR, where: Column | None = None) -> DataFrame:
    """Per distinct trip: the stored final fare and the adjusted one."""
    return adjusted_trips(trips, factor, where).select("trip_id", "old_final_fare", "final_fare")


def _changed(old: str, new: str) -> Column:
    """Both sides non-null and different."""
    return F.coalesce(F.col(old) != F.col(new), F.lit(False))


def audit_fare_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips present in both snapshots whose base or final fare changed between non-null values."""
    o = old.select(
        "trip_id", F.col("base_fare").alias("old_base_fare"), F.col("final_fare").alias("old_final_fare")
    ).distinct()
    n = new.select(
        "trip_id", F.col("base_fare").alias("new_base_fare"), F.col("final_fare").alias("new_final_fare")
    ).distinct()
    return (
        o.join(n, "trip_id")
        .filter(_changed("old_base_fare", "new_base_fare") | _changed("old_final_fare", "new_final_fare"))
        .select("trip_id", "old_base_fare", "new_base_fare", "old_final_fare", "new_final_fare")
    )


def audit_rows(
    changes: DataFrame, next_audit_id_after: int, changed_at: dt.datetime | Column, changed_by: str | Column
) -> DataFrame:
    """Audit-log rows for fare changes, ids continuing after the largest existing id in trip order.

    Time and user are the same for all rows, or columns of ``changes``.
    """
    numbered = global_row_number(changes, [F.col("trip_id").asc()], "_n")
    return numbered.select(
        (F.lit(next_audit_id_after) + F.col("_n")).cast("long").alias("audit_id"),
        "trip_id",
        "old_base_fare",
        "new_base_fare",
        "old_final_fare",
        "new_final_fare",
        F.lit(changed_at).cast("timestamp").alias("changed_at"),
        F.lit(changed_by).alias("changed_by"),
    )


def fare_adjustment_audit(adjusted: DataFrame) -> DataFrame:
    """Fare changes of an adjustment: selected trips whose final fare really changed."""
    return adjusted.filter(F.col("selected") & _changed("old_final_fare", "final_fare")).select(
        "trip_id",
        F.col("base_fare").alias("old_base_fare"),
        F.col("base_fare").alias("new_base_fare"),
        "old_final_fare",
        F.col("final_fare").alias("new_final_fare"),
    )


class InvalidSnapshot(ValueError):
    """A new snapshot failed validation and was not published."""


def validate_adjustment(adjusted: DataFrame) -> None:
    """Refuse to publish when an adjusted fare became null or negative."""
    bad = adjusted.filter(
        F.col("selected") & F.col("old_final_fare").isNotNull()
        & (F.col("final_fare").isNull() | (F.col("final_fare") < 0))
    )
    if not bad.isEmpty():
        raise InvalidSnapshot("adjusted fares would be null or negative")


def snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)


def audit_count(fare_audit: DataFrame) -> DataFrame:
    """Number of rows of the audit log."""
    return fare_audit.agg(F.count(F.lit(1)).alias("audit_rows"))


# Reference queries (DuckDB).

ADJUST_FARES_SQL = """
SELECT trip_id, final_fare AS old_final_fare,
       (CASE WHEN status = 'completed' AND trip_id % 20 = 0 THEN round(final_fare * 1.10, 2)
             ELSE final_fare END)::DECIMAL(8,2) AS final_fare
FROM (SELECT DISTINCT * FROM trips)
"""

AUDIT_COUNT_SQL = "SELECT count(*)::BIGINT AS audit_rows FROM fare_audit"

FARE_ADJUSTMENT_RUN_SQL = """
SELECT ((SELECT max(audit_id) FROM fare_audit) + row_number() OVER (ORDER BY trip_id))::BIGINT AS audit_id,
       trip_id, base_fare AS old_base_fare, base_fare AS new_base_fare,
       final_fare AS old_final_fare, round(final_fare * 1.10, 2)::DECIMAL(8,2) AS new_final_fare,
       TIMESTAMPTZ '2026-10-01 00:00:00+00' AS changed_at, 'SYSTEM' AS changed_by
FROM (SELECT DISTINCT * FROM trips)
WHERE status = 'completed' AND trip_id % 20 = 0 AND final_fare IS NOT NULL
  AND round(final_fare * 1.10, 2) <> final_fare
"""
