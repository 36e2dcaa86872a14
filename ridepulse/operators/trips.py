"""Trip-level building blocks shared by the reports.

The raw trips export repeats some rows exactly (rows equal in ``trip_id`` are
copies). Every job that counts or sums deduplicates *after* filtering and
projecting, so the dedup shuffle only carries the columns the job needs. The
dedup is keyed on ``trip_id`` alone: its output is then hash-partitioned by
``trip_id``, and later joins on ``trip_id`` (ratings, the change feed) need
no second shuffle of the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.schema import COMPLETED


def distinct_trips(trips: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """One row per trip with ``trip_id`` and ``cols``, optionally filtered first."""
    if where is not None:
        trips = trips.filter(where)
    keep = ["trip_id"] + [c for c in cols if c != "trip_id"]
    return trips.select(*keep).dropDuplicates(["trip_id"])


def distinct_trip_rows(trips: DataFrame) -> DataFrame:
    """All columns, one row per trip (exact repeats counted once)."""
    return trips.dropDuplicates(["trip_id"])


def completed_trips(trips: DataFrame, *cols: str) -> DataFrame:
    """Distinct trips whose status is exactly ``completed``."""
    return distinct_trips(trips, *cols, where=F.col("status") == COMPLETED)


def vehicle_owners(vehicles: DataFrame) -> DataFrame:
    """``vehicle_id -> driver_id``: the vehicle's current owner."""
    return vehicles.select("vehicle_id", "driver_id")


def mean_half_up(total, count, scale: int, total_type: str = "decimal(18,2)") -> Column:
    """Mean from a pre-aggregated sum and count, rounded half-up to ``scale``.

    ``total / count`` is evaluated as decimal(18,s)/decimal(19,0), which Spark
    carries at 20 or more decimals, so one final half-up rounding is exact for
    any count below 10^16. Null when the count is 0.
    """
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    return F.round(t.cast(total_type) / F.nullif(c, F.lit(0)).cast("decimal(19,0)"), scale)
