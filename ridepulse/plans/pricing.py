"""Trip pricing: dynamic (surge) fares, the metered tariff and trip settlement.

All arithmetic is decimal with half-up rounding to cents; the dynamic fare
rounds the metered amount first and the surged amount again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import columns as C
from ridepulse.operators.trips import distinct_trips
from ridepulse.schema import COMPLETED


def dynamic_fare(trips: DataFrame, factor: Decimal = Decimal("1.50")) -> DataFrame:
    """Reprice every distinct trip at a surge ``factor``."""
    return distinct_trips(trips, "distance_km", "start_ts", "end_ts").select(
        "trip_id", C.dynamic_fare("distance_km", None, factor).alias("fare")
    )


def metered_fare(trips: DataFrame) -> DataFrame:
    """Each distinct trip's metered fare next to its stored final fare."""
    priced = distinct_trips(trips, "distance_km", "start_ts", "end_ts", "final_fare").select(
        "trip_id", C.metered_fare().alias("metered_fare"), "final_fare"
    )
    return priced.withColumn("matches", F.col("metered_fare") == F.col("final_fare"))


def settle_trips(trips: DataFrame) -> DataFrame:
    """Completed trips keep their end and get the metered fare; others get neither."""
    done = F.col("status") == COMPLETED
    return distinct_trips(trips, "status", "start_ts", "end_ts", "distance_km").select(
        "trip_id",
        "status",
        F.when(done, F.col("end_ts")).alias("end_ts"),
        "distance_km",
        F.when(done, C.metered_fare()).cast("decimal(10,2)").alias("final_fare"),
    )


# Reference queries (DuckDB).

_MINUTES = "date_sub('minute', start_ts, end_ts)"
_METERED = f"round(5.00 + 1.50 * distance_km + 0.20 * {_MINUTES}, 2)"

DYNAMIC_FARE_SQL = f"""
SELECT trip_id, round({_METERED} * 1.50, 2)::DECIMAL(10,2) AS fare
FROM (SELECT DISTINCT trip_id, distance_km, start_ts, end_ts FROM trips)
"""

METERED_FARE_SQL = f"""
SELECT trip_id, {_METERED}::DECIMAL(10,2) AS metered_fare, final_fare,
       ({_METERED} = final_fare) AS matches
FROM (SELECT DISTINCT trip_id, distance_km, start_ts, end_ts, final_fare FROM trips)
"""

SETTLE_TRIPS_SQL = f"""
SELECT trip_id, status,
       CASE WHEN status = 'completed' THEN end_ts END AS end_ts,
       distance_km,
       (CASE WHEN status = 'completed' THEN {_METERED} END)::DECIMAL(10,2) AS final_fare
FROM (SELECT DISTINCT trip_id, status, start_ts, end_ts, distance_km FROM trips)
"""
