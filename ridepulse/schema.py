"""Declared schemas of the ride-hailing store tables.

Every column is declared nullable: the Parquet reader does not enforce
nullability, and the raw exports do hold nulls where the store meant to forbid
them. The integrity jobs in :mod:`ridepulse.plans.integrity` report those.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)
COORD = T.DecimalType(10, 7)
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DRIVERS = _struct(
    ("driver_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("hired_on", T.DateType()),
    ("license_no", T.StringType()),
    ("status", T.StringType()),
)

VEHICLES = _struct(
    ("vehicle_id", T.LongType()),
    ("plate", T.StringType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("model_year", T.ShortType()),
    ("vehicle_type", T.StringType()),
    ("driver_id", T.LongType()),
)

CUSTOMERS = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("registered_on", T.DateType()),
)

TRIPS = _struct(
    ("trip_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("start_ts", NTZ),
    ("end_ts", NTZ),
    ("origin_lat", COORD),
    ("origin_lon", COORD),
    ("dest_lat", COORD),
    ("dest_lon", COORD),
    ("distance_km", MONEY),
    ("base_fare", MONEY),
    ("final_fare", MONEY),
    ("status", T.StringType()),
)

RATINGS = _struct(
    ("rating_id", T.LongType()),
    ("trip_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("score", T.ByteType()),
    ("comment", T.StringType()),
    ("rated_at", NTZ),
)

FARE_AUDIT = _struct(
    ("audit_id", T.LongType()),
    ("trip_id", T.LongType()),
    ("old_base_fare", MONEY),
    ("new_base_fare", MONEY),
    ("old_final_fare", MONEY),
    ("new_final_fare", MONEY),
    ("changed_at", T.TimestampType()),
    ("changed_by", T.StringType()),
)

# The mutable part of a trip row, as carried by the change feed's row images.
TRIP_IMAGE = _struct(
    ("status", T.StringType()),
    ("end_ts", NTZ),
    ("distance_km", MONEY),
    ("base_fare", MONEY),
    ("final_fare", MONEY),
)

TRIP_CHANGES = _struct(
    ("change_id", T.LongType()),
    ("trip_id", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", NTZ),
    ("received_at", NTZ),
    ("changed_by", T.StringType()),
    ("before", TRIP_IMAGE),
    ("after", TRIP_IMAGE),
)

# Ride requests made in the app; kept outside the operational store.
TRIP_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("requested_at", NTZ),
    ("trip_id", T.LongType()),
)

# Words by which languages are told apart; kept outside the operational store.
LANGUAGE_WORDS = _struct(("word_id", T.LongType()), ("language", T.StringType()), ("word", T.StringType()))

# The six tables of the operational store, in declaration order.
STORE_TABLES = ("drivers", "vehicles", "customers", "trips", "ratings", "fare_audit")

SCHEMAS: dict[str, T.StructType] = {
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "customers": CUSTOMERS,
    "trips": TRIPS,
    "ratings": RATINGS,
    "fare_audit": FARE_AUDIT,
    "trip_changes": TRIP_CHANGES,
}

# First column of each table: the id every row report refers to.
ROW_ID = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

TRIP_COLUMNS = tuple(TRIPS.fieldNames())

# Allowed values of the enumerated columns.
DRIVER_STATUSES = ("active", "inactive")
VEHICLE_TYPES = ("sedan", "suv", "hatchback", "motorcycle", "van")
TRIP_STATUSES = ("completed", "cancelled", "in_progress")

COMPLETED = "completed"
CANCELLED = "cancelled"
