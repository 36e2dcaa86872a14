"""Small hand-built tables for edge-case tests. Every row here is made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridepulse.schema import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def trip(trip_id, start, end=None, status="completed", km=5, fare=20, base=5, customer=1, vehicle=1):
    coord = Decimal("40.0000000")
    return (
        trip_id, customer, vehicle, ts(start), ts(end) if end else None,
        coord, coord, coord, coord, money(km), money(base), money(fare), status,
    )


def trips_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["trips"])


def vehicles_df(spark, rows):
    """rows: (vehicle_id, driver_id, vehicle_type)."""
    return spark.createDataFrame(
        [(v, f"P{v}", "make", "model", 2020, t, d) for v, d, t in rows], SCHEMAS["vehicles"]
    )


def drivers_df(spark, rows):
    """rows: (driver_id, first, last, status)."""
    return spark.createDataFrame(
        [(d, f, l, f"d{d}@mail.test", "555", dt.date(2020, 1, 1), f"L{d}", s) for d, f, l, s in rows],
        SCHEMAS["drivers"],
    )


def customers_df(spark, ids):
    return spark.createDataFrame(
        [(c, "Ana", "Ruiz", f"c{c}@mail.test", "555", dt.date(2020, 1, 1)) for c in ids], SCHEMAS["customers"]
    )
