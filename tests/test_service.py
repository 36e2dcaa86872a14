"""Service reports on small hand-built trips: grid cells and hour bands for
cancellations, and weekly driver utilisation. Every row is made up for the
tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import trip, trips_df, vehicles_df
from ridepulse.plans import service


def _at(row, lat, lon):
    """The trip row with its origin moved to (lat, lon)."""
    r = list(row)
    r[5], r[6] = lat, lon
    return tuple(r)


def test_hotspots_cell_corners_band_and_placeholders(spark):
    d = Decimal
    rows = [
        _at(trip(1, "2026-07-01 08:10:00", status="cancelled"), d("-23.5551000"), d("-46.6339000")),
        _at(trip(2, "2026-07-01 08:40:00"), d("-23.5501000"), d("-46.6301000")),
        # an exact repeat of trip 1 counts once
        _at(trip(1, "2026-07-01 08:10:00", status="cancelled"), d("-23.5551000"), d("-46.6339000")),
        _at(trip(3, "2026-07-01 03:00:00", status="cancelled"), d("-23.5551000"), d("-46.6339000")),
        # the (0, 0) placeholder, a missing origin and an unfinished trip are left out
        _at(trip(4, "2026-07-01 08:00:00", status="cancelled"), d("0E-7"), d("0E-7")),
        _at(trip(5, "2026-07-01 08:00:00", status="cancelled"), None, d("-46.6339000")),
        _at(trip(6, "2026-07-01 08:00:00", status="in_progress"), d("-23.5551000"), d("-46.6339000")),
    ]
    got = [tuple(r) for r in service.cancellation_hotspots(trips_df(spark, rows)).collect()]
    assert got == [
        (d("-23.560000"), d("-46.640000"), "off_peak", 1, 1, 1.0),
        (d("-23.560000"), d("-46.640000"), "peak", 2, 1, 0.5),
    ]


def test_utilisation_counts_driver_hours_across_vehicles(spark):
    vehicles = vehicles_df(spark, [(1, 7, "sedan"), (2, 7, "suv"), (3, None, "sedan"), (1, 7, "sedan")])
    rows = [
        # the same clock hour on two vehicles of driver 7 is one active hour
        trip(1, "2026-07-06 10:00:00", "2026-07-06 10:30:59", vehicle=1),
        trip(2, "2026-07-06 10:40:00", "2026-07-06 10:50:00", vehicle=2),
        # no end, and an end before the start, add no minutes
        trip(3, "2026-07-06 11:00:00", None, vehicle=1),
        trip(4, "2026-07-07 09:00:00", "2026-07-07 08:00:00", vehicle=1),
        # Sunday belongs to the week starting on Monday the 6th; the 13th starts a new week
        trip(5, "2026-07-12 23:50:00", "2026-07-13 00:10:00", vehicle=2),
        trip(6, "2026-07-13 00:05:00", "2026-07-13 00:15:00", vehicle=2),
        # no owner, and not completed
        trip(7, "2026-07-06 10:00:00", "2026-07-06 10:30:00", vehicle=3),
        trip(8, "2026-07-06 12:00:00", "2026-07-06 12:30:00", vehicle=1, status="cancelled"),
    ]
    got = [tuple(r) for r in service.driver_utilisation(trips_df(spark, rows), vehicles).collect()]
    assert got == [
        (7, dt.date(2026, 7, 6), 5, 4, 4 / 168, 30 + 10 + 20),
        (7, dt.date(2026, 7, 13), 1, 1, 1 / 168, 10),
    ]


def test_comment_summary_bands_blank_comments_and_separators(spark):
    from ridepulse.schema import SCHEMAS

    at = dt.datetime(2026, 7, 1, 12, 0)
    long_text = "ruta " * 20_000
    short = "great driver  🙂"
    rows = [
        (1, 1, 1, 1, 5, "great driver  🙂", at),
        # an exact repeat counts once
        (1, 1, 1, 1, 5, "great driver  🙂", at),
        (2, 2, 1, 1, 5, "  \t ", at),
        (3, 3, 1, 1, 5, None, at),
        (4, 4, 1, 1, 1, long_text, at),
        (5, 5, 1, 1, None, "sin nota", at),
        (6, 6, 1, 1, 9, None, at),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    got = {r["score_band"]: tuple(r)[1:] for r in service.rating_comment_summary(df).collect()}
    assert got == {
        "1": (1, 1, 1.0, float(len(long_text)), len(long_text), 20_000.0),
        "5": (3, 1, 1 / 3, float(len(short)), len(short), 3.0),
        "invalid": (2, 1, 0.5, 8.0, 8, 2.0),
    }


def test_distance_bands_edges_unknown_and_unpriced(spark):
    rows = [
        trip(1, "2026-07-01 10:00:00", km=1.99, fare=10),
        # exactly on an edge belongs to the band above; an exact repeat counts once
        trip(2, "2026-07-01 10:00:00", km=2, fare=12),
        trip(2, "2026-07-01 10:00:00", km=2, fare=12),
        trip(3, "2026-07-01 10:00:00", km=3, fare=None),
        trip(4, "2026-07-01 10:00:00", km=25, fare=50),
        trip(5, "2026-07-01 10:00:00", km=-1, fare=5),
        trip(6, "2026-07-01 10:00:00", km=None, fare=5),
        trip(7, "2026-07-01 10:00:00", km=4, fare=8, status="cancelled"),
    ]
    got = [tuple(r) for r in service.fare_per_km_by_distance_band(trips_df(spark, rows)).collect()]
    d = Decimal
    assert got == [
        ("0-2", 0, 1, 1, d("1.99"), d("10.00"), 10 / 1.99, 10.0),
        ("2-5", 2, 2, 1, d("2.00"), d("12.00"), 6.0, 12.0),
        ("20+", 20, 1, 1, d("25.00"), d("50.00"), 2.0, 50.0),
        ("unknown", None, 2, 1, d("-1.00"), d("5.00"), -5.0, 5.0),
    ]
