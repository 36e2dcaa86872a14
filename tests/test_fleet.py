from __future__ import annotations

from collections import Counter

from builders import trip, trips_df, ts
from ridepulse.plans import fleet


def test_vehicles_in_use_merge_overlaps_and_cross_hours(spark):
    rows = [
        trip(1, "2026-07-01 08:30:00", "2026-07-01 09:15:00", vehicle=1),
        trip(2, "2026-07-01 08:45:00", "2026-07-01 09:00:00", vehicle=1),  # inside the first
        trip(3, "2026-07-01 08:00:00", "2026-07-01 08:30:00", vehicle=2),  # ends as the first starts
        trip(4, "2026-07-01 09:10:00", "2026-07-01 11:00:00", vehicle=2),
        trip(5, "2026-07-01 09:10:00", "2026-07-01 09:10:00", vehicle=3),  # no time in use
        trip(6, "2026-07-01 09:10:00", "2026-07-01 09:20:00", vehicle=4, status="cancelled"),
    ]
    found = {r.hour: (r.peak_vehicles, round(r.mean_vehicles, 6)) for r in fleet.fleet_in_use(trips_df(spark, rows)).collect()}
    assert found == {8: (1, 1.0), 9: (2, round((15 + 50) / 60, 6)), 10: (1, 1.0)}


def test_waits_run_from_the_earliest_request(spark):
    rows = [trip(i, f"2026-07-01 08:{i:02}:00", "2026-07-01 09:00:00") for i in range(1, 11)] + [trip(11, "2026-07-01 07:00:00")]
    asked = [(i, 1, ts("2026-07-01 08:00:00"), i) for i in range(1, 12)]
    asked += [(20, 1, ts("2026-07-01 08:00:30"), 10), (21, 1, ts("2026-07-01 08:59:59"), None), (22, 1, ts("2026-07-01 10:00:00"), 99)]
    requests = spark.createDataFrame(asked, "request_id long, customer_id long, requested_at timestamp_ntz, trip_id long")
    found = {r.hour: tuple(r)[2:] for r in fleet.pickup_waiting_times(requests, trips_df(spark, rows)).collect()}
    assert found == {8: (13, 1, 10, 330.0, 540), 10: (1, 0, 0, None, None)}


def test_fleet_jobs_over_no_trips(spark):
    none = trips_df(spark, [])
    assert fleet.fleet_in_use(none).count() == fleet.zone_balance(none).count() == 0
    assert Counter(fleet.fleet_in_use(none).columns) == Counter(["date", "hour", "peak_vehicles", "mean_vehicles"])
