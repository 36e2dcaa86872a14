"""Hand-built edge cases: the documented examples of each job, and the cases
where the SQL analyses and the notebook analyses must give different answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import customers_df, drivers_df, money, trip, trips_df, ts, vehicles_df
from ridepulse.functions import columns as C
from ridepulse.plans import analyses, changes, fares, integrity, notebook, pricing, reports
from ridepulse.plans.extracts import trip_speeds


def _speeds(spark, values):
    rows = [(i + 1, money(v), 60, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "trip_id bigint, distance_km decimal(8,2), duration_min bigint, speed_kmh double")


def test_peak_hours_break_ties_by_earlier_hour(spark):
    by_hour = spark.createDataFrame([(18, 10), (7, 10), (3, 2), (12, 15)], "hour int, total_trips bigint")
    got = [tuple(r) for r in analyses.peak_hours(by_hour).orderBy("rank").collect()]
    assert got == [(12, 15, 1), (7, 10, 2), (18, 10, 3), (3, 2, 4)]
    top = notebook.top_hours(analyses.peak_hours(by_hour), n=2).collect()
    assert [r["hour"] for r in top] == [12, 7]


def _monthly(spark, rows):
    return spark.createDataFrame(rows, "driver_id bigint, full_name string, month string, trips bigint")


def test_calendar_and_observed_drops_differ_on_skipped_month(spark):
    monthly = _monthly(
        spark,
        [
            (1, "A B", "2026-06", 100), (1, "A B", "2026-08", 50),  # July skipped
            (2, "C D", "2026-06", 100), (2, "C D", "2026-07", 95),  # exactly 5%: not a drop
            (3, "E F", "2026-06", 100), (3, "E F", "2026-07", 94),
            (4, "G H", "2025-12", 100), (4, "G H", "2026-01", 50),  # December precedes January
        ],
    )
    calendar = {(r["driver_id"], r["month"]): r["pct_change"] for r in analyses.driver_activity_drop(monthly).collect()}
    assert calendar == {(3, "2026-07"): Decimal("-6.00"), (4, "2026-01"): Decimal("-50.00")}
    observed = {(r["driver_id"], r["month"]): r["pct_change"] for r in notebook.activity_drop_observed(monthly).collect()}
    assert observed[(1, "2026-08")] == pytest.approx(-50.0)
    assert (2, "2026-07") not in observed
    history = notebook.dropping_driver_history(monthly, notebook.activity_drop_observed(monthly), n=2)
    assert sorted({r["driver_id"] for r in history.collect()}) == [1, 3]


def _spend(spark, values):
    rows = [(i + 1, f"N{i}", None if v is None else money(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "customer_id bigint, full_name string, total_spend decimal(18,2)")


def test_vip_by_rank_and_by_quartile_differ(spark):
    spend = _spend(spark, [10 * (i + 1) for i in range(50)])
    assert analyses.vip_customers(spend).count() == 12
    assert notebook.vip_by_quartile(notebook.spend_quartiles(spend)).count() == 13


def test_vip_rank_orders_null_last_and_needs_four(spark):
    spend = _spend(spark, [5, None, 7, 7, 1, 3, 2, 9])
    rows = analyses.vip_customers(spend).collect()
    assert [(r["customer_id"], r["row_num"]) for r in rows] == [(8, 1), (3, 2)]
    assert rows[0]["total_customers"] == 8
    assert analyses.vip_customers(_spend(spark, [1, 2, 3])).count() == 0


def test_quartile_edges_follow_linear_interpolation(spark):
    import numpy as np

    values = [3.5, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8.25, 9.75, 7, 9, 3, 2, 3, 8, 4]
    edges = notebook.quartile_edges(_spend(spark, values))
    expected = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    assert [float(e) for e in edges] == pytest.approx(list(expected))


def test_coinciding_edges_fill_lowest_bin(spark):
    labelled = notebook.spend_quartiles(_spend(spark, [5, 5, 5, 5, 5, 9]))
    got = sorted((r["customer_id"], r["quartile"]) for r in labelled.collect())
    assert got == [(1, 4), (2, 4), (3, 4), (4, 4), (5, 4), (6, 1)]
    shares = {r["quartile"]: (r["customers"], r["pct"]) for r in notebook.quartile_shares(labelled).collect()}
    assert shares == {1: (1, Decimal("16.7")), 2: (0, Decimal("0.0")), 3: (0, Decimal("0.0")), 4: (5, Decimal("83.3"))}
    means = {r["quartile"]: r["mean_spend"] for r in notebook.quartile_mean_spend(labelled).collect()}
    assert means[2] is None and means[4] == pytest.approx(5.0)


def test_population_and_sample_outlier_thresholds(spark):
    speeds = _speeds(spark, [10, 10, 10, 10, 13, 20])
    assert [r["trip_id"] for r in analyses.speed_outliers(speeds).collect()] == [6]
    assert notebook.speed_outliers_sample(speeds).count() == 0
    stats = notebook.speed_stats(speeds).first()
    assert stats["threshold"] == pytest.approx(20.21, abs=0.01)
    assert stats["outliers"] == 0


def test_speed_stats_on_one_and_no_rows(spark):
    one = notebook.speed_stats(_speeds(spark, [12])).first()
    assert one["std_speed"] is None and one["threshold"] is None and one["outliers"] == 0
    none = notebook.speed_stats(_speeds(spark, [12]).limit(0)).first()
    assert none["mean_speed"] is None and none["outliers"] == 0


def test_whole_minutes_truncate_and_short_trips_drop(spark):
    rows = [
        trip(1, "2026-07-01 10:00:00", "2026-07-01 10:01:59", km=1),  # 1 minute
        trip(2, "2026-07-01 10:00:00", "2026-07-01 10:00:59", km=1),  # under a minute
        trip(3, "2026-07-01 10:00:00", "2026-07-01 09:59:00", km=1),  # ends before start
        trip(4, "2026-07-01 10:00:00", "2026-07-01 10:30:00", km=None),  # null distance keeps the row
    ]
    got = {r["trip_id"]: (r["duration_min"], r["speed_kmh"]) for r in trip_speeds(trips_df(spark, rows)).collect()}
    assert got == {1: (1, 60.0), 4: (30, None)}


def test_histogram_closes_last_bin_and_widens_single_value(spark):
    hist = notebook.speed_histogram(_speeds(spark, [0, 1, 2, 3, 4, 5, 10])).collect()
    assert len(hist) == 50 and sum(r["trips"] for r in hist) == 7
    assert hist[-1]["trips"] == 1 and hist[0]["trips"] == 1
    assert hist[5]["trips"] == 1  # 1.0 opens bin 6 of width 0.2
    flat = notebook.speed_histogram(_speeds(spark, [7, 7])).collect()
    assert flat[0]["bin_low"] == pytest.approx(6.5) and flat[-1]["bin_high"] == pytest.approx(7.5)
    assert sum(r["trips"] for r in flat) == 2


def test_density_matches_direct_sum(spark):
    import numpy as np

    xs = np.array([10.0, 12.5, 13.0, 20.0, 35.5, 41.0, 41.0])
    got = notebook.speed_density(_speeds(spark, xs.tolist())).orderBy("point").collect()
    h = xs.std(ddof=1) * len(xs) ** (-1 / 5)
    grid = np.linspace(xs.min(), xs.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (len(xs) * h * np.sqrt(2 * np.pi))
    assert [r["density"] for r in got] == pytest.approx(want.tolist(), rel=1e-9)
    assert notebook.speed_density(_speeds(spark, [3, 3])).count() == 0


def _hourly(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), h, 1, n, Decimal("10.000000"), 1) for d, h, n in rows],
        "date date, hour int, day_of_week int, trips bigint, avg_fare decimal(12,6), distinct_drivers bigint",
    )


def test_previous_clock_hour_and_previous_observed_row(spark):
    hourly = _hourly(spark, [("2026-07-01", 23, 5), ("2026-07-02", 0, 6), ("2026-07-02", 2, 7)])
    clock = [r["prev_hour_trips"] for r in analyses.demand_features(hourly).collect()]
    assert clock == [0, 5, 0]
    observed = [(r["hour"], r["prev_hour_trips"]) for r in notebook.demand_features_observed(hourly).collect()]
    assert observed == [(0, 5), (2, 6)]


def test_previous_observed_row_crosses_month_blocks(spark):
    hourly = _hourly(spark, [("2026-06-30", 22, 4), ("2026-07-15", 3, 8), ("2026-09-01", 0, 2)])
    observed = [(str(r["date"]), r["prev_hour_trips"]) for r in notebook.demand_features_observed(hourly).collect()]
    assert observed == [("2026-07-15", 4), ("2026-09-01", 8)]


def test_fare_formula_examples(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 20), (Decimal("0.01"), 0), (None, 5)],
                               "distance_km decimal(8,2), minutes bigint")
    got = [tuple(r) for r in df.select(
        C.dynamic_fare("distance_km", "minutes", Decimal("1.50")), C.metered_fare("distance_km", "minutes")
    ).collect()]
    assert got == [(Decimal("36.00"), Decimal("24.00")), (Decimal("7.53"), Decimal("5.02")), (None, None)]


def test_adjusted_fare_rounds_half_up(spark):
    rows = [trip(20, "2026-07-01 10:00:00", fare=10.15), trip(21, "2026-07-01 10:00:00", fare=10.15),
            trip(40, "2026-07-01 10:00:00", fare=None), trip(60, "2026-07-01 10:00:00", status="cancelled", fare=3)]
    got = {r["trip_id"]: (r["old_final_fare"], r["final_fare"]) for r in fares.adjust_fares(trips_df(spark, rows)).collect()}
    assert got[20] == (Decimal("10.15"), Decimal("11.17"))
    assert got[21] == (Decimal("10.15"), Decimal("10.15"))
    assert got[40] == (None, None) and got[60] == (Decimal("3.00"), Decimal("3.00"))


def test_settlement_clears_unfinished_trips(spark):
    rows = [trip(1, "2026-07-01 10:00:00", "2026-07-01 10:20:00", km=10, fare=99),
            trip(2, "2026-07-01 10:00:00", "2026-07-01 10:20:00", status="cancelled", fare=3),
            trip(3, "2026-07-01 10:00:00", None, status=None)]
    got = {r["trip_id"]: (r["end_ts"], r["final_fare"]) for r in pricing.settle_trips(trips_df(spark, rows)).collect()}
    assert got == {1: (ts("2026-07-01 10:20:00"), Decimal("24.00")), 2: (None, None), 3: (None, None)}


def test_daily_revenue_counts_repeats_once_and_nulls_stay_null(spark):
    rows = [trip(1, "2026-07-01 10:00:00", fare=10), trip(1, "2026-07-01 10:00:00", fare=10),
            trip(2, "2026-07-01 11:00:00", status="cancelled", fare=None),
            trip(3, "2026-07-02 09:00:00", status="cancelled", fare=None),
            trip(4, "2026-07-03 09:00:00", status="Completed", fare=10)]
    got = [tuple(r) for r in reports.daily_revenue(trips_df(spark, rows)).collect()]
    assert got == [
        (dt.date(2026, 7, 1), 2, Decimal("10.00"), Decimal("10.000000"), 1),
        (dt.date(2026, 7, 2), 1, None, None, 1),
    ]


def test_top_and_best_drivers_rules(spark):
    rows = [trip(1, "2026-07-01 10:00:00", fare=30, vehicle=1), trip(2, "2026-07-02 10:00:00", fare=10, vehicle=2),
            trip(3, "2026-06-02 10:00:00", fare=50, vehicle=3), trip(4, "2026-07-05 10:00:00", fare=5, vehicle=3)]
    vehicles = vehicles_df(spark, [(1, 1, "sedan"), (2, 2, "suv"), (3, 2, "van")])
    drivers = drivers_df(spark, [(1, "Ana", "Ruiz", "active"), (2, "Luis", None, "inactive")])
    ratings = spark.createDataFrame(
        [(1, 1, 1, 1, 5, None, ts("2026-07-01 12:00:00")), (2, 1, 1, 1, 4, None, ts("2026-07-01 12:00:00"))],
        "rating_id bigint, trip_id bigint, customer_id bigint, driver_id bigint, score tinyint, comment string, rated_at timestamp_ntz",
    )
    t = trips_df(spark, rows)
    top = [tuple(r) for r in reports.top_drivers(t, vehicles, drivers, ratings).collect()]
    assert top == [(1, "Ana Ruiz", 1, Decimal("30.00"), Decimal("4.50"))]
    best = [tuple(r) for r in reports.best_drivers(t, vehicles, drivers, ratings, dt.date(2026, 7, 1), dt.date(2026, 7, 31)).collect()]
    assert best == [(1, "Ana Ruiz", 1, Decimal("30.00"), Decimal("4.50")), (2, None, 2, Decimal("15.00"), Decimal("0.00"))]


def test_email_pattern_examples(spark):
    emails = ["a@bc.de", "a b@@c.de", "a@b.de", "@bc.de", "a@bc.d", "name@host", None]
    drivers = drivers_df(spark, [(i + 1, "A", "B", "active") for i in range(len(emails))])
    drivers = drivers.withColumn("email", F.element_at(F.array(*[F.lit(e) for e in emails]), F.col("driver_id").cast("int")))
    tables = {"drivers": drivers, "customers": customers_df(spark, [1])}
    bad = sorted(r["row_id"] for r in integrity.check_email(tables).collect())
    assert bad == [3, 4, 5, 6]


def test_unique_keys_fold_case_accents_and_trailing_blanks(spark):
    emails = ["José@Mail.test", "jose@mail.test ", " jose@mail.test", "niño@x.es", "nino@x.es", "other@x.es"]
    drivers = drivers_df(spark, [(i + 1, "A", "B", "active") for i in range(len(emails))])
    drivers = drivers.withColumn("email", F.element_at(F.array(*[F.lit(e) for e in emails]), F.col("driver_id").cast("int")))
    dup = drivers.filter(F.col("driver_id") == 6)  # an exact repeat is not a violation
    tables = {
        "drivers": drivers.unionByName(dup),
        "vehicles": vehicles_df(spark, [(1, 1, "sedan")]),
        "customers": customers_df(spark, [1]),
        "trips": trips_df(spark, [trip(1, "2026-07-01 10:00:00")]),
        "ratings": spark.createDataFrame([], "rating_id bigint, trip_id bigint, customer_id bigint, driver_id bigint, score tinyint, comment string, rated_at timestamp_ntz"),
        "fare_audit": spark.createDataFrame([], "audit_id bigint, trip_id bigint, old_base_fare decimal(8,2), new_base_fare decimal(8,2), old_final_fare decimal(8,2), new_final_fare decimal(8,2), changed_at timestamp, changed_by string"),
    }
    got = sorted((r["key_name"], r["row_id"]) for r in integrity.check_unique(tables).collect())
    assert got == [("email", 1), ("email", 2), ("email", 4), ("email", 5)]


def _changes(spark, rows):
    image = "struct<status:string,end_ts:timestamp_ntz,distance_km:decimal(8,2),base_fare:decimal(8,2),final_fare:decimal(8,2)>"
    schema = (f"change_id bigint, trip_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
              f"changed_by string, before {image}, after {image}")

    def img(fare):
        return None if fare is None else ("completed", None, money(5), money(5), money(fare))

    return spark.createDataFrame(
        [(cid, tid, op, ts(at), ts(at), "ops", img(10), img(fare) if op != "delete" else None)
         for cid, tid, op, at, fare in rows],
        schema,
    )


def test_change_feed_latest_wins_whatever_the_arrival_order(spark):
    trips = trips_df(spark, [trip(1, "2026-07-01 10:00:00", fare=10), trip(2, "2026-07-01 10:00:00", fare=10),
                             trip(3, "2026-07-01 10:00:00", fare=10), trip(3, "2026-07-01 10:00:00", fare=10)])
    feed = _changes(spark, [
        (11, 1, "update", "2026-07-02 10:00:00", 30),
        (10, 1, "update", "2026-07-01 12:00:00", 20),  # arrives late, older: loses
        (11, 1, "update", "2026-07-02 10:00:00", 30),  # re-delivered
        (12, 2, "delete", "2026-07-02 10:00:00", None),
        (13, 3, "insert", "2026-07-02 10:00:00", 40),  # insert on a present trip acts as update
        (14, 99, "update", "2026-07-02 10:00:00", 50),  # unknown trip: not inserted
    ])
    merged = changes.apply_trip_changes(trips, feed)
    got = {r["trip_id"]: r["final_fare"] for r in merged.collect()}
    assert got == {1: Decimal("30.00"), 3: Decimal("40.00")}
    again = changes.apply_trip_changes(merged, feed)
    assert {r["trip_id"]: r["final_fare"] for r in again.collect()} == got
    assert [r["change_id"] for r in changes.rejected_changes(trips, feed).collect()] == [14]


def test_audit_skips_changes_from_or_to_null(spark):
    old = trips_df(spark, [trip(1, "2026-07-01 10:00:00", fare=10), trip(2, "2026-07-01 10:00:00", fare=None),
                           trip(3, "2026-07-01 10:00:00", fare=10), trip(4, "2026-07-01 10:00:00", fare=10, base=5)])
    new = trips_df(spark, [trip(1, "2026-07-01 10:00:00", fare=11), trip(2, "2026-07-01 10:00:00", fare=12),
                           trip(3, "2026-07-01 10:00:00", fare=None), trip(4, "2026-07-01 10:00:00", fare=10, base=6)])
    got = sorted(r["trip_id"] for r in fares.audit_fare_changes(old, new).collect())
    assert got == [1, 4]


def test_trip_rules_name_each_failure(spark):
    rows = [trip(1, "2026-07-01 10:00:00", "2026-07-01 10:00:00", customer=7, vehicle=8),
            trip(2, "2026-07-01 10:00:00", status="COMPLETED "),
            trip(3, "2026-07-01 10:00:00", status=None),
            trip(4, "2026-07-01 10:00:00", "2026-07-01 10:05:00")]
    judged = integrity.trip_rule_failures(trips_df(spark, rows), customers_df(spark, [1]), vehicles_df(spark, [(1, 1, "sedan")]))
    got = {r["trip_id"]: sorted(r["failed_rules"]) for r in judged.collect()}
    assert got == {
        1: ["end_not_after_start", "unknown_customer", "unknown_vehicle"],
        2: ["status_domain"],
        3: ["required"],
        4: [],
    }


def test_sql_surface_answers_like_the_jobs(spark):
    from helpers import data_dir
    from ridepulse.sources.tables import load_tables
    from ridepulse.plans import sql_surface

    tables = load_tables(spark, data_dir("sf0.001"))
    listed = {(r["name"], r["kind"]) for r in sql_surface.register_views(spark, tables).collect()}
    assert len(listed) == 10 and ("dynamic_fare", "function") in listed
    assert spark.sql("SELECT dynamic_fare(10.00, 20, 1.50) AS f, dynamic_fare(0.01, 0, 1.50) AS g").first() == (
        Decimal("36.00"), Decimal("7.53"))
    via_sql = spark.sql("SELECT * FROM daily_revenue")
    direct = reports.daily_revenue(tables["trips"])
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))
    plan = spark.sql("SELECT dynamic_fare(distance_km, 3, 1.50) FROM trips")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
