"""Published tables from run to run: every outcome by hand, reruns, and a run that fails half way."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import customers_df, drivers_df, trip, trips_df, ts
from helpers import data_dir
from ridepulse import jobs, upkeep
from ridepulse.operators.sequence import last_before
from ridepulse.plans import accounts, findings, languages, refresh, replay
from ridepulse.schema import LANGUAGE_WORDS, SCHEMAS
from ridepulse.sources import extracts, snapshots
from ridepulse.sources.tables import load_tables, read_table
from ridepulse.streaming import changes as stream_changes
from ridepulse.streaming import trips as stream_trips
from ridepulse.streaming.sinks import read_sink


def change(change_id, trip_id, op="update", at="2026-07-02 10:00:00", end="2026-07-01 10:30:00", base=5, final=20, by="ana"):
    money = [None if x is None else Decimal(x) for x in (base, final)]
    after = None if op == "delete" else ("completed", ts(end) if end else None, Decimal(5), *money)
    return (change_id, trip_id, op, ts(at), ts(at), by, None, after)


def test_replay_judges_each_change_by_what_the_ones_before_left(spark):
    trips = trips_df(spark, [trip(1, "2026-07-01 10:00:00", fare=20), trip(2, "2026-07-01 10:00:00", fare=None)])
    feed = [
        change(1, 1, final=22),
        change(2, 1, at="2026-07-02 11:00:00", end="2026-07-01 10:00:00", final=99),  # ends at its start
        change(3, 1, at="2026-07-02 12:00:00", final=22),  # the refused 99 left no trace
        change(4, 1, at="2026-07-02 13:00:00", final=None),
        change(5, 1, at="2026-07-02 14:00:00", final=30),  # from null: not logged
        change(7, 1, "delete", at="2026-07-02 15:00:00"),
        change(6, 1, at="2026-07-02 15:00:00", end=None, final=31, by="eva"),  # same time, smaller id
        change(8, 1, at="2026-07-02 16:00:00", final=40),
        change(9, 2, final=10), change(10, 3),
    ]
    changes = spark.createDataFrame([*feed, feed[0]], SCHEMAS["trip_changes"])
    replayed = replay.replay(trips, changes)
    got = {r.change_id: (r.outcome, r.fare_logged) for r in replayed.collect()}
    assert got == {
        1: ("applied", True), 2: ("rejected", False), 3: ("applied", False), 4: ("applied", False), 5: ("applied", False),
        6: ("applied", True), 7: ("applied", False), 8: ("unknown_trip", False), 9: ("applied", False), 10: ("unknown_trip", False),
    }
    assert [(r.trip_id, r.final_fare) for r in replay.replayed_trips(trips, replayed).collect()] == [(2, Decimal(10))]
    log = replay.audit_rows(replayed, replayed.select("change_id").where("change_id = 1"), 70).collect()
    assert [(r.audit_id, r.change_id, r.old_final_fare, r.new_final_fare, r.changed_by) for r in log] == [(71, 6, 30, 31, "eva")]


def test_replaying_again_logs_nothing_twice(spark, tmp_path):
    home = str(tmp_path)
    first = sorted(map(tuple, upkeep.replay_trip_updates(spark, data_dir("sf0.001"), home).collect()))
    log = snapshots.read_current(spark, home, "fare_changes", upkeep.REPLAY_AUDIT_SCHEMA).count()
    assert log == sum(r[4] for r in first) > 0
    assert sorted(map(tuple, upkeep.replay_trip_updates(spark, data_dir("sf0.001"), home).collect())) == first
    again = snapshots.read_current(spark, home, "fare_changes", upkeep.REPLAY_AUDIT_SCHEMA)
    assert again.count() == log == again.select("audit_id").distinct().count()


def test_last_value_is_carried_over_ranges_of_one_frequent_key(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.8 else rng.randint(0, 9), i, i if rng.random() < 0.02 else None) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = last_before(spark.createDataFrame(rows, "k long, n long, v long"), "k", ["n"], ["v"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    last, wanted = {}, {}
    for k, n, v in rows:
        wanted[n] = last.get(k)
        last[k] = n if v is not None else last.get(k)
    assert {r.n: r.v_before for r in found} == wanted


def test_each_trip_keeps_its_first_valid_rating(spark, tmp_path):
    def rating(i, trip_id, day, score=5, customer=1, driver=1):
        return (i, trip_id, customer, driver, score, None, ts(f"2026-09-{day:02d} 12:00:00"))

    tables = {
        "trips": trips_df(spark, [trip(i, "2026-07-01 10:00:00") for i in (1, 2, 3)]), "customers": customers_df(spark, [1]),
        "drivers": drivers_df(spark, [(1, "Ana", "Ruiz", "active")]),
        "ratings": spark.createDataFrame([rating(1, 1, 1, score=9)], SCHEMAS["ratings"]),
    }
    batch = spark.createDataFrame(
        [
            rating(10, 2, 5), rating(11, 2, 4), rating(12, 2, 3, score=6), rating(13, 1, 4), rating(14, 9, 4), rating(15, 3, 4, customer=7),
            rating(16, 3, 4, driver=7), rating(18, 3, 5), rating(17, 3, 5), rating(1, 3, 1), rating(20, 3, 1), rating(20, 3, 2),
        ],
        SCHEMAS["ratings"],
    )
    got = sorted((r.rating_id, r.result) for r in upkeep.load_ratings(spark, batch, tables, str(tmp_path)).collect())
    assert got == [
        (1, "repeated_id"), (10, "already_rated"), (11, "accepted"), (12, "score"), (13, "already_rated"), (14, "unknown_trip"),
        (15, "unknown_customer"), (16, "unknown_driver"), (17, "accepted"), (18, "already_rated"), (20, "repeated_id"), (20, "repeated_id"),
    ]
    again = upkeep.load_ratings(spark, batch, tables, str(tmp_path)).collect()
    assert "accepted" not in {r.result for r in again}
    table = snapshots.read_current(spark, str(tmp_path), "ratings", SCHEMAS["ratings"])
    assert sorted(r.rating_id for r in table.collect()) == [1, 11, 17]


def test_merged_accounts_leave_no_duplicates_and_lose_nothing(spark, tmp_path):
    folder, home = data_dir("sf0.01"), str(tmp_path)
    report = upkeep.merge_duplicate_customers(spark, folder, home).collect()
    assert report and not {r.kept_customer_id for r in report} & {r.customer_id for r in report}
    for name in ("customers", "trips", "ratings"):
        now, before = snapshots.read_current(spark, home, name, SCHEMAS[name]), read_table(spark, folder, name)
        assert now.count() == before.count() - (len(report) if name == "customers" else 0)
        assert now.join(spark.createDataFrame(report), "customer_id", "left_semi").isEmpty()
        if name == "customers":
            assert accounts.duplicate_customers(now).isEmpty()


def test_refreshed_demand_is_that_of_the_changed_trips(spark, tmp_path):
    folder, home = data_dir("sf0.001"), str(tmp_path)
    changed = upkeep.refresh_hourly_demand(spark, folder, home)
    sets = snapshots.current_tables(spark, home)[1]["hourly_demand"]
    assert changed.count() == spark.read.parquet(sets[1]).count() > 0
    assert upkeep.refresh_hourly_demand(spark, folder, home).isEmpty()
    assert snapshots.current_tables(spark, home)[1]["hourly_demand"] == sets
    trips, vehicles = jobs.apply_trip_changes(spark, folder), read_table(spark, folder, "vehicles")
    wanted = refresh.hourly_demand(trips, vehicles)
    now = upkeep.published_demand(spark, home).select(*wanted.columns)
    assert now.exceptAll(wanted).isEmpty() and wanted.exceptAll(now).isEmpty()


def test_refreshed_findings_are_those_of_the_changed_tables(spark, tmp_path):
    folder, home = data_dir("sf0.001"), str(tmp_path)
    assert upkeep.refresh_integrity_findings(spark, folder, home).where("change = 'new'").count() > 0
    assert upkeep.refresh_integrity_findings(spark, folder, home).isEmpty()
    wanted = findings.all_findings({**load_tables(spark, folder), "trips": jobs.apply_trip_changes(spark, folder)})
    now = findings.holding(snapshots.read_current(spark, home, "findings", findings.SETS_SCHEMA))
    assert now.exceptAll(wanted).isEmpty() and wanted.exceptAll(now).isEmpty()


def test_reach_of_days_and_months_is_near_the_exact_one(spark):
    folder = data_dir("sf0.1")
    done = read_table(spark, folder, "trips").where("status = 'completed'")
    exact = {}
    for period, start in (("day", F.to_date("start_ts")), ("month", F.to_date(F.trunc("start_ts", "month")))):
        rows = done.groupBy(start.alias("start")).agg(F.count_distinct("customer_id").alias("n")).collect()
        exact |= {(period, r.start): r.n for r in rows}
    found = {(r.period, r.period_start): r.riders_estimate for r in upkeep.rider_reach_rollup(spark, folder).collect()}
    assert found.keys() == exact.keys()
    off = {k: abs(found[k] / exact[k] - 1) for k in exact}
    assert all(v <= 0.05 for v in off.values())


def test_comments_have_the_language_that_lists_most_of_their_words(spark):
    # Made-up comments and lists.
    lists = [("en", "The "), ("en", "car"), ("en", "car"), ("es", "café"), ("es", "car"), ("pt", "cafe\u0301"), ("pt", "bom")]
    words = spark.createDataFrame([(i, *w) for i, w in enumerate(lists)], LANGUAGE_WORDS)
    comments = [(5, "the CAR!"), (5, "car"), (5, "\u00a0\n"), (5, None), (4, "cafe\u0301 bom-bom"), (9, "42"), (None, "café")]
    ratings = spark.createDataFrame([(i, 1, 1, 1, s, c, None) for i, (s, c) in enumerate(comments)], SCHEMAS["ratings"])
    got = sorted(map(tuple, languages.rating_comment_languages(ratings, words).collect()))
    assert got == [("4", "pt", 1, 1.0), ("5", "en", 1, 0.5), ("5", "unknown", 1, 0.5), ("invalid", "unknown", 2, 1.0)]


def test_nightly_run_replaces_its_tables_or_leaves_them(spark, tmp_path, monkeypatch):
    folder, home = data_dir("sf0.001"), str(tmp_path)
    first = sorted(map(tuple, upkeep.nightly_reporting_run(spark, folder, home).collect()))
    version, tables = snapshots.current_tables(spark, home)
    assert sum(r[1] + r[2] for r in first) == jobs.apply_trip_changes(spark, folder).count()
    invalid = spark.read.parquet(*tables["invalid_trips"])
    assert invalid.count() == sum(r[2] for r in first) and invalid.where("size(failed_rules) = 0").isEmpty()

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(upkeep.reports, "demand_by_hour", fail)
        with pytest.raises(OSError):
            upkeep.nightly_reporting_run(spark, folder, home)
    assert snapshots.current_tables(spark, home) == (version, tables)
    assert sorted(map(tuple, upkeep.nightly_reporting_run(spark, folder, home).collect())) == first
    assert snapshots.current_tables(spark, home)[0] == version + 1
    assert snapshots.read_current(spark, home, "clean_trips", SCHEMAS["trips"]).count() == sum(r[1] for r in first)


def test_extracts_keep_every_text_and_are_replaced(spark, tmp_path):
    # Made-up names with all that CSV finds hard.
    names = ['a "b" c', "two\nlines", "\n\n # a\n b \n", "r\r\nn", ",", "", None, " x ", "é", '"', "\\"]
    table = spark.createDataFrame([(i, n, Decimal(i)) for i, n in enumerate(names)], extracts.EXTRACT_SCHEMAS["customer_spend"])
    for rows in (table.repartition(3), table.where("customer_id < 4"), table.where("false")):
        path = extracts.write_extract(rows, str(tmp_path / "extract"))
        back = extracts.read_extract(spark, path, table.schema).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_fare_log_has_the_time_and_user_of_the_change(spark, tmp_path):
    for name, df in {
        "trips": trips_df(spark, [trip(1, "2026-07-01 10:00:00", fare=20)]),
        "trip_changes": spark.createDataFrame([change(1, 1, final=21, by="eva"), change(2, 1, at="2026-07-03 08:00:00", final=22, by="leo")], SCHEMAS["trip_changes"]),
        "fare_audit": spark.createDataFrame([], SCHEMAS["fare_audit"]),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    (file,) = jobs.audit_fare_changes(spark, str(tmp_path)).inputFiles()[:1]
    (row,) = spark.read.schema(SCHEMAS["fare_audit"]).parquet(file.rsplit("/", 1)[0]).collect()
    assert (row.changed_by, row.new_final_fare) == ("leo", 22)
    assert row.changed_at == dt.datetime(2026, 7, 3, 8).replace(tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)


def test_invalid_trip_without_start_is_set_aside_once(spark, tmp_path):
    bad = trips_df(spark, [trip(1, "2026-07-01 10:00:00"), trip(2, "2026-07-01 10:00:00")]).withColumn("start_ts", F.lit(None).cast("timestamp_ntz"))
    customers, vehicles = customers_df(spark, [1]), read_table(spark, data_dir("sf0.001"), "vehicles")
    for _ in range(3):
        bad.coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        stream_trips.validate_trips(spark, f"{tmp_path}/source", customers, vehicles, f"{tmp_path}/out", max_files=1)
    assert sorted(r.trip_id for r in read_sink(spark, f"{tmp_path}/out/quarantine").collect()) == [1, 2]


def test_folded_changes_are_not_undone_by_late_ones(spark, tmp_path):
    base = trips_df(spark, [trip(i, "2026-07-01 10:00:00", fare=10) for i in (1, 2, 3)])
    batches = [
        [change(1, 1, final=11, at="2026-07-03 10:00:00"), change(2, 2, "delete", at="2026-07-03 10:00:00")],
        [change(3, 1, final=12, at="2026-07-02 10:00:00"), change(4, 2, final=13, at="2026-07-02 10:00:00"), change(5, 3, final=14)],
        [change(6, 1, final=15, at="2026-07-04 10:00:00"), change(7, 3, final=16, at="2026-07-01 10:00:00")],
    ]
    wanted = [{1: 11, 3: 10}, {1: 11, 3: 14}, {1: 15, 3: 14}]
    for rows, fares in zip(batches, wanted):
        spark.createDataFrame(rows, SCHEMAS["trip_changes"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        stream_changes.upsert_changes_stream(spark, f"{tmp_path}/source", f"{tmp_path}/out")
        reader = stream_changes.current_trips(spark, base, f"{tmp_path}/out")
        stream_changes.fold_changes(spark, base, f"{tmp_path}/out")
        for table in (reader, stream_changes.current_trips(spark, base, f"{tmp_path}/out")):
            assert {r.trip_id: r.final_fare for r in table.collect()} == fares


def test_streams_go_on_where_they_stopped(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = jobs.stream_fare_audit(spark, folder, str(tmp_path)).count()
    assert jobs.stream_fare_audit(spark, folder, str(tmp_path)).count() == first
    assert len(list((tmp_path / "_checkpoint" / "commits").glob("[0-9]*"))) == 1
