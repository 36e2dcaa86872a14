"""Tables stored by trip: the same results, without moving trips by their id."""

from __future__ import annotations

import re

import pytest

from helpers import data_dir
from ridepulse.plans import reports, service
from ridepulse.sources.buckets import read_buckets, write_buckets
from ridepulse.sources.tables import read_table


def shuffled_by_trip(df) -> list[str]:
    """Exchanges of the plan that move rows by trip_id."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(trip_id.*", plan)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, tmp_path_factory):
    plain = {n: read_table(spark, data_dir(request.param), n) for n in ("trips", "ratings")}
    home = tmp_path_factory.mktemp("by_trip")
    return plain, {n: write_buckets(df, f"{home}/{n}", "trip_id", 5) for n, df in plain.items()}, str(home)


def test_reports_from_buckets_are_equal_and_move_no_trips(stored):
    plain, by_trip, _ = stored
    for report, tables in ((reports.daily_revenue, ["trips"]), (service.daily_service_quality, ["trips", "ratings"])):
        before, after = (report(*(t[n] for n in tables)) for t in (plain, by_trip))
        assert shuffled_by_trip(before) and not shuffled_by_trip(after)
        assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_buckets_can_be_read_again_and_keep_every_row(spark, stored):
    plain, _, home = stored
    again = read_buckets(spark, f"{home}/trips", plain["trips"].schema, "trip_id", 5)
    assert again.schema == plain["trips"].schema
    assert not again.exceptAll(plain["trips"]).count() and again.count() == plain["trips"].count()
    assert not shuffled_by_trip(reports.daily_revenue(again))


def test_an_empty_table_has_buckets(spark, stored, tmp_path):
    none = write_buckets(stored[0]["trips"].where("false"), f"{tmp_path}/none", "trip_id")
    assert none.count() == 0 and reports.daily_revenue(none).count() == 0
