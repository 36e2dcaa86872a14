"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish tables write them under a fresh folder in the session's
shared folder (see :mod:`ridepulse.sources.workspace`).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.plans import (
    analyses,
    approx,
    batches,
    changes,
    demand,
    extracts,
    fares,
    fleet,
    integrity,
    languages,
    maintenance,
    models,
    notebook,
    pricing,
    reports,
    scorecards,
    service,
    sql_surface,
)
from ridepulse.schema import LANGUAGE_WORDS, SCHEMAS, TRIP_COLUMNS, TRIP_REQUESTS
from ridepulse.sources import extracts as extracts_io
from ridepulse.sources import snapshots
from ridepulse.sources import tables as tables_mod
from ridepulse.sources.tables import load_tables, read_table, stream_path
from ridepulse.sources.workspace import materialize, new_run_dir
from ridepulse.streaming import changes as stream_changes
from ridepulse.streaming import trips as stream_trips

JULY_2026 = (dt.date(2026, 7, 1), dt.date(2026, 7, 31))


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Extracts

def trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    return extracts.trips_by_hour(trips)


def driver_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles, drivers = _tables(spark, root, "trips", "vehicles", "drivers")
    return extracts.driver_monthly_trips(trips, vehicles, drivers)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    trips, customers = _tables(spark, root, "trips", "customers")
    return extracts.customer_spend(trips, customers)


def trip_speeds(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    return extracts.trip_speeds(trips)


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles = _tables(spark, root, "trips", "vehicles")
    return extracts.hourly_demand(trips, vehicles)


# Reports

def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    return reports.daily_revenue(trips)


def demand_by_hour(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    return reports.demand_by_hour(trips)


def revenue_report_july_2026(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    return reports.revenue_report(trips, *JULY_2026)


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["trips", "vehicles", "drivers", "ratings"])
    return reports.top_drivers(t["trips"], t["vehicles"], t["drivers"], t["ratings"])


def best_drivers_july_2026(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["trips", "vehicles", "drivers", "ratings"])
    return reports.best_drivers(t["trips"], t["vehicles"], t["drivers"], t["ratings"], *JULY_2026, top_n=10)


# Analyses

def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return analyses.peak_hours(trips_by_hour(spark, root))


def driver_activity_drop(spark: SparkSession, root: str) -> DataFrame:
    return analyses.driver_activity_drop(driver_monthly_trips(spark, root))


def vip_customers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.vip_customers(customer_spend(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.speed_outliers(trip_speeds(spark, root))


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    return analyses.demand_features(hourly_demand(spark, root))


# Notebook analyses

def top_hours(spark: SparkSession, root: str) -> DataFrame:
    return notebook.top_hours(peak_hours(spark, root))


def activity_drop_observed(spark: SparkSession, root: str) -> DataFrame:
    return notebook.activity_drop_observed(driver_monthly_trips(spark, root))


def dropping_driver_history(spark: SparkSession, root: str) -> DataFrame:
    monthly = driver_monthly_trips(spark, root)
    return notebook.dropping_driver_history(monthly, notebook.activity_drop_observed(monthly))


def spend_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return notebook.spend_quartiles(customer_spend(spark, root))


def quartile_shares(spark: SparkSession, root: str) -> DataFrame:
    return notebook.quartile_shares(spend_quartiles(spark, root))


def vip_by_quartile(spark: SparkSession, root: str) -> DataFrame:
    return notebook.vip_by_quartile(spend_quartiles(spark, root))


def quartile_mean_spend(spark: SparkSession, root: str) -> DataFrame:
    return notebook.quartile_mean_spend(spend_quartiles(spark, root))


def speed_stats(spark: SparkSession, root: str) -> DataFrame:
    return notebook.speed_stats(trip_speeds(spark, root))


def speed_outliers_sample(spark: SparkSession, root: str) -> DataFrame:
    return notebook.speed_outliers_sample(trip_speeds(spark, root))


def flag_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return notebook.flag_speed_outliers(trip_speeds(spark, root))


def speed_histogram(spark: SparkSession, root: str) -> DataFrame:
    return notebook.speed_histogram(trip_speeds(spark, root))


def speed_density(spark: SparkSession, root: str) -> DataFrame:
    return notebook.speed_density(trip_speeds(spark, root))


def demand_features_observed(spark: SparkSession, root: str) -> DataFrame:
    return notebook.demand_features_observed(hourly_demand(spark, root))


def demand_first_week(spark: SparkSession, root: str) -> DataFrame:
    return notebook.demand_first_week(demand_features_observed(spark, root))


# Integrity rules

def _store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_tables(spark, root)


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_required(_store(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domains(_store(spark, root))


def check_bounds(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_bounds(_store(spark, root))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_email(_store(spark, root))


def check_score(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_score(read_table(spark, root, "ratings"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_store(spark, root))


def check_trip_times(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_trip_times(read_table(spark, root, "trips"))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_summary(_store(spark, root))


# Pricing and demand shape

def dynamic_fare(spark: SparkSession, root: str) -> DataFrame:
    return pricing.dynamic_fare(read_table(spark, root, "trips"), Decimal("1.50"))


def metered_fare(spark: SparkSession, root: str) -> DataFrame:
    return pricing.metered_fare(read_table(spark, root, "trips"))


def settle_trips(spark: SparkSession, root: str) -> DataFrame:
    return pricing.settle_trips(read_table(spark, root, "trips"))


def demand_bands(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_bands(read_table(spark, root, "trips"))


def hourly_demand_filled(spark: SparkSession, root: str) -> DataFrame:
    return demand.hourly_demand_filled(read_table(spark, root, "trips"))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return tables_mod.table_shapes(load_tables(spark, root))


def sample_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles = _tables(spark, root, "trips", "vehicles")
    return batches.sample_rating_rows(trips, vehicles)


def assign_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    table, batch = batches.split_by_start(read_table(spark, root, "trips"))
    return batches.assign_trip_ids(table, batch)


# Jobs that write tables

def quarantine_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write valid trips to a clean table and the rest, with their failed
    rules, to a quarantine table; return the clean table."""
    trips, customers, vehicles = _tables(spark, root, "trips", "customers", "vehicles")
    run = new_run_dir(spark, "quarantine_invalid_trips")
    judged = materialize(integrity.trip_rule_failures(trips, customers, vehicles))
    clean = judged.filter(F.size("failed_rules") == 0).select(*TRIP_COLUMNS)
    quarantined = judged.filter(F.size("failed_rules") > 0)
    snapshots.write_table(clean, f"{run}/clean_trips", "overwrite")
    snapshots.write_table(quarantined, f"{run}/quarantined_trips", "overwrite")
    return spark.read.schema(SCHEMAS["trips"]).parquet(f"{run}/clean_trips")


def append_trip_batch(spark: SparkSession, root: str) -> DataFrame:
    """Gate the September trips as a batch onto the earlier ones: append with
    new ids only when no row breaks a rule; return the violations."""
    trips, customers, vehicles = _tables(spark, root, "trips", "customers", "vehicles")
    target, batch = batches.split_by_start(trips)
    violations = materialize(batches.batch_violations(batch, customers, vehicles))
    if violations.isEmpty():
        run = new_run_dir(spark, "append_trip_batch")
        appended = target.unionByName(batches.renumbered_batch(target, batch))
        snapshots.write_table(appended, f"{run}/trips")
        snapshots.publish(spark, run, {"trips": [f"{run}/trips"]})
    return violations


def adjust_fares(spark: SparkSession, root: str) -> DataFrame:
    """Write the trips snapshot with raised fares to a new folder; return old and new fares."""
    run = new_run_dir(spark, "adjust_fares")
    adjusted = materialize(fares.adjusted_trips(read_table(spark, root, "trips")))
    snapshots.write_table(fares.snapshot_columns(adjusted), f"{run}/trips")
    snapshots.publish(spark, run, {"trips": [f"{run}/trips"]})
    return adjusted.select("trip_id", "old_final_fare", "final_fare")


FARE_RUN_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def fare_adjustment_run(spark: SparkSession, root: str) -> DataFrame:
    """Raise every twentieth completed trip's fare, validate the new snapshot,
    and publish it together with the appended audit rows; return those rows."""
    trips, fare_audit = _tables(spark, root, "trips", "fare_audit")
    run = new_run_dir(spark, "fare_adjustment_run")
    adjusted = materialize(fares.adjusted_trips(trips))
    last_id = fare_audit.agg(F.max("audit_id")).first()[0] or 0
    audit = fares.audit_rows(fares.fare_adjustment_audit(adjusted), last_id, FARE_RUN_AT, fares.SYSTEM_USER)
    fares.validate_adjustment(adjusted)
    snapshots.write_table(fares.snapshot_columns(adjusted), f"{run}/trips")
    snapshots.write_table(audit, f"{run}/fare_audit_appended")
    snapshots.publish(
        spark, run,
        {"trips": [f"{run}/trips"], "fare_audit": [tables_mod.table_path(root, "fare_audit"), f"{run}/fare_audit_appended"]},
    )
    return snapshots.read_published(spark, run, "fare_audit").filter(F.col("audit_id") > last_id)


def apply_trip_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into a new trips snapshot; unknown trips' changes go to rejects."""
    trips, trip_changes = _tables(spark, root, "trips", "trip_changes")
    run = new_run_dir(spark, "apply_trip_changes")
    snapshots.write_table(changes.apply_trip_changes(trips, trip_changes), f"{run}/trips")
    snapshots.write_table(changes.rejected_changes(trips, trip_changes), f"{run}/rejected_changes")
    snapshots.publish(spark, run, {"trips": [f"{run}/trips"]})
    return snapshots.read_published(spark, run, "trips")


def audit_fare_changes(spark: SparkSession, root: str) -> DataFrame:
    """Diff trips before and after the change feed; append one audit row per changed trip.

    Time and user are those of the change that decides the trip's state.
    """
    trips, trip_changes, fare_audit = _tables(spark, root, "trips", "trip_changes", "fare_audit")
    run = new_run_dir(spark, "audit_fare_changes")
    diff = fares.audit_fare_changes(trips, changes.apply_trip_changes(trips, trip_changes))
    deciding = changes.latest_changes(trip_changes).select("trip_id", "latest.changed_at", "latest.changed_by")
    last_id = fare_audit.agg(F.max("audit_id")).first()[0] or 0
    rows = fares.audit_rows(diff.join(deciding, "trip_id"), last_id, F.col("changed_at"), F.col("changed_by"))
    snapshots.write_table(rows, f"{run}/fare_audit_appended")
    snapshots.publish(
        spark, run, {"fare_audit": [tables_mod.table_path(root, "fare_audit"), f"{run}/fare_audit_appended"]}
    )
    appended = spark.read.schema(SCHEMAS["fare_audit"]).parquet(f"{run}/fare_audit_appended")
    return appended.select("trip_id", "old_base_fare", "new_base_fare", "old_final_fare", "new_final_fare")


def audit_count(spark: SparkSession, root: str) -> DataFrame:
    return fares.audit_count(read_table(spark, root, "fare_audit"))


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Purge inactive drivers unless referenced; nothing is written if any is blocked."""
    drivers, vehicles, ratings = _tables(spark, root, "drivers", "vehicles", "ratings")
    report = materialize(maintenance.delete_restrict(drivers, vehicles, ratings))
    if report.filter(~F.col("deletable")).isEmpty():
        run = new_run_dir(spark, "delete_restrict")
        snapshots.write_table(maintenance.drivers_without(drivers, report), f"{run}/drivers")
        snapshots.publish(spark, run, {"drivers": [f"{run}/drivers"]})
    return report


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled trips and their ratings; the fare audit stays as it is."""
    trips, ratings, fare_audit = _tables(spark, root, "trips", "ratings", "fare_audit")
    report = materialize(maintenance.delete_cascade(trips, ratings, fare_audit))
    run = new_run_dir(spark, "delete_cascade")
    snapshots.write_table(maintenance.without_trips(trips, report), f"{run}/trips")
    snapshots.write_table(maintenance.without_trips(ratings, report), f"{run}/ratings")
    snapshots.publish(
        spark, run,
        {"trips": [f"{run}/trips"], "ratings": [f"{run}/ratings"],
         "fare_audit": [tables_mod.table_path(root, "fare_audit")]},
    )
    return report


def rekey_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Move trips to a new id range, carrying ratings along; report changed rows."""
    trips, ratings = _tables(spark, root, "trips", "ratings")
    run = new_run_dir(spark, "rekey_cascade")
    snapshots.write_table(maintenance.rekeyed_trips(trips), f"{run}/trips")
    snapshots.write_table(maintenance.rekeyed_ratings(ratings, trips), f"{run}/ratings")
    snapshots.publish(spark, run, {"trips": [f"{run}/trips"], "ratings": [f"{run}/ratings"]})
    return maintenance.rekey_report(trips, ratings)


RAW_TABLES = ("drivers", "vehicles", "customers", "trips", "ratings", "fare_audit", "trip_changes")

# Curated copies are sorted by their time column within each file, so Parquet
# row-group statistics let time-range filters skip most of a file.
CURATED_SORT = {"trips": "start_ts", "ratings": "rated_at", "fare_audit": "changed_at", "trip_changes": "changed_at"}

# Reference queries (DuckDB) for the counts the ingest and export jobs report.
INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS rows_written, "
    f"{len(SCHEMAS[name].fields)}::INTEGER AS columns"
    for name in RAW_TABLES
)

EXPORT_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract_name, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
    for name, sql in (
        ("trips_by_hour", extracts.TRIPS_BY_HOUR_SQL),
        ("driver_monthly_trips", extracts.DRIVER_MONTHLY_TRIPS_SQL),
        ("customer_spend", extracts.CUSTOMER_SPEND_SQL),
        ("trip_speeds", extracts.TRIP_SPEEDS_SQL),
        ("hourly_demand", extracts.HOURLY_DEMAND_SQL),
    )
)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw tables with their declared schemas (failing on a mismatch),
    drop exact repeated rows, write curated copies and report counts."""
    run = new_run_dir(spark, "ingest_raw_tables")
    parts = []
    for name in RAW_TABLES:
        raw = tables_mod.read_table_strict(spark, root, name)
        curated_rows = raw.distinct().hint("rebalance")
        if name in CURATED_SORT:
            curated_rows = curated_rows.sortWithinPartitions(CURATED_SORT[name])
        snapshots.write_table(curated_rows, f"{run}/{name}")
        curated = spark.read.schema(SCHEMAS[name]).parquet(f"{run}/{name}")
        # Both counts in one aggregate over the tagged union: no join of the two totals.
        tagged = raw.select(F.lit(True).alias("_read")).unionByName(curated.select(F.lit(False).alias("_read")))
        parts.append(
            tagged.agg(
                F.count_if(F.col("_read")).alias("rows_read"),
                F.count_if(~F.col("_read")).alias("rows_written"),
            ).select(
                F.lit(name).alias("table_name"), "rows_read", "rows_written",
                F.lit(len(raw.columns)).cast("int").alias("columns"),
            )
        )
    snapshots.publish(spark, run, {name: [f"{run}/{name}"] for name in RAW_TABLES})
    return reduce(DataFrame.unionByName, parts)


def export_extracts(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Write the five extracts as quoted CSV and report the rows each holds.

    They lie in ``extracts`` under ``home``, where a later run replaces them; by default in a new folder.
    """
    return extracts_io.export_all(spark, home or new_run_dir(spark, "export_extracts"), _extract_frames(spark, root))


def _extract_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "trips_by_hour": trips_by_hour(spark, root),
        "driver_monthly_trips": driver_monthly_trips(spark, root),
        "customer_spend": customer_spend(spark, root),
        "trip_speeds": trip_speeds(spark, root),
        "hourly_demand": hourly_demand(spark, root),
    }


def notebook_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Export the extracts, load them back with schemas and run every notebook
    analysis on them; report each analysis table's row count."""
    run = new_run_dir(spark, "notebook_analysis_run")
    extracts_io.export_all(spark, run, _extract_frames(spark, root))
    loaded = extracts_io.load_all(spark, run)
    return notebook.run_all(loaded)


# Combined reports and the SQL surface

def driver_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["trips", "vehicles", "drivers", "ratings"])
    return scorecards.driver_scorecard(t["trips"], t["vehicles"], t["drivers"], t["ratings"])


def revenue_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles = _tables(spark, root, "trips", "vehicles")
    return scorecards.revenue_by_vehicle_type(trips, vehicles)


def customer_value_report(spark: SparkSession, root: str) -> DataFrame:
    trips, customers = _tables(spark, root, "trips", "customers")
    return scorecards.customer_value_report(trips, customers, extracts.customer_spend(trips, customers))


def monthly_operations_summary(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles, ratings = _tables(spark, root, "trips", "vehicles", "ratings")
    return scorecards.monthly_operations_summary(trips, vehicles, ratings)


def register_sql_surface(spark: SparkSession, root: str) -> DataFrame:
    return sql_surface.register_views(spark, load_tables(spark, root))


# Fleet planning

def pickup_waiting_times(spark: SparkSession, root: str) -> DataFrame:
    requests = spark.read.schema(TRIP_REQUESTS).parquet(tables_mod.table_path(root, "trip_requests"))
    return fleet.pickup_waiting_times(requests, read_table(spark, root, "trips"))


def zone_balance(spark: SparkSession, root: str) -> DataFrame:
    return fleet.zone_balance(read_table(spark, root, "trips"))


def driver_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles = _tables(spark, root, "trips", "vehicles")
    return fleet.driver_anomaly_report(trips, vehicles, speed_outliers(spark, root))


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_in_use(read_table(spark, root, "trips"))


# Streams: each run reads everything available, then stops. A later run with the same ``home`` goes on
# where the last one stopped; by default a run starts afresh in a new folder.

def stream_validate_trips(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    customers, vehicles = _tables(spark, root, "customers", "vehicles")
    run = home or new_run_dir(spark, "stream_validate_trips")
    stream_trips.validate_trips(spark, stream_path(root, "trips"), customers, vehicles, run)
    return stream_trips.clean_trips(spark, run)


def stream_hourly_demand(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    (vehicles,) = _tables(spark, root, "vehicles")
    run = home or new_run_dir(spark, "stream_hourly_demand")
    stream_trips.hourly_demand_stream(spark, stream_path(root, "trips"), vehicles, run)
    return stream_trips.current_hourly_demand(spark, run)


def stream_fare_audit(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    run = home or new_run_dir(spark, "stream_fare_audit")
    stream_changes.fare_audit_stream(spark, stream_path(root, "trip_changes"), run)
    return stream_changes.audit_log(spark, run)


def stream_apply_trip_changes(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    (trips,) = _tables(spark, root, "trips")
    run = home or new_run_dir(spark, "stream_apply_trip_changes")
    stream_changes.upsert_changes_stream(spark, stream_path(root, "trip_changes"), run)
    stream_changes.fold_changes(spark, trips, run)
    return stream_changes.current_trips(spark, trips, run)


# Approximate dashboards and models

def approx_hourly_riders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_hourly_riders(read_table(spark, root, "trips"))


def approx_spend_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_spend_quartiles(customer_spend(spark, root))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_speed_percentiles(trip_speeds(spark, root))


def hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the last two weeks' hourly demand; the model is saved in the run folder."""
    run = new_run_dir(spark, "hourly_demand_forecast")
    return models.hourly_demand_forecast(hourly_demand_filled(spark, root), f"{run}/model")


def customer_segments_rfm(spark: SparkSession, root: str) -> DataFrame:
    trips, customers = _tables(spark, root, "trips", "customers")
    return models.customer_segments_rfm(trips, customers)


def driver_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probabilities; the model and its quality on the held-out month are saved in the run folder."""
    t = load_tables(spark, root, ["trips", "vehicles", "drivers", "ratings"])
    run = new_run_dir(spark, "driver_churn_model")
    return models.driver_churn_model(t["trips"], t["vehicles"], t["drivers"], t["ratings"], f"{run}/model", f"{run}/quality")


# Service and revenue assurance

def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return service.cancellation_rates(read_table(spark, root, "trips"))


def cancellation_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return service.cancellation_hotspots(read_table(spark, root, "trips"))


def driver_utilisation(spark: SparkSession, root: str) -> DataFrame:
    trips, vehicles = _tables(spark, root, "trips", "vehicles")
    return service.driver_utilisation(trips, vehicles)


def fare_per_km_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    return service.fare_per_km_by_distance_band(read_table(spark, root, "trips"))


def rating_comment_summary(spark: SparkSession, root: str) -> DataFrame:
    return service.rating_comment_summary(read_table(spark, root, "ratings"))


def rating_comment_languages(spark: SparkSession, root: str) -> DataFrame:
    words = spark.read.schema(LANGUAGE_WORDS).parquet(tables_mod.table_path(root, "language_words"))
    return languages.rating_comment_languages(read_table(spark, root, "ratings"), words)


def fare_mismatch_by_month(spark: SparkSession, root: str) -> DataFrame:
    return service.fare_mismatch_by_month(read_table(spark, root, "trips"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    trips, customers = _tables(spark, root, "trips", "customers")
    return service.customer_cohorts(trips, customers)
