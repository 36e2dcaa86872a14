"""Every job with a reference query returns exactly the rows DuckDB computes
from the same tables: on the smallest scale and on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from helpers import compare, data_dir, duck_over
from ridepulse import jobs, upkeep
from ridepulse.plans import (
    accounts,
    analyses,
    batches,
    changes,
    demand,
    extracts,
    fares,
    findings,
    fleet,
    integrity,
    languages,
    maintenance,
    notebook,
    pricing,
    ratings,
    refresh,
    replay,
    reports,
    scorecards,
    service,
    sql_surface,
)
from ridepulse.sources import tables
from ridepulse.streaming import changes as stream_changes

CASES = {
    "refresh_integrity_findings": (upkeep.refresh_integrity_findings, findings.REFRESH_INTEGRITY_FINDINGS_SQL),
    "rating_comment_languages": (jobs.rating_comment_languages, languages.RATING_COMMENT_LANGUAGES_SQL),
    "replay_trip_updates": (upkeep.replay_trip_updates, replay.REPLAY_TRIP_UPDATES_SQL),
    "load_rating_batch": (upkeep.load_rating_batch, ratings.LOAD_RATING_BATCH_SQL),
    "merge_duplicate_customers": (upkeep.merge_duplicate_customers, accounts.MERGE_DUPLICATE_CUSTOMERS_SQL),
    "refresh_hourly_demand": (upkeep.refresh_hourly_demand, refresh.REFRESH_HOURLY_DEMAND_SQL),
    "nightly_reporting_run": (upkeep.nightly_reporting_run, upkeep.NIGHTLY_REPORTING_RUN_SQL),
    "pickup_waiting_times": (jobs.pickup_waiting_times, fleet.PICKUP_WAITING_TIMES_SQL),
    "zone_balance": (jobs.zone_balance, fleet.ZONE_BALANCE_SQL),
    "driver_anomaly_report": (jobs.driver_anomaly_report, fleet.DRIVER_ANOMALY_REPORT_SQL),
    "trips_by_hour": (jobs.trips_by_hour, extracts.TRIPS_BY_HOUR_SQL),
    "driver_monthly_trips": (jobs.driver_monthly_trips, extracts.DRIVER_MONTHLY_TRIPS_SQL),
    "customer_spend": (jobs.customer_spend, extracts.CUSTOMER_SPEND_SQL),
    "trip_speeds": (jobs.trip_speeds, extracts.TRIP_SPEEDS_SQL),
    "hourly_demand": (jobs.hourly_demand, extracts.HOURLY_DEMAND_SQL),
    "daily_revenue": (jobs.daily_revenue, reports.DAILY_REVENUE_SQL),
    "demand_by_hour": (jobs.demand_by_hour, reports.DEMAND_BY_HOUR_SQL),
    "revenue_report": (jobs.revenue_report_july_2026, reports.REVENUE_REPORT_JULY_2026_SQL),
    "top_drivers": (jobs.top_drivers, reports.TOP_DRIVERS_SQL),
    "best_drivers": (jobs.best_drivers_july_2026, reports.BEST_DRIVERS_JULY_2026_SQL),
    "peak_hours": (jobs.peak_hours, analyses.PEAK_HOURS_SQL),
    "driver_activity_drop": (jobs.driver_activity_drop, analyses.DRIVER_ACTIVITY_DROP_SQL),
    "vip_customers": (jobs.vip_customers, analyses.VIP_CUSTOMERS_SQL),
    "speed_outliers": (jobs.speed_outliers, analyses.SPEED_OUTLIERS_SQL),
    "demand_features": (jobs.demand_features, analyses.DEMAND_FEATURES_SQL),
    "top_hours": (jobs.top_hours, notebook.TOP_HOURS_SQL),
    "activity_drop_observed": (jobs.activity_drop_observed, notebook.ACTIVITY_DROP_OBSERVED_SQL),
    "dropping_driver_history": (jobs.dropping_driver_history, notebook.DROPPING_DRIVER_HISTORY_SQL),
    "spend_quartiles": (jobs.spend_quartiles, notebook.SPEND_QUARTILES_SQL),
    "quartile_shares": (jobs.quartile_shares, notebook.QUARTILE_SHARES_SQL),
    "vip_by_quartile": (jobs.vip_by_quartile, notebook.VIP_BY_QUARTILE_SQL),
    "quartile_mean_spend": (jobs.quartile_mean_spend, notebook.QUARTILE_MEAN_SPEND_SQL),
    "speed_stats": (jobs.speed_stats, notebook.SPEED_STATS_SQL),
    "speed_outliers_sample": (jobs.speed_outliers_sample, notebook.SPEED_OUTLIERS_SAMPLE_SQL),
    "flag_speed_outliers": (jobs.flag_speed_outliers, notebook.FLAG_SPEED_OUTLIERS_SQL),
    "speed_histogram": (jobs.speed_histogram, notebook.SPEED_HISTOGRAM_SQL),
    "speed_density": (jobs.speed_density, notebook.SPEED_DENSITY_SQL),
    "demand_features_observed": (jobs.demand_features_observed, notebook.DEMAND_FEATURES_OBSERVED_SQL),
    "demand_first_week": (jobs.demand_first_week, notebook.DEMAND_FIRST_WEEK_SQL),
    "check_required": (jobs.check_required, integrity.CHECK_REQUIRED_SQL),
    "check_domains": (jobs.check_domains, integrity.CHECK_DOMAINS_SQL),
    "check_bounds": (jobs.check_bounds, integrity.CHECK_BOUNDS_SQL),
    "check_email": (jobs.check_email, integrity.CHECK_EMAIL_SQL),
    "check_score": (jobs.check_score, integrity.CHECK_SCORE_SQL),
    "check_unique": (jobs.check_unique, integrity.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "check_trip_times": (jobs.check_trip_times, integrity.CHECK_TRIP_TIMES_SQL),
    "integrity_summary": (jobs.integrity_summary, integrity.INTEGRITY_SUMMARY_SQL),
    "dynamic_fare": (jobs.dynamic_fare, pricing.DYNAMIC_FARE_SQL),
    "metered_fare": (jobs.metered_fare, pricing.METERED_FARE_SQL),
    "settle_trips": (jobs.settle_trips, pricing.SETTLE_TRIPS_SQL),
    "demand_bands": (jobs.demand_bands, demand.DEMAND_BANDS_SQL),
    "hourly_demand_filled": (jobs.hourly_demand_filled, demand.HOURLY_DEMAND_FILLED_SQL),
    "table_shapes": (jobs.table_shapes, tables.TABLE_SHAPES_SQL),
    "assign_trip_ids": (jobs.assign_trip_ids, batches.ASSIGN_TRIP_IDS_SQL),
    "quarantine_invalid_trips": (jobs.quarantine_invalid_trips, integrity.VALID_TRIPS_SQL),
    "append_trip_batch": (jobs.append_trip_batch, batches.APPEND_TRIP_BATCH_SQL),
    "adjust_fares": (jobs.adjust_fares, fares.ADJUST_FARES_SQL),
    "fare_adjustment_run": (jobs.fare_adjustment_run, fares.FARE_ADJUSTMENT_RUN_SQL),
    "apply_trip_changes": (jobs.apply_trip_changes, changes.APPLY_TRIP_CHANGES_SQL),
    "audit_fare_changes": (jobs.audit_fare_changes, changes.AUDIT_FARE_CHANGES_SQL),
    "audit_count": (jobs.audit_count, fares.AUDIT_COUNT_SQL),
    "delete_restrict": (jobs.delete_restrict, maintenance.DELETE_RESTRICT_SQL),
    "delete_cascade": (jobs.delete_cascade, maintenance.DELETE_CASCADE_SQL),
    "rekey_cascade": (jobs.rekey_cascade, maintenance.REKEY_CASCADE_SQL),
    "ingest_raw_tables": (jobs.ingest_raw_tables, jobs.INGEST_RAW_TABLES_SQL),
    "export_extracts": (jobs.export_extracts, jobs.EXPORT_EXTRACTS_SQL),
    "driver_scorecard": (jobs.driver_scorecard, scorecards.DRIVER_SCORECARD_SQL),
    "revenue_by_vehicle_type": (jobs.revenue_by_vehicle_type, scorecards.REVENUE_BY_VEHICLE_TYPE_SQL),
    "customer_value_report": (jobs.customer_value_report, scorecards.CUSTOMER_VALUE_REPORT_SQL),
    "monthly_operations_summary": (jobs.monthly_operations_summary, scorecards.MONTHLY_OPERATIONS_SUMMARY_SQL),
    "register_sql_surface": (jobs.register_sql_surface, sql_surface.REGISTER_SQL_SURFACE_SQL),
    "stream_validate_trips": (jobs.stream_validate_trips, integrity.VALID_TRIPS_SQL),
    "stream_hourly_demand": (jobs.stream_hourly_demand, extracts.HOURLY_DEMAND_SQL),
    "stream_fare_audit": (jobs.stream_fare_audit, stream_changes.STREAM_FARE_AUDIT_SQL),
    "stream_apply_trip_changes": (jobs.stream_apply_trip_changes, changes.APPLY_TRIP_CHANGES_SQL),
    "cancellation_rates": (jobs.cancellation_rates, service.CANCELLATION_RATES_SQL),
    "cancellation_hotspots": (jobs.cancellation_hotspots, service.CANCELLATION_HOTSPOTS_SQL),
    "driver_utilisation": (jobs.driver_utilisation, service.DRIVER_UTILISATION_SQL),
    "fare_per_km_by_distance_band": (jobs.fare_per_km_by_distance_band, service.FARE_PER_KM_BY_DISTANCE_BAND_SQL),
    "daily_service_quality": (upkeep.daily_service_quality, service.DAILY_SERVICE_QUALITY_SQL),
    "rating_comment_summary": (jobs.rating_comment_summary, service.RATING_COMMENT_SUMMARY_SQL),
    "fare_mismatch_by_month": (jobs.fare_mismatch_by_month, service.FARE_MISMATCH_BY_MONTH_SQL),
    "customer_cohorts": (jobs.customer_cohorts, service.CUSTOMER_COHORTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    diff = compare(job(spark, folder), con.sql(sql))
    assert diff is None, f"{name}: {diff}"
