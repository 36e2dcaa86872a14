"""Jobs that keep published tables up to date from run to run.

Each takes the session, the folder that holds the source tables, and ``home``: the folder where it keeps
what it publishes. A later run with the same ``home`` goes on from there; without one, a run starts
afresh in a new folder. All tables of a run come into force together (see
:mod:`ridepulse.sources.snapshots`), so a run that fails leaves the old ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.plans import accounts, approx, changes, extracts, findings, integrity, ratings, refresh, replay, reports, service, store
from ridepulse.schema import SCHEMAS, TRIP_COLUMNS
from ridepulse.sources import snapshots
from ridepulse.sources.buckets import write_buckets
from ridepulse.sources.tables import load_tables, read_table
from ridepulse.sources.workspace import new_run_dir

REPLAY_AUDIT_SCHEMA = (
    "audit_id bigint, trip_id bigint, old_base_fare decimal(8,2), new_base_fare decimal(8,2), old_final_fare decimal(8,2), "
    "new_final_fare decimal(8,2), changed_at timestamp, changed_by string, change_id bigint"
)
NEW_RATINGS_SINCE = dt.datetime(2026, 9, 1)


def replay_trip_updates(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Replay the change feed under the store's update rules; return what became of every change.

    Publishes ``trips``, the log ``fare_changes`` and ``refused_changes``. The log takes each change once,
    however often the feed is replayed.
    """
    home = home or new_run_dir(spark, "replay_trip_updates")
    t = load_tables(spark, root, ["trips", "trip_changes", "fare_audit"])
    folder = snapshots.write_new(replay.replay(t["trips"], t["trip_changes"]), home, "replayed_changes")
    replayed = spark.read.parquet(folder)
    log = snapshots.read_current(spark, home, "fare_changes", REPLAY_AUDIT_SCHEMA)
    last_id = t["fare_audit"].select("audit_id").unionByName(log.select("audit_id")).agg(F.max("audit_id")).first()[0] or 0
    logged = snapshots.write_new(replay.audit_rows(replayed, log, last_id), home, "fare_changes")
    refused = replayed.where(F.col("outcome") != replay.APPLIED).select(*t["trip_changes"].columns, "outcome")
    snapshots.publish_version(spark, home, {
        "trips": [snapshots.write_new(replay.replayed_trips(t["trips"], replayed), home, "trips")],
        "fare_changes": [*snapshots.current_tables(spark, home)[1].get("fare_changes", []), logged],
        "refused_changes": [snapshots.write_new(refused, home, "refused_changes")],
    })
    return replayed.select("change_id", "trip_id", "changed_by", "outcome", "fare_logged")


def load_ratings(spark: SparkSession, batch: DataFrame, tables: dict[str, DataFrame], home: str) -> DataFrame:
    """Append the ratings of ``batch`` that are accepted to the published ``ratings``; return each one's result.

    ``tables`` are those of the store. Its ratings are what the table starts from, until a version is
    published in ``home``. Other ratings go to ``rejected_ratings`` with the rule they break.
    """
    published = snapshots.current_tables(spark, home)[1]
    if "ratings" not in published:
        published = {"ratings": [snapshots.write_new(tables["ratings"], home, "ratings")], "rejected_ratings": []}
        snapshots.publish_version(spark, home, published)
    current = snapshots.read_current(spark, home, "ratings", SCHEMAS["ratings"])
    judged = spark.read.parquet(snapshots.write_new(ratings.judge_ratings(batch, {**tables, "ratings": current}), home, "judged_ratings"))
    accepted = store.with_defaults("ratings", judged.where(F.col("result") == ratings.ACCEPTED).drop("result"))
    rejected = judged.where(F.col("result") != ratings.ACCEPTED)
    snapshots.publish_version(spark, home, {
        "ratings": [*published["ratings"], snapshots.write_new(accepted, home, "ratings")],
        "rejected_ratings": [*published["rejected_ratings"], snapshots.write_new(rejected, home, "rejected_ratings")],
    })
    return judged.select("rating_id", "trip_id", "result")


def load_rating_batch(spark: SparkSession, root: str, home: str | None = None, since: dt.datetime = NEW_RATINGS_SINCE) -> DataFrame:
    """Load the ratings made from ``since`` on as a batch onto the earlier ones."""
    tables = load_tables(spark, root, ["ratings", "trips", "customers", "drivers"])
    new = F.col("rated_at") >= F.lit(since).cast("timestamp_ntz")
    earlier = {**tables, "ratings": tables["ratings"].where(~new)}
    return load_ratings(spark, tables["ratings"].where(new), earlier, home or new_run_dir(spark, "load_rating_batch"))


def merge_duplicate_customers(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Merge accounts with the same email; return what each merged account hands over.

    Publishes ``customers``, ``trips`` and ``ratings``.
    """
    home = home or new_run_dir(spark, "merge_duplicate_customers")
    tables = load_tables(spark, root, ["customers", "trips", "ratings", "vehicles", "drivers"])
    merged = spark.read.parquet(snapshots.write_new(accounts.duplicate_customers(tables["customers"]), home, "merged_accounts"))
    moved = accounts.merged_tables(merged, tables)
    snapshots.publish_version(spark, home, {name: [snapshots.write_new(df, home, name)] for name, df in moved.items()})
    return accounts.merge_report(merged, tables["trips"], tables["ratings"])


def published_demand(spark: SparkSession, home: str) -> DataFrame:
    """Hourly demand as it is published in ``home``."""
    return refresh.current_rows(snapshots.read_current(spark, home, "hourly_demand", refresh.SETS_SCHEMA))


def refresh_hourly_demand(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Bring the published hourly demand up to date with the change feed; return the hours that changed.

    Without a published table, that of the trips before the changes is published first.
    """
    home = home or new_run_dir(spark, "refresh_hourly_demand")
    t = load_tables(spark, root, ["trips", "vehicles", "trip_changes"])
    version, tables = snapshots.current_tables(spark, home)
    if "hourly_demand" not in tables:
        first = refresh.as_first_set(extracts.hourly_demand(t["trips"], t["vehicles"]))
        tables = {"hourly_demand": [snapshots.write_new(first, home, "hourly_demand")]}
        version = snapshots.publish_version(spark, home, tables)
    changed = refresh.changed_hours(published_demand(spark, home), t["trips"], t["trip_changes"], t["vehicles"])
    rows = changed.select(
        "date", "hour", F.dayofweek("date").alias("day_of_week"), *refresh.MEASURES, "action", F.lit(version).cast("long").alias("version")
    )
    written = snapshots.write_new(rows, home, "hourly_demand")
    changed = spark.read.schema(refresh.SETS_SCHEMA).parquet(written)
    if not changed.isEmpty():
        snapshots.publish_version(spark, home, {"hourly_demand": [*tables["hourly_demand"], written]})
    return changed.select("date", "hour", "action", *refresh.MEASURES)


def refresh_integrity_findings(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Bring the published integrity findings up to date with the change feed; return those that appeared or vanished.

    Without published findings, those on the tables before the changes are published first.
    """
    home = home or new_run_dir(spark, "refresh_integrity_findings")
    t = load_tables(spark, root)
    version, tables = snapshots.current_tables(spark, home)
    if "findings" not in tables:
        tables = {"findings": [snapshots.write_new(findings.as_first_set(findings.all_findings(t)), home, "findings")]}
        version = snapshots.publish_version(spark, home, tables)
    published = findings.holding(snapshots.read_current(spark, home, "findings", findings.SETS_SCHEMA))
    changed = findings.changed_findings(published, t, read_table(spark, root, "trip_changes"))
    written = snapshots.write_new(changed.withColumn("version", F.lit(version).cast("long")), home, "findings")
    changed = spark.read.schema(findings.SETS_SCHEMA).parquet(written)
    if not changed.isEmpty():
        snapshots.publish_version(spark, home, {"findings": [*tables["findings"], written]})
    return changed.drop("version")


def rider_reach_rollup(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Publish a sketch of each hour's riders; return estimates per day and month made from the sketches."""
    home = home or new_run_dir(spark, "rider_reach_rollup")
    hours = approx.hourly_reach(read_table(spark, root, "trips"))
    snapshots.publish_version(spark, home, {"hourly_reach": [snapshots.write_new(hours, home, "hourly_reach")]})
    return approx.rider_reach(snapshots.read_current(spark, home, "hourly_reach", hours.schema))


def nightly_reporting_run(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Apply the change feed, set invalid trips aside and refresh the reports; return a summary per day.

    Publishes ``clean_trips``, ``invalid_trips`` (with every rule they break), ``daily_revenue``,
    ``top_drivers``, ``demand_by_hour`` and ``daily_summary``. A rerun replaces them.
    """
    home = home or new_run_dir(spark, "nightly_reporting_run")
    t = load_tables(spark, root, ["trips", "trip_changes", "customers", "vehicles", "drivers", "ratings"])
    current = changes.apply_trip_changes(t["trips"], t["trip_changes"])
    judged = integrity.trip_rule_failures(current, t["customers"], t["vehicles"])
    # Written once; the clean and the invalid trips are its two parts.
    folder = f"{home}/judged_trips/{uuid.uuid4().hex}"
    judged.withColumn("clean", F.size("failed_rules") == 0).write.partitionBy("clean").parquet(folder)
    stored = spark.read.schema(T.StructType([*judged.schema, T.StructField("clean", T.BooleanType())])).option("basePath", folder).parquet(folder)
    clean = stored.where("clean").select(*TRIP_COLUMNS)
    done = F.col("clean") & (F.col("status") == "completed")
    summary = stored.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count_if("clean").alias("clean_trips"), F.count_if(~F.col("clean")).alias("invalid_trips"),
        F.count_if(done).alias("completed_trips"), F.sum(F.when(done, F.col("final_fare"))).cast("decimal(18,2)").alias("revenue"),
    )
    results = {
        "daily_summary": summary,
        "daily_revenue": reports.daily_revenue(clean),
        "top_drivers": reports.top_drivers(clean, t["vehicles"], t["drivers"], t["ratings"]),
        "demand_by_hour": reports.demand_by_hour(clean),
    }
    folders = {name: [snapshots.write_new(df, home, name)] for name, df in results.items()}
    n = spark.read.parquet(*folders["daily_summary"]).agg(F.sum("clean_trips"), F.sum("invalid_trips")).first()
    folders["clean_trips"] = [f"{folder}/clean=true"] if n[0] else []
    folders["invalid_trips"] = [f"{folder}/clean=false"] if n[1] else []
    snapshots.publish_version(spark, home, folders)
    return snapshots.read_current(spark, home, "daily_summary", summary.schema)


def daily_service_quality(spark: SparkSession, root: str) -> DataFrame:
    """Completed, rated trips and mean score of each day, from trips and ratings stored by the hash of the trip."""
    home = new_run_dir(spark, "tables_by_trip")
    trips, ratings = (write_buckets(read_table(spark, root, name), f"{home}/{name}", "trip_id") for name in ("trips", "ratings"))
    return service.daily_service_quality(trips, ratings)


# Reference query (DuckDB): clean trips by the rules' own query, over the changed trips.

NIGHTLY_REPORTING_RUN_SQL = f"""
WITH changed AS ({changes.APPLY_TRIP_CHANGES_SQL}),
clean AS (WITH trips AS (SELECT * FROM changed) {integrity.VALID_TRIPS_SQL.strip()}),
judged AS (SELECT t.*, t.trip_id IN (SELECT trip_id FROM clean) AS is_clean FROM changed t)
SELECT CAST(start_ts AS DATE) AS day, count(*) FILTER (is_clean)::BIGINT AS clean_trips,
       count(*) FILTER (NOT is_clean)::BIGINT AS invalid_trips,
       count(*) FILTER (is_clean AND status = 'completed')::BIGINT AS completed_trips,
       (sum(final_fare) FILTER (is_clean AND status = 'completed'))::DECIMAL(18,2) AS revenue
FROM judged GROUP BY 1
"""
