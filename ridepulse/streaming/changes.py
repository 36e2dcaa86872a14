"""Streams over the trip change feed: the fare audit log, and the trips table
kept current by upserting each trip's latest change.

The feed may re-deliver a change (same ``change_id``) and may deliver changes
late (``changed_at`` older than changes already seen). The audit appends each
change once; the table keeps, per trip, the change with the largest
(``changed_at``, ``change_id``), so a late older change never overwrites a
newer one and replays change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.plans.changes import latest_changes, merge_latest
from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.schema import SCHEMAS, TRIP_COLUMNS
from ridepulse.sources.snapshots import current_tables, publish_version
from ridepulse.streaming.sinks import BATCH, each_once, read_sink, run_to_end, write_batch

_ORDER = "struct<changed_at: timestamp_ntz, change_id: bigint>"
AUDIT_COLUMNS = (
    "change_id", "trip_id", "old_base_fare", "new_base_fare", "old_final_fare", "new_final_fare",
    "changed_at", "changed_by",
)


def change_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["trip_changes"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def fare_changes(changes: DataFrame) -> DataFrame:
    """Updates and inserts whose base or final fare changed between two non-null values."""

    def differs(field: str):
        return F.coalesce(F.col(f"before.{field}") != F.col(f"after.{field}"), F.lit(False))

    return changes.filter(
        F.col("op").isin("update", "insert") & (differs("base_fare") | differs("final_fare"))
    ).select(
        "change_id",
        "trip_id",
        F.col("before.base_fare").alias("old_base_fare"),
        F.col("after.base_fare").alias("new_base_fare"),
        F.col("before.final_fare").alias("old_final_fare"),
        F.col("after.final_fare").alias("new_final_fare"),
        "changed_at",
        "changed_by",
    )


def fare_audit_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Append one audit row per logged fare change to ``out_dir/audit``, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(fare_changes(batch), batch_id, f"{out_dir}/audit")

    writer = each_once(change_stream(spark, source, max_files), "change_id").writeStream.foreachBatch(handle)
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def audit_log(spark: SparkSession, out_dir: str) -> DataFrame:
    sink = read_sink(spark, f"{out_dir}/audit")
    if sink is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _AUDIT_TYPES))
    return sink.select(*AUDIT_COLUMNS)


_AUDIT_TYPES = (
    ("change_id", "bigint"), ("trip_id", "bigint"), ("old_base_fare", "decimal(8,2)"),
    ("new_base_fare", "decimal(8,2)"), ("old_final_fare", "decimal(8,2)"), ("new_final_fare", "decimal(8,2)"),
    ("changed_at", "timestamp_ntz"), ("changed_by", "string"),
)


def upsert_changes_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Record, per micro-batch, each trip's latest change in that batch.

    The batch's upserts replace its own folder on replay; the current table
    (see :func:`current_trips`) takes each trip's latest change over all
    batches, so arrival order, late changes and re-deliveries do not matter.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_changes(batch), batch_id, f"{out_dir}/upserts")

    writer = change_stream(spark, source, max_files).writeStream.foreachBatch(handle)
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def _folded(spark: SparkSession, base: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """(the trips last folded, each with the order of its latest change; the last batch in them)."""
    paths = current_tables(spark, out_dir)[1].get("trips")
    if not paths:
        return distinct_trip_rows(base).select(*TRIP_COLUMNS, F.lit(None).cast(_ORDER).alias("changed")), -1
    return spark.read.parquet(*paths), int(paths[0].rsplit("-", 1)[1]) - 1


def _merged(spark: SparkSession, base: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    trips, last = _folded(spark, base, out_dir)
    upserts = read_sink(spark, f"{out_dir}/upserts")
    if upserts is None:
        return trips, last
    newest = upserts.agg(F.max(BATCH)).first()[0]
    latest = upserts.where(F.col(BATCH) > last).groupBy("trip_id").agg(
        F.max_by("latest", F.struct("latest.changed_at", "latest.change_id")).alias("latest")
    )
    # A late change that is older than the one already folded in changes nothing.
    order = F.struct("latest.changed_at", "latest.change_id").cast(_ORDER)
    held = trips.select("trip_id", "changed")
    latest = latest.join(held, "trip_id").where(F.col("changed").isNull() | (order > F.col("changed")))
    merged = merge_latest(trips, latest.select("trip_id", "latest"))
    orders = held.join(latest.select("trip_id", order.alias("_new")), "trip_id", "left").select(
        "trip_id", F.coalesce("_new", "changed").alias("changed")
    )
    return merged.join(orders, "trip_id"), max(last, -1 if newest is None else newest)


def fold_changes(spark: SparkSession, base: DataFrame, out_dir: str) -> None:
    """Write the current trips as a new table, so that readers merge only later changes into it.

    Readers go on with the old table until the new one is in force, and may finish with it after.
    """
    merged, last = _merged(spark, base, out_dir)
    path = f"{out_dir}/trips/{uuid.uuid4().hex}-{last + 1}"
    merged.write.parquet(path)
    publish_version(spark, out_dir, {"trips": [path]})


def current_trips(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The trips table now: the last folded one, or ``base``, with the latest later change of each trip."""
    return _merged(spark, base, out_dir)[0].select(*TRIP_COLUMNS)


# Reference query (DuckDB): the fare audit the stream must end with.

STREAM_FARE_AUDIT_SQL = """
SELECT change_id, trip_id, before.base_fare AS old_base_fare, after.base_fare AS new_base_fare,
       before.final_fare AS old_final_fare, after.final_fare AS new_final_fare, changed_at, changed_by
FROM (SELECT DISTINCT * FROM trip_changes)
WHERE op IN ('update', 'insert')
  AND (coalesce(before.base_fare <> after.base_fare, false) OR coalesce(before.final_fare <> after.final_fare, false))
"""
