"""Streams over arriving trips: validation into clean and quarantine sinks,
and hourly demand kept current, both exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.trips import mean_half_up
from ridepulse.plans.integrity import trip_rule_failures
from ridepulse.schema import COMPLETED, SCHEMAS, TRIP_COLUMNS
from ridepulse.streaming.sinks import BATCH, each_once, read_sink, run_to_end, write_batch


def trip_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Trips arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS["trips"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def validate_trips(
    spark: SparkSession, source: str, customers: DataFrame, vehicles: DataFrame, out_dir: str,
    max_files: int | None = None
):
    """Validate arriving trips; each valid trip lands once in ``out_dir/clean``,
    each invalid one once in ``out_dir/quarantine`` with its failed rules."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = trip_rule_failures(batch, customers, vehicles).persist()
        try:
            write_batch(judged.filter(F.size("failed_rules") == 0).drop("failed_rules"), batch_id, f"{out_dir}/clean")
            write_batch(judged.filter(F.size("failed_rules") > 0), batch_id, f"{out_dir}/quarantine")
        finally:
            judged.unpersist()

    writer = each_once(trip_stream(spark, source, max_files), "trip_id").writeStream.foreachBatch(handle)
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean sink's content: one row per valid trip."""
    sink = read_sink(spark, f"{out_dir}/clean")
    if sink is None:
        return spark.createDataFrame([], SCHEMAS["trips"])
    return sink.select(*TRIP_COLUMNS)


def hourly_demand_stream(
    spark: SparkSession, source: str, vehicles: DataFrame, out_dir: str, max_files: int | None = None
):
    """Keep completed trips, mean fare and distinct drivers per date and hour current.

    Per micro-batch: the completed trips no earlier batch has seen are reduced to partial sums per
    (date, hour, driver) in ``partials``; the hours the batch touched are then recomputed from the
    partials of their dates alone (a few rows per active driver and hour, not the trips) and written as
    the batch's version of those hours. Later versions supersede earlier ones.
    """
    partial_sink, result_sink = f"{out_dir}/partials", f"{out_dir}/result"
    owners = vehicles.select("vehicle_id", "driver_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.join(owners, "vehicle_id")
            .groupBy(F.to_date("start_ts").alias("date"), F.hour("start_ts").alias("hour"), "driver_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("final_fare").alias("fare_sum"),
                 F.count("final_fare").alias("fare_n"))
        )
        write_batch(partial, batch_id, partial_sink, by="date")
        touched = read_sink(spark, f"{partial_sink}/{BATCH}={batch_id}")
        if touched is None:
            return
        hours = touched.select("date", "hour").distinct()
        dates = [r[0] for r in hours.select("date").distinct().collect()]
        history = read_sink(spark, partial_sink).filter((F.col(BATCH) <= batch_id) & F.col("date").isin(dates))
        write_batch(hourly_from_partials(history.join(hours, ["date", "hour"], "left_semi")), batch_id, result_sink)

    done = trip_stream(spark, source, max_files).filter(F.col("status") == COMPLETED)
    writer = each_once(done.select("trip_id", "vehicle_id", "start_ts", "final_fare"), "trip_id").writeStream.foreachBatch(handle)
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """hourly_demand rows from (date, hour, driver) partial sums."""
    return (
        partials.groupBy("date", "hour")
        .agg(
            F.sum("n").alias("trips"),
            F.sum("fare_sum").alias("fare_sum"),
            F.sum("fare_n").alias("fare_n"),
            F.count_distinct("driver_id").alias("distinct_drivers"),
        )
        .select(
            "date", "hour", F.dayofweek("date").alias("day_of_week"), F.col("trips").cast("long").alias("trips"),
            mean_half_up("fare_sum", "fare_n", 6).cast("decimal(12,6)").alias("avg_fare"), "distinct_drivers",
        )
    )


def current_hourly_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every (date, hour) row."""
    versions = read_sink(spark, f"{out_dir}/result")
    if versions is None:
        return spark.createDataFrame(
            [], "date date, hour int, day_of_week int, trips bigint, avg_fare decimal(12,6), distinct_drivers bigint"
        )
    latest = versions.groupBy("date", "hour").agg(F.max(BATCH).alias(BATCH))
    return versions.join(latest, ["date", "hour", BATCH]).select(
        "date", "hour", "day_of_week", "trips", "avg_fare", "distinct_drivers"
    )
