"""Merging customer accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.text import fold_key
from ridepulse.plans.integrity import EMAIL_PATTERN
from ridepulse.plans.store import rekey_cascade


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` of every account to merge away and ``kept_customer_id``, the smallest with its email.

    Emails compare without letter case, accents and trailing blanks. One that isn't an address tells nothing.
    """
    keyed = customers.where(F.col("email").like(EMAIL_PATTERN)).select("customer_id", fold_key(F.col("email")).alias("_email"))
    kept = keyed.groupBy("_email").agg(F.min("customer_id").alias("kept_customer_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(kept, "_email").where("customer_id <> kept_customer_id").select("customer_id", "kept_customer_id").distinct()


def merge_report(merged: DataFrame, trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """The trips and ratings that each merged account hands over."""
    n_trips = trips.select("trip_id", "customer_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("trips_moved"))
    n_ratings = ratings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ratings_moved"))
    return merged.join(n_trips, "customer_id", "left").join(n_ratings, "customer_id", "left").fillna(0, ["trips_moved", "ratings_moved"]).select(
        "customer_id", "kept_customer_id", "trips_moved", "ratings_moved"
    )


def merged_tables(merged: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``customers`` without the merged accounts; ``trips`` and ``ratings`` with the kept ids."""
    left = tables["customers"].join(merged, "customer_id", "left_anti").select(*tables["customers"].columns)
    mapping = merged.select(F.col("customer_id").alias("old_id"), F.col("kept_customer_id").alias("new_id"))
    moved = rekey_cascade({**tables, "customers": left}, "customers", mapping)
    return {"customers": left, "trips": moved["trips"], "ratings": moved["ratings"]}


# Reference query (DuckDB).

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, strip_accents(lower(rtrim(email, ' '))) AS e FROM customers WHERE email LIKE '%_@__%.__%'),
m AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY e) AS kept_customer_id FROM k)
SELECT m.customer_id, m.kept_customer_id,
       (SELECT count(DISTINCT trip_id) FROM trips t WHERE t.customer_id = m.customer_id)::BIGINT AS trips_moved,
       (SELECT count(*) FROM ratings r WHERE r.customer_id = m.customer_id)::BIGINT AS ratings_moved
FROM m WHERE m.customer_id <> m.kept_customer_id
"""
