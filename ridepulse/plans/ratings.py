"""Loading new ratings: each trip keeps one, the first valid one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.plans.store import row_rule_failures

ACCEPTED = "accepted"

# Results in the order in which they are looked for, and the store's rules behind them.
RESULTS = (
    ("score", ("required:score", "score")),
    ("unknown_trip", ("required:trip_id", "orphan:trip_id")),
    ("unknown_customer", ("required:customer_id", "orphan:customer_id")),
    ("unknown_driver", ("required:driver_id", "orphan:driver_id")),
    ("incomplete", ("required:rating_id", "required:rated_at")),
)


def judge_ratings(batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``batch`` with ``result``: ``accepted``, or the first rule that a rating breaks.

    Ratings are taken by time, ties by id. One whose id the table has, or the batch has more than
    once, is a ``repeated_id``; that comes first, so a batch loaded twice adds nothing. A valid
    rating of a trip that has one, in the table or accepted before it, is ``already_rated``.
    """
    ratings = tables["ratings"]
    ids = ratings.select("rating_id").unionByName(batch.groupBy("rating_id").count().where("count > 1").select("rating_id"))
    repeated = ids.distinct().withColumn("_repeated", F.lit(True))
    rated = ratings.select("trip_id").distinct().withColumn("_rated", F.lit(True))
    judged = row_rule_failures("ratings", batch, tables).join(repeated, "rating_id", "left").join(rated, "trip_id", "left")

    def broken(rules: tuple[str, ...]) -> Column:
        return F.arrays_overlap("failed_rules", F.array(*[F.lit(r) for r in rules]))

    result = F.when(F.col("_repeated"), "repeated_id")
    for name, rules in RESULTS:
        result = result.when(broken(rules), name)
    judged = judged.withColumn("_result", result.when(F.col("_rated"), "already_rated"))
    # The first of a trip's ratings that break no rule; found before the join, so a trip with many costs one row.
    first = judged.where("_result is null").groupBy("trip_id").agg(F.min(F.struct("rated_at", "rating_id")).alias("_first"))
    final = F.coalesce("_result", F.when(F.col("_first.rating_id") == F.col("rating_id"), ACCEPTED).otherwise("already_rated"))
    return judged.join(first, "trip_id", "left").select(*batch.columns, final.alias("result"))


# Reference query (DuckDB) for the ratings since 1 September 2026.

LOAD_RATING_BATCH_SQL = """
WITH old AS (SELECT * FROM ratings WHERE rated_at < TIMESTAMP '2026-09-01 00:00:00'),
new AS (SELECT * FROM ratings WHERE rated_at >= TIMESTAMP '2026-09-01 00:00:00'),
judged AS (
  SELECT *, CASE
    WHEN NOT coalesce(score BETWEEN 1 AND 5, false) THEN 'score'
    WHEN trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) THEN 'unknown_trip'
    WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
    WHEN driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) THEN 'unknown_driver'
    WHEN trip_id IN (SELECT trip_id FROM old) THEN 'already_rated' END AS broken
  FROM new
)
SELECT rating_id, trip_id, coalesce(broken,
  CASE WHEN row_number() OVER (PARTITION BY trip_id, broken IS NULL ORDER BY rated_at, rating_id) = 1
       THEN 'accepted' ELSE 'already_rated' END) AS result
FROM judged
"""
