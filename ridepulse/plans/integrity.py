"""Integrity rules of the store, run as set-based data-quality jobs.

Parquet tables cannot enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so each
rule is a job that returns one row per violation. Row-level rules on one
table are evaluated in a single pass (an array of failed rule names per row,
exploded). Key rules count the keys alone first, in tasks whose number grows with
the table, and meet the rows again with a semi-join, so the rows under a frequent
key value aren't sorted in one place. Reference rules first reduce the child column to
its distinct values, find the orphans among those and store them. Only then do
they go back to the child rows, which need no sorting when the orphans are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.text import fold_key
from ridepulse.operators.trips import distinct_trip_rows
from ridepulse.schema import (
    DRIVER_STATUSES,
    ROW_ID,
    SCHEMAS,
    STORE_TABLES,
    TRIP_COLUMNS,
    TRIP_STATUSES,
    VEHICLE_TYPES,
)
from ridepulse.sources.workspace import materialize

# Columns the store declares NOT NULL, per table.
REQUIRED = {
    "drivers": tuple(SCHEMAS["drivers"].fieldNames()),
    "vehicles": tuple(SCHEMAS["vehicles"].fieldNames()),
    "customers": tuple(SCHEMAS["customers"].fieldNames()),
    "trips": tuple(c for c in TRIP_COLUMNS if c not in ("end_ts", "distance_km", "final_fare")),
    "ratings": tuple(c for c in SCHEMAS["ratings"].fieldNames() if c != "comment"),
    "fare_audit": ("audit_id", "trip_id"),
}

# Enumerated columns and their allowed values (compared exactly).
DOMAINS = (
    ("drivers", "status", DRIVER_STATUSES),
    ("vehicles", "vehicle_type", VEHICLE_TYPES),
    ("trips", "status", TRIP_STATUSES),
)

# Declared maximum lengths in characters.
TEXT_LIMITS = {
    "drivers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "license_no": 30},
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20},
    "vehicles": {"plate": 10, "make": 30, "model": 30},
    "fare_audit": {"changed_by": 50},
}
MODEL_YEARS = (1901, 2155)

# The store's loose address pattern: something, @, two or more, a dot, two or more.
EMAIL_PATTERN = "%_@__%.__%"
EMAIL_TABLES = ("drivers", "customers")

SCORE_RANGE = (1, 5)

UNIQUE_KEYS = (
    ("drivers", "driver_id"),
    ("drivers", "email"),
    ("vehicles", "vehicle_id"),
    ("vehicles", "plate"),
    ("customers", "customer_id"),
    ("customers", "email"),
    ("trips", "trip_id"),
    ("ratings", "rating_id"),
    ("ratings", "trip_id"),
    ("fare_audit", "audit_id"),
)

# (child table, column, parent table); the parent key is the parent's first column.
FOREIGN_KEYS = (
    ("vehicles", "driver_id", "drivers"),
    ("trips", "customer_id", "customers"),
    ("trips", "vehicle_id", "vehicles"),
    ("ratings", "trip_id", "trips"),
    ("ratings", "customer_id", "customers"),
    ("ratings", "driver_id", "drivers"),
)

# Trip rules used to gate writes, and their names.
TRIP_REQUIRED = (
    "trip_id", "customer_id", "vehicle_id", "start_ts",
    "origin_lat", "origin_lon", "dest_lat", "dest_lon", "base_fare", "status",
)
TRIP_RULES = ("required", "status_domain", "end_not_after_start", "unknown_customer", "unknown_vehicle")

# Up to so many orphans of a reference are sent to every task (a few MB); more meet the rows in a shuffle.
SENT_ORPHANS = 500_000

# Likewise for the keys of a table that occur more than once.
SENT_KEYS = 500_000

# A task that counts or looks up keys gets about so many of them (less than 200 MB), however large the table is.
KEYS_PER_TASK = 500_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _row_id(table: str) -> Column:
    return F.col(ROW_ID[table]).alias("row_id")


def _named_flags(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds (nulls compacted away)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, NOT NULL column) holding a null."""
    parts = []
    for table in STORE_TABLES:
        flags = [(c, F.col(c).isNull()) for c in REQUIRED[table]]
        parts.append(
            tables[table].select(
                F.lit(table).alias("table_name"), _row_id(table), F.explode(_named_flags(flags)).alias("column_name")
            )
        )
    return _union(parts).distinct()


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Enumerated values outside their allowed set (nulls are not violations)."""
    parts = [
        tables[table]
        .filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .select(F.lit(table).alias("table_name"), _row_id(table), F.lit(column).alias("column_name"),
                F.col(column).alias("value"))
        for table, column, allowed in DOMAINS
    ]
    return _union(parts).distinct()


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings longer than declared, and model years outside 1901-2155."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        checks = [
            F.when(F.char_length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("length")))
            for c, limit in limits.items()
        ]
        if table == "vehicles":
            year = F.col("model_year")
            checks.append(
                F.when(~year.between(*MODEL_YEARS),
                       F.struct(F.lit("model_year").alias("column_name"), year.cast("int").alias("length")))
            )
        parts.append(
            tables[table].select(
                F.lit(table).alias("table_name"), _row_id(table), F.inline(F.array_compact(F.array(*checks)))
            )
        )
    return _union(parts).select(
        "table_name", "row_id", "column_name", F.col("length").cast("int").alias("length")
    ).distinct()


def check_email(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null emails failing the loose address pattern."""
    parts = [
        tables[table]
        .filter(F.col("email").isNotNull() & ~F.col("email").like(EMAIL_PATTERN))
        .select(F.lit(table).alias("table_name"), _row_id(table), "email")
        for table in EMAIL_TABLES
    ]
    return _union(parts).distinct()


def check_score(ratings: DataFrame) -> DataFrame:
    """Ratings whose score lies outside 1 to 5."""
    return ratings.filter(
        F.col("score").isNotNull() & ~F.col("score").between(*SCORE_RANGE)
    ).select("rating_id", "score").distinct()


def key_of(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, T.StringType):
        return fold_key(F.col(column))
    return F.col(column)


def key_tasks(keys: int) -> int:
    """Number of tasks for so many keys, nearly all different.

    Combining such keys before they are shuffled gains nothing, and a task would hold every key that it reads.
    """
    return 1 + keys // KEYS_PER_TASK


def repeated_keys(keys: DataFrame, tasks: int) -> DataFrame:
    """The keys (``key_name``, ``_k``) that occur more than once, ready to be joined with the table's rows.

    They are stored and counted first, so that the rows need no sorting to meet them.
    """
    several = materialize(
        keys.repartition(tasks, "key_name", "_k").groupBy("key_name", "_k").count()
        .filter("count > 1").select("key_name", "_k")
    )
    return F.broadcast(several) if several.count() <= SENT_KEYS else several.hint("shuffle_hash")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a unique key value with another distinct row.

    Text keys compare folded (case, accents, trailing blanks ignored). Exact
    repeated rows are one row. A table is read twice, for all its keys together: once
    for the keys alone, and once for the rows under keys that occur more than once. Such
    a key is shared when its smallest and largest row differ.
    """
    parts = []
    for table in dict.fromkeys(name for name, _ in UNIQUE_KEYS):
        df = tables[table]
        keys = [
            F.struct(F.lit(column).alias("key_name"), key_of(df, column).cast("string").alias("_k"))
            for name, column in UNIQUE_KEYS if name == table
        ]
        keyed = df.select(F.struct(*df.columns).alias("_row"), F.inline(F.array(*keys))).filter(F.col("_k").isNotNull())
        several = repeated_keys(keyed.select("key_name", "_k"), key_tasks(df.count() * len(keys)))
        again = materialize(keyed.join(several, ["key_name", "_k"], "left_semi"))
        shared = (
            again.groupBy("key_name", "_k")
            .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi"))
            .select("key_name", "_k")
        )
        parts.append(
            again.join(shared, ["key_name", "_k"], "left_semi").select(
                F.lit(table).alias("table_name"), "key_name", F.col(f"_row.{ROW_ID[table]}").alias("row_id")
            )
        )
    return _union(parts).distinct()


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null values of ``child.column`` with no parent row."""
    values = child.select(column).filter(F.col(column).isNotNull()).distinct()
    return values.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")


def stored_orphans(references: list[tuple[DataFrame, str, DataFrame, str]]) -> list[DataFrame]:
    """The orphans of each reference (child, column, parent, parent key), ready to be joined with the child's rows.

    They are stored and counted first. Joined straight away, they would keep the partitions of the
    search for them, and all rows of a frequent value would be sorted in one task.
    """
    if not references:
        return []
    found = materialize(_union([
        orphans(*reference).select(F.lit(i).alias("_reference"), F.col(reference[1]).alias("_value"))
        for i, reference in enumerate(references)
    ]))
    counts = dict(found.groupBy("_reference").count().collect())
    missing = [
        found.filter(F.col("_reference") == i).select(F.col("_value").alias(column))
        for i, (_, column, _, _) in enumerate(references)
    ]
    return [F.broadcast(m) if counts.get(i, 0) <= SENT_ORPHANS else m for i, m in enumerate(missing)]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row whose reference has no parent."""
    references = []
    for child, column, parent in FOREIGN_KEYS:
        values, known = tables[child].select(column), tables[parent].select(ROW_ID[parent])
        if (child, column) in UNIQUE_KEYS:
            tasks = key_tasks(values.count() + known.count())
            values, known = values.repartition(tasks, column), known.repartition(tasks, ROW_ID[parent])
        references.append((values, column, known, ROW_ID[parent]))
    found = stored_orphans(references)
    parts = []
    for (child, column, _), missing in zip(FOREIGN_KEYS, found, strict=True):
        parts.append(
            tables[child].join(missing, column, "left_semi").select(
                F.lit(child).alias("table_name"), _row_id(child), F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
        )
    return _union(parts).distinct()


def check_trip_times(trips: DataFrame) -> DataFrame:
    """Trips whose non-null end is not strictly after the start."""
    return trips.filter(F.col("end_ts").isNotNull() & (F.col("end_ts") <= F.col("start_ts"))).select(
        "trip_id", "start_ts", "end_ts"
    ).distinct()


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations and distinct affected rows per (table, rule); rules without
    violations have no row."""
    tagged = [
        check_required(tables).select("table_name", "row_id", F.lit("check_required").alias("rule")),
        check_domains(tables).select("table_name", "row_id", F.lit("check_domains").alias("rule")),
        check_bounds(tables).select("table_name", "row_id", F.lit("check_bounds").alias("rule")),
        check_email(tables).select("table_name", "row_id", F.lit("check_email").alias("rule")),
        check_score(tables["ratings"]).select(
            F.lit("ratings").alias("table_name"), F.col("rating_id").alias("row_id"), F.lit("check_score").alias("rule")
        ),
        check_unique(tables).select("table_name", "row_id", F.lit("check_unique").alias("rule")),
        check_foreign_keys(tables).select("table_name", "row_id", F.lit("check_foreign_keys").alias("rule")),
        check_trip_times(tables["trips"]).select(
            F.lit("trips").alias("table_name"), F.col("trip_id").alias("row_id"), F.lit("check_trip_times").alias("rule")
        ),
    ]
    return _union(tagged).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("row_id").alias("rows_affected")
    )


def trip_rule_failures(trips: DataFrame, customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every distinct trip with ``failed_rules``: the names of the rules it breaks.

    Unknown references are found on the distinct customer and vehicle ids
    (orphan sets), which are then joined back to the trips.
    """
    distinct = distinct_trip_rows(trips)
    unknown_c, unknown_v = stored_orphans(
        [(trips, "customer_id", customers, "customer_id"), (trips, "vehicle_id", vehicles, "vehicle_id")]
    )
    joined = distinct.join(unknown_c.withColumn("_uc", F.lit(True)), "customer_id", "left").join(
        unknown_v.withColumn("_uv", F.lit(True)), "vehicle_id", "left"
    )
    flags = [
        ("required", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in TRIP_REQUIRED])),
        ("status_domain", F.col("status").isNotNull() & ~F.col("status").isin(*TRIP_STATUSES)),
        ("end_not_after_start", F.col("end_ts").isNotNull() & (F.col("end_ts") <= F.col("start_ts"))),
        ("unknown_customer", F.coalesce(F.col("_uc"), F.lit(False))),
        ("unknown_vehicle", F.coalesce(F.col("_uv"), F.lit(False))),
    ]
    return joined.select(*TRIP_COLUMNS, _named_flags(flags).alias("failed_rules"))


def split_valid_trips(trips: DataFrame, customers: DataFrame, vehicles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trips, quarantined trips with their failed rules)."""
    judged = trip_rule_failures(trips, customers, vehicles)
    valid = judged.filter(F.size("failed_rules") == 0).select(*TRIP_COLUMNS)
    quarantined = judged.filter(F.size("failed_rules") > 0)
    return valid, quarantined


# Reference queries (DuckDB) stating what each rule reports.


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{t}' AS table_name, {ROW_ID[t]}::BIGINT AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t in STORE_TABLES for c in REQUIRED[t]
]) + "\n)"

CHECK_DOMAINS_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{t}' AS table_name, {ROW_ID[t]}::BIGINT AS row_id, '{c}' AS column_name, {c} AS value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})"
    for t, c, allowed in DOMAINS
]) + "\n)"

CHECK_BOUNDS_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{t}' AS table_name, {ROW_ID[t]}::BIGINT AS row_id, '{c}' AS column_name, length({c})::INTEGER AS length "
    f"FROM {t} WHERE length({c}) > {limit}"
    for t, limits in TEXT_LIMITS.items() for c, limit in limits.items()
] + [
    "SELECT 'vehicles', vehicle_id, 'model_year', model_year::INTEGER FROM vehicles "
    "WHERE model_year < 1901 OR model_year > 2155"
]) + "\n)"

CHECK_EMAIL_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{t}' AS table_name, {ROW_ID[t]}::BIGINT AS row_id, email FROM {t} "
    f"WHERE email IS NOT NULL AND NOT (email LIKE '%_@__%.__%')"
    for t in EMAIL_TABLES
]) + "\n)"

CHECK_SCORE_SQL = "SELECT DISTINCT rating_id, score FROM ratings WHERE score < 1 OR score > 5"


def _duck_key(t: str, c: str, alias: str) -> str:
    ref = f"{alias}.{c}"
    return f"strip_accents(lower(rtrim({ref}, ' ')))" if SCHEMAS[t][c].dataType == T.StringType() else ref


CHECK_UNIQUE_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS key_name, a.{ROW_ID[t]}::BIGINT AS row_id "
    f"FROM (SELECT DISTINCT * FROM {t}) a WHERE {_duck_key(t, c, 'a')} IS NOT NULL "
    f"AND (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) b "
    f"WHERE {_duck_key(t, c, 'b')} = {_duck_key(t, c, 'a')}) > 1"
    for t, c in UNIQUE_KEYS
]) + "\n)"

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT '{child}' AS table_name, {ROW_ID[child]}::BIGINT AS row_id, '{c}' AS column_name, {c}::BIGINT AS value "
    f"FROM {child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {ROW_ID[parent]} FROM {parent} "
    f"WHERE {ROW_ID[parent]} IS NOT NULL)"
    for child, c, parent in FOREIGN_KEYS
]) + "\n)"

CHECK_TRIP_TIMES_SQL = (
    "SELECT DISTINCT trip_id, start_ts, end_ts FROM trips WHERE end_ts IS NOT NULL AND end_ts <= start_ts"
)

INTEGRITY_SUMMARY_SQL = f"""
SELECT table_name, rule, count(*)::BIGINT AS violations, count(DISTINCT row_id)::BIGINT AS rows_affected
FROM (
  SELECT table_name, row_id, 'check_required' AS rule FROM ({CHECK_REQUIRED_SQL})
  UNION ALL SELECT table_name, row_id, 'check_domains' FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT table_name, row_id, 'check_bounds' FROM ({CHECK_BOUNDS_SQL})
  UNION ALL SELECT table_name, row_id, 'check_email' FROM ({CHECK_EMAIL_SQL})
  UNION ALL SELECT 'ratings', rating_id, 'check_score' FROM ({CHECK_SCORE_SQL})
  UNION ALL SELECT table_name, row_id, 'check_unique' FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, row_id, 'check_foreign_keys' FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT 'trips', trip_id, 'check_trip_times' FROM ({CHECK_TRIP_TIMES_SQL})
)
GROUP BY table_name, rule
"""

VALID_TRIPS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM trips) t
WHERE {' AND '.join(c + ' IS NOT NULL' for c in TRIP_REQUIRED)}
  AND status IN ({', '.join(repr(v) for v in TRIP_STATUSES)})
  AND NOT (end_ts IS NOT NULL AND end_ts <= start_ts)
  AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  AND vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
"""
