"""Store operations over any of the six tables: appending with defaults and
new ids, gating a batch on the integrity rules, and deletes or key changes
that respect the foreign keys (restrict, cascade, or follow).

The foreign-key catalogue is the one in :mod:`ridepulse.plans.integrity`;
``fare_audit`` has no foreign key, so its ``trip_id`` never follows a change
and its rows outlive their trip.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.ranking import global_row_number
from ridepulse.plans.integrity import (
    DOMAINS,
    EMAIL_PATTERN,
    EMAIL_TABLES,
    FOREIGN_KEYS,
    MODEL_YEARS,
    REQUIRED,
    SCORE_RANGE,
    TEXT_LIMITS,
    UNIQUE_KEYS,
    key_of,
    stored_orphans,
)
from ridepulse.schema import ROW_ID, SCHEMAS

SYSTEM_USER = "SYSTEM"

# Column defaults of the store, for columns a batch leaves out. ``None`` marks
# "the time of the load" (``as_of``).
DEFAULTS = {
    "drivers": {"status": "active"},
    "trips": {"status": "in_progress", "distance_km": Decimal("0.00")},
    "ratings": {"rated_at": None},
    "fare_audit": {"changed_at": None, "changed_by": SYSTEM_USER},
}


class RejectedBatch(ValueError):
    """A batch broke an integrity rule and nothing was written."""


def with_defaults(name: str, batch: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add every column of ``name`` the batch omits: the store default, else null.

    A column present in the batch keeps its values, explicit nulls included.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    out = batch
    for field in SCHEMAS[name].fields:
        if field.name in batch.columns:
            continue
        defaults = DEFAULTS.get(name, {})
        if field.name in defaults:
            value = defaults[field.name]
            lit = F.lit(as_of if value is None else value)
            if value is None and field.dataType.typeName() == "timestamp_ntz":
                lit = F.lit(as_of.replace(tzinfo=None) if as_of.tzinfo else as_of)
        else:
            lit = F.lit(None)
        out = out.withColumn(field.name, lit.cast(field.dataType))
    return out.select(*SCHEMAS[name].fieldNames())


def append_rows(
    name: str, table: DataFrame, batch: DataFrame, order: list[Column] | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """The table with the batch appended: defaults filled in and, when the batch
    has no id column, new ids after the table's largest id in ``order``."""
    key = ROW_ID[name]
    rows = batch
    if key not in batch.columns:
        top = table.agg(F.max(key)).first()[0] or 0
        numbered = global_row_number(batch, order or [F.monotonically_increasing_id()], "_n")
        rows = numbered.withColumn(key, (F.lit(top) + F.col("_n")).cast("long")).drop("_n")
    return table.unionByName(with_defaults(name, rows, as_of))


def row_rule_failures(name: str, batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The batch with ``failed_rules``: every row-level and reference rule it breaks.

    Rule names are ``required:<col>``, ``domain:<col>``, ``length:<col>``,
    ``year``, ``email``, ``score``, ``end_not_after_start`` and ``orphan:<col>``.
    """
    flags: list[tuple[str, Column]] = [(f"required:{c}", F.col(c).isNull()) for c in REQUIRED[name]]
    flags += [
        (f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
        for t, c, allowed in DOMAINS
        if t == name
    ]
    flags += [(f"length:{c}", F.char_length(c) > limit) for c, limit in TEXT_LIMITS.get(name, {}).items()]
    if name == "vehicles":
        flags.append(("year", ~F.col("model_year").between(*MODEL_YEARS)))
    if name in EMAIL_TABLES:
        flags.append(("email", F.col("email").isNotNull() & ~F.col("email").like(EMAIL_PATTERN)))
    if name == "ratings":
        flags.append(("score", F.col("score").isNotNull() & ~F.col("score").between(*SCORE_RANGE)))
    if name == "trips":
        flags.append(("end_not_after_start", F.col("end_ts").isNotNull() & (F.col("end_ts") <= F.col("start_ts"))))
    judged = batch
    references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == name]
    found = stored_orphans([(batch, column, tables[parent], ROW_ID[parent]) for column, parent in references])
    for (column, _), missing in zip(references, found, strict=True):
        judged = judged.join(missing.withColumn(f"_orphan_{column}", F.lit(True)), column, "left")
        flags.append((f"orphan:{column}", F.coalesce(F.col(f"_orphan_{column}"), F.lit(False))))
    names = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags]))
    return judged.select(*batch.columns, names.alias("failed_rules"))


def key_collisions(name: str, table: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose unique keys already exist in the table or occur again in the batch.

    The keys are those of the uniqueness rules; text compares under the collation.
    """
    key, hits = ROW_ID[name], []
    columns = dict.fromkeys([key, *(c for t, c in UNIQUE_KEYS if t == name)])
    for c in columns:
        own = batch.select(key, key_of(batch, c).alias("_k")).filter(F.col("_k").isNotNull())
        existing = table.select(key_of(table, c).alias("_k"))
        again = own.groupBy("_k").count().filter("count > 1").select("_k")
        taken = own.join(existing.unionByName(again), "_k", "left_semi")
        hits.append(taken.select(key, F.lit(f"unique:{c}").alias("rule")))
    return reduce(DataFrame.unionByName, hits)


def validate_batch(
    name: str, batch: DataFrame, tables: dict[str, DataFrame], mode: str = "reject"
) -> tuple[DataFrame, DataFrame]:
    """Gate a batch for table ``name`` on the store's rules.

    Returns (good rows, bad rows with ``failed_rules``). With ``mode='reject'``
    any bad row raises :class:`RejectedBatch`, as a signalled error fails the
    whole statement; with ``mode='quarantine'`` the caller writes both parts.
    """
    key = ROW_ID[name]
    judged = row_rule_failures(name, batch, tables)
    collisions = key_collisions(name, tables[name], batch).groupBy(key).agg(F.collect_set("rule").alias("_u"))
    judged = judged.join(collisions, key, "left").withColumn(
        "failed_rules", F.array_union("failed_rules", F.coalesce(F.col("_u"), F.array().cast("array<string>")))
    ).drop("_u")
    bad = judged.filter(F.size("failed_rules") > 0)
    if mode == "reject" and not bad.isEmpty():
        raise RejectedBatch(f"{name}: batch breaks integrity rules")
    good = judged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    return good.select(*batch.columns), bad


def references(tables: dict[str, DataFrame], name: str, keys: DataFrame) -> DataFrame:
    """Per requested parent key: rows of each child table that name it.

    ``keys`` has one column, the parent's id. Counts are aggregated per key
    on each child first and then joined to the requested keys.
    """
    key = ROW_ID[name]
    out = keys.select(key).distinct()
    for child, column, parent in FOREIGN_KEYS:
        if parent != name:
            continue
        counts = (
            tables[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(key))
            .agg(F.count(F.lit(1)).alias(f"{child}_{column}_refs"))
        )
        out = out.join(counts, key, "left").fillna(0, subset=[f"{child}_{column}_refs"])
    ref_cols = [c for c in out.columns if c.endswith("_refs")]
    blocked = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in ref_cols], F.lit(False))
    return out.withColumn("deletable", ~blocked)


def delete_restrict(tables: dict[str, DataFrame], name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(reference report, table without the keys) — the table is None when any key is blocked."""
    report = references(tables, name, keys)
    if not report.filter(~F.col("deletable")).isEmpty():
        return report, None
    key = ROW_ID[name]
    return report, tables[name].join(keys.select(key), key, "left_anti").select(*tables[name].columns)


def rekey_cascade(tables: dict[str, DataFrame], name: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Tables after changing parent ids by ``mapping`` (old_id, new_id).

    The parent and every child column referring to it follow the mapping;
    values without a mapping stay. ``fare_audit`` is not a child and keeps
    its ids.
    """
    key = ROW_ID[name]
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))

    def remap(df: DataFrame, column: str) -> DataFrame:
        return (
            df.join(m, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
            .select(*df.columns)
        )

    out = dict(tables)
    out[name] = remap(tables[name], key)
    for child, column, parent in FOREIGN_KEYS:
        if parent == name:
            out[child] = remap(out[child], column)
    return out
