"""Typed scans of the store tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads always pass
the declared schema, so Spark never infers types, and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.schema import SCHEMAS, STORE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of a table for a stream, which takes folders and patterns but no single file.

    The pattern matches the table's own path only, whether that is a file or a folder of files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Scan several tables (the six store tables by default) into a dict."""
    return {n: read_table(spark, root, n) for n in (names or STORE_TABLES)}


class SchemaMismatch(ValueError):
    """A dataset's stored columns or types differ from the declared schema."""


def _shape(dtype: T.DataType):
    """Type identity ignoring nullability, recursing into structs."""
    if isinstance(dtype, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dtype.fields)
    return dtype.simpleString()


def read_table_strict(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table, failing when the stored schema differs from the declared one.

    The check reads only the Parquet footers. Names, order and types must
    match; nothing is coerced.
    """
    declared = SCHEMAS[name]
    stored = spark.read.parquet(table_path(root, name)).schema
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored schema {stored.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )
    return spark.read.schema(declared).parquet(table_path(root, name))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and top-level column count per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference query (DuckDB): rows as stored and declared column count per store table.

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows, {len(SCHEMAS[name].fields)}::INTEGER AS columns FROM {name}"
    for name in STORE_TABLES
)
