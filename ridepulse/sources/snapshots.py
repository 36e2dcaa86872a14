"""Publishing table versions without overwriting what is being read.

Parquet folders cannot be updated in place. A job writes every table of a
change into its own fresh run folder, and publishes them together by writing a
small manifest last: one row per table naming the folders that make it up
(an append is the previous folders plus the new one, so nothing is copied).
Readers only trust a run folder whose manifest was committed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridepulse.schema import SCHEMAS

MANIFEST = "_manifest"

_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("paths", T.ArrayType(T.StringType()))]
)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def publish(spark: SparkSession, run_dir: str, tables: dict[str, list[str]]) -> None:
    """Commit a version: after this, ``read_published`` sees every listed table."""
    rows = [(name, list(paths)) for name, paths in tables.items()]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{run_dir}/{MANIFEST}"
    )


def published_tables(spark: SparkSession, run_dir: str) -> dict[str, list[str]]:
    rows = spark.read.schema(_MANIFEST_SCHEMA).json(f"{run_dir}/{MANIFEST}").collect()
    return {r["table_name"]: list(r["paths"]) for r in rows}


def read_published(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """A published table: the union of its folders, read with the declared schema."""
    paths = published_tables(spark, run_dir)[name]
    schema = SCHEMAS[name]
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])


# Versions of several tables in one folder, of which the latest is in force.

VERSIONS = "_versions"


def current_tables(spark: SparkSession, home: str) -> tuple[int, dict[str, list[str]]]:
    """(number of the version in force, folders of each of its tables); (0, {}) before the first one."""
    try:
        rows = spark.read.schema(T.StructType([*_MANIFEST_SCHEMA, T.StructField("version", T.LongType())])).json(f"{home}/{VERSIONS}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    last = max((r["version"] for r in rows), default=0)
    return last, {r["table_name"]: list(r["paths"]) for r in rows if r["version"] == last}


def publish_version(spark: SparkSession, home: str, tables: dict[str, list[str]]) -> int:
    """Put a new version in force, all its tables at once; tables not named stay as they are.

    The version is one small file that appears whole or not at all, so readers and runs after a
    failure find the old version until then. Of two runs that publish at once, one fails.
    """
    last, before = current_tables(spark, home)
    rows = [(name, list(paths)) for name, paths in (before | tables).items()]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{home}/{VERSIONS}/version={last + 1}"
    )
    return last + 1


def write_new(df: DataFrame, home: str, name: str) -> str:
    """Write ``df`` to a new folder for table ``name``, beside those of earlier versions."""
    return write_table(df, f"{home}/{name}/{uuid.uuid4().hex}")


def read_current(spark: SparkSession, home: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Table ``name`` of the version in force; no rows before it was first published."""
    paths = current_tables(spark, home)[1].get(name, [])
    if not paths:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])
