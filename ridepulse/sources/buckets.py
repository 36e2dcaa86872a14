"""Tables stored by the hash of a key, so that later jobs don't move their rows.

Rows with one key lie in one bucket. Removing repeats, grouping and joining on the key then read bucket by
bucket, without a shuffle. That pays for tables which many jobs read by the same key, such as trips.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_buckets(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder by the hash of ``key``, sorted within each bucket, and read it back.

    There is a file for each bucket; by default as many as the session has shuffle partitions, so that
    tables shuffled on the key meet the buckets as they are. Tables with equal numbers of buckets join without
    a shuffle. Rows without a key share a bucket.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = _new_name()
    # The same hash deals rows to tasks and to buckets, so each task writes one file.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """A table that :func:`write_buckets` stored, also in another session; the layout is as it was written."""
    name = _new_name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


def _new_name() -> str:
    """Buckets are known to Spark's catalog only, which needs a name; the files stay if it is dropped."""
    return f"buckets_{uuid.uuid4().hex}"
