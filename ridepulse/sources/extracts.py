"""Quoted CSV extracts: the interchange format of the notebook analyses.

UTF-8, a header row, every value quoted, and null as an empty unquoted field.
Extracts are read back with their declared schema and fail fast on a
malformed row instead of guessing types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "trips_by_hour": _s(("hour", T.IntegerType()), ("total_trips", T.LongType())),
    "driver_monthly_trips": _s(
        ("driver_id", T.LongType()), ("full_name", T.StringType()), ("month", T.StringType()),
        ("trips", T.LongType()),
    ),
    "customer_spend": _s(
        ("customer_id", T.LongType()), ("full_name", T.StringType()), ("total_spend", T.DecimalType(18, 2)),
    ),
    "trip_speeds": _s(
        ("trip_id", T.LongType()), ("distance_km", T.DecimalType(8, 2)), ("duration_min", T.LongType()),
        ("speed_kmh", T.DoubleType()),
    ),
    "hourly_demand": _s(
        ("date", T.DateType()), ("hour", T.IntegerType()), ("day_of_week", T.IntegerType()),
        ("trips", T.LongType()), ("avg_fare", T.DecimalType(12, 6)), ("distinct_drivers", T.LongType()),
    ),
}


def _quoted(c: str) -> Column:
    """The value as text in double quotes (inner quotes doubled); null is an empty field."""
    text = F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""'))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))


def write_extract(df: DataFrame, path: str) -> str:
    """Write ``df`` as quoted CSV, replacing an earlier extract at ``path``.

    Records are assembled here and written as text: the CSV writer quotes nulls too if it quotes every
    value, and can't leave line breaks inside a text alone. The first record of each file has the header
    before it; without records there is none.
    """
    header = ",".join(f'"{c}"' for c in df.columns)
    records = df.select(F.concat_ws(",", *[_quoted(c) for c in df.columns]).alias("record"))
    # Output files of the advisory size, whatever the input partitioning.
    placed = records.hint("rebalance").withColumn("id", F.monotonically_increasing_id())
    first = F.col("id").bitwiseAND((1 << 33) - 1) == 0  # the low 33 bits are the place in the file
    whole = F.when(first, F.concat(F.lit(header + "\n"), "record")).otherwise(F.col("record"))
    placed.select(whole).write.mode("overwrite").text(path)
    _name_as_csv(df.sparkSession, path)
    return path


def _name_as_csv(spark: SparkSession, path: str) -> None:
    """Give the text files just written to ``path`` the ending that readers of CSV look for."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in store.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            store.rename(file.getPath(), hadoop.Path(folder, name.removesuffix(".txt") + ".csv"))


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a quoted CSV extract with an explicit schema, failing on bad rows."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0001")  # stands for an empty field; a quoted one is an empty text
        .option("multiLine", True)
        .csv(path)
    )


def export_all(spark: SparkSession, run_dir: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Write each extract under ``run_dir/extracts`` and report the rows read back."""
    counts = []
    for name, df in frames.items():
        path = write_extract(df.select(*EXTRACT_SCHEMAS[name].fieldNames()), f"{run_dir}/extracts/{name}")
        counts.append(
            read_extract(spark, path, EXTRACT_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("extract_name"), "rows")
        )
    return reduce(DataFrame.unionByName, counts)


def load_all(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """Read every extract written by :func:`export_all`."""
    return {name: read_extract(spark, f"{run_dir}/extracts/{name}", schema) for name, schema in EXTRACT_SCHEMAS.items()}
