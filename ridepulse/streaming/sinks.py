"""Idempotent micro-batch sinks.

Every micro-batch writes its rows under ``<sink>/batch_id=<N>/`` with
``overwrite``, so when Spark replays an uncommitted batch after a failure or
restart the replay replaces the partial output instead of adding to it.

Rows that arrive again in a later batch are dropped by :func:`each_once` before they reach a
sink. The keys seen so far lie in RocksDB on the executors' disks, with changes saved in the
checkpoint, so a batch costs no more after many others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

BATCH = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_sink(spark: SparkSession, sink: str) -> DataFrame | None:
    """Everything written to ``sink`` so far, with ``batch_id`` and partition columns; None if empty.

    Only a missing folder, or one without files, is empty; any other failure to read is raised.
    """
    try:
        return spark.read.option("basePath", sink).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    except IllegalArgumentException as error:
        if "basePath" not in str(error):
            raise
    return None


def each_once(stream: DataFrame, key: str) -> DataFrame:
    """The first row of every ``key``; the stream's state store remembers the keys from batch to batch."""
    return stream.dropDuplicates([key])


def write_batch(batch: DataFrame, batch_id: int, sink: str, by: str | None = None) -> None:
    """Replace this batch's folder of ``sink`` with ``batch``, in folders for each value of ``by`` if given."""
    writer = (batch.hint("rebalance", by) if by else batch).write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{sink}/{BATCH}={batch_id}")


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it."""
    conf, key = SparkSession.active().conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(key, before)
    query.awaitTermination()
    return query
