"""Prepares the documents for training: five stages, each stored before the next reads it.

Toxic documents go first, so that no later stage spends work on them. Of near
duplicates one stays. Benchmark passages are cut out, secrets are hidden, and
what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import contamination, packing, secret_scan, simhash, toxicity
from ridepulse.llm.queries import SEQUENCE_TOKENS, held_out, stored, vocabulary
from ridepulse.llm.texts import written


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, of the text as it is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    classifier = toxicity.fit(docs, stored(spark, folder, "labels").where(~held_out()))
    return toxicity.with_toxicity(docs, classifier, name="_score").where("_score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.one_of_each(docs, words_each=3, radius=3)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _recounted(contamination.remove_passages(docs, stored(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets masked."""
    return _recounted(secret_scan.hide_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents, each with its place in a training sequence."""
    pieces = packing.pieces_of(docs.select("doc_id", "text"), vocabulary(), size=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = stored(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
