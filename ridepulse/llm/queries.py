"""The operators applied to the stored corpus tables, one function per job.

Each takes the session and the folder that holds the tables, and returns narrow
rows: ids, counts and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import contamination, embeddings, filter_audit, language_model, packing, pseudonyms, records, repeats, secret_scan, sharding, simhash, toxicity
from ridepulse.llm.texts import use_small_batches, written
from ridepulse.sources.tables import table_path
from ridepulse.sources.workspace import new_run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 24
#: For trial runs; a key that protects real people is passed by the caller and kept secret.
TRIAL_KEY = b"trial key"


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; its texts, and those of later jobs in the session, reach Python in small batches."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by a checksum of its id: those that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a classifier fitted on those not held out."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    labels = stored(spark, folder, "labels").where(~held_out())
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels), name="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pieces_of(docs, vocabulary(), size=SEQUENCE_TOKENS)
    kept = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(kept, SEQUENCE_TOKENS)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, balanced by bytes."""
    docs = stored(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        sharding.virtual_slot("doc_id", "text").alias("virtual_slot"),
    )
    sized = written(sized, "sized_documents")
    slot_map, _ = sharding.rebalance(sized, new_run_dir(spark, "slot_map"), SHARDS)
    placed = sharding.with_shards(sized, slot_map)
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds and the places of all."""
    docs = stored(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, keep_text=False)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, TRIAL_KEY).select(
        "doc_id", "text", F.size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written as binary records and read back."""
    docs, out = stored(spark, folder, "documents"), new_run_dir(spark, "token_records")
    index = records.write_records(docs, vocabulary(), out)
    back = records.read_records(index, out)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, stored(spark, folder, "benchmark")).select("doc_id", "passages")
    hits = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding."""
    return embeddings.link_vectors(stored(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur more than once."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs).select("doc_id", "repeats")
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in each of their orders."""
    docs = stored(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    labels = stored(spark, folder, "labels").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    counts = filter_audit.failed_sets(docs, filter_audit.text_filters(F.col("text")), copies="E", labels=labels)
    return filter_audit.audit_orders(counts, "ABCDE", ["good", "toxic"])


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by single words and by word pairs, learnt from six documents in seven."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored, _ = language_model.score_texts(docs, trained=~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
