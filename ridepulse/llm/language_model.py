"""Scores texts by an n-gram model of the corpus that no single task holds.

Documents are taken in chunks. A chunk asks for the counts of its distinct words and word
sequences, and says how often its own documents for training hold them. Questions are dealt
over shards by a hash of the whole sequence, so no frequent word gathers in one shard. Each
shard adds up the counts, writes its part of the model as a trie (see
:mod:`ridepulse.llm.ngram_trie`) and answers by searching that file, mapped into memory. The
answers go back to the chunks, which score their documents. Everything that moves is packed and
in proportion to the corpus; the number of shards grows with it.

A word w after the words h has the probability (c(hw) + m p(w | h')) / (c(h) + m): c counts in
the documents for training, h' is h without its first word, and m is the weight of the shorter
context. Without context it is (c(w) + 1) / (N + V + 1), for N words of which V are distinct;
the rest belongs to unknown words. These sum to 1 but for the rounding of counts in the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm import ngram_trie
from ridepulse.llm.records import store_of
from ridepulse.llm.texts import LOWER, mixed, slices, word_codes
from ridepulse.sources.workspace import new_run_dir

ORDER = 2
#: Weight of the shorter context, in words.
SHORTER = 300.0
#: Words of a chunk, about: more make fewer questions, and take more memory.
CHUNK_WORDS = 1 << 20
#: Bytes of text for each shard of the model.
SHARD_BYTES = 1 << 24

# Codes that stand for the start and the end of a text.
_START, _END = np.uint64(0x5BD1E995A7C3F10B), np.uint64(0x27D4EB2F165667C5)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the like bytes of all numbers together."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").reshape(-1).astype(np.uint64)


def _keys(tokens: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Keys of the 1 to ``order`` words that end at each token; contexts reach back to the start of the text."""
    yield tokens
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context = np.zeros(len(tokens), np.uint64)
    word = tokens >> np.uint64(64 - ngram_trie.WORD_BITS)
    for back in range(1, order):
        earlier = np.where(place >= back, np.roll(tokens, back), _START)
        context = mixed(context * np.uint64(0x9E3779B97F4A7C15) + earlier)
        yield (context >> np.uint64(32) << np.uint64(ngram_trie.WORD_BITS)) | word


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys by shard and size, bounds of the shards in them, place of each key in them)."""
    distinct, place = np.unique(keys, return_inverse=True)
    shard = (mixed(distinct ^ _START) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(shard[order], np.arange(shards + 1)), moved[place]


def _write(store: fs.FileSystem, path: str, name: str, write) -> None:
    """Write a file whole or not at all; a task that runs again replaces it by an equal one."""
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(unfinished) as out:
        write(out)
    store.move(unfinished, f"{path}/{name}")


def _tokens_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Lower-case words of each text as codes, and an end."""
    for _, data, offsets in slices(texts):
        codes, ends = word_codes(data, offsets, fold=LOWER)
        for begin, end in zip(ends[:-1], ends[1:]):
            yield np.append(codes[begin:end], _END)


def _ask(order: int, shards: int, folder: str):
    """Store chunks of (id, text, trained) rows and yield their questions."""

    def questions(name: str, ids: pa.Array, trained: np.ndarray, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        lengths, tokens = np.array([len(t) for t in texts]), np.concatenate(texts)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
        chunk = pa.table({"id": ids, "tokens": pa.LargeListArray.from_arrays(offsets, pa.array(tokens))})
        store, path = store_of(f"{folder}/chunks")
        # The chunk's distinct words are stored once.
        _write(store, path, name, lambda out: pq.write_table(chunk, out, compression="zstd", dictionary_pagesize_limit=1 << 28))
        learnt = np.repeat(trained, lengths)
        for level, keys in enumerate(_keys(tokens, lengths, order)):
            distinct, bounds, place = _dealt(keys, shards)
            counts = np.bincount(place[learnt], minlength=len(distinct))
            rows = [(s, b, e) for s, (b, e) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if b < e]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([s for s, _, _ in rows], pa.int32()),
                    pa.array([name] * len(rows), pa.string()),
                    pa.array([level] * len(rows), pa.int32()),
                    pa.array([e - b for _, b, e in rows], pa.int64()),
                    pa.array([_packed(np.diff(distinct[b:e], prepend=np.uint64(0))) for _, b, e in rows], pa.binary()),
                    pa.array([_packed(counts[b:e]) for _, b, e in rows], pa.binary()),
                ],
                names=["shard", "chunk", "level", "size", "keys", "counts"],
            )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, trained, texts, size = [], [], [], 0
        for batch in batches:
            first = 0
            for i, tokens in enumerate(_tokens_of(batch.column(1))):
                texts.append(tokens)
                size += len(tokens)
                if size >= CHUNK_WORDS or i == batch.num_rows - 1:
                    ids.append(batch.column(0).slice(first, i + 1 - first))
                    trained.append(batch.column(2).slice(first, i + 1 - first).to_numpy(zero_copy_only=False).astype(bool))
                    first = i + 1
                if size >= CHUNK_WORDS:
                    yield from questions(f"{part:06d}-{number:06d}", pa.concat_arrays(ids), np.concatenate(trained), texts)
                    ids, trained, texts, size, number = [], [], [], 0, number + 1
        if texts:
            yield from questions(f"{part:06d}-{number:06d}", pa.concat_arrays(ids), np.concatenate(trained), texts)

    return ask


def _answer(order: int, folder: str):
    """Build one shard of the model from all questions to it, and answer them."""

    def answer(questions: pa.Table) -> pa.Table:
        shard = questions["shard"][0].as_py()
        rows = list(zip(*(questions[c].to_pylist() for c in ("level", "chunk", "size"))))
        levels = []
        for level in range(order):
            own = [i for i, row in enumerate(rows) if row[0] == level]
            keys = [np.cumsum(_unpacked(questions["keys"][i].as_py(), rows[i][2]), dtype=np.uint64) for i in own]
            counts = [_unpacked(questions["counts"][i].as_py(), rows[i][2]).astype(np.int64) for i in own]
            keys, counts = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (counts, np.int64)))
            keys, counts = keys[counts > 0], counts[counts > 0]
            by_key = np.argsort(keys)
            keys, counts = keys[by_key], counts[by_key]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            counts = np.add.reduceat(counts, first) if len(keys) else counts
            levels.append((ngram_trie.Sequences if level else ngram_trie.Words).arrays(keys[first], counts))
            if not level:
                words, total = len(first), int(counts.sum())
        store, path = store_of(f"{folder}/model")
        _write(store, path, f"{shard:06d}.trie", lambda out: out.write(ngram_trie.to_bytes(levels)))
        model = _model_shard(folder, shard)
        answers = []
        for i, (level, _, size) in enumerate(rows):
            keys = np.cumsum(_unpacked(questions["keys"][i].as_py(), size), dtype=np.uint64)
            answers.append(_packed(model[level].counts(keys)))
        # The row without a chunk tells the shard's distinct words and their number in all.
        return pa.table(
            {
                "shard": pa.array([shard] * (len(rows) + 1), pa.int32()),
                "chunk": pa.array([c for _, c, _ in rows] + [None], pa.string()),
                "level": pa.array([n for n, _, _ in rows] + [None], pa.int32()),
                "size": pa.array([n for _, _, n in rows] + [words], pa.int64()),
                "total": pa.array([None] * len(rows) + [total], pa.int64()),
                "counts": pa.array(answers + [None], pa.binary()),
            }
        )

    return answer


def _model_shard(folder: str, shard: int) -> list:
    """A shard of the model, mapped into memory where the store allows it."""
    store, path = store_of(f"{folder}/model/{shard:06d}.trie")
    return ngram_trie.from_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))


def _score(order: int, shards: int, folder: str, total: int, words: int, doc_id: str):
    """Score the documents of one chunk from the answers to its questions."""

    def score(answers: pa.Table) -> pa.Table:
        store, path = store_of(f"{folder}/chunks/{answers['chunk'][0].as_py()}")
        with store.open_input_file(path) as source:
            chunk = pq.read_table(source).combine_chunks()
        lists = chunk["tokens"].chunk(0)
        tokens, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        given = sorted((level, shard, i) for i, (level, shard) in enumerate(zip(answers["level"].to_pylist(), answers["shard"].to_pylist())))
        found = []
        for level, keys in enumerate(_keys(tokens, lengths, order)):
            counts = [_unpacked(answers["counts"][i].as_py(), answers["size"][i].as_py()) for n, _, i in given if n == level]
            found.append(np.concatenate(counts).astype(np.int64)[_dealt(keys, shards)[2]])
        starts = np.cumsum(lengths) - lengths
        base = chance = (found[0] + 1) / (total + words + 1)
        # A text's first context is its start, which is as frequent as its end; longer ones begin there too.
        ends = found[0][starts + lengths - 1]
        for level in range(1, order):
            context = np.roll(found[level - 1], 1)
            context[starts] = ends
            chance = (found[level] + SHORTER * chance) / (context + SHORTER)
        return pa.table(
            {
                doc_id: chunk["id"],
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.add.reduceat((found[0] > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(np.log10(base), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return score


def score_texts(docs: DataFrame, trained: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> tuple[DataFrame, str]:
    """Score every document by a model of those for which ``trained`` is true.

    Returns a row for each document and the folder of the model. The columns are the id, n_tokens
    (words between blanks, A-Z in lower case, and one end), n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability by single words) and score (by sequences of up to
    ``order`` words). A null text is an empty one and has its end only. Rows with equal or null ids
    are scored each. Without documents for training every word is unknown. No documents, no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language_model")
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    questions = rows.mapInArrow(_ask(order, shards, folder), "shard int, chunk string, level int, size long, keys binary, counts binary")
    answers = questions.groupBy("shard").applyInArrow(
        _answer(order, folder), "shard int, chunk string, level int, size long, total long, counts binary"
    )
    answers.write.parquet(f"{folder}/answers")
    answers = spark.read.schema(answers.schema).parquet(f"{folder}/answers")
    words, total = answers.where("chunk is null").agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    schema = f"`{doc_id}` {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = answers.where("chunk is not null").groupBy("chunk").applyInArrow(_score(order, shards, folder, total, words, doc_id), schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long")), f"{folder}/model"
