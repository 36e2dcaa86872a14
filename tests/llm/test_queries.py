"""Columns that the jobs over stored tables derive, against plain versions; and the preparation of a corpus from end to end."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridepulse.llm import queries
from ridepulse.llm.texts import written
from test_duplicates import plain_fingerprint, plain_repeats
from test_text_scans import plain_passages

ITEM = "which of these seven planets is the farthest from the sun today"


@pytest.fixture(scope="module")
def texts():
    """Documents made up for the test, some with copies, benchmark passages, credentials, rude words or no text."""
    calm = [f"Note {i}: the river {i * 7} runs down from hill {i % 5} and over stone {i * i} to a wide valley." for i in range(60)]
    rude = [f"{text} you stupid idiot, {i} times a moron" for i, text in enumerate(calm[:20])]
    long = " ".join(f"w{i % 997}x{i}" for i in range(5000))
    shared = " ".join(f"line{i}" for i in range(50))
    odd = [
        None, "", " \n\t", "é", long, calm[3], calm[3], f"start {shared} end", f"other {shared}", f"Ask: {ITEM.upper()}? Yes.", ITEM,
        "the secret = 'abcdef' and PASSWORD:xyz api_key=short1 token: a", "AKIA" + "Q" * 16 + " AKIASHORT " + "0a" * 12 + " " + "0a" * 11,
    ]
    return dict(enumerate([*calm, *rude, *odd]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    home = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, None if t is None else len(t), "en") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, n_chars int, lang string").repartition(3).write.parquet(f"{home}/documents.parquet")
    labels = [(i, int(60 <= i < 80), 1) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{home}/labels.parquet")
    items = [("b1", ITEM), ("b2", None), ("b0", "farthest from the sun")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{home}/benchmark.parquet")
    return home


def by_id(found) -> dict:
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_passages(spark, folder, texts):
    items = [("b1", ITEM), ("b0", "farthest from the sun")]
    for i, r in by_id(queries.find_benchmark_passages(spark, folder)).items():
        if len(texts[i] or "") < 10_000:  # the plain version takes too long for the others
            n_words, n_hit, found = plain_passages(texts[i], items, 10)
            assert tuple(r)[1:] == (n_words, n_hit, len(found), sha(",".join(sorted(found))), n_hit > 0)


def test_secrets(spark, folder, texts):
    kinds = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    for i, r in by_id(queries.scan_secrets(spark, folder)).items():
        spans, counts = [], dict.fromkeys(kinds, 0)
        for n, (kind, pattern) in enumerate(kinds.items()):
            for m in re.finditer(pattern, texts[i] or ""):
                size = len(m[2]) - 6 if kind == "assign" else len(m[0]) - {"access": 20, "hex": 24}[kind]
                if size >= 0:
                    spans.append((m.start(), n, f"{kind}:{m.start()}:{m.end()}"))
                    counts[kind] += 1
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts.values())
        assert r.base_sha256 == sha(",".join(s for *_, s in sorted(spans)))


def test_shards(spark, folder, texts):
    rows = by_id(queries.shard_documents(spark, folder))
    sizes, slots = dict.fromkeys(range(24), 0), {}
    for i, r in rows.items():
        data = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "bytes")
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert rows.keys() == texts.keys() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicates_and_repeats(spark, folder, texts):
    groups, removed = (by_id(f(spark, folder)) for f in (queries.group_near_duplicates, queries.remove_repeated_passages))
    plain = dict(zip(texts, plain_repeats(list(texts.values()), 35)))
    for i, text in texts.items():
        assert groups[i].fingerprint == f"{plain_fingerprint(text):016x}"
        assert tuple(removed[i])[1:] == (*plain[i][:2], sha(plain[i][2]))
    assert groups[86].component_id == groups[85].component_id == groups[3].component_id <= 3


def test_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}

    def crc(part: list[int]) -> int:
        return zlib.crc32(struct.pack(f"<{len(part)}I", *part))

    start, records = 0, by_id(queries.write_token_records(spark, folder))
    for i in sorted(texts):
        own = [*ids[i], 2]
        assert tuple(records[i]) == (i, start, len(own), crc(own))
        start += len(own)
    sequences: dict[int, list] = {}
    pieces = queries.pack_documents(spark, folder).collect()
    for r in pieces:
        part = [*ids[r.doc_id], 0][r.start : r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == crc(part) and r.start == 2048 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids.values())
    for placed in sequences.values():
        ends = [0, *(a + n for a, n in sorted(placed))]
        assert ends[-1] <= 2048 and ends[:-1] == [a for a, _ in sorted(placed)]


def test_a_corpus_is_prepared(spark, folder, texts):
    docs = queries.stored(spark, folder, "documents")
    left = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left.append(written(stage(spark, left[-1], folder), name))
        assert left[-1].columns == docs.columns, name
    ids = [{r.doc_id for r in table.select("doc_id").collect()} for table in left]
    assert ids[0] - ids[1] == set(range(60, 80))  # rude ones
    assert {3, 85, 86} & ids[2] == {3}
    final = {r.doc_id: r for r in left[-1].collect()}
    assert 90 not in final and final[89].text == "Ask: ? Yes." and final[89].n_chars == 11
    assert "abcdef" not in final[91].text and all(final[i].text == texts[i] for i in range(60) if i in final)
    packed = corpus_pipeline.pack_sequences(spark, left[-1], folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == final.keys()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
