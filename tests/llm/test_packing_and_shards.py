"""Token pieces, packing, records and shards: exact round trips and counted balance."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridepulse.llm import packing, records, sharding
from ridepulse.llm.checksums import crc32c, masked
from ridepulse.llm.tokens import WordTokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE, BY_WORD = Tokenizer.from_file(VOCABULARY), WordTokens(VOCABULARY)


def whole_ids(text: str | None) -> list[int]:
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aBé'sİß \n\t.,;0<|>ſ中"), st.characters(codec="utf-8")), max_size=40))
def test_word_by_word_ids_are_those_of_the_whole_text(text):
    assert [ids.tolist() for ids in BY_WORD.encode(pa.array([text, None, f"a {text}"]))] == [whole_ids(t) for t in (text, None, f"a {text}")]


def test_very_long_texts_are_encoded_in_parts():
    text = "Ab, cde. " * 150_000
    (ids,) = BY_WORD.encode(pa.array([text]))
    assert ids.tolist() == whole_ids(text)


def test_checksums_of_a_known_string_and_of_any_length():
    assert crc32c([b"123456789", b"a", b""]).tolist() == [0xE3069283, 0xC1D04330, 0]
    together = crc32c([b"x" * n for n in (0, 1, 3, 4, 255, 256, 257, 1000)])
    assert together.tolist() == [int(crc32c([b"x" * n])[0]) for n in (0, 1, 3, 4, 255, 256, 257, 1000)]
    assert masked(np.array([0], np.uint32)).tolist() == [0xA282EAD8]


@pytest.mark.parametrize("lengths, most", [([700, 1300, 48] * 50, 50), ([2048] * 3, 3), ([1] * 5000, 3), ([1025] * 7, 7), ([], 0)])
def test_plan_uses_every_piece_once_and_fills_exactly(lengths, most):
    made = packing.plan(Counter(lengths), 2048)
    used = Counter()
    for sequence, times in made:
        assert sum(sequence) <= 2048
        for length in sequence:
            used[length] += times
    assert used == Counter(lengths) and sum(times for _, times in made) == most


def test_plan_of_many_lengths_wastes_next_to_nothing():
    rng = random.Random(1)
    lengths = [min(2048, int(rng.expovariate(1 / 900)) + 1) for _ in range(20_000)]
    assert sum(times for _, times in packing.plan(Counter(lengths), 2048)) <= -(-sum(lengths) // 2048) + 1


def test_packed_pieces_round_trip(odd_documents):
    pieces = packing.pieces_of(odd_documents.repartition(5), VOCABULARY, size=64)
    assert pieces.columns == ["doc_id", "spans", "piece", "start", "length", "ids"]
    rows, places = packing.pack(pieces, 64).collect(), defaultdict(list)
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        places[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append(r)
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 64
    for r in odd_documents.where("doc_id <> 3").collect():
        ids = np.frombuffer(b"".join(p.ids for p in texts[r.doc_id]), "<u4").tolist()
        assert ids == [*whole_ids(r.text), 0]


def test_pieces_without_a_valid_length_get_no_place(spark):
    rows = packing.pack(spark.createDataFrame([(None,), (0,), (65,), (64,)], "length long"), 64).collect()
    assert sorted((r.sequence_id is None, r.length or 0) for r in rows) == [(False, 64), (True, 0), (True, 0), (True, 65)]


@pytest.mark.parametrize("width", [2, 4])
def test_records_are_read_back_in_order_and_shuffled(odd_documents, tmp_path, width):
    folder = str(tmp_path / "records")
    index = records.write_records(odd_documents, VOCABULARY, folder, width=width)
    back = records.read_records(index, folder, width=width).orderBy("start").collect()
    ids = [r.doc_id for r in back]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    texts, at = defaultdict(list), 0
    for r in odd_documents.collect():
        texts[r.doc_id].append([*whole_ids(r.text), 2])
    for r in back:
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() in texts[r.doc_id]
        at += r.n_tokens
    shuffled = records.read_records(index.orderBy(F.rand(3)).limit(5), folder, width=width).collect()
    assert all(r.ids in [b.ids for b in back if b.start == r.start] for r in shuffled)


def test_a_damaged_record_is_refused():
    record = records.frame([b"some data"])[0]
    assert records.unframe([record]) == [b"some data"]
    for place in (0, 9, 14, len(record) - 1):
        with pytest.raises(ValueError):
            records.unframe([record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :]])


def test_shards_are_balanced_gapless_and_change_little(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i if i % 50 else None, f"text {i}", rng.randint(8, 5000)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size long")
    table = table.withColumn("virtual_slot", sharding.virtual_slot("doc_id", "text"))
    slot_map, version = sharding.rebalance(table, str(tmp_path), 6)
    placed = sharding.with_shards(table, slot_map).collect()
    loads, slots = Counter(), defaultdict(list)
    for r in placed:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert version == 1 and len(placed) == 4000
    assert max(loads.values()) - min(loads.values()) < 0.001 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown, version = sharding.rebalance(table, str(tmp_path), 7, version=1)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (slot_map, grown))
    used = {r.virtual_slot for r in placed}
    moved = {s for s in used if before[s] != after[s]}
    assert version == 2 and 0 < len(moved) < 0.25 * len(used)
    assert sum(after[s] == 6 for s in moved) > 0.8 * len(moved)
