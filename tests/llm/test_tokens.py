"""Token ids, packing and entropy-coded files: exact round trips."""

from __future__ import annotations

import os
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexmesh import storage
from lexmesh.llm import packing, token_files, token_ids

# Made-up texts with everything at which a tokenizer may cut.
ODD = ["", None, "Don't  stop!\n\nIt's 3rd, they'll 'tis x'll", " lead", "tail \n", "<|endoftext|> a", "Ελλάς é e\u0301 İx", "中文 text", "a\u00a0 b\x0bc", "x" * 5000]
SCHEMA = "doc_id long, text string, ids string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_tokenizers_own_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_PIECES", 20)
    encoder = token_ids.TokenIds(token_ids.read_tokenizer(path(name)))

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(st.sampled_from("aBé'st .,\n\t-3(İß\u0301\u00a0"), max_size=30), min_size=1, max_size=4))
    def check(texts):
        assert [x.tolist() for x in encoder.encode(pa.array(texts))] == plain_ids(name, texts)

    check()
    assert [x.tolist() for x in encoder.encode(pa.array(ODD))] == plain_ids(name, ODD)


def test_packing(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(100 + i, "word " * (i % 90), None) for i in range(400)] + [(None, "a b", None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = packing.pack(docs, path("word_bpe_49k.json"), 128).collect()
    ids = dict(zip([r[0] for r in rows], plain_ids("word_bpe_49k.json", [r[1] for r in rows]), strict=True))
    expected = Counter()
    for doc_id, *_ in rows:
        for piece, at in enumerate(range(0, len(ids[doc_id]), 128)):
            part = ids[doc_id][at : at + 128]
            expected[doc_id, piece, at, len(part), crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128
    assert len(ends) <= -(-sum(ends.values()) // 128) + 1
    assert packing.pack(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_sequences_follow_the_stored_order(spark):
    rows = [(i * 7919 % 5000, "word " * (i * 31 % 90), None) for i in range(5000)] + [(None, "a b", None), (3, None, None), (3, None, None)]
    docs = storage.materialize(spark.createDataFrame(rows, SCHEMA).coalesce(3), "test-order")
    stored = {r.doc_id: at for at, r in enumerate(docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect())}
    found = packing.pack_in_order(docs, path("word_bpe_49k.json"), 128, 64).collect()
    whole = packing.pack(docs, path("word_bpe_49k.json"), 128).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(tuple(r)[:5] for r in whole)
    ends, places = Counter(), {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        places.setdefault(r.sequence_id, []).append(stored[r.doc_id])
    assert max(ends.values()) <= 128
    assert sorted(ends) == list(range(len(ends)))
    assert len(ends) <= 1.03 * sum(ends.values()) / 128
    # no document is further from its place than a stretch and a block
    done = 0
    for number in sorted(places):
        assert all(abs(at - done) < 600 for at in places[number] if at not in (stored[3], stored[None]))
        done += len(places[number])
    unstored = spark.createDataFrame(rows[:50], SCHEMA)
    assert packing.pack_in_order(unstored, path("word_bpe_49k.json")).count() == 50
    assert packing.pack_in_order(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_smallest_document_gives_way_to_two_that_fit_better():
    # greedy takes 7 and 2; replacing the 2 by two documents fills the sequence
    plan = packing.plan_sequences({7: 1, 2: 1, 1: 0}, 10)
    assert plan == [(Counter({7: 1, 2: 1}), 1)]
    plan = packing.plan_sequences({60: 1, 30: 1, 20: 2}, 100)
    assert plan[0] == (Counter({60: 1, 20: 2}), 1)


def test_files_hold_the_ids_in_order(spark):
    rows = [(50 - i, t, "x") for i, t in enumerate(ODD)] + [(None, "n", None), (3, "twice", "y"), (3, "twice", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = token_files.round_trip(docs, path("byte_bpe_50k.json")).orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    expected = plain_ids("byte_bpe_50k.json", [r[1] for r in ordered])
    assert [r.doc_id for r in found] == [r[0] for r in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert token_files.round_trip(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_any_checkpoint_decodes_alone_and_damage_is_noticed():
    ids = (np.random.default_rng(1).zipf(1.4, 600_000) % 900).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=1000)))
    block = coder.encode(ids)
    step = token_files.LANES * token_files.CHECKPOINT_STEPS
    for k in reversed(range(len(block["checksums"]))):
        assert np.array_equal(coder.decode(block, len(ids), k), ids[k * step : (k + 1) * step])
    # deliberately corrupted for the test
    broken = block | {"words": bytes([block["words"][0] ^ 1]) + block["words"][1:]}
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(broken, len(ids), 0)
