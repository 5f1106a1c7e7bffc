"""The operators over whole stored tables against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, rows_of
from lexmesh.llm import queries

FOLDERS = ["odd", "sf0.001"]


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rearranged_documents(spark, folder):
    expected = Counter()
    for row in _rows(folder, "documents"):
        text = row["text"] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        n, digest = len(units), _sha(f"42:{row['doc_id']}")
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
            expected[row["doc_id"], n, "plain", None, None, _sha(text), _sha(text)] += 1
            continue
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        form = "spm" if h4 % 100 < 80 else "psm"
        parts = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected[row["doc_id"], n, form, len(prefix), len(middle), _sha(parts), _sha(text)] += 1
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert rows_of(queries.rearranged_documents(spark, data_dir(folder)).select(columns)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_resampled_documents(spark, folder):
    def buckets(row: dict) -> list[int]:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), row["text"] or "")
        return [crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    docs = [(row["doc_id"], buckets(row)) for row in _rows(folder, "documents")]
    source = Counter(b for _, found in docs for b in found)
    target = Counter(b for row in _rows(folder, "benchmark") for b in buckets(row))
    all_source, all_target = source.total(), target.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((target[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_target + 10000))))

    scored = []
    for doc_id, found in docs:
        weight, h = sum(map(gain, found)), int(_sha(f"2024:{doc_id}")[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: 10 * len(able) // 100], 1)}
    found = queries.resampled_documents(spark, data_dir(folder)).select("doc_id", "n_features", "weight", "score", "rank")
    assert rows_of(found) == Counter((*r, ranks.get(r[0])) for r in scored)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_copies(spark, folder):
    copies = defaultdict(list)
    for row in _rows(folder, "documents"):
        copies[row["text"] or ""].append(row["doc_id"])
    expected = Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids), _sha(text)) for text, ids in copies.items() for doc_id in ids
    )
    found = queries.exact_copies(spark, data_dir(folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert rows_of(found) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_vectors(spark, folder):
    vectors = {}
    for row in _rows(folder, "embeddings"):
        if row["embedding"] is not None and all(x is not None and math.isfinite(x) for x in row["embedding"]):
            vectors[row["vec_id"]] = [math.floor(64 * x) for x in row["embedding"]]
    expected = Counter()
    for query_id in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query_id], v)), i) for i, v in vectors.items() if i != query_id]
        expected.update((query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1))
    found = queries.nearest_vectors(spark, data_dir(folder)).select("query_id", "rank", "vec_id", "score")
    assert rows_of(found) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_sharded_documents(spark, folder):
    found = queries.sharded_documents(spark, data_dir(folder)).collect()
    expected = {r["doc_id"]: (r["text"] or "").encode() for r in _rows(folder, "documents")}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 1, crc32(t)) for i, t in expected.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
