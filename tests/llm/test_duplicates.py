"""Exact copies and near-duplicates against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm import exact_dedup, simhash

# Made-up rows: repeated rows, a null id, null and empty texts, and a column
# whose name an operator also uses.
SCHEMA = "doc_id long, text string, kept string"
ROWS = [
    (1, "one two", "a"), (2, "one two", "b"), (3, "One two", None), (4, None, "c"), (5, "", "d"), (6, " one two", "e"),
    (7, "one two", "f"), (7, "one two", "f"), (None, "alone", "g"), (None, "one two", "h"), (8, "x y " * 30_000, "i"),
]


@pytest.mark.parametrize("heavy_share", [0.0, 0.3, 1.0])
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_copies(spark, keep, best, heavy_share):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.mark_copies(docs, keep, heavy_share=heavy_share).collect()
    assert len(found) == len(ROWS)
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    for r in found:
        ids = groups[r.row.text or ""]
        assert r.group_size == len(ids)
        assert r.keep_id == best((i for i in ids if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    kept = [r.row.text or "" for r in found if r.kept]
    assert sorted(kept) == sorted(groups)


def test_drop_copies_keeps_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = exact_dedup.drop_copies(docs)
    assert out.schema == docs.schema
    assert out.count() == 6
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_content_sort_needs_one_exchange_of_texts(spark):
    plan = exact_dedup.drop_copies(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
    assert "Python" not in plan


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "A b\tc d e\x0bf É g"
    words = ["a", "b", "c", "d", "e", "f", "É", "g"]
    shingles = [" ".join(words[i : i + 4]) for i in range(5)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % 2**64 == expected
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_masks_cover_every_pair_within_the_radius(radius):
    masks = [m % 2**64 for m in simhash.covering_masks(radius)]
    rng = random.Random(5)
    for _ in range(5000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(m & changed == 0 for m in masks)


@pytest.mark.parametrize("pairwise", [2, 512])
def test_links_have_the_components_of_all_close_pairs(spark, pairwise):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:8]:  # chains of close fingerprints around some of them
        for _ in range(12):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]

    def components(links):
        root = {p: p for p in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in signed}

    close = [(signed[i], signed[j]) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, pairwise).collect()
    assert components(found) == components(close)


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "a"), (3, base.upper(), "b"), (9, base + " end", "c"), (4, None, "d"), (2, " ", "e"), (7, "far away", "f"), (7, "far away", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (3, 3), (4, 2), (5, 3), (7, 7), (7, 7), (9, 3)]
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_each_of_texts_that_share_a_doc_id(spark):
    base = " ".join(f"w{i}" for i in range(400))
    # made-up rows: 5 has a near-duplicate of 3 and a text of its own, 8 and null have two near-duplicates each
    other, third = base.replace("w", "x"), base.replace("w", "y")
    rows = [(3, base), (5, base + " end"), (5, "far away"), (8, other), (8, other + " end"), (None, third), (None, third + " end"), (None, base)]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text.split()[0]) for r in kept) == [("3", "w0"), ("5", "far"), ("8", "x0"), ("None", "y0")]


def test_groups_follow_chains():
    chain = [0b0, 0b1111, 0b11111111, 1 << 40 | 0xFFFFF << 20]
    assert np.array_equal(simhash._groups(chain, 4), [0, 0, 0, 3])


def test_near_duplicates_with_any_column_names(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text, 1, "a", "b"), (2, text + " end", 1, "a", "b"), (3, "something else", 2, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id long, gone_hash string, row string")
    assert sorted(map(tuple, simhash.keep_one_each(docs).collect())) == [rows[0], rows[2]]


def test_hash_tables_are_not_broadcast(spark):
    path = storage.fresh_dir(spark, "test-fingerprints")
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    plan = simhash._shared_keys(spark.read.parquet(path), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
