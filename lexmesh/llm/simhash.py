"""Near-duplicate search over SimHash fingerprints with covering hash tables.

A fingerprint has 64 bits. For radius r, bit i gets a non-zero vector of r + 1
bits, and each of the 2^(r+1) - 1 tables masks the fingerprint to the bits
whose vector has odd parity with the table's number. The vectors of at most r
differing bits cannot span all r + 1 dimensions, so some table ignores all of
them: every pair within the radius shares a key in at least one table (Pagh,
"CoveringLSH", 2016). There are no false negatives.

Equal fingerprints are merged first. Fingerprints that share a key are compared
bit by bit. That costs the square of the number of fingerprints under the key,
so keys with more than ``PAIRWISE`` of them go another exact way of linear
cost: two fingerprints within distance r always have a common point within
r / 2 (rounded up) of both, so each is listed under all points around it and
those listed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.operators import traversal

BITS = 64
PAIRWISE = 512
TEXTS_AT_ONCE = 256
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles (0 without words)."""
    words = (text or "").encode().translate(_LOWER).split()
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)] if words else [])
        n = min(len(words), 1)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        n = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    for at in range(0, n, _STEP):  # a very long text is summed in parts
        part = np.fromiter(hashes, np.uint64, min(_STEP, n - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, text_hash: Column | None = None) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row, and ``text_hash`` if given."""

    kept = ["doc_id"] if text_hash is None else ["doc_id", "text_hash"]

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprint(text, shingle_words)
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE)
                for text in batch["text"].slice(at, TEXTS_AT_ONCE).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, pa.int64())], [*kept, "fingerprint"])

    more = [] if text_hash is None else [text_hash.alias("text_hash")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more)
    return rows.mapInArrow(simhash, ", ".join(f"{c} long" for c in [*kept, "fingerprint"]))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """One mask per table; every pair of fingerprints within ``radius`` bits is
    equal under at least one of them."""
    tables = range(1, 1 << (radius + 1))
    vectors = [1 + i % len(tables) for i in range(BITS)]
    return [_signed(sum(1 << i for i, v in enumerate(vectors) if (v & t).bit_count() % 2)) for t in tables]


def _groups(prints: list[int], radius: int) -> np.ndarray:
    """For each fingerprint, the index of the first one it reaches by steps of
    at most ``radius`` bits."""
    p = np.asarray(prints, dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(p[:, None] ^ p[None, :]) <= radius
    label = np.arange(len(p))
    while True:
        lower = np.where(near, label[None, :], len(p)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links(members: DataFrame, radius: int) -> DataFrame:
    """``a, b``: from lists of fingerprints, one link from each fingerprint to
    the first of those in its list that it reaches; never all pairs."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(lists: pd.Series) -> pd.Series:
        return pd.Series([
            [(int(x[g]), int(x[i])) for i, g in enumerate(_groups(x, radius)) if g != i] for x in lists
        ])

    return members.select(F.explode(link("members")).alias("link")).select("link.*").distinct()


def _shared_keys(prints: DataFrame, radius: int) -> DataFrame:
    """``table, key, fingerprint, size``: every fingerprint under each key that it
    shares with others, and how many they are.

    Spark estimates the size of the hash tables by that of ``prints``, without the
    rows that ``posexplode`` adds, and would broadcast them; the hint makes it
    shuffle both sides, so that none has to fit in one machine's memory.
    """
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])
    tables = prints.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    sizes = tables.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return tables.join(sizes.hint("merge"), ["table", "key"])


def near_links(prints: DataFrame, radius: int, pairwise: int = PAIRWISE) -> DataFrame:
    """``a, b``: links between the distinct ``fingerprint`` values of
    ``prints`` whose connected components are those of all pairs that differ
    in at most ``radius`` bits."""
    shared = storage.materialize(_shared_keys(prints, radius), "simhash-shared")
    small = (
        shared.where(F.col("size") <= pairwise)
        .groupBy("table", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    half = (radius + 1) // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(half + 1) for bits in combinations(range(BITS), n)]
    crowded = shared.where(F.col("size") > pairwise).select("fingerprint").distinct()
    # at most len(flips) distinct fingerprints lie within half the radius of a point
    around = (
        crowded.select("fingerprint", F.explode(F.lit(flips)).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return _links(small, radius).unionByName(_links(around, radius)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, pairwise: int = PAIRWISE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, compared with
    A-Z lower-cased; a shorter text is one shingle. Two documents are linked if
    their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest ``doc_id`` a document reaches over links,
    itself included. Texts without words (also null) have fingerprint 0 and are
    linked like any other. A null ``doc_id`` has a row too but never names a
    component unless all its members are null. Repeated rows are returned as
    often as they come; an empty table gives an empty result; other columns
    are ignored.
    """
    prints = storage.materialize(fingerprints(docs, shingle_words), "simhash")
    components = _components(prints, radius, pairwise)
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(prints: DataFrame, radius: int, pairwise: int = PAIRWISE) -> DataFrame:
    """``fingerprint, root, component_id`` for each distinct fingerprint; ``root``
    is the fingerprint that stands for its component."""
    first = storage.materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = storage.materialize(near_links(first, radius, pairwise), "simhash-links")
    stars = traversal.star_components(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")))
    # component roots are fingerprints here; the smallest doc_id below each root names the component
    rooted = first.join(stars.select(F.col("hi").alias("fingerprint"), "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("fingerprint", "root", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the
    one with the smallest ``doc_id`` and, if several texts share it, the
    smallest text hash. A document is a ``doc_id`` with a text, so different
    texts under one ``doc_id`` are judged each for itself, and repeated rows stay
    or go together. A null ``doc_id`` comes after all others."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = storage.materialize(fingerprints(docs.select("doc_id", "text"), shingle_words, text_hash), "simhash")
    rooted = prints.join(_components(prints, radius).select("fingerprint", "root"), "fingerprint")
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    members = storage.materialize(rooted.select("root", document.alias("document")), "simhash-members")
    best = members.groupBy("root").agg(F.min("document").alias("best"))
    gone = members.join(best, "root").where(~F.col("document").eqNullSafe(F.col("best"))).select(
        F.col("document.doc_id").alias("gone_id"), F.col("document.text_hash").alias("gone_hash")
    )
    # the columns of docs stay in a struct, so that they may have any name
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("hash") == F.col("gone_hash"))
    return rows.join(gone, same, "left_anti").select("row.*")
