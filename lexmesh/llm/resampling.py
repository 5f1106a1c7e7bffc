"""Draws the documents that are most like a target corpus.

Importance resampling: texts are bags of hashed n-grams. A bucket gains by the
log of how much more frequent it is in the target than in the corpus; a text's
weight is the sum over its n-grams. Adding Gumbel noise to the weights and
taking the highest scores draws without replacement in proportion to them.

The features of a batch come from Arrow kernels: texts are lower-cased, split and
flattened into words, the words coded by a dictionary. Pairs of a code with the
next one form n-grams, so a checksum is computed once per distinct n-gram of a
batch, not once per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage

# ASCII characters other than digits and lower-case letters
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
TEXTS_AT_ONCE = 1024


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one word, two words and so on: the bucket of each one and
    the number of its text, in the order of the texts."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)  # a break at either end leaves an empty word
    coded = words.filter(real).dictionary_encode()
    owner, next_code = owner.filter(real).to_numpy(), coded.indices.to_numpy()
    spelling = [w.encode() for w in coded.dictionary.to_pylist()]
    code = next_code
    checksums = np.array([crc32(w) for w in spelling], np.int64)
    for n in range(1, longest + 1):
        if n > 1:
            # n-grams one word longer: a shorter one with the code that follows it in the same text
            same = owner[n - 1 :] == owner[: len(owner) - n + 1]
            pairs = code[: len(same)][same].astype(np.int64) * len(spelling) + next_code[n - 1 :][same]
            distinct = pa.array(pairs).dictionary_encode()
            shorter, word = np.divmod(distinct.dictionary.to_numpy(), max(1, len(spelling)))
            checksums = np.array(
                [crc32(b" " + spelling[w], int(checksums[s])) for s, w in zip(shorter, word, strict=True)], np.int64
            )
            # places without a longer n-gram keep a code that no later step reads
            code = np.zeros(len(same), np.int64)
            code[same] = distinct.indices.to_numpy()
            yield checksums[code[same]] % buckets, owner[: len(same)][same]
        else:
            yield checksums[code] % buckets, owner


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of up to ``longest`` words all texts have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for bucket, _ in _features(batch["text"].slice(at, TEXTS_AT_ONCE), longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share of the target over that of the
    corpus, both smoothed by one n-gram per bucket, rounded down."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array(
        [math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, words, n_features, weight`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words, n, weight = (np.zeros(part.num_rows, np.int64) for _ in range(3))
                for length, (bucket, owner) in enumerate(_features(part["text"], longest, len(gain)), 1):
                    own = np.bincount(owner, minlength=part.num_rows)
                    # texts are segments of the gains; the running sum closes those without any too
                    ends = np.cumsum(own)
                    summed = np.concatenate([[0], np.cumsum(gain.take(bucket))])
                    weight += summed[ends] - summed[ends - own]
                    n += own
                    if length == 1:
                        words = own
                arrays = [part["doc_id"].cast(pa.int64()), *map(pa.array, (words, n, weight))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weights, "doc_id long, words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Of the texts with at least ``least_words`` words, ``percent`` of 100 are
    drawn, rounded down: those with the highest scores, ties to the smaller
    ``doc_id``. ``rank`` counts them from 1 and is null for all others. Noise
    depends on ``seed`` and ``doc_id`` only, so repeated rows score alike and each
    counts; null ids come before others in ties. Null and empty texts have no
    features and weight 0. Without target texts all buckets gain by the smoothing
    alone. An empty table gives an empty result; other columns are ignored.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = storage.materialize(
        weigh(docs, gain, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "resampling-scores"
    )
    # one order for all: a row's place is its place in its range and the number of rows in the ranges before
    order = [(F.col("words") < least_words).asc(), F.desc("score"), F.asc("doc_id")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = storage.materialize(placed, "resampling-order")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("words") >= least_words).alias("long"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, of which there are as many as tasks
    starts = sizes.select(F.col("part").alias("of_part"), F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("start"))
    drawn = (sizes.agg(F.sum("long")).first()[0] or 0) * percent // 100
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.join(F.broadcast(starts), part == F.col("of_part"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
