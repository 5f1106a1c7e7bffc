"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: every word and every four letters in a row
within a word (with marks at both ends), hashed into buckets. Beside a weight
per term, the model learns a short vector per term; the product of two vectors
is the weight of both terms together, such as an insult and the name of a group,
which separate weights cannot express.

Training takes a bounded sample of the labelled texts. On it, the terms whose
presence depends most on the label are chosen (chi-square), and Spark's
``FMClassifier`` fits the machine on them. Scoring reads every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh import storage

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
FEATURES = 2048
LEAST_CHI_SQUARE = 16.0
CACHED_WORDS = 200_000
_WORD = re.compile(r"\w+")


def word_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word: the word itself and its four-letter parts."""
    marked = f"<{word}>"
    parts = {marked, *(marked[i : i + 4] for i in range(len(marked) - 3))}
    return [crc32(p.encode()) % BUCKETS for p in parts]


@dataclass
class Model:
    """Weights by chosen bucket, and the base score of a text without any."""

    features: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray
    base: float

    def scorer(self) -> _Scorer:
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: Model):
        self.model, self.words = model, {}

    def _features(self, word: str) -> tuple[int, ...]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            chosen = self.model.features
            found = self.words[word] = tuple({chosen[b] for b in word_buckets(word) if b in chosen})
        return found

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        known = {f for w in set(_WORD.findall((text or "").lower())) for f in self._features(w)}
        at = np.fromiter(known, np.int64, len(known))
        n = max(1, len(at))  # a text is a vector of length 1, however many terms it has
        v = self.model.vectors[at]
        pairs = float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()) / (2 * n)
        z = self.model.base + float(self.model.weights[at].sum()) / n**0.5 + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, factors: int = 8, seed: int = 7) -> Model:
    """A model from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows with another or no label are left out. About ``sample_rows`` rows are
    used if there are more, chosen by a hash of ``doc_id``. Without rows of both
    labels, or terms that tell them apart, every text gets the smoothed share of
    label 1 as its score (0.5 without any rows).
    """
    known = labelled.where(F.col("toxic").isin(0, 1))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [str(b) for b in {b for w in set(_WORD.findall((t or "").lower())) for b in word_buckets(w)}])

    sample = storage.materialize(
        chosen.select(F.col("toxic").cast("double").alias("label"), terms("text").alias("terms")), "toxicity-sample"
    )
    n, ones = (x or 0 for x in sample.agg(F.count(F.lit(1)), F.sum("label")).first())
    base = log((ones + 1) / (n - ones + 1))
    constant = Model({}, np.zeros(0), np.zeros((0, factors)), base)
    if not 0 < ones < n:
        return constant
    with_term, both = F.col("n"), F.col("ones")
    expected = with_term * ones / n
    # with Yates's correction, so that a few chance rows don't make a rare term count
    surplus = F.greatest(F.abs(both - expected) - 0.5, F.lit(0.0))
    chi_square = surplus**2 * float(n) ** 3 / (with_term * (n - with_term) * ones * (n - ones))
    found = (
        sample.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"))
        .where(with_term < n)
        .withColumn("chi_square", chi_square)
        .where(F.col("chi_square") >= LEAST_CHI_SQUARE)
        .orderBy(F.desc("chi_square"), "term")
        .limit(FEATURES)
    )
    vocabulary = [r["term"] for r in found.collect()]
    if not vocabulary:
        return constant
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="counts", binary=True)
    unit = Normalizer(inputCol="counts", outputCol="features")
    points = storage.materialize(unit.transform(vectorizer.transform(sample)).select("label", "features"), "toxicity-points")
    machine = FMClassifier(factorSize=factors, maxIter=60, stepSize=0.1, regParam=1e-3, initStd=0.01, seed=seed).fit(
        points.coalesce(4)
    )
    return Model(
        {int(t): i for i, t in enumerate(vocabulary)},
        machine.linear.toArray(),
        machine.factors.toArray(),
        float(machine.intercept),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, the probability that its
    ``text`` is toxic.

    Only the text decides. Null and empty texts get the model's base score,
    equal texts equal scores; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield texts.map(scorer.score, na_action=None).astype("float64")

    return docs.select(F.struct("*").alias("row"), toxicity("text").alias("score"))
