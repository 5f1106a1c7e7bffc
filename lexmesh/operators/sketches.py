"""Approximate counting with bounded error.

* Distinct counts use Spark's HyperLogLog++ aggregate
  (``approx_count_distinct``): sketches merge in the partial aggregate, so the
  shuffle carries one small sketch per group and task instead of the values.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which
  also merges in the partial aggregate. Estimates may lie above or below the
  exact count by a small share of all tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh.functions import tokens as tok
from lexmesh.operators import words

# 1% relative standard deviation keeps a 5% error bound at five sigma. There
# are only three groups, so the larger sketch costs nothing.
DEFAULT_RSD = 0.01


def approx_vocabulary_size(lines: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """``tokenizer, distinct_words`` estimated per tokenization rule."""
    sizes = words.tagged_tokens(lines).groupBy("tokenizer")
    return words.for_every_rule(sizes.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def heavy_hitters(lines: DataFrame, rule: str = tok.WHITESPACE, support: float = 0.005, error: float = 0.0005) -> DataFrame:
    """``word, n``: words making up at least ``support`` of all tokens.

    Guarantees, with ``N`` tokens and exact count ``c(w)``: every word with
    ``c(w) >= support * N`` is reported; no word with
    ``c(w) < (support - 2 * error) * N`` is; each ``n`` is within ``error * N`` of
    ``c(w)``. A sketch that tracks ``m`` items errs by less than ``3.5 / m`` of all
    tokens, which sets its size.
    """
    tracked = max(math.ceil(3.5 / error), math.ceil(2 / (support - error)))
    most = math.ceil(1 / (support - 2 * error)) + 1
    found = words.tokenize(lines, rule, keep=()).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("tokens")
    )
    top = found.select(F.explode("top").alias("top"), "tokens")
    return top.where(F.col("top.count") >= (support - error) * F.col("tokens")).select(
        F.col("top.item").alias("word"), F.col("top.count").cast("double").alias("n")
    )


def candidate_counts(cands: DataFrame) -> DataFrame:
    """``user_id, candidates``: distinct candidates per user, as a double.

    Candidate pairs are already distinct once the exclusion anti-join has run
    on the aggregated pairs, so an exact count is both cheaper than a
    per-user sketch (8 bytes per group instead of a register array) and free
    of estimation error.
    """
    return cands.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("candidates"))
