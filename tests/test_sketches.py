"""Error bounds of the approximate word statistics."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir, duck_rows
from lexmesh.functions import tokens as tok
from lexmesh.operators import sketches, words
from lexmesh.plans import graph, text


def test_vocabulary_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r.tokenizer: r.distinct_words for r in text.vocabulary_size(spark, folder).collect()}
    approx = {r.tokenizer: r.distinct_words for r in text.approx_vocabulary_size(spark, folder).collect()}
    assert set(approx) == set(exact) == set(tok.RULES)
    for rule, n in exact.items():
        assert abs(approx[rule] - n) <= 0.05 * n


def _check_heavy_hitters(exact: Counter, got: dict, support: float, error: float):
    total = sum(exact.values())
    for w, c in exact.items():
        if c >= support * total:
            assert w in got, w
    for w, n in got.items():
        assert exact[w] >= (support - 2 * error) * total, w
        assert abs(n - exact[w]) <= error * total, w


def test_heavy_hitters_bounds_on_corpus(spark):
    folder = data_dir("sf0.01")
    exact = Counter({w: n for (w, n) in duck_rows(text.WORD_COUNT_WHITESPACE_SQL, folder)})
    got = {r.word: r.n for r in text.approx_top_words(spark, folder).collect()}
    assert got
    _check_heavy_hitters(exact, got, 0.005, 0.0005)
    assert all(exact[w] >= 0.004 * sum(exact.values()) for w in got)


def test_heavy_hitters_with_a_small_sketch(spark):
    # Made-up skewed lines: a few frequent words among many rare ones, spread
    # over several partitions and a sketch that tracks few of them.
    rows = []
    for i in range(3000):
        rows.append(("f", i, f"common{i % 3} rare{i} rare{i + 1} mid{i % 40}"))
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(6)
    exact = Counter(dict((r.word, r.n) for r in words.word_count(lines, tok.WHITESPACE).collect()))
    got = {r.word: r.n for r in sketches.heavy_hitters(lines, tok.WHITESPACE, support=0.06, error=0.02).collect()}
    _check_heavy_hitters(exact, got, 0.06, 0.02)
    assert {"common0", "common1", "common2"} <= set(got)


def test_candidate_counts_are_exact(spark):
    folder = data_dir("sf0.001")
    got = {r.user_id: r.candidates for r in graph.approx_friends_of_friends(spark, folder).collect()}
    exact = {u: c for (u, c) in duck_rows(graph.APPROX_FRIENDS_OF_FRIENDS_SQL, folder)}
    assert got == exact
