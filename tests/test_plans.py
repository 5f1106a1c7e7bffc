"""Physical plans: pruned scans, no row-at-a-time Python, no cartesian
products, partial top-k before the shuffle, filters reaching the scan."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from lexmesh.operators import words
from lexmesh.plans import graph, incremental, text
from lexmesh.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "fn",
    [
        text.word_count,
        text.word_count_whitespace,
        text.vocabulary_size,
        text.word_count_variant_diff,
        graph.friend_candidates,
        graph.recommend_all_users,
        graph.degree_stats,
        graph.most_listed_users,
        graph.one_way_edges,
        graph.graph_summary,
    ],
)
def test_no_python_rows_or_cartesian_products(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan


def test_word_count_reads_one_column_and_aggregates_partially(spark):
    plan = plan_of(text.word_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_count" in plan


def test_ranking_plans_partial_top_k(spark):
    plan = plan_of(graph.recommend_friends(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_top_words_is_a_bounded_top_k(spark):
    plan = plan_of(text.top_words(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_batch_range_reaches_the_scan(spark):
    lines = tables.corpus_lines(spark, data_dir("sf0.001"))
    plan = plan_of(incremental.arrived(lines, 1_753_920_000_000_000, 1_754_524_800_000_000))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at" in plan


def test_single_user_filter_precedes_the_expansion(spark):
    plan = plan_of(graph.candidates_for_user(spark, data_dir("sf0.001")))
    # the list filter sits below both generators
    gen = plan.index("Generate posexplode")
    contains = plan.index("array_contains")
    assert contains > gen


def test_pair_expansion_is_spread_and_long_lists_tiled(spark):
    from lexmesh.operators import graph as g
    from lexmesh.sources import adjacency

    rows = adjacency.graph_rows(tables.adjacency_lines(spark, data_dir("sf0.001")))
    plan = plan_of(g.pairs(rows))
    # one explicit exchange spreads the short lists, one spreads the tiles
    assert plan.count("REPARTITION_BY_NUM") == 2
    # two generators per short list; two to pair the chunks and two per tile
    assert plan.count("Generate posexplode") == 6


def test_selected_user_join_keys_on_the_chunk(spark):
    plan = plan_of(graph.candidates_for_requested_users(spark, data_dir("sf0.001")))
    assert "Generate explode(sequence(0, (chunks" in plan
    assert "[row_id#" in plan and "chunk#" in plan


def test_scan_spread_only_when_splits_are_few(spark):
    from lexmesh import storage

    parallelism = spark.sparkContext.defaultParallelism
    many = storage.fresh_dir(spark, "test-many-splits")
    # made-up lines in many files, each file large enough to be its own split
    rows = spark.range(parallelism * 20000).selectExpr("'f' AS file_name", "id AS line_no", "repeat('x', 300) AS value")
    rows.repartition(parallelism * 2).write.parquet(many)
    scan = spark.read.parquet(many)
    if scan.rdd.getNumPartitions() >= parallelism:
        assert "Exchange" not in plan_of(tables.with_min_partitions(scan))
    one = storage.fresh_dir(spark, "test-one-split")
    rows.coalesce(1).write.parquet(one)
    single = spark.read.parquet(one)
    assert single.rdd.getNumPartitions() == 1
    assert "RoundRobinPartitioning" in plan_of(tables.with_min_partitions(single))


def test_keywords_bring_counts_together_by_word_once(spark):
    plan = plan_of(text.file_keywords(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(word") == 1 and "SortMergeJoin" not in plan


def test_search_index_keeps_no_row_per_word_and_line(spark):
    plan = plan_of(words.search_index(tables.corpus_lines(spark, data_dir("sf0.001"))))
    assert "REPARTITION_BY_NUM" in plan
    assert not re.search(r"keys=\[file_name#\d+, line_no#\d+L, word#", plan)
