"""Pair expansion, candidates, ranking and reports on small made-up graphs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from lexmesh.operators import graph as g
from lexmesh.operators import recommend as rec
from lexmesh import storage
from lexmesh.sources import adjacency

SCHEMA = "file_name string, line_no bigint, value string"


def graph_of(spark, text: str):
    lines = [v for v in text.split("\n") if v != ""]
    df = spark.createDataFrame([("adj.txt", i + 1, v) for i, v in enumerate(lines)], SCHEMA)
    return adjacency.graph_rows(df)


def brute_candidates(rows):
    """Candidates by the definition, from (user, [friends]) rows."""
    mutual = Counter()
    listed = {}
    for user, friends in rows:
        listed.setdefault(user, set()).update(friends)
        for i, j in itertools.permutations(range(len(friends)), 2):
            mutual[(friends[i], friends[j])] += 1
    return {(a, b, n) for (a, b), n in mutual.items() if b not in listed.get(a, set())}


MAIN = "1\t2,3\n2\t1,3,4,10\n3\t1,2,4,9\n4\t2,3\n7\t\n9\t3\n10\t2\n"


def test_main_graph_counts(spark):
    graph = graph_of(spark, MAIN)
    assert g.edges(graph).count() == 14
    assert g.pairs(graph).count() == 28
    assert g.mutual_counts(graph).count() == 24
    assert g.candidates(graph).count() == 14


def test_main_graph_reports(spark):
    graph = graph_of(spark, MAIN)
    ranked = g.rank_candidates(g.candidates(graph), 10)
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 4, 7, 9, 10, 99)], "user_id bigint")
    lines = {r.user_id: r.line for r in rec.report_lines(rec.recommendation_lists(ranked, users)).collect()}
    assert lines == {
        1: "1\t4,9,10",
        2: "2\t9",
        3: "3\t10",
        4: "4\t1,9,10",
        7: "7",
        9: "9\t1,2,4",
        10: "10\t1,3,4",
        99: "99",
    }


CASES = [
    ("1\t2,3\n2\t1,3\n3\t1,2\n", set()),
    ("1\t2,3\n2\t3\n", {(3, 2, 1)}),
    ("1\t2,2,3\n", {(2, 2, 2), (2, 3, 2), (3, 2, 2)}),
    ("1\t2\n1\t3\n", set()),
    ("1\t2,3\n1\t2,3\n", {(2, 3, 2), (3, 2, 2)}),
    ("1\t1,2\n", {(2, 1, 1)}),
    ("1\t2,3\tx\n", {(2, 3, 1), (3, 2, 1)}),
    ("5\t1,2,9\n6\t1,9\n", {(1, 2, 1), (1, 9, 2), (2, 1, 1), (2, 9, 1), (9, 1, 2), (9, 2, 1)}),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_candidate_cases(spark, text, expected):
    graph = graph_of(spark, text)
    assert {tuple(r) for r in g.candidates(graph).collect()} == expected
    users = graph.select("user_id").union(g.edges(graph).select("friend_id")).distinct()
    assert {tuple(r) for r in g.candidates_for_users(graph, users).collect()} == expected


def test_cut_at_ten_breaks_ties_numerically(spark):
    graph = graph_of(spark, "0\t" + ",".join(str(i) for i in range(1, 14)) + "\n")
    ranked = g.rank_candidates(g.candidates(graph), 10).where(F.col("user_id") == 1)
    assert [r.candidate_id for r in ranked.orderBy("rank").collect()] == list(range(2, 12))
    one = g.rank_candidates(g.candidates_for_user(graph, 1), 10)
    assert [r.candidate_id for r in one.orderBy("rank").collect()] == list(range(2, 12))


def random_rows(seed: int, n_rows: int, max_len: int, ids: int):
    """Made-up lists with repeats, self-loops and empty lists."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        d = rnd.choice([0, 1, 2, 3, rnd.randint(0, max_len)])
        rows.append((rnd.randint(0, ids), [rnd.randint(0, ids) for _ in range(d)]))
    rows.append(rows[0])  # a repeated line
    return rows


def test_tiled_and_plain_expansion_agree_with_brute_force(spark):
    rows = random_rows(7, 60, 40, 30)
    df = spark.createDataFrame(
        [("r", i, u, f) for i, (u, f) in enumerate(rows)],
        "file_name string, line_no bigint, user_id bigint, friends array<bigint>",
    )
    expected_pairs = Counter()
    for _, friends in rows:
        for i, j in itertools.permutations(range(len(friends)), 2):
            expected_pairs[(friends[i], friends[j])] += 1
    for long_list, tile in ((4096, 1024), (5, 3), (1, 1), (10, 7)):
        assert rows_of(g.pairs(df, long_list, tile)) == expected_pairs
    assert {tuple(r) for r in g.candidates(df, 5, 3).collect()} == brute_candidates(rows)


def test_selected_users_match_full_candidates(spark):
    rows = random_rows(11, 80, 25, 40)
    df = spark.createDataFrame(
        [("r", i, u, f) for i, (u, f) in enumerate(rows)],
        "file_name string, line_no bigint, user_id bigint, friends array<bigint>",
    )
    chosen = [0, 3, 5, 17, 39, 1000]
    users = spark.createDataFrame([(u,) for u in chosen], "user_id bigint")
    full = {t for t in brute_candidates(rows) if t[0] in chosen}
    assert {tuple(r) for r in g.candidates_for_users(df, users).collect()} == full
    for tile in (3, 1):
        members = g.memberships(df, tile)
        assert {tuple(r) for r in g.candidates_for_users(df, users, members).collect()} == full
    for u in chosen:
        assert {tuple(r) for r in g.candidates_for_user(df, u).collect()} == {t for t in full if t[0] == u}


def test_mutual_counts_laws(spark):
    rows = random_rows(3, 50, 20, 25)
    # symmetric lists only: a clean graph where counts mean mutual friends
    df = spark.createDataFrame(
        [("r", i, u, f) for i, (u, f) in enumerate(rows)],
        "file_name string, line_no bigint, user_id bigint, friends array<bigint>",
    )
    counts = {(r.user_id, r.candidate_id): r.mutual_count for r in g.mutual_counts(df).collect()}
    assert all(counts[(b, a)] == n for (a, b), n in counts.items())
    assert sum(counts.values()) == sum(len(f) * (len(f) - 1) for _, f in rows)


def test_explanations_list_the_connecting_owners(spark):
    graph = graph_of(spark, "5\t1,2,9\n6\t1,9\n6\t9,1\n")
    members = g.memberships(graph)
    users = spark.createDataFrame([(1,)], "user_id bigint")
    ranked = g.rank_candidates(g.candidates_for_users(graph, users, members), 10)
    got = {(r.candidate_id, r.rank, tuple(r.via)) for r in rec.explanations(members, ranked).collect()}
    assert got == {(9, 1, (5, 6)), (2, 2, (5,))}


def test_profiles(spark):
    graph = graph_of(spark, "1\t2,2,1\n1\t\n3\t\n4\t5\n")
    stats = {r.user_id: tuple(r)[1:] for r in g.degree_stats(graph).collect()}
    assert stats == {1: (2, 3, 2, 1, 6), 3: (1, 0, 0, 0, 0), 4: (1, 1, 1, 0, 0)}
    assert {tuple(r) for r in g.one_way_edges(graph).collect()} == {(1, 2), (4, 5)}
    canon = {r.user_id: (r.degree, r.friends) for r in g.canonical_lists(graph).collect()}
    assert canon == {1: (2, [1, 2]), 3: (0, []), 4: (1, [5])}
    top = [tuple(r) for r in g.most_listed(graph, 2).collect()]
    assert top == [(1, 1, 1, 1), (2, 1, 2, 2)]


def test_wide_chunks_on_a_long_made_up_line(spark):
    # 200 entries with tile 1 exceed 64 chunks, so chunks widen to 4 entries
    rnd = random.Random(21)
    rows = [(1, [rnd.randint(0, 60) for _ in range(200)]), (2, [5, 7, 9]), (5, [1, 2])]
    df = spark.createDataFrame(
        [("w", i, u, f) for i, (u, f) in enumerate(rows)],
        "file_name string, line_no bigint, user_id bigint, friends array<bigint>",
    )
    expected_pairs = Counter()
    for _, friends in rows:
        for i, j in itertools.permutations(range(len(friends)), 2):
            expected_pairs[(friends[i], friends[j])] += 1
    assert rows_of(g.pairs(df, 10, 1)) == expected_pairs
    chosen = spark.createDataFrame([(u,) for u in (5, 7, 30, 60)], "user_id bigint")
    full = {t for t in brute_candidates(rows) if t[0] in (5, 7, 30, 60)}
    members = g.memberships(df, 1)
    assert members.agg(F.max("chunks")).first()[0] == 50
    assert {tuple(r) for r in g.candidates_for_users(df, chosen, members).collect()} == full


def test_pair_volume_without_pairs(spark):
    graph = spark.createDataFrame([("a", 1, 7, [8])], "file_name string, line_no bigint, user_id bigint, friends array<bigint>")
    assert [r.share for r in g.line_pair_volume(graph).collect()] == [0.0]


def test_connecting_lines_never_broadcasts_the_entries(spark):
    path = storage.fresh_dir(spark, "test-connecting-lines")
    rows = [("f", 1, 10, [1, 2, 2]), ("f", 2, 11, [1, 3])]
    spark.createDataFrame(rows, "file_name string, line_no long, user_id long, friends array<long>").write.parquet(path)
    asked = spark.createDataFrame([(1, 2)], "user_id long, candidate_id long")
    found = g.connecting_lines(spark.read.parquet(path), asked)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 10, "f", 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") == 4


def test_candidates_never_broadcast_the_entries(spark):
    rows = [("f", 1, 1, [2, 3]), ("f", 2, 4, [2, 3, 3])]
    graph = storage.materialize(spark.createDataFrame(rows, "file_name string, line_no long, user_id long, friends array<long>"), "test-candidates")
    found = g.candidates(graph)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(2, 3, 3), (3, 2, 3), (3, 3, 2)}
