"""Connected components and bounded reach against brute force."""

from __future__ import annotations

import random

from lexmesh.operators import traversal

SCHEMA = "file_name string, line_no bigint, user_id bigint, friends array<bigint>"


def graph_df(spark, rows):
    return spark.createDataFrame([("g", i, u, f) for i, (u, f) in enumerate(rows)], SCHEMA)


def brute_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, friends in rows:
        find(u)
        for f in friends:
            a, b = find(u), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in groups.values() for n in ms}


def test_components_small_cases(spark):
    rows = [(1, [2]), (3, [2]), (7, []), (9, [9]), (10, [12]), (11, [12]), (20, [5])]
    got = {r.user_id: r.component_id for r in traversal.connected_components(graph_df(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 9: 9, 10: 10, 11: 10, 12: 10, 20: 5, 5: 5}


def test_components_random_graph(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 300), [rnd.randint(0, 300) for _ in range(rnd.randint(0, 2))]) for _ in range(200)]
    # a long path, the slow case for label propagation
    rows += [(i + 1000, [i + 1001]) for i in range(60)]
    got = {r.user_id: r.component_id for r in traversal.connected_components(graph_df(spark, rows)).collect()}
    assert got == brute_components(rows)


def test_reach_counts_first_hops(spark):
    rows = [(1, [2, 3]), (2, [4]), (3, [4, 1]), (4, [5]), (5, [6]), (8, [])]
    sources = spark.createDataFrame([(1,), (8,), (99,), (6,)], "user_id bigint")
    for tile in (1024, 1):
        got = {(r.user_id, r.hops): r.users for r in traversal.reach(graph_df(spark, rows), sources, 3, tile).collect()}
        assert got == {(1, 1): 2, (1, 2): 1, (1, 3): 1}


def test_the_last_hop_is_counted_without_a_join_to_the_ids_seen(spark):
    rows = [("f", 1, 1, [2]), ("f", 2, 2, [3, 1]), ("f", 3, 3, [1, 2, 4, 4])]
    graph = spark.createDataFrame(rows, "file_name string, line_no long, user_id long, friends array<long>")
    found = traversal.reach(graph, spark.createDataFrame([(1,), (4,)], "user_id long"), 3)
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1), (1, 2, 1), (1, 3, 1)}
