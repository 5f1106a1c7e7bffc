"""Shortest chains of friends against a plain breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from lexmesh.operators import traversal
from lexmesh.plans import graph as plans
from lexmesh.sources import adjacency, tables

SCHEMA = "file_name string, line_no long, user_id long, friends array<long>"


def _check(found, rows, asked):
    friends = defaultdict(set)
    for user, listed in rows:
        for other in set(listed) - {user}:
            friends[user].add(other)
            friends[other].add(user)
    assert sorted((r.user_id, r.candidate_id) for r in found) == sorted({p for p in asked if None not in p})
    steps = {}
    for start in {r.user_id for r in found}:
        steps[start], ring = {start: 0}, [start]
        while ring:
            ring = _wider(ring, friends, steps[start])
    for r in found:
        assert r.hops == steps[r.user_id].get(r.candidate_id)
        if r.hops is None:
            assert r.chain is None
        else:
            assert (r.chain[0], r.chain[-1], len(set(r.chain))) == (r.user_id, r.candidate_id, r.hops + 1)
            assert all(b in friends[a] for a, b in zip(r.chain, r.chain[1:]))


def _wider(ring, friends, steps):
    found = []
    for x in ring:
        for y in friends[x]:
            if y not in steps:
                steps[y] = steps[x] + 1
                found.append(y)
    return found


@pytest.mark.parametrize("tile", [2, 256])
def test_small_graph(spark, tile):
    rng = random.Random(3)
    rows = [(i, [i + 1]) for i in range(6)]  # a long chain
    rows += [(rng.randrange(20, 60), [rng.randrange(20, 60)]) for _ in range(45)]
    rows += [(x, [99]) for x in range(20, 40)] + [(70, [70]), (71, [])]
    ids = [*range(7), *range(20, 60), 70, 71, 99, 1234]
    asked = [(rng.choice(ids), rng.choice(ids)) for _ in range(80)] + [(0, 6), (6, 0), (1234, 1234), (3, None), (0, 6)]
    graph = spark.createDataFrame([("f", n, *r) for n, r in enumerate(rows)], SCHEMA)
    found = traversal.shortest_chains(graph, spark.createDataFrame(asked, "user_id long, candidate_id long"), tile)
    _check(found.collect(), rows, asked)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, folder):
    rows = adjacency.graph_rows(tables.adjacency_lines(spark, data_dir(folder))).select("user_id", "friends").collect()
    asked = tables.recommendation_questions(spark, data_dir(folder)).select("user_id", "candidate_id").collect()
    _check(plans.friend_chain_of_pair(spark, data_dir(folder)).collect(), [tuple(r) for r in rows], [tuple(p) for p in asked])


def test_near_pairs_are_found_without_listing_a_celebritys_friends(spark, monkeypatch):
    monkeypatch.setattr(traversal, "_next_ring", None)  # would list them for everyone who knows the celebrity
    rows = [(0, list(range(1, 50))), (1, [60]), (2, [61]), (61, [62])]
    asked = [(1, 0), (3, 4), (4, 60), (60, 4), (62, 0), (5, 5)]
    graph = spark.createDataFrame([("f", n, *r) for n, r in enumerate(rows)], SCHEMA)
    found = traversal.shortest_chains(graph, spark.createDataFrame(asked, "user_id long, candidate_id long"))
    _check(found.collect(), rows, asked)
