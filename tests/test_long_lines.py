"""Friend-graph queries over a table with a broken line of many thousand entries."""

from __future__ import annotations

import pytest

from conftest import rows_of
from lexmesh import storage
from lexmesh.plans import graph

# Made-up friend lists; the broken line ends in a comma.
LINES = ["924\t1,2,3", "1\t924,2", "2\t924,1,4", "3\t924", "4\t2,5", "5\t4,6"]
SHORT, LONG = 2, 20_000


@pytest.fixture(scope="module")
def folders(spark):
    """Two data folders that differ only in the length of the broken line."""
    found = []
    for entries in (SHORT, LONG):
        folder = storage.fresh_dir(spark, "test-long-lines")
        lines = [*LINES, "7\t" + "8," * entries]
        rows = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines, 1)], "file_name string, line_no long, value string")
        rows.selectExpr("*", "timestamp'2026-09-01' AS ingested_at").write.parquet(f"{folder}/adjacency_lines.parquet")
        users = spark.createDataFrame([(1, 924), (2, 3), (3, 77)], "request_id long, user_id long")
        users.selectExpr("*", "timestamp'2026-09-02' AS requested_at").write.parquet(f"{folder}/recommendation_requests.parquet")
        pairs = spark.createDataFrame([(1, 2), (3, 5)], "user_id long, candidate_id long")
        pairs.write.parquet(f"{folder}/recommendation_questions.parquet")
        found.append(folder)
    return found


@pytest.mark.parametrize(
    "query",
    [
        graph.adjacency_canonical,
        graph.adjacency_scan,
        graph.adjacency_quarantine,
        graph.candidates_for_requested_users,
        graph.connected_components,
        graph.approx_friends_of_friends,
        graph.candidates_for_user,
        graph.degree_stats,
        graph.friend_candidates,
        graph.friend_edges,
        graph.friend_pairs,
        graph.friend_chain_of_pair,
        graph.graph_summary,
        graph.friend_reach,
        graph.most_listed_users,
        graph.mutual_friends_of_pair,
        graph.mutual_friend_counts,
        graph.one_way_edges,
        graph.pair_volume_by_line,
        graph.recommend_all_users,
        graph.recommend_for_user,
    ],
)
def test_length_of_a_broken_line_changes_nothing(spark, folders, query):
    short, long = (rows_of(query(spark, folder).drop("value")) for folder in folders)
    assert short and short == long
