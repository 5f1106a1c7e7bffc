"""Friend recommendations: top candidates, per-user lists, reports, answers.

Ranked candidates come from :func:`lexmesh.operators.graph.rank_candidates`
(``user_id, candidate_id, mutual_count, rank``). The per-user lists gathered
here hold at most ``k`` ids whatever the size of the graph; only
:func:`explanations` gathers more, the connecting owners of each ranked pair,
which is its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh.functions import formats
from lexmesh.operators import graph as g


def _empty_ids():
    return F.array().cast("array<bigint>")


def top_lists(ranked: DataFrame) -> DataFrame:
    """``user_id, recommendations``: candidate ids in rank order, per ranked user."""
    gathered = ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id"))).alias("r"))
    return gathered.select("user_id", F.transform("r", lambda x: x["candidate_id"]).alias("recommendations"))


def recommendation_lists(ranked: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, recommendations`` for every user of ``users``; empty when none."""
    lists = top_lists(ranked)
    out = users.select("user_id").join(lists, "user_id", "left")
    return out.select("user_id", F.coalesce("recommendations", _empty_ids()).alias("recommendations"))


def report_lines(lists: DataFrame) -> DataFrame:
    """``user_id, line``: ``user<TAB>c1,c2,...``, or the bare id without candidates."""
    return lists.select("user_id", formats.recommendation_line("user_id", "recommendations").alias("line"))


def request_answers(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """``request_id, user_id, recommendations`` for distinct requests.

    ``lists`` holds ``user_id, recommendations``; a request whose user is null,
    unknown or without candidates gets an empty list.
    """
    distinct = requests.dropDuplicates(["request_id"]).select("request_id", "user_id")
    out = distinct.join(lists, "user_id", "left")
    return out.select("request_id", "user_id", F.coalesce("recommendations", _empty_ids()).alias("recommendations"))


def without_recommendations(graph: DataFrame, users: DataFrame, cands: DataFrame) -> DataFrame:
    """``user_id, reason`` for selected users with no candidate.

    ``reason`` is ``unknown`` when the id is neither a user nor an entry of any
    row, else ``no_candidates``.
    """
    missing = users.select("user_id").join(cands.select("user_id"), "user_id", "left_anti")
    known = g.nodes(graph).select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    out = missing.join(known, "user_id", "left")
    reason = F.when(F.col("known"), F.lit("no_candidates")).otherwise(F.lit("unknown"))
    return out.select("user_id", reason.alias("reason"))


def explanations(members: DataFrame, ranked: DataFrame) -> DataFrame:
    """``user_id, candidate_id, rank, via`` for ranked pairs.

    ``via`` lists, ascending and without repeats, the users of the rows that
    hold both ids at different positions. Only rows that contain a ranked user
    are joined, and the candidate side is matched on ``(row_id, id)``.
    """
    top = ranked.select("user_id", "candidate_id", "rank")
    hits = members.join(top.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi").select(
        "row_id", F.col("pos").alias("hit_pos"), F.col("id").alias("user_id"), "owner_id"
    )
    with_cand = hits.join(top, "user_id")
    other = members.select("row_id", F.col("pos").alias("cand_pos"), F.col("id").alias("candidate_id"))
    matched = with_cand.join(other, ["row_id", "candidate_id"]).where(F.col("hit_pos") != F.col("cand_pos"))
    via = matched.groupBy("user_id", "candidate_id").agg(F.array_sort(F.collect_set("owner_id")).alias("via"))
    return top.join(via, ["user_id", "candidate_id"], "left").select(
        "user_id", "candidate_id", "rank", F.coalesce("via", _empty_ids()).alias("via")
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """``user_id, added, dropped, reordered``: users whose list differs between the
    two latest ``taken_at``; without two snapshots there are no rows.

    ``added`` and ``dropped`` keep the order of the new and the old list;
    ``reordered`` tells whether ids in both lists changed places among themselves.
    """
    new_at = snapshots.agg(F.max("taken_at")).scalar()
    old_at = snapshots.where(F.col("taken_at") < new_at).agg(F.max("taken_at")).scalar()
    entry = F.struct("rank", "candidate_id")

    def ids(taken_at):
        # a set, since entries can be stored twice
        return F.sort_array(F.collect_set(F.when(F.col("taken_at") == taken_at, entry)))["candidate_id"]

    lists = (
        snapshots.withColumns({"_new": new_at, "_old": old_at})
        .where(F.col("_old").isNotNull() & (F.col("taken_at") >= F.col("_old")))
        .groupBy("user_id")
        .agg(ids(F.col("_new")).alias("new"), ids(F.col("_old")).alias("old"))
    )
    changed = lists.where(F.col("new") != F.col("old"))
    common_new = F.filter("new", lambda x: F.array_contains("old", x))
    common_old = F.filter("old", lambda x: F.array_contains("new", x))
    return changed.select(
        "user_id",
        F.array_except("new", "old").alias("added"),
        F.array_except("old", "new").alias("dropped"),
        (common_new != common_old).alias("reordered"),
    )


def backtest(graph: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, hidden_id, rank``: the last friend of every list of two or more is
    hidden, and ``rank`` is its place among the user's top ``k`` candidates from
    what remains (null if it is not among them).

    Hidden ids that a user's remaining entries still list, and users hidden from
    their own lists, are left out: neither could be recommended.
    """
    size = F.size("friends")
    hidden = graph.where(size >= 2).select("user_id", F.element_at("friends", -1).alias("hidden_id")).distinct()
    # all but the last entry, or the only one
    rest = graph.withColumn("friends", F.slice("friends", 1, F.greatest(size - 1, F.least(size, F.lit(1)))))
    listed = g.edges(rest).select("user_id", F.col("friend_id").alias("hidden_id"))
    tested = hidden.where(F.col("user_id") != F.col("hidden_id")).join(listed, ["user_id", "hidden_id"], "left_anti")
    ranked = g.rank_candidates(g.candidates(rest), k).select("user_id", F.col("candidate_id").alias("hidden_id"), "rank")
    return tested.join(ranked, ["user_id", "hidden_id"], "left")
