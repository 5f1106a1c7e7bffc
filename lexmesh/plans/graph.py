"""Friend-graph and recommendation jobs over ``adjacency_lines`` and
``recommendation_requests``.

Each function takes a session and the folder that holds the tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare each job with its
statement.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.functions import formats
from lexmesh.operators import graph as g
from lexmesh.operators import recommend as rec
from lexmesh.operators import cohesion, sketches, traversal
from lexmesh.operators import influence as inf
from lexmesh.sources import adjacency, requests, tables, textfiles

# The user of the single-user queries, and the length of every top list.
FOCUS_USER = 924
TOP_K = 10
MOST_LISTED = 100
REACH_HOPS = 3

# --- shared SQL -------------------------------------------------------------

_VALID_SQL = r"""
valid AS (
  SELECT row_number() OVER () AS rid, file_name, line_no, user_id, friends FROM (
    SELECT file_name, line_no,
      TRY_CAST(split_part(value, chr(9), 1) AS BIGINT) AS user_id,
      CASE WHEN split_part(value, chr(9), 2) = '' THEN []::BIGINT[]
           ELSE list_transform(string_split(split_part(value, chr(9), 2), ','), lambda x: TRY_CAST(x AS BIGINT))
      END AS friends
    FROM adjacency_lines
    WHERE regexp_full_match(value, '(?s)[0-9]+\t([0-9]+(,[0-9]+)*)?(\t.*)?'))
  WHERE user_id IS NOT NULL AND NOT list_contains(list_transform(friends, lambda x: x IS NULL), true))
"""
_CANDIDATES_SQL = r"""
edges AS (SELECT user_id, unnest(friends) AS friend_id FROM valid),
members AS (SELECT rid, user_id AS owner_id, unnest(friends) AS id, generate_subscripts(friends, 1) AS pos FROM valid),
pairs AS (
  SELECT a.id AS user_id, b.id AS candidate_id, a.owner_id AS via
  FROM members a JOIN members b ON a.rid = b.rid AND a.pos <> b.pos),
mutual AS (SELECT user_id, candidate_id, count(*) AS mutual_count FROM pairs GROUP BY 1, 2),
cands AS (
  SELECT * FROM mutual m WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.user_id = m.user_id AND e.friend_id = m.candidate_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank FROM cands),
requested AS (SELECT DISTINCT user_id FROM recommendation_requests WHERE user_id IS NOT NULL),
lists AS (
  SELECT u.user_id, coalesce(list(r.candidate_id ORDER BY r.rank) FILTER (WHERE r.candidate_id IS NOT NULL),
                             []::BIGINT[]) AS recommendations
  FROM requested u LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rank <= 10
  GROUP BY u.user_id)
"""


def graph_sql(body: str) -> str:
    """DuckDB statement: the shared graph CTEs followed by ``body``."""
    return f"WITH {_VALID_SQL.strip()},\n{_CANDIDATES_SQL.strip()}\n{body.strip()}\n"


def hidden_friends_sql(body: str) -> str:
    """Like :func:`graph_sql`, with the last of two or more friends of each line
    hidden; ``whole`` has the full lists."""
    return f"""WITH whole AS (WITH {_VALID_SQL.strip()} SELECT * FROM valid),
valid AS (
  SELECT rid, file_name, line_no, user_id, friends[1:greatest(len(friends) - 1, least(len(friends), 1))] AS friends
  FROM whole),
{_CANDIDATES_SQL.strip()}
{body.strip()}
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.adjacency_lines(spark, data_dir)


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency.graph_rows(_lines(spark, data_dir))


def _requested(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_users(tables.recommendation_requests(spark, data_dir))


# --- loading ----------------------------------------------------------------

ADJACENCY_SCAN_SQL = graph_sql("SELECT file_name, line_no, user_id, friends FROM valid")


def adjacency_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, user_id, friends``: one row per valid line.

    The malformed lines are set aside first, with their reasons, in a
    quarantine table below the shared folder.
    """
    lines = _lines(spark, data_dir)
    adjacency.write_quarantine(lines, storage.fresh_dir(spark, "adjacency-quarantine"))
    return adjacency.graph_rows(lines)


ADJACENCY_QUARANTINE_SQL = r"""
WITH parts AS (
  SELECT file_name, line_no, value,
         split_part(value, chr(9), 1) AS u,
         split_part(value, chr(9), 2) AS l
  FROM adjacency_lines)
SELECT file_name, line_no, value, reason FROM (
  SELECT *, CASE
    WHEN value = '' THEN 'blank'
    WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
    WHEN NOT regexp_full_match(u, '[0-9]+') THEN 'bad_user'
    WHEN l <> '' AND NOT regexp_full_match(l, '[0-9]+(,[0-9]+)*') THEN 'bad_list'
    WHEN TRY_CAST(u AS BIGINT) IS NULL
      OR (l <> '' AND list_contains(list_transform(string_split(l, ','), lambda x: TRY_CAST(x AS BIGINT) IS NULL), true))
      THEN 'overflow'
  END AS reason FROM parts)
WHERE reason IS NOT NULL
"""


def adjacency_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, value, reason``: every malformed line and the first
    rule it breaks, written to a quarantine table and read back."""
    return adjacency.write_quarantine(_lines(spark, data_dir), storage.fresh_dir(spark, "adjacency-quarantine"))


ADJACENCY_CANONICAL_SQL = graph_sql("""
SELECT user_id, len(friends) AS degree, friends,
       CAST(user_id AS VARCHAR) || chr(9) || array_to_string(friends, ',') AS line
FROM (
  SELECT user_id, coalesce(list_sort(list_distinct(flatten(list(friends)))), []::BIGINT[]) AS friends
  FROM valid GROUP BY user_id)
""")


def adjacency_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, degree, friends, line``: one merged, sorted, repeat-free list per
    user. The lines are written as text files, ordered by user id; the result
    is read back from them."""
    canon = g.canonical_lists(_graph(spark, data_dir))
    lines = canon.select("user_id", formats.adjacency_line("user_id", "friends").alias("line"))
    path = storage.fresh_dir(spark, "adjacency-canonical")
    textfiles.write_lines(lines.orderBy("user_id"), path)
    back = textfiles.read_lines(spark, path, line_sep="\n")
    friends_text = F.substring_index("value", "\t", -1)
    friends = F.when(friends_text == "", F.array().cast("array<bigint>")).otherwise(
        F.split(friends_text, ",").cast("array<bigint>")
    )
    return back.select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("user_id"),
        F.size(friends).cast("bigint").alias("degree"),
        friends.alias("friends"),
        F.col("value").alias("line"),
    )


# --- edges, pairs, counts ---------------------------------------------------

FRIEND_EDGES_SQL = graph_sql("SELECT user_id, friend_id FROM edges")
FRIEND_PAIRS_SQL = graph_sql("SELECT user_id, candidate_id FROM pairs")
MUTUAL_FRIEND_COUNTS_SQL = graph_sql("SELECT user_id, candidate_id, mutual_count FROM mutual")
FRIEND_CANDIDATES_SQL = graph_sql("SELECT user_id, candidate_id, mutual_count FROM cands")


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, friend_id``: one directed edge per list entry."""
    return g.edges(_graph(spark, data_dir))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id``: all ordered pairs of positions of each list."""
    return g.pairs(_graph(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for every co-listed pair."""
    return g.mutual_counts(_graph(spark, data_dir))


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` of non-friends with mutual friends."""
    return g.candidates(_graph(spark, data_dir))


CANDIDATES_FOR_USER_SQL = graph_sql(f"SELECT user_id, candidate_id, mutual_count FROM cands WHERE user_id = {FOCUS_USER}")


def candidates_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of user 924 with their mutual-friend counts."""
    return g.candidates_for_user(_graph(spark, data_dir), FOCUS_USER)


RECOMMEND_FOR_USER_SQL = graph_sql(
    f"SELECT user_id, candidate_id, rank FROM ranked WHERE user_id = {FOCUS_USER} AND rank <= {TOP_K} ORDER BY rank"
)


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, rank``: user 924's best ten, in rank order."""
    ranked = g.rank_candidates(g.candidates_for_user(_graph(spark, data_dir), FOCUS_USER), TOP_K)
    return ranked.select("user_id", "candidate_id", "rank").orderBy("rank")


# --- requested users --------------------------------------------------------

CANDIDATES_FOR_REQUESTED_USERS_SQL = graph_sql(
    "SELECT user_id, candidate_id, mutual_count FROM cands WHERE user_id IN (SELECT user_id FROM requested)"
)
RECOMMEND_FRIENDS_SQL = graph_sql(
    f"SELECT user_id, candidate_id, mutual_count, rank FROM ranked "
    f"WHERE rank <= {TOP_K} AND user_id IN (SELECT user_id FROM requested)"
)
RECOMMENDATION_LISTS_SQL = graph_sql("SELECT user_id, recommendations FROM lists")
RECOMMENDATION_REPORT_SQL = graph_sql("""
SELECT user_id, CASE WHEN len(recommendations) = 0 THEN CAST(user_id AS VARCHAR)
  ELSE CAST(user_id AS VARCHAR) || chr(9) || array_to_string(recommendations, ',') END AS line
FROM lists
""")


class _Requested(NamedTuple):
    graph: DataFrame
    users: DataFrame
    members: DataFrame
    candidates: DataFrame


def _requested_candidates(spark: SparkSession, data_dir: str) -> _Requested:
    graph = _graph(spark, data_dir)
    users = _requested(spark, data_dir)
    members = g.memberships(graph)
    return _Requested(graph, users, members, g.candidates_for_users(graph, users, members))


def candidates_for_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for requested users, before any cut."""
    return _requested_candidates(spark, data_dir).candidates


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, mutual_count, rank``: top ten of each requested user.

    Only the requested users' list positions drive the pair expansion, and
    every list of the graph still counts; see
    :func:`lexmesh.operators.graph.candidates_for_users`.
    """
    return g.rank_candidates(candidates_for_requested_users(spark, data_dir), TOP_K)


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, recommendations``: ordered top-ten ids for every requested user."""
    users = _requested(spark, data_dir)
    return rec.recommendation_lists(recommend_friends(spark, data_dir), users)


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, line``: ``user<TAB>c1,...`` per requested user, written as text
    ordered by user id and read back."""
    lines = rec.report_lines(recommendation_lists(spark, data_dir))
    path = storage.fresh_dir(spark, "recommendation-report")
    textfiles.write_lines(lines.orderBy("user_id"), path)
    back = textfiles.read_lines(spark, path, line_sep="\n")
    return back.select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("user_id"), F.col("value").alias("line")
    )


RECOMMEND_ALL_USERS_SQL = graph_sql(f"SELECT user_id, candidate_id, mutual_count, rank FROM ranked WHERE rank <= {TOP_K}")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten of every user with a candidate, written as a Parquet table and read back."""
    ranked = g.rank_candidates(g.candidates(_graph(spark, data_dir)), TOP_K)
    path = storage.fresh_dir(spark, "recommend-all-users")
    ranked.write.parquet(path)
    return spark.read.parquet(path)


REQUESTS_WITHOUT_RECOMMENDATIONS_SQL = graph_sql("""
SELECT u.user_id, CASE WHEN u.user_id IN (SELECT user_id FROM valid UNION SELECT friend_id FROM edges)
                       THEN 'no_candidates' ELSE 'unknown' END AS reason
FROM requested u WHERE u.user_id NOT IN (SELECT user_id FROM cands)
""")


def requests_without_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, reason``: requested users with no candidate, ``unknown`` or
    ``no_candidates``."""
    req = _requested_candidates(spark, data_dir)
    return rec.without_recommendations(req.graph, req.users, req.candidates)


REQUEST_ANSWERS_SQL = graph_sql("""
SELECT r.request_id, r.user_id, coalesce(l.recommendations, []::BIGINT[]) AS recommendations
FROM (SELECT DISTINCT request_id, user_id FROM recommendation_requests) r
LEFT JOIN lists l ON l.user_id = r.user_id
""")


def request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, user_id, recommendations`` for each distinct request."""
    reqs = tables.recommendation_requests(spark, data_dir)
    return rec.request_answers(reqs, recommendation_lists(spark, data_dir))


RECOMMENDATION_EXPLANATIONS_SQL = graph_sql(f"""
SELECT r.user_id, r.candidate_id, r.rank, list_sort(list_distinct(list(p.via))) AS via
FROM ranked r JOIN pairs p ON p.user_id = r.user_id AND p.candidate_id = r.candidate_id
WHERE r.rank <= {TOP_K} AND r.user_id IN (SELECT user_id FROM requested)
GROUP BY r.user_id, r.candidate_id, r.rank
""")


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, rank, via``: the list owners that connect each
    requested user to each of their top-ten candidates."""
    req = _requested_candidates(spark, data_dir)
    return rec.explanations(req.members, g.rank_candidates(req.candidates, TOP_K))


# --- profiles and audits ----------------------------------------------------

DEGREE_STATS_SQL = graph_sql("""
SELECT user_id, count(*) AS lines, sum(len(friends)) AS entries,
  (SELECT count(DISTINCT e.friend_id) FROM edges e WHERE e.user_id = v.user_id) AS distinct_friends,
  sum(len(list_filter(friends, lambda x: x = user_id))) AS self_entries,
  sum(len(friends) * (len(friends) - 1)) AS pair_rows
FROM valid v GROUP BY user_id
""")


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lines, entries, distinct friends, self entries, pair rows."""
    return g.degree_stats(_graph(spark, data_dir))


ONE_WAY_EDGES_SQL = graph_sql("""
SELECT DISTINCT user_id, friend_id FROM edges e
WHERE user_id <> friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
""")


def one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, friend_id``: listings whose reverse is not listed."""
    return g.one_way_edges(_graph(spark, data_dir))


MOST_LISTED_USERS_SQL = graph_sql(f"""
SELECT id AS user_id, count(DISTINCT rid) AS lists, count(*) AS entries,
       row_number() OVER (ORDER BY count(DISTINCT rid) DESC, id) AS rank
FROM members GROUP BY id QUALIFY rank <= {MOST_LISTED}
""")


def most_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, lists, entries, rank``: the hundred ids in the most lists."""
    return g.most_listed(_graph(spark, data_dir), MOST_LISTED)


PAIR_VOLUME_BY_LINE_SQL = graph_sql(f"""
SELECT file_name, line_no, user_id, len(friends) AS entries,
       len(friends) * (len(friends) - 1) AS pair_rows,
       CAST(len(friends) * (len(friends) - 1) AS DOUBLE)
         / CAST(sum(len(friends) * (len(friends) - 1)) OVER () AS DOUBLE) AS share,
       row_number() OVER (ORDER BY len(friends) * (len(friends) - 1) DESC, file_name, line_no) AS rank
FROM valid QUALIFY rank <= {MOST_LISTED}
""")


def pair_volume_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred lines that expand into the most pairs, with their share."""
    return g.line_pair_volume(_graph(spark, data_dir), MOST_LISTED)


GRAPH_SUMMARY_SQL = graph_sql("""
SELECT (SELECT count(*) FROM valid) AS valid_lines,
       (SELECT count(*) FROM adjacency_lines) - (SELECT count(*) FROM valid) AS malformed_lines,
       (SELECT count(DISTINCT user_id) FROM valid) AS users,
       (SELECT count(*) FROM (SELECT user_id FROM valid UNION SELECT friend_id FROM edges)) AS ids,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, friend_id FROM edges)) AS distinct_edges,
       (SELECT coalesce(sum(len(friends) * (len(friends) - 1)), 0) FROM valid) AS pair_rows,
       (SELECT coalesce(max(len(friends)), 0) FROM valid) AS longest_list
""")


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: valid and malformed lines, users, ids, edges, pair volume, longest list."""
    return g.summary(adjacency.classify(_lines(spark, data_dir)))


# --- traversals and estimates -----------------------------------------------

CONNECTED_COMPONENTS_SQL = graph_sql("""
, links AS (SELECT user_id AS a, friend_id AS b FROM edges UNION SELECT friend_id, user_id FROM edges),
nodes AS (SELECT user_id AS id FROM valid UNION SELECT friend_id FROM edges),
reach AS (SELECT id, id AS r FROM nodes UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.r)
SELECT id AS user_id, min(r) AS component_id FROM reach GROUP BY id
""").replace("WITH ", "WITH RECURSIVE ", 1)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, component_id``: smallest id of each node's undirected component."""
    return traversal.connected_components(_graph(spark, data_dir))


FRIEND_REACH_SQL = graph_sql(f"""
, links AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM edges),
walk AS (
  SELECT user_id AS s, user_id AS x, 0 AS d FROM requested
  UNION SELECT w.s, l.b, w.d + 1 FROM walk w JOIN links l ON l.a = w.x WHERE w.d < {REACH_HOPS}),
dist AS (SELECT s, x, min(d) AS d FROM walk GROUP BY s, x)
SELECT s AS user_id, d AS hops, count(*) AS users FROM dist WHERE d > 0 GROUP BY s, d
""").replace("WITH ", "WITH RECURSIVE ", 1)


def friend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, hops, users``: ids at exactly 1, 2 and 3 hops from each requested user."""
    return traversal.reach(_graph(spark, data_dir), _requested(spark, data_dir), REACH_HOPS)


APPROX_FRIENDS_OF_FRIENDS_SQL = graph_sql(
    "SELECT user_id, CAST(count(*) AS DOUBLE) AS candidates FROM cands GROUP BY user_id"
)


def approx_friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidates``: distinct candidates per user (no estimation error,
    so within any stated bound)."""
    return sketches.candidate_counts(g.candidates(_graph(spark, data_dir)))


MUTUAL_FRIENDS_OF_PAIR_SQL = graph_sql("""
SELECT a.id AS user_id, b.id AS candidate_id, a.owner_id AS friend_id, v.file_name, v.line_no, count(*) AS n
FROM (SELECT DISTINCT user_id, candidate_id FROM recommendation_questions WHERE candidate_id IS NOT NULL) q
JOIN members a ON a.id = q.user_id
JOIN members b ON b.id = q.candidate_id AND a.rid = b.rid AND a.pos <> b.pos
JOIN valid v ON v.rid = a.rid
GROUP BY ALL
""")


def mutual_friends_of_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, friend_id, file_name, line_no, n``: the mutual
    friends of every pair that was asked about, and the lines that show them."""
    rows = adjacency.graph_rows(tables.adjacency_lines(spark, data_dir))
    return g.connecting_lines(rows, tables.recommendation_questions(spark, data_dir))


RECOMMENDATION_CHANGES_SQL = """
WITH nights AS (SELECT DISTINCT taken_at FROM recommendation_snapshots ORDER BY taken_at DESC LIMIT 2),
span AS (SELECT min(taken_at) AS old_at, max(taken_at) AS new_at FROM nights HAVING count(*) = 2),
entries AS (
  SELECT DISTINCT user_id, candidate_id, rank, taken_at = new_at AS is_new
  FROM recommendation_snapshots, span WHERE taken_at IN (old_at, new_at)),
lists AS (
  SELECT user_id,
    coalesce(list(candidate_id ORDER BY rank, candidate_id) FILTER (WHERE is_new), []::BIGINT[]) AS new,
    coalesce(list(candidate_id ORDER BY rank, candidate_id) FILTER (WHERE NOT is_new), []::BIGINT[]) AS old
  FROM entries GROUP BY user_id)
SELECT user_id, list_filter(new, lambda x: NOT list_contains(old, x)) AS added,
  list_filter(old, lambda x: NOT list_contains(new, x)) AS dropped,
  list_filter(new, lambda x: list_contains(old, x)) <> list_filter(old, lambda x: list_contains(new, x)) AS reordered
FROM lists WHERE new <> old
"""


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, added, dropped, reordered``: users whose stored top list changed
    between the two latest snapshots."""
    return rec.snapshot_changes(tables.recommendation_snapshots(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, score``: how much attention of influential users each user gets."""
    return inf.influence(_graph(spark, data_dir))


def user_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, core``: how deep inside the dense part of the friend graph users sit."""
    return cohesion.core_numbers(_graph(spark, data_dir))


USER_CLUSTERING_SQL = graph_sql("""
, friends AS (
  SELECT DISTINCT unnest([user_id, friend_id]) AS a, unnest([friend_id, user_id]) AS b FROM edges WHERE user_id <> friend_id),
degrees AS (SELECT a, count(*) AS friends FROM friends GROUP BY a),
corners AS (
  SELECT x.a, count(*) AS triangles FROM friends x JOIN friends y ON x.a = y.a AND x.b < y.b
  JOIN friends z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
ids AS (SELECT user_id FROM valid UNION SELECT friend_id FROM edges)
SELECT user_id, coalesce(friends, 0) AS friends, coalesce(triangles, 0) AS triangles,
  CASE WHEN friends > 1 THEN coalesce(triangles, 0) / (friends * (friends - 1) / 2) END AS clustering
FROM ids LEFT JOIN degrees d ON d.a = user_id LEFT JOIN corners c ON c.a = user_id
""")


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, friends, triangles, clustering``: how many of a user's friends are
    friends with each other."""
    return cohesion.clustering(_graph(spark, data_dir))


def friend_chain_of_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id, hops, chain``: the shortest chain of friends between
    the two users of every pair that was asked about."""
    return traversal.shortest_chains(_graph(spark, data_dir), tables.recommendation_questions(spark, data_dir))
