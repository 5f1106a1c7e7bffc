"""Friend-graph operators over parsed adjacency rows.

Input is a *graph table*: ``user_id BIGINT, friends ARRAY<BIGINT>`` (plus
``file_name, line_no``), one row per valid adjacency line, repeated lines
included; see :mod:`lexmesh.sources.adjacency`.

Definitions used throughout:

* an *edge* is one list entry: ``(user_id, friend_id)``;
* a *pair* is an ordered pair of entries at different positions of one list,
  so a list of ``d`` entries gives ``d(d-1)`` pairs;
* ``mutual_count(a, b)`` is the number of pairs ``(a, b)`` over all rows;
* ``b`` is a *candidate* of ``a`` when ``mutual_count(a, b) > 0`` and ``b`` is
  an entry of no row whose user is ``a``.

Scale notes. Pair expansion is quadratic in the list length. Short lists are
spread over the cluster by line (:func:`spread`) and expanded by two
generators fused with the partial aggregate of the counts. Lists longer than
``long_list`` are cut into tiles of ``tile`` entries and the tile pairs are
spread over the cluster before they are expanded, so one celebrity list never
lands on a single task. Aggregates shuffle on the full pair key and count the
pairs and mark friends in one go. No step forces a broadcast: Spark broadcasts a side only when
its size, estimated from the files it reads or measured at run time by
adaptive execution, is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage

LONG_LIST = 512
TILE = 256
# A line is cut into at most this many chunks, so its tiles number at most the
# square of it; longer lines get wider chunks. This keeps the tile rows built
# inside the line's own task linear in the line's length.
MAX_CHUNKS = 64


def chunk_width(size: Column, tile: int) -> Column:
    """Entries per chunk for a line of ``size`` entries: ``tile``, or wider so
    that the line has at most :data:`MAX_CHUNKS` chunks."""
    return F.greatest(F.lit(tile), F.ceil(size / F.lit(MAX_CHUNKS))).cast("int")


def chunk_count(size: Column, tile: int) -> Column:
    """Number of chunks of a line of ``size`` entries (at least one)."""
    return F.greatest(F.lit(1), F.ceil(size / chunk_width(size, tile))).cast("int")


def edges(graph: DataFrame) -> DataFrame:
    """``user_id, friend_id``: one row per list entry; not symmetrized."""
    return graph.select("user_id", F.explode("friends").alias("friend_id"))


def partitions(graph: DataFrame) -> int:
    """The shuffle partitions, or those of the graph's scan if it has more."""
    return max(int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions")), graph.rdd.getNumPartitions())


def spread(graph: DataFrame) -> DataFrame:
    """Hash-partitions graph rows by line over at least as many partitions as they have.

    Pair expansion does work quadratic in each list, but the input splits of a
    scan follow bytes, and an unsplittable file or a single row group puts all
    of it in one task. Spreading the rows first costs one shuffle of the input,
    which is small next to the pairs (the average list length times smaller).
    An explicit partition count keeps adaptive execution from merging the
    partitions back by byte size.
    """
    return graph.repartition(partitions(graph), F.xxhash64("file_name", "line_no"))


def _list_pairs(rows: DataFrame, both_ways: bool) -> DataFrame:
    first = rows.select(F.posexplode("friends").alias("i", "user_id"), "friends")
    second = first.select("i", "user_id", F.posexplode("friends").alias("j", "candidate_id"))
    wanted = F.col("i") != F.col("j") if both_ways else F.col("i") < F.col("j")
    return second.where(wanted).select("user_id", "candidate_id")


def _tile_pairs(rows: DataFrame, tile: int, both_ways: bool) -> DataFrame:
    parts = partitions(rows)
    size = F.size("friends")
    width = chunk_width(size, tile)
    # chunk_count is at least one, so the sequence never runs backwards, even
    # if the optimizer evaluates it before the length filter.
    chunk_ids = F.sequence(F.lit(0), chunk_count(size, tile) - 1)
    chunks = F.transform(chunk_ids, lambda k: F.slice("friends", k * width + 1, width))
    by_chunk = rows.select(
        "file_name", "line_no", chunks.alias("chunks")
    ).select("file_name", "line_no", F.posexplode("chunks").alias("ci", "a"), "chunks")
    tiles = by_chunk.select("file_name", "line_no", "ci", "a", F.posexplode("chunks").alias("cj", "b"))
    if not both_ways:
        tiles = tiles.where(F.col("ci") <= F.col("cj"))
    # An explicit partition count keeps adaptive execution from packing the
    # small tile rows back into a few tasks.
    spread = tiles.repartition(parts, F.xxhash64("file_name", "line_no", "ci", "cj"))
    left = spread.select("ci", "cj", "b", F.posexplode("a").alias("p", "user_id"))
    right = left.select("ci", "cj", "p", "user_id", F.posexplode("b").alias("q", "candidate_id"))
    inside = F.col("p") != F.col("q") if both_ways else F.col("p") < F.col("q")
    different = (F.col("ci") != F.col("cj")) | inside
    return right.where(different).select("user_id", "candidate_id")


def pairs(graph: DataFrame, long_list: int = LONG_LIST, tile: int = TILE, both_ways: bool = True) -> DataFrame:
    """``user_id, candidate_id``: every ordered pair of positions of one list;
    only those with the earlier position first if not ``both_ways``."""
    size = F.size("friends")
    short = _list_pairs(spread(graph.where(size <= long_list)), both_ways)
    long = _tile_pairs(graph.where(size > long_list), tile, both_ways)
    return short.unionByName(long)


def mutual_counts(graph: DataFrame, long_list: int = LONG_LIST, tile: int = TILE) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for every co-listed ordered pair.

    Pairs that are already friends are kept. Each pair is built and counted once
    and then returned in both orders; an id listed twice pairs with itself, once
    in each order.
    """
    once = pairs(graph, long_list, tile, both_ways=False)
    a, b = F.least("user_id", "candidate_id"), F.greatest("user_id", "candidate_id")
    counts = once.groupBy(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    there, back = F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")
    itself = F.struct("a", "b", (F.col("n") * 2).alias("n"))
    orders = F.when(F.col("a") == F.col("b"), F.array(itself)).otherwise(F.array(there, back))
    return counts.select(F.inline(orders).alias("user_id", "candidate_id", "mutual_count"))


def known_pairs(graph: DataFrame, long_list: int = LONG_LIST, tile: int = TILE) -> DataFrame:
    """``user_id, candidate_id, mutual_count, listed, lists_user`` for every ordered
    pair of ids that a list holds together or of which one lists the other:
    ``listed`` if the user lists the candidate, ``lists_user`` if it is the other way
    round.

    Pairs and list entries meet in one aggregate, so no entries are joined to the
    pairs. Spark estimates the entries by the size of the files that hold the lists
    and would otherwise broadcast millions of them.
    """
    a, b = F.least("user_id", "candidate_id").alias("a"), F.greatest("user_id", "candidate_id").alias("b")
    together = pairs(graph, long_list, tile, both_ways=False).select(a, b, F.lit(1).alias("n"), F.lit(0).alias("lists"))
    # 1: the smaller id lists the larger one, 2: the larger one lists the smaller one
    way = F.when(F.col("user_id") < F.col("candidate_id"), 1).when(F.col("user_id") > F.col("candidate_id"), 2).otherwise(3)
    entries = edges(graph).withColumnRenamed("friend_id", "candidate_id").select(a, b, F.lit(0).alias("n"), way.alias("lists"))
    met = together.unionByName(entries).groupBy("a", "b").agg(F.sum("n").alias("n"), F.bit_or("lists").alias("lists"))
    up, down = (F.col("lists").bitwiseAND(bit) != 0 for bit in (1, 2))
    columns = ("user_id", "candidate_id", "mutual_count", "listed", "lists_user")

    def order(*values: Column) -> Column:
        return F.struct(*[v.alias(name) for v, name in zip(values, columns, strict=True)])

    a, b, n = F.col("a"), F.col("b"), F.col("n")
    both = F.array(order(a, b, n, up, down), order(b, a, n, down, up))
    return met.select(F.inline(F.when(a == b, F.array(order(a, b, n * 2, up, down))).otherwise(both)))


def candidates(graph: DataFrame, long_list: int = LONG_LIST, tile: int = TILE) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` of non-friends with a mutual friend.

    Exclusion looks only at the user's own rows, so ``(b, a)`` is judged apart
    from ``(a, b)``; a user listed twice in one list is its own candidate.
    """
    known = known_pairs(graph, long_list, tile).where(~F.col("listed") & (F.col("mutual_count") > 0))
    return known.select("user_id", "candidate_id", "mutual_count")


# --- candidates of selected users -------------------------------------------


def entry_rows(graph: DataFrame, tile: int = TILE) -> DataFrame:
    """``row_id, owner_id, pos, id, chunk, chunks``: one row per list entry.

    ``row_id`` tells lines apart, repeated lines included. Entries are grouped
    into chunks of ``tile`` positions, wider for lines of more than
    ``tile * MAX_CHUNKS`` entries (``chunk``), and ``chunks`` is the number of
    chunks of the entry's line, so that a join on the line can also key on the
    chunk and a long line is split over many tasks.
    """
    size = F.size("friends")
    tagged = graph.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("user_id").alias("owner_id"),
        "friends",
        chunk_count(size, tile).alias("chunks"),
        chunk_width(size, tile).alias("width"),
    )
    out = tagged.select("row_id", "owner_id", "chunks", "width", F.posexplode("friends").alias("pos", "id"))
    return out.select(
        "row_id", "owner_id", "pos", "id", (F.col("pos") / F.col("width")).cast("int").alias("chunk"), "chunks"
    )


def memberships(graph: DataFrame, tile: int = TILE) -> DataFrame:
    """:func:`entry_rows`, written to the shared folder and read back.

    Writing fixes the row ids, so both sides of the self-join in
    :func:`selected_pairs` see the same ids, also after an executor is lost.
    """
    return storage.materialize(entry_rows(graph, tile), "memberships")


def selected_pairs(members: DataFrame, users: DataFrame, keys: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """``user_id, candidate_id, owner_id``: pairs whose first entry is a
    selected user, built from the selected users' list positions only.

    Work and shuffle grow with the selected users' lists, not with the square
    of every list: the entry table is joined to itself on the line (``keys``),
    and only positions holding a selected user drive the join. Each such
    position is repeated once per chunk of its line and the join also keys on
    the chunk, so a long line holding many selected users is split over many
    tasks instead of exploding inside one.
    """
    hits = members.join(users.select(F.col("user_id").alias("id")), "id", "left_semi").select(
        *keys, F.col("pos").alias("hit_pos"), F.col("id").alias("user_id"), "chunks"
    )
    per_chunk = hits.select(
        *keys, "hit_pos", "user_id", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    )
    joined = per_chunk.join(members.select(*keys, "chunk", "pos", "id", "owner_id"), [*keys, "chunk"])
    return joined.where(F.col("hit_pos") != F.col("pos")).select(
        "user_id", F.col("id").alias("candidate_id"), "owner_id"
    )


def candidates_for_users(
    graph: DataFrame | None,
    users: DataFrame,
    members: DataFrame | None = None,
    keys: tuple[str, ...] = ("row_id",),
) -> DataFrame:
    """``user_id, candidate_id, mutual_count``: :func:`candidates` restricted
    to ``users`` (one ``user_id`` column), counting every list of the graph.

    ``members`` is the graph's entry table (:func:`memberships`), built from
    ``graph`` when not given; ``keys`` name the columns that identify a line.
    """
    members = memberships(graph) if members is None else members
    counts = (
        selected_pairs(members, users, keys)
        .groupBy("user_id", "candidate_id")
        .agg(F.count(F.lit(1)).alias("mutual_count"))
    )
    own = members.join(users.select(F.col("user_id").alias("owner_id")), "owner_id", "left_semi").select(
        F.col("owner_id").alias("user_id"), F.col("id").alias("candidate_id")
    )
    return counts.join(own, ["user_id", "candidate_id"], "left_anti")


def candidates_for_user(graph: DataFrame, user_id: int) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for one user.

    Only lists that contain the user are expanded, and only from the user's
    positions, so the cost is the total length of those lists.
    """
    uid = F.lit(user_id).cast("bigint")
    lists = graph.where(F.array_contains("friends", uid))
    first = lists.select(F.posexplode("friends").alias("i", "user_id"), "friends").where(F.col("user_id") == uid)
    second = first.select("i", "user_id", F.posexplode("friends").alias("j", "candidate_id"))
    counts = (
        second.where(F.col("i") != F.col("j"))
        .groupBy("user_id", "candidate_id")
        .agg(F.count(F.lit(1)).alias("mutual_count"))
    )
    own = edges(graph.where(F.col("user_id") == uid)).select("user_id", F.col("friend_id").alias("candidate_id"))
    return counts.join(own, ["user_id", "candidate_id"], "left_anti")


# --- ranking ----------------------------------------------------------------


def rank_candidates(cands: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, candidate_id, mutual_count, rank`` for ranks 1 to ``k``.

    Candidates are ordered by ``mutual_count`` descending, then numeric id
    ascending. The filter sits directly on ``row_number``, which lets Spark
    plan a partial top-k per task before the shuffle on ``user_id``; a user
    with millions of candidates sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), F.asc("candidate_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", "candidate_id", "mutual_count", F.col("rank").cast("bigint").alias("rank"))


# --- profiles and audits ----------------------------------------------------


def _pair_rows(size: Column) -> Column:
    return size.cast("bigint") * (size.cast("bigint") - 1)


def degree_stats(graph: DataFrame) -> DataFrame:
    """``user_id, lines, entries, distinct_friends, self_entries, pair_rows``."""
    size = F.size("friends")
    per_row = graph.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(size).cast("bigint").alias("entries"),
        F.sum(F.size(F.filter("friends", lambda x: x == F.col("user_id")))).cast("bigint").alias("self_entries"),
        F.sum(_pair_rows(size)).cast("bigint").alias("pair_rows"),
    )
    distinct = (
        edges(graph).distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_friends"))
    )
    out = per_row.join(distinct, "user_id", "left")
    return out.select(
        "user_id",
        "lines",
        "entries",
        F.coalesce("distinct_friends", F.lit(0).cast("bigint")).alias("distinct_friends"),
        "self_entries",
        "pair_rows",
    )


def one_way_edges(graph: DataFrame) -> DataFrame:
    """``user_id, friend_id``: distinct listings ``a -> b`` (a != b) with no ``b -> a``."""
    listed = edges(graph).where(F.col("user_id") != F.col("friend_id")).distinct()
    reverse = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return listed.join(reverse, ["user_id", "friend_id"], "left_anti")


def canonical_lists(graph: DataFrame) -> DataFrame:
    """``user_id, degree, friends``: all rows of a user merged, repeats removed,
    ids ascending. A user with only empty lists gets an empty array.

    ``collect_set`` removes repeats in the partial aggregate, before the
    shuffle; the array held per user is exactly the output row.
    """
    merged = graph.select("user_id", F.explode_outer("friends").alias("friend_id")).groupBy("user_id").agg(
        F.array_sort(F.collect_set("friend_id")).alias("friends")
    )
    return merged.select("user_id", F.size("friends").cast("bigint").alias("degree"), "friends")


def most_listed(graph: DataFrame, k: int = 100) -> DataFrame:
    """``user_id, lists, entries, rank``: the ``k`` ids found in the most lists.

    Each row contributes every entry once to ``entries`` and each distinct
    entry once to ``lists``, from a single generator; the counts shuffle as
    partial aggregates.
    """
    marked = F.concat(
        F.transform("friends", lambda x: F.struct(x.alias("id"), F.lit(0).alias("first"))),
        F.transform(F.array_distinct("friends"), lambda x: F.struct(x.alias("id"), F.lit(1).alias("first"))),
    )
    items = graph.select(F.inline(marked))
    counts = items.groupBy("id").agg(
        F.sum("first").cast("bigint").alias("lists"),
        F.count(F.when(F.col("first") == 0, F.lit(1))).alias("entries"),
    )
    top = counts.orderBy(F.desc("lists"), F.asc("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lists"), F.asc("id"))).cast("bigint")
    return top.select(F.col("id").alias("user_id"), "lists", "entries", rank.alias("rank"))


def line_pair_volume(graph: DataFrame, k: int = 100) -> DataFrame:
    """``file_name, line_no, user_id, entries, pair_rows, share, rank``: the
    ``k`` lines that expand into the most pairs, with their share of all pair
    rows; ties go to the earlier file and line.

    The total is a scalar subquery and the ranking a bounded top-k, so only
    ``k`` rows per task move before the final ranking.
    """
    d = F.size("friends").cast("bigint")
    lines = graph.select("file_name", "line_no", "user_id", d.alias("entries"), (d * (d - 1)).alias("pair_rows"))
    total = lines.agg(F.sum("pair_rows")).scalar()
    order = [F.desc("pair_rows"), F.asc("file_name"), F.asc("line_no")]
    top = lines.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    share = F.coalesce(F.try_divide(F.col("pair_rows").cast("double"), total.cast("double")), F.lit(0.0)).alias("share")
    return top.select("file_name", "line_no", "user_id", "entries", "pair_rows", share, rank.alias("rank"))


def nodes(graph: DataFrame) -> DataFrame:
    """``id``: every distinct id that is a user or an entry of a row."""
    ids = graph.select(F.explode(F.concat(F.array("user_id"), "friends")).alias("id"))
    return ids.distinct()


def summary(classified: DataFrame) -> DataFrame:
    """One-row profile of classified adjacency lines (see
    :func:`lexmesh.sources.adjacency.classify`)."""
    valid = F.col("reason").isNull()
    size = F.when(valid, F.size("friends"))
    rows = classified.agg(
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.count(F.when(~valid, F.lit(1))).alias("malformed_lines"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum(_pair_rows(size)), F.lit(0)).cast("bigint").alias("pair_rows"),
        F.coalesce(F.max(size), F.lit(0)).cast("bigint").alias("longest_list"),
    )
    graph = classified.where(valid)
    users = graph.select("user_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    ids = nodes(graph).agg(F.count(F.lit(1)).alias("ids"))
    distinct_edges = edges(graph).distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    # Each part is a single row; stacking them and taking max per column
    # combines them without a join.
    stacked = rows.unionByName(users, allowMissingColumns=True)
    stacked = stacked.unionByName(ids, allowMissingColumns=True).unionByName(distinct_edges, allowMissingColumns=True)
    cols = ["valid_lines", "malformed_lines", "users", "ids", "edges", "distinct_edges", "pair_rows", "longest_list"]
    return stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in cols])


def connecting_lines(graph: DataFrame, asked: DataFrame) -> DataFrame:
    """``user_id, candidate_id, friend_id, file_name, line_no, n``: for each
    distinct pair of ``asked``, the lines that list both and whose user is thus a
    mutual friend; ``n`` counts ordered pairs of positions over all copies of a line.

    Lines are looked up by the rarer id of a pair, so a pair with a celebrity costs
    no more than its other user. Spark estimates the entries by the size of the files
    that hold the lists, which is many times smaller, and would broadcast them; the
    hints make it shuffle them instead.
    """
    line = ["file_name", "line_no", "friend_id"]
    copies = graph.groupBy("file_name", "line_no", F.col("user_id").alias("friend_id"), "friends").agg(
        F.count(F.lit(1)).alias("copies")
    )
    entries = copies.select(*line, "copies", F.explode("friends").alias("id")).groupBy(*line, "copies", "id").agg(
        F.count(F.lit(1)).alias("times")
    )
    entries = entries.hint("merge")
    lists = entries.groupBy("id").agg(F.count(F.lit(1)).alias("lists")).hint("merge")
    pairs_asked = asked.select("user_id", "candidate_id").dropna().distinct()
    sized = pairs_asked.join(lists.select(F.col("id").alias("user_id"), F.col("lists").alias("a")), "user_id").join(
        lists.select(F.col("id").alias("candidate_id"), F.col("lists").alias("b")), "candidate_id"
    )
    first = F.when(F.col("a") <= F.col("b"), F.col("user_id")).otherwise(F.col("candidate_id"))
    second = F.when(F.col("a") <= F.col("b"), F.col("candidate_id")).otherwise(F.col("user_id"))
    wanted = sized.select("user_id", "candidate_id", first.alias("id"), second.alias("other"))
    half = wanted.join(entries, "id").withColumnRenamed("times", "once")
    both = half.join(entries.select(*line, "copies", F.col("id").alias("other"), "times").hint("merge"), [*line, "copies", "other"])
    ordered = F.when(F.col("id") == F.col("other"), F.col("once") * (F.col("once") - 1)).otherwise(F.col("once") * F.col("times"))
    found = both.groupBy("user_id", "candidate_id", *line).agg(F.sum(ordered * F.col("copies")).alias("n"))
    return found.where(F.col("n") > 0).select("user_id", "candidate_id", "friend_id", "file_name", "line_no", "n")
