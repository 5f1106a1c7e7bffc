"""Graph traversals: connected components, bounded-hop reach and shortest chains.

All are iterative DataFrame jobs driven by a short loop on the driver; the
driver only reads a row count and a checksum per round. Each round's
table is written to the shared folder and read back, which cuts the lineage so
that plans stay small and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.operators import graph as g
from lexmesh.operators.cohesion import friendships


def _undirected(graph: DataFrame) -> DataFrame:
    """Distinct links as ``hi, lo`` with ``hi > lo``; self-loops carry no link."""
    e = g.edges(graph).where(F.col("user_id") != F.col("friend_id"))
    return e.select(
        F.greatest("user_id", "friend_id").alias("hi"), F.least("user_id", "friend_id").alias("lo")
    ).distinct()


def _smallest_lower(links: DataFrame) -> DataFrame:
    return links.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    # Every larger neighbour a of b is linked to m(b), the smallest of b and
    # b's neighbours.
    m = _smallest_lower(links).select(F.col("hi").alias("lo"), "m")
    out = links.join(m, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo"))
    return out.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # Every node x and all its smaller neighbours are linked to the smallest
    # of them.
    m = _smallest_lower(links)
    joined = links.join(m, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = m.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and a checksum of the rows, to see whether a round changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def star_components(links: DataFrame) -> DataFrame:
    """``hi, root``: every node with a smaller node in its component, and the
    smallest node of that component.

    ``links`` are distinct rows ``hi, lo`` with ``hi > lo``; direction carries no
    meaning. Runs the alternating large-star / small-star rounds of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (SoCC 2014), until a
    round changes nothing; at that point every component is a star around its
    smallest node. Hot nodes are handled by the partial ``min`` aggregate and by
    adaptive skew-join splitting.
    """
    links = storage.materialize(links, "components")
    state = _state(links)
    while state[0]:
        links = storage.materialize(_small_star(_large_star(links)), "components")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("hi", F.col("lo").alias("root"))


def connected_components(graph: DataFrame) -> DataFrame:
    """``user_id, component_id``: each node with the smallest id it reaches,
    whatever the direction of the edges."""
    parent = star_components(_undirected(graph))
    out = g.nodes(graph).join(parent.select(F.col("hi").alias("id"), "root"), "id", "left")
    return out.select(F.col("id").alias("user_id"), F.coalesce("root", "id").alias("component_id"))


def _in_chunks(links: DataFrame, tile: int) -> tuple[DataFrame, DataFrame]:
    """``node, chunks`` and ``node, chunk, next, next_chunks``: the distinct links
    ``node, next`` with each node's links dealt to chunks of about ``tile``."""
    degree = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    chunks = storage.materialize(
        degree.select("node", g.chunk_count(F.col("degree"), tile).alias("chunks")), "reach-chunks"
    )
    # Each link carries the chunk count of the node it leads to, so a new
    # frontier row knows how many chunks to fan out to without another join.
    chunked = (
        links.join(chunks, "node")
        .select("node", "next", F.pmod(F.xxhash64("next"), F.col("chunks")).cast("int").alias("chunk"))
        .join(chunks.select(F.col("node").alias("next"), F.col("chunks").alias("next_chunks")), "next", "left")
        .select("node", "chunk", "next", F.coalesce("next_chunks", F.lit(0)).alias("next_chunks"))
    )
    return chunks, storage.materialize(chunked, "reach-links")


def reach(graph: DataFrame, sources: DataFrame, max_hops: int = 3, tile: int = g.TILE) -> DataFrame:
    """``user_id, hops, users``: distinct ids first reached at each hop count.

    A hop follows a listed friendship from the user to an entry. Breadth-first
    from every source at once: each round joins the frontier to the distinct
    edges on the frontier id and drops ids seen before with an anti-join on
    ``(source, id)``; the last round keeps each id's fewest hops instead. The source itself is at distance 0 and never counted.

    A node with a long out-list that many sources reach would make one join
    key produce (sources x out-degree) rows in a single task, a blow-up that
    byte-size skew detection cannot see. Each node's out-links are therefore
    split into chunks of ``tile`` and the join keys on ``(node, chunk)``; a
    frontier row is repeated once per chunk of its node.
    """
    links = g.edges(graph).select(F.col("user_id").alias("node"), F.col("friend_id").alias("next")).distinct()
    chunks, chunked = _in_chunks(links, tile)
    src = sources.select(F.col("user_id").alias("source")).distinct()
    start = src.join(chunks.select(F.col("node").alias("source"), "chunks"), "source", "left").select(
        "source", F.col("source").alias("node"), F.coalesce("chunks", F.lit(0)).alias("chunks"), F.lit(0).alias("hops")
    )
    seen = storage.materialize(start, "reach")
    frontier = seen
    for hop in range(1, max_hops + 1):
        # nodes without out-links have no chunk and fan out to nothing
        fanned = frontier.where(F.col("chunks") > 0).select(
            "source", "node", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
        )
        # A chunk that many sources reach is small before the join and large after it.
        # A fixed number of partitions keeps Spark from merging such chunks by size.
        fanned = fanned.repartition(g.partitions(frontier), "node", "chunk")
        step = fanned.join(chunked, ["node", "chunk"]).select(
            "source", F.col("next").alias("node"), F.col("next_chunks").alias("chunks"), F.lit(hop).alias("hops")
        )
        if hop < max_hops:
            step = step.distinct().join(seen.select("source", "node"), ["source", "node"], "left_anti")
            frontier = storage.materialize(step, "reach")
            step = frontier
        seen = seen.unionByName(step)
    # the last and largest hop is only counted: its ids meet those seen before in one aggregate
    first = seen.groupBy("source", "node").agg(F.min("hops").alias("hops")).where(F.col("hops") > 0)
    return first.groupBy(F.col("source").alias("user_id"), "hops").agg(F.count(F.lit(1)).alias("users"))


def shortest_chains(graph: DataFrame, asked: DataFrame, tile: int = g.TILE) -> DataFrame:
    """``user_id, candidate_id, hops, chain``: for every distinct pair of ``asked``
    without nulls, the fewest steps from friend to friend between the two and the
    ids on one such way, both ends included.

    Two different ids are friends if one lists the other. A pair of equal ids has
    0 hops, known to the graph or not; without a way, both columns are null.

    Only pairs within one connected component are searched. Chains of up to three
    steps are looked up from the ends with fewer friends, so that the friends of a
    celebrity are not listed for everyone who knows one. For the other pairs the search grows
    rings of equal distance around both ends, each time on the side whose rings
    are smaller, and a pair is done as soon as its two rings meet: the distance
    is then the sum of their radii. Ends of finished pairs grow no further.
    """
    pairs = asked.select("user_id", "candidate_id").dropna().distinct()
    pairs = storage.materialize(pairs, "chain-pairs")
    part = storage.materialize(connected_components(graph), "chain-parts")
    candidate_part = part.select(F.col("user_id").alias("candidate_id"), F.col("component_id").alias("other_id"))
    left = (
        pairs.where("user_id <> candidate_id").join(part, "user_id").join(candidate_part, "candidate_id")
        .where("component_id = other_id").select("user_id", "candidate_id")
    )
    left = storage.materialize(left, "chain-left")
    friends = storage.materialize(friendships(graph), "chain-friends")
    near = storage.materialize(_short_chains(left, friends), "chains")
    left = storage.materialize(left.join(near, ["user_id", "candidate_id"], "left_anti"), "chain-left")
    chunks, links = _in_chunks(friends.select(F.col("a").alias("node"), F.col("b").alias("next")), tile)

    def start(side: str) -> DataFrame:
        ends = left.select(F.col(side).alias("node")).distinct().join(chunks, "node")
        return storage.materialize(ends.select(F.col("node").alias("end"), "node", "chunks", F.array("node").alias("way")), "ring")

    rings = {side: start(side) for side in ("user_id", "candidate_id")}
    inner = {side: ring.limit(0) for side, ring in rings.items()}
    sizes = {side: ring.count() for side, ring in rings.items()}
    found = pairs.where("user_id = candidate_id").select("user_id", "candidate_id", F.array("user_id").alias("chain"))
    found = found.unionByName(near)
    while not left.isEmpty():
        side = min(sizes, key=sizes.get)
        ring = rings[side].join(left.select(F.col(side).alias("end")), "end", "left_semi")
        # friends of a ring lie in the next ring, in this one or in the one before
        wider = _next_ring(ring, links).join(
            ring.select("end", "node").unionByName(inner[side].select("end", "node")), ["end", "node"], "left_anti"
        )
        inner[side], rings[side] = ring, storage.materialize(wider, "ring")
        sizes[side] = rings[side].count()
        met = storage.materialize(_meetings(left, rings["user_id"], rings["candidate_id"]), "chains")
        found = found.unionByName(met)
        left = storage.materialize(left.join(met, ["user_id", "candidate_id"], "left_anti"), "chain-left")
    return pairs.join(found, ["user_id", "candidate_id"], "left").select(
        "user_id", "candidate_id", F.when(F.col("chain").isNotNull(), F.size("chain") - 1).alias("hops"), "chain"
    )


def _short_chains(pairs: DataFrame, friends: DataFrame) -> DataFrame:
    """``user_id, candidate_id, chain`` of the pairs at one, two or three steps;
    ``friends`` has ``a, b`` for every two friends, in both orders."""
    degrees = storage.materialize(friends.groupBy("a").agg(F.count(F.lit(1)).alias("degree")), "chain-degrees")

    def sized(ends: DataFrame) -> DataFrame:
        """``few, many``: the two ends ``p, q``, the one with fewer friends first."""
        both = ends.join(degrees.select(F.col("a").alias("p"), F.col("degree").alias("of_p")), "p").join(
            degrees.select(F.col("a").alias("q"), F.col("degree").alias("of_q")), "q"
        )
        fewer = F.col("of_p") <= F.col("of_q")
        return both.select("p", "q", F.when(fewer, F.col("p")).otherwise(F.col("q")).alias("few"), F.when(fewer, F.col("q")).otherwise(F.col("p")).alias("many"))

    def between(ends: DataFrame) -> DataFrame:
        """``p, q, middle``: a common friend of the two ends."""
        steps = sized(ends).join(friends.select(F.col("a").alias("few"), F.col("b").alias("middle")), "few")
        known = friends.select(F.col("a").alias("middle"), F.col("b").alias("many"))
        return steps.join(known, ["middle", "many"]).groupBy("p", "q").agg(F.min("middle").alias("middle"))

    ends = pairs.select(F.col("user_id").alias("p"), F.col("candidate_id").alias("q"))
    one = ends.join(friends.select(F.col("a").alias("p"), F.col("b").alias("q")), ["p", "q"]).select("p", "q", F.array("p", "q").alias("chain"))
    rest = ends.join(one, ["p", "q"], "left_anti")
    two = storage.materialize(between(rest).select("p", "q", F.array("p", "middle", "q").alias("chain")), "chains")
    rest = rest.join(two, ["p", "q"], "left_anti")
    # many pairs share a friend of one end and the other end
    steps = sized(rest).join(friends.select(F.col("a").alias("few"), F.col("b").alias("next")), "few")
    steps = storage.materialize(steps, "chain-steps")
    last = between(steps.select(F.col("next").alias("p"), F.col("many").alias("q")).distinct())
    whole = steps.join(last.select(F.col("p").alias("next"), F.col("q").alias("many"), "middle"), ["next", "many"])
    way = F.when(F.col("few") == F.col("p"), F.array("p", "next", "middle", "q")).otherwise(F.array("p", "middle", "next", "q"))
    three = whole.groupBy("p", "q").agg(F.min(way).alias("chain"))
    found = one.unionByName(two).unionByName(three)
    return found.select(F.col("p").alias("user_id"), F.col("q").alias("candidate_id"), "chain")


def _next_ring(ring: DataFrame, links: DataFrame) -> DataFrame:
    """``end, node, chunks, way`` for all friends of a ring's nodes, with one way to each."""
    fanned = ring.select("end", "node", "way", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    steps = fanned.join(links, ["node", "chunk"]).groupBy("end", "next").agg(
        F.min("way").alias("way"), F.first("next_chunks").alias("chunks")
    )
    return steps.select("end", F.col("next").alias("node"), "chunks", F.concat("way", F.array("next")).alias("way"))


def _meetings(pairs: DataFrame, from_user: DataFrame, from_candidate: DataFrame) -> DataFrame:
    """``user_id, candidate_id, chain`` of the pairs whose two rings share a node."""
    there = from_user.select(F.col("end").alias("user_id"), "node", "way")
    back = from_candidate.select(F.col("end").alias("candidate_id"), "node", F.reverse("way").alias("way_back"))
    rest = F.expr("slice(way_back, 2, size(way_back))")
    return (
        pairs.join(there, "user_id").join(back, ["candidate_id", "node"])
        .groupBy("user_id", "candidate_id").agg(F.min(F.concat("way", rest)).alias("chain"))
    )
