"""Interleaves sources by target weights, which every stretch follows until a source runs out.

Pfair scheduling: the documents of a source are cut into blocks of equal size.
Block k of a source with weight w may not start before k / w and is due by
(k + 1) / w, counted in blocks of the whole corpus; of the blocks that may start,
the one due first is next. As long as no source has run out, each one is always
less than one block away from its target.

Weights are whole parts of a cycle, and the schedule repeats itself after each
cycle. So one cycle is scheduled, and any block finds its position by division.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmesh.llm.running import with_running_total

CYCLE = 1000
BLOCK_BYTES = 1 << 16
BUCKET_BYTES = 1 << 23


def parts_of_cycle(weights: dict, cycle: int = CYCLE) -> dict:
    """Whole parts that add up to the cycle, in proportion to the weights and at
    least one each; the cycle grows with the number of sources."""
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    cycle = max(cycle, 10 * len(weights))
    total = sum(weights.values())
    share = {s: max(1.0, w * cycle / total) for s, w in weights.items()}
    over = sum(share.values()) - cycle
    large = sum(x - 1 for x in share.values())
    share = {s: x - over * (x - 1) / large if over > 0 else x for s, x in share.items()}
    parts = {s: math.floor(x + 1e-9) for s, x in share.items()}
    rest = cycle - sum(parts.values())
    for s in sorted(share, key=lambda s: (parts[s] - share[s], str(s)))[:rest]:
        parts[s] += 1
    return parts


def schedule(parts: dict) -> list[tuple]:
    """``(source, turn, slot, release, deadline)`` for one cycle, slot by slot."""
    cycle, sources = sum(parts.values()), sorted(parts, key=str)
    waiting = [(0, at, 0) for at in range(len(sources))]  # release, source and turn
    may_start: list[tuple[int, int, int, int]] = []
    out = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            release, at, turn = heappop(waiting)
            heappush(may_start, (-(-(turn + 1) * cycle // parts[sources[at]]), at, turn, release))
        deadline, at, turn, release = heappop(may_start)
        out.append((sources[at], turn, slot, release, deadline))
        if turn + 1 < parts[sources[at]]:
            heappush(waiting, ((turn + 1) * cycle // parts[sources[at]], at, turn + 1))
    return out


def source_sizes(docs: DataFrame, size: Column) -> dict:
    """Bytes per source."""
    return {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum(size).alias("size")).collect()}  # one row per source


def smoothed_weights(sizes: dict, power: float) -> dict:
    """A target weight per source: its share of the text to a power below 1,
    which gives small sources more room than they have by size."""
    return {source: size**power for source, size in sizes.items()}


def text_size() -> Column:
    """Bytes of the text and one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def interleave(
    docs: DataFrame, weights: dict | None = None, power: float = 0.7, block_bytes: int = BLOCK_BYTES, size: Column | None = None
) -> DataFrame:
    """``row`` (all columns of ``docs``) with ``source``, ``target`` (its share),
    ``block``, ``position`` (the block's place in the schedule), ``release``,
    ``deadline`` and ``place`` (bytes before the document in its source).

    Every row appears once; sort by ``position`` and ``place`` to read the mix.
    Sources that run out leave their positions empty, so that the others keep
    their proportions. ``weights`` must name every source that occurs; without
    it, ``smoothed_weights`` sets them. Rows without a source are a source of
    their own, a null text has size 1 like an empty one, and an empty table
    gives an empty result. A document longer than a block delays its source's
    next block, as if it filled several. ``size`` is an expression for a
    document's bytes if ``docs`` has no ``text``.
    """
    spark = docs.sparkSession
    size = text_size() if size is None else size
    sizes = source_sizes(docs, size)
    weights = smoothed_weights(sizes, power) if weights is None else weights
    parts = parts_of_cycle(weights) if weights else {}
    cycle = sum(parts.values())
    plan = [(s, parts[s], parts[s] / cycle, turn, slot, release, due) for s, turn, slot, release, due in schedule(parts)]
    slots = spark.createDataFrame(
        plan, "planned string, parts long, target double, turn long, slot long, release_slot long, due_slot long"
    )
    known = spark.createDataFrame(
        [(s, parts.get(s), 1 + n // BUCKET_BYTES) for s, n in sizes.items()], "named string, of_cycle long, buckets long"
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), F.col("doc_id").alias("id"), size.alias("size")
    )
    # one row per source
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("named")))
    placed = with_running_total(rows, ["source"], F.col("id"), ["id"], F.col("size"), "place", F.col("buckets"))
    turns = placed.withColumn("block", F.floor(F.col("place") / block_bytes)).withColumn(
        "of_cycle", F.coalesce("of_cycle", F.raise_error(F.concat(F.lit("no weight for source "), "source")).cast("long"))
    )
    # the schedule of one cycle has as many rows as the cycle has slots
    timed = turns.join(
        F.broadcast(slots),
        F.col("source").eqNullSafe(F.col("planned")) & (F.col("block") % F.col("of_cycle") == F.col("turn")),
    )
    before = F.floor(F.col("block") / F.col("of_cycle")) * cycle
    return timed.select(
        "row", "source", "target", "block",
        (before + F.col("slot")).alias("position"),
        (before + F.col("release_slot")).alias("release"),
        (before + F.col("due_slot")).alias("deadline"),
        "place",
    )


def mix(docs: DataFrame, weights: dict | None = None, power: float = 0.7, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of ``docs``, columns unchanged, in the order of the mix: written
    out, part files and their rows follow the schedule."""
    mixed = interleave(docs, weights, power, block_bytes)
    return mixed.repartitionByRange("position", "place").sortWithinPartitions("position", "place").select("row.*")
