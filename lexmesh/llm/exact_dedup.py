"""Exact deduplication by sorting the contents.

Sampled splitters range-partition the texts, every partition is sorted by text
(on disk where it does not fit in memory), and equal texts end up next to each
other, where they are compared in full. The splitters hold only the start of a
text, with its SHA-256 to tell texts with a common start apart, so that the
sample stays small however long the texts are. No hash decides equality.

A text with very many copies would put all of them into one range. Texts that
make up more than ``heavy_share`` of all rows are spotted by their SHA-256; there
are fewer than ``1 / heavy_share`` of them at any size. Their copies carry a slot
number as a second sort key, which lets the splitters cut the group. The figures of
the whole group come from an aggregation by text, in which every task first merges
the copies that it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAVY_SHARE = 0.001
SLOTS = 256
SPLITTER_CHARACTERS = 32


def _same(text: Column) -> Column:
    return text


def mark_copies(
    docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] = _same, heavy_share: float = HEAVY_SHARE
) -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` is ``smallest`` or ``largest``: which ``doc_id`` of a group of
    equal texts stays. A null text counts as empty. A null ``doc_id`` stays
    only if its group has no other; of repeated rows with the same ``doc_id``
    and text exactly one is kept. An empty table gives an empty result. Other
    columns may have any name.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    # an expression, not a column: the text crosses the shuffle once, in its row
    content = normalise(F.coalesce("row.text", F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).withColumn("sha", F.sha2(content, 256))
    limit = docs.count() * heavy_share
    frequent = rows.groupBy("sha").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).select("sha")
    # fewer than 1 / heavy_share rows can pass the filter on n, and so can texts
    heavy = (
        rows.join(F.broadcast(frequent), "sha")
        .groupBy(content.alias("content"), "sha")
        .agg(F.count(F.lit(1)).alias("heavy_size"), best("id").alias("heavy_id"))
        .select("sha", "heavy_size", "heavy_id")
    )
    spread = F.when(F.col("heavy_size").isNull(), 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(SLOTS)))
    ranges = rows.join(F.broadcast(heavy), "sha", "left").withColumn("slot", spread)
    splitter = [F.substring(content, 1, SPLITTER_CHARACTERS), F.col("sha"), F.col("slot")]
    ranges = ranges.repartitionByRange(*splitter)
    equal = Window.partitionBy(content, *splitter)  # in this order they are the sort key
    first = equal.orderBy(F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id"))
    marked = ranges.select(
        "row",
        "id",
        F.when(F.col("heavy_size").isNull(), F.first("id").over(first)).otherwise(F.col("heavy_id")).alias("keep_id"),
        F.coalesce("heavy_size", F.count(F.lit(1)).over(equal)).alias("group_size"),
        F.row_number().over(first).alias("place"),
        F.col("sha").alias("text_sha256"),
    )
    kept = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return marked.select("row", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, columns unchanged."""
    return mark_copies(docs, keep).where("kept").select("row.*")
