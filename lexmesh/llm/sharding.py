"""Spreads records over shards through a fixed number of virtual slots.

A record's id is hashed to one of thousands of slots, and a small map says
which shard holds each slot. Records never move one by one: rebalancing reads
the bytes per slot, reassigns some slots and stores the result as a new version
of the map. The map has as many rows as there are slots, whatever the size of
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmesh import storage

SLOTS = 4096


def virtual_slot(slots: int = SLOTS) -> Column:
    """A record's slot, from its ``doc_id`` (from its text if that is null)."""
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(slots)).cast("int")


def size_in_bytes() -> Column:
    """UTF-8 bytes of the text (0 if null) and one for the record's end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


class SlotMap:
    """Versions of the slot-to-shard map below a folder of its own.

    Each version is a complete map in a log that is only added to, so readers
    can keep the version with which they started.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.log = spark, storage.AppendLog(spark, path, "version")

    def store(self, shards: list[int]) -> int:
        """Stores ``shards`` (the shard of each slot) as the next version."""
        last = self.log.last()
        version = 0 if last is None else last + 1
        self.log.write(version, self.spark.createDataFrame(list(enumerate(shards)), "virtual_slot int, shard int"))
        return version

    def load(self, version: int) -> DataFrame:
        """``virtual_slot, shard`` of one version."""
        return self.spark.read.parquet(self.log.path_of(version))


def rebalance(shards: list[int], sizes: dict[int, int], count: int) -> list[int]:
    """``shards`` edited until no single move between the fullest and the
    emptiest of ``count`` shards evens out their bytes any further.

    ``sizes`` has the bytes per slot; slots without any stay where they are
    unless their shard no longer exists.
    """
    shards = [s if s < count else i % count for i, s in enumerate(shards)]
    load = [0] * count
    held: list[set[int]] = [set() for _ in range(count)]
    for slot, size in sizes.items():
        load[shards[slot]] += size
        held[shards[slot]].add(slot)
    while True:
        full, empty = max(range(count), key=load.__getitem__), min(range(count), key=load.__getitem__)
        gap = load[full] - load[empty]
        fitting = [(abs(gap - 2 * sizes[s]), s) for s in held[full] if sizes[s] < gap]
        if not fitting:
            return shards
        slot = min(fitting)[1]
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        shards[slot] = empty


def write_shards(docs: DataFrame, path: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Writes ``docs`` below ``path`` as one folder of Parquet files per shard,
    with about equal bytes in each, and reads them back.

    The result has ``row`` (all columns of ``docs``), ``virtual_slot``,
    ``position`` (the record's place in its shard, gapless from 0) and
    ``shard``. The map lies beside the data: version 0 deals the slots out in
    turn, version 1 evens out the bytes. Null texts count one byte. Repeated
    rows are all kept, in the same shard. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    slot_map = SlotMap(spark, f"{path}/map")
    first = [slot % shards for slot in range(slots)]
    slot_map.store(first)
    placed = docs.select(F.struct("*").alias("row"), virtual_slot(slots).alias("virtual_slot"), F.col("doc_id").alias("id"))
    per_slot = (
        docs.groupBy(virtual_slot(slots).alias("virtual_slot"))
        .agg(F.sum(size_in_bytes()).alias("size"), F.count(F.lit(1)).alias("records"))
        .collect()  # at most one row per slot
    )
    version = slot_map.store(rebalance(first, {r["virtual_slot"]: r["size"] for r in per_slot}, shards))
    records = spark.createDataFrame([(r["virtual_slot"], r["records"]) for r in per_slot], "virtual_slot int, records long")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slot_map.load(version)
        .join(records, "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    )
    # both broadcast tables have at most one row per slot
    inside = Window.partitionBy("shard", "virtual_slot").orderBy("id")
    numbered = (
        placed.join(F.broadcast(starts), "virtual_slot")
        .repartitionByRange("shard", "virtual_slot")
        .select("row", "virtual_slot", (F.col("start") + F.row_number().over(inside) - 1).alias("position"), "shard")
    )
    numbered.write.partitionBy("shard").parquet(f"{path}/data")
    return spark.read.schema(numbered.schema).parquet(f"{path}/data")
