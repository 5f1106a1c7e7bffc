"""History of stored top lists: periods instead of one full copy per night.

A period is a longest run of successive snapshots that hold the same candidate
for a user, at the same rank and with the same count. It starts at ``valid_from``
and ends before ``valid_to``, which is null while the latest snapshot holds it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ("user_id", "candidate_id", "rank", "mutual_count")


def entries(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows; of copies that differ, the one with the best rank."""
    best = F.min(F.struct("rank", "mutual_count")).alias("best")
    once = snapshots.groupBy("taken_at", "user_id", "candidate_id").agg(best)
    return once.select("taken_at", "user_id", "candidate_id", "best.rank", "best.mutual_count")


def periods(snapshots: DataFrame) -> DataFrame:
    """``user_id, candidate_id, rank, mutual_count, valid_from, valid_to`` over all
    snapshots at once; no rows without snapshots."""
    nights = snapshots.agg(F.array_sort(F.collect_set("taken_at")).alias("nights"))
    # one row per snapshot, however many users it holds
    calendar = nights.select(F.posexplode("nights").alias("night", "taken_at"), "nights").select(
        "night", "taken_at", F.get("nights", F.col("night") + 1).alias("next_at")
    )
    # every later step keeps a pair's rows together, so they are dealt out once; an
    # explicit partition count keeps adaptive execution from merging the tasks by the
    # compressed size of the rows, which is many times smaller than in memory
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = snapshots.select("taken_at", *ENTRY).repartition(parts, "user_id", "candidate_id")
    dated = entries(dealt).join(F.broadcast(calendar), "taken_at")
    # successive nights and row numbers grow together, so their difference names the run
    run = F.col("night") - F.row_number().over(Window.partitionBy(*ENTRY).orderBy("night"))
    return (
        dated.withColumn("run", run)
        .groupBy(*ENTRY, "run")
        .agg(F.min("taken_at").alias("valid_from"), F.max(F.struct("taken_at", "next_at")).alias("last"))
        .select(*ENTRY, "valid_from", F.col("last.next_at").alias("valid_to"))
    )


def add_night(current: DataFrame, night: DataFrame, taken_at: datetime.datetime | Column) -> DataFrame:
    """The periods that one more snapshot leaves open, ends or starts.

    ``current`` are the periods open so far and ``night`` the snapshot taken at
    ``taken_at``, later than all others. Periods that had ended stay as they are.
    """
    at = taken_at if isinstance(taken_at, Column) else F.lit(taken_at)
    held = entries(night).select(*ENTRY, F.lit(True).alias("held"))
    joined = current.select(*ENTRY, "valid_from").join(held, list(ENTRY), "full")
    return joined.select(
        *ENTRY, F.coalesce("valid_from", at).alias("valid_from"), F.when(F.col("held").isNull(), at).alias("valid_to")
    )


def lists_at(history: DataFrame, at: datetime.datetime | Column) -> DataFrame:
    """``user_id, candidate_id, rank, mutual_count``: the lists valid at a moment."""
    at = at if isinstance(at, Column) else F.lit(at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*ENTRY)
