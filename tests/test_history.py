"""Periods of stored top lists: all at once, night by night, and looked up again."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from conftest import rows_of
from lexmesh.operators import history

SCHEMA = "taken_at timestamp, user_id long, candidate_id long, mutual_count long, rank long"
NIGHTS = [datetime.datetime(2026, 9, d, 2, tzinfo=datetime.timezone.utc) for d in (1, 2, 4, 9, 10)]


def _snapshots(spark):
    rng = random.Random(5)
    rows = [
        (night, user, candidate, 3, 1 + (candidate + rng.randrange(2)) % 2)
        for night in NIGHTS for user in range(6) for candidate in range(4) if rng.random() < 0.7
    ]
    return spark.createDataFrame(rows + rows[:7], SCHEMA)  # some rows came twice


def test_periods_give_back_every_night(spark):
    snapshots = _snapshots(spark)
    found = history.periods(snapshots)
    for night in NIGHTS:
        held = snapshots.where(F.col("taken_at") == night).select(*history.ENTRY).distinct()
        assert rows_of(history.lists_at(found, night)) == rows_of(held)
    # periods are as long as they can be
    again = found.alias("a").join(found.alias("b"), list(history.ENTRY)).where("a.valid_to = b.valid_from")
    assert again.isEmpty()


def test_no_snapshots(spark):
    assert history.periods(_snapshots(spark).limit(0)).isEmpty()


def test_snapshots_are_dealt_out_once_over_all_partitions(spark):
    plan = history.periods(_snapshots(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == plan.count("REPARTITION_BY_NUM") == 1
    assert "Exchange hashpartitioning(taken_at" not in plan
