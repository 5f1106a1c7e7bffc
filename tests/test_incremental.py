"""Versioned tables: idempotent batches, resume, and batching-independent results."""

from __future__ import annotations

import random
from datetime import datetime

from conftest import rows_of
from lexmesh import storage
from lexmesh.functions import tokens as tok
from lexmesh.operators import graph as g
from lexmesh.operators import words
from lexmesh.plans import incremental
from lexmesh.sources import adjacency

LINES = "file_name string, line_no bigint, value string"


def lines_df(spark, values, start=0):
    return spark.createDataFrame([("f", start + i, v) for i, v in enumerate(values)], LINES)


def test_word_batches_are_idempotent_and_resumable(spark):
    root = storage.fresh_dir(spark, "test-upsert")
    table = incremental.VersionedTable(spark, root, incremental.COUNTS_SCHEMA)
    b1 = lines_df(spark, ["a b", "a"])
    b2 = lines_df(spark, ["b  c"], 10)
    assert incremental.apply_word_batch(table, 1, b1)
    first = rows_of(table.current())
    assert not incremental.apply_word_batch(table, 1, b1)
    assert rows_of(table.current()) == first
    # a new handle on the same folder resumes after the last committed batch
    resumed = incremental.VersionedTable(spark, root, incremental.COUNTS_SCHEMA)
    assert resumed.last_batch() == 1
    assert not incremental.apply_word_batch(resumed, 0, b2)
    assert incremental.apply_word_batch(resumed, 2, b2)
    expected = rows_of(words.word_count(b1.unionByName(b2), tok.SPACE))
    assert rows_of(resumed.current()) == expected


def test_word_counts_do_not_depend_on_batching(spark):
    values = [f"w{i % 7} x{i % 3}  y" for i in range(40)]
    whole = rows_of(words.word_count(lines_df(spark, values), tok.SPACE))
    for size in (1, 7, 40):
        table = incremental.VersionedTable(spark, storage.fresh_dir(spark, "test-batching"), incremental.COUNTS_SCHEMA)
        for b, start in enumerate(range(0, len(values), size)):
            incremental.apply_word_batch(table, b, lines_df(spark, values[start : start + size], start))
        assert rows_of(table.current()) == whole


def test_refresh_equals_full_recompute(spark):
    rnd = random.Random(9)
    values = []
    for _ in range(45):
        d = rnd.randint(0, 6)
        values.append(f"{rnd.randint(0, 25)}\t" + ",".join(str(rnd.randint(0, 25)) for _ in range(d)))
    values += ["bad line", "3\t1,,2"]  # made-up malformed lines
    store = incremental.RecommendationStore(spark, storage.fresh_dir(spark, "test-refresh"))
    for b, start in enumerate(range(0, len(values), 10)):
        chunk = lines_df(spark, values[start : start + 10], start)
        assert incremental.apply_graph_batch(store, b, chunk)
        assert not incremental.apply_graph_batch(store, b, chunk)
    graph = adjacency.graph_rows(lines_df(spark, values))
    expected = rows_of(g.rank_candidates(g.candidates(graph), 10))
    assert rows_of(store.top.current()) == expected
    assert store.quarantine.read().count() == 2


def test_append_log_reads_one_committed_attempt_per_id(spark):
    log = storage.AppendLog(spark, storage.fresh_dir(spark, "test-log"))
    assert log.read() is None and log.last() is None
    rows = spark.createDataFrame([(1,), (2,)], "x bigint")
    log.write(0, rows)
    log.write(0, rows)  # a replayed id
    path, _ = log.reserve(1)
    rows.write.parquet(path)  # an attempt cut short before its commit
    log.write(2, rows.limit(1))
    got = sorted((r.batch_id, r.x) for r in log.read().collect())
    assert got == [(0, 1), (0, 2), (2, 1)]
    assert log.last() == 2


def write_arrivals(spark, table, rows):
    """A new data folder with one line table; ``rows`` are days of one week and values."""
    folder = storage.fresh_dir(spark, "test-arrivals")
    made = [("f", i, v, None, datetime(2026, 9, day, 12)) for i, (day, v) in enumerate(rows)]
    schema = f"{LINES}, written_at timestamp, ingested_at timestamp"
    spark.createDataFrame(made, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_word_counts_resume_within_a_week(spark):
    rows = [(1, "a b"), (8, "a"), (9, "c a")]  # the last two arrive in the same week
    store = storage.fresh_dir(spark, "test-store")
    early, late = (write_arrivals(spark, "corpus_lines", r) for r in (rows[:2], rows))
    assert rows_of(incremental.word_count_upsert(spark, early, store)) == {("a", 2): 1, ("b", 1): 1}
    for _ in range(2):  # the second time there is nothing new
        assert rows_of(incremental.word_count_upsert(spark, late, store)) == {("a", 3): 1, ("b", 1): 1, ("c", 1): 1}


def test_recommendations_resume_within_a_week(spark):
    rows = [(1, "1\t2,3"), (8, "4\t2,5"), (9, "6\t3,2,5"), (9, "2\t5")]
    store = storage.fresh_dir(spark, "test-store")
    early, late = (write_arrivals(spark, "adjacency_lines", r) for r in (rows[:2], rows))
    incremental.recommendation_refresh(spark, early, store)
    # a batch that stopped after its entries were stored, before its top ten
    stopped = incremental.RecommendationStore(spark, store)
    stopped.entries.write(stopped.top.last_batch() + 1, g.entry_rows(adjacency.graph_rows(lines_df(spark, ["6\t3,2,5"]))))
    graph = adjacency.graph_rows(lines_df(spark, [v for _, v in rows]))
    expected = rows_of(g.rank_candidates(g.candidates(graph), 10))
    for _ in range(2):
        assert rows_of(incremental.recommendation_refresh(spark, late, store)) == expected
