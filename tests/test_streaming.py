"""Streaming queries: stop and restart on a growing folder of files gives the
batch result, with no lost or doubled rows."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of
from lexmesh import storage
from lexmesh.functions import tokens as tok
from lexmesh.operators import graph as g
from lexmesh.operators import words
from lexmesh.plans import incremental
from lexmesh.sources import adjacency
from lexmesh.streaming import recommend as rstream
from lexmesh.streaming import wordcount as wstream

CORPUS = "file_name string, line_no bigint, value string, written_at timestamp, ingested_at timestamp"
ADJ = "file_name string, line_no bigint, value string, ingested_at timestamp"
REQ = "request_id bigint, user_id bigint, requested_at timestamp"

T0 = dt.datetime(2026, 9, 1)


def corpus_rows(seed: int, n: int):
    """Made-up corpus lines with odd whitespace, late and undated rows."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        written = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 6))
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 2, 3, 5]), minutes=rnd.randint(0, 90))
        value = " ".join(rnd.choice(["a", "b", "", "c\td", "e\r"]) for _ in range(rnd.randint(0, 4)))
        out.append(("f", i, value, written if rnd.random() > 0.1 else None, written + late))
    return out


def stage(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_word_count_stream_restarts_without_loss(spark):
    root = storage.fresh_dir(spark, "test-wc-stream")
    rows = corpus_rows(1, 300)
    stage(spark, f"{root}/in", rows[:100], CORPUS, "part1")
    stage(spark, f"{root}/in", rows[100:200], CORPUS, "part2")
    q = wstream.start_word_count(spark, f"{root}/in/*", f"{root}/sink", f"{root}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    stage(spark, f"{root}/in", rows[200:], CORPUS, "part3")
    q = wstream.start_word_count(spark, f"{root}/in/*", f"{root}/sink", f"{root}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(wstream.latest(spark, f"{root}/sink", ["word"], wstream.COUNT_SCHEMA))
    whole = rows_of(words.word_count(spark.createDataFrame(rows, CORPUS), tok.SPACE))
    assert got == whole


def test_compaction_keeps_the_running_counts(spark):
    root = storage.fresh_dir(spark, "test-compact")
    rows = corpus_rows(3, 240)
    for k in range(4):
        stage(spark, f"{root}/in", rows[k * 60 : (k + 1) * 60], CORPUS, f"part{k}")
    q = wstream.start_word_count(
        spark, f"{root}/in/*", f"{root}/sink", f"{root}/cp", max_files_per_trigger=1, compact_every=2
    )
    q.awaitTermination()
    assert storage.AppendLog(spark, f"{root}/sink/snapshots").last() == 3
    got = rows_of(wstream.latest(spark, f"{root}/sink", ["word"], wstream.COUNT_SCHEMA))
    assert got == rows_of(words.word_count(spark.createDataFrame(rows, CORPUS), tok.SPACE))


def test_windowed_stream_drops_late_and_undated_lines(spark):
    root = storage.fresh_dir(spark, "test-win-stream")
    rows = corpus_rows(2, 300)
    # the newest days arrive first, and older, on-time lines after a restart
    rows.sort(key=lambda r: r[4], reverse=True)
    rows += [("f", 900, "older line", T0 - dt.timedelta(days=30), T0 - dt.timedelta(days=30))]
    for k in range(4):
        stage(spark, f"{root}/in", rows[k * 100 : (k + 1) * 100], CORPUS, f"part{k}")
        q = wstream.start_windowed_count(spark, f"{root}/in/*", f"{root}/sink", f"{root}/cp", max_files_per_trigger=1)
        q.awaitTermination()
    daily = wstream.latest(spark, f"{root}/sink", ["window_start", "word"], wstream.DAILY_SCHEMA)
    got = {(r.window_start, r.word): r.n for r in daily.collect()}
    expected = {}
    for _, _, value, written, ingested in rows:
        if written is None:
            continue
        day = dt.datetime(written.year, written.month, written.day)
        if ingested > day + dt.timedelta(days=3):
            continue
        for w in value.replace("\t", " ").replace("\r", " ").split(" "):
            if w:
                expected[(day, w)] = expected.get((day, w), 0) + 1
    assert got == expected


def adjacency_rows(seed: int, n: int):
    """Made-up adjacency lines, a few of them deliberately broken."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        d = rnd.randint(0, 5)
        value = f"{rnd.randint(0, 20)}\t" + ",".join(str(rnd.randint(0, 20)) for _ in range(d))
        out.append(("a", i, value if rnd.random() > 0.05 else "broken", T0))
    return out


def test_recommendation_stream_restarts(spark):
    root = storage.fresh_dir(spark, "test-rec-stream")
    rows = adjacency_rows(4, 90)
    for k in range(2):
        stage(spark, f"{root}/in", rows[k * 30 : (k + 1) * 30], ADJ, f"part{k}")
    q = rstream.start_recommendation_stream(spark, f"{root}/in/*", f"{root}/store", f"{root}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    stage(spark, f"{root}/in", rows[60:], ADJ, "part2")
    q = rstream.start_recommendation_stream(spark, f"{root}/in/*", f"{root}/store", f"{root}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(incremental.RecommendationStore(spark, f"{root}/store").top.current())
    graph = adjacency.graph_rows(spark.createDataFrame(rows, ADJ))
    assert got == rows_of(g.rank_candidates(g.candidates(graph), 10))


def test_request_answers_stream_answers_each_request_once(spark):
    root = storage.fresh_dir(spark, "test-req-stream")
    adj = spark.createDataFrame([("a", 1, "1\t2,3", T0), ("a", 2, "2\t1", T0)], ADJ)
    rstream.write_all_lists(adjacency.graph_rows(adj), f"{root}/lists")
    reqs = [(10, 2, T0), (11, None, T0), (12, 99, T0), (13, 3, T0)]
    stage(spark, f"{root}/in", reqs[:2], REQ, "part1")
    stage(spark, f"{root}/in", [reqs[1], reqs[2], reqs[3], reqs[0]], REQ, "part2")
    q = rstream.start_request_answers(spark, f"{root}/in/*", f"{root}/lists", f"{root}/sink", f"{root}/cp", 1)
    q.awaitTermination()
    got = sorted((r.request_id, r.user_id, tuple(r.recommendations)) for r in rstream.read_answers(spark, f"{root}/sink").collect())
    assert got == [(10, 2, (3,)), (11, None, ()), (12, 99, ()), (13, 3, (2,))]
