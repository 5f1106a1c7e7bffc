"""Structured Streaming recommendations.

* :func:`start_recommendation_stream` reads adjacency lines as a stream and
  keeps every user's top ten current in a
  :class:`~lexmesh.plans.incremental.RecommendationStore`: each micro-batch is
  one incremental batch, keyed by its micro-batch id, so a replayed
  micro-batch is recognised as applied and skipped.
* :func:`start_request_answers` answers requests as they stream in against a
  table of every user's top-ten list computed once from the graph. Repeated
  request ids are dropped by streaming de-duplication (state keyed by
  ``request_id``, spread over the shuffle partitions), and answers go to an
  append log keyed by the micro-batch id, read once per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexmesh import storage
from lexmesh.operators import graph as g
from lexmesh.operators import recommend as rec
from lexmesh.plans import graph as graph_plans
from lexmesh.plans import incremental
from lexmesh.sources import adjacency, tables
from lexmesh.streaming.wordcount import read_stream

TOP_K = 10

# Once the stream has read the whole table, the sinks hold these results.
RECOMMENDATION_STREAM_SQL = graph_plans.RECOMMEND_ALL_USERS_SQL
REQUEST_ANSWERS_STREAM_SQL = graph_plans.REQUEST_ANSWERS_SQL


def start_recommendation_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts keeping the top ten of every user current from the lines at ``source``."""
    store = incremental.RecommendationStore(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.apply_graph_batch(store, batch_id, batch, TOP_K)

    lines = read_stream(spark, source, max_files_per_trigger).select("file_name", "line_no", "value")
    writer = lines.writeStream.queryName("recommendation_stream").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def recommendation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the folder's ``adjacency_lines`` to the end and returns the stored
    top ten per user (``user_id, candidate_id, mutual_count, rank``)."""
    root = storage.fresh_dir(spark, "recommendation-stream")
    source = tables.stream_path(data_dir, tables.ADJACENCY_LINES)
    start_recommendation_stream(spark, source, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return incremental.RecommendationStore(spark, f"{root}/store").top.current()


def write_all_lists(graph: DataFrame, path: str, k: int = TOP_K) -> DataFrame:
    """Writes ``user_id, recommendations`` of every user with a candidate."""
    rec.top_lists(g.rank_candidates(g.candidates(graph), k)).write.parquet(path)
    return graph.sparkSession.read.parquet(path)


def start_request_answers(
    spark: SparkSession,
    source: str,
    lists_path: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts answering the requests at ``source`` from the lists at ``lists_path``."""

    log = storage.AppendLog(spark, sink)

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Only the lists of this micro-batch's users are read into the join:
        # the semi-join keeps the small side as the build side, so the lists
        # table is scanned, never shuffled.
        users = batch.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        lists = spark.read.parquet(lists_path).join(users, "user_id", "left_semi")
        answers = rec.request_answers(batch, lists)
        log.write(batch_id, answers)

    requests = read_stream(spark, source, max_files_per_trigger).select("request_id", "user_id")
    fresh = requests.dropDuplicates(["request_id"])
    writer = fresh.writeStream.queryName("request_answers_stream").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(answer)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


ANSWER_SCHEMA = "request_id bigint, user_id bigint, recommendations array<bigint>"


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """``request_id, user_id, recommendations`` of every committed micro-batch."""
    rows = storage.AppendLog(spark, sink).read()
    if rows is None:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return rows.select("request_id", "user_id", "recommendations")


def request_answers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the folder's ``recommendation_requests`` as a stream against its
    ``adjacency_lines``; returns ``request_id, user_id, recommendations``."""
    root = storage.fresh_dir(spark, "request-answers-stream")
    graph = adjacency.graph_rows(tables.adjacency_lines(spark, data_dir))
    write_all_lists(graph, f"{root}/lists")
    source = tables.stream_path(data_dir, tables.RECOMMENDATION_REQUESTS)
    start_request_answers(spark, source, f"{root}/lists", f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return read_answers(spark, f"{root}/sink")
