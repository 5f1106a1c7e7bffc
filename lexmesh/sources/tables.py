"""Readers for the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a data folder.
The readers select only the columns a job uses, so the scan reads no others
(``ReadSchema`` in the plan), and leave filters to Catalyst, which pushes them
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
ADJACENCY_LINES = "adjacency_lines"
RECOMMENDATION_REQUESTS = "recommendation_requests"
RECOMMENDATION_SNAPSHOTS = "recommendation_snapshots"
RECOMMENDATION_QUESTIONS = "recommendation_questions"

CORPUS_COLUMNS = ("file_name", "line_no", "value", "written_at", "ingested_at")
ADJACENCY_COLUMNS = ("file_name", "line_no", "value", "ingested_at")
REQUEST_COLUMNS = ("request_id", "user_id", "requested_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern for reading a table as a file stream.

    A file stream source needs a folder or a glob. The bracket makes the path
    a glob that matches only the table itself, whether it is one file or a
    folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def with_min_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a plain table scan over at least ``min_partitions`` tasks.

    Scan tasks follow file splits, so a table stored as one file or one row
    group is read by one task and everything fused into that stage (here:
    tokenizing and the partial counts) runs serially. Like ``minPartitions``
    of a text file read, a scan with fewer splits than the cluster's default
    parallelism is dealt round-robin over that many partitions before use (no
    key columns, so column pruning still reaches the scan; Spark sorts each
    input split first, which keeps the deal the same when a task is retried). Large tables have far
    more splits than that and are returned unchanged, so no shuffle is added
    where the scan is already parallel. ``df`` must be a scan without
    shuffles, for which counting partitions runs no job.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, value, written_at, ingested_at``: one row per stored
    line, spread over the cluster when the table has few splits."""
    return with_min_partitions(read_table(spark, data_dir, CORPUS_LINES, CORPUS_COLUMNS))


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, value, ingested_at``: one row per friend-list line."""
    return read_table(spark, data_dir, ADJACENCY_LINES, ADJACENCY_COLUMNS)


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, user_id, requested_at``: one row per client request."""
    return read_table(spark, data_dir, RECOMMENDATION_REQUESTS, REQUEST_COLUMNS)


def recommendation_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """``taken_at, user_id, candidate_id, rank``: stored top lists, one row per entry."""
    return read_table(spark, data_dir, RECOMMENDATION_SNAPSHOTS, ("taken_at", "user_id", "candidate_id", "rank"))


def recommendation_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, candidate_id``: pairs of users that someone asked about."""
    return read_table(spark, data_dir, RECOMMENDATION_QUESTIONS, ("user_id", "candidate_id"))
