"""Incremental maintenance of stored results as new lines arrive in batches.

Stored results live in a :class:`VersionedTable`: one Parquet snapshot per
applied batch plus a commit marker written after the snapshot. Applying a
batch is copy-on-write:

* a batch's id is the latest arrival time of its lines, so a store knows up to
  which time its lines are applied, and a later run adds only what came after;
* a batch whose id is not above the last committed id is skipped, so applying
  the same batch twice changes nothing;
* a stop between writing a snapshot and its commit leaves the old version
  current; rerunning the batch writes a new attempt, and the cut-short one is
  never read;
* resuming after a stop starts from the last committed batch;
* nothing is deleted or overwritten (see :class:`lexmesh.storage.AppendLog`).

Two stored results are kept this way:

* space-token counts (:func:`apply_word_batch`): each batch's counts are added
  to the stored rows with a full outer join on ``word``;
* every user's top ten recommendations (:func:`apply_graph_batch`): only the
  users whose candidates a batch can change are recomputed, against all lines
  applied so far. Those are the users of the new lines and every id the new
  lines list: a new list changes the pair counts of its entries, and a user's
  own new entries change that user's exclusions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmesh import storage
from lexmesh.functions import tokens as tok
from lexmesh.operators import graph as g
from lexmesh.operators import words
from lexmesh.plans import graph as graph_plans
from lexmesh.plans import text as text_plans
from lexmesh.sources import adjacency, tables

WEEK_SECONDS = 7 * 24 * 3600
TOP_K = 10

COUNTS_SCHEMA = "word string, n bigint"
TOP_SCHEMA = "user_id bigint, candidate_id bigint, mutual_count bigint, rank bigint"


class VersionedTable:
    """A table stored as one snapshot per applied batch, under ``root``.

    Snapshots live in an :class:`~lexmesh.storage.AppendLog` keyed by
    ``batch_id``; the current table is the snapshot of the highest committed
    batch. Nothing is overwritten: a rerun batch writes a new attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log = storage.AppendLog(spark, self.root, "batch_id")
        self._last: int | None = None
        self._path: str | None = None
        self._known = False

    def last_batch(self) -> int | None:
        """Id of the last committed batch, or None before the first.

        Read from the commit log once per handle, then kept up to date by
        :meth:`commit`; a new handle on the same folder resumes from disk.
        """
        if not self._known:
            self._last = self.log.last()
            self._known = True
        return self._last

    def current(self) -> DataFrame:
        """The snapshot of the last committed batch (empty before the first)."""
        last = self.last_batch()
        if self._path is None and last is not None:
            self._path = self.log.path_of(last)
        path = self._path
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def commit(self, batch_id: int, snapshot: DataFrame) -> None:
        """Writes ``snapshot`` as the version of ``batch_id`` and commits it."""
        path = self.log.write(batch_id, snapshot)
        if self._last is None or batch_id > self._last:
            self._last = batch_id
            self._path = path
        self._known = True

    def is_applied(self, batch_id: int) -> bool:
        last = self.last_batch()
        return last is not None and batch_id <= last


# --- word counts ------------------------------------------------------------


def apply_word_batch(table: VersionedTable, batch_id: int, lines: DataFrame) -> bool:
    """Adds the space-token counts of ``lines`` into ``table``.

    Returns False when the batch was applied before and nothing changed.
    """
    return apply_count_delta(table, batch_id, words.word_count(lines, tok.SPACE))


def apply_count_delta(table: VersionedTable, batch_id: int, counts: DataFrame) -> bool:
    """Adds precomputed ``word, n`` counts of one batch into ``table``.

    Returns False when the batch was applied before and nothing changed.
    """
    if table.is_applied(batch_id):
        return False
    delta = counts.select("word", F.col("n").alias("dn"))
    merged = table.current().join(delta, "word", "full_outer")
    total = (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("bigint")
    table.commit(batch_id, merged.select("word", total.alias("n")))
    return True


def _window(seconds: int) -> Column:
    return F.floor(F.unix_micros("ingested_at") / F.lit(seconds * 1_000_000)).cast("bigint")


def arrived(lines: DataFrame, after: int | None, until: int | None = None) -> DataFrame:
    """The lines with ``ingested_at`` after one time and up to another, both in
    microseconds; the range reaches the Parquet scan as a pushed filter."""
    if after is not None:
        lines = lines.where(F.col("ingested_at") > F.timestamp_micros(F.lit(after)))
    if until is not None:
        lines = lines.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(until)))
    return lines


def batch_ends(lines: DataFrame, seconds: int) -> list[int]:
    """The latest arrival time, in microseconds, in each window of ``seconds`` that
    holds lines, ascending. Only these times, one per window, reach the driver."""
    ends = lines.groupBy(_window(seconds)).agg(F.max(F.unix_micros("ingested_at")).alias("until"))
    return [r["until"] for r in ends.orderBy("until").collect()]


# After every batch is applied the tables equal the whole-table results.
WORD_COUNT_UPSERT_SQL = text_plans.WORD_COUNT_SQL
RECOMMENDATION_REFRESH_SQL = graph_plans.RECOMMEND_ALL_USERS_SQL


def word_count_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Applies ``corpus_lines`` in weekly batches of ``ingested_at`` to a stored
    count table and returns the final table (``word, n``).

    ``store`` is the table's folder. On one that has counts already, only lines
    that arrived after the last applied one are added; without it, a new table
    is made.
    """
    table = VersionedTable(spark, store or storage.fresh_dir(spark, "word-count-upsert"), COUNTS_SCHEMA)
    corpus = arrived(tables.corpus_lines(spark, data_dir), table.last_batch())
    # The arriving batches are staged in one pass: the counts of every batch,
    # partitioned by window, so each upsert reads only its own partition.
    tokens = corpus.select(
        _window(batch_seconds).alias("window"),
        F.unix_micros("ingested_at").alias("at"),
        F.explode(tok.space_tokens("value")).alias("word"),
    )
    staged_path = storage.fresh_dir(spark, "word-count-batches")
    counts = tokens.groupBy("window", "word").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("until"))
    counts.write.partitionBy("window").parquet(staged_path)
    staged = spark.read.schema("word string, n bigint, until bigint, window bigint").parquet(staged_path)
    for r in staged.groupBy("window").agg(F.max("until").alias("until")).orderBy("window").collect():
        apply_count_delta(table, r["until"], staged.where(F.col("window") == r["window"]).select("word", "n"))
    return table.current()


# --- recommendations --------------------------------------------------------


class RecommendationStore:
    """Applied adjacency lines and the current top ten per user, under ``root``.

    Append logs keyed by ``batch_id`` hold each batch's valid rows
    (``graph``), their list entries (``entries``, see
    :func:`lexmesh.operators.graph.entry_rows`; a line is named by
    ``batch_id, row_id``) and its malformed rows (``quarantine``); ``top`` is a
    :class:`VersionedTable` of ``user_id, candidate_id, mutual_count, rank``.

    Each batch appends its own rows and entries; nothing already applied is
    rewritten, and only the top-ten snapshot is written whole.
    """

    LINE_KEYS = ("batch_id", "row_id")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.graph = storage.AppendLog(spark, f"{self.root}/graph")
        self.entries = storage.AppendLog(spark, f"{self.root}/entries")
        self.quarantine = storage.AppendLog(spark, f"{self.root}/quarantine")
        self.top = VersionedTable(spark, f"{self.root}/top", TOP_SCHEMA)

    def entries_with(self, batch_id: int) -> DataFrame:
        """Entries of all applied batches and of ``batch_id``. A batch that stopped
        before its top ten was stored is not applied; its lines come again."""
        current = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"))
        applied = self.top.log.chosen().select("batch_id").unionByName(current)
        return self.entries.read().join(applied, "batch_id", "left_semi")


def affected_users(rows: DataFrame) -> DataFrame:
    """``user_id`` of every id whose candidates new graph rows can change."""
    ids = rows.select(F.explode(F.concat(F.array("user_id"), "friends")).alias("user_id"))
    return ids.distinct()


def apply_graph_batch(store: RecommendationStore, batch_id: int, lines: DataFrame, k: int = TOP_K) -> bool:
    """Applies new adjacency lines to ``store``; False if already applied."""
    if store.top.is_applied(batch_id):
        return False
    classified = adjacency.classify(lines.select("file_name", "line_no", "value"))
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
    store.quarantine.write(batch_id, bad)
    rows = classified.where(F.col("reason").isNull()).select(*adjacency.GRAPH_COLUMNS)
    # Row ids are taken from the written rows, so they are fixed once written.
    new_rows = store.spark.read.parquet(store.graph.write(batch_id, rows))
    store.entries.write(batch_id, g.entry_rows(new_rows))
    if store.top.last_batch() is None:
        # The first batch changes every user, so expanding its lines directly
        # is cheaper than the per-user path below, with the same result.
        store.top.commit(batch_id, g.rank_candidates(g.candidates(new_rows), k))
        return True
    changed = affected_users(new_rows)
    members = store.entries_with(batch_id)
    fresh = g.rank_candidates(g.candidates_for_users(None, changed, members, store.LINE_KEYS), k)
    kept = store.top.current().join(changed, "user_id", "left_anti")
    store.top.commit(batch_id, kept.unionByName(fresh))
    return True


def recommendation_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None, batch_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Applies ``adjacency_lines`` in weekly batches of ``ingested_at`` and
    returns the final stored top ten of every user.

    ``store`` is the store's folder. On one that has lines already, only those
    that arrived after the last applied one are added; without it, a new store
    is made.
    """
    kept = RecommendationStore(spark, store or storage.fresh_dir(spark, "recommendation-refresh"))
    after = kept.top.last_batch()
    lines = arrived(tables.adjacency_lines(spark, data_dir), after)
    for until in batch_ends(lines, batch_seconds):
        apply_graph_batch(kept, until, arrived(lines, after, until))
        after = until
    return kept.top.current()
