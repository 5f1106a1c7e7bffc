"""Structured Streaming word counts.

Both queries read corpus lines as a Parquet file stream. Every micro-batch is
counted on its own and its counts are added to a log; the current table is the
sum over the log. So the stream keeps no state, nothing expires, and lines count
in whatever order they arrive:

* each micro-batch writes its counts under its id
  (:class:`lexmesh.storage.AppendLog`), and readers take one committed attempt
  per id, so a micro-batch replayed after a failure is not counted twice and
  nothing is overwritten;
* the source offsets live in the checkpoint folder, so a restarted query
  continues where the last committed micro-batch ended;
* every ``compact_every`` micro-batches the current table is written as a
  snapshot keyed by the micro-batch id (:func:`compact`), and readers add the
  batches after it to the newest snapshot. Older folders are left in place,
  never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexmesh import storage
from lexmesh.functions import tokens as tok
from lexmesh.operators import words
from lexmesh.plans import text as text_plans
from lexmesh.sources import tables

DAY_SECONDS = 24 * 3600
# Lines that arrive more than this long after the end of their day are late.
LATE_AFTER_SECONDS = 48 * 3600

COUNT_SCHEMA = "word string, n bigint"
DAILY_SCHEMA = "window_start timestamp, word string, n bigint"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` (a file, folder or glob) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


COMPACT_EVERY = 100


def _batch_writer(
    spark: SparkSession, sink: str, count: Callable[[DataFrame], DataFrame], keys: Sequence[str], schema: str, compact_every: int
):
    log = storage.AppendLog(spark, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, count(batch))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, sink, keys, schema)

    return write


def _start(
    lines: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    name: str,
    available_now: bool,
    keys: Sequence[str],
    schema: str,
    compact_every: int,
) -> StreamingQuery:
    writer = (
        lines.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(lines.sparkSession, sink, count, keys, schema, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest(spark: SparkSession, sink: str, keys: Sequence[str], schema: str, value: str = "n") -> DataFrame:
    """Current rows of a sink: the sum over all micro-batches per key.

    ``schema`` describes the result, which is empty before the first commit.
    """
    snapshots = storage.AppendLog(spark, f"{sink}/snapshots")
    since = snapshots.last()
    rows = storage.AppendLog(spark, sink).read()
    if since is not None:
        base = spark.read.parquet(snapshots.path_of(since)).withColumn("batch_id", F.lit(since))
        # the pushed-down filter on the partition column skips older folders
        rows = base if rows is None else base.unionByName(rows.where(F.col("batch_id") > since))
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def compact(spark: SparkSession, sink: str, keys: Sequence[str], schema: str, value: str = "n") -> int | None:
    """Writes the current rows of ``sink`` as a snapshot at its last committed
    micro-batch and returns that id (None when nothing is committed)."""
    last = storage.AppendLog(spark, sink).last()
    if last is None:
        return None
    current = latest(spark, sink, keys, schema, value)
    storage.AppendLog(spark, f"{sink}/snapshots").write(last, current.select(*keys, value))
    return last


def running_counts(lines: DataFrame) -> DataFrame:
    """``word, n`` of the space tokens of one micro-batch."""
    return words.word_count(lines, tok.SPACE)


def start_word_count(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the running space-token count of the lines at ``source``."""
    lines = read_stream(spark, source, max_files_per_trigger)
    return _start(
        lines, running_counts, sink, checkpoint, "word_count_stream", available_now, ["word"], COUNT_SCHEMA, compact_every
    )


def daily_counts(lines: DataFrame) -> DataFrame:
    """``window_start, word, n`` of whitespace tokens per UTC day of
    ``written_at``, without late lines and lines of unknown write time."""
    day = F.floor(F.unix_seconds("written_at") / F.lit(DAY_SECONDS)) * F.lit(DAY_SECONDS)
    deadline_micros = (day + F.lit(DAY_SECONDS + LATE_AFTER_SECONDS)) * F.lit(1_000_000)
    on_time = F.unix_micros("ingested_at") <= deadline_micros
    dated = lines.where(F.col("written_at").isNotNull()).withColumn("window_start", F.timestamp_seconds(day))
    toks = dated.where(on_time).select("window_start", F.explode(tok.whitespace_pieces("value")).alias("word"))
    return toks.where(F.col("word") != "").groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def start_windowed_count(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the per-day whitespace-token count of the lines at ``source``."""
    lines = read_stream(spark, source, max_files_per_trigger)
    keys = ["window_start", "word"]
    return _start(
        lines, daily_counts, sink, checkpoint, "word_count_windowed_stream", available_now, keys, DAILY_SCHEMA, compact_every
    )


# Once the stream has read the whole table, the sinks hold these results.
WORD_COUNT_STREAM_SQL = text_plans.WORD_COUNT_SQL
WORD_COUNT_WINDOWED_STREAM_SQL = r"""
SELECT make_timestamp(day_us) AS window_start, word, count(*) AS n FROM (
  SELECT CAST(floor(epoch_us(written_at) / 86400000000) AS BIGINT) * 86400000000 AS day_us, ingested_at,
         unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM corpus_lines WHERE written_at IS NOT NULL)
WHERE epoch_us(ingested_at) <= day_us + 259200000000
GROUP BY day_us, word
"""


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the folder's ``corpus_lines`` to the end and returns the running
    counts (``word, n``) from the sink table."""
    root = storage.fresh_dir(spark, "word-count-stream")
    source = tables.stream_path(data_dir, tables.CORPUS_LINES)
    start_word_count(spark, source, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return latest(spark, f"{root}/sink", ["word"], COUNT_SCHEMA)


def word_count_windowed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the folder's ``corpus_lines`` to the end and returns the per-day
    counts (``window_start, word, n``) from the sink table."""
    root = storage.fresh_dir(spark, "word-count-windowed-stream")
    source = tables.stream_path(data_dir, tables.CORPUS_LINES)
    start_windowed_count(spark, source, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return latest(spark, f"{root}/sink", ["window_start", "word"], DAILY_SCHEMA)
