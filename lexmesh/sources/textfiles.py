"""Plain-text sources and sinks.

Text is the only file format of the word-count and recommendation reports:
lines end in LF, words are written verbatim (no quoting or escaping), and the
text writer of Spark writes one part file per task.

Writers never replace existing files: a target folder must be new. Output
that is "replaced" on every run is kept as successive runs of an
:class:`~lexmesh.storage.AppendLog` keyed by ``run``, whose latest committed
run is the current output (:func:`new_run`, :func:`current_run`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.functions import formats
from lexmesh.storage import AppendLog


# Spark counts 4 MB for opening a file and lists up to 10,000 folders in a task each,
# so a corpus of small files would become almost as many tasks as files.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Files that are listed or scanned inside this block share tasks by their size."""
    wanted = {_OPEN_COST: str(64 << 10), _LISTING_TASKS: str(8 * spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Reads a file, or every file below a folder, as one ``value`` column.

    With ``line_sep=None`` lines end at LF, CR or CRLF, as Spark's default line
    reader does; blank lines are kept and file identity is dropped.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    with small_files(spark):
        return reader.text(path).select("value")


def read_located_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` of a text file or of every file below a folder;
    ``line_no`` counts the lines of each file from 1.

    A large file is read by several tasks, and none of them knows how many lines
    come before its part. The lines are stored once with their places in the part;
    the parts' line counts then tell where each part begins.
    """
    with small_files(spark):
        lines = spark.read.option("recursiveFileLookup", "true").text(path)
        stored = storage.materialize(
            lines.select(
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("part"),
                F.monotonically_increasing_id().alias("at"),
                "value",
            ),
            "located-lines",
        )
    parts = stored.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "part", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stored.join(starts, ["file_name", "part"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "value")


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one text line per row into the new folder ``path``.

    Spark's reader takes a U+FEFF that begins a file for a byte-order mark and
    drops it. A part file whose first line begins with that character gets one
    more in front, so that the line comes back whole.
    """
    # numbers within a task are the low 33 bits of the id
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    value = F.when(first & F.col(column).startswith("\ufeff"), F.concat(F.lit("\ufeff"), column)).otherwise(F.col(column))
    with small_files(lines.sparkSession):
        lines.select(value.alias("value")).write.option("lineSep", "\n").text(path)


def new_run(spark: SparkSession, root: str) -> tuple[AppendLog, int, str, str]:
    """Reserves the next run below ``root``: ``(log, run, folder, attempt)``.

    Write the run's files into ``folder``, then call ``log.commit(run,
    attempt)``; from then on the run is the current output of ``root``.
    """
    log = AppendLog(spark, root, "run")
    last = log.last()
    run = 0 if last is None else last + 1
    folder, attempt = log.reserve(run)
    return log, run, folder, attempt


def current_run(spark: SparkSession, root: str) -> str:
    """Folder of the latest committed run below ``root``."""
    log = AppendLog(spark, root, "run")
    last = log.last()
    path = None if last is None else log.path_of(last)
    if path is None:
        raise FileNotFoundError(f"no committed output below {root}")
    return path


def write_counts(counts: DataFrame, path: str, ordered: bool = False) -> None:
    """Stores ``word, n`` as ``word<TAB>n`` text part files in the new folder ``path``.

    With ``ordered`` the part files hold the words in UTF-8 byte order across
    files (a range-partitioned sort); otherwise each file is sorted on its own,
    which needs no extra shuffle.
    """
    lines = counts.select("word", formats.tab_count_line("word", "n").alias("line"))
    lines = lines.orderBy("word") if ordered else lines.sortWithinPartitions("word")
    write_lines(lines, path)


def store_counts(counts: DataFrame, root: str, ordered: bool = False) -> str:
    """Stores the counts as a new run below ``root``, which becomes the current
    output, and returns the run's folder; earlier runs are kept, unread."""
    log, run, folder, attempt = new_run(counts.sparkSession, root)
    write_counts(counts, folder, ordered)
    log.commit(run, attempt)
    return folder


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``word<TAB>n`` part files back as ``word STRING, n BIGINT``.

    Lines are cut at LF only and each is split at its last TAB, so words that
    hold tabs, CRs or quotes come back unchanged.
    """
    lines = read_lines(spark, path, line_sep="\n")
    cut = F.length("value") - F.length(F.substring_index("value", "\t", -1))
    return lines.select(
        F.substring("value", F.lit(1), cut - 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )
