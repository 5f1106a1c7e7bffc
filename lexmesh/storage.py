"""Where jobs put the files they write.

Output that must outlive a returned DataFrame (report files, quarantine
tables, versioned tables, streaming checkpoints) goes below the shared folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; this module never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises when the session names none, since every executor must be able to
    reach the files written there.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach "
            "(for example on HDFS or object storage) before running jobs that write files"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, for one run."""
    return f"{shared_dir(spark)}/lexmesh/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared folder and reads it back.

    This cuts the lineage in one pass (an eager ``checkpoint()`` computes its
    input twice unless it is cached), and a lost executor later re-reads the
    written files instead of recomputing the plan. The read-back also gives the
    optimizer exact file sizes for its join choices.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class AppendLog:
    """Outputs keyed by an integer id, written at most once per id as seen by
    readers, and never deleted or overwritten.

    Every write goes to a new attempt folder,
    ``root/data/<key>=<id>/attempt=<a>``; after it completes, a commit row
    ``(<key>, attempt)`` is appended to ``root/commits``. Readers take, per id,
    the smallest committed attempt, so an attempt cut short by a failure is
    never read, a replayed id (after a restart) is read once, and the highest
    committed id is the current one. Cleaning up superseded attempts is left
    to the operator; the library removes nothing it did not create in the
    same run.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "batch_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def reserve(self, key_value: int) -> tuple[str, str]:
        """A new attempt folder for ``key_value``: ``(path, attempt)``."""
        attempt = "a" + uuid.uuid4().hex
        return f"{self.root}/data/{self.key}={key_value}/attempt={attempt}", attempt

    def commit(self, key_value: int, attempt: str) -> None:
        row = self.spark.range(1).select(
            F.lit(key_value).cast("bigint").alias(self.key), F.lit(attempt).alias("attempt")
        )
        row.write.mode("append").parquet(f"{self.root}/commits")

    def write(self, key_value: int, df: DataFrame) -> str:
        """Writes ``df`` as Parquet for ``key_value`` and commits it; returns the path."""
        path, attempt = self.reserve(key_value)
        df.write.parquet(path)
        self.commit(key_value, attempt)
        return path

    def chosen(self) -> DataFrame:
        """``<key>, attempt``: the attempt read for each committed id."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], f"{self.key} bigint, attempt string")
        return commits.groupBy(self.key).agg(F.min("attempt").alias("attempt"))

    def last(self) -> int | None:
        """The highest committed id, or None before the first commit."""
        row = self.chosen().agg(F.max(self.key).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def path_of(self, key_value: int) -> str | None:
        """Folder of the attempt read for ``key_value``, if it is committed."""
        row = self.chosen().where(F.col(self.key) == key_value).first()
        return None if row is None else f"{self.root}/data/{self.key}={key_value}/attempt={row['attempt']}"

    def read(self) -> DataFrame | None:
        """Parquet rows of every committed id, with the ``<key>`` column; None
        before the first commit."""
        chosen = self.chosen()
        if chosen.isEmpty():
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/data")
        data = reader.parquet(f"{self.root}/data")
        return data.join(chosen, [self.key, "attempt"], "left_semi").drop("attempt")
