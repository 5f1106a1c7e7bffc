"""Adjacency-list loader: validate ``user<TAB>id,id,...`` lines and parse them.

The loader never drops a line silently: every input row is either a graph row
(:func:`graph_rows`) or a quarantined row with the first rule it breaks
(:func:`quarantine`). Parsing is one projection of built-in expressions, so it
fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh.functions import adjacency as adj

GRAPH_COLUMNS = ("file_name", "line_no", "user_id", "friends")


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``user_id``, ``friends`` and ``reason`` (null for a valid line).

    ``lines`` needs a ``value`` column; other columns pass through.
    """
    value = F.col("value")
    return (
        lines.withColumn("_user_text", adj.user_field(value))
        .withColumn("_list_text", adj.list_field(value))
        .withColumn("user_id", F.col("_user_text").try_cast("bigint"))
        .withColumn("friends", adj.parsed_entries(F.col("_list_text")))
        .withColumn(
            "reason",
            adj.reason(value, F.col("_user_text"), F.col("_list_text"), F.col("user_id"), F.col("friends")),
        )
        .drop("_user_text", "_list_text")
    )


def graph_rows(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows as ``file_name, line_no, user_id, friends ARRAY<BIGINT>``.

    Repeated rows stay repeated; an empty list is an empty array.
    """
    return classify(lines).where(F.col("reason").isNull()).select(*GRAPH_COLUMNS, *extra)


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed rows as ``file_name, line_no, value, reason``."""
    return classify(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Writes the malformed rows to a new Parquet table at ``path`` and returns it.

    ``path`` must not exist yet; nothing is overwritten.
    """
    quarantine(lines).write.parquet(path)
    return lines.sparkSession.read.parquet(path)
