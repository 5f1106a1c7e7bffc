"""Column expressions for the text report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def colon_line(word: str | Column, n: str | Column) -> Column:
    """``word: n``, the PySpark word-count print format."""
    return F.format_string("%s: %d", _col(word), _col(n))


def padded_line(word: str | Column, n: str | Column) -> Column:
    """Count right-aligned to width seven (wider when needed), a space, the word.

    This is the ``uniq -c`` layout. ``lpad`` would truncate counts of more than
    seven digits, so ``%7d`` is used instead.
    """
    return F.format_string("%7d %s", _col(n), _col(word))


def tab_count_line(word: str | Column, n: str | Column) -> Column:
    """``word<TAB>n``, the MapReduce text output format."""
    return F.concat(_col(word), F.lit("\t"), _col(n).cast("string"))


def recommendation_line(user_id: str | Column, ids: str | Column) -> Column:
    """``user<TAB>c1,c2,...``; with no candidate, the bare id and no TAB."""
    joined = F.array_join(_col(ids), ",")
    return F.concat_ws("\t", _col(user_id).cast("string"), F.nullif(joined, F.lit("")))


def adjacency_line(user_id: str | Column, friends: str | Column) -> Column:
    """``user<TAB>f1,f2,...``; an empty list keeps the TAB."""
    return F.concat(_col(user_id).cast("string"), F.lit("\t"), F.array_join(_col(friends), ","))
