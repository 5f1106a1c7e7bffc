"""Running totals inside groups of any size.

A plain window over a group sorts the whole group in one task, which fails
when one group (a hot source, a common length) holds a large part of the rows.
Here every group is cut into hash buckets; the few bucket totals give each
bucket its starting value and the window only runs inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def with_running_total(
    rows: DataFrame, keys: list[str], spread: Column, order: list[str], amount: Column, name: str, buckets: Column | int = BUCKETS
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over the rows before it in
    its group of ``keys`` (0 for the first one).

    Rows of a group are ordered by hash bucket of ``spread`` and then by
    ``order``; ties in ``order`` take any order. ``buckets`` is the number of
    buckets of a row's group, which should grow with the size of its rows. ``rows``
    is read twice, so pass a stored table or a plain scan. Null keys form a group
    of their own.
    """
    count = F.lit(buckets) if isinstance(buckets, int) else buckets
    # a struct is never null itself, so the join below keeps the partitions of the window
    place = F.struct(F.struct(*keys).alias("of"), F.pmod(F.xxhash64(spread), count).alias("bucket"))
    cut = rows.withColumn("_bucket", place).withColumn("_amount", amount.cast("long"))
    totals = cut.groupBy("_bucket").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy("_bucket.of").orderBy("_bucket.bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = cut.withColumn("_inside", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
    return inside.join(starts, "_bucket").select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name))


def with_start(rows: DataFrame, outer: list[str], inner: str, amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all rows before it in the
    order of ``outer`` and ``inner``, which holds no nulls.

    One task counts through the totals of each value of ``outer``, and one per
    value through its rows. ``rows`` is read twice.
    """
    so_far = Window.orderBy(*outer).rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(*outer).agg(F.sum(amount).alias("_sum"))
    starts = groups.select(*outer, F.coalesce(F.sum("_sum").over(so_far), F.lit(0)).alias("_start"))
    before = Window.partitionBy(*outer).orderBy(inner).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(before), F.lit(0)))
    return inside.join(starts, outer).select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name))
