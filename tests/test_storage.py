"""Shared-folder helpers: written tables and append logs."""

from __future__ import annotations

from conftest import rows_of
from lexmesh import storage


def test_fresh_dirs_are_distinct_and_below_the_shared_folder(spark):
    a, b = storage.fresh_dir(spark, "x"), storage.fresh_dir(spark, "x")
    assert a != b
    assert a.startswith(storage.shared_dir(spark))


def test_materialize_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, [2, 3], None), (1, [2, 3], None), (4, [], "z")], "a bigint, b array<bigint>, c string")
    out = storage.materialize(df, "test-materialize")
    assert out.schema == df.schema
    assert rows_of(out) == rows_of(df)


def test_append_log_paths(spark):
    log = storage.AppendLog(spark, storage.fresh_dir(spark, "test-paths"), key="run")
    assert log.path_of(0) is None
    path, attempt = log.reserve(0)
    spark.range(3).write.parquet(path)
    assert log.path_of(0) is None  # written but not committed
    log.commit(0, attempt)
    assert log.path_of(0).endswith(f"run=0/attempt={attempt}")
    assert spark.read.parquet(log.path_of(0)).count() == 3
