"""Validation and parsing of adjacency lines."""

from __future__ import annotations

import pytest

from lexmesh.sources import adjacency

SCHEMA = "file_name string, line_no bigint, value string"

# Made-up lines and the first rule each breaks (None: valid).
CASES = [
    ("1\t2,3", None, 1, [2, 3]),
    ("7\t", None, 7, []),
    ("007\t0002,10", None, 7, [2, 10]),
    ("1\t2,3\tx y", None, 1, [2, 3]),
    ("1\t\tanything", None, 1, []),
    ("1\t2,2,1", None, 1, [2, 2, 1]),
    ("9223372036854775807\t9223372036854775807", None, 9223372036854775807, [9223372036854775807]),
    ("", "blank", None, None),
    ("7", "no_tab", None, None),
    ("1 2,3", "no_tab", None, None),
    (" ", "no_tab", None, None),
    ("\t1,2", "bad_user", None, None),
    ("a\t1", "bad_user", None, None),
    ("1 \t2", "bad_user", None, None),
    ("１\t2", "bad_user", None, None),
    ("1\t2,3,", "bad_list", None, None),
    ("1\t,2", "bad_list", None, None),
    ("1\t2,,3", "bad_list", None, None),
    ("1\t2,x", "bad_list", None, None),
    ("1\t2, 3", "bad_list", None, None),
    ("1\t2,3\r", "bad_list", None, None),
    ("1\r\t2", "bad_user", None, None),
    ("9223372036854775808\t1", "overflow", None, None),
    ("1\t2,99999999999999999999", "overflow", None, None),
    ("x\t99999999999999999999", "bad_user", None, None),
]


@pytest.mark.parametrize("value,reason,user,friends", CASES)
def test_classify(spark, value, reason, user, friends):
    df = spark.createDataFrame([("f", 1, value)], SCHEMA)
    row = adjacency.classify(df).collect()[0]
    assert row.reason == reason
    if reason is None:
        assert row.user_id == user
        assert row.friends == friends


def test_valid_and_quarantined_partition_the_input(spark):
    rows = [("f", i, v) for i, (v, *_rest) in enumerate(CASES)]
    rows += [("f", 0, CASES[0][0])]  # a repeated line stays repeated
    df = spark.createDataFrame(rows, SCHEMA)
    valid = adjacency.graph_rows(df).count()
    bad = adjacency.quarantine(df).count()
    assert valid + bad == len(rows)
    assert valid == sum(1 for c in CASES if c[1] is None) + 1


def test_long_lists_are_parsed_whole(spark):
    ids = list(range(1, 100_001))
    text = ",".join(map(str, ids))
    df = spark.createDataFrame([("f", 1, f"7\t{text}"), ("f", 2, f"7\t{text},")], SCHEMA)
    good, bad = adjacency.classify(df).orderBy("line_no").collect()
    assert good.reason is None and good.friends == ids
    assert bad.reason == "bad_list"
