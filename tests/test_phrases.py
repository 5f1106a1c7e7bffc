"""Frequent phrases, spelling variants, located lines and report files."""

from __future__ import annotations

import random
from collections import Counter

from lexmesh.operators import phrases
from lexmesh.plans import text
from lexmesh.sources import textfiles


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(6)
    set_phrase = "one two three four five six seven".split()
    lines = [[rng.choice("abc") for _ in range(rng.randrange(9))] for _ in range(150)]
    lines += [[rng.choice("abc"), *set_phrase, rng.choice("abc")] for _ in range(20)] + [["a"] * 30, ["a"] * 30]
    expected = Counter()
    for words in lines:
        expected.update({(" ".join(words[i:j]), j - i) for i in range(len(words)) for j in range(i + 2, len(words) + 1)})
    frame = spark.createDataFrame([(w,) for w in lines], "words array<string>")
    found = {(r.phrase, r.words): r.lines for r in phrases.frequent_phrases(frame, 12).collect()}
    assert found == {key: n for key, n in expected.items() if n >= 12}
    assert (" ".join(set_phrase), 7) in found
    assert phrases.frequent_phrases(frame, 1000).count() == 0


def _differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_all_comparisons(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choice("ab́\U0001f600é") for _ in range(rng.randrange(1, 6))) for _ in range(150)} | {"x" * 500, "x" * 501})
    counts = {w: 1 + i % 4 for i, w in enumerate(words)}
    expected = set()
    for i, a in enumerate(words):
        for b in words[:i]:
            if _differ_by_one(a, b):
                first, second = sorted((a, b), key=lambda w: (-counts[w], w.encode()))
                expected.add((first, second, counts[first], counts[second]))
    found = phrases.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_line_numbers_of_files_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "large.txt").write_bytes("".join(f"line {i}{end}" for i, end in enumerate(["\n", "\r\n", "\r", "\n"] * 5000, 1)).encode())
    (tmp_path / "small.txt").write_bytes("﻿first\n\nthird".encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = textfiles.read_located_lines(spark, str(tmp_path))
        found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("large.txt", i): f"line {i}" for i in range(1, 20_001)}
    assert found == expected | {("small.txt", 1): "first", ("small.txt", 2): "", ("small.txt", 3): "third"}


def test_report_keeps_words_that_begin_with_a_byte_order_mark(spark, tmp_path):
    rows = [("f", 1, "﻿alpha beta", None, None)]
    schema = "file_name string, line_no long, value string, written_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            found = {(r.style, r.word, r.n, r.line) for r in text.word_count_report(spark, str(tmp_path)).collect()}
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert found == {
            ("colon", "﻿alpha", 1, "﻿alpha: 1"), ("colon", "beta", 1, "beta: 1"),
            ("padded", "﻿alpha", 1, "      1 ﻿alpha"), ("padded", "beta", 1, "      1 beta"),
        }
