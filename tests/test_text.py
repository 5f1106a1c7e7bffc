"""Tokenizers, word counts and text files on small hand-built corpora."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from lexmesh.functions import tokens as tok
from lexmesh.operators import sketches, words
from lexmesh.sources import textfiles
from lexmesh import storage

CORPUS_SCHEMA = "file_name string, line_no bigint, value string"


def corpus(spark, text: str, name: str = "f.txt"):
    """Stored lines of one made-up file: cut at LF, one final LF dropped."""
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    rows = [(name, i + 1, v) for i, v in enumerate(pieces)]
    return spark.createDataFrame(rows, CORPUS_SCHEMA)


# Made-up whole-file inputs, odd whitespace included, and the counts each rule
# gives (space, whitespace, space_lf).
CASES = [
    ("a b a\n", {"a": 2, "b": 1}, {"a": 2, "b": 1}, {"a": 2, "b": 1}),
    ("A a a,\n", {"A": 1, "a": 1, "a,": 1}, {"A": 1, "a": 1, "a,": 1}, {"A": 1, "a": 1, "a,": 1}),
    (" a  b \n", {"": 3, "a": 1, "b": 1}, {"a": 1, "b": 1}, {"": 3, "a": 1, "b": 1}),
    ("a\n\nb\n", {"": 1, "a": 1, "b": 1}, {"a": 1, "b": 1}, {"": 1, "a": 1, "b": 1}),
    ("a\tb a\n", {"a\tb": 1, "a": 1}, {"a": 2, "b": 1}, {"a\tb": 1, "a": 1}),
    ("a b\r\nb a\r\n", {"a": 2, "b": 2}, {"a": 2, "b": 2}, {"a": 1, "b\r": 1, "b": 1, "a\r": 1}),
    ("a\rb\n", {"a": 1, "b": 1}, {"a": 1, "b": 1}, {"a\rb": 1}),
    ("a\fb\vc\xa0d\n", {"a\fb\vc\xa0d": 1}, {"a": 1, "b\vc\xa0d": 1}, {"a\fb\vc\xa0d": 1}),
    ("\n", {"": 1}, {}, {"": 1}),
    ("", {}, {}, {}),
    ("a ", {"a": 1, "": 1}, {"a": 1}, {"a": 1, "": 1}),
    ("﻿x y​z\n", {"﻿x": 1, "y​z": 1}, {"﻿x": 1, "y​z": 1}, {"﻿x": 1, "y​z": 1}),
]


@pytest.mark.parametrize("text,space,whitespace,space_lf", CASES)
def test_three_rules(spark, text, space, whitespace, space_lf):
    lines = corpus(spark, text)
    for rule, expected in ((tok.SPACE, space), (tok.WHITESPACE, whitespace), (tok.SPACE_LF, space_lf)):
        got = {r.word: r.n for r in words.word_count(lines, rule).collect()}
        assert got == expected, rule


def test_token_table_keeps_line_identity(spark):
    lines = corpus(spark, "a b\n\nc\n")
    got = rows_of(words.tokenize(lines, tok.SPACE))
    assert got == Counter({("f.txt", 1, "a"): 1, ("f.txt", 1, "b"): 1, ("f.txt", 2, ""): 1, ("f.txt", 3, "c"): 1})


def test_sorted_counts_use_byte_order(spark):
    lines = corpus(spark, "b a B é a\n")
    got = [(r.word, r.n) for r in words.word_count_sorted(lines, tok.SPACE_LF).collect()]
    assert got == [("B", 1), ("a", 2), ("b", 1), ("é", 1)]
    lines = corpus(spark, " b\n")
    assert [r.word for r in words.word_count_sorted(lines, tok.SPACE_LF).collect()] == ["", "b"]


def test_top_words_rank_ties_by_word(spark):
    lines = corpus(spark, "b a c b a d\n")
    got = [(r.word, r.n, r.rank) for r in words.top_words(words.word_count(lines), 3).collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_vocabulary_and_variant_diff(spark):
    lines = corpus(spark, "a  b\r\nc\td\n")
    vocab = {r.tokenizer: (r.tokens, r.distinct_words) for r in words.vocabulary_size(lines).collect()}
    assert vocab == {"space": (4, 4), "whitespace": (4, 4), "space_lf": (4, 4)}
    diff = {r.word: (r.n_space, r.n_whitespace, r.n_space_lf) for r in words.variant_diff(lines).collect()}
    assert diff == {
        "": (1, 0, 1),
        "b": (1, 1, 0),
        "b\r": (0, 0, 1),
        "c": (0, 1, 0),
        "d": (0, 1, 0),
        "c\td": (1, 0, 1),
    }


def test_duplicate_lines(spark):
    rows = [("f", 1, "x"), ("f", 1, "x"), ("f", 2, "y"), ("g", 1, "x"), ("g", 1, "z"), ("g", 1, "z")]
    got = rows_of(words.duplicate_lines(spark.createDataFrame(rows, CORPUS_SCHEMA)))
    assert got == Counter({("f", 1, 2, 1): 1, ("g", 1, 3, 2): 1})


def test_count_store_round_trip_and_replacement(spark):
    tricky = ["", '"hi"', "a\tb", "b\r", "x,y", "﻿bom", "é"]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(tricky)], "word string, n bigint")
    root = storage.fresh_dir(spark, "test-sink")
    first = textfiles.store_counts(counts, root)
    back = {(r.word, r.n) for r in textfiles.read_counts(spark, textfiles.current_run(spark, root)).collect()}
    assert back == {(w, i + 1) for i, w in enumerate(tricky)}
    # a second store replaces the first for readers; the first stays on disk
    textfiles.store_counts(counts.limit(2), root)
    assert textfiles.read_counts(spark, textfiles.current_run(spark, root)).count() == 2
    assert textfiles.read_counts(spark, first).count() == len(tricky)
    # plain writers never replace an existing folder
    with pytest.raises(Exception):
        textfiles.write_counts(counts, first)


def test_report_formats(spark):
    from lexmesh.functions import formats

    df = spark.createDataFrame([("a", 3), ("b", 12345678)], "word string, n bigint")
    got = df.select(formats.colon_line("word", "n"), formats.padded_line("word", "n")).collect()
    assert [tuple(r) for r in got] == [("a: 3", "      3 a"), ("b: 12345678", "12345678 b")]
    rec = spark.createDataFrame([(1, [4, 9, 10]), (7, [])], "user_id bigint, recommendations array<bigint>")
    lines = [r[0] for r in rec.select(formats.recommendation_line("user_id", "recommendations")).collect()]
    assert lines == ["1\t4,9,10", "7"]


def test_text_reader_cuts_cr_and_drops_one_bom(spark, tmp_path):
    (tmp_path / "f").write_bytes("﻿a\rb\r\n\n﻿c\n".encode())
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "g").write_bytes(b"d\n")
    got = Counter(r.value for r in textfiles.read_lines(spark, str(tmp_path)).collect())
    assert got == Counter(["a", "b", "", "﻿c", "d"])


def test_space_rule_matches_reader_then_split(spark, tmp_path):
    # The space rule on stored lines equals Spark's text reader followed by a
    # split at single spaces, on a made-up file mixing CR, CRLF and blanks.
    rows = [("f", 1, "x y\r"), ("f", 2, "p\rq  r"), ("f", 3, ""), ("f", 4, "\r\r"), ("f", 5, " s ")]
    lines = spark.createDataFrame(rows, CORPUS_SCHEMA)
    (tmp_path / "f").write_bytes("".join(f"{value}\n" for _, _, value in rows).encode())
    via_reader = textfiles.read_lines(spark, str(tmp_path)).select(F.explode(F.split("value", " ", -1)).alias("w"))
    direct = words.tokenize(lines, tok.SPACE, keep=())
    assert Counter(r[0] for r in via_reader.collect()) == Counter(r[0] for r in direct.collect())


def test_part_files_may_begin_with_a_marked_word(spark):
    # Made-up words; every part file begins with one that starts with U+FEFF.
    counts = spark.createDataFrame([(f"\ufeff{i}", i) for i in range(40)], "word string, n bigint").repartition(5)
    for ordered in (False, True):
        path = storage.fresh_dir(spark, "test-marked")
        textfiles.write_counts(counts, path, ordered)
        assert rows_of(textfiles.read_counts(spark, path)) == rows_of(counts)


def test_every_rule_has_a_vocabulary_row(spark):
    blank = spark.createDataFrame([("f", 1, "")], "file_name string, line_no bigint, value string")
    assert {tuple(r) for r in words.vocabulary_size(blank).collect()} == {("space", 1, 1), ("whitespace", 0, 0), ("space_lf", 1, 1)}
    assert sorted(r.tokenizer for r in sketches.approx_vocabulary_size(blank).collect()) == ["space", "space_lf", "whitespace"]


def test_small_files_share_tasks(spark):
    path = storage.fresh_dir(spark, "test-small-files")
    spark.range(200).selectExpr("'a b' AS value", "id AS part").repartition("part").write.partitionBy("part").text(path)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with textfiles.small_files(spark):
        lines = textfiles.read_lines(spark, path)
        assert lines.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    # the lines are counted in as few tasks
    tasks = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("small-files", "")
    textfiles.write_lines(lines.select(F.col("value").alias("line")), storage.fresh_dir(spark, "test-small-files-copy"))
    stages = [tasks.getStageInfo(s) for j in tasks.getJobIdsForGroup("small-files") for s in tasks.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 5
    assert lines.count() == 200
