"""Word-frequency operators over a table of text lines.

Inputs are DataFrames with a ``value`` column (one row per stored line; every
row counts, repeated rows too). Counting is a ``groupBy`` whose partial
aggregate runs in the same stage as the scan and the tokenizer, so only one
row per distinct word and task crosses the shuffle; a word as frequent as
"the" or the empty token therefore costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmesh.functions import tokens as tok

LINES_TOGETHER = 1024


def tokenize(lines: DataFrame, rule: str = tok.SPACE, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token: the ``keep`` columns and ``word``.

    The whitespace rule drops the empty pieces its split leaves at the ends of
    a line with a plain filter after the explode.
    """
    if rule == tok.WHITESPACE:
        out = lines.select(*keep, F.explode(tok.whitespace_pieces("value")).alias("word"))
        return out.where(F.col("word") != "")
    return lines.select(*keep, F.explode(tok.rule_tokens(rule, "value")).alias("word"))


def word_count(lines: DataFrame, rule: str = tok.SPACE) -> DataFrame:
    """``word, n``: occurrences of each distinct token, unordered."""
    return tokenize(lines, rule, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_sorted(lines: DataFrame, rule: str = tok.SPACE_LF) -> DataFrame:
    """``word, n`` ordered by word in UTF-8 byte order (binary collation).

    The sort runs on the aggregated vocabulary only, after a range exchange.
    """
    return word_count(lines, rule).orderBy("word")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``word, n, rank`` for the ``k`` most frequent words.

    Ties go to the smaller word in byte order. ``orderBy().limit()`` plans as a
    per-task top-k followed by a merge of ``k`` rows per task, so the ranking
    window below only ever sees ``k`` rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("bigint")
    return top.select("word", "n", rank.alias("rank"))


def tagged_tokens(lines: DataFrame, rules: tuple[str, ...] = tok.RULES) -> DataFrame:
    """``tokenizer, word``: tokens of every rule from a single scan of ``lines``.

    Each line is paired with each rule name, then tokenized by that rule; the
    plan is one stage with two generators and no union of scans.
    """
    tagged = lines.select("value", F.explode(F.array(*[F.lit(r) for r in rules])).alias("tokenizer"))
    out = tagged.select("tokenizer", F.explode(tok.tagged_pieces(F.col("tokenizer"), "value")).alias("word"))
    return out.where((F.col("tokenizer") != tok.WHITESPACE) | (F.col("word") != ""))


def for_every_rule(figures: DataFrame) -> DataFrame:
    """``figures`` per ``tokenizer`` with a row of zeros for a rule without tokens."""
    rules = figures.sparkSession.createDataFrame([(r,) for r in tok.RULES], "tokenizer string")
    return rules.join(figures, "tokenizer", "left").fillna(0)


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """``tokenizer, tokens, distinct_words`` for each of the three rules.

    One shuffle on ``(tokenizer, word)`` with a partial aggregate, then a tiny
    aggregate of at most one row per word and rule.
    """
    per_word = tagged_tokens(lines).groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_word.groupBy("tokenizer").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    return for_every_rule(sizes)


def variant_diff(lines: DataFrame) -> DataFrame:
    """``word, n_space, n_whitespace, n_space_lf`` for words whose counts differ.

    A word missing under a rule counts 0 there.
    """
    counts = tagged_tokens(lines).groupBy("word").agg(
        *[
            F.count(F.when(F.col("tokenizer") == r, F.lit(1))).alias(f"n_{r}")
            for r in (tok.SPACE, tok.WHITESPACE, tok.SPACE_LF)
        ]
    )
    same = (F.col("n_space") == F.col("n_whitespace")) & (F.col("n_whitespace") == F.col("n_space_lf"))
    return counts.where(~same)


def duplicate_lines(corpus: DataFrame) -> DataFrame:
    """``file_name, line_no, copies, distinct_values`` for lines delivered twice or more."""
    keys = ["file_name", "line_no"]
    repeated = corpus.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # few lines are repeated, so only their texts need to meet
    return corpus.join(repeated, keys).groupBy(*keys, "copies").agg(F.count_distinct("value").alias("distinct_values"))


def file_profile(corpus: DataFrame) -> DataFrame:
    """Per stored file: rows, distinct line numbers, blank lines, lines holding
    a CR, lines starting with a byte-order mark, the longest line in
    characters, and the number of ``space`` tokens.

    One aggregate keyed by file; the numbers size the tokenizing work per file
    (one book file can hold a large share of a corpus) before a count runs.
    """
    value = F.col("value")
    return corpus.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count(F.when(value == "", F.lit(1))).alias("blank_lines"),
        F.count(F.when(F.instr(value, "\r") > 0, F.lit(1))).alias("cr_lines"),
        F.count(F.when(value.startswith("\ufeff"), F.lit(1))).alias("bom_lines"),
        F.max(F.length(value)).cast("bigint").alias("longest_line"),
        F.sum(F.size(tok.space_tokens(value))).cast("bigint").alias("space_tokens"),
    )


def lines_once(lines: DataFrame) -> DataFrame:
    """``file_name, stretch, line_no, value``: lines with equal ``file_name`` and
    ``line_no`` are copies, of which one stays.

    Stretches of a file stay together, so that a count per word and file shrinks
    before its shuffle, and a long file is still spread over many tasks. An explicit
    partition count keeps adaptive execution from merging the tasks by the size of
    the compressed text, which is many times smaller than its words.
    """
    stretch = F.floor(F.col("line_no") / LINES_TOGETHER).alias("stretch")
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.select("file_name", stretch, "line_no", "value").repartition(parts, "file_name", "stretch")
    return dealt.dropDuplicates(["file_name", "stretch", "line_no"])


def file_keywords(corpus: DataFrame, k: int = 10) -> DataFrame:
    """``file_name, word, n, score, rank``: the ``k`` words that most set a file
    apart, by ``n * ln(files / files with the word)``.

    A line delivered twice counts once. Words of every file are left out; ties go
    to the smaller word in byte order.
    """
    # counted where the lines are, then brought together by word once for both the
    # count per file and the number of files, of which a word has one row each
    tokens = tokenize(lines_once(corpus), tok.WHITESPACE, keep=("file_name", "stretch"))
    parts = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = tokens.groupBy("file_name", "stretch", "word").agg(F.count(F.lit(1)).alias("n")).repartition(parts, "word")
    counts = near.groupBy("file_name", "word").agg(F.sum("n").alias("n"))
    spread = counts.withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("word")))
    total = corpus.agg(F.count_distinct("file_name")).scalar()
    scored = spread.where(F.col("files") < total).withColumn("score", F.round(F.col("n") * F.ln(total / F.col("files")), 6))
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("file_name", "word", "n", "score", F.col("rank").cast("bigint").alias("rank"))


def search_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, lines, first_line``: for each whitespace-cut word and
    file that holds it, its occurrences, the lines that hold it and the first one.

    Lines with equal ``file_name`` and ``line_no`` are copies and count once. Each
    line gives all its words and then its distinct ones, so that one count per word
    and file finds both figures and no task keeps a row per word and line.
    """
    pieces = lines_once(lines).select("file_name", "line_no", tok.whitespace_pieces("value").alias("pieces"))
    both = pieces.select(
        "file_name", "line_no", F.posexplode(F.array("pieces", F.array_distinct("pieces"))).alias("distinct", "words")
    )
    found = both.select("file_name", "line_no", "distinct", F.explode("words").alias("word")).where(F.col("word") != "")
    return found.groupBy("word", "file_name").agg(
        F.count(F.when(F.col("distinct") == 0, F.lit(1))).alias("n"),
        F.count(F.when(F.col("distinct") == 1, F.lit(1))).alias("lines"),
        F.min("line_no").alias("first_line"),
    )
