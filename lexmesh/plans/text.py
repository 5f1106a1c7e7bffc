"""Word-frequency jobs over the ``corpus_lines`` table.

Each function takes a session and the folder that holds the tables, and
returns a DataFrame. Functions whose job includes writing files write them
below the shared checkpoint folder and return what they read back, so the
result proves the round trip.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.functions import formats
from lexmesh.functions import tokens as tok
from lexmesh.operators import phrases, sketches, words
from lexmesh.sources import tables, textfiles

TOP_WORDS = 100

# Token tables of the three rules, as DuckDB SQL fragments over corpus_lines.
_SPACE_TOKENS = (
    "SELECT file_name, line_no, unnest(string_split_regex(regexp_replace(value, '\\r$', ''), '[\\r ]')) AS word "
    "FROM corpus_lines"
)
_WHITESPACE_TOKENS = (
    "SELECT file_name, line_no, unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines"
)
_SPACE_LF_TOKENS = "SELECT file_name, line_no, unnest(string_split(value, ' ')) AS word FROM corpus_lines"


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.corpus_lines(spark, data_dir)


def _corpus_unspread(spark: SparkSession, data_dir: str) -> DataFrame:
    # For jobs that shuffle by file at once, spreading the scan first would
    # only add a shuffle.
    return tables.read_table(spark, data_dir, tables.CORPUS_LINES, tables.CORPUS_COLUMNS)


def _space_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count(_corpus(spark, data_dir), tok.SPACE)


# --- token tables -----------------------------------------------------------

TOKENIZE_SPACE_SQL = _SPACE_TOKENS
TOKENIZE_WHITESPACE_SQL = _WHITESPACE_TOKENS
TOKENIZE_SPACE_LF_SQL = _SPACE_LF_TOKENS


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, word``: tokens as a text reader plus ``split(' ')`` cuts them."""
    return words.tokenize(_corpus(spark, data_dir), tok.SPACE)


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, word``: maximal runs of non-whitespace characters."""
    return words.tokenize(_corpus(spark, data_dir), tok.WHITESPACE)


def tokenize_space_lf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, word``: tokens cut at single spaces only, CR kept."""
    return words.tokenize(_corpus(spark, data_dir), tok.SPACE_LF)


# --- counts -----------------------------------------------------------------

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY word"
WORD_COUNT_WHITESPACE_SQL = f"SELECT word, count(*) AS n FROM ({_WHITESPACE_TOKENS}) GROUP BY word"
WORD_COUNT_SORTED_SQL = f"SELECT word, count(*) AS n FROM ({_SPACE_LF_TOKENS}) GROUP BY word ORDER BY word"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of each space-cut token, unordered."""
    return _space_counts(spark, data_dir)


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of each whitespace-separated token."""
    return words.word_count(_corpus(spark, data_dir), tok.WHITESPACE)


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` of single-space tokens (CR kept), in UTF-8 byte order of word."""
    return words.word_count_sorted(_corpus(spark, data_dir), tok.SPACE_LF)


def word_count_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores space-token counts as ``word<TAB>n`` part files and reads them back.

    The counts are stored as a new run of a store folder, which replaces the
    store's earlier output for every reader (see :func:`textfiles.store_counts`).
    """
    root = storage.fresh_dir(spark, "word-count-sink")
    textfiles.store_counts(_space_counts(spark, data_dir), root)
    return textfiles.read_counts(spark, textfiles.current_run(spark, root))


WORD_COUNT_SINK_SQL = WORD_COUNT_SQL

WORD_COUNT_REPORT_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT 'colon' AS style, word, n, printf('%s: %d', word, n) AS line FROM c
UNION ALL
SELECT 'padded' AS style, word, n, printf('%7d %s', n, word) AS line FROM c
"""


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``style, word, n, line``: the counts as ``word: n`` and ``%7d word`` lines.

    Each style is written as text files in its own folder; the result is read
    back from those files.
    """
    counts = storage.materialize(_space_counts(spark, data_dir), "word-count-report-counts").sortWithinPartitions("word")
    path = storage.fresh_dir(spark, "word-count-report")
    for style, line in (("colon", formats.colon_line), ("padded", formats.padded_line)):
        textfiles.write_lines(counts.select(line("word", "n").alias("line")), f"{path}/style={style}")
    back = spark.read.option("lineSep", "\n").text(path)
    colon_back = back.where(F.col("style") == "colon").select(
        "style",
        F.regexp_extract("value", "(?s)\\A(.*): ([0-9]+)\\z", 1).alias("word"),
        F.regexp_extract("value", "(?s)\\A(.*): ([0-9]+)\\z", 2).cast("bigint").alias("n"),
        F.col("value").alias("line"),
    )
    padded_back = back.where(F.col("style") == "padded").select(
        "style",
        F.regexp_extract("value", "(?s)\\A *([0-9]+) (.*)\\z", 2).alias("word"),
        F.regexp_extract("value", "(?s)\\A *([0-9]+) (.*)\\z", 1).cast("bigint").alias("n"),
        F.col("value").alias("line"),
    )
    return colon_back.unionByName(padded_back)


TOP_WORDS_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= {TOP_WORDS}
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n, rank``: the hundred most frequent space-cut tokens."""
    return words.top_words(_space_counts(spark, data_dir), TOP_WORDS)


VOCABULARY_SIZE_SQL = f"""
SELECT 'space' AS tokenizer, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM ({_SPACE_TOKENS})
UNION ALL
SELECT 'whitespace', count(*), count(DISTINCT word) FROM ({_WHITESPACE_TOKENS})
UNION ALL
SELECT 'space_lf', count(*), count(DISTINCT word) FROM ({_SPACE_LF_TOKENS})
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tokenizer, tokens, distinct_words`` for the three rules, from one scan."""
    return words.vocabulary_size(_corpus(spark, data_dir))


WORD_COUNT_VARIANT_DIFF_SQL = f"""
WITH s AS (SELECT word, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY word),
     w AS (SELECT word, count(*) AS n FROM ({_WHITESPACE_TOKENS}) GROUP BY word),
     l AS (SELECT word, count(*) AS n FROM ({_SPACE_LF_TOKENS}) GROUP BY word),
     v AS (SELECT word FROM s UNION SELECT word FROM w UNION SELECT word FROM l)
SELECT v.word, coalesce(s.n, 0) AS n_space, coalesce(w.n, 0) AS n_whitespace, coalesce(l.n, 0) AS n_space_lf
FROM v LEFT JOIN s ON s.word = v.word LEFT JOIN w ON w.word = v.word LEFT JOIN l ON l.word = v.word
WHERE NOT (coalesce(s.n, 0) = coalesce(w.n, 0) AND coalesce(w.n, 0) = coalesce(l.n, 0))
"""


def word_count_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n_space, n_whitespace, n_space_lf`` for words counted differently."""
    return words.variant_diff(_corpus(spark, data_dir))


CORPUS_DUPLICATE_LINES_SQL = """
SELECT file_name, line_no, count(*) AS copies, count(DISTINCT value) AS distinct_values
FROM corpus_lines GROUP BY file_name, line_no HAVING count(*) > 1
"""


def corpus_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, copies, distinct_values`` for lines delivered twice or more."""
    return words.duplicate_lines(_corpus_unspread(spark, data_dir))


CORPUS_FILE_PROFILE_SQL = """
SELECT file_name, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE value = '') AS blank_lines,
       count(*) FILTER (WHERE strpos(value, chr(13)) > 0) AS cr_lines,
       count(*) FILTER (WHERE starts_with(value, chr(65279))) AS bom_lines,
       max(length(value)) AS longest_line,
       sum(len(string_split_regex(regexp_replace(value, '\\r$', ''), '[\\r ]'))) AS space_tokens
FROM corpus_lines GROUP BY file_name
"""


def corpus_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored file: line counts by kind, longest line and space-token count."""
    return words.file_profile(_corpus(spark, data_dir))


# --- approximate ------------------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tokenizer, distinct_words``: HyperLogLog estimates, 1% standard error."""
    return sketches.approx_vocabulary_size(_corpus(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: whitespace tokens with at least 0.5% of all tokens.

    Counts are within 0.05% of the token total; no word under 0.45% is
    reported.
    """
    return sketches.heavy_hitters(_corpus(spark, data_dir), tok.WHITESPACE, support=0.005, error=0.0005)


FILE_KEYWORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM corpus_lines),
counts AS (
  SELECT file_name, word, count(*) AS n FROM (
    SELECT file_name, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY 1, 2),
total AS (SELECT count(DISTINCT file_name) AS files FROM corpus_lines),
scored AS (
  SELECT file_name, word, n, round(n * ln(total.files / f.files), 6) AS score
  FROM counts JOIN (SELECT word, count(*) AS files FROM counts GROUP BY 1) f USING (word), total
  WHERE f.files < total.files)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= 10
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, word, n, score, rank``: ten words that set each file apart."""
    return words.file_keywords(_corpus(spark, data_dir))


# A phrase recurs if at least this many lines hold it, and one in a thousand.
PHRASE_LINES = 10
PHRASE_SHARE = 1000


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``phrase, words, lines``: sequences of two or more whitespace tokens, of any
    length, that at least ten lines and a thousandth of all lines hold."""
    lines = storage.materialize(
        _corpus_unspread(spark, data_dir)
        .dropDuplicates(["file_name", "line_no"])
        .select(tok.whitespace_tokens("value").alias("words")),
        "phrase-lines",
    )
    return phrases.frequent_phrases(lines, max(PHRASE_LINES, -(-lines.count() // PHRASE_SHARE)))


SPELLING_VARIANTS_SQL = f"""
WITH counts AS MATERIALIZED (SELECT word, count(*) AS n FROM ({_WHITESPACE_TOKENS}) GROUP BY word),
shorter AS (
  SELECT word, n, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest
  FROM (SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM counts)),
variants AS (
  SELECT a.word AS a, a.n AS na, b.word AS b, b.n AS nb
  FROM shorter a JOIN shorter b ON a.i = b.i AND a.rest = b.rest AND a.word < b.word
  UNION ALL
  SELECT DISTINCT a.word, a.n, b.word, b.n FROM shorter a JOIN counts b ON a.rest = b.word)
SELECT CASE WHEN f THEN a ELSE b END AS word, CASE WHEN f THEN b ELSE a END AS variant,
  greatest(na, nb) AS n, least(na, nb) AS variant_n
FROM (SELECT *, na > nb OR (na = nb AND a < b) AS f FROM variants)
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, variant, n, variant_n``: corpus words that differ by one character,
    the more frequent one first."""
    return phrases.spelling_variants(word_count_whitespace(spark, data_dir))
