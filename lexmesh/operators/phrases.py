"""Phrases that recur in a corpus, and words that differ by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage


def frequent_phrases(lines: DataFrame, least: int) -> DataFrame:
    """``phrase, words, lines``: sequences of two or more tokens that at least
    ``least`` lines hold, however long they are.

    ``lines`` has ``words``, the tokens of one line. A phrase can only be frequent
    if the phrases without its last and without its first token are. So each round
    lengthens the places of frequent phrases by one token and keeps those that are
    frequent again; the other places never come back. Places carry numbers instead
    of phrases: two overlapping phrases name the longer one.
    """
    numbered = lines.select(F.monotonically_increasing_id().alias("line"), "words")
    tokens = numbered.select("line", F.posexplode("words").alias("at", "word"))
    places = storage.materialize(tokens, "phrase-words")
    counts = places.groupBy("word").agg(F.count_distinct("line").alias("lines")).where(F.col("lines") >= least)
    known = storage.materialize(
        counts.select(F.monotonically_increasing_id().alias("number"), F.col("word").alias("phrase"), F.col("word").alias("last"), "lines"),
        "phrases",
    )
    places = places.join(known.select("number", F.col("phrase").alias("word")), "word").select("line", "at", "number")
    places, found, words = storage.materialize(places, "phrase-places"), [], 1
    while True:
        ordered = Window.partitionBy("line").orderBy("at")
        pairs = places.select(
            "line", "at", F.col("number").alias("first"),
            F.when(F.lead("at").over(ordered) == F.col("at") + 1, F.lead("number").over(ordered)).alias("second"),
        )
        pairs = storage.materialize(pairs.where(F.col("second").isNotNull()), "phrase-pairs")
        per_line = pairs.select("first", "second", "line").distinct()
        counts = per_line.groupBy("first", "second").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= least)
        counts = counts.withColumn("number", F.monotonically_increasing_id())
        counts = storage.materialize(counts, "phrase-counts")
        words += 1
        if counts.isEmpty():
            break
        start = known.select(F.col("number").alias("first"), "phrase")
        end = known.select(F.col("number").alias("second"), "last")
        named = counts.join(start, "first").join(end, "second")
        known = storage.materialize(named.select("number", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "lines"), "phrases")
        found.append(known.select("phrase", F.lit(words).cast("long").alias("words"), "lines"))
        places = storage.materialize(pairs.join(counts, ["first", "second"]).select("line", "at", "number"), "phrase-places")
    out = known.limit(0).select("phrase", F.lit(0).cast("long").alias("words"), "lines")
    for more in found:
        out = out.unionByName(more)
    return out


def _without(word: Column, at: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, variant, n, variant_n``: all pairs of words in ``word, n`` of which
    inserting, removing or replacing one character turns one into the other.

    The more frequent word comes first, or the smaller one in UTF-8 byte order.
    Every word is listed under checksums of itself with one character left out: two
    words that differ in a replaced character meet under the same checksum and
    place, and a word with one character more meets the shorter word itself. The
    words that meet are compared, so a checksum never decides.
    """
    words = storage.materialize(counts.select("word", "n"), "vocabulary")
    places = F.sequence(F.lit(0), F.length("word") - 1)
    cut = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(_without(F.col("word"), i)).alias("rest")))
    shorter = storage.materialize(
        words.where(F.length("word") > 0).select("word", "n", F.inline(cut)), "shorter-words"
    )
    other = shorter.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "at", "rest")
    replaced = shorter.join(other, ["at", "rest"]).where(F.col("word") < F.col("other"))
    same_rest = _without(F.col("word"), F.col("at")) == _without(F.col("other"), F.col("at"))
    replaced = replaced.where((F.length("word") == F.length("other")) & same_rest)
    whole = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64("word").alias("rest"))
    removed = shorter.join(whole, "rest").where(_without(F.col("word"), F.col("at")) == F.col("other"))
    columns = ["word", "n", "other", "other_n"]
    # leaving out either of two equal neighbours gives the same word
    pairs = replaced.select(*columns).unionByName(removed.select(*columns).distinct())
    first = (F.col("n") > F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("word") < F.col("other")))
    in_order = [F.when(first, F.col(a)).otherwise(F.col(b)) for a, b in (("word", "other"), ("other", "word"), ("n", "other_n"), ("other_n", "n"))]
    return pairs.select(*[c.alias(name) for c, name in zip(in_order, ("word", "variant", "n", "variant_n"), strict=True)])
