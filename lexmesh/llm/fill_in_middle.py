"""Turns documents into fill-in-the-middle training texts.

A text is cut at two unit boundaries into prefix, middle and suffix, and the
middle moves to the end, behind marks, so that a model learns to fill gaps. A
unit is a word with the white space before it, or white space that ends the text.

One full match of the repeated unit finds all boundaries: the ``regex`` library
keeps every repetition of a group, so the group's ends give both the number of
units and the places of the cuts.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SPACE = r"\x20\x09-\x0D"
# possessive, since no unit ever has to give a character back
_UNITS = regex.compile(rf"((?:[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++))*+")

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def rearrange(text: str | None, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple:
    """Units, form, characters of prefix and middle, and the new text.

    The first two draws choose the cuts, the third whether the text is rearranged
    at all (in ``rate`` of 100 cases) and the fourth the form: ``spm``, the
    suffix first, in ``suffix_first`` of 100 cases, otherwise ``psm``.
    """
    text = text or ""
    ends = [0, *_UNITS.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _draws(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    The cuts depend on ``seed`` and ``doc_id`` only, so repeated rows get the same
    output. A text stays as it is (``plain``, without lengths) if it is null or
    empty, holds one of the marks, or is not chosen. Null ids share their draws.
    Texts are handled whole, however long; an empty table gives an empty result;
    other columns may have any name.
    """

    @F.pandas_udf(RESULT)
    def cut(text: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, draws, rate, suffix_first) for t, *draws in zip(text, a, b, c, d, strict=True)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select(F.struct("*").alias("row"), cut("text", *_draws(seed)).alias("cut")).select("row", "cut.*")


def restore(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
