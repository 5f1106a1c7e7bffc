"""Column expressions for the three tokenization rules.

All three return ``ARRAY<STRING>`` expressions built from Spark's own string
functions, so tokenizing stays inside whole-stage code generation.

* ``space``: what a Spark text reader followed by ``split(' ')`` produces. A
  stored line drops one trailing CR, is cut again at every inner CR (the text
  reader ends lines at LF, CR and CRLF), and each piece is cut at every single
  space. Empty tokens are kept.
* ``whitespace``: maximal runs of characters other than space, tab, CR, LF and
  form feed, as the MapReduce example tokenizer cuts text. Never empty.
* ``space_lf``: cut at every single space only, as ``tr ' ' '\\n'`` does on a
  file; CR and every other character stay inside tokens. Empty tokens are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "space"
WHITESPACE = "whitespace"
SPACE_LF = "space_lf"
RULES = (SPACE, WHITESPACE, SPACE_LF)

# Java regular expressions. ``\z`` is the very end of input; ``$`` would also
# match before a final line terminator and must not be used here.
_TRAILING_CR = "\r\\z"
_SPACE_OR_CR = "[\r ]"
_WHITESPACE_RUN = "[ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(value: str | Column) -> Column:
    """Tokens of a stored line under the ``space`` rule, empty ones included.

    Cutting at CR and then at spaces is the same as cutting once at either
    character, so a single split does both.
    """
    return F.split(F.regexp_replace(_col(value), _TRAILING_CR, ""), _SPACE_OR_CR, -1)


def whitespace_pieces(value: str | Column) -> Column:
    """Pieces of a line cut at whitespace runs; may hold empty strings at the
    ends, which :func:`whitespace_tokens` or a later filter removes."""
    return F.split(_col(value), _WHITESPACE_RUN, -1)


def whitespace_tokens(value: str | Column) -> Column:
    """Tokens of a line under the ``whitespace`` rule; never empty."""
    return F.filter(whitespace_pieces(value), lambda w: w != F.lit(""))


def space_lf_tokens(value: str | Column) -> Column:
    """Tokens of a line under the ``space_lf`` rule, empty ones included."""
    return F.split(_col(value), " ", -1)


def rule_tokens(rule: str, value: str | Column) -> Column:
    """Token array of ``value`` under the named rule."""
    if rule == SPACE:
        return space_tokens(value)
    if rule == WHITESPACE:
        return whitespace_tokens(value)
    if rule == SPACE_LF:
        return space_lf_tokens(value)
    raise ValueError(f"unknown tokenizer {rule!r}; expected one of {RULES}")


def tagged_pieces(rule: Column, value: str | Column) -> Column:
    """Token array chosen per row by a ``rule`` column.

    Used to tokenize one scan of the corpus under all three rules at once. The
    whitespace rule may yield empty pieces here; callers drop them after the
    explode, which is cheaper than a higher-order filter.
    """
    return (
        F.when(rule == F.lit(SPACE), space_tokens(value))
        .when(rule == F.lit(WHITESPACE), whitespace_pieces(value))
        .otherwise(space_lf_tokens(value))
    )
