"""Column expressions that validate and parse ``user<TAB>id,id,...`` lines.

A line is valid when it is ASCII digits (the user field), a TAB, then either
nothing or ASCII digit runs joined by single commas (the list), optionally
followed by another TAB and anything, which is ignored. Every number must fit
a signed 64-bit integer; leading zeros are allowed.

The checks run in a fixed order and the first failing one names the reason:

``blank``     the value is empty
``no_tab``    there is no TAB
``bad_user``  the user field is not digits only
``bad_list``  an empty entry, a trailing comma, or a character other than
              digits and commas in the list
``overflow``  a number above 9223372036854775807
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "blank"
NO_TAB = "no_tab"
BAD_USER = "bad_user"
BAD_LIST = "bad_list"
OVERFLOW = "overflow"
REASONS = (BLANK, NO_TAB, BAD_USER, BAD_LIST, OVERFLOW)

# Java regular expressions anchored with \A and \z (never ^ and $, which
# would accept a trailing line terminator such as a CR). The possessive *+ matches
# lists of any length in a loop; a plain * recurses once per entry and overflows
# the stack at a few thousand.
_DIGITS = "\\A[0-9]+\\z"
_ID_LIST = "\\A[0-9]+(?:,[0-9]+)*+\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_field(value: str | Column) -> Column:
    """Text before the first TAB (the whole value when there is none)."""
    return F.substring_index(_col(value), "\t", 1)


def list_field(value: str | Column) -> Column:
    """Text between the first and the second TAB; null without a TAB."""
    v = _col(value)
    tab = F.instr(v, "\t")
    after_tab = F.when(tab > 0, F.substring(v, tab + 1, F.length(v)))
    return F.substring_index(after_tab, "\t", 1)


def parsed_entries(list_text: Column) -> Column:
    """``ARRAY<BIGINT>`` of a list field; an overflowing entry becomes null.

    An empty list field gives an empty array.
    """
    return F.when(list_text == F.lit(""), F.array().cast("array<bigint>")).otherwise(
        F.split(list_text, ",", -1).try_cast("array<bigint>")
    )


def reason(value: Column, user_text: Column, list_text: Column, user_id: Column, entries: Column) -> Column:
    """First rule a line breaks, or null for a valid line."""
    return (
        F.when(value == F.lit(""), F.lit(BLANK))
        .when(F.instr(value, "\t") == 0, F.lit(NO_TAB))
        .when(~user_text.rlike(_DIGITS), F.lit(BAD_USER))
        .when((list_text != F.lit("")) & ~list_text.rlike(_ID_LIST), F.lit(BAD_LIST))
        .when(user_id.isNull() | F.exists(entries, lambda x: x.isNull()), F.lit(OVERFLOW))
    )
