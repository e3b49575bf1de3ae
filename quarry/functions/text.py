"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks.
_OUTER_SPACE = r"^\s+|\s+$"


def strip_outer(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_text(col: Column, case: str = "lower") -> Column:
    """Fold case and strip outer white space; accents are kept."""
    stripped = strip_outer(col)
    if case == "lower":
        return F.lower(stripped)
    if case == "upper":
        return F.upper(stripped)
    return stripped


def str_concat(*cols: Column) -> Column:
    """Concatenate values of any type, skipping NULLs (``concat`` would give NULL)."""
    return F.concat_ws("", *[c.cast("string") for c in cols])


def str_left(col: Column, n: int) -> Column:
    """First ``n`` characters; negative ``n`` drops that many from the end."""
    if n >= 0:
        return F.left(col, F.lit(n))
    return F.left(col, F.greatest(F.length(col) + n, F.lit(0)))


def str_right(col: Column, n: int) -> Column:
    """Last ``n`` characters; negative ``n`` drops that many from the start."""
    if n >= 0:
        return F.right(col, F.lit(n))
    return F.right(col, F.greatest(F.length(col) + n, F.lit(0)))


def first_word(col: Column) -> Column:
    return F.substring_index(col, " ", 1)


def last_word(col: Column) -> Column:
    return F.substring_index(col, " ", -1)


def rest_after_first_word(col: Column) -> Column:
    pos = F.instr(col, " ")
    return F.when(pos > 0, F.substr(col, pos + 1)).otherwise(F.lit(""))


def str_words(col: Column) -> Column:
    """struct(first, rest, last) of space-separated words."""
    return F.struct(first_word(col).alias("first"), rest_after_first_word(col).alias("rest"), last_word(col).alias("last"))
