"""Text cleaning expressions: missing-value tokens, outer white space, patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that pandas reads as missing by default; exports of the collection
# tools write `N/A` for a missing field, and hand edits add the others.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space (blanks, tabs, newlines); Spark's trim only drops blanks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def not_blank(c: Column | str) -> Column:
    """Whether there is anything but white space; false for null."""
    return F.coalesce(col_of(c).rlike(r"(?U)\S"), F.lit(False))


def is_missing(c: Column | str) -> Column:
    """True for null or a standard missing-value token (compared exactly)."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_missing(c), c)


def is_filled(c: Column | str) -> Column:
    """Not null, not blank after trimming and not a missing-value token."""
    s = strip_ws(c)
    return col_of(c).isNotNull() & (s != "") & ~s.isin(*MISSING_TOKENS)


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def na_if_empty(c: Column | str) -> Column:
    """Null or empty becomes the literal `N/A`, the export form of a missing field."""
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def collapse_ws(c: Column | str) -> Column:
    """Collapse runs of Unicode white space to one blank and trim."""
    return F.regexp_replace(F.regexp_replace(col_of(c), r"(?U)\s+", " "), r"^ | $", "")


def match_or_null(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The captured group when the pattern matches, else null (an empty capture stays '')."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))
