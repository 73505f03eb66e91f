"""Tokenising text into words and terms with built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Java's UNICODE_CHARACTER_CLASS defines \s.
WHITESPACE_RUN = r"(?U)\s+"
# Runs of two or more word characters: Unicode letters, decimal digits and underscore.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def basic_english_tokens(col: str | Column) -> Column:
    """Lower-case, separate basic punctuation and split on white space; empty tokens dropped.

    Double quotes are removed; ``<br />``, ``;`` and ``:`` become spaces; an apostrophe, ``.``,
    ``,``, ``(``, ``)``, ``!`` and ``?`` each become a token of their own.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(c)
    t = F.regexp_replace(t, '"', "")
    t = F.regexp_replace(t, "<br />", " ")
    t = F.regexp_replace(t, "[;:]", " ")
    t = F.regexp_replace(t, r"(['.,()!?])", " $1 ")
    return F.filter(F.split(t, WHITESPACE_RUN), lambda x: x != F.lit(""))


def word_terms(col: str | Column) -> Column:
    """Lower-cased maximal runs of two or more word characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)
