"""Text column expressions: cleaning and tokenizing.

Cleaning lower-cases with full Unicode case mapping and deletes the 32 ASCII
punctuation characters (not replacing them with a space, so ``Wi-Fi`` becomes
``wifi``); curly quotes, guillemets, accents, digits and white space stay.

Tokens are the pieces of a split on single spaces, as the JVM's
``String.split(" ")`` gives them: leading and inner empty tokens are kept
(and count towards the document length), trailing ones are dropped. So ``""``
gives ``[""]``, a text of only spaces gives ``[]``, and anything else gives
``split(rtrim(text), " ")``. Line breaks and tabs do not separate tokens. A
NULL text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \p{Punct}: exactly the 32 ASCII punctuation characters
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"\p{Punct}"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: str | Column) -> Column:
    """Lower-case and delete ASCII punctuation; NULL stays NULL."""
    return F.regexp_replace(F.lower(_c(col)), ASCII_PUNCT, "")


def space_tokens(col: str | Column) -> Column:
    """Tokens of a text split on single spaces (see module notes); NULL gives []."""
    c = _c(col)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(col: str | Column) -> Column:
    """Opt-in variant: split on any run of white space, no empty tokens."""
    c = F.trim(F.regexp_replace(_c(col), r"\s+", " "))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, " ", -1))


# DuckDB expressions with the same meaning, for SQL checks over a column ``c``.
NORMALIZE_SQL = "regexp_replace(lower({c}), '[[:punct:]]', '', 'g')"
TOKENS_SQL = (
    "CASE WHEN {c} IS NULL THEN []::VARCHAR[] WHEN {c} = '' THEN [''] "
    "WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({c}, ' '), ' ') END"
)
