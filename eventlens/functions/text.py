"""Tokenizing and splitting text the way line-oriented log jobs expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of the four tokenizing dialects. "whitespace" is the six ASCII
# whitespace characters; "nonword" is any run of characters other than ASCII
# letters, digits and underscore.
SPACE = " "
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"
NONWORD = "[^A-Za-z0-9_]+"

# name -> (delimiter pattern, lower-case first, drop every empty token)
DIALECTS: dict[str, tuple[str, bool, bool]] = {
    "space": (SPACE, False, False),
    "whitespace": (WHITESPACE, False, False),
    "nonword": (NONWORD, False, False),
    "nonword_lower": (NONWORD, True, True),
}


def split_keep_leading(text: Column, pattern: str) -> Column:
    """Split ``text`` at ``pattern``, dropping trailing empty tokens only.

    Leading and inner empty tokens are kept, an empty text gives one empty
    token and a text made only of delimiters gives none. This is the splitting
    rule of line-based word counters, and differs from ``split``, which keeps
    trailing empties.
    """
    parts = F.split(text, pattern, -1)
    # cut empty tokens off the end of the array: a pattern for them would try every run of delimiters
    kept = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(kept == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, F.lit(1), F.size(parts) - kept.cast("int") + 1))
    )


def tokens(text: Column, dialect: str) -> Column:
    """Array of tokens of ``text`` under one of :data:`DIALECTS`."""
    pattern, lower, drop_empty = DIALECTS[dialect]
    source = F.lower(text) if lower else text
    parts = split_keep_leading(source, pattern)
    if drop_empty:
        parts = F.filter(parts, lambda t: t != "")
    return parts


def split_fields(line: Column, delimiter: str, limit: int = -1) -> Column:
    """Split a landed text line into its fields; ``limit`` keeps the rest in the last field."""
    return F.split(line, delimiter, limit)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index)
