"""Text helpers: Unicode white space, blank tests and literal-separator splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping names or testing for blank
# text: the Unicode White_Space set (tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space), plus the ASCII
# information separators U+001C to U+001F that Python also strips.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator of the flat layout, where list columns are names joined by a pipe.
LIST_SEPARATOR = "|"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text, null for null text."""
    return strip_ws(col) == F.lit("")


def split_literal(col: Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split on a literal separator (``split`` takes a regex, so escape it)."""
    return F.split(col, _regex_escape(sep))


def split_names(col: Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split flat-layout text into stripped names, dropping empty ones.

    Null text gives null; text with no non-blank name gives an empty array.
    """
    parts = split_literal(col, sep)
    stripped = F.transform(parts, strip_ws)
    return F.filter(stripped, lambda x: x != F.lit(""))


def join_names(col: Column, sep: str = LIST_SEPARATOR) -> Column:
    """Join an array of names into flat-layout text; empty or null gives null."""
    return F.when(F.size(col) > 0, F.array_join(col, sep))


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
