"""Tokens and lengths of review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that Python's str.split() does not
# split on.  Java's \s under (?U) is the Unicode White_Space property (tab to
# CR, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000); str.split() also splits on the separators U+001C-U+001F.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def tokenize(text: Column | str) -> Column:
    """Whitespace tokens of ``text`` in order; '' and blank text give []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def has_token(text: Column | str) -> Column:
    """True when ``text`` holds at least one token; NULL for NULL text."""
    return _col(text).rlike(TOKEN_PATTERN)


def text_length(text: Column | str) -> Column:
    """Length in Unicode code points; NULL for NULL."""
    return F.char_length(_col(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
