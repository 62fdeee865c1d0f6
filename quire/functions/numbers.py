"""Parsing numbers out of text and ordering text ids numerically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent: what reads as a decimal number.  Words such as NaN or
# Infinity and currency signs do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text_to_double(text: Column) -> Column:
    """The number a decimal text denotes after trimming spaces, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def ascii_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return text.rlike(r"^[0-9]+\z")


def id_sort_keys(id_text: Column | str) -> list[Column]:
    """Sort keys for ids: integer value ascending, non-integers last by text."""
    c = F.col(id_text) if isinstance(id_text, str) else id_text
    return [c.try_cast("bigint").asc_nulls_last(), c.asc_nulls_last()]
