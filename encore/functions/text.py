"""Text rules: the 256-character limit and match normalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.util import as_column

# Longest text a staged or warehouse column holds, in characters.
MAX_TEXT = 256


def too_long(c, limit: int = MAX_TEXT) -> Column:
    """True when the text exceeds ``limit`` characters, trailing spaces aside.

    The cheap length test runs first; only overlong text is right-trimmed.
    """
    col = as_column(c)
    return F.coalesce((F.length(col) > limit) & (F.length(F.rtrim(col)) > limit), F.lit(False))


def any_too_long(cols, limit: int = MAX_TEXT) -> Column:
    """True when any of ``cols`` is too long."""
    return reduce(lambda a, b: a | b, [too_long(c, limit) for c in cols], F.lit(False))


def normalize_text(c) -> Column:
    """Lower-case with outer spaces trimmed; tabs and accents are left alone."""
    return F.lower(F.trim(as_column(c)))
