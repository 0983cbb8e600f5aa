"""Surrogate keys built from row values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.util import as_column


def concat_as_text(*cols) -> Column:
    """Concatenate values as text with no separator; any NULL gives NULL.

    Timestamps without a zone print as ``yyyy-MM-dd HH:mm:ss`` (whole seconds),
    integers in plain decimal. ``concat`` (not ``concat_ws``) keeps the NULL rule.
    """
    return F.concat(*[as_column(c).cast("string") for c in cols])


def hash_key(*cols) -> Column:
    """Lower-case hex md5 of :func:`concat_as_text` of the columns."""
    return F.md5(concat_as_text(*cols))


def text_digest(cols) -> Column:
    """32 bytes that tell apart rows that differ in any of the text columns, for
    comparing long rows without moving their texts. NULLs are equal, and differ from ''."""
    # Lengths before the texts keep ('ab', 'c') and ('a', 'bc') apart.
    sized = [F.concat(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(c, F.lit("")))
             for c in map(as_column, cols)]
    return F.unhex(F.sha2(F.concat(*sized).cast("binary"), 256))
