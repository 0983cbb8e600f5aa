"""Number rules for raw and typed input.

Whole-number columns round halves away from zero, the way a ``numeric(18,0)``
column stores them. User ids are taken only from plain integer text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.util import as_column

# Integer text: an optional minus sign followed by ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Wide enough for any bigint or decimal(18,0) value plus 18 fraction digits,
# so rounding to whole numbers happens once, on the exact decimal value.
_WIDE_DECIMAL = "decimal(38,18)"


def round_whole(c, to: str = "decimal(18,0)") -> Column:
    """Round a double or decimal to a whole number of type ``to``.

    Halves go away from zero (2.5 -> 3, -2.5 -> -3): a cast from double to a
    whole-number decimal rounds half-up on the double's shortest decimal
    form. A value that does not fit ``to`` gives NULL instead of an error.
    """
    return as_column(c).try_cast("decimal(18,0)").try_cast(to)


def text_to_number(raw, to: str) -> tuple[Column, Column]:
    """Parse numeric text (or a JSON number's text) into whole-number type ``to``.

    Returns ``(value, bad)``: ``bad`` is true when the text is present but not
    a number, or when the rounded number overflows ``to``. Outer white space
    is ignored; exponents are accepted.
    """
    c = as_column(raw)
    exact = c.try_cast(_WIDE_DECIMAL)
    value = F.round(exact, 0).try_cast(to)
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_user_id(raw) -> tuple[Column, Column]:
    """Map raw user id text to the warehouse's integer user id.

    Returns ``(userid, overflow)``. Integer text, outer spaces removed, gives
    that integer ('0039' -> 39). Integer text outside the 32-bit range gives
    NULL and ``overflow`` true, so staging can reject the row. NULL, empty and
    any other text ('abc', '3.7', '-') give 0.
    """
    text = F.trim(as_column(raw))
    is_integer = F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))
    parsed = text.try_cast("int")
    overflow = is_integer & parsed.isNull()
    userid = F.when(is_integer, parsed).otherwise(F.lit(0))
    return userid, overflow


def abs_difference(a, b) -> Column:
    """Absolute difference with NULL counted as 0 (the tolerant match's band)."""
    return F.abs(F.coalesce(as_column(a), F.lit(0)) - F.coalesce(as_column(b), F.lit(0)))
