"""Column expressions: time conversion, calendar parts, keys, text and number rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from encore.functions.calendar import (
    calendar_columns, epoch_ms_to_time, hour_of, iso_week, weekday_from_sunday)
from encore.functions.keys import concat_as_text, hash_key, text_digest
from encore.functions.numbers import (
    INTEGER_TEXT, abs_difference, parse_user_id, round_whole, text_to_number)
from encore.functions.text import any_too_long, normalize_text, too_long

__all__ = [
    "calendar_columns", "epoch_ms_to_time", "hour_of", "iso_week", "weekday_from_sunday",
    "concat_as_text", "hash_key", "text_digest", "INTEGER_TEXT", "abs_difference", "parse_user_id", "round_whole",
    "text_to_number", "any_too_long", "normalize_text", "too_long",
]
