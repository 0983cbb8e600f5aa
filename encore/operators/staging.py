"""Staging rules for the typed event log and the typed song catalogue.

A typed event-log row becomes a staging row the way a database load would
store it: text must fit 256 characters (trailing spaces aside), the user id
text becomes an integer (0 for anything that is not integer text), and
lengths and registration times round to whole numbers. Rows that cannot be
stored (overlong text, a user id overflowing 32 bits) are set aside with a
reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import parse_user_id, round_whole
from encore.functions.text import any_too_long

# Typed event-log column -> staging column, for the columns renamed on load.
EVENT_RENAMES = {
    "first_name": "firstname", "last_name": "lastname", "item_in_session": "iteminsession",
    "session_id": "sessionid", "user_agent": "useragent", "user_id": "userid",
}
_EVENT_TEXT_SOURCE = ["artist", "auth", "first_name", "gender", "last_name", "level",
                      "location", "method", "page", "song", "user_agent"]
_SONG_TEXT_SOURCE = ["artist_id", "artist_name", "artist_location", "song_id", "title"]


def event_row_reason(events: DataFrame) -> Column:
    """Why a typed event-log row cannot be staged, or NULL when it can.

    'too_long' when a text column exceeds 256 characters (trailing spaces
    aside); else 'user_id_overflow' when the user id is integer text outside
    the 32-bit range.
    """
    _, overflow = parse_user_id(F.col("user_id"))
    return (F.when(any_too_long(_EVENT_TEXT_SOURCE), F.lit("too_long"))
            .when(overflow, F.lit("user_id_overflow")))


def stage_typed_events(events: DataFrame, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed event log -> the 18-column staging table, dropping rows that do not fit.

    ``keep_extra`` names source columns (such as ``log_file``) to carry along.
    """
    userid, _ = parse_user_id(F.col("user_id"))
    return (events.where(event_row_reason(events).isNull())
            .select(
                F.col("artist"), F.col("auth"), F.col("first_name").alias("firstname"),
                F.col("gender"), F.col("item_in_session").cast("int").alias("iteminsession"),
                F.col("last_name").alias("lastname"), round_whole("length").alias("length"),
                F.col("level"), F.col("location"), F.col("method"), F.col("page"),
                round_whole("registration").alias("registration"),
                F.col("session_id").try_cast("int").alias("sessionid"),
                F.col("song"), F.col("status").cast("int").alias("status"),
                F.col("ts").cast("long").alias("ts"), F.col("user_agent").alias("useragent"),
                userid.alias("userid"), *[F.col(c) for c in keep_extra]))


def song_row_too_long(catalogue: DataFrame) -> Column:
    """True when a catalogue row holds text over 256 characters."""
    return any_too_long(_SONG_TEXT_SOURCE)


def stage_typed_songs(catalogue: DataFrame) -> DataFrame:
    """Typed catalogue -> the 10-column staging table.

    Rows with overlong text are dropped; duration and coordinates round to
    whole numbers, halves away from zero.
    """
    return (catalogue.where(~song_row_too_long(catalogue))
            .select(
                F.col("num_songs").cast("int").alias("num_songs"), "artist_id", "artist_name",
                round_whole("artist_latitude").alias("artist_latitude"),
                round_whole("artist_longitude").alias("artist_longitude"),
                "artist_location", "song_id", "title",
                round_whole("duration").alias("duration"),
                F.col("year").cast("int").alias("year")))
