"""The users, songs, artists and time dimensions.

Every dimension is a full rebuild from staging. ``distinct`` compares all
selected columns (NULLs equal, text exact), never just the key, so a key with
differing attributes yields several rows; the quality checks report that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import calendar_columns
from encore.operators.numbering import latest_per_key
from encore.plans.facts import plays

USER_ATTRS = ["first_name", "last_name", "gender", "level"]


def _user_rows(staged_events: DataFrame, known_only: bool) -> DataFrame:
    return plays(staged_events, known_only).select(
        "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
        "gender", "level", "ts", "sessionid", "iteminsession")


def users_latest(staged_events: DataFrame) -> DataFrame:
    """Each known user's attributes on their latest play.

    Latest = greatest ts (NULL greatest), then sessionid, iteminsession and
    the attributes themselves. Other pages never count.
    """
    rows = _user_rows(staged_events, known_only=True)
    return latest_per_key(rows, ["userid"], ["ts", "sessionid", "iteminsession", *USER_ATTRS], USER_ATTRS)


def users_distinct(staged_events: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Distinct user attribute tuples seen on plays (a level change gives two rows)."""
    return _user_rows(staged_events, known_only=not keep_anonymous).select("userid", *USER_ATTRS).distinct()


def songs_dim(staged_songs: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Distinct (songid, title, artistid, year, duration) rows of the catalogue."""
    src = staged_songs if keep_null_keys else staged_songs.where(F.col("song_id").isNotNull())
    return src.select(F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
                      "year", "duration").distinct()


def artists_dim(staged_songs: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Distinct artist rows; the latitude column keeps the historical name ``lattitude``."""
    src = staged_songs if keep_null_keys else staged_songs.where(F.col("artist_id").isNotNull())
    return src.select(F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
                      F.col("artist_location").alias("location"),
                      F.col("artist_latitude").alias("lattitude"),
                      F.col("artist_longitude").alias("longitude")).distinct()


def time_rows(start_times: DataFrame) -> DataFrame:
    """Calendar columns for every row of a ``start_time`` column (repeats kept)."""
    return start_times.select("start_time", *calendar_columns("start_time"))


def time_dim(staged_events: DataFrame) -> DataFrame:
    """One calendar row per distinct second in which a known user played.

    These are exactly the non-NULL start times of the default fact, computed
    from the plays directly so the catalogue join is not needed.
    """
    seconds = plays(staged_events).where(F.col("ts").isNotNull()).select("start_time").distinct()
    return time_rows(seconds)


def time_dim_from_fact(fact: DataFrame) -> DataFrame:
    """Distinct calendar rows of a fact's non-NULL start times."""
    return time_rows(fact.where(F.col("start_time").isNotNull()).select("start_time").distinct())


def time_per_play(fact: DataFrame) -> DataFrame:
    """One calendar row per fact row, repeats and NULL start times kept."""
    return time_rows(fact.select("start_time"))
