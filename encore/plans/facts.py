"""The play fact table in its three variants.

* exact (default): known users' plays, exact catalogue match, key = md5 of
  session, start time and a global play sequence number;
* tolerant: known users' plays, normalised-text match with a duration band,
  key = serial number;
* session key: all plays including anonymous ones, exact match, key = md5 of
  session and start time (no global numbering, so it can be built per file
  or per stream batch).

All three start from the staging tables (``staging_events`` and
``staging_songs`` layouts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_time
from encore.functions.keys import hash_key
from encore.operators.matching import match_exact, match_tolerant
from encore.operators.numbering import bucketed_row_number

HOUR_MS = 3_600_000
FACT_BODY = ["start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent"]
# Order of the global play sequence: event time (NULL last), session, item,
# then the remaining output columns, all ascending with NULLs last.
PLAY_ORDER = ["ts", "sessionid", "iteminsession", *FACT_BODY]


def plays(staged_events: DataFrame, known_only: bool = True) -> DataFrame:
    """Play events (page exactly 'NextSong') with their start time.

    ``known_only`` drops the anonymous user 0 (and NULL user ids).
    """
    p = staged_events.where(F.col("page") == "NextSong")
    if known_only:
        p = p.where(F.col("userid") != 0)
    return p.withColumn("start_time", epoch_ms_to_time("ts"))


def fact_rows(matched: DataFrame, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns (plus ts and iteminsession for ordering) of matched plays.

    ``keep_extra`` names other columns to carry along.
    """
    return matched.select("ts", "iteminsession", "start_time", "userid", "level",
                          F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"),
                          "sessionid", "location", F.col("useragent").alias("user_agent"), *keep_extra)


def exact_fact_rows(staged_events: DataFrame, staged_songs: DataFrame, known_only: bool = True) -> DataFrame:
    """Fact rows of the exact rule before keys are assigned (ts and
    iteminsession kept for ordering). Fan-out and repeats stay."""
    return fact_rows(match_exact(plays(staged_events, known_only), staged_songs))


def tolerant_fact_rows(staged_events: DataFrame, staged_songs: DataFrame, tolerance=2) -> DataFrame:
    """Fact rows of the tolerant rule before keys are assigned."""
    return fact_rows(match_tolerant(plays(staged_events), staged_songs, tolerance=tolerance))


def _numbered(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Fact rows with their place in the global play sequence.

    Buckets are seconds within hours. Plays without a time come last, by session.
    """
    hour = F.call_function("div", F.col("ts"), F.lit(HOUR_MS))
    second = F.coalesce(F.call_function("div", F.col("ts"), F.lit(1000)), F.col("sessionid").cast("long"))
    # Whole-number division cuts towards zero, which keeps the order before 1970 too.
    return bucketed_row_number(rows, PLAY_ORDER, [hour, second], name, start)


def songplays_exact(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The default fact: playid = md5(sessionid || start_time || play number)."""
    numbered = _numbered(exact_fact_rows(staged_events, staged_songs), "_play_no")
    return numbered.select(hash_key("sessionid", "start_time", "_play_no").alias("playid"), *FACT_BODY)


def songplays_tolerant(staged_events: DataFrame, staged_songs: DataFrame, start: int = 1,
                       tolerance=2) -> DataFrame:
    """The tolerant fact: playid = start, start+1, ... in play order."""
    numbered = _numbered(tolerant_fact_rows(staged_events, staged_songs, tolerance), "playid", start)
    return numbered.select(F.col("playid").cast("long").alias("playid"), *FACT_BODY)


def songplays_session_key(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The session-keyed fact over all plays: playid = md5(sessionid || start_time).

    Plays in one session and second, and fanned-out rows, share a key.
    """
    rows = exact_fact_rows(staged_events, staged_songs, known_only=False)
    return rows.select(hash_key("sessionid", "start_time").alias("playid"), *FACT_BODY)


def match_counts(fact: DataFrame) -> DataFrame:
    """Fact rows and rows that found a catalogue song."""
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count("songid").alias("matched_rows"))
