"""Analytic reports over the play fact, the event log and the catalogue.

Reports over the default fact use its rows without the play key (the key
needs a global numbering pass that none of these aggregates depends on).
Every report is a grouped aggregate with map-side partial aggregation; top-k
reports sort only the aggregated rows and keep the first k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_time, hour_of, iso_week, weekday_from_sunday
from encore.functions.keys import text_digest
from encore.operators.graph import pagerank
from encore.operators.matching import match_tolerant
from encore.operators.ordering import previous_in_order, running_sum_in_order
from encore.plans.facts import plays

HOUR_MS = 3_600_000


def _timed(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.where(F.col("start_time").isNotNull())


def plays_by_hour_of_day(fact_rows: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day (0-23)."""
    return (_timed(fact_rows).groupBy(hour_of("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners")))


def plays_by_weekday_hour(fact_rows: DataFrame) -> DataFrame:
    """Weekly heat map: plays per (weekday Sunday=0, hour)."""
    return (_timed(fact_rows).groupBy(weekday_from_sunday("start_time").alias("weekday"),
                                      hour_of("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_by_iso_week(fact_rows: DataFrame) -> DataFrame:
    """Plays and listeners per (calendar year, ISO week)."""
    return (_timed(fact_rows).groupBy(F.year("start_time").alias("year"), iso_week("start_time").alias("week"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners")))


def daily_active_users(fact_rows: DataFrame) -> DataFrame:
    """Listeners, plays and matched plays per calendar date."""
    return (_timed(fact_rows).groupBy(F.to_date("start_time").alias("play_date"))
            .agg(F.count_distinct("userid").alias("listeners"), F.count(F.lit(1)).alias("plays"),
                 F.count("songid").alias("matched_plays")))


def plays_by_level_per_day(fact_rows: DataFrame) -> DataFrame:
    """Plays and listeners per (date, subscription level)."""
    return (_timed(fact_rows).groupBy(F.to_date("start_time").alias("play_date"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners")))


def _top(counted: DataFrame, key: str, k: int, extra=()) -> DataFrame:
    ranked = counted.orderBy(F.col("plays").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col(key).asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "plays", *extra)


def top_songs_by_plays(fact_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs (ties by song id)."""
    counted = (fact_rows.where(F.col("songid").isNotNull()).groupBy("songid")
               .agg(F.count(F.lit(1)).alias("plays")))
    return _top(counted, "songid", k)


def top_artists_by_plays(fact_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists with their distinct listeners (ties by artist id)."""
    counted = (fact_rows.where(F.col("artistid").isNotNull()).groupBy("artistid")
               .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners")))
    return _top(counted, "artistid", k, extra=("listeners",))


def session_summary(fact_rows: DataFrame) -> DataFrame:
    """Per (userid, sessionid): plays, matched plays, distinct songs, first and last play."""
    out = fact_rows.groupBy("userid", "sessionid").agg(
        F.count(F.lit(1)).alias("plays"), F.count("songid").alias("matched"),
        F.count_distinct("songid").alias("songs"),
        F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play"))
    return out.withColumn("seconds", F.timestamp_diff("SECOND", "first_play", "last_play").cast("long"))


def user_listening_summary(fact_rows: DataFrame) -> DataFrame:
    """Per user: plays, matched, distinct songs and artists, paid plays, first and last play."""
    return fact_rows.groupBy("userid").agg(
        F.count(F.lit(1)).alias("plays"), F.count("songid").alias("matched"),
        F.count_distinct("songid").alias("songs"), F.count_distinct("artistid").alias("artists"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play"))


def user_level_transitions(staged_events: DataFrame) -> DataFrame:
    """Every change of level between a known user's consecutive plays.

    Plays are ordered per user by ts, sessionid, iteminsession and level; a
    pair whose levels differ (NULL differing from any value) gives one row
    stamped with the later play's start time. Hot users are split into
    hourly buckets (see :mod:`encore.operators.ordering`).
    """
    p = plays(staged_events).where(F.col("ts").isNotNull()).select(
        "userid", "ts", "sessionid", "iteminsession", "level", "start_time", F.lit(1).alias("_row"))
    with_prev = previous_in_order(p, ["userid"], ["ts", "sessionid", "iteminsession", "level"],
                                  ["level", "_row"], F.call_function("div", F.col("ts"), F.lit(HOUR_MS)))
    changed = F.col("prev__row").isNotNull() & ~F.col("prev_level").eqNullSafe(F.col("level"))
    return with_prev.where(changed).select(
        "userid", F.col("start_time").alias("changed_at"),
        F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"))


def numbered_sessions(staged_events: DataFrame, gap_minutes: int = 30, carry: list[str] | None = None) -> DataFrame:
    """Rows of known users with the number of the derived session that each belongs to."""
    gap_ms = gap_minutes * 60_000
    rows = staged_events.where((F.col("userid") != 0) & F.col("ts").isNotNull()).select(
        "userid", "ts", "sessionid", "iteminsession", "page", *(carry or []))
    order = ["ts", "sessionid", "iteminsession"]
    bucket = F.call_function("div", F.col("ts"), F.lit(HOUR_MS))
    with_prev = previous_in_order(rows, ["userid"], order, ["ts"], bucket)
    starts = with_prev.withColumn(
        "_starts", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms), 1).otherwise(0))
    return running_sum_in_order(starts, ["userid"], order, "_starts", bucket, "session_no")


def sessionize_by_inactivity(staged_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Derive sessions per known user: a new session starts after more than
    ``gap_minutes`` without events, whatever the logged session ids say.

    Returns one row per derived session: userid, session_no (1, 2, ... in
    time order), session_start and session_end, events, plays and the number
    of distinct logged session ids it spans.
    """
    numbered = numbered_sessions(staged_events, gap_minutes)
    return numbered.groupBy("userid", F.col("session_no").cast("int").alias("session_no")).agg(
        epoch_ms_to_time(F.min("ts")).alias("session_start"),
        epoch_ms_to_time(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count_distinct("sessionid").alias("logged_sessions"))


# -- matching diagnostics --------------------------------------------------------

_TRIPLE = ["song", "artist", "length"]


def _catalogue_triples(staged_songs: DataFrame) -> DataFrame:
    """Catalogue rows per (title, artist_name, duration); rows with a NULL key
    part can never match exactly and are left out."""
    return (staged_songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                               & F.col("duration").isNotNull())
            .groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                     F.col("duration").alias("length"))
            .agg(F.count(F.lit(1)).alias("catalogue_rows")))


def _play_triples(known: DataFrame, extra_keys=()) -> DataFrame:
    return known.groupBy(*extra_keys, *_TRIPLE).agg(F.count(F.lit(1)).alias("plays"))


def _triple_match_stats(known: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per distinct played (song, artist, length): exact catalogue rows and
    tolerant candidates. Matching depends on nothing else, so each triple is
    matched once instead of once per play."""
    triples = known.select(*_TRIPLE).distinct()
    exact = triples.join(_catalogue_triples(staged_songs), _TRIPLE, "left").select(
        *_TRIPLE, F.coalesce("catalogue_rows", F.lit(0)).alias("exact_rows"))
    catalogue = staged_songs.withColumn("_catalogue_row", F.lit(1))
    tolerant = (match_tolerant(triples, catalogue, carry=("_catalogue_row",)).groupBy(*_TRIPLE)
                .agg(F.count("_catalogue_row").alias("tolerant_rows")))
    cond = [exact[c].eqNullSafe(tolerant[c]) for c in _TRIPLE]
    return exact.join(tolerant, cond, "inner").select(*[exact[c] for c in _TRIPLE], "exact_rows",
                                                       "tolerant_rows")


def _renamed(stats: DataFrame) -> DataFrame:
    return stats.select(*[F.col(c).alias(f"_m_{c}") for c in _TRIPLE], "exact_rows", "tolerant_rows")


def unmatched_play_titles(staged_events: DataFrame, staged_songs: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs with no exact catalogue match."""
    known = plays(staged_events)
    cat = staged_songs.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                              F.col("duration").alias("_d"))
    cond = [F.col("song") == F.col("_t"), F.col("artist") == F.col("_a"), F.col("length") == F.col("_d")]
    unmatched = known.join(cat, cond, "left_anti")
    counted = unmatched.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "song", "artist", "plays")


def match_rate_by_day(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per date: known plays, plays with an exact match, plays with a tolerant match."""
    known = plays(staged_events).withColumn("play_date", F.to_date("start_time"))
    per_day = _play_triples(known, ["play_date"])
    stats = _renamed(_triple_match_stats(known, staged_songs))
    cond = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in _TRIPLE]
    joined = per_day.join(stats, cond, "left")
    return joined.groupBy("play_date").agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(F.col("exact_rows") > 0, F.col("plays")).otherwise(0)).alias("exact_matched"),
        F.sum(F.when(F.col("tolerant_rows") > 0, F.col("plays")).otherwise(0)).alias("tolerant_matched"))


def fanout_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Played (song, artist, length) triples matching two or more catalogue rows exactly."""
    fan = _catalogue_triples(staged_songs).where(F.col("catalogue_rows") >= 2)
    played = _play_triples(plays(staged_events))
    return played.join(fan, _TRIPLE, "inner").select(*_TRIPLE, "catalogue_rows", "plays")


def tolerant_only_matches(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Known plays missed by the exact rule but found by the tolerant rule,
    with the number of tolerant candidates."""
    known = plays(staged_events)
    stats = _renamed(_triple_match_stats(known, staged_songs).where(
        (F.col("exact_rows") == 0) & (F.col("tolerant_rows") > 0)))
    cond = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in _TRIPLE]
    return known.join(stats, cond, "inner").select(
        "sessionid", "ts", "iteminsession", "song", "artist", "length",
        F.col("tolerant_rows").alias("candidates"))


# -- catalogue and log hygiene ---------------------------------------------------

def artist_name_conflicts(staged_songs: DataFrame) -> DataFrame:
    """Artist ids carrying two or more distinct spellings of the artist name."""
    return (staged_songs.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
            .agg(F.sort_array(F.collect_set("artist_name")).alias("names"))
            .select("artist_id", "names", F.size("names").cast("long").alias("n_names"))
            .where(F.col("n_names") >= 2))


def catalogue_duplicate_recordings(staged_songs: DataFrame) -> DataFrame:
    """Recordings (title, artist name, rounded duration) listed under several song ids."""
    return (staged_songs.where(F.col("song_id").isNotNull())
            .groupBy("title", "artist_name", "duration")
            .agg(F.sort_array(F.collect_set("song_id")).alias("song_ids"))
            .select("title", "artist_name", "duration", "song_ids", F.size("song_ids").cast("long").alias("n"))
            .where(F.col("n") >= 2))


def late_arrivals_by_file(events: DataFrame) -> DataFrame:
    """Per log file: rows, rows whose event day precedes the file's date, and
    the largest lateness in days."""
    file_date = F.to_date(F.substring("log_file", 1, 10), "yyyy-MM-dd")
    d = events.select("log_file", file_date.alias("file_date"),
                      F.to_date(epoch_ms_to_time("ts")).alias("_event_date"))
    late = F.col("_event_date") < F.col("file_date")
    return d.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_date", "_event_date"))).cast("int").alias("max_days_late"))


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Groups of event-log rows identical in every column, with their size.

    Texts that aren't shown are compared by digest, so that they needn't be shuffled.
    """
    shown = ["log_file", "ts", "session_id", "item_in_session", "user_id", "page"]
    texts = [name for name, kind in events.dtypes if kind == "string" and name not in shown]
    numbers = [name for name in events.columns if name not in [*shown, *texts]]
    return (events.groupBy(*shown, *numbers, text_digest(texts).alias("_texts")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(*shown, "copies"))


def page_counts_by_level(events: DataFrame) -> DataFrame:
    """Events and distinct users per (page, level, auth); users are trimmed ids,
    NULL and empty not counted."""
    uid = F.trim("user_id")
    return events.groupBy("page", "level", "auth").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(uid != "", uid)).alias("users"))


def play_key_collisions(session_fact: DataFrame) -> DataFrame:
    """Session-fact play keys shared by several rows, with distinct songs among them."""
    return (session_fact.where(F.col("playid").isNotNull()).groupBy("playid")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("songid").alias("songs"))
            .where(F.col("rows") >= 2))


# -- estimates ----------------------------------------------------------------------

def approx_daily_listeners(fact_rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per date: HyperLogLog++ estimate of distinct listeners, and exact plays."""
    return (_timed(fact_rows).groupBy(F.to_date("start_time").alias("play_date"))
            .agg(F.approx_count_distinct("userid", relative_sd).cast("double").alias("listeners_estimate"),
                 F.count(F.lit(1)).alias("plays")))


def approx_play_length_quantiles(staged_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: exact play count and approximate median and 95th percentile of
    rounded play length (rank error at most 1/accuracy of the plays)."""
    known = plays(staged_events).where(F.col("length").isNotNull())
    q = F.percentile_approx(F.col("length").cast("double"), [0.5, 0.95], accuracy)
    return (known.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
            .select("level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_hitter_songs(fact_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs taking at least ``share`` of all matched plays, with their play counts.

    Counts come from a grouped count with map-side combining, so they are
    exact; only the per-song totals are compared with the overall total.
    """
    counted = (fact_rows.where(F.col("songid").isNotNull()).groupBy("songid")
               .agg(F.count(F.lit(1)).alias("plays")))
    total = counted.agg(F.sum("plays")).first()[0] or 0
    return (counted.where(F.col("plays") >= F.lit(share * total))
            .select("songid", F.col("plays").cast("double").alias("plays_estimate")))


def song_transition_rank(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """PageRank of catalogue songs over "song b followed song a in a session".

    Known plays with a time are matched exactly to the catalogue (a play
    matching several rows takes the smallest song id); within each (userid,
    sessionid) consecutive plays in ts, iteminsession order give an edge a->b
    weighted by how often the pair occurs (self-loops included).
    """
    canonical = (staged_songs.where(F.col("song_id").isNotNull())
                 .groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                          F.col("duration").alias("length"))
                 .agg(F.min("song_id").alias("songid")))
    known = plays(staged_events).where(F.col("ts").isNotNull())
    matched = known.join(canonical, _TRIPLE, "inner").select("userid", "sessionid", "ts", "iteminsession", "songid")
    with_prev = previous_in_order(matched, ["userid", "sessionid"], ["ts", "iteminsession", "songid"],
                                  ["songid"], F.call_function("div", F.col("ts"), F.lit(HOUR_MS)))
    edges = (with_prev.where(F.col("prev_songid").isNotNull())
             .groupBy(F.col("prev_songid").alias("src"), F.col("songid").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return pagerank(edges).select(F.col("node").alias("songid"), "score")


def _week_start(t) -> Column:
    """Monday of the ISO week of a time (as a date)."""
    d = F.to_date(t)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_retention(fact_rows: DataFrame) -> DataFrame:
    """Per ISO week: listeners, how many of them play again in the following
    week, and that share."""
    weeks = _timed(fact_rows).select("userid", _week_start("start_time").alias("week_start")).distinct()
    following = weeks.select("userid", F.date_sub("week_start", 7).alias("week_start"), F.lit(1).alias("_again"))
    joined = weeks.join(following, ["userid", "week_start"], "left")
    return (joined.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("listeners"), F.count("_again").alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("listeners")))


def artist_popularity_trend(fact_rows: DataFrame) -> DataFrame:
    """Plays per catalogue artist per ISO week, with the previous week's plays
    and the change (a week without plays counts as 0)."""
    weekly = (_timed(fact_rows).where(F.col("artistid").isNotNull())
              .groupBy("artistid", _week_start("start_time").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("plays")))
    previous = weekly.select("artistid", F.date_add("week_start", 7).alias("week_start"),
                             F.col("plays").alias("previous_plays"))
    return (weekly.join(previous, ["artistid", "week_start"], "left")
            .select("artistid", "week_start", "plays",
                    F.coalesce("previous_plays", F.lit(0)).alias("previous_plays"))
            .withColumn("change", F.col("plays") - F.col("previous_plays")))
