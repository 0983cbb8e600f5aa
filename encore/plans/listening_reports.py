"""Reports on how people listen: skips, shared audiences, royalties, load and losses.

All take staged events (and songs). Each splits its work by keys that no single
listener, session or song can fill, or reduces rows before they are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_time
from encore.operators.ordering import previous_in_order, running_sum_in_order
from encore.plans.facts import HOUR_MS, plays
from encore.plans.reports import numbered_sessions

PERCENTILES = (5, 25, 50, 75, 95)
CUBE = ("play_date", "level", "gender", "artistid")
# Numbers of a session that are looked at together when searching for gaps.
ITEMS_PER_BUCKET = 10_000
# Two texts read alike if they share this many of 100 words.
ALIKE_PERCENT = 80


def _whole(number: Column, unit: int) -> Column:
    return F.call_function("div", number, F.lit(unit))


def lost_session_events(staged_events: DataFrame) -> DataFrame:
    """Gaps in the running event numbers of each session, with the times around them."""
    numbered = staged_events.where("sessionid is not null and iteminsession >= 0")
    items = numbered.groupBy("sessionid", F.col("iteminsession").alias("item")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    after = previous_in_order(items, ["sessionid"], ["item"], ["item", "last_ts"], _whole(F.col("item"), ITEMS_PER_BUCKET))
    first = F.coalesce(F.col("prev_item") + 1, F.lit(0))
    return after.where(first < F.col("item")).select(
        "sessionid", first.alias("first_item"), (F.col("item") - 1).alias("last_item"),
        (F.col("item") - first).cast("long").alias("events"), F.col("prev_last_ts").alias("after_ts"),
        F.col("first_ts").alias("before_ts"))


def listening_cube(fact_rows: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and listeners for every combination of day, level, gender and artist, with
    all subtotals. ``dimensions`` names the columns that a row is split by."""
    # One row per listener and combination, however often they played.
    counted = (fact_rows.where("start_time is not null")
               .groupBy(F.to_date("start_time").alias("play_date"), "level", "artistid", "userid")
               .agg(F.count(F.lit(1)).alias("n")).join(users.select("userid", "gender"), "userid", "left"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return counted.cube(*CUBE).agg(named.alias("dimensions"), F.sum("n").alias("plays"),
                                   F.count_distinct("userid").alias("listeners")).select("dimensions", *CUBE, "plays", "listeners")


def _catalogue_ids(staged_songs: DataFrame, column: str) -> DataFrame:
    """Each id once per title, artist name and duration, under the plays' column names."""
    return staged_songs.where(F.col(column).isNotNull()).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"),
        column).distinct()


def song_skip_rates(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per catalogue song, how often listeners start another play before its end."""
    known = plays(staged_events).where("ts is not null and sessionid is not null").select(
        "userid", "sessionid", "ts", "song", "artist", "length")
    session = ["userid", "sessionid"]
    times = known.select(*session, "ts").distinct()
    followed = (previous_in_order(times, session, ["ts"], ["ts"], _whole(F.col("ts"), HOUR_MS))
                .where("prev_ts is not null").select(*session, F.col("ts").alias("next_ts"), F.col("prev_ts").alias("ts")))
    matched = known.join(_catalogue_ids(staged_songs, "song_id"), ["song", "artist", "length"])
    skipped = F.col("next_ts") < F.col("ts") + 1000 * (F.col("length") - 2)
    return (matched.join(followed, [*session, "ts"], "left").groupBy(F.col("song_id").alias("songid"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count("next_ts").alias("followed"), F.count_if(skipped).alias("skipped"))
            .withColumn("skip_rate", F.when(F.col("followed") > 0, F.col("skipped") / F.col("followed"))))


def artist_affinity(fact_rows: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of artists that at least ``percent`` % of listeners both play.

    An artist of such a pair has that many listeners, so only these artists are
    paired. Their number doesn't grow with the number of listeners.
    """
    heard = fact_rows.where("artistid is not null").select("userid", "artistid").distinct()
    everyone = F.lit(heard.agg(F.count_distinct("userid")).first()[0])
    popular = (heard.groupBy("artistid").agg(F.count(F.lit(1)).alias("listeners"))
               .where(F.col("listeners") * 100 >= everyone * percent))
    own = heard.join(popular, "artistid").groupBy("userid").agg(F.array_sort(F.collect_list("artistid")).alias("artists"))
    pairs = F.flatten(F.transform("artists", lambda a, i: F.transform(
        F.slice("artists", i + 2, F.size("artists")), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))
    shared = own.select(F.inline(pairs)).groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in "ab":
        shared = shared.join(popular.select(F.col("artistid").alias(f"artist_{side}"),
                                            F.col("listeners").alias(f"listeners_{side}")), f"artist_{side}")
    lift = F.col("shared").cast("double") * everyone / (F.col("listeners_a").cast("double") * F.col("listeners_b"))
    return shared.where(F.col("shared") * 100 >= everyone * percent).select(
        "artist_a", "artist_b", "shared", "listeners_a", "listeners_b", lift.alias("lift"))


def peak_concurrent_plays(staged_events: DataFrame) -> DataFrame:
    """Per day, the greatest number of songs under way in one second, and the first
    such second. Repeated log rows must be removed before."""
    started = plays(staged_events, known_only=False).where("ts is not null and length > 0").select(
        _whole(F.col("ts"), 1000).alias("second"), F.col("length").cast("long").alias("length"))
    day = F.floor(F.col("second") / 86_400).alias("day")
    days = started.groupBy(day).agg(F.count(F.lit(1)).alias("plays"))
    changes = started.select(F.inline(F.array(
        F.struct(F.col("second"), F.lit(1).alias("change")),
        F.struct((F.col("second") + F.col("length")).alias("second"), F.lit(-1).alias("change")))))
    # Songs from the day before may already be under way at midnight.
    midnights = days.select((F.col("day") * 86_400).alias("second"), F.lit(0).alias("change"))
    per_second = changes.unionByName(midnights).groupBy("second").agg(F.sum("change").alias("change"))
    running = running_sum_in_order(per_second, [], ["second"], "change", _whole(F.col("second"), 3600), "under_way")
    peaks = running.groupBy(day).agg(F.max(F.struct("under_way", (-F.col("second")).alias("before"))).alias("peak"))
    return days.join(peaks, "day").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("play_date"), "plays",
        F.col("peak.under_way").alias("peak"), epoch_ms_to_time(-F.col("peak.before") * 1000).alias("peak_at"))


def session_length_distribution(staged_events: DataFrame) -> DataFrame:
    """Exact percentiles of the length of derived sessions and of the plays in them,
    per subscription level at their start."""
    sessions = numbered_sessions(staged_events, carry=["level"]).groupBy("userid", "session_no").agg(
        F.min(F.struct("ts", "level"))["level"].alias("level"),
        (_whole(F.max("ts"), 1000) - _whole(F.min("ts"), 1000)).alias("seconds"),
        F.count_if(F.col("page") == "NextSong").alias("plays"))
    # Values are counted first: a level has far fewer of them than sessions.
    values = sessions.select("level", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in ("seconds", "plays")])))
    counts = values.groupBy("level", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("level", "measure")
    ranked = counts.select("*", F.sum("n").over(group).alias("sessions"), F.sum("n").over(
        group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"))
    at = ranked.select("*", F.explode(F.array(*map(F.lit, PERCENTILES))).alias("percentile")).where(
        F.col("upto") * 100 >= F.col("percentile") * F.col("sessions"))
    least = [F.min(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name in ("seconds", "plays")]
    return at.groupBy("level", "percentile").agg(F.max("sessions").alias("sessions"), *least)


def listener_funnel(staged_events: DataFrame) -> DataFrame:
    """Per day, users who opened Home, then played a song, then gave a thumbs up, then
    went to Upgrade, each later in the same session."""
    steps = ["Home", "NextSong", "Thumbs Up", "Upgrade"]
    rows = staged_events.where((F.col("userid") != 0) & F.col("ts").isNotNull() & F.col("sessionid").isNotNull()
                               & F.col("page").isin(steps)).select(
        "userid", "sessionid", "page", F.struct("ts", "iteminsession").alias("at")).distinct()
    session = Window.partitionBy("userid", "sessionid")

    def last(page: str, before: Column | None = None) -> Column:
        wanted = F.col("page") == page
        return F.max(F.when(wanted if before is None else wanted & (F.col("at") < before), F.col("at"))).over(session)

    # The latest play, the latest one that a thumbs up follows, and the latest one
    # that is followed by a thumbs up with an upgrade after it.
    reach = (rows.withColumns({"play": last("NextSong"), "thumb": last("Thumbs Up"), "upgrade": last("Upgrade")})
             .withColumns({"play_thumb": last("NextSong", F.col("thumb")), "thumb_upgrade": last("Thumbs Up", F.col("upgrade"))})
             .withColumn("play_upgrade", last("NextSong", F.col("thumb_upgrade"))))
    counts = [F.count_distinct(F.when(F.col("at") < F.col(limit), F.col("userid"))).alias(name) for name, limit in
              (("play_users", "play"), ("thumbs_up_users", "play_thumb"), ("upgrade_users", "play_upgrade"))]
    return (reach.where(F.col("page") == "Home").groupBy(F.to_date(epoch_ms_to_time("at.ts")).alias("home_date"))
            .agg(F.count_distinct("userid").alias("home_users"), *counts))


def artist_royalty_shares(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Each artist's part of a month's paid plays, and of its paying listeners' votes.

    A play of several artists counts in equal parts for each. Repeated log rows must
    be removed before.
    """
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    played = (plays(staged_events).where((F.col("level") == "paid") & F.col("ts").isNotNull())
              .groupBy(month, "userid", "song", "artist", "length").agg(F.count(F.lit(1)).alias("n")))
    artists = _catalogue_ids(staged_songs, "artist_id").groupBy("song", "artist", "length").agg(
        F.collect_list("artist_id").alias("ids"))
    own = (played.join(artists, ["song", "artist", "length"])
           .select("month", "userid", (F.col("n") / F.size("ids")).alias("part"), F.explode("ids").alias("artistid"))
           .groupBy("month", "userid", "artistid").agg(F.sum("part").alias("part")))
    listener = own.groupBy("month", "userid").agg(F.sum("part").alias("all_parts"))
    votes = own.join(listener, ["month", "userid"]).groupBy("month", "artistid").agg(
        F.sum("part").alias("plays"), F.sum(F.col("part") / F.col("all_parts")).alias("votes"))
    months = listener.groupBy("month").agg(F.sum("all_parts").alias("pool"), F.count(F.lit(1)).alias("listeners"))
    return votes.join(months, "month").select("month", "artistid", "plays", (F.col("plays") / F.col("pool")).alias("pool_share"),
                                              (F.col("votes") / F.col("listeners")).alias("listener_share"))


def _words(*texts: str) -> Column:
    found = [F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)) for text in texts]
    return F.array_distinct(F.concat(*found))


def suggest_catalogue_matches(unmatched: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """For songs and artists that match nothing, the catalogue song that reads most alike.

    ``unmatched`` holds ``song``, ``artist`` and ``plays``. Texts are compared as sets of
    words. Sets that share four fifths of their words share two of their few rarest, so
    only texts with such a pair in common are compared. One word is like itself only.
    """
    played = unmatched.select("song", "artist", "plays", _words("song", "artist").alias("words"))
    titles = staged_songs.where("song_id is not null and title is not null and artist_name is not null").groupBy(
        F.array_sort(_words("title", "artist_name")).alias("words")).agg(F.min("song_id").alias("songid"))
    frequency = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def by_rare_pairs(rows: DataFrame, key: list[str]) -> DataFrame:
        words = rows.select(*key, "words", F.explode("words").alias("word")).join(frequency, "word", "left")
        ranked = words.groupBy(*key, "words").agg(F.sort_array(F.collect_list(
            F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked"))
        size = F.size("words")
        needed = size - F.ceil(size * ALIKE_PERCENT / 100).cast("int") + 2
        rare = F.col("rare.word")
        pairs = F.flatten(F.transform(rare, lambda first, i: F.transform(
            F.slice(rare, i + 2, F.size(rare)), lambda second: F.concat_ws(" ", first, second))))
        return ranked.select(*key, "words", F.slice("ranked", 1, needed).alias("rare")).select(
            *key, "words", F.explode(F.when(size == 1, rare).otherwise(pairs)).alias("pair"))

    left = by_rare_pairs(played, ["song", "artist", "plays"]).withColumnRenamed("words", "played_words")
    both = F.size(F.array_intersect("played_words", "words"))
    either = F.size("played_words") + F.size("words") - both
    alike = left.join(by_rare_pairs(titles, ["songid"]), "pair").where(both * 100 >= either * ALIKE_PERCENT)
    best = F.min_by(F.struct("songid", (both / either).alias("similarity")), F.struct(-(both / either), F.col("songid")))
    return alike.groupBy("song", "artist", "plays").agg(best.alias("best")).select(
        "song", "artist", "plays", "best.songid", "best.similarity")
