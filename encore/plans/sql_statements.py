"""Plain SQL statements of what the warehouse jobs compute.

Each constant is a self-contained query over the input tables registered as
views under their own names (``listen_events``, ``song_catalog``, ...). They
are written for a single-node SQL engine (DuckDB dialect) and serve as an
independent statement of each result: the test suite runs them on small data
and compares with the Spark jobs. They are not used by the jobs themselves.
"""

# Typed event log under the staging rules: overlong text and overflowing
# user ids are dropped; user ids parse from integer text, else 0; lengths round.
STAGED_EVENTS = """
staged_events AS (
  SELECT artist, auth, first_name AS firstname, gender, item_in_session AS iteminsession,
         last_name AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location,
         method, page, CAST(round(registration) AS DECIMAL(18,0)) AS registration,
         CAST(session_id AS INTEGER) AS sessionid, song, status, ts, user_agent AS useragent,
         CASE WHEN regexp_full_match(trim(user_id), '-?[0-9]+')
              THEN TRY_CAST(trim(user_id) AS INTEGER) ELSE 0 END AS userid
  FROM listen_events
  WHERE NOT coalesce(length(rtrim(artist)) > 256 OR length(rtrim(auth)) > 256
          OR length(rtrim(first_name)) > 256 OR length(rtrim(gender)) > 256
          OR length(rtrim(last_name)) > 256 OR length(rtrim(level)) > 256
          OR length(rtrim(location)) > 256 OR length(rtrim(method)) > 256
          OR length(rtrim(page)) > 256 OR length(rtrim(song)) > 256
          OR length(rtrim(user_agent)) > 256, false)
    AND NOT coalesce(regexp_full_match(trim(user_id), '-?[0-9]+')
                     AND TRY_CAST(trim(user_id) AS INTEGER) IS NULL, false)
)"""

# Typed catalogue under the staging rules: overlong text dropped, numbers rounded.
STAGED_SONGS = """
staged_songs AS (
  SELECT num_songs, artist_id, artist_name,
         CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         artist_location, song_id, title, CAST(round(duration) AS DECIMAL(18,0)) AS duration, year
  FROM song_catalog
  WHERE NOT coalesce(length(rtrim(artist_id)) > 256 OR length(rtrim(artist_name)) > 256
          OR length(rtrim(artist_location)) > 256 OR length(rtrim(song_id)) > 256
          OR length(rtrim(title)) > 256, false)
)"""

# Plays with their start time (epoch + ts div 1000 seconds).
PLAYS = """
all_plays AS (
  SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time
  FROM staged_events WHERE page = 'NextSong'
),
known_plays AS (SELECT * FROM all_plays WHERE userid <> 0)"""

_PRELUDE = "WITH " + STAGED_EVENTS + "," + STAGED_SONGS + "," + PLAYS

EXACT_FACT_ROWS = _PRELUDE + """,
exact_rows AS (
  SELECT p.ts, p.iteminsession, p.start_time, p.userid, p.level, s.song_id AS songid,
         s.artist_id AS artistid, p.sessionid, p.location, p.useragent AS user_agent
  FROM known_plays p LEFT JOIN staged_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
)"""

# The default fact: md5 of session, start time and the global play number.
SONGPLAYS_EXACT = EXACT_FACT_ROWS + """
SELECT md5(CAST(sessionid AS VARCHAR) || CAST(start_time AS VARCHAR) || CAST(
         row_number() OVER (ORDER BY ts ASC NULLS LAST, sessionid ASC NULLS LAST,
           iteminsession ASC NULLS LAST, start_time ASC NULLS LAST, userid ASC NULLS LAST,
           level ASC NULLS LAST, songid ASC NULLS LAST, artistid ASC NULLS LAST,
           location ASC NULLS LAST, user_agent ASC NULLS LAST) AS VARCHAR)) AS playid,
       start_time, userid, level, songid, artistid, sessionid, location, user_agent
FROM exact_rows"""

# The tolerant fact: trimmed lower-case text, durations within 2, serial key.
SONGPLAYS_TOLERANT = _PRELUDE + """,
tolerant_rows AS (
  SELECT p.ts, p.iteminsession, p.start_time, p.userid, p.level, s.song_id AS songid,
         s.artist_id AS artistid, p.sessionid, p.location, p.useragent AS user_agent
  FROM known_plays p LEFT JOIN staged_songs s
    ON lower(trim(p.song)) = lower(trim(s.title))
   AND lower(trim(p.artist)) = lower(trim(s.artist_name))
   AND abs(coalesce(p.length, 0) - coalesce(s.duration, 0)) < 2
)
SELECT CAST(row_number() OVER (ORDER BY ts ASC NULLS LAST, sessionid ASC NULLS LAST,
           iteminsession ASC NULLS LAST, start_time ASC NULLS LAST, userid ASC NULLS LAST,
           level ASC NULLS LAST, songid ASC NULLS LAST, artistid ASC NULLS LAST,
           location ASC NULLS LAST, user_agent ASC NULLS LAST) AS BIGINT) AS playid,
       start_time, userid, level, songid, artistid, sessionid, location, user_agent
FROM tolerant_rows"""

# The session-keyed fact over all plays, anonymous user 0 included.
SONGPLAYS_SESSION_KEY = _PRELUDE + """
SELECT md5(CAST(p.sessionid AS VARCHAR) || CAST(p.start_time AS VARCHAR)) AS playid,
       p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
       p.sessionid, p.location, p.useragent AS user_agent
FROM all_plays p LEFT JOIN staged_songs s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration"""

# Users as of their latest play (NULL ts greatest, ties by the other columns).
USERS_LATEST = _PRELUDE + """
SELECT userid, first_name, last_name, gender, level FROM (
  SELECT userid, firstname AS first_name, lastname AS last_name, gender, level,
         row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST,
           sessionid DESC NULLS FIRST, iteminsession DESC NULLS FIRST,
           firstname DESC NULLS FIRST, lastname DESC NULLS FIRST, gender DESC NULLS FIRST,
           level DESC NULLS FIRST) AS rn
  FROM known_plays) WHERE rn = 1"""

USERS_DISTINCT = _PRELUDE + """
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level FROM known_plays"""

USERS_DISTINCT_ALL = _PRELUDE + """
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level FROM all_plays"""

SONGS_DIM = _PRELUDE + """
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM staged_songs WHERE song_id IS NOT NULL"""

SONGS_DIM_KEEP_NULLS = _PRELUDE + """
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration FROM staged_songs"""

ARTISTS_DIM = _PRELUDE + """
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM staged_songs WHERE artist_id IS NOT NULL"""

ARTISTS_DIM_KEEP_NULLS = _PRELUDE + """
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude FROM staged_songs"""

# Calendar parts; DuckDB's dayofweek already counts Sunday as 0.
_CALENDAR = """start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday"""

TIME_DIM = _PRELUDE + f"""
SELECT {_CALENDAR} FROM (SELECT DISTINCT start_time FROM known_plays WHERE ts IS NOT NULL)"""

TIME_PER_PLAY = _PRELUDE + f"""
SELECT {_CALENDAR} FROM all_plays p LEFT JOIN staged_songs s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration"""

MATCH_COUNTS = _PRELUDE + """,
tolerant_rows AS (
  SELECT s.song_id FROM known_plays p LEFT JOIN staged_songs s
    ON lower(trim(p.song)) = lower(trim(s.title)) AND lower(trim(p.artist)) = lower(trim(s.artist_name))
   AND abs(coalesce(p.length, 0) - coalesce(s.duration, 0)) < 2),
exact_rows AS (
  SELECT s.song_id FROM known_plays p LEFT JOIN staged_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration),
session_rows AS (
  SELECT s.song_id FROM all_plays p LEFT JOIN staged_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
SELECT 'exact' AS variant, count(*) AS fact_rows, count(song_id) AS matched_rows FROM exact_rows
UNION ALL SELECT 'tolerant', count(*), count(song_id) FROM tolerant_rows
UNION ALL SELECT 'session_key', count(*), count(song_id) FROM session_rows"""

_EXACT_TIMED = EXACT_FACT_ROWS + """,
timed AS (SELECT * FROM exact_rows WHERE start_time IS NOT NULL)"""

PLAYS_BY_HOUR_OF_DAY = _EXACT_TIMED + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM timed GROUP BY 1"""

PLAYS_BY_WEEKDAY_HOUR = _EXACT_TIMED + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays
FROM timed GROUP BY 1, 2"""

PLAYS_BY_ISO_WEEK = _EXACT_TIMED + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(weekofyear(start_time) AS INTEGER) AS week,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM timed GROUP BY 1, 2"""

DAILY_ACTIVE_USERS = _EXACT_TIMED + """
SELECT CAST(start_time AS DATE) AS play_date, count(DISTINCT userid) AS listeners, count(*) AS plays,
       count(songid) AS matched_plays
FROM timed GROUP BY 1"""

PLAYS_BY_LEVEL_PER_DAY = _EXACT_TIMED + """
SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM timed GROUP BY 1, 2"""

TOP_SONGS_BY_PLAYS = EXACT_FACT_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, songid) AS INTEGER) AS rank, songid, plays
FROM (SELECT songid, count(*) AS plays FROM exact_rows WHERE songid IS NOT NULL GROUP BY 1)
ORDER BY plays DESC, songid LIMIT 10"""

TOP_ARTISTS_BY_PLAYS = EXACT_FACT_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artistid) AS INTEGER) AS rank, artistid, plays, listeners
FROM (SELECT artistid, count(*) AS plays, count(DISTINCT userid) AS listeners
      FROM exact_rows WHERE artistid IS NOT NULL GROUP BY 1)
ORDER BY plays DESC, artistid LIMIT 10"""

SESSION_SUMMARY = EXACT_FACT_ROWS + """
SELECT userid, sessionid, count(*) AS plays, count(songid) AS matched, count(DISTINCT songid) AS songs,
       min(start_time) AS first_play, max(start_time) AS last_play,
       CAST(date_diff('second', min(start_time), max(start_time)) AS BIGINT) AS seconds
FROM exact_rows GROUP BY 1, 2"""

USER_LISTENING_SUMMARY = EXACT_FACT_ROWS + """
SELECT userid, count(*) AS plays, count(songid) AS matched, count(DISTINCT songid) AS songs,
       count(DISTINCT artistid) AS artists, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM exact_rows GROUP BY 1"""

PLAY_KEY_COLLISIONS = _PRELUDE + """,
session_rows AS (
  SELECT md5(CAST(p.sessionid AS VARCHAR) || CAST(p.start_time AS VARCHAR)) AS playid, s.song_id AS songid
  FROM all_plays p LEFT JOIN staged_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
SELECT playid, count(*) AS rows, count(DISTINCT songid) AS songs FROM session_rows
WHERE playid IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

UNMATCHED_PLAY_TITLES = _PRELUDE + """,
unmatched AS (
  SELECT p.song, p.artist FROM known_plays p
  WHERE NOT EXISTS (SELECT 1 FROM staged_songs s
                    WHERE p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration))
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INTEGER) AS rank,
       song, artist, plays
FROM (SELECT song, artist, count(*) AS plays FROM unmatched GROUP BY 1, 2)
ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST LIMIT 20"""

_MATCH_FLAGS = _PRELUDE + """,
flagged AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM staged_songs s
            WHERE p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration) AS exact_hit,
    (SELECT count(*) FROM staged_songs s
     WHERE lower(trim(p.song)) = lower(trim(s.title)) AND lower(trim(p.artist)) = lower(trim(s.artist_name))
       AND abs(coalesce(p.length, 0) - coalesce(s.duration, 0)) < 2) AS tolerant_hits
  FROM known_plays p)"""

MATCH_RATE_BY_DAY = _MATCH_FLAGS + """
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays,
       count(*) FILTER (WHERE exact_hit) AS exact_matched,
       count(*) FILTER (WHERE tolerant_hits > 0) AS tolerant_matched
FROM flagged GROUP BY 1"""

TOLERANT_ONLY_MATCHES = _MATCH_FLAGS + """
SELECT sessionid, ts, iteminsession, song, artist, length, tolerant_hits AS candidates
FROM flagged WHERE NOT exact_hit AND tolerant_hits > 0"""

FANOUT_PLAYS = _PRELUDE + """,
cat AS (SELECT title, artist_name, duration, count(*) AS catalogue_rows FROM staged_songs
        WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL GROUP BY 1, 2, 3
        HAVING count(*) >= 2),
played AS (SELECT song, artist, length, count(*) AS plays FROM known_plays GROUP BY 1, 2, 3)
SELECT p.song, p.artist, p.length, c.catalogue_rows, p.plays
FROM played p JOIN cat c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration"""

ARTIST_NAME_CONFLICTS = _PRELUDE + """
SELECT artist_id, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names,
       count(DISTINCT artist_name) AS n_names
FROM staged_songs WHERE artist_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2"""

CATALOGUE_DUPLICATE_RECORDINGS = _PRELUDE + """
SELECT title, artist_name, duration, list_sort(list(DISTINCT song_id)) AS song_ids,
       count(DISTINCT song_id) AS n
FROM staged_songs WHERE song_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT song_id) >= 2"""

LATE_ARRIVALS_BY_FILE = """
WITH d AS (
  SELECT log_file, CAST(substr(log_file, 1, 10) AS DATE) AS file_date,
         CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date
  FROM listen_events)
SELECT log_file, file_date, count(*) AS rows, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(max(date_diff('day', event_date, file_date)) FILTER (WHERE event_date < file_date) AS INTEGER)
         AS max_days_late
FROM d GROUP BY 1, 2"""

DUPLICATE_EVENT_ROWS = """
SELECT log_file, ts, session_id, item_in_session, user_id, page, count(*) AS copies
FROM listen_events
GROUP BY ts, user_id, session_id, item_in_session, page, auth, level, first_name, last_name, gender,
         location, user_agent, method, status, registration, song, artist, length, log_file
HAVING count(*) >= 2"""

PAGE_COUNTS_BY_LEVEL = """
SELECT page, level, auth, count(*) AS events,
       count(DISTINCT CASE WHEN trim(user_id) <> '' THEN trim(user_id) END) AS users
FROM listen_events GROUP BY 1, 2, 3"""

INVALID_EVENT_ROWS = """
SELECT log_file, ts, session_id, item_in_session, user_id, page,
  CASE WHEN coalesce(length(rtrim(artist)) > 256 OR length(rtrim(auth)) > 256
          OR length(rtrim(first_name)) > 256 OR length(rtrim(gender)) > 256
          OR length(rtrim(last_name)) > 256 OR length(rtrim(level)) > 256
          OR length(rtrim(location)) > 256 OR length(rtrim(method)) > 256
          OR length(rtrim(page)) > 256 OR length(rtrim(song)) > 256
          OR length(rtrim(user_agent)) > 256, false) THEN 'too_long'
       ELSE 'user_id_overflow' END AS reason
FROM listen_events
WHERE coalesce(length(rtrim(artist)) > 256 OR length(rtrim(auth)) > 256
          OR length(rtrim(first_name)) > 256 OR length(rtrim(gender)) > 256
          OR length(rtrim(last_name)) > 256 OR length(rtrim(level)) > 256
          OR length(rtrim(location)) > 256 OR length(rtrim(method)) > 256
          OR length(rtrim(page)) > 256 OR length(rtrim(song)) > 256
          OR length(rtrim(user_agent)) > 256, false)
   OR coalesce(regexp_full_match(trim(user_id), '-?[0-9]+') AND TRY_CAST(trim(user_id) AS INTEGER) IS NULL, false)"""

NORMALIZE_USER_IDS = """
SELECT user_id AS raw_user_id,
       CASE WHEN regexp_full_match(trim(user_id), '-?[0-9]+') THEN TRY_CAST(trim(user_id) AS INTEGER)
            ELSE 0 END AS userid,
       count(*) AS events
FROM listen_events GROUP BY 1"""

DUPLICATE_USER_KEYS = _PRELUDE + """
SELECT userid, count(*) AS rows FROM (
  SELECT DISTINCT userid, firstname, lastname, gender, level FROM known_plays)
GROUP BY 1 HAVING count(*) > 1"""

USER_LEVEL_TRANSITIONS = _PRELUDE + """,
ordered AS (
  SELECT userid, start_time, level,
         lag(level) OVER w AS prev_level, row_number() OVER w AS pos
  FROM known_plays WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC NULLS LAST,
                                           iteminsession ASC NULLS LAST, level ASC NULLS LAST))
SELECT userid, start_time AS changed_at, prev_level AS from_level, level AS to_level
FROM ordered WHERE pos > 1 AND prev_level IS DISTINCT FROM level"""

SESSIONIZE_BY_INACTIVITY = _PRELUDE + """,
rows_ AS (
  SELECT userid, ts, sessionid, iteminsession, page,
         lag(ts) OVER (PARTITION BY userid ORDER BY ts, sessionid ASC NULLS LAST,
                                                iteminsession ASC NULLS LAST) AS prev_ts
  FROM staged_events WHERE userid <> 0 AND ts IS NOT NULL),
flagged AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY ts, sessionid ASC NULLS LAST, iteminsession ASC NULLS LAST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM rows_)
SELECT userid, CAST(session_no AS INTEGER) AS session_no,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(ts) // 1000) AS session_start,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(ts) // 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionid) AS logged_sessions
FROM flagged GROUP BY 1, 2"""

# Plays per event hour, dropping rows whose log file is dated two or more
# days after the event's UTC day.
STREAM_HOURLY_PLAYS = """
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds((ts // 3600000) * 3600) AS window_start, count(*) AS plays
FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL
  AND date_diff('day', CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE),
                CAST(substr(log_file, 1, 10) AS DATE)) <= 1
GROUP BY 1"""

# One row per distinct event-log row.
DISTINCT_EVENT_ROWS = """
SELECT DISTINCT ts, user_id, session_id, item_in_session, page, auth, level, first_name, last_name, gender,
       location, user_agent, method, status, registration, song, artist, length, log_file
FROM listen_events"""

WEEKLY_RETENTION = _EXACT_TIMED + """,
weeks AS (SELECT DISTINCT userid, CAST(date_trunc('week', start_time) AS DATE) AS week_start FROM timed)
SELECT w.week_start, count(*) AS listeners, count(n.userid) AS retained,
       count(n.userid) / count(*) AS retention
FROM weeks w LEFT JOIN weeks n ON n.userid IS NOT DISTINCT FROM w.userid AND n.week_start = w.week_start + 7
GROUP BY 1"""

ARTIST_POPULARITY_TREND = _EXACT_TIMED + """,
weekly AS (SELECT artistid, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
           FROM timed WHERE artistid IS NOT NULL GROUP BY 1, 2)
SELECT w.artistid, w.week_start, w.plays, coalesce(p.plays, 0) AS previous_plays,
       w.plays - coalesce(p.plays, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.artistid = w.artistid AND p.week_start = w.week_start - 7"""


LISTENER_FUNNEL = _PRELUDE + """,
r AS (SELECT userid, sessionid, page, ts, iteminsession AS item, CAST(TIMESTAMP '1970-01-01 00:00:00'
             + to_seconds(ts // 1000) AS DATE) AS day
      FROM staged_events WHERE userid <> 0 AND ts IS NOT NULL AND sessionid IS NOT NULL),
play AS (SELECT DISTINCT h.day, p.* EXCLUDE (day) FROM r h JOIN r p ON p.userid = h.userid AND p.sessionid = h.sessionid
           AND (p.ts, p.item) > (h.ts, h.item) WHERE h.page = 'Home' AND p.page = 'NextSong'),
thumb AS (SELECT DISTINCT h.day, p.* EXCLUDE (day) FROM play h JOIN r p ON p.userid = h.userid
           AND p.sessionid = h.sessionid AND (p.ts, p.item) > (h.ts, h.item) WHERE p.page = 'Thumbs Up'),
up AS (SELECT DISTINCT h.day, p.* EXCLUDE (day) FROM thumb h JOIN r p ON p.userid = h.userid
           AND p.sessionid = h.sessionid AND (p.ts, p.item) > (h.ts, h.item) WHERE p.page = 'Upgrade')
SELECT day AS home_date, count(DISTINCT userid) AS home_users,
       (SELECT count(DISTINCT userid) FROM play WHERE play.day = r.day) AS play_users,
       (SELECT count(DISTINCT userid) FROM thumb WHERE thumb.day = r.day) AS thumbs_up_users,
       (SELECT count(DISTINCT userid) FROM up WHERE up.day = r.day) AS upgrade_users
FROM r WHERE page = 'Home' GROUP BY 1"""

SESSION_LENGTH_DISTRIBUTION = SESSIONIZE_BY_INACTIVITY[:SESSIONIZE_BY_INACTIVITY.index("SELECT userid, CAST(session_no")].replace(
    "iteminsession, page,", "iteminsession, page, level,") + """,
s AS (SELECT userid, session_no, arg_min(level, (ts, level)) AS level, max(ts) // 1000 - min(ts) // 1000 AS seconds,
             count(*) FILTER (WHERE page = 'NextSong') AS plays FROM flagged GROUP BY 1, 2)
SELECT level, p AS percentile, count(*) AS sessions,
       CAST(list_sort(list(seconds))[CAST(ceil(count(*) * p / 100.0) AS INTEGER)] AS BIGINT) AS seconds,
       CAST(list_sort(list(plays))[CAST(ceil(count(*) * p / 100.0) AS INTEGER)] AS BIGINT) AS plays
FROM s, (VALUES (5), (25), (50), (75), (95)) v(p) GROUP BY 1, 2"""

SONG_SKIP_RATES = _PRELUDE + """,
p AS (SELECT k.userid, k.sessionid, k.ts, k.length, k.song, k.artist,
             (SELECT min(n.ts) FROM known_plays n WHERE n.userid = k.userid AND n.sessionid = k.sessionid
              AND n.ts > k.ts) AS next_ts
      FROM known_plays k WHERE ts IS NOT NULL AND sessionid IS NOT NULL),
ids AS (SELECT DISTINCT title, artist_name, duration, song_id FROM staged_songs WHERE song_id IS NOT NULL)
SELECT song_id AS songid, count(*) AS plays, count(next_ts) AS followed,
       count(*) FILTER (WHERE next_ts < ts + 1000 * (length - 2)) AS skipped,
       count(*) FILTER (WHERE next_ts < ts + 1000 * (length - 2)) / nullif(count(next_ts), 0) AS skip_rate
FROM p JOIN ids ON song = title AND artist = artist_name AND length = duration GROUP BY 1"""

ARTIST_AFFINITY = EXACT_FACT_ROWS + """,
heard AS (SELECT DISTINCT userid, artistid FROM exact_rows WHERE artistid IS NOT NULL),
n AS (SELECT count(DISTINCT userid) AS everyone FROM heard),
size AS (SELECT artistid, count(*) AS listeners FROM heard GROUP BY 1),
pair AS (SELECT a.artistid AS artist_a, b.artistid AS artist_b, count(*) AS shared
         FROM heard a JOIN heard b ON a.userid = b.userid AND a.artistid < b.artistid GROUP BY 1, 2)
SELECT artist_a, artist_b, shared, a.listeners AS listeners_a, b.listeners AS listeners_b,
       shared * everyone / (a.listeners * b.listeners) AS lift
FROM pair JOIN size a ON a.artistid = artist_a JOIN size b ON b.artistid = artist_b, n
WHERE shared * 100 >= everyone"""

# Every second of every play, counted one by one.
PEAK_CONCURRENT_PLAYS = "WITH " + STAGED_EVENTS.replace("FROM listen_events", "FROM (SELECT DISTINCT * FROM listen_events)") + """,
p AS (SELECT ts // 1000 AS s, CAST(length AS BIGINT) AS length FROM staged_events
      WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0),
busy AS (SELECT second, count(*) AS n FROM (SELECT unnest(range(s, s + length)) AS second FROM p) GROUP BY 1),
peak AS (SELECT second // 86400 AS day, max(n) AS peak, arg_max(second, (n, -second)) AS first_second FROM busy GROUP BY 1)
SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(day * 86400) AS DATE) AS play_date, count(*) AS plays,
       any_value(peak) AS peak, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(any_value(first_second)) AS peak_at
FROM p JOIN peak ON day = s // 86400 GROUP BY day"""

ARTIST_ROYALTY_SHARES = "WITH " + STAGED_EVENTS.replace("FROM listen_events", "FROM (SELECT DISTINCT * FROM listen_events)") \
    + "," + STAGED_SONGS + "," + PLAYS + """,
p AS (SELECT row_number() OVER () AS play, CAST(date_trunc('month', start_time) AS DATE) AS month, *
      FROM known_plays WHERE ts IS NOT NULL AND level = 'paid'),
m AS (SELECT DISTINCT play, month, userid, artist_id FROM p JOIN staged_songs
      ON song = title AND artist = artist_name AND length = duration WHERE artist_id IS NOT NULL),
part AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY play) AS part FROM m),
vote AS (SELECT *, part / sum(part) OVER (PARTITION BY month, userid) AS vote FROM part),
months AS (SELECT month, count(DISTINCT play) AS plays, count(DISTINCT userid) AS users FROM m GROUP BY 1)
SELECT v.month, artist_id AS artistid, sum(part) AS plays, sum(part) / any_value(t.plays) AS pool_share,
       sum(vote) / any_value(t.users) AS listener_share
FROM vote v JOIN months t ON t.month = v.month GROUP BY 1, 2"""

# Every unmatched text compared with every catalogue row.
SUGGEST_CATALOGUE_MATCHES = _PRELUDE + r""",
missed AS (SELECT song, artist, count(*) AS plays FROM known_plays p WHERE song IS NOT NULL AND artist IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM staged_songs s WHERE lower(trim(p.song, ' ')) = lower(trim(s.title, ' '))
             AND lower(trim(p.artist, ' ')) = lower(trim(s.artist_name, ' '))
             AND abs(coalesce(p.length, 0) - coalesce(s.duration, 0)) < 2) GROUP BY 1, 2),
a AS (SELECT *, list_distinct(regexp_extract_all(lower(song || ' ' || artist), '[\p{L}\p{M}\p{Nd}]+')) AS w FROM missed),
b AS (SELECT song_id, list_distinct(regexp_extract_all(lower(title || ' ' || artist_name), '[\p{L}\p{M}\p{Nd}]+')) AS v
      FROM staged_songs WHERE song_id IS NOT NULL),
c AS (SELECT song, artist, plays, song_id, len(list_intersect(w, v)) AS both_, len(list_distinct(w || v)) AS either FROM a, b)
SELECT song, artist, any_value(plays) AS plays, arg_min(song_id, (-both_ / either, song_id)) AS songid,
       max(both_ / either) AS similarity
FROM c WHERE 5 * both_ >= 4 * either AND either > 0 GROUP BY 1, 2"""

# The dimensions of each row are those that its grouping set holds.
LISTENING_CUBE = EXACT_FACT_ROWS + """,
u AS (SELECT userid, gender FROM (
        SELECT userid, gender, row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST,
          sessionid DESC NULLS FIRST, iteminsession DESC NULLS FIRST, firstname DESC NULLS FIRST,
          lastname DESC NULLS FIRST, gender DESC NULLS FIRST) AS n FROM known_plays) WHERE n = 1),
d AS (SELECT CAST(start_time AS DATE) AS play_date, level, gender, artistid, userid
      FROM exact_rows JOIN u USING (userid) WHERE start_time IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(play_date) = 0 THEN 'play_date' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(artistid) = 0 THEN 'artistid' END)
         AS dimensions, play_date, level, gender, artistid, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM d GROUP BY CUBE (play_date, level, gender, artistid) HAVING count(*) > 0"""
