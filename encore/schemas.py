"""Column layouts of the staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of one raw log record, in log order (camelCase, case-sensitive).
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

# Field names of one raw catalogue record.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]

STAGING_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("iteminsession", T.IntegerType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("length", T.DecimalType(18, 0)),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DecimalType(18, 0)),
    T.StructField("sessionid", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("useragent", T.StringType()),
    T.StructField("userid", T.IntegerType()),
])

STAGING_SONGS = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_latitude", T.DecimalType(18, 0)),
    T.StructField("artist_longitude", T.DecimalType(18, 0)),
    T.StructField("artist_location", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DecimalType(18, 0)),
    T.StructField("year", T.IntegerType()),
])

# Text columns of the staged tables that must fit in 256 characters.
EVENT_TEXT_COLUMNS = ["artist", "auth", "firstname", "gender", "lastname", "level",
                      "location", "method", "page", "song", "useragent"]
SONG_TEXT_COLUMNS = ["artist_id", "artist_name", "artist_location", "song_id", "title"]

# Output columns of the play fact (playid is a string hash or a bigint serial).
SONGPLAY_COLUMNS = ["playid", "start_time", "userid", "level", "songid", "artistid",
                    "sessionid", "location", "user_agent"]
USER_COLUMNS = ["userid", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["songid", "title", "artistid", "year", "duration"]
ARTIST_COLUMNS = ["artistid", "name", "location", "lattitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# The seven warehouse tables in load and check order.
WAREHOUSE_TABLES = ["staging_songs", "staging_events", "songplays", "users", "songs",
                    "artists", "time"]

# Columns and types of the derived tables (the tolerant fact has a bigint playid).
DERIVED_SCHEMAS = {
    "songplays": "playid string, start_time timestamp_ntz, userid int, level string, songid string, "
                 "artistid string, sessionid int, location string, user_agent string",
    "users": "userid int, first_name string, last_name string, gender string, level string",
    "songs": "songid string, title string, artistid string, year int, duration decimal(18,0)",
    "artists": "artistid string, name string, location string, lattitude decimal(18,0), longitude decimal(18,0)",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
}
