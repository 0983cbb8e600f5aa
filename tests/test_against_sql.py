"""Each job against its plain-SQL statement, run by DuckDB on the same tables."""

import datetime
import decimal

import duckdb
import pytest

from encore import jobs
from encore.plans import sql_statements

COMPARED = [
    "songplays_exact", "songplays_tolerant", "songplays_session_key", "match_counts", "users_latest",
    "users_distinct", "users_distinct_all", "songs_dim", "songs_dim_keep_nulls", "artists_dim",
    "artists_dim_keep_nulls", "time_dim", "time_per_play", "plays_by_hour_of_day", "plays_by_weekday_hour",
    "plays_by_iso_week", "daily_active_users", "plays_by_level_per_day", "top_songs_by_plays",
    "top_artists_by_plays", "session_summary", "user_listening_summary", "play_key_collisions",
    "unmatched_play_titles", "match_rate_by_day", "tolerant_only_matches", "fanout_plays",
    "artist_name_conflicts", "catalogue_duplicate_recordings", "late_arrivals_by_file", "duplicate_event_rows",
    "page_counts_by_level", "invalid_event_rows", "normalize_user_ids", "duplicate_user_keys",
    "user_level_transitions", "sessionize_by_inactivity", "weekly_retention", "artist_popularity_trend",
    "listening_cube", "song_skip_rates", "artist_affinity", "peak_concurrent_plays", "session_length_distribution",
    "listener_funnel", "artist_royalty_shares", "suggest_catalogue_matches",
]


def canon(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str([canon(x) for x in list(v)])
    if isinstance(v, (float, decimal.Decimal)) and v == int(v):
        return str(int(v))
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def as_set(rows):
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}" if request.param != "odd" else f"{data_root.rstrip('/')}/odd"
    con = duckdb.connect()
    for t in ["listen_events", "song_catalog", "log_lines", "song_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", COMPARED)
def test_job_equals_sql(spark, folder, name):
    path, con = folder
    expected = con.execute(getattr(sql_statements, name.upper())).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    assert len(got) == len(expected)
    assert as_set(got) == as_set(expected)
