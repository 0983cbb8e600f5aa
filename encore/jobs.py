"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of input tables (see :mod:`encore.sources.inputs`).
Jobs that publish tables write them under the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a warehouse named after the job.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import parse_user_id
from encore.operators import quality
from encore.operators.matching import match_tolerant
from encore.operators.staging import event_row_reason, stage_typed_events
from encore.plans import dimensions as dims
from encore.plans import facts, ingest, listening_reports, reports
from encore.plans import warehouse as wh_plans
from encore.sources.files import CATALOGUE_FILES_SCHEMA, LOG_LINES_SCHEMA
from encore.sources.inputs import listen_events, staged_events, staged_songs
from encore.sources.tables import Warehouse

log = logging.getLogger(__name__)


def _inputs(spark, data_dir):
    return staged_events(spark, data_dir), staged_songs(spark, data_dir)


def warehouse_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable warehouse folder for job ``name`` over ``data_dir``, so a rerun
    replaces the tables of the previous run."""
    from encore.session import scratch_path
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{scratch_path(spark, 'warehouses', unique=False)}/{name}-{digest}"


def publish(spark: SparkSession, data_dir: str, table: str, df: DataFrame,
            warehouse: str = "default") -> DataFrame:
    """Replace ``table`` in the job warehouse with ``df`` atomically and
    return the published table."""
    wh = Warehouse(spark, warehouse_root(spark, data_dir, warehouse))
    wh.replace(table, df)
    return wh.read(table)


def _report_matches(table: str, fact: DataFrame) -> None:
    counts = facts.match_counts(fact).first()
    log.info("%s: %s fact rows, %s with a matched song", table, counts["fact_rows"], counts["matched_rows"])


# -- play facts -----------------------------------------------------------------

def songplays_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default play fact: known users' plays, exact match, hashed sequence key.

    Publishes ``songplays`` (replacing the previous table) and logs the fact
    and matched row counts.
    """
    fact = publish(spark, data_dir, "songplays", facts.songplays_exact(*_inputs(spark, data_dir)))
    _report_matches("songplays", fact)
    return fact


def songplays_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant play fact: normalised-text match with a duration band, serial key.

    Replaces the rows of the tolerant warehouse's ``songplays`` and logs the
    fact and matched row counts.
    """
    fact = publish(spark, data_dir, "songplays", facts.songplays_tolerant(*_inputs(spark, data_dir)),
                   warehouse="tolerant")
    _report_matches("songplays", fact)
    return fact


def songplays_session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-keyed play fact over all plays, anonymous ones included."""
    return facts.songplays_session_key(*_inputs(spark, data_dir))


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and matched rows for each fact variant."""
    ev, songs = _inputs(spark, data_dir)
    parts = [
        ("exact", facts.exact_fact_rows(ev, songs)),
        ("tolerant", facts.tolerant_fact_rows(ev, songs)),
        ("session_key", facts.exact_fact_rows(ev, songs, known_only=False)),
    ]
    out = None
    for name, rows in parts:
        counted = facts.match_counts(rows).select(F.lit(name).alias("variant"), "fact_rows", "matched_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


# -- dimensions -----------------------------------------------------------------

def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as of their latest play; replaces ``users`` and warns on repeated ids."""
    users = publish(spark, data_dir, "users", dims.users_latest(staged_events(spark, data_dir)))
    repeated = quality.duplicate_keys(users, ["userid"], "rows").count()
    if repeated:
        log.warning("users: %d user ids occur more than once", repeated)
    return users


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user tuples of known users' plays; replaces the tolerant warehouse's ``users``."""
    return publish(spark, data_dir, "users", dims.users_distinct(staged_events(spark, data_dir)),
                   warehouse="tolerant")


def users_distinct_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.users_distinct(staged_events(spark, data_dir), keep_anonymous=True)


def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension; replaces ``songs``."""
    return publish(spark, data_dir, "songs", dims.songs_dim(staged_songs(spark, data_dir)))


def songs_dim_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.songs_dim(staged_songs(spark, data_dir), keep_null_keys=True)


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension; replaces ``artists``."""
    return publish(spark, data_dir, "artists", dims.artists_dim(staged_songs(spark, data_dir)))


def artists_dim_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.artists_dim(staged_songs(spark, data_dir), keep_null_keys=True)


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension; replaces ``time``."""
    return publish(spark, data_dir, "time", dims.time_dim(staged_events(spark, data_dir)))


def time_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.time_per_play(songplays_session_key(spark, data_dir))


# -- raw staging loads ----------------------------------------------------------

def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines ``(log_file, line_no, line)`` read with an explicit schema."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/log_lines.parquet")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue files ``(path, content)`` read with an explicit schema."""
    return spark.read.schema(CATALOGUE_FILES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/song_files.parquet")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log lines into ``staging_events``, quarantining rejected lines.

    Publishes ``staging_events`` and ``staging_events_rejected`` (replacing
    earlier loads), logs the file and line counts, and returns the published
    staging table.
    """
    from encore.session import scratch_path
    classified = ingest.materialize_outcomes(ingest.classify_log_lines(log_lines(spark, data_dir)),
                                             scratch_path(spark, "staging-events-lines"))
    wh = Warehouse(spark, warehouse_root(spark, data_dir, "staging"))
    staged = wh.write_version("staging_events", ingest.accepted_events(classified))
    rejected = wh.write_version("staging_events_rejected", ingest.quarantined_lines(classified))
    counts = ingest.log_ingest_counts(classified).agg(
        F.count(F.lit(1)).alias("files"), F.sum("parsed").alias("parsed"),
        F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")).first()
    wh.commit("staging_events", staged)
    wh.commit("staging_events_rejected", rejected)
    log.info("staging_events: %s files, %s parsed, %s loaded, %s rejected",
             counts["files"], counts["parsed"], counts["loaded"], counts["rejected"])
    return wh.read("staging_events")


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load catalogue files of the six default folders into ``staging_songs``.

    Unreadable files are skipped, rejected records are quarantined with path
    and reason; returns the published staging table.
    """
    from encore.session import scratch_path
    classified = ingest.materialize_outcomes(ingest.classify_song_files(song_files(spark, data_dir)),
                                             scratch_path(spark, "staging-song-records"))
    wh = Warehouse(spark, warehouse_root(spark, data_dir, "staging"))
    staged = wh.write_version("staging_songs", ingest.accepted_songs(classified))
    rejected = wh.write_version("staging_songs_rejected", ingest.rejected_song_records(classified))
    counts = ingest.song_ingest_counts(classified).first()
    wh.commit("staging_songs", staged)
    wh.commit("staging_songs_rejected", rejected)
    log.info("staging_songs: %s files, %s parsed, %s loaded, %s rejected",
             counts["files"], counts["parsed"], counts["loaded"], counts["rejected"])
    return wh.read("staging_songs")


def malformed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: every non-blank log line the event load rejects, with its reason."""
    return ingest.quarantined_lines(ingest.classify_log_lines(log_lines(spark, data_dir)))


def rejected_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of unreadable catalogue files and rejected records."""
    return ingest.rejected_song_records(ingest.classify_song_files(song_files(spark, data_dir)))


def log_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, blank, parsed, loaded and rejected."""
    return ingest.log_ingest_counts(ingest.classify_log_lines(log_lines(spark, data_dir)))


def invalid_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event-log rows that staging sets aside, with the reason."""
    ev = listen_events(spark, data_dir)
    return (ev.select("log_file", "ts", "session_id", "item_in_session", "user_id", "page",
                      event_row_reason(ev).alias("reason"))
            .where(F.col("reason").isNotNull()))


def normalize_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw user id text with the warehouse user id and its row count.

    Integer text beyond 32 bits maps to NULL (staging rejects those rows).
    """
    return (listen_events(spark, data_dir).groupBy(F.col("user_id").alias("raw_user_id"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("raw_user_id", _user_id_of("raw_user_id").alias("userid"), "events"))


def _user_id_of(col_name: str):
    userid, overflow = parse_user_id(F.col(col_name))
    return F.when(overflow, F.lit(None)).otherwise(userid).cast("int")


# -- quality ----------------------------------------------------------------------

def _default_tables(spark, data_dir):
    ev, songs = _inputs(spark, data_dir)
    return {"staging_events": ev, "staging_songs": songs,
            "songplays": facts.songplays_exact(ev, songs), "users": dims.users_latest(ev),
            "songs": dims.songs_dim(songs), "artists": dims.artists_dim(songs),
            "time": dims.time_dim(ev)}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness and NULL-key checks of the seven default tables (13 rows).

    Tables come in load order, the catalogue first, and the first failure in
    that order is logged. The report is returned in full; :func:`encore.operators.quality.raise_on_failure`
    turns a failed check into an error naming the first failure.
    """
    tables = _default_tables(spark, data_dir)
    rules = [quality.TableRules(t, tables[t], wh_plans.NOT_NULL.get(t, [])) for t in wh_plans.WAREHOUSE_TABLES]
    report = quality.check_tables(rules, with_unique=False)
    rows = report.collect()
    failure = quality.first_failure(rows)
    if failure:
        log.warning("quality gate: %s", failure)
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tolerant variant's tables that keep their constraints.

    Returns every primary-key and NOT NULL violation; tables with one are held back.
    """
    required = {"songplays": ["playid", "start_time", "userid"], "users": ["userid"],
                "songs": ["songid"], "artists": ["artistid"], "time": ["start_time"]}
    return wh_plans.publish_valid_tables(spark, *_inputs(spark, data_dir),
                                         warehouse_root(spark, data_dir, "constrained"), wh_plans.TOLERANT, required)


def duplicate_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids occurring in more than one row of the distinct-tuple users dimension."""
    users = dims.users_distinct(staged_events(spark, data_dir))
    return quality.duplicate_keys(users, ["userid"], "rows")


# -- warehouse refresh ------------------------------------------------------------

def _refresh(spark, data_dir, variant):
    root = warehouse_root(spark, data_dir, f"refresh-{variant}")
    return wh_plans.refresh_warehouse(spark, log_lines(spark, data_dir), song_files(spark, data_dir),
                                      root, variant=variant, raise_on_failure=False)


def refresh_warehouse_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, check and publish the default warehouse from the raw files; returns the check report."""
    return _refresh(spark, data_dir, "exact")


def refresh_warehouse_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, check and publish the tolerant-match warehouse; returns the check report."""
    return _refresh(spark, data_dir, "tolerant")


def refresh_warehouse_session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, check and publish the session-keyed warehouse; returns the check report."""
    return _refresh(spark, data_dir, "session_key")


class _Interrupted(RuntimeError):
    pass


def rerun_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery drill: interrupt a default refresh right after the fact is
    written (before anything is published), rerun it, and return the
    published songplays, which equal one clean run's."""
    root = warehouse_root(spark, data_dir, "recovery-exact")

    def interrupt(step: str) -> None:
        if step == "wrote songplays":
            raise _Interrupted(step)

    lines, files = log_lines(spark, data_dir), song_files(spark, data_dir)
    try:
        wh_plans.refresh_warehouse(spark, lines, files, root, "exact", raise_on_failure=False, on_step=interrupt)
    except _Interrupted:
        log.info("refresh interrupted after writing songplays; rerunning")
    wh_plans.refresh_warehouse(spark, lines, files, root, "exact", raise_on_failure=False)
    return Warehouse(spark, root).read("songplays")


def _new_warehouse(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """A root folder and a database name that no earlier run has used."""
    run = uuid.uuid4().hex[:12]
    return f"{warehouse_root(spark, data_dir, name)}/{run}", f"encore_{run}"


def initialize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new default warehouse and load it for the first time.

    The seven tables exist, typed and empty, before the first load. Returns for
    each whether its checks let the load in, and the rows that it now holds.
    """
    root, database = _new_warehouse(spark, data_dir, "initial")
    return _initialize(spark, data_dir, root, database)


def _initialize(spark, data_dir, root, database):
    wh = Warehouse(spark, root, database)
    wh_plans.create_tables(wh, wh_plans.EXACT)
    report = wh_plans.refresh_warehouse(spark, log_lines(spark, data_dir), song_files(spark, data_dir), root,
                                        raise_on_failure=False, database=database)
    loaded = report.groupBy("table_name").agg(F.bool_and("passed").alias("loaded"))
    rows = quality.row_counts({t: spark.table(f"{database}.{t}") for t in wh_plans.WAREHOUSE_TABLES})
    return loaded.join(rows, "table_name").select("table_name", "loaded", F.col("rows").alias("row_count"))


def refresh_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the default warehouse and account for all of its raw input: files and
    records found, parsed, loaded and rejected, and the rows built per table."""
    refresh_warehouse_exact(spark, data_dir)
    return Warehouse(spark, warehouse_root(spark, data_dir, "refresh-exact")).read("load_totals")


# Days of log files that the first of the three hourly runs finds.
FIRST_RUN_DAYS = 15


def refresh_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hourly refreshes of a new warehouse that read only files new to them.

    The first finds the log files of the earliest days and one part of the
    catalogue, the second all files, and the third nothing new. Returns per run and
    table the files read and the rows then published.
    """
    root, database = _new_warehouse(spark, data_dir, "hourly")
    lines, files = log_lines(spark, data_dir), song_files(spark, data_dir)
    day = F.substring("log_file", 1, 10)
    days = lines.select(day.alias("day")).distinct().orderBy("day").limit(FIRST_RUN_DAYS)
    arrived = [(lines.join(days, day == days["day"], "left_semi"), files.where(F.col("path").startswith("A/A/"))),
               (lines, files), (lines, files)]
    runs = [wh_plans.refresh_new_files(spark, *found, root, raise_on_failure=False, database=database)
            .select(F.lit(run).alias("run"), "*") for run, found in enumerate(arrived, start=1)]
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


# -- reports over the default fact --------------------------------------------

def _exact_rows(spark, data_dir):
    return facts.exact_fact_rows(*_inputs(spark, data_dir))


def plays_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_hour_of_day(_exact_rows(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_weekday_hour(_exact_rows(spark, data_dir))


def plays_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_iso_week(_exact_rows(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_users(_exact_rows(spark, data_dir))


def plays_by_level_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level_per_day(_exact_rows(spark, data_dir))


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs_by_plays(_exact_rows(spark, data_dir))


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_artists_by_plays(_exact_rows(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_summary(_exact_rows(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_listening_summary(_exact_rows(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_daily_listeners(_exact_rows(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavy_hitter_songs(_exact_rows(spark, data_dir))


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.play_key_collisions(songplays_session_key(spark, data_dir))


# -- reports over staged events and the catalogue -------------------------------

def user_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_level_transitions(staged_events(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sessionize_by_inactivity(staged_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_play_length_quantiles(staged_events(spark, data_dir))


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_play_titles(*_inputs(spark, data_dir))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_rate_by_day(*_inputs(spark, data_dir))


def fanout_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fanout_plays(*_inputs(spark, data_dir))


def tolerant_only_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tolerant_only_matches(*_inputs(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.song_transition_rank(*_inputs(spark, data_dir))


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.artist_name_conflicts(staged_songs(spark, data_dir))


def catalogue_duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalogue_duplicate_recordings(staged_songs(spark, data_dir))


def late_arrivals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals_by_file(listen_events(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_event_rows(listen_events(spark, data_dir))


def page_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_counts_by_level(listen_events(spark, data_dir))


# -- publishing and export ------------------------------------------------------

def songplays_tolerant_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tolerant fact, then reload it from the same input.

    The reload replaces every row atomically and its serial keys continue
    after the first load's highest key, so keys are never reused. Returns the
    table after the reload.
    """
    ev, songs = _inputs(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir, 'tolerant-reload')}/{uuid.uuid4().hex[:8]}"

    def build(start: int) -> DataFrame:
        return facts.songplays_tolerant(ev, songs, start=start)

    wh_plans.reload_serial_fact(spark, root, build)
    return wh_plans.reload_serial_fact(spark, root, build)


def publish_songplays_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default fact partitioned by year and month of start time.

    Rows without a start time land in the NULL partition. The table has one lasting
    name in the catalogue, which switches to the new version, partitions registered,
    in one step; a filter on year or month reads only those partitions.
    """
    fact = facts.songplays_exact(*_inputs(spark, data_dir))
    dated = fact.select("*", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
    root = warehouse_root(spark, data_dir, "partitioned")
    database = f"encore_{root.rsplit('-', 1)[-1]}"
    Warehouse(spark, root, database).replace("songplays", dated, partition_by=["year", "month"])
    return spark.table(f"{database}.songplays")


def export_warehouse_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default warehouse tables and copy them over JDBC.

    The target here is an embedded Derby database inside this process (no
    server, no port), created under the session's checkpoint folder; on a
    cluster pass a shared database URL to :func:`encore.sources.jdbc.write_jdbc`
    instead. Returns, per table, the rows published and the rows read back
    from the database.
    """
    from encore.sources.jdbc import read_jdbc, write_jdbc
    from encore.session import scratch_path
    tables = _default_tables(spark, data_dir)
    wh = Warehouse(spark, warehouse_root(spark, data_dir, "export"))
    url = f"jdbc:derby:{scratch_path(spark, 'derby')}/warehouse;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = []
    for table in ["songplays", "users", "songs", "artists", "time"]:
        wh.replace(table, tables[table])
        published = wh.read(table)
        target = f"dw_{table}"
        write_jdbc(published, url, target, replace=True, batch_size=100, properties=props)
        rows.append((table, published.count(), read_jdbc(spark, url, target, props).count()))
    return spark.createDataFrame(rows, "table_name string, published_rows bigint, exported_rows bigint")


def export_published_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a newly set up warehouse, as published, to a relational database.

    All seven tables are copied, and copied again over the first copy. The target is
    an embedded Derby database that only this process sees. Returns the play fact as
    the database holds it.
    """
    from encore.session import scratch_path
    from encore.sources.jdbc import export_published, read_jdbc
    root, database = _new_warehouse(spark, data_dir, "exported")
    _initialize(spark, data_dir, root, database)
    url = f"jdbc:derby:{scratch_path(spark, 'derby')}/warehouse;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    wh = Warehouse(spark, root)
    for _ in range(2):
        export_published(wh, wh_plans.WAREHOUSE_TABLES, url, driver, only_changed=False)
    return read_jdbc(spark, url, "songplays", driver)


# -- incremental loads ------------------------------------------------------------

def incremental_fact_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session-keyed fact one log file at a time, each exactly once.

    The run is done in two sittings (the first stops after a few files, the
    second resumes), as a scheduled loader would; the result equals the
    session-keyed fact over the whole log.
    """
    from encore.streaming.incremental import load_fact_by_file
    root = f"{warehouse_root(spark, data_dir, 'fact-by-file')}/{uuid.uuid4().hex[:8]}"
    events, songs = listen_events(spark, data_dir), staged_songs(spark, data_dir)
    load_fact_by_file(spark, events, songs, root, stop_after=3)
    return load_fact_by_file(spark, events, songs, root)


def merge_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the users dimension current by upserting each log file's plays in
    file order; equals the users dimension built from the whole log."""
    from encore.streaming.incremental import merge_users_by_file
    root = f"{warehouse_root(spark, data_dir, 'users-merge')}/{uuid.uuid4().hex[:8]}"
    events = listen_events(spark, data_dir)
    merge_users_by_file(spark, events, root, stop_after=3)
    return merge_users_by_file(spark, events, root)


# -- listener models ---------------------------------------------------------------

def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import listener_models
    return listener_models.upgrade_propensity(staged_events(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import listener_models
    return listener_models.churn_prediction(staged_events(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import listener_models
    return listener_models.song_recommendations(_exact_rows(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import listener_models
    ev, songs = _inputs(spark, data_dir)
    return listener_models.listener_segments(ev, facts.exact_fact_rows(ev, songs))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_retention(_exact_rows(spark, data_dir))


def artist_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.artist_popularity_trend(_exact_rows(spark, data_dir))


# -- how people listen ---------------------------------------------------------------

def lost_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events missing from the staged log lines, by session."""
    return listening_reports.lost_session_events(ingest.stage_events(log_lines(spark, data_dir))[0])


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.listening_cube(_exact_rows(spark, data_dir), dims.users_latest(staged_events(spark, data_dir)))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.song_skip_rates(*_inputs(spark, data_dir))


def artist_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.artist_affinity(_exact_rows(spark, data_dir))


def _logged_plays_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plays without repeated log rows."""
    return stage_typed_events(listen_events(spark, data_dir).where(F.col("page") == "NextSong").distinct())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.peak_concurrent_plays(_logged_plays_once(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.session_length_distribution(staged_events(spark, data_dir))


def listener_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.listener_funnel(staged_events(spark, data_dir))


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_reports.artist_royalty_shares(_logged_plays_once(spark, data_dir), staged_songs(spark, data_dir))


def suggest_catalogue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs that read like those that even the tolerant match can't find."""
    events, songs = _inputs(spark, data_dir)
    played = (facts.plays(events).where("song is not null and artist is not null")
              .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")))
    found = match_tolerant(played, songs.withColumn("_row", F.lit(1)), carry=("_row",))
    unmatched = found.where("_row is null").groupBy("song", "artist").agg(F.sum("plays").alias("plays"))
    return listening_reports.suggest_catalogue_matches(unmatched, songs)
