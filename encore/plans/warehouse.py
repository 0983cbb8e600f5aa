"""Warehouse refreshes: raw files to seven checked, published tables.

A scheduler runs :func:`refresh_warehouse`, which reads all raw files, or
:func:`refresh_new_files`, which reads only those that arrived since its last run
and leaves the same tables. Both create missing tables empty, stage the raw log
lines and catalogue files, build the fact and the four dimensions of the chosen
variant, write every table as a new invisible version, check all of them, and then
publish (atomically switch) each table whose checks pass. A table that fails keeps
its previous contents. A run that stops at any point leaves only unpublished
versions behind, so rerunning on the same files gives the same tables as one clean run.

Beside the seven tables, a refresh saves every rejected line and unreadable file
(``staging_events_rejected``, ``staging_songs_rejected``) and its ``load_totals``.

Every line is parsed once and the later tables read the written copy. Rows, NULL
keys and matches are counted while a table is written, so only the keys are read
again for its checks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators.quality import (REPORT_SCHEMA, VIOLATION_SCHEMA, QualityCheckError, TableRules,
                                      constraint_violations, first_failure, repeated_key_counts)
from encore.plans import dimensions as dims
from encore.plans import facts
from encore.plans.ingest import (accepted_events, accepted_songs, classify_log_lines, classify_song_files,
                                 load_totals, materialize_outcomes, quarantined_lines, rejected_song_records,
                                 without_text)
from encore.schemas import DERIVED_SCHEMAS, STAGING_EVENTS, STAGING_SONGS, WAREHOUSE_TABLES
from encore.session import scratch_path
from encore.sources.tables import Warehouse

log = logging.getLogger(__name__)

# NOT NULL and primary-key columns checked per table.
NOT_NULL = {"songplays": ["playid", "start_time"], "users": ["userid"], "songs": ["songid"],
            "artists": ["artistid"], "time": ["start_time"]}
UNIQUE = {"songplays": ["playid"], "users": ["userid"], "songs": ["songid"],
          "artists": ["artistid"], "time": ["start_time"]}


TOTALS_SCHEMA = "table_name string, measure string, total bigint"


@dataclass(frozen=True)
class Variant:
    """How the fact and dimensions of one warehouse flavour are built."""

    name: str
    songplays: Callable[[DataFrame, DataFrame], DataFrame]
    users: Callable[[DataFrame], DataFrame]
    songs: Callable[[DataFrame], DataFrame]
    artists: Callable[[DataFrame], DataFrame]
    time: Callable[[DataFrame, DataFrame], DataFrame]


EXACT = Variant(
    "exact", facts.songplays_exact, dims.users_latest, dims.songs_dim, dims.artists_dim,
    lambda events, fact: dims.time_dim(events))
TOLERANT = Variant(
    "tolerant", facts.songplays_tolerant, dims.users_distinct, dims.songs_dim, dims.artists_dim,
    lambda events, fact: dims.time_dim_from_fact(fact))
SESSION_KEY = Variant(
    "session_key", facts.songplays_session_key,
    lambda ev: dims.users_distinct(ev, keep_anonymous=True),
    lambda s: dims.songs_dim(s, keep_null_keys=True),
    lambda s: dims.artists_dim(s, keep_null_keys=True),
    lambda events, fact: dims.time_per_play(fact))
VARIANTS = {v.name: v for v in (EXACT, TOLERANT, SESSION_KEY)}


def build_tables(staged_events: DataFrame, staged_songs: DataFrame, variant: Variant,
                 write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Build the five derived tables; ``write`` materialises each one and
    returns the written copy (the fact is written before the time table
    reads it)."""
    out = {}
    out["songplays"] = write("songplays", variant.songplays(staged_events, staged_songs))
    out["users"] = write("users", variant.users(staged_events))
    out["songs"] = write("songs", variant.songs(staged_songs))
    out["artists"] = write("artists", variant.artists(staged_songs))
    out["time"] = write("time", variant.time(staged_events, out["songplays"]))
    return out


def create_tables(wh: Warehouse, variant: Variant) -> list[str]:
    """Create the seven tables empty, with their final columns and types, where
    they don't exist. Existing tables and rows are left alone. Returns the new ones."""
    schemas = {"staging_songs": STAGING_SONGS, "staging_events": STAGING_EVENTS, **DERIVED_SCHEMAS}
    if variant is TOLERANT:
        schemas["songplays"] = schemas["songplays"].replace("playid string", "playid bigint")
    return [table for table in WAREHOUSE_TABLES if wh.create_if_missing(table, schemas[table])]


def refresh_warehouse(spark: SparkSession, log_lines: DataFrame, song_files: DataFrame,
                      root: str, variant: str = "exact", raise_on_failure: bool = True,
                      on_step: Callable[[str], None] | None = None, database: str | None = None) -> DataFrame:
    """Rebuild, check and publish the seven warehouse tables under ``root``.

    Returns the check report ``(table_name, check_name, column_name,
    observed, passed)`` in table order. Each table is published only if its
    own checks pass. With ``raise_on_failure`` a failed check raises
    :class:`QualityCheckError` after publishing, naming the first failure in
    table order. ``on_step`` is called with a step name after each write and
    publish (a hook for monitoring and for interruption drills). With a
    ``database`` the tables can be read by name from any session.
    """
    events = materialize_outcomes(classify_log_lines(log_lines), scratch_path(spark, "log-outcomes"))
    songs = materialize_outcomes(classify_song_files(song_files), scratch_path(spark, "song-outcomes"))
    return _publish_refresh(Warehouse(spark, root, database), events, songs, VARIANTS[variant],
                            raise_on_failure, on_step)


def _publish_refresh(wh: Warehouse, events: DataFrame, songs: DataFrame, variant: Variant, raise_on_failure: bool,
                     on_step: Callable[[str], None] | None = None, built_from: int = 0) -> DataFrame:
    """Build, check and publish all tables from classified log lines and catalogue
    records that are written already.

    ``built_from`` is saved with the totals, the last table to be published.
    """
    spark = wh.spark
    step = on_step or (lambda name: None)
    create_tables(wh, variant)
    versions: dict[str, str] = {}
    counts: dict[str, dict[str, int]] = {}

    def write(table: str, df: DataFrame) -> DataFrame:
        seen = Observation()
        measures = [F.count(F.lit(1)).alias("loaded")]
        measures += [F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in NOT_NULL.get(table, [])]
        if table == "songplays":
            measures.append(F.count("songid").alias("matched"))
        versions[table] = wh.write_version(table, df.observe(seen, *measures))
        counts[table] = seen.get
        step(f"wrote {table}")
        return wh.read_version(table, versions[table])

    staged_songs = write("staging_songs", accepted_songs(songs))
    staged_events = write("staging_events", accepted_events(events))
    tables = build_tables(staged_events, staged_songs, variant, write)

    report = _check_report(tables, counts)
    failed = {table for table, *_, passed in report if not passed}
    for table in WAREHOUSE_TABLES:
        if table in failed:
            log.warning("not publishing %s: a check failed; previous contents stay", table)
            continue
        wh.commit(table, versions[table])
        step(f"published {table}")
    wh.replace("staging_songs_rejected", rejected_song_records(songs))
    wh.replace("staging_events_rejected", quarantined_lines(events))
    _save_totals(wh, events, songs, counts, built_from)
    step("published load_totals")
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    rows = result.collect()
    message = first_failure(rows)
    if message:
        log.error("refresh of %s: %s", wh.root, message)
        if raise_on_failure:
            raise QualityCheckError(message, rows)
    return result


def _check_report(tables: dict[str, DataFrame], counts: dict[str, dict[str, int]]) -> list[tuple]:
    """The check rows in table order, from the counts taken while writing and
    from one look at the keys."""
    repeated = repeated_key_counts([TableRules(name, df, unique=UNIQUE[name]) for name, df in tables.items()])
    report = []
    for table in WAREHOUSE_TABLES:
        seen = counts[table]
        report.append((table, "not_empty", None, seen["loaded"], seen["loaded"] > 0))
        report += [(table, "not_null", c, seen[f"null {c}"], seen[f"null {c}"] == 0) for c in NOT_NULL.get(table, [])]
        report += [(table, "unique_key", c, repeated[table, c], repeated[table, c] == 0)
                   for c in UNIQUE.get(table, [])]
    return report


def _save_totals(wh: Warehouse, events: DataFrame, songs: DataFrame, counts: dict[str, dict[str, int]],
                 built_from: int) -> None:
    """Publish and log ``load_totals``: what became of all raw input, and the rows built per table."""
    totals = [tuple(r) for r in load_totals(songs, "staging_songs", "path")
              .unionByName(load_totals(events, "staging_events", "log_file")).collect()]
    for table in WAREHOUSE_TABLES[2:]:
        totals += [(table, measure, counts[table][measure]) for measure in ("loaded", "matched")
                   if measure in counts[table]]
    wh.replace("load_totals", wh.spark.createDataFrame(totals, TOTALS_SCHEMA), serial_high=built_from)
    for table, measure, total in totals:
        log.info("%s: %d %s", table, total, measure)


def refresh_new_files(spark: SparkSession, log_lines: DataFrame, song_files: DataFrame, root: str,
                      variant: str = "exact", raise_on_failure: bool = True, database: str | None = None,
                      on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Bring the warehouse up to date with the files that no earlier run has read.

    ``log_lines`` and ``song_files`` hold all files found so far; pass
    :func:`files_read` to the file scans to keep them from opening old ones. The
    classified lines of a new file are appended to a lasting copy, which is also
    the record of files read, so the two never differ. The tables are then built
    from that copy as a full refresh builds them: late events and new catalogue
    songs change earlier plays. An unreadable file counts as unread and is tried
    again in the next run; until then its readable lines are used.

    A run without new lines changes nothing, unless an earlier run stopped before
    it had published. Returns ``(table_name, files_read, row_count)`` for the seven
    tables, the rows being those published after the run.
    """
    wh = Warehouse(spark, root, database)
    create_tables(wh, VARIANTS[variant])
    loads = {"log_intake": _classify_new(wh, "log_intake", log_lines, "log_file", classify_log_lines),
             "song_intake": _classify_new(wh, "song_intake", song_files, "path", classify_song_files)}
    files = {"staging_events": loads["log_intake"].files, "staging_songs": loads["song_intake"].files}
    built_from = sum(wh.current(table).sequence for table in loads)
    totals = wh.current("load_totals")
    if any(load.lines for load in loads.values()) or totals is None or totals.serial_high != built_from:
        events, songs = (wh.read(table).unionByName(load.unfinished) for table, load in loads.items())
        _publish_refresh(wh, events, songs, VARIANTS[variant], raise_on_failure, on_step, built_from)
    rows = [(table, files.get(table, 0), wh.read(table).count()) for table in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, files_read bigint, row_count bigint")


def files_read(spark: SparkSession, root: str, intake: str) -> DataFrame | None:
    """Names of the files whose lines ``log_intake`` or ``song_intake`` holds, or None."""
    wh = Warehouse(spark, root)
    name = "log_file" if intake == "log_intake" else "path"
    return wh.read(intake).select(name).distinct() if wh.exists(intake) else None


@dataclass(frozen=True)
class _NewLines:
    """What one run found: readable lines, files read to their end, and the
    classified lines of files that weren't."""

    lines: int
    files: int
    unfinished: DataFrame


def _classify_new(wh: Warehouse, intake: str, found: DataFrame, name: str, classify) -> _NewLines:
    """Parse the files that ``intake`` doesn't hold yet and append them to it."""
    empty = without_text(classify(found.limit(0)))
    wh.create_if_missing(intake, empty.schema)
    known = wh.read(intake).select(name).distinct()
    fresh = materialize_outcomes(classify(found.join(known, name, "left_anti").select(found.columns)),
                                 scratch_path(wh.spark, intake)).select(empty.columns)
    unreadable = fresh.where(F.col("reason") == "unreadable").select(name).distinct()
    finished = fresh.join(unreadable, name, "left_anti").select(empty.columns)
    files = finished.select(name).distinct().count()
    if files:
        wh.append(intake, finished)
    lines = fresh.where(F.col("reason").isNull() | (F.col("reason") != "unreadable")).count()
    return _NewLines(lines, files, fresh.join(unreadable, name, "left_semi").select(empty.columns))


def publish_valid_tables(spark: SparkSession, staged_events: DataFrame, staged_songs: DataFrame, root: str,
                         variant: Variant, required: dict[str, list[str]]) -> DataFrame:
    """Build the fact and dimensions and publish those that keep their constraints.

    ``required`` names each table's NOT NULL columns. A table with a violation
    keeps its previous contents. Returns every violation, which is saved as
    table ``constraint_violations``.
    """
    wh = Warehouse(spark, root)
    versions: dict[str, str] = {}

    def write(table: str, df: DataFrame) -> DataFrame:
        versions[table] = wh.write_version(table, df)
        return wh.read_version(table, versions[table])

    tables = build_tables(staged_events, staged_songs, variant, write)
    rules = [TableRules(name, df, required.get(name, []), UNIQUE[name]) for name, df in tables.items()]
    wh.replace("constraint_violations", constraint_violations(rules))
    violations = wh.read("constraint_violations", schema=VIOLATION_SCHEMA)
    failed = {row["table_name"] for row in violations.select("table_name").distinct().collect()}
    for table, version in versions.items():
        if table in failed:
            log.warning("not publishing %s: it violates a constraint; previous contents stay", table)
        else:
            wh.commit(table, version)
    return violations


def reload_serial_fact(spark: SparkSession, root: str, build: Callable[[int], DataFrame],
                       table: str = "songplays") -> DataFrame:
    """Replace ``table`` with ``build(start)``, where ``start`` continues the
    key counter of the previous load, so serial keys are never reused.

    The rows are swapped atomically: readers see either all old rows or all
    new rows. Of two loads that start from the same counter, the later one
    raises :class:`encore.sources.tables.CommitConflict`. Returns the published table.
    """
    wh = Warehouse(spark, root)
    current = wh.current(table)
    start = (current.serial_high if current else 0) + 1
    fresh = build(start)
    name = wh.write_version(table, fresh)
    written = wh.read_version(table, name)
    high = written.agg(F.max("playid")).first()[0]
    wh.commit(table, name, serial_high=int(high) if high is not None else start - 1,
              after=current.sequence if current else 0)
    return wh.read(table)
