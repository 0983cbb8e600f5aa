"""Jobs over the sf0.01 tables that have no plain-SQL statement."""

import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from encore import jobs
from encore.sources.tables import Warehouse


def test_stage_events_job_agrees_with_quarantine_and_counts(spark, small_dir):
    staged = jobs.stage_events(spark, small_dir)
    counts = jobs.log_ingest_counts(spark, small_dir).agg(F.sum("loaded"), F.sum("rejected")).first()
    assert staged.count() == counts[0]
    assert jobs.malformed_log_lines(spark, small_dir).count() == counts[1]
    reasons = {r[0] for r in jobs.malformed_log_lines(spark, small_dir).select("reason").distinct().collect()}
    assert reasons <= {"not_json", "bad_value", "too_long"}


def test_stage_songs_job_only_reads_default_folders(spark, small_dir):
    rejected = jobs.rejected_song_files(spark, small_dir).collect()
    prefixes = ("A/A/A/", "A/A/B/", "A/A/C/", "A/B/A/", "A/B/B/", "A/B/C/")
    assert all(r["path"].startswith(prefixes) for r in rejected)
    assert jobs.stage_songs(spark, small_dir).count() > 0


def test_tolerant_reload_continues_keys(spark, small_dir):
    first = jobs.songplays_tolerant(spark, small_dir)
    n = first.count()
    reloaded = jobs.songplays_tolerant_reload(spark, small_dir)
    keys = reloaded.agg(F.min("playid"), F.max("playid"), F.count(F.lit(1))).first()
    assert tuple(keys) == (n + 1, 2 * n, n)
    shifted = sorted(((r["playid"] - n,) + tuple(r)[1:] for r in reloaded.collect()), key=repr)
    assert shifted == sorted((tuple(r) for r in first.collect()), key=repr)


def test_partitioned_publish_prunes_months(spark, small_dir):
    published = jobs.publish_songplays_partitioned(spark, small_dir)
    assert published.count() == jobs.songplays_exact(spark, small_dir).count()
    march = published.where((F.col("year") == 2025) & (F.col("month") == 3))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    exact = jobs.songplays_exact(spark, small_dir)
    assert published.drop("year", "month").exceptAll(exact).isEmpty()
    root = jobs.warehouse_root(spark, small_dir, "partitioned")
    version, database = Warehouse(spark, root).current("songplays"), f"encore_{root.rsplit('-', 1)[-1]}"
    registered = {r[0] for r in spark.sql(f"SHOW PARTITIONS {database}.songplays_v{version.sequence}").collect()}
    assert len(registered) == published.select("year", "month").distinct().count()


def test_quality_gate_reports_in_load_order(spark, small_dir):
    rows = jobs.quality_gate(spark, small_dir).collect()
    assert len(rows) == 13 and list(dict.fromkeys(r["table_name"] for r in rows)) == [
        "staging_songs", "staging_events", "songplays", "users", "songs", "artists", "time"]


def test_jdbc_export_round_trip(spark, small_dir):
    rows = jobs.export_warehouse_jdbc(spark, small_dir).collect()
    assert len(rows) == 5
    assert all(r["published_rows"] == r["exported_rows"] > 0 for r in rows)


def _after_observing(spark, job, data_dir):
    """A job's rows in a session that has observed metrics, as a warehouse refresh does."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    return job(spark, data_dir).collect()


def test_upgrades_are_scored_after_metrics_were_observed(spark, small_dir):
    rows = _after_observing(spark, jobs.upgrade_propensity, small_dir)
    assert rows and all(0 <= r["upgrade_score"] <= 1 for r in rows)


def test_churn_is_scored_after_metrics_were_observed(spark, small_dir):
    rows = _after_observing(spark, jobs.churn_prediction, small_dir)
    assert rows and all(0 <= r["churn_probability"] <= 1 for r in rows)


def test_recommendations_and_segments_shape(spark, small_dir):
    recs = jobs.song_recommendations(spark, small_dir)
    per_user = recs.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), F.min("rank"), F.max("rank")).collect()
    assert per_user and all(r["n"] == 10 and r["min(rank)"] == 1 and r["max(rank)"] == 10 for r in per_user)
    assert len(per_user) == jobs.users_latest(spark, small_dir).count()
    segments = jobs.listener_segments(spark, small_dir)
    assert segments.select("segment").distinct().count() == 4
    assert segments.count() == jobs.users_latest(spark, small_dir).count()


def test_lost_session_events_are_the_missing_numbers(spark, small_dir):
    staged = jobs.ingest.stage_events(jobs.log_lines(spark, small_dir))[0].where("sessionid is not null")
    seen = {}
    for r in staged.select("sessionid", "iteminsession", "ts").collect():
        if r["iteminsession"] is not None and r["iteminsession"] >= 0:
            seen.setdefault(r["sessionid"], {}).setdefault(r["iteminsession"], []).append(r["ts"])
    expected = []
    for session, items in seen.items():
        missing = sorted(set(range(max(items))) - set(items))
        for first in (i for i in missing if i - 1 not in missing):
            last = next(i for i in range(first, max(items) + 1) if i + 1 in items)
            before = [ts for ts in items.get(first - 1, []) if ts is not None]
            after = [ts for ts in items[last + 1] if ts is not None]
            expected.append((session, first, last, last - first + 1, max(before, default=None), min(after, default=None)))
    got = [tuple(r) for r in jobs.lost_session_events(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and expected
