"""Plan shape: built-in expressions only, equi-joins only, pushed-down filters."""

import pytest

from encore import jobs
from encore.plans import facts, listening_reports, reports
from encore.sources.inputs import staged_events, staged_songs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda ev, s: facts.exact_fact_rows(ev, s),
    lambda ev, s: facts.tolerant_fact_rows(ev, s),
    lambda ev, s: reports.match_rate_by_day(ev, s),
    lambda ev, s: reports.user_level_transitions(ev),
    lambda ev, s: reports.sessionize_by_inactivity(ev),
])
def test_no_python_or_nested_loop_operators(spark, small_dir, build):
    plan = plan_of(build(staged_events(spark, small_dir), staged_songs(spark, small_dir)))
    for name in FORBIDDEN:
        assert name not in plan


def test_play_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(jobs.plays_by_hour_of_day(spark, small_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<ts:bigint" in plan or "ts:bigint" in plan


@pytest.mark.parametrize("build", [reports.user_level_transitions, reports.sessionize_by_inactivity])
def test_consecutive_row_windows_never_use_one_partition(spark, small_dir, build):
    plan = plan_of(build(staged_events(spark, small_dir)))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_fact_does_not_depend_on_partitions_or_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = sorted((tuple(r) for r in facts.songplays_exact(staged_events(spark, folder),
                                                            staged_songs(spark, folder)).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted((tuple(r) for r in facts.songplays_exact(staged_events(spark, folder),
                                                                 staged_songs(spark, folder)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base


def test_time_dimension_holds_exactly_the_fact_seconds(spark, small_dir):
    from pyspark.sql import functions as F
    from encore.plans import dimensions
    ev, songs = staged_events(spark, small_dir), staged_songs(spark, small_dir)
    fact_seconds = facts.exact_fact_rows(ev, songs).where(F.col("start_time").isNotNull()).select("start_time").distinct()
    time_seconds = dimensions.time_dim(ev).select("start_time")
    assert time_seconds.count() == fact_seconds.count()
    assert time_seconds.exceptAll(fact_seconds).count() == 0


def test_repeated_events_are_found_without_shuffling_long_texts(spark, small_dir):
    plan = plan_of(jobs.duplicate_event_rows(spark, small_dir))
    after_shuffle = plan[:plan.index("Exchange")]
    assert "log_file" in after_shuffle and "user_agent" not in after_shuffle and "location" not in after_shuffle


def test_repeated_events_are_equal_in_every_text(spark):
    # Made up for the test: texts that read the same when joined, and NULL beside ''.
    rows = [("f", 1, 2, 0, "u", "p", first, last) for first, last in
            [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("ab", "c"), (None, "abc")]]
    events = spark.createDataFrame(rows, "log_file string, ts long, session_id long, item_in_session int, "
                                         "user_id string, page string, first_name string, last_name string")
    assert [r["copies"] for r in reports.duplicate_event_rows(events).collect()] == [2, 2]


def test_likely_matches_are_compared_by_pairs_of_rare_words(spark):
    songs = spark.createDataFrame([("S1", "one", "one"), ("S2", "one two", "three four five"), ("S3", "six", "seven")],
                                  "song_id string, title string, artist_name string")
    played = spark.createDataFrame([("One!", "ONE", 1), ("four, three", "two one", 2), ("six", "one", 3), ("seven", "six", 4)],
                                   "song string, artist string, plays long")
    found = listening_reports.suggest_catalogue_matches(played, songs)
    assert {(r["plays"], r["songid"], r["similarity"]) for r in found.collect()} == {
        (1, "S1", 1.0), (2, "S2", 0.8), (4, "S3", 1.0)}
    joins = [line for line in plan_of(found).splitlines() if "Join [pair" in line]
    assert joins
