"""Publishing, refresh, failure handling and reloads of warehouse tables."""

import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.plans import warehouse
from encore.sources import tables
from encore.sources.tables import CommitConflict, Warehouse


def test_replace_is_atomic_and_versions_are_hidden_until_commit(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert wh.current("t") is None
    wh.replace("t", spark.range(3))
    pending = wh.write_version("t", spark.range(10))
    assert wh.read("t").count() == 3
    wh.commit("t", pending)
    assert wh.read("t").count() == 10


def test_refresh_accounts_for_all_input(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/totals"
    lines, files = jobs.log_lines(spark, small_dir), jobs.song_files(spark, small_dir)
    unreadable = spark.createDataFrame([("A/A/A/TR0.json", None)], files.schema)
    warehouse.refresh_warehouse(spark, lines, files.unionByName(unreadable), root, raise_on_failure=False)
    wh = Warehouse(spark, root)
    totals = {(r["table_name"], r["measure"]): r["total"] for r in wh.read("load_totals").collect()}
    assert len(totals) == 18
    for table in ["staging_songs", "staging_events"]:
        assert totals[table, "loaded"] + totals[table, "rejected"] == totals[table, "records"]
        assert totals[table, "loaded"] == wh.read(table).count()
    assert totals["staging_songs", "unreadable"] == 1
    assert totals["staging_events", "files"] == lines.select("log_file").distinct().count()
    rejected = wh.read("staging_events_rejected")
    assert rejected.count() == totals["staging_events", "rejected"]
    assert rejected.where("line IS NULL OR line_no IS NULL OR reason IS NULL").isEmpty()
    assert ("A/A/A/TR0.json", 0, "unreadable") in {tuple(r) for r in wh.read("staging_songs_rejected").collect()}


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_of_new_files_equals_a_full_refresh(spark, small_dir, scratch_dir):
    lines, files = jobs.log_lines(spark, small_dir), jobs.song_files(spark, small_dir)
    root, full = f"{scratch_dir}/hourly", f"{scratch_dir}/full"

    class Stop(Exception):
        pass

    def stop(step):
        if step == "published songplays":
            raise Stop

    def counts(found_lines, found_files, on_step=None):
        rows = warehouse.refresh_new_files(spark, found_lines, found_files, root, raise_on_failure=False,
                                           on_step=on_step).collect()
        return {r["table_name"]: (r["files_read"], r["row_count"]) for r in rows}

    middle = lines.select("log_file").distinct().orderBy("log_file").collect()[10][0]
    early = F.col("log_file") <= middle
    first = counts(lines.where(early), files.where(F.col("path").startswith("A/A/")))
    assert first["staging_events"][0] == 11
    with pytest.raises(Stop):  # all new files are read, but not all tables are published
        counts(lines, files, stop)
    second = counts(lines, files)
    assert second["staging_events"][0] == second["staging_songs"][0] == 0
    wh, reference = Warehouse(spark, root), Warehouse(spark, full)
    warehouse.refresh_warehouse(spark, lines, files, full, raise_on_failure=False)
    for table in ["staging_songs", "staging_events", "songplays", "users", "songs", "time", "load_totals",
                  "staging_events_rejected", "staging_songs_rejected"]:
        assert contents(wh.read(table)) == contents(reference.read(table)), table
    before = {t: wh.current(t) for t in wh.tables()}
    assert counts(lines, files) == second
    assert {t: wh.current(t) for t in wh.tables()} == before


def test_published_tables_have_lasting_names(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/named", "lasting_names")
    other = spark.newSession()
    assert wh.create_if_missing("plays", "id bigint, month int")
    assert other.table("lasting_names.plays").count() == 0
    for rows in (3, 5, 7, 9):
        df = spark.range(rows).select("id", (F.col("id") % 2).cast("int").alias("month"))
        wh.replace("plays", df, partition_by=["month"])
        assert other.table("lasting_names.plays").count() == rows
    names = {r["tableName"] for r in spark.sql("SHOW TABLES IN lasting_names").collect()}
    assert names == {"plays", "plays_v4", "plays_v5"}
    assert spark.sql("SHOW PARTITIONS lasting_names.plays_v5").count() == 2


def test_appends_add_rows_and_merge_in_the_end(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDED", 2)
    wh = Warehouse(spark, f"{scratch_dir}/appends")
    for i in range(4):
        wh.append("lines", spark.range(i, i + 1))
    assert contents(wh.read("lines")) == [(0,), (1,), (2,), (3,)]
    assert len(wh.current("lines").paths) == 2


def test_interrupted_refresh_leaves_published_tables_unchanged(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/rerun"
    lines, files = jobs.log_lines(spark, small_dir), jobs.song_files(spark, small_dir)
    warehouse.refresh_warehouse(spark, lines, files, root, "exact", raise_on_failure=False)
    wh = Warehouse(spark, root)
    before = {t: wh.current(t) for t in ["songplays", "users", "time"]}

    class Stop(Exception):
        pass

    def stop(step):
        if step == "wrote time":
            raise Stop

    with pytest.raises(Stop):
        warehouse.refresh_warehouse(spark, lines, files, root, "exact", raise_on_failure=False, on_step=stop)
    assert {t: wh.current(t) for t in before} == before
    first = sorted(tuple(r) for r in wh.read("songplays").collect())
    warehouse.refresh_warehouse(spark, lines, files, root, "exact", raise_on_failure=False)
    assert sorted(tuple(r) for r in wh.read("songplays").collect()) == first


def test_serial_keys_continue_across_reloads(spark, scratch_dir):
    root = f"{scratch_dir}/serial"
    base = spark.range(5).select(F.col("id").alias("v"))

    def build(start):
        return base.select((F.col("v") + F.lit(start)).alias("playid"), "v")

    first = warehouse.reload_serial_fact(spark, root, build)
    second = warehouse.reload_serial_fact(spark, root, build)
    assert sorted(r["playid"] for r in first.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r["playid"] for r in second.collect()) == [6, 7, 8, 9, 10]


def test_of_two_competing_reloads_only_one_is_published(spark, scratch_dir):
    root = f"{scratch_dir}/competing"

    def build(start):
        return spark.range(start, start + 3).select(F.col("id").alias("playid"))

    def overtaken(start):
        warehouse.reload_serial_fact(spark, root, build)
        return build(start)

    with pytest.raises(CommitConflict):
        warehouse.reload_serial_fact(spark, root, overtaken)
    assert Warehouse(spark, root).current("songplays").sequence == 1
    again = warehouse.reload_serial_fact(spark, root, build)
    assert sorted(r["playid"] for r in again.collect()) == [4, 5, 6]


def test_tables_with_violations_are_held_back(spark, small_dir):
    violations = jobs.enforce_constraints(spark, small_dir)
    failed = {r["table_name"] for r in violations.collect()}
    wh = Warehouse(spark, jobs.warehouse_root(spark, small_dir, "constrained"))
    assert "users" in failed  # a listener who changes level has two rows
    assert {t for t in ["songplays", "users", "songs", "artists", "time"] if not wh.exists(t)} == failed


def test_create_if_missing_leaves_existing_tables(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/create")
    assert wh.create_if_missing("users", "userid int, level string")
    assert wh.read("users").count() == 0
    wh.replace("users", spark.createDataFrame([(1, "free")], "userid int, level string"))
    assert not wh.create_if_missing("users", "userid int, level string")
    assert wh.read("users").count() == 1
