"""Matching, ordering, numbering, quality checks and PageRank on small invented rows."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.graph import _along, pagerank
from encore.operators.matching import match_exact, match_tolerant
from encore.operators.numbering import bucketed_row_number, ascending_nulls_last, global_row_number, latest_per_key
from encore.operators.ordering import previous_in_order, running_sum_in_order

PLAYS = "pid int, song string, artist string, length decimal(18,0)"
CATALOGUE = "song_id string, artist_id string, title string, artist_name string, duration decimal(18,0)"


def D(x):
    return None if x is None else Decimal(x)


def _matches(df):
    return sorted((r["pid"], r["song_id"]) for r in df.collect())


def test_exact_and_tolerant_match_edges(spark):
    plays = spark.createDataFrame([
        (1, "Song", "Art", D(200)),      # equal after rounding 200.4 / 199.6
        (2, "song ", "ART", D(200)),     # differs by case and outer space: tolerant only
        (3, "\tSong", "Art", D(200)),    # leading tab: no tolerant match
        (4, "Band", "Art", D(200)),      # 200 vs 201: tolerant; 200 vs 202: no
        (5, "Nul", "Art", None),         # NULL length and duration: tolerant only
        (6, "Two", "Art", D(100)),       # catalogue row twice: two rows
        (7, None, "Art", D(1)),          # NULL title never matches
    ], PLAYS)
    catalogue = spark.createDataFrame([
        ("S1", "A1", "Song", "Art", D(200)),
        ("S4", "A1", "Band", "Art", D(201)),
        ("S4b", "A1", "Band", "Art", D(202)),
        ("S5", "A1", "Nul", "Art", None),
        ("S6", "A1", "Two", "Art", D(100)),
        ("S6", "A1", "Two", "Art", D(100)),
        ("S7", "A1", None, "Art", D(1)),
    ], CATALOGUE)
    assert _matches(match_exact(plays, catalogue)) == [
        (1, "S1"), (2, None), (3, None), (4, None), (5, None), (6, "S6"), (6, "S6"), (7, None)]
    assert _matches(match_tolerant(plays, catalogue)) == [
        (1, "S1"), (2, "S1"), (3, None), (4, "S4"), (5, "S5"), (6, "S6"), (6, "S6"), (7, None)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_row_number_matches_single_partition_window(spark, partitions):
    rows = [(i % 5 if i % 11 else None, i % 3, f"x{i % 4}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, c string").repartition(partitions)
    order = ascending_nulls_last(["a", "b", "c"])
    got = sorted((tuple(r) for r in global_row_number(df, order, name="n", start=10).collect()), key=repr)
    expected = sorted((tuple(r) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 9)
                       .collect()), key=repr)
    assert got == expected
    assert sorted(r[3] for r in got) == list(range(10, 210))


def test_latest_per_key_prefers_null_time(spark):
    df = spark.createDataFrame([
        (1, 10, "free"), (1, 20, "paid"), (2, 5, "paid"), (2, None, "free"), (3, 7, "a"), (3, 7, "b"),
    ], "k int, ts long, level string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts", "level"], ["level"]).collect())
    assert got == [(1, "paid"), (2, "free"), (3, "b")]


def test_previous_and_running_sum_match_plain_windows(spark):
    rows = [(u, ts, s) for u in (1, 2, None) for ts in range(0, 40_000_000, 1_700_000) for s in (1, 2)]
    df = spark.createDataFrame(rows, "u int, ts long, s int").withColumn("one", F.lit(1))
    bucket = F.call_function("div", F.col("ts"), F.lit(3_600_000))
    got = previous_in_order(df, ["u"], ["ts", "s"], ["ts", "s"], bucket)
    got = running_sum_in_order(got, ["u"], ["ts", "s"], "one", bucket, "n")
    w = Window.partitionBy("u").orderBy("ts", "s")
    expected = df.select("u", "ts", "s", F.lag("ts").over(w).alias("prev_ts"), F.lag("s").over(w).alias("prev_s"),
                         F.row_number().over(w).alias("n"))
    assert sorted((tuple(r) for r in got.select("u", "ts", "s", "prev_ts", "prev_s", "n").collect()), key=repr) == \
        sorted((tuple(r) for r in expected.collect()), key=repr)


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("c", "c", 1), ("b", "d", 1)]
    got = {r["node"]: r["score"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        dangling = score[out == 0].sum()
        spread = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ score
        score = 0.15 / len(nodes) + 0.85 * (spread + dangling / len(nodes))
    for n in nodes:
        assert got[n] == pytest.approx(score[idx[n]], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def test_bucketed_row_number_equals_one_window(spark):
    rows = [(None if i % 5 == 0 else (i * 7919) % 9000 - 1500, i % 3 if i % 4 else None, i) for i in range(400)]
    df = spark.createDataFrame(rows, "ts long, session int, id int").repartition(5)
    order = ["ts", "session", "id"]
    bucket = [F.expr("ts div 2000"), F.coalesce(F.expr("ts div 100"), F.col("session").cast("long"))]
    got = bucketed_row_number(df, order, bucket, start=11)
    expected = sorted(rows, key=lambda r: [(v is None, v or 0) for v in r])
    assert [tuple(r)[:3] for r in got.orderBy("row_number").collect()] == expected
    assert got.agg(F.min("row_number"), F.max("row_number")).first() == (11, 410)
    assert bucketed_row_number(df.limit(0), order, bucket).count() == 0


def test_pagerank_scores_reach_the_links_without_the_driver(spark):
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, p double")
    joined = _along(links, spark.createDataFrame([("a", 0.5), ("b", 0.5)], "node string, score double"))
    assert joined.count() == 2
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
