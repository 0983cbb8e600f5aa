"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is one join of the edge list with the current scores and one
grouped sum by destination, all on executors. The edges stay where they are, kept
by source, and only scores move to them, never through the driver. Mass on nodes without outgoing
edges (dangling nodes) is spread evenly over all nodes. Every iteration's
scores are written to a scratch folder under the shared checkpoint root and
read back, which keeps the query plan the same size however many iterations
run; the L1 change and the dangling mass are then summed from the written
scores (two numbers per iteration reach the driver). Iteration stops when the
change falls below ``tolerance``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_path
from encore.sources.tables import delete_own_folder

log = logging.getLogger(__name__)


_SCORES = "node string, has_out boolean, score double"
_SCORES_WITH_OLD = _SCORES + ", _old double"
# Edges that one task sends scores along.
EDGES_PER_TASK = 500_000


def _along(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Links with the score of their source. A broadcast would pass all scores through the driver."""
    return links.join(ranks.select(F.col("node").alias("src"), "score").hint("shuffle_hash"), "src")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 200) -> DataFrame:
    """Stationary PageRank scores ``(node, score)`` of the nodes on any edge.

    score(v) = (1 - d)/n + d * (sum over edges u->v of score(u) * w(u,v) / out(u)
               + dangling / n); scores sum to 1. Raises RuntimeError if the scores have not
    settled within ``max_iterations``.
    """
    spark = edges.sparkSession
    work = scratch_path(spark, "pagerank")
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    tasks = max(spark.sparkContext.defaultParallelism, links.count() // EDGES_PER_TASK)
    links = links.repartition(tasks, "src").persist()
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes.write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score"))
    dangling = nodes.where(~F.col("has_out")).count() / n
    previous_dir = None
    iterations = 0
    for i in range(1, max_iterations + 1):
        iterations = i
        base = (1.0 - damping) / n + damping * dangling / n
        # Contributions along edges, plus a zero row per node that carries its
        # flags and old score, summed in a single aggregation.
        sent = _along(links, ranks).select(
            F.col("dst").alias("node"), F.lit(None).cast("boolean").alias("has_out"),
            (F.col("p") * F.col("score")).alias("c"), F.lit(None).cast("double").alias("_old"))
        kept = ranks.select("node", "has_out", F.lit(0.0).alias("c"), F.col("score").alias("_old"))
        new = (sent.unionByName(kept).groupBy("node")
               .agg(F.max("has_out").alias("has_out"), F.sum("c").alias("c"), F.max("_old").alias("_old"))
               .select("node", "has_out", (F.lit(base) + F.lit(damping) * F.col("c")).alias("score"), "_old"))
        # Write and read back every iteration: each iteration reads the
        # previous scores twice, so an unmaterialised plan would double in size.
        iteration_dir = f"{work}/scores-{i}"
        new.write.parquet(iteration_dir)
        written = spark.read.schema(_SCORES_WITH_OLD).parquet(iteration_dir)
        stats = written.agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
                            F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("dangling")).first()
        ranks = written.drop("_old")
        if previous_dir:
            delete_own_folder(spark, previous_dir)
        previous_dir = iteration_dir
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by {stats['delta']} after {max_iterations} iterations")
    links.unpersist()
    log.info("pagerank: %d nodes, %d iterations", n, iterations)
    return ranks.select("node", "score")
