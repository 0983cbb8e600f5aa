"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are normalised and projected on random directions; each projection is
shifted at random and cut into steps (a p-stable hash). Vectors that agree in
all projections of a table share a bucket, and pairs within a bucket are
checked by their exact cosine. Equal vectors are one node with a count, so
copies cost nothing. Buckets larger than a block are compared block by block
in separate groups, and a bucket returns counts and spanning links, not pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.scratch import materialise

MIN_COSINE = 0.93
# At the least cosine two vectors share a bucket of one table with a chance of
# about 0.26, so they miss all tables with a chance below 0.001.
TABLES, PROJECTIONS, STEP = 24, 6, 1.5
BLOCK_ROWS = 2000


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of extreme components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_codes(nodes: DataFrame, seed: int) -> DataFrame:
    """Append the bucket of every table to nodes (node, label, copies, vector)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rng = np.random.default_rng((seed, size))
                steps = np.floor((_unit_vectors(rows.column(3)) @ rng.normal(size=(size, TABLES * PROJECTIONS))
                                  + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
                weights = rng.integers(1, 2**62, PROJECTIONS) * 2 + 1
                codes = (steps.reshape(len(rows), TABLES, PROJECTIONS) * weights).sum(2) + weights[:1] * size
                lists = pa.FixedSizeListArray.from_arrays(pa.array((codes >> 32).astype(np.int32).ravel()), TABLES)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists.cast(pa.list_(pa.int32()))],
                                                 names=[*rows.schema.names, "codes"])

    return nodes.mapInArrow(hashed, nodes.select("*", F.array(F.lit(0)).alias("codes")).schema)


def _links_of_bucket(rows: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per linked node of a bucket: itself, copies of its new links, a node to join."""
    column = {name: rows[name].to_numpy() for name in ("node", "copies", "table", "block", "low", "high")}
    vectors = rows["vector"].combine_chunks()
    table, low, high = (column[k][0] for k in ("table", "low", "high"))
    if len(pc.unique(vectors.value_lengths())) > 1:  # lengths whose codes happen to agree
        sizes = vectors.value_lengths()
        parts = [_links_of_bucket(rows.filter(pc.equal(sizes, size)), min_cosine) for size in pc.unique(sizes)]
        return tuple(np.concatenate(x) for x in zip(*parts))
    vectors = _unit_vectors(vectors)
    left, right = np.flatnonzero(column["block"] == low), np.flatnonzero(column["block"] == high)
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= min_cosine)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    if len(a):
        # A pair that shares several buckets counts in the first table only.
        codes, new = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), TABLES), np.ones(len(a), bool)
        for earlier in range(table):
            new &= codes[a, earlier] != codes[b, earlier]
        a, b = a[new], b[new]
    copies, root = column["copies"], np.arange(len(rows))
    linked = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    while len(a):
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    found = linked > 0
    return column["node"][found], linked[found].astype(np.int64), column["node"][root[found]]


def _links(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Links within every bucket; a bucket's rows stand together and are read as one."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, rows]) if held else rows
            if not held:
                continue
            buckets = held["bucket"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)] * (batch is None)))
            held = held.combine_chunks()
            found = [_links_of_bucket(held.slice(a, b - a), min_cosine) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            held = held.slice(cuts[-1]) if batch is not None else None
            if found:
                yield pa.record_batch(dict(zip(("node", "links", "joined"), (np.concatenate(x) for x in zip(*found)))))

    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        link, "node long, links long, joined long")


def link_near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label", min_cosine: float = MIN_COSINE, seed: int = 1) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (the id is its component's). Rows whose label or vector is NULL,
    or whose vector is empty, zero or holds a NULL or non-finite component,
    link with nothing. Repeated rows are copies that link with each other.
    Other columns are ignored.
    """
    good = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    rows = rows.withColumn("node", F.when(good, F.xxhash64("label", "vector")))
    nodes = rows.where("node is not null").groupBy("node", "label").agg(
        F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    coded = materialise(_with_codes(nodes.select("node", "label", "copies", "vector"), seed), "coded_vectors")

    places = coded.select("node", "label", F.posexplode("codes").alias("table", "code"))
    buckets = places.groupBy("label", "table", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "*", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = places.join(buckets, ["label", "table", "code"]).withColumn("block", F.pmod("node", "blocks").cast("int"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = pairs.withColumn("bucket", F.xxhash64("label", "table", "code", "low", "high")).drop("label", "code", "other")
    found = materialise(_links(pairs.join(coded.drop("label"), "node"), min_cosine), "vector_links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (rows.select("vec_id", "node").join(coded.select("node", "copies"), "node", "left").join(links, "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return named.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
