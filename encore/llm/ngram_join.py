"""Similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join finds every link's component without listing the pairs
inside groups of copies:

1. Documents with equal sets become one *node*.
2. Every set is put into several global token orders, each with the frequent
   shingles last. Two similar sets share a token within the first
   ``n - ceil(threshold * n) + 1`` of every order.
3. A first pass takes a few tokens of each node, the same ones in most near
   copies, and links it to the most typical node that shares one: the one with
   the most frequent and fewest rare shingles. Groups of near copies join in
   about one pair per member.
4. A second pass takes all prefix tokens of the first order and emits only
   pairs of nodes that are still in different components. If a token is the
   first that two nodes share, all tokens before it differ. Its place therefore
   bounds the size of a partner, and tokens without a partner that small are
   dropped before nodes are paired. Texts that resemble a large group but do
   not link to it have their own shingles first and drop out here. Each token
   also carries the few before it, so that nodes which share a long passage are
   paired about once, not once for each of its tokens.
5. Pairs must pass the other orders' prefixes, the size bound and a bound on
   the symmetric difference before their sets are compared.

All filters are exact: they drop no pair that reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.arrow_text import in_small_batches, mix, shingle_sets, text_slices
from encore.llm.components import connected_components
from encore.llm.scratch import broadcast_if_small, materialise

# Size bound of the table of frequent shingles that is sent to all tasks.
MAX_FREQUENT = 500_000
# Shingles in fewer documents than this are never called frequent.
MIN_FREQUENT = 32
# Tokens counted together in a task before repeated ones are passed on.
COUNTED_TOGETHER = 1_000_000
# Tokens by which the first pass groups nodes.
LEADING = 8
# Preceding tokens by which the second pass sees that a pair met before.
EARLIER = 8
# Further token orders whose prefixes must also meet, and bits kept of each.
ORDERS, ORDER_WORDS = 2, 4
# 64-bit words of the parity sketch that bounds the symmetric difference.
SKETCH_WORDS = 32
# Sets from this size on also keep how many tokens fell on each bit: odd and
# even alone can't tell apart sets that fill the sketch.
LONG_SET = 3000


def _frequent_shingles(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """Sorted hashes of the most frequent shingles, ``MAX_FREQUENT`` at most.

    Tasks count millions of shingles at a time and pass on those seen more
    than once, so unique shingles never enter the shuffle. The table only sets
    the token order; a missing shingle costs speed, not links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[np.ndarray]) -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"token": tokens[counts > 1].view(np.int64), "n": counts[counts > 1]})

        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                for tokens in shingle_sets(data, offsets, width):
                    held.append(tokens)
                    size += len(tokens)
                if size >= COUNTED_TOGETHER:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    counts = materialise(docs.select(text_col).mapInArrow(count, "token long, n long")
                         .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_FREQUENT), "frequent")
    # One row per power of two: the lowest count whose table stays in bounds.
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 2.0**63, 0
    for row in sizes:
        total += row["count"]
        if total > MAX_FREQUENT:
            break
        least = 2.0 ** row["power"]
    kept = counts.where(F.col("n") >= least).select("token").toPandas()["token"]
    return np.sort(kept.to_numpy(dtype=np.int64).view(np.uint64))


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _bits(tokens: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of ``64 * words`` bits with the bit of each token set."""
    out = np.zeros(words, np.uint64)
    place = tokens % np.uint64(64 * words)
    np.bitwise_or.at(out, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return out


def _sketch(tokens: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Bits that say whether an odd number of tokens fell on them; for long
    sets also these numbers, up to 127."""
    place = (tokens >> np.uint64(20)) % np.uint64(64 * words)
    fell = np.bincount(place.astype(np.int64), minlength=64 * words)
    odd = np.packbits((fell & 1).astype(np.uint8), bitorder="little").view(np.uint64)
    return odd, np.minimum(fell, 127).astype(np.int8) if len(tokens) >= LONG_SET else None


def _node(tokens: np.ndarray) -> int:
    """A 64-bit digest of a shingle set."""
    return int(mix(mix(tokens, 7).sum(keepdims=True), len(tokens)).view(np.int64)[0])


def _describe(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int,
              frequent: np.ndarray) -> DataFrame:
    """One row per document: its set's digest, size, tokens to join by and filters.

    ``typical`` orders nodes by how many more frequent shingles than rare ones
    they have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                rows = {k: [] for k in ("node", "n_shingles", "typical", "leading", "prefix", "orders", "sketch", "fell")}
                for tokens in shingle_sets(data, offsets, width):
                    n = len(tokens)
                    rows["node"].append(_node(tokens))
                    rows["n_shingles"].append(n)
                    if not n:
                        for k in ("typical", "leading", "prefix", "orders", "sketch", "fell"):
                            rows[k].append(None)
                        continue
                    at = np.searchsorted(known, tokens)
                    common = np.zeros(n, bool)
                    common[at < len(known)] = known[at[at < len(known)]] == tokens[at < len(known)]
                    rows["typical"].append((2 * int(common.sum()) - n << 32) + (rows["node"][-1] & 0xFFFFFFFF))
                    rows["leading"].append(tokens[np.argsort(mix(tokens))[:LEADING]].view(np.int64))
                    p, orders = _prefix_length(n, percent), []
                    for order in range(ORDERS + 1):
                        ranked = tokens[np.lexsort((mix(tokens, order), common))[:p]]
                        if order == 0:
                            rows["prefix"].append(ranked.view(np.int64))
                        else:
                            orders.append(_bits(mix(ranked, 50), ORDER_WORDS))
                    rows["orders"].append(np.concatenate(orders).view(np.int64))
                    odd, fell = _sketch(tokens, SKETCH_WORDS)
                    rows["sketch"].append(odd.view(np.int64))
                    rows["fell"].append(fell)
                ids = batch.column(0).slice(first, len(offsets) - 1)
                lists = pa.list_(pa.int64())
                yield pa.record_batch({
                    "doc_id": ids.cast(pa.int64()), "node": pa.array(rows["node"], pa.int64()),
                    "n_shingles": pa.array(rows["n_shingles"], pa.int64()),
                    "typical": pa.array(rows["typical"], pa.int64()),
                    "leading": pa.array(rows["leading"], lists), "prefix": pa.array(rows["prefix"], lists),
                    "orders": pa.array(rows["orders"], lists), "sketch": pa.array(rows["sketch"], lists),
                    "fell": pa.array(rows["fell"], pa.list_(pa.int8()))})

    return docs.select(id_col, text_col).mapInArrow(
        describe, "doc_id long, node long, n_shingles long, typical long, leading array<long>, prefix array<long>, "
                  "orders array<long>, sketch array<long>, fell array<byte>")


def _orders_meet() -> Column:
    """Whether two nodes may share a prefix token in each further order."""
    both = F.zip_with("orders_a", "orders_b", lambda x, y: x.bitwiseAND(y))
    meets = [F.exists(F.slice(both, k * ORDER_WORDS + 1, ORDER_WORDS), lambda x: x != 0) for k in range(ORDERS)]
    return meets[0] & meets[1]


def _few_differences(percent: int) -> Column:
    """Whether the sketches allow as few differing shingles as a link has."""
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    of_long = F.aggregate(F.zip_with("fell_a", "fell_b", lambda x, y: F.abs(x.cast("int") - y.cast("int"))),
                          F.lit(0), lambda total, x: total + x)
    differing = F.greatest(differing, of_long)
    return differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _linked(pairs: DataFrame, described: DataFrame, docs: DataFrame, id_col: str, text_col: str,
            width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold."""
    pairs = materialise(pairs, "candidates")
    wanted = broadcast_if_small(materialise(
        pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "wanted"))
    about = materialise(described.join(wanted, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(k).alias(k) for k in ("n_shingles", "orders", "sketch", "fell")]), "about")
    for side in "ab":
        pairs = pairs.join(about.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                        F.col("orders").alias(f"orders_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}"),
                                        F.col("fell").alias(f"fell_{side}")), side)
    sized = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = materialise(pairs.where(sized & _orders_meet() & _few_differences(percent)).select("a", "b", "n_a", "n_b"),
                        "pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = list(shingle_sets(data, offsets, width))
                yield pa.record_batch({"node": pa.array([_node(x) for x in found], pa.int64()),
                                       "tokens": pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))})

    wanted = materialise(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "wanted")
    ids = broadcast_if_small(materialise(
        about.join(wanted, "node", "left_semi").select(F.col("doc_id").alias("_id")), "wanted_ids"))
    texts = docs.join(ids, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi").select(text_col)
    tokens = (texts.mapInArrow(sets, "node long, tokens array<long>")
              .join(broadcast_if_small(wanted), "node", "left_semi").dropDuplicates(["node"]))
    for side in "ab":
        pairs = pairs.join(tokens.select(F.col("node").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _largest_partner(percent: int) -> Column:
    """The largest set that can link to one of ``n`` tokens if the token at
    ``place`` is the first that both share."""
    shared = F.col("n") - F.col("place")
    return F.floor((100 + percent) * shared / percent - F.col("n") + 1e-6).alias("largest")


def _open_tokens(postings: DataFrame) -> DataFrame:
    """Tokens of several components, with the size of their smallest node."""
    return (postings.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min("n").alias("smallest"))
            .where("low < high").select("token", "smallest"))


def link_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    ``width``-word shingles, A-Z lower-cased) and ``component_id``, the
    smallest doc_id reachable over links. Links are symmetric and compare
    sets only, so repeated rows and ties fall into one component. NULL and
    empty texts have no shingles and are their own component; a row without
    an id joins a component but cannot name it. Other columns are ignored.
    """
    docs = docs.select(id_col, text_col)
    frequent = _frequent_shingles(in_small_batches(docs), text_col, width)
    described = materialise(_describe(docs, id_col, text_col, width, percent, frequent), "shingles")
    sets = described.where("n_shingles > 0")

    leading = sets.select("node", "typical", F.explode("leading").alias("token"))
    heads = (leading.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.max_by("node", "typical").alias("head"))
             .where("low < high").select("token", "head"))
    stars = (leading.join(heads, "token").where("node <> head")
             .select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct())
    near = materialise(_linked(stars, sets, docs, id_col, text_col, width, percent), "links")
    groups = connected_components(near)

    component = F.coalesce("component", "node").alias("component")
    tokens = (sets.join(broadcast_if_small(groups), "node", "left")
              .select("node", component, F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "token"))
              .withColumn("largest", _largest_partner(percent)))
    open_tokens = _open_tokens(tokens)
    rest = materialise(tokens.join(open_tokens, "token").where("smallest <= largest").drop("smallest")
                       .distinct(), "postings")
    before = Window.partitionBy("node").orderBy("place").rowsBetween(-EARLIER, -1)
    rest = (rest.join(_open_tokens(rest).drop("smallest"), "token")
            .withColumn("earlier", F.collect_list("token").over(before)))
    left, right = (rest.select("token", *[F.col(c).alias(f"{c}_{s}") for c in
                                          ("node", "component", "n", "largest", "earlier")]) for s in "ab")
    across = (left.join(right, "token")
              .where((F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
                     & (F.col("n_a") <= F.col("largest_b")) & (F.col("n_b") <= F.col("largest_a"))
                     & ~F.arrays_overlap("earlier_a", "earlier_b"))
              .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    groups = connected_components(near.unionByName(
        _linked(across, sets, docs, id_col, text_col, width, percent)))

    named = materialise(described.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))), "named")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
