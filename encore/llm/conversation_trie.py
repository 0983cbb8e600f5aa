"""Prefix tries of conversations, for sharing the work on common beginnings.

A node stands for the turns that one or more conversations begin with. The trie is
built as a burst trie. Every conversation is a string of turn ids. Conversations
under one trie head form a container; a container that is too large bursts: the
next turn id of each of its conversations gives the head of a smaller container.
What is left is dealt over the tasks by head, sorted, and swept into nodes in one
pass. The heads then get their numbers from the nodes right below them.

Equal conversations are one string with a count, so many copies of a conversation
or of a first turn take no more room in a container than one. Each depth at which a
container bursts takes one more Spark job over the conversations in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import broadcast_if_small, materialise

# Turns of different conversations that a container may hold.
CONTAINER_TURNS = 200_000

# A turn id: the start of a digest of role and text, then the number of words.
DIGEST_BYTES, COUNT_BYTES = 12, 4
ID_BYTES = DIGEST_BYTES + COUNT_BYTES

NODE_SCHEMA = ("node string, parent string, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint")
_HEAD_SCHEMA = "node string, parent string, words bigint"


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn, as hexadecimal text."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    # The length of the role keeps it apart from the text.
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(words), 2 * COUNT_BYTES, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, path)`` for every id in ``conversations``: its turn ids in order.

    Turns are ordered by number, NULL first, then by id. A NULL role or text counts
    as empty. A conversation without turns has an empty path; turns without an id, or
    with one that ``conversations`` lacks, are left out. Other columns are ignored.
    """
    ids = turns.select("conv_id", "turn", turn_id(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"))
    paths = ids.groupBy("conv_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "id"))), lambda x: x["id"]), "").alias("path"))
    wanted = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return wanted.join(paths, "conv_id", "left").select("conv_id", F.unhex(F.coalesce("path", F.lit(""))).alias("path"))


def node_of(path: Column) -> Column:
    """The name of the node that a path of turn ids leads to."""
    return F.md5(path)


@dataclass
class _Node:
    """An open node while sorted paths are swept."""

    digest: object  # fed with the path to this node
    words: int
    conv_id: int
    n_convs: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list[tuple] = field(default_factory=list)

    def below(self, turn: bytes, conv_id: int) -> _Node:
        digest = self.digest.copy()
        digest.update(turn)
        return _Node(digest, int.from_bytes(turn[DIGEST_BYTES:], "big"), conv_id)


def _sweep_container(head: bytes, rows: list[tuple[bytes, int, int]]) -> list[tuple]:
    """The nodes of one container, from its sorted paths with the smallest id and
    the number of conversations of each.

    The ``parent_conv_id`` of the head isn't known here and stays NULL.
    """
    start = len(head) - ID_BYTES
    above = _Node(hashlib.md5(head[:start]), 0, rows[0][1])
    stack, done, previous = [above], [], head[:start]

    def close() -> None:
        node = stack.pop()
        name, depth = node.digest.hexdigest(), start // ID_BYTES + len(stack)
        saved, leaves = node.saved_tokens + (node.n_convs - 1) * node.words, node.n_leaves or 1
        done.extend((child, name, depth + 1, conv_id, node.conv_id, *rest) for child, conv_id, *rest in node.children)
        parent = stack[-1]
        parent.conv_id = min(parent.conv_id, node.conv_id)
        parent.n_convs += node.n_convs
        parent.n_leaves += leaves
        parent.saved_tokens += saved
        parent.children.append((name, node.conv_id, node.n_convs, len(node.children), leaves, saved))

    for path, conv_id, n_convs in rows:
        while path[:start + (len(stack) - 1) * ID_BYTES] != previous[:start + (len(stack) - 1) * ID_BYTES]:
            close()
        for at in range(start + (len(stack) - 1) * ID_BYTES, len(path), ID_BYTES):
            stack.append(stack[-1].below(path[at:at + ID_BYTES], conv_id))
        stack[-1].n_convs += n_convs
        stack[-1].conv_id = min(stack[-1].conv_id, conv_id)
        previous = path
    while len(stack) > 1:
        close()
    name = above.digest.hexdigest()
    done.extend((child, name, len(head) // ID_BYTES, conv_id, None, *rest) for child, conv_id, *rest in above.children)
    return done


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sweep containers whose paths come sorted, one container after another."""
    head, rows, done = None, [], []
    for batch in batches:
        for size, path, conv_id, n_convs in zip(batch["head_bytes"], batch["path"], batch["conv_id"], batch["n_convs"]):
            if path[:size] != head:
                if rows:
                    done += _sweep_container(head, rows)
                head, rows = path[:size], []
            rows.append((path, int(conv_id), int(n_convs)))
        yield _as_frame(done)
        done = []
    if rows:
        yield _as_frame(_sweep_container(head, rows))


def _as_frame(nodes: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(nodes, columns=[column.split()[0] for column in NODE_SCHEMA.split(", ")])
    return frame.astype({"parent_conv_id": "Int64"})


def build_trie(paths: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie of ``paths`` (see :func:`conversation_paths`).

    Returns per node its name ``node`` (see :func:`node_of`), ``parent``, ``depth``, the
    smallest ``conv_id`` below it and that of its parent, the number of conversations
    ``n_convs`` below it, ``n_children``, ``n_leaves`` (childless nodes below it, or
    itself), and ``saved_tokens``: the words that needn't be read again if each turn
    from this node down is read once. The root has depth 0 and no parent. Without
    conversations there are no nodes.
    """
    found = materialise(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")),
                        "trie_paths")
    heads = [found.sparkSession.createDataFrame([(hashlib.md5().hexdigest(), None, 0)], _HEAD_SCHEMA)]
    ended, containers, size = [], None, 0
    while True:  # every container in found bursts
        ended.append(found.where(F.octet_length("path") == size))
        prefix = F.substring("path", 1, size + ID_BYTES)
        below = found.where(F.octet_length("path") > size).withColumn("container", node_of(prefix))
        size += ID_BYTES
        words = F.conv(F.hex(F.substring("path", size - COUNT_BYTES + 1, COUNT_BYTES)), 16, 10).cast("bigint")
        large = materialise(
            below.groupBy(F.col("container").alias("node"), node_of(F.substring("path", 1, size - ID_BYTES)).alias("parent"),
                          words.alias("words")).agg(F.sum((F.octet_length("path") - size) / ID_BYTES + 1).alias("turns"))
            .where(F.col("turns") > container_turns).drop("turns"), "trie_heads")
        names = broadcast_if_small(large.select(F.col("node").alias("container")))
        small = below.join(names, "container", "left_anti").withColumn("head_bytes", F.lit(size))
        containers = small if containers is None else containers.unionByName(small)
        if large.isEmpty():
            break
        heads.append(large)
        found = materialise(below.join(names, "container", "left_semi").select(found.columns), "trie_paths")
    dealt = containers.repartition("container").sortWithinPartitions("path")
    swept = materialise(dealt.select("head_bytes", "path", "conv_id", "n_convs").mapInPandas(_sweep, NODE_SCHEMA),
                        "trie_nodes")

    nodes, tops = swept.where(F.col("parent_conv_id").isNotNull()), swept.where(F.col("parent_conv_id").isNull())
    for depth in reversed(range(len(heads))):
        below = tops.where(F.col("depth") == depth + 1)
        summed = materialise(_sum_up(heads[depth], below, ended[depth], depth), "trie_heads")
        parents = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        nodes = nodes.unionByName(below.drop("parent_conv_id").join(broadcast_if_small(parents), "parent"))
        tops = tops.unionByName(summed)
    return nodes.unionByName(tops.where(F.col("depth") == 0))


def _sum_up(heads: DataFrame, below: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """The nodes of the heads at one depth, from the nodes right below them and from
    the conversations that end at them."""
    children = below.select(F.col("parent").alias("node"), "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves",
                            "saved_tokens")
    own = ended.select(node_of(F.col("path")).alias("node"), "conv_id", "n_convs", F.lit(0).alias("child"),
                       F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    sums = children.unionByName(own).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return sums.join(broadcast_if_small(heads), "node").select(
        "node", "parent", F.lit(depth).cast("bigint").alias("depth"), "conv_id",
        F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
