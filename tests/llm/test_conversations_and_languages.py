"""Conversation repair, prefix tries and language identification.

Conversations and texts are made up for the tests.
"""

import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import conversation_repair
from encore.llm.conversation_repair import edit_costs, repair_conversations
from encore.llm.conversation_trie import build_trie, conversation_paths
from encore.llm.language_id import identify_language, train_language_model
from encore.llm.jobs import repair_digests, trie_digests

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_edits(rows):
    """Cost and edits of the cheapest repair, by a shortest-path search over (cost, edits)."""
    faults, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("drop" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(rows):
            steps.append((4, "D", i + 1, ""))
            if faults[i] != "drop":
                extra = 3 if faults[i] == "cut" else 0
                steps += [(extra, "K", i + 1, rows[i][0][0])] + [(3 + extra, "R", i + 1, r) for r in "ua"]
        for price, edit, j, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, j, roles + role))


def random_conversations(n, seed=3):
    rnd = random.Random(seed)
    for _ in range(n):
        share = rnd.random()
        yield [(rnd.choice(["system", "tool"]) if rnd.random() < .1 else "user" if rnd.random() < share else "assistant",
                rnd.choice(["", " \t", "Yes.", "no", "Why? ", f"{i}.", f"{i}.", f"{i}.", f"{i}"]))
               for i in range(rnd.choice([1, 3, 8, 30]))]


@pytest.mark.parametrize("part_turns", [4, 64])
def test_repair_is_the_cheapest(spark, part_turns):
    conversations = dict(enumerate(random_conversations(250)))
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    found = repair_conversations(spark.createDataFrame(rows, TURNS), part_turns=part_turns)
    got = {}
    for r in found.withColumn("cost", edit_costs(F.col("turns"), F.col("edits"))).orderBy("conv_id", "part").collect():
        cost, edits, repaired = got.get(r["conv_id"], (0, "", []))
        got[r["conv_id"]] = cost + r["cost"], edits + r["edits"], repaired + r["repaired"]
    for c, turns in conversations.items():
        assert got[c][:2] == cheapest_edits(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in got[c][2]))


def test_one_sided_conversation_settles_in_few_passes(spark, monkeypatch):
    """Costs behind a run of user turns never forget how it ends, however long it is."""
    passes = []
    written = conversation_repair.materialise
    monkeypatch.setattr(conversation_repair, "materialise",
                        lambda df, purpose: passes.append(purpose) or written(df, purpose))
    turns = [("user", f"{i}.") for i in range(300)]
    df = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], TURNS)
    parts = repair_conversations(df, part_turns=5).orderBy("part").collect()
    assert len(parts) == 60 and "".join(p["edits"] for p in parts) == cheapest_edits(turns)[1]
    assert passes.count("repair_runs") < 8


def test_repair_of_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 0, None, "Hm."), (1, 1, "assistant", None), (1, 1, "assistant", "Yes."),
            (1, 1, "assistant", "Yes."), (None, 0, "user", "Eh?"), (None, 1, "assistant", "Oh. "), (2, 5, "user", "")]
    df = spark.createDataFrame(rows, TURNS).withColumns({"part": F.lit(1), "_id": F.lit(2)})
    got = {r["conv_id"]: r for r in repair_conversations(df).groupBy("conv_id").agg(
        F.array_join(F.flatten(F.collect_list(F.transform("turns", lambda x: F.coalesce(x["fault"], F.lit("-"))))), " ")
        .alias("faults"), F.array_join(F.collect_list("edits"), "").alias("edits")).collect()}
    assert (got[1]["faults"], got[1]["edits"]) == ("- - blank - duplicate", "KDDKD")
    assert (got[None]["faults"], got[None]["edits"]) == ("- -", "KK")
    assert (got[2]["faults"], got[2]["edits"]) == ("blank", "D")
    none = df.limit(0)
    assert repair_conversations(none).count() == 0
    digest = repair_digests(none, df.where("conv_id = 2")).collect()
    assert [tuple(r)[:8] for r in digest] == [(2, 0, 0, 0, 0, 0, 0, "")]


def brute_force_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    below = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        children = below.get(node, [])
        words = len(node[-1][1].split()) if node else 0
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children), sum(rows[x][5] for x in children) or 1,
                      (len(members[node]) - 1) * words + sum(rows[x][6] for x in children))
    return sorted(rows.values(), key=repr)


@pytest.mark.parametrize("container_turns", [3, 200_000])
def test_trie_equals_brute_force(spark, container_turns):
    rnd = random.Random(7)
    conversations = {c: tuple((rnd.choice(["user", "assistant"]), rnd.choice(["a b", "c", "", "a  b c"]))
                              for _ in range(rnd.randint(0, 6))) for c in range(300)}
    conversations |= {c: conversations[5] for c in range(300, 400)}      # many copies of one
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    paths = conversation_paths(spark.createDataFrame(rows, TURNS),
                               spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    got = build_trie(paths, container_turns).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                                    "n_leaves", "saved_tokens")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force_trie(conversations)


def test_trie_of_odd_rows(spark):
    rows = [(2, None, None, "x y"), (2, 0, "user", None), (3, 0, "", "x y"), (None, 0, "user", "left out")]
    df = spark.createDataFrame(rows, TURNS).withColumns({"path": F.lit("p"), "id": F.lit(1)})
    ids = spark.createDataFrame([(2,), (3,), (3,), (4,), (None,)], "conv_id long")
    got = sorted((tuple(r)[:7] for r in trie_digests(df, ids).collect()), key=repr)
    assert got == [(2, 0, None, 3, 1, 1, 2), (2, 1, 2, 2, 1, 1, 2), (2, 2, 2, 1, 0, 1, 0)]
    assert trie_digests(df.limit(0), ids.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in trie_digests(df.limit(0), ids).collect()] == [(2, 0, None, 3, 0, 1, 0)]


def test_languages_of_held_out_texts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang").dropna()
    apart = F.col("doc_id") % 3 == 0
    model = train_language_model(documents.where(~apart))
    assert (model.weights != 0).mean() < 0.2
    judged = identify_language(documents.where(apart), model)
    right = F.col("lang") == F.col("lang_pred")
    share, certain = judged.agg(F.avg(right.cast("int")), F.avg("score")).first()
    assert share > 0.97 and abs(certain - share) < 0.05


def test_languages_of_odd_texts(spark):
    rows = [("le chat et la souris " * 3, "fr")] * 3 + [("the cat and the mouse " * 3, "en")] * 3 + [("x", None), (None, "en")]
    learned = spark.createDataFrame(rows, "text string, lang string")
    model = train_language_model(learned)
    texts = ["THE CAT", "", None, "12 + 3 = 15!", "la souris " * 150_000]
    odd = spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(texts, start=1)],
                                "id int, text string, score double")
    got = {r["id"]: r for r in identify_language(odd, model).select("id", "lang_pred", "score").collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["en", "und", "und", "und", "fr"]
    assert got[2]["score"] == 0 and got[5]["score"] > 0.5
    assert identify_language(odd.limit(0), model).count() == 0
    unlearned = train_language_model(learned.limit(0))
    assert {r[0] for r in identify_language(odd, unlearned).select("lang_pred").collect()} == {"und"}
    alone = train_language_model(learned.where("lang = 'en'"))
    assert identify_language(odd.where("id = 5"), alone).first()["lang_pred"] == "en" and np.isfinite(alone.weights).all()
