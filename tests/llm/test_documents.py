"""Document operators against brute-force versions on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from encore.llm.ngram_join import link_similar_documents
from encore.llm.packing import SequencePacker
from encore.llm.personal_data import find_personal_data, redact_personal_data, rule_spans, train_personal_data_tagger
from encore.llm.quality_classifier import score_quality, train_quality_model
from encore.llm.quality_rules import apply_quality_rules
from encore.llm.repeated_text import _prefix_ranks, _previous_factors, find_repeated_text, without_spans

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    base = [rng.choices(words, k=rng.randint(3, 160)) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=70))
    out = [" ".join(x) for x in base] + [" ".join(base[k % 6]) for k in range(12)]
    for k in range(30):
        near = list(base[k % 5])
        near[rng.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    out += [f"{' '.join(base[k])} {passage}\n{words[k]}" for k in range(20, 28)]
    rows = [(k, text, "host") for k, text in enumerate(out)]
    return [*rows, rows[0], (900, None, None), (901, "", "host"), (902, " \n\t ", "x"), (None, "one two", "x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn("n", F.lit(1)).cache()


def words_of(text: str | None) -> list[str]:
    return [word for word in re.split(SPACE, text or "") if word]


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Made-up texts: a crowd around one text, about half of them too far from
    it to link, and long texts that share only their opening."""
    rng = random.Random(8)
    template = [f"t{k}" for k in range(150)]
    out = []
    for k in range(90):
        near = template[:rng.choice((150, 150, 140, 118))]
        for at in rng.sample(range(len(near)), k % 10):
            near[at] = f"own{k}x{at}"
        out.append(" ".join(near))
    for k in range(5):
        long = template[:60] + [f"w{rng.randrange(2000)}" for _ in range(5000)]
        out += [" ".join(long), " ".join(long[:4500 - 300 * k])]
    return [(k, text, "host") for k, text in enumerate(out)]


@pytest.mark.parametrize("rows", ["texts", "crowd"])
def test_similar_documents_match_all_pairs(spark, rows, request):
    texts = request.getfixturevalue(rows)
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    sets = []
    for _, text, _ in texts:
        words = words_of((text or "").lower() if (text or "").isascii() else (text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [row[0] for row in texts]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g]) for i, s, g in zip(ids, sets, group)), key=repr)
    assert sorted(map(tuple, link_similar_documents(docs).collect()), key=repr) == want


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_text_matches_every_string(docs, texts, keep_first):
    rows = sorted({(i if i is not None else -1, t or "") for i, t, _ in texts})
    data = [text.encode() for _, text in rows]
    seen: dict[bytes, list] = {}
    for k, own in enumerate(data):
        for at in range(len(own) - 199):
            seen.setdefault(own[at:at + 200], []).append((k, at))
    copies = {(i if i is not None else -1, t or "") for i, t, _ in texts[:1]}  # the one repeated row
    want = {}
    for k, own in enumerate(data):
        gone = bytearray(len(own))
        for at in range(len(own) - 199):
            places = seen[own[at:at + 200]]
            again = len(places) > 1 or rows[k] in copies
            if again and not (keep_first and places[0] == (k, at)):
                gone[at:at + 200] = b"\1" * 200
        want[rows[k]] = bytes(x for x, y in zip(own, gone) if not y)
    found = find_repeated_text(docs, keep_first=keep_first)
    assert found.columns == [*docs.columns, "repeated"]
    got = found.withColumn("kept", without_spans(F.col("text"), F.col("repeated"))).collect()
    assert len(got) == len(texts)
    assert {(-1 if r.doc_id is None else r.doc_id, r.text or ""): bytes(r.kept) for r in got} == want


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc\0"])
def test_previous_factors_match_comparing_all_positions(letters):
    rng, length = random.Random(7), 20
    for size in (20, 21, 90, 150):
        data = bytes(rng.choices(letters, k=size))
        levels = _prefix_ranks(np.frombuffer(data, np.uint8), length)
        starts = np.arange(size - length + 1)
        order = starts[np.lexsort((starts, levels[-1][1][starts]))]
        same = lambda x, y: next((k for k in range(length) if data[x + k] != data[y + k]), length)
        for at, longest, source in zip(order.tolist(), *map(np.ndarray.tolist, _previous_factors(order, levels))):
            assert longest == max((same(at, other) for other in range(at)), default=0)
            assert source < at and longest == (same(at, source) if source >= 0 else 0)


def test_rules_count_words_and_judge_hosts(docs):
    for row in apply_quality_rules(docs.withColumn("copy", F.col("text"))).collect():
        words = words_of(row.copy)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [("bad", "short")] * 95 + [("bad", good)] * 5 + [("good", good)] * 100 + [("small", "short"), ("small", good)]
    kept = apply_quality_rules(spark.createDataFrame(rows, "source string, text string")).groupBy("source").agg(
        F.sum(F.col("kept").cast("int")).alias("n")).collect()
    assert {r.source: r.n for r in kept} == {"bad": 0, "good": 100, "small": 1}


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(5)
    make = {1: lambda: " ".join(rng.choices(["river", "stone", "under", "light", "carry"], k=40)),
            0: lambda: " ".join(rng.choices(["$$$", "BUY!!", "CLICK", "%%%"], k=40))}
    rows = [(make[k % 2](), k % 2) for k in range(200)]
    model = train_quality_model(spark.createDataFrame(rows, "text string, quality int"))
    test = [(make[k % 2](), k % 2) for k in range(40)] + [(None, None), ("", None)]
    scored = score_quality(spark.createDataFrame(test, "text string, quality int"), model).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored if r.quality is not None)
    assert all(0 <= r.score <= 1 for r in scored)


def test_personal_data_rules_and_redaction(spark):
    # Invented addresses and numbers; the card number is a public test number.
    text = "é a.b@x-y.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 not 4111 1111 1111 1112; +49 (30) 123-4567."
    spans = [(k, text[a:b]) for k, a, b in rule_spans(text)[0]]
    assert spans == [("email", "a.b@x-y.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (30) 123-4567")]
    rows = find_personal_data(spark.createDataFrame([(text,), (None,), ("",)], "text string"), None).collect()
    assert [len(r.spans) for r in rows] == [4, 0, 0]
    assert redact_personal_data(text, rows[0].spans).startswith("é <email>, <ip> or 10.0.0.256; <card> not 4111")


def test_tagger_finds_forms_without_a_rule(spark):
    # Invented names, hosts and numbers.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(4, 12)))
    rows = [(f"{prose()} {word()}.{word()}@{word()}.com {prose()} {rng.randint(1, 99999)} {prose()} "
             f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)} {prose()}",) for _ in range(600)]
    tagger = train_personal_data_tagger(spark.createDataFrame(rows, "text string"))
    texts = ["please write to anna (at) example dot com about it", "the office has (030) 555-1234 as its number",
             "we met at home and the dot was red"]
    found = find_personal_data(spark.createDataFrame([(x,) for x in texts], "text string"), tagger).collect()
    got = {r.text: [(x.kind, r.text[x.start:x.stop]) for x in r.spans] for r in found}
    assert [got[x] for x in texts] == [[("email", "anna (at) example dot com")], [("phone", "(030) 555-1234")], []]


def test_one_row_stays_of_each_group(spark):
    text = "one text of more than five words that is here several times"
    rows = [(1, text), (1, text), (None, text), (2, text), (2, "another text with the id of a copy"), (None, "alone without an id")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[4:]], key=str)


def test_packer_places_every_token_once():
    rng = np.random.default_rng(1)
    packer, docs = SequencePacker(64, 7), [np.arange(rng.integers(1, 200), dtype="<u4") for _ in range(300)]
    pieces = [piece for k, ids in enumerate(docs) for piece in packer.add(k, ids)] + list(packer.finish())
    back = {k: b"" for k in range(300)}
    fill: dict[int, int] = {}
    for doc, start, length, ids, total, sequence, offset in pieces:
        assert (start, total, offset) == (len(back[doc]) // 4, len(docs[doc]), fill.get(sequence, 0)) or start
        back[doc] += ids if start == len(back[doc]) // 4 else b""
        fill[sequence] = fill.get(sequence, 0) + length
    assert sum(fill.values()) == sum(map(len, docs)) and max(fill.values()) == 64
    assert sum(size < 64 for size in fill.values()) <= 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert link_similar_documents(empty).count() == 0
    assert find_repeated_text(empty).count() == 0
    assert apply_quality_rules(empty).count() == 0
