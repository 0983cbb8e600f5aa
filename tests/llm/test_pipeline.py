"""The stages of the corpus pipeline, on made-up rows and on a small corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.ngram_join import link_similar_documents
from encore.llm.quality_rules import apply_quality_rules
from encore.llm.repeated_text import find_repeated_text

DOCUMENTS = "doc_id long, text string, n_chars long, note string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, None, f"note {i}") for i, text in enumerate(texts)], DOCUMENTS)


def test_passages_are_cut_without_touching_other_characters(spark):
    rnd = random.Random(2)
    passage = "é" + " ".join(str(rnd.random()) for _ in range(20)) + "ß"
    texts = [f"{passage} first", f"\ufffd ñ{passage}ñ \ufffd second", "\ufffd alone", None, ""]
    got = {r["doc_id"]: r for r in corpus_pipeline.remove_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert [got[i]["text"] for i in (0, 1, 2, 3, 4)] == [texts[0], "\ufffd ññ \ufffd second", *texts[2:]]
    assert got[1]["n_chars"] == len(got[1]["text"]) and got[1]["note"] == "note 1"


def test_personal_data_is_replaced(spark):
    texts = ["Write to jo@example.com today.", "Nothing here.", None] + ["plain words"] * 5
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.redact(spark, documents(spark, texts), "").collect()}
    assert "jo@example.com" not in got[0] and got[0].startswith("Write to ") and got[0].endswith(" today.")
    assert got[1] == texts[1] and got[2] is None


def test_columns_with_names_of_results_do_no_harm(spark):
    docs = documents(spark, ["one two three four five six", "one two three four five six", None]).withColumns(
        {c: F.lit("own") for c in ("n_words", "kept", "_id", "_key", "_row", "component", "source")})
    assert {r["n_words"] for r in apply_quality_rules(docs).collect()} == {6, 0}
    assert [r["component_id"] for r in link_similar_documents(docs).orderBy("doc_id").collect()] == [0, 0, 2]
    assert {r["_key"] for r in find_repeated_text(docs).collect()} == {"own"}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["_row"]) for r in kept] == [(0, "own"), (2, "own")]


def test_all_stages_in_a_row(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    whole = spark.read.parquet(f"{data_dir}/documents.parquet")
    good = corpus_pipeline.drop_low_quality(spark, whole, data_dir)
    assert good.columns == whole.columns and 0 < good.count() < whole.count()
    pieces = corpus_pipeline.run(spark, data_dir)
    kept = pieces.select("doc_id").distinct()
    assert kept.join(good, "doc_id", "left_anti").isEmpty() and 0 < kept.count() < good.count()
    gaps = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n <> all")
    assert gaps.isEmpty()
