"""The operators of this package applied to the tables of a data folder.

Each job is a function of ``(spark, data_dir)``. The folder holds
``documents`` (doc_id, text, lang, source), ``labels``, ``embeddings``,
``pages`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.chat_format import format_conversations, learned_text, read_turns
from encore.llm.conversation_repair import edit_costs, repair_conversations
from encore.llm.conversation_trie import build_trie, conversation_paths, node_of
from encore.llm.embedding_dedup import link_near_duplicates
from encore.llm.language_id import identify_language, train_language_model
from encore.llm.ngram_join import link_similar_documents
from encore.llm.packing import pack_documents
from encore.llm.page_text import extract_main_text
from encore.llm.personal_data import KINDS, find_personal_data, train_personal_data_tagger
from encore.llm.quality_classifier import QualityModel, score_quality, train_quality_model
from encore.llm.quality_rules import apply_quality_rules
from encore.llm.repeated_text import find_repeated_text, without_spans
from encore.llm.sampled_segmentation import decode_ids, sample_segmentations
from encore.llm.scratch import materialise
from encore.sources.inputs import read_table

# A document scoring at least this much counts as good.
QUALITY_THRESHOLD = 0.3


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The quality classifier, fitted on the labelled documents not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_quality_model(documents.join(labels, "doc_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return link_similar_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, held-out ones marked."""
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           quality_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into training sequences, by piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes in 200-byte strings that occur elsewhere.

    All copies count, the first included; the digest is of what is left.
    """
    found = find_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_first=False)
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("repeated").cast("long").alias("n_spans"),
                        F.sha2(without_spans(F.col("text"), F.col("repeated")), 256).alias("kept_sha256"))


def _written(spans: str):
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def _number_of_kind(spans: str, kind: str):
    return F.size(F.filter(spans, lambda x: x["kind"] == kind))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of rule spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_personal_data_tagger(documents)).drop("text")
    counts = [_number_of_kind("rule_spans", kind).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("rule_spans"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based quality counts and verdicts, with each source judged as a host."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "source", "host_failure_rate")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result."""
    text = learned_text(F.col("formatted"), F.col("loss_spans"))
    turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    read = format_conversations(conversations).withColumns({"turns": read_turns(F.col("formatted")), "learned": text})
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, a third of them kept out of training by id."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    apart = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = train_language_model(documents.where(~apart))
    return identify_language(documents.drop("lang"), model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of all ``conversations``, each with a digest of the
    ids of those that end there."""
    paths = materialise(conversation_paths(turns, conversations), "conversation_paths")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    ends = paths.groupBy(node_of(F.col("path")).alias("node")).agg(F.sha2(F.array_join(ids, ","), 256).alias("ends"))
    return build_trie(paths).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of each conversation.

    ``conversations`` holds every ``conv_id`` to report, also those without a row in
    ``turns``. ``gaps`` counts the turn numbers missing between the first and the last.
    """
    def fault(name: str) -> Column:
        return F.size(F.filter("turns", lambda x: x["fault"] == name))

    initials = F.transform("turns", lambda x: F.substring(x["role"], 1, 1))
    numbers = F.array_compact(F.array_distinct(F.transform("turns", lambda x: x["turn"])))
    said = F.array_join(F.transform("repaired", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    part = F.struct("part", initials.alias("initials"), "edits", (F.size("repaired") > 0).alias("any"), said.alias("said"))
    whole = repair_conversations(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        (F.max(F.array_max(numbers)) - F.min(F.array_min(numbers)) + 1 - F.sum(F.size(numbers))).alias("gaps"),
        *[F.sum(fault(name)).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sum(edit_costs(F.col("turns"), F.col("edits"))).alias("cost"))
    roles = F.flatten(F.transform("parts", lambda x: x["initials"]))
    pairs = F.transform(roles, lambda role, i: F.when(i > 0, F.concat(F.get(F.col("roles"), i - 1), role)))
    text = F.array_join(F.transform(F.filter("parts", lambda x: x["any"]), lambda x: x["said"]), "\n")
    digests = whole.withColumn("roles", roles).select(
        F.col("conv_id").alias("_id"), "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).alias("illegal"), "cost",
        F.array_join(F.transform("parts", lambda x: x["edits"]), "").alias("audit"),
        F.sha2(text, 256).alias("repaired_sha256"))
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (conversations.select("conv_id").distinct()
            .join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def sampled_document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled segmentations of every document, for training with subword noise.

    Each is decoded again: ``restored`` tells whether that gave the document's
    text, and ``decoded_sha256`` is the digest of what it gave.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, data_dir, "documents").withColumn("sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    decoded = decode_ids(sample_segmentations(documents, model, ["doc_id", "sha256"]), model)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id", "sample", "ids", "log_probability", "inclusion", "decoded_sha256",
        (F.col("decoded_sha256") == F.col("sha256")).alias("restored"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page with its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
