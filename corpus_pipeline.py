"""Cleaning a document corpus for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``
and returns what it kept; ``run`` writes every stage's result as Parquet and
reads it again as the next stage's input, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jobs import QUALITY_THRESHOLD, quality_model, tokenizer_file
from encore.llm.ngram_join import link_similar_documents
from encore.llm.packing import pack_documents
from encore.llm.personal_data import find_personal_data, redact_personal_data, train_personal_data_tagger
from encore.llm.quality_classifier import score_quality
from encore.llm.repeated_text import find_repeated_text, without_spans
from encore.llm.scratch import materialise, unused_name
from encore.sources.inputs import read_table


# The replacement character, and one that no text for exchange may hold.
REPLACEMENT, MARK = "\ufffd", "\ufdd0"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    NULL and empty texts get the score of a text without words. Repeated rows are
    judged alike, and all columns pass through.
    """
    scored = score_quality(docs, quality_model(spark, data_dir), score_col="_score")
    return scored.where(F.col("_score") >= QUALITY_THRESHOLD).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of similar ones.

    Ids may repeat or be missing, so the rows are numbered first. Rows without
    words resemble nothing and stay. All columns pass through.
    """
    row = unused_name(docs, "_row")
    rows = materialise(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = link_similar_documents(rows, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    kept = (rows.select(row, "doc_id").join(groups, row).groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; the first copy stays.

    A document of which only white space is left goes; those without a cut stay as
    they are, NULL and empty ones included. All columns pass through.
    """
    found = find_repeated_text(docs)
    # A cut may fall inside a character; the damaged rest of it goes too. Replacement
    # characters of the text itself are set aside under a mark as long as they are.
    marked = F.replace(F.col("text"), F.lit(REPLACEMENT), F.lit(MARK))
    valid = F.make_valid_utf8(without_spans(marked, F.col("repeated")).cast("string"))
    kept = F.replace(F.replace(valid, F.lit(REPLACEMENT), F.lit("")), F.lit(MARK), F.lit(REPLACEMENT))
    text = F.when(F.size("repeated") > 0, kept).otherwise(F.col("text"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .where((F.size("repeated") == 0) | (F.trim("text") != "")).select(docs.columns))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind. NULL and empty texts and all columns pass through."""
    found = find_personal_data(docs, train_personal_data_tagger(docs))
    text = F.udf(redact_personal_data, "string")("text", "spans")
    clean = found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into training sequences; one row per piece.

    A NULL or empty text is a piece with the end mark only; repeated rows are packed
    as often as they occur.
    """
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
