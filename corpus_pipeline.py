"""Prepare a corpus of documents for training: filter, clean, remove copies and leaks, encode.

Every stage takes the documents that its predecessor kept. ``run`` writes each stage's rows
to the shared folder before the next one starts, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import bpe, leaks, line_templates, near_copies, toxicity
from cardmill.llm.queries import table, tokenizer_file
from cardmill.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that labelled examples do not mark as toxic."""
    examples = toxicity.learn(docs, table(spark, root, "labels"))
    return toxicity.score(docs, examples).where("toxicity < 0.5").select(*docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that recur across documents; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = near_copies.near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = leaks.find_leaks(docs, table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_recurring_lines),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("bpe", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
