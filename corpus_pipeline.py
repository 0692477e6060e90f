"""Turns a table of raw documents into token ids for training, stage by stage.

Every stage takes all documents that the one before it kept.  Results are written
between stages, so a stage that fails is the only one to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import bpe, decontamination, lines, near_duplicates, tables, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learning from the folder's ``labels``."""
    grammar = toxicity.learn(docs, tables.load(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, grammar, F.col("text")) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first copy of lines that ten or more documents share.

    Documents that consisted of such copies alone are dropped.
    """
    kept = lines.drop_shared_lines(docs, keep_first=True)
    kept = kept.where("n_dropped = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the folder's ``benchmark`` items."""
    leaks = decontamination.contamination(docs, tables.load(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the text that they decode to."""
    return bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), tables.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
