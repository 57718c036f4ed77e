"""From raw documents to training sequences.

Poor texts go first, then all but one of each group of near duplicates, passages repeated across the
remaining documents, and documents with benchmark items in them.  What is left is packed into
sequences.  Each stage works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.decontamination import contained_items
from ticketlens.llm.near_duplicates import near_duplicate_groups
from ticketlens.llm.packing import packed_sequences
from ticketlens.llm.quality import THRESHOLD, learned_quality, quality_score
from ticketlens.llm.repeated_passages import without_repeated_passages
from ticketlens.llm.storage import saved, table
from ticketlens.llm.tokens import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled neighbours do not vote down."""
    model = learned_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; rows are numbered, so missing or repeated ids lose none."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share; untouched texts keep their line breaks."""
    cut = without_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contained_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in the training sequences."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
