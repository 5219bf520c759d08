"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, root) and works on all that the one before it
kept. All but the last return the columns of ``documents``; the last returns the
places of all token pieces in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import contamination, lines, packing, quality, shingle_join
from valuelens.llm.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that meet all quality rules."""
    return quality.judge(docs).where("kept").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of lines that an earlier one has; those left empty go."""
    left = lines.drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return contamination.drop_contaminated(docs, benchmark).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, work in STAGES:
        docs = stage(work(spark, docs, root), name.replace(" ", "-"))
    return docs
