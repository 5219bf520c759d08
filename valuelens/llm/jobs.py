"""Jobs over the ``documents`` table: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import (byte_repeats, contamination, lines, packing, quality, scoring, sharding,
                           shingle_join, token_files, word_repeats)
from valuelens.session import new_run_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, root), _tokenizer("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard among eight equal ones, and among nine should one be added."""
    docs = _documents(spark, root).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return (sharding.assign_shards(docs, "doc_id", [1.0] * 8, [1.0] * 9)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return quality.judge(_documents(spark, root).select("doc_id", "text", "lang")).select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of passages that an earlier one already has."""
    return lines.drop_repeated_lines(_documents(spark, root).select("doc_id", "text"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return what those files hold of each."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's share in passages of the ``benchmark`` table."""
    found = contamination.find_benchmark(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in 13-word windows that an earlier one has, and a hash of the rest."""
    return word_repeats.drop_repeated_words(_documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in 50-byte strings that an earlier one has, and a hash of the rest."""
    return byte_repeats.drop_repeated_bytes(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; every seventh, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _documents(spark, root).select("doc_id", "text", (~held_out).alias("train"))
    return scoring.score_documents(docs, _tokenizer("piece_bpe_32k.model")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates: 85 percent of four-word shingles in common."""
    return shingle_join.near_duplicates(_documents(spark, root), size=4, percent=85)
