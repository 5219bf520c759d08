"""Removal of repeated passages of lines, judged on overlapping windows.

A window has three lines, or fewer if those are long enough to be a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _windows(lines: Column, size: int, words: int) -> Column:
    """Each run of neighbouring lines that hold a word: a hash pair, first and last line number.

    Runs have ``size`` lines, or fewer with at least ``words`` words.
    """
    full = F.filter(F.transform(lines, lambda x, i: F.struct(
        F.trim(x).alias("line"), i.alias("i"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))),
        lambda x: x["words"] > 0)

    def window(f: Column, k: Column, n: int) -> Column:
        run = [F.get(f, k + j) for j in range(n)]
        text = [x["line"] for x in run]
        enough = run[-1].isNotNull()
        if n < size:
            enough &= sum((x["words"] for x in run), F.lit(0)) >= words
        return F.when(enough, F.struct(F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"),
                                       run[0]["i"].alias("start"), run[-1]["i"].alias("end")))

    return F.transform(F.array(full), lambda f: F.filter(F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(f) - 1, F.lit(0))),
        lambda k: F.array(*[window(f, k, n) for n in range(1, size + 1)]))), lambda w: w.isNotNull()))[0]


def repeated_lines(docs: DataFrame, size: int = 3, key: str = "doc_id",
                   text: str = "text", words: int = 50) -> DataFrame:
    """Per document (``_key``), the numbers (from 0) of lines that later occurrences cover (``_lines``).

    A window's first occurrence, in the order of key and position, stays.
    Windows have ``size`` lines, or fewer that hold at least ``words`` words.
    Lines without a word are passed over; spaces around a line don't count. Keys
    must be unique and not null.
    """
    windows = docs.select(F.col(key).alias("_key"),
                          F.inline(_windows(_text_lines(F.col(text)), size, words)))
    first = (windows.groupBy("a", "b")
             .agg(F.min(F.struct("_key", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("a", "b", "first"))
    later = windows.join(first, ["a", "b"]).where(F.struct("_key", "start") != F.col("first"))
    return (later.select("_key", F.explode(F.sequence("start", "end")).alias("line"))
            .groupBy("_key").agg(F.collect_set("line").alias("_lines")))


def drop_repeated_lines(docs: DataFrame, size: int = 3, key: str = "doc_id",
                        text: str = "text", words: int = 50) -> DataFrame:
    """Documents without the lines of passages that occurred before; adds ``removed_lines``.

    All rows and other columns stay, whatever their names (but ``removed_lines`` is
    replaced); a text of which nothing is left is empty, and a text without
    repeated passages is unchanged, null included.
    """
    found = repeated_lines(docs, size, key, text, words)

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    doc = F.col("doc")
    kept = F.transform(F.array(F.split(doc[text], "\n")), without)[0]
    left = F.when(F.col("_lines").isNull(), doc[text]).otherwise(kept)
    return (docs.select(F.struct(*docs.columns).alias("doc")).join(found, doc[key] == F.col("_key"), "left")
            .select(*[(left if c == text else doc[c]).alias(c) for c in docs.columns if c != "removed_lines"],
                    F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines")))
