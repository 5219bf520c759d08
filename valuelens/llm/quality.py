"""Quality rules: a table of thresholds compiled into one projection.

Every measure is an expression of built-in functions over one document's text,
so filtering needs no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent short words of prose, by language. Texts in other languages aren't judged by them.
STOP_WORDS = {
    "en": "the of and to in that is was for with",
    "fr": "le la les de des et en un une que",
    "de": "der die das und den von zu mit ist ein",
    "es": "el los las y del se por con para no",
}


class Rule(NamedTuple):
    """A measure, and the lowest and highest value a kept document may have; a null measure meets it."""

    measure: str
    least: float | None
    most: float | None


#: Rules of web-text filters in common use, with bounds that prose of any of the languages meets.
RULES = (
    Rule("n_words", 10, None),
    Rule("repeat_word_ratio", None, 0.2),
    Rule("mean_word_length", 2, 20),
    Rule("symbol_word_ratio", None, 0.1),
    Rule("duplicate_line_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.01, None),
)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.transform(F.array(value), then)[0]


def _window_hashes(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, by its position."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)])))


def _repeated_positions(hashes: Column) -> Column:
    """Ascending positions of the values that an array holds more than once."""
    paired = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(paired, lambda s: F.sort_array(F.transform(
        F.filter(F.transform(s, lambda x, k: F.struct(
            x["i"].alias("i"),
            (x["h"].eqNullSafe(F.get(s, k - 1)["h"])
             | x["h"].eqNullSafe(F.get(s, k + 1)["h"])).alias("again"))), lambda x: x["again"]),
        lambda x: x["i"])))


def _covered_words(positions: Column, size: int) -> Column:
    """How many words lie in the windows of ``size`` words at ascending positions."""
    return _let(positions, lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(size)), F.lit(size))),
        F.lit(0), lambda total, x: total + x))


def repeated_words(words: Column, size: int = 5) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the array."""
    return F.coalesce(_let(_window_hashes(words, size), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        _covered_words(_repeated_positions(h), size)).otherwise(0)), F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add the measures as one struct column ``measures``; a null text has no words.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line), ``n_repeat_words`` (see ``repeated_words``), ``n_stop_words`` (of the
    document's language; null without a list for it, or without that column).
    Ratios of texts without words are 0. The ratios of repeated lines and of stop
    words allow for one line or word, which settles nothing in a short text and
    ever less in a longer one.
    """
    lists = F.create_map(*[F.lit(x) for k, v in STOP_WORDS.items() for x in (k, v)])
    known = F.split(lists[F.col(language)] if language in docs.columns else F.lit(None).cast("string"), " ")
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        _let(known, lambda k: F.when(k.isNotNull(), F.size(F.filter(w, lambda x: F.array_contains(k, F.lower(x))))))
        .cast("long").alias("n_stop_words")))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long")

    def ratio(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    return docs.withColumn("measures", _let(
        F.struct(counts.alias("w"), line_counts.alias("l"), symbols.alias("s")),
        lambda m: F.struct(
            *[m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
            *[m["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
            m["s"].alias("n_symbols"),
            ratio(m["w"]["n_repeat_words"], m["w"]["n_words"]).alias("repeat_word_ratio"),
            ratio(m["w"]["word_chars"], m["w"]["n_words"]).alias("mean_word_length"),
            ratio(m["s"], m["w"]["n_words"]).alias("symbol_word_ratio"),
            ratio(F.greatest(m["l"]["n_dup_lines"] - 1, F.lit(0)), m["l"]["n_lines"] - 1).alias("duplicate_line_ratio"),
            ratio(m["w"]["n_stop_words"] + 1, m["w"]["n_words"]).alias("stop_word_ratio"))))


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """Whether a measured document meets every rule."""
    met = F.lit(True)
    for rule in rules:
        value = F.col("measures")[rule.measure]
        if rule.least is not None:
            met &= value.isNull() | (value >= rule.least)
        if rule.most is not None:
            met &= value.isNull() | (value <= rule.most)
    return met


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``measures`` and ``kept``, the verdict of all rules, to every document."""
    return measure(docs).withColumn("kept", passes(rules))
