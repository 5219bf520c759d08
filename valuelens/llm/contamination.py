"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item counts as present where a window of its words occurs word for
word. To hold a window, a text must hold its rarest word, so only that word, the
window's prefix in the order of rarity, is looked up. Its place in the window
then fixes where the window would start; candidates that would leave the text
are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.text import NOT_ALNUM, Texts, covered, hash_words, split_words

_PAIRS = 1 << 22


@dataclass
class ItemIndex:
    """Windows of benchmark items, reached by the hash of their rarest word."""

    words: np.ndarray  # word hashes of all items behind each other
    first: np.ndarray  # per window: its first word
    length: np.ndarray
    item: np.ndarray
    offset: np.ndarray  # per window: the rarest word's place in it
    keys: np.ndarray  # distinct rarest words, ascending
    bounds: np.ndarray  # windows of each key; windows are ordered by key
    filter: np.ndarray  # which leading 16 bits occur among the keys

    @classmethod
    def build(cls, texts: Texts, size: int) -> ItemIndex:
        found = split_words(texts, NOT_ALNUM)
        words = hash_words(texts, found)
        _, code, count = np.unique(words, return_inverse=True, return_counts=True)
        counts = found.counts
        windows = np.where(counts > size, counts - size + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(counts)), windows)
        first = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        length = np.minimum(counts[item], size)
        rarity = np.lexsort((words, count[code])).argsort()  # one total order of all word places
        rank = np.append(rarity, len(words))
        place = np.minimum(first[:, None] + np.arange(size), len(words))
        offset = np.where(np.arange(size) < length[:, None], rank[place], len(words)).argmin(axis=1) \
            if len(item) else np.zeros(0, np.int64)
        key = words[first + offset] if len(item) else np.zeros(0, np.uint64)
        order = np.argsort(key, kind="stable")
        keys, at = np.unique(key[order], return_index=True)
        leading = np.zeros(1 << 16, dtype=bool)
        leading[keys >> np.uint64(48)] = True
        return cls(words, first[order], length[order], item[order], offset[order], keys,
                   np.append(at, len(order)), leading)

    def find(self, words: np.ndarray, text_first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur among ``words``, and the word each occurrence starts at."""
        at = np.flatnonzero(self.filter[words >> np.uint64(48)])
        key = np.searchsorted(self.keys, words[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == words[at] if len(self.keys) else at < 0
        at, key = at[same], key[same]
        number = self.bounds[key + 1] - self.bounds[key]
        total, out = np.concatenate([[0], np.cumsum(number)]), []
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + _PAIRS, "right")) - 1)
            n = number[begin:end]
            window = np.repeat(self.bounds[key[begin:end]] - total[begin:end] + total[begin], n) + np.arange(n.sum())
            place = np.repeat(at[begin:end], n)
            start, text = place - self.offset[window], owner[place]
            fits = (start >= text_first[text]) & (start + self.length[window] <= text_first[text + 1])
            window, start, j = window[fits], start[fits], 0
            while len(window) and j < self.length.max():
                step = np.minimum(j, self.length[window] - 1)
                same = words[start + step] == self.words[self.first[window] + step]
                window, start, j = window[same], start[same], j + 1
            out.append((window, start))
            begin = end
        if not out:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*out)))


def _search(docs: DataFrame, items: list[str], index: ItemIndex, size: int) -> DataFrame:
    """Per document: its words, the hit stretches and the items found."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((items, index))
    schema = "doc_id long, n_words long, starts array<long>, ends array<long>, items array<string>"

    def lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = shared.value
        names = pa.array(names, pa.string())
        for batch in batches:
            texts, n = Texts.of(batch.column(1), lower=True), len(batch)
            found = split_words(texts, NOT_ALNUM)
            owner = found.owner()
            window, start = known.find(hash_words(texts, found), found.first, owner)
            pair = np.unique(owner[start].astype(np.int64) * max(1, len(names)) + known.item[window])
            hit = covered(start, start + known.length[window], len(owner))
            edge = np.diff(owner, prepend=-1) != 0
            begins = np.flatnonzero(hit & (edge | ~np.roll(hit, 1)))
            ends = np.flatnonzero(hit & (np.roll(edge, -1) | ~np.roll(hit, -1))) + 1
            text = owner[begins]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(found.counts.astype(np.int64)),
                lists(text, n, pa.array(begins - found.first[text])),
                lists(text, n, pa.array(ends - found.first[text])),
                lists(pair // max(1, len(names)), n, names.take(pa.array(pair % max(1, len(names)))))],
                ["doc_id", "n_words", "starts", "ends", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _length_of_union(spans: Column) -> Column:
    """Number of positions in any of the half-open stretches."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["ends"] - F.greatest(s["starts"], a["to"]), F.lit(0))).alias("n"),
        F.greatest(a["to"], s["ends"]).alias("to")), lambda a: a["n"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                   most_bytes: int = 32 << 20) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words in benchmark passages), ``items`` (found items' ids, sorted).

    Words are runs of ASCII letters and digits and all other non-ASCII
    characters, with A-Z as a-z. An item's windows are its runs of ``size``
    words; an item with fewer words is one window, one without words or text
    is never found. Ids become strings, a null id an empty one. Every executor
    gets the items' index, so their text is measured first and, beyond
    ``most_bytes``, searched in several slices. Repeated documents give
    repeated rows; ``doc_id`` must be unique where there are several slices.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-max(total, 1) // most_bytes)
    found = None
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == number) if slices > 1 else items
        rows = part.toArrow()
        hits = _search(docs, rows["item"].to_pylist(), ItemIndex.build(Texts.of(rows["text"], lower=True), size), size)
        found = hits if found is None else found.unionAll(hits)
    if slices > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *[
            F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")])
    return found.select("doc_id", "n_words", _length_of_union(F.arrays_zip("starts", "ends")).alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Documents without any benchmark passage; ``doc_id`` must be unique. See ``find_benchmark``."""
    hit = find_benchmark(docs, benchmark, size).where("n_hit > 0").select(F.col("doc_id").alias("_hit"))
    return docs.join(hit, F.col("doc_id") == F.col("_hit"), "left_anti")
