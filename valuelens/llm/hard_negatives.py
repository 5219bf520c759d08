"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are kept by dimension. An anchor reads the dimensions in the order of its
own largest components; after each few, the least and most that the remaining
ones can add rule out vectors, and only those left are scored to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.staging import stage

#: Dimensions read between two looks at what can be ruled out.
_STRIDE = 8
#: Every task holds one part of the vectors: at most so many, or fewer so that there are enough tasks.
_PART_ROWS, _LEAST_PARTS = 1 << 17, 64
_whole = np.frompyfunc(int, 1, 1)


def _by_dimension(vectors: pa.Array, scale: int, size: int | None = None) -> np.ndarray:
    """Whole-number components, one row per dimension; missing ones are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    size = size or int(lengths.max(initial=0))
    if (lengths == size).all():
        return np.ascontiguousarray(flat.reshape(-1, size).T)
    out = np.zeros((max(size, int(lengths.max(initial=0))), len(lengths)))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), rows] = flat
    return out[:size]


class _Part:
    """One part of all vectors, stored by dimension, with each dimension's least and greatest value."""

    def __init__(self, batches: list[pa.RecordBatch], scale: int):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        self.values = _by_dimension(pa.concat_arrays(rows["vector"].chunks), scale)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, query: np.ndarray, among: np.ndarray, rule_out: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the vectors ``among`` that ``rule_out`` leaves.

        It gets the least and greatest score that each vector can still reach.
        """
        values, least, most = self.values, self.least, self.most
        largest = max(np.abs(least).max(initial=0), np.abs(most).max(initial=0)) * np.abs(query).max(initial=0)
        if largest * len(query) >= 2 ** 53:  # beyond what floating point holds exactly
            query, values, least, most = map(_whole, (query, values, least, most))
        order = np.argsort(-np.abs(query), kind="stable")
        ends = query[order] * least[order], query[order] * most[order]
        rest = [np.append(np.cumsum(f(*ends)[::-1])[::-1], 0) for f in (np.minimum, np.maximum)]
        left, score = np.flatnonzero(among), 0
        for at in range(0, len(order), _STRIDE):
            some = order[at:at + _STRIDE]
            score = score + query[some] @ values[np.ix_(some, left)]
            low, high = (r[min(at + _STRIDE, len(order))] for r in rest)
            stays = ~rule_out(score + low, score + high)
            left, score = left[stays], score[stays]
        return left, score

    def first(self, left: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, best first, ties by the smaller id."""
        ids, score = self.ids[left], score.astype(np.int64) if len(left) else np.zeros(0, np.int64)
        order = np.lexsort((ids, -score))
        return ids[order], score[order]


def _positives(part: _Part, anchor: int, label: int, query: np.ndarray, top: int, limits: list) -> Iterator[tuple]:
    def rule_out(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(low) <= top:
            return np.zeros(len(low), bool)
        return high < np.partition(low, -top)[-top]

    ids, scores = part.first(*part.scan(query, (part.labels == label) & (part.ids != anchor), rule_out))
    for other, score in zip(ids[:top], scores[:top]):
        yield anchor, score, other, score


def _negatives(part: _Part, anchor: int, label: int, query: np.ndarray, top: int, limits: list,
               percent: int) -> Iterator[tuple]:
    windows = [(low, high) for high in limits if (low := -(-high * percent // 100)) <= high]
    if not windows:
        return
    lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
    ids, scores = part.first(*part.scan(query, part.labels != label,
                                        lambda low, high: (high < lowest) | (low > highest)))
    for low, high in windows:
        at, to = np.searchsorted(-scores, [-high, -low + 1])
        for other, score in zip(ids[at:min(to, at + top)], scores[at:to]):
            yield anchor, high, other, score


def _search(vectors: DataFrame, asked: DataFrame, parts: int, scale: int, top: int, find: Callable) -> DataFrame:
    """Put every anchor of ``asked`` to every part of ``vectors``: anchor, limit, other vector and score.

    A task reads its part first and then one anchor after the other, so it never
    holds more than a part, however many anchors there are.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    rows = (vectors.select(part.alias("part"), F.lit(False).alias("asks"), "vec_id", "label", "vector",
                           F.lit(None).cast("array<long>").alias("limits"))
            .unionByName(asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                      F.lit(True).alias("asks"), "vec_id", "label", "vector", "limits")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            run = batch["part"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(run)]
            for at, to in zip(cuts, cuts[1:]):
                rows, now, asks = batch.slice(at, to - at), run[at] // 2, run[at] % 2
                if now != number:
                    number, waiting, held = now, [], None
                if not asks:
                    waiting.append(rows)
                    continue
                if held is None and waiting:
                    held, waiting = _Part(waiting, scale), []
                if held is None:
                    continue
                queries = _by_dimension(rows["vector"], scale, len(held.values)).T
                limits = rows["limits"].to_pylist()
                found = [x for i, (anchor, label) in enumerate(zip(rows["vec_id"].to_pylist(), rows["label"].to_pylist()))
                         for x in find(held, anchor, label, queries[i], top, limits[i])]
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns],
                                                 ["anchor_id", "limit", "other_id", "score"])

    return (rows.repartition(parts, "part").sortWithinPartitions("part", "asks")
            .mapInArrow(answer, "anchor_id long, limit long, other_id long, score long"))


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, top: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels just below.

    ``vectors`` has ``vec_id`` (unique), ``label`` and an array of numbers; ``anchors``
    says which rows ask. A score is the inner product of components times ``scale``,
    rounded down, so that equal scores are equal on every machine; it must fit into 64
    bits. Higher scores come first, ties by ``vec_id``. Positives share the anchor's
    label; negatives have another one and a score from ``percent`` percent of the
    positive's up to it, so a negative score has none.

    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part; components that a shorter vector lacks count 0. Every anchor meets
    all vectors: the work grows with their product.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).alias("vector"),
                            anchors.alias("asks")).where(
        "vec_id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    base, asking = usable.drop("asks"), usable.where("asks").drop("asks")
    parts = max(_LEAST_PARTS, -(-usable.count() // _PART_ROWS))

    near = _search(base, asking.withColumn("limits", F.array().cast("array<long>")), parts, scale, positives, _positives)
    best = stage(_ranked(near, ["anchor_id"], "score", "other_id", positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    below = _search(base, asking.join(limits, "vec_id"), parts, scale, negatives, partial(_negatives, percent=percent))
    pairs = best.join(below.withColumnRenamed("limit", "positive_score"), ["anchor_id", "positive_score"])
    return _ranked(pairs, ["anchor_id", "positive_id"], "score", "other_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
