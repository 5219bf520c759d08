"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.staging import stage_numbered


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The shard of a key: each shard draws a score from the key, and the highest wins.

    A shard wins in proportion to its weight. A shard's score depends on the
    key and the shard alone, so one more shard takes keys only into itself, and
    a removed one gives up only its own. Ties go to the lower shard. All null
    keys share one shard. Weights must be positive and finite.
    """
    if not weights or not all(0 < w < math.inf for w in weights):
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key)), 11)
        uniform = (draw + F.lit(0.5)) * F.lit(2.0 ** -53)
        scores.append(F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"),
                               F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def assign_shards(docs: DataFrame, key: str, weights: Sequence[float],
                  grown: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (numbered from 0 without gaps in each shard) to every row.

    ``grown`` adds ``grown_shard``, the shard under those weights, to plan a
    change of shards. Repeated rows share a shard and take a slot each.
    """
    rows = docs.withColumn("shard", rendezvous_shard(key, weights))
    if grown:
        rows = rows.withColumn("grown_shard", rendezvous_shard(key, grown))
    return stage_numbered(rows, "shard", [key], "slot", "shards")
