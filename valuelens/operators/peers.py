"""Indexes whose price returns move together, to judge how well a set of indexes diversifies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import quarter_index

#: Returns whose spread is below this share of the price ratio differ by rounding only.
_ROUNDING = 1e-12

#: DuckDB SQL over ``quarterly_history`` for the five closest peers of every index.
INDEX_PEERS_SQL = """
WITH p AS (SELECT entity, CAST(left(yr_qtr, 4) AS INT) * 4 + CAST(right(yr_qtr, 1) AS INT) AS q, price FROM quarterly_history),
r AS (SELECT a.entity, a.q, a.price / b.price - 1 AS r FROM p a JOIN p b ON b.entity = a.entity AND b.q = a.q - 1
      WHERE a.price IS NOT NULL AND b.price <> 0),
c AS (SELECT a.entity, b.entity AS peer, corr(a.r, b.r) AS corr, count(*) AS quarters
      FROM r a JOIN r b ON a.q = b.q AND a.entity <> b.entity GROUP BY ALL
      HAVING count(*) >= 20 AND max(a.r) - min(a.r) > 1e-12 * (1 + max(a.r)) AND max(b.r) - min(b.r) > 1e-12 * (1 + max(b.r)))
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY round(corr, 9) DESC, peer) AS INT) AS rank, peer, corr, quarters
FROM c QUALIFY rank <= 5
"""


def pair_correlations(rows: np.ndarray, others: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, its correlation with every other series and the columns that both have.

    Not a number stands for a missing value, and for the correlation of a pair with fewer than
    ``least`` common columns or with a series that is flat over them.
    """
    known = ~np.isnan(others)
    for row in rows:
        both = known & ~np.isnan(row)
        count = both.sum(axis=1)
        flat, off = np.zeros(len(others), bool), []
        for values in (np.broadcast_to(row, others.shape), others):
            top = np.where(both, values, -np.inf).max(axis=1, initial=-np.inf)
            bottom = np.where(both, values, np.inf).min(axis=1, initial=np.inf)
            flat |= ~(top - bottom > _ROUNDING * (1 + np.abs(top)))
            mean = np.where(both, values, 0.0).sum(axis=1) / np.maximum(count, 1)
            off.append(np.where(both, values - mean[:, None], 0.0))
        x, y = off
        unknown = flat | (count < least)
        spread = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        yield np.where(unknown, np.nan, (x * y).sum(axis=1) / np.where(unknown, 1.0, spread)), count


def index_peers(history: DataFrame, most: int = 5, least: int = 20, block: int = 256) -> DataFrame:
    """The ``most`` other indexes whose quarterly price returns correlate best with each index's own.

    A return needs the price of the calendar quarter before. Pairs with fewer than ``least``
    common quarters, or with a flat series over them, don't count. Ties (to nine decimals) go to
    the peer that sorts first.

    Every pair is compared: indexes are dealt into blocks of about ``block``, and a task takes two
    blocks. It hands on no more than the best ``most`` of each index, so the ranking that
    follows shuffles few rows.
    """
    before = F.max("price").over(Window.partitionBy("entity").orderBy("quarter").rangeBetween(-1, -1))
    series = (history.select("entity", "price", quarter_index("yr_qtr").alias("quarter"))
              .select("entity", "quarter", (F.try_divide("price", before) - 1).alias("change")).where("change is not null")
              .groupBy("entity").agg(F.collect_list("quarter").alias("quarters"), F.collect_list("change").alias("changes")))
    blocks = max(1, -(-history.select("entity").distinct().count() // block))
    own, other = F.pmod(F.xxhash64("entity"), F.lit(blocks)).cast("int"), F.col("other")
    dealt = (series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("entity", "quarters", "changes", "own", F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("entity", ignore_index=True)
        start = min(q.min() for q in pdf["quarters"])
        values = np.full((len(pdf), max(q.max() for q in pdf["quarters"]) - start + 1), np.nan)
        for i, (quarters, changes) in enumerate(zip(pdf["quarters"], pdf["changes"])):
            values[i, quarters - start] = changes
        names, own = pdf["entity"].to_numpy(), pdf["own"].to_numpy()
        low, high = (np.flatnonzero(own == pdf[c].iloc[0]) for c in ("low", "high"))
        found = []
        for mine, theirs in ((low, high), (high, low))[:1 if pdf["low"].iloc[0] == pdf["high"].iloc[0] else 2]:
            for i, (corr, count) in zip(mine, pair_correlations(values[mine], values[theirs], least)):
                corr[theirs == i] = np.nan
                # Names are sorted and the sort is stable, so ties keep the order of names.
                best = np.argsort(-np.round(corr, 9), kind="stable")[:most]
                found += [(names[i], names[theirs[j]], corr[j], count[j]) for j in best if not np.isnan(corr[j])]
        return pd.DataFrame(found, columns=["entity", "peer", "corr", "quarters"])

    pairs = dealt.groupBy("low", "high").applyInPandas(compare, "entity string, peer string, corr double, quarters long")
    rank = F.row_number().over(Window.partitionBy("entity").orderBy(F.desc(F.round("corr", 9)), "peer"))
    return pairs.select("entity", rank.alias("rank"), "peer", "corr", "quarters").where(F.col("rank") <= most)
