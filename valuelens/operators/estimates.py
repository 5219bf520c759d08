"""Forecast vintages: live rows, forward earnings, and the current vintage.

A vintage is the quarter a forecast was made; its rows are target quarters
from the quarter before it up to about seven after. All windows here are
partitioned by ``(entity, vintage)``, whose size is bounded by the number of
targets per vintage, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.sources.tables import ESTIMATE_COLUMNS


def is_live(df: DataFrame) -> F.Column:
    """A forecast row with every field present whose target is not before its vintage."""
    present = F.lit(True)
    for c in ESTIMATE_COLUMNS:
        present = present & F.col(c).isNotNull()
    return present & (F.col("yr_qtr") >= F.col("vintage"))


def live_estimates(estimates: DataFrame) -> DataFrame:
    """Forecast rows usable by the reports: no null field, target >= vintage."""
    return estimates.select(*ESTIMATE_COLUMNS).where(is_live(estimates))


LIVE_ESTIMATES_SQL = """
SELECT * FROM estimate_vintages
WHERE entity IS NOT NULL AND vintage IS NOT NULL AND yr_qtr IS NOT NULL AND date IS NOT NULL
  AND op_eps IS NOT NULL AND rep_eps IS NOT NULL AND op_pe IS NOT NULL AND rep_pe IS NOT NULL
  AND op_eps_12m IS NOT NULL AND rep_eps_12m IS NOT NULL AND yr_qtr >= vintage
"""


def with_live_position(estimates: DataFrame) -> DataFrame:
    """Live rows with ``pos``, their 0-based position by target quarter within the vintage."""
    w = Window.partitionBy("entity", "vintage").orderBy("yr_qtr")
    return live_estimates(estimates).withColumn("pos", F.row_number().over(w) - 1)


def forward_eps(estimates: DataFrame) -> DataFrame:
    """Forward 12-month EPS of every vintage: the sum of its first four live targets.

    One row per distinct ``(entity, vintage)``, keyed as ``(entity, yr_qtr)``;
    ``fwd_*`` are null when the vintage has fewer than four live targets. One
    scan and one shuffle: live rows are numbered first within each vintage,
    and the aggregate reuses the window's partitioning.
    """
    live = is_live(estimates)
    w = Window.partitionBy("entity", "vintage").orderBy((~live).alias("_dead"), "yr_qtr")
    first4 = live & (F.row_number().over(w) <= 4)
    rows = estimates.select("entity", "vintage", "op_eps", "rep_eps", live.alias("live"),
                            first4.alias("first4"))
    out = rows.groupBy("entity", "vintage").agg(
        F.count(F.when(F.col("live"), 1)).alias("live_targets"),
        F.sum(F.when(F.col("first4"), F.col("op_eps"))).alias("op4"),
        F.sum(F.when(F.col("first4"), F.col("rep_eps"))).alias("rep4"))
    enough = F.col("live_targets") >= 4
    return out.select(
        "entity", F.col("vintage").alias("yr_qtr"), F.col("live_targets").cast("bigint"),
        F.when(enough, F.col("op4")).alias("fwd_op_eps"),
        F.when(enough, F.col("rep4")).alias("fwd_rep_eps"))


FORWARD_EPS_SQL = """
WITH live AS (
  SELECT *, row_number() OVER (PARTITION BY entity, vintage ORDER BY yr_qtr) - 1 AS pos
  FROM estimate_vintages
  WHERE entity IS NOT NULL AND vintage IS NOT NULL AND yr_qtr IS NOT NULL AND date IS NOT NULL
    AND op_eps IS NOT NULL AND rep_eps IS NOT NULL AND op_pe IS NOT NULL AND rep_pe IS NOT NULL
    AND op_eps_12m IS NOT NULL AND rep_eps_12m IS NOT NULL AND yr_qtr >= vintage),
agg AS (
  SELECT entity, vintage, count(*) AS n,
         sum(CASE WHEN pos < 4 THEN op_eps END) AS op4,
         sum(CASE WHEN pos < 4 THEN rep_eps END) AS rep4
  FROM live GROUP BY entity, vintage)
SELECT k.entity, k.vintage AS yr_qtr, coalesce(a.n, 0)::BIGINT AS live_targets,
       CASE WHEN coalesce(a.n, 0) >= 4 THEN a.op4 END AS fwd_op_eps,
       CASE WHEN coalesce(a.n, 0) >= 4 THEN a.rep4 END AS fwd_rep_eps
FROM (SELECT DISTINCT entity, vintage FROM estimate_vintages) k
LEFT JOIN agg a USING (entity, vintage)
"""


def current_vintage(ledger: DataFrame) -> DataFrame:
    """Per entity, the newest used workbook by ``(file_date, file)``: file, date and quarter.

    A plain aggregate (max of a struct), so it combines map-side and a hot
    entity never gathers its rows in one task.
    """
    best = F.max(F.struct("file_date", "file", "yr_qtr"))
    return (ledger.where(F.col("used"))
                  .groupBy("entity").agg(best.alias("b"))
                  .select("entity", "b.file", "b.file_date", "b.yr_qtr"))


CURRENT_VINTAGE_SQL = """
SELECT entity, arg_max(file, (file_date, file)) AS file,
       max(file_date) AS file_date, arg_max(yr_qtr, (file_date, file)) AS yr_qtr
FROM ledger_entries WHERE used GROUP BY entity
"""


def current_live_targets(estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Live rows (with ``pos``) of each entity's current vintage."""
    cur = current_vintage(ledger).select("entity", F.col("yr_qtr").alias("vintage"))
    return with_live_position(estimates.join(cur, ["entity", "vintage"], "left_semi"))
