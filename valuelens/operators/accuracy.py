"""Forecast accuracy over the stored vintages: revisions and errors.

Every target quarter is forecast by several vintages; a revision is the change
of the 12-month EPS forecast from one vintage to the next, and an error is a
forecast less the actual once the target quarter is settled. Windows are
partitioned by ``(entity, target quarter)``: a handful of vintages each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import quarter_index
from valuelens.operators.estimates import live_estimates


def estimate_revisions(estimates: DataFrame) -> DataFrame:
    """Per entity, target quarter and vintage: the 12-month EPS forecasts and their change
    from the previous vintage that forecast the same target (null for the first)."""
    rows = estimates.select("entity", "yr_qtr", "vintage", "op_eps_12m", "rep_eps_12m")
    w = Window.partitionBy("entity", "yr_qtr").orderBy("vintage")
    return rows.select(
        "entity", "yr_qtr", "vintage", F.lag("vintage").over(w).alias("prev_vintage"),
        "op_eps_12m", (F.col("op_eps_12m") - F.lag("op_eps_12m").over(w)).alias("op_revision"),
        "rep_eps_12m", (F.col("rep_eps_12m") - F.lag("rep_eps_12m").over(w)).alias("rep_revision"))


ESTIMATE_REVISIONS_SQL = """
SELECT entity, yr_qtr, vintage, lag(vintage) OVER w AS prev_vintage,
       op_eps_12m, op_eps_12m - lag(op_eps_12m) OVER w AS op_revision,
       rep_eps_12m, rep_eps_12m - lag(rep_eps_12m) OVER w AS rep_revision
FROM estimate_vintages WINDOW w AS (PARTITION BY entity, yr_qtr ORDER BY vintage)
"""


def forecast_error(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per live forecast of a settled target quarter: horizon in quarters, forecast,
    actual and error of the 12-month EPS, operating and reported, and the error as a
    percent of the absolute actual (null for a zero actual)."""
    actual = (history.where(F.col("op_eps").isNotNull())
              .select("entity", "yr_qtr", F.col("op_eps_12m").alias("op_actual"),
                      F.col("rep_eps_12m").alias("rep_actual")))
    rows = live_estimates(estimates).join(actual, ["entity", "yr_qtr"], "inner")
    out = rows.select(
        "entity", "vintage", "yr_qtr",
        (quarter_index("yr_qtr") - quarter_index("vintage")).alias("horizon"),
        F.col("op_eps_12m").alias("op_forecast"), "op_actual",
        (F.col("op_eps_12m") - F.col("op_actual")).alias("op_error"),
        F.col("rep_eps_12m").alias("rep_forecast"), "rep_actual",
        (F.col("rep_eps_12m") - F.col("rep_actual")).alias("rep_error"))
    return out.withColumn(
        "op_error_pct", F.try_divide(F.col("op_error"), F.abs("op_actual")) * 100).withColumn(
        "rep_error_pct", F.try_divide(F.col("rep_error"), F.abs("rep_actual")) * 100)


FORECAST_ERROR_SQL = """
WITH live AS (
  SELECT * FROM estimate_vintages
  WHERE date IS NOT NULL AND op_eps IS NOT NULL AND rep_eps IS NOT NULL AND op_pe IS NOT NULL
    AND rep_pe IS NOT NULL AND op_eps_12m IS NOT NULL AND rep_eps_12m IS NOT NULL
    AND yr_qtr >= vintage)
SELECT l.entity, l.vintage, l.yr_qtr,
       (CAST(substr(l.yr_qtr, 1, 4) AS INTEGER) * 4 + CAST(substr(l.yr_qtr, 7, 1) AS INTEGER))
       - (CAST(substr(l.vintage, 1, 4) AS INTEGER) * 4 + CAST(substr(l.vintage, 7, 1) AS INTEGER))
         AS horizon,
       l.op_eps_12m AS op_forecast, h.op_eps_12m AS op_actual, l.op_eps_12m - h.op_eps_12m AS op_error,
       l.rep_eps_12m AS rep_forecast, h.rep_eps_12m AS rep_actual,
       l.rep_eps_12m - h.rep_eps_12m AS rep_error,
       CASE WHEN h.op_eps_12m <> 0 THEN (l.op_eps_12m - h.op_eps_12m) / abs(h.op_eps_12m) END * 100
         AS op_error_pct,
       CASE WHEN h.rep_eps_12m <> 0 THEN (l.rep_eps_12m - h.rep_eps_12m) / abs(h.rep_eps_12m) END * 100
         AS rep_error_pct
FROM live l JOIN quarterly_history h ON h.entity = l.entity AND h.yr_qtr = l.yr_qtr
WHERE h.op_eps IS NOT NULL
"""
