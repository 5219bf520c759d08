"""The report tables behind the index and sector report pages, in one long form.

Each report is a union of the series its pages draw, as rows of
``entity, page, series, period, value``; a chart takes one page and pivots
``series``. Every part is computed by the operators, so the reports add no
shuffle of their own beyond a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.operators import sectors as sec
from valuelens.operators import valuation as val

REPORT_COLUMNS = ["entity", "page", "series", "period", "value"]


def _long(df: DataFrame, page: str, series, period, value) -> DataFrame:
    return df.select("entity", F.lit(page).alias("page"), series.alias("series"),
                     period.alias("period"), value.cast("double").alias("value"))


def valuation_report(history: DataFrame, estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Forecast versus actual, trailing and projected P/E, margin, quality and premiums."""
    covered = val.covered_history(history, estimates)
    fva = val.forecast_vs_actual(history, estimates)
    year_ends = val.year_end_actual(covered)
    ppe = val.projected_pe(history, estimates, ledger)
    cov_keys = covered.select("entity", "yr_qtr")
    panel = val.valuation_panel(history, estimates)
    fwd = val.forward_premium(history, estimates)
    parts = [
        _long(fva, "forecast_vs_actual", F.concat_ws(":", "measure", "vintage"), F.col("year"),
              F.col("forecast")),
    ]
    for measure in ("op", "rep"):
        parts.append(_long(year_ends.where(f"{measure}_actual is not null"), "forecast_vs_actual",
                           F.lit(f"{measure}:actual"), F.substring("yr_qtr", 1, 4), F.col(f"{measure}_actual")))
    for c in ("pe", "fix_proj_pe", "incr_proj_pe"):
        parts.append(_long(ppe, "pe", F.concat(F.col("measure"), F.lit(f":{c}")), F.col("yr_qtr"),
                           F.col(c)))
    pan = panel.join(cov_keys, ["entity", "yr_qtr"], "left_semi")
    for page, c in (("margin", "margin"), ("quality", "quality"),
                    ("trailing_premium", "trailing_premium")):
        parts.append(_long(pan, page, F.lit(c), F.col("yr_qtr"), F.col(c)))
    for c in ("earnings_yield", "premium", "rate"):
        parts.append(_long(fwd, "forward_premium", F.concat(F.col("measure"), F.lit(f":{c}")),
                           F.col("yr_qtr"), F.col(c)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sector_report(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Sector P/E against the index, P/E correlation with its clustering, earnings shares."""
    pe = sec.sector_pe_long(panel)
    index_pe = pe.select("entity", "year_label", "index_pe").distinct()
    corr = sec.sector_correlation(panel, history)
    clusters = sec.sector_cluster_order(panel, history)
    stack = sec.sector_share_stack(panel)
    parts = [
        _long(pe, "sector_pe", F.col("sector"), F.col("year_label"), F.col("op_pe")),
        _long(index_pe, "sector_pe", F.lit("INDEX"), F.col("year_label"), F.col("index_pe")),
        _long(corr, "pe_correlation", F.col("series_a"), F.col("series_b"), F.col("corr")),
        _long(clusters, "pe_clustering", F.array_join("members", "|"),
              F.col("step").cast("string"), F.col("height")),
        _long(stack, "earnings_share", F.col("sector"), F.col("year"), F.col("share")),
        _long(stack, "earnings_share_base", F.col("sector"), F.col("year"), F.col("bottom")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
