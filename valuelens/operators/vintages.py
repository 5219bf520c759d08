"""Forecast vintages side by side: one null-padded struct column per vintage, and back.

The wide layout has one row per ``(entity, pos)``, ``pos`` being the target's
0-based position by quarter within its vintage, and one struct column per
vintage holding that target (null where the vintage has fewer targets). The
pivot values are the distinct vintages: quarters, so their number is bounded
by time, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.sources.tables import ESTIMATE_COLUMNS

FIELDS = [c for c in ESTIMATE_COLUMNS if c not in ("entity", "vintage")]


def vintage_names(estimates: DataFrame) -> list[str]:
    """Distinct vintages in order (a short list of quarter keys)."""
    return [r[0] for r in estimates.select("vintage").distinct().orderBy("vintage").collect()]


def vintages_wide(estimates: DataFrame, vintages: list[str] | None = None) -> DataFrame:
    """``entity, pos`` and one struct column per vintage (fields of the target row)."""
    names = vintages if vintages is not None else vintage_names(estimates)
    w = Window.partitionBy("entity", "vintage").orderBy("yr_qtr")
    rows = estimates.select("entity", "vintage", (F.row_number().over(w) - 1).alias("pos"),
                            F.struct(*FIELDS).alias("target"))
    return rows.groupBy("entity", "pos").pivot("vintage", names).agg(F.first("target"))


def vintages_tall(wide: DataFrame) -> DataFrame:
    """One forecast row per non-padding struct of the wide layout."""
    vcols = [c for c in wide.columns if c not in ("entity", "pos")]
    long = wide.unpivot(["entity", "pos"], [F.col(f"`{c}`") for c in vcols], "vintage", "target")
    return (long.where(F.col("target").isNotNull())
                .select("entity", "vintage", *[F.col("target")[f].alias(f) for f in FIELDS]))


VINTAGES_TALL_SQL = """
SELECT entity, vintage, yr_qtr, date, op_eps, rep_eps, op_pe, rep_pe, op_eps_12m, rep_eps_12m
FROM estimate_vintages
"""
