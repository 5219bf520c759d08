"""Explicit schemas and pruned Parquet scans of the stored and raw tables.

Every reader passes an explicit schema (no inference, no footer-driven schema
merge) and selects only the columns asked for, so Catalyst prunes the Parquet
read to those columns and pushes later filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _DT, _I, _L, _B, _TS = (T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(),
                               T.LongType(), T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Measures of a quarterly history row, in stored order.
HISTORY_MEASURES = ["price", "op_eps", "rep_eps", "op_pe", "rep_pe", "op_eps_12m",
                    "rep_eps_12m", "real_int_rate", "op_margin", "div_ps", "sales_ps",
                    "bk_val_ps", "capex_ps", "divisor"]
#: Measures of a forecast row, in stored order.
ESTIMATE_MEASURES = ["op_eps", "rep_eps", "op_pe", "rep_pe", "op_eps_12m", "rep_eps_12m"]
#: Measures of a sector panel row, in stored order.
SECTOR_MEASURES = ["op_eps", "op_pe", "rep_eps", "rep_pe"]

SCHEMAS: dict[str, T.StructType] = {
    "sheet_cells": _schema(("file", _S), ("sheet", _S), ("row", _I), ("col", _I),
                           ("text", _S), ("num", _D), ("date", _DT)),
    "file_arrivals": _schema(("arrival_id", _L), ("path", _S), ("file_name", _S),
                             ("size_bytes", _L), ("arrived_at", _TS)),
    "ledger_entries": _schema(("entity", _S), ("file", _S), ("file_date", _DT), ("yr_qtr", _S),
                              ("used", _B), ("recorded_at", _TS)),
    "rate_obs": _schema(("series", _S), ("obs_date", _DT), ("rate", _D), ("loaded_at", _TS)),
    "entity_info": _schema(("entity", _S), ("index_name", _S), ("rate_series", _S),
                           ("currency", _S), ("first_yr_qtr", _S)),
    "quarterly_history": _schema(("entity", _S), ("yr_qtr", _S), ("date", _DT),
                                 *[(m, _D) for m in HISTORY_MEASURES]),
    "estimate_vintages": _schema(("entity", _S), ("vintage", _S), ("yr_qtr", _S), ("date", _DT),
                                 *[(m, _D) for m in ESTIMATE_MEASURES]),
    "sector_panel": _schema(("entity", _S), ("year", _S), ("sector", _S),
                            *[(m, _D) for m in SECTOR_MEASURES]),
}

HISTORY_COLUMNS = [f.name for f in SCHEMAS["quarterly_history"].fields]
ESTIMATE_COLUMNS = [f.name for f in SCHEMAS["estimate_vintages"].fields]
SECTOR_COLUMNS = [f.name for f in SCHEMAS["sector_panel"].fields]

#: Columns of the stored history that the reports read.
REPORT_HISTORY_COLUMNS = ["entity", "date", "yr_qtr", "price", "op_eps", "rep_eps", "op_pe",
                          "rep_pe", "op_eps_12m", "rep_eps_12m", "op_margin", "real_int_rate"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan table ``name`` under ``root`` with its explicit schema, pruned to ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns is not None else df


def scan_history(spark: SparkSession, root: str,
                 columns: Iterable[str] = tuple(REPORT_HISTORY_COLUMNS)) -> DataFrame:
    """The stored quarterly history with only the report columns."""
    return read_table(spark, root, "quarterly_history", list(columns))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def cells(self) -> DataFrame:
        return read_table(self.spark, self.root, "sheet_cells")

    @property
    def arrivals(self) -> DataFrame:
        return read_table(self.spark, self.root, "file_arrivals")

    @property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.root, "ledger_entries")

    @property
    def rates(self) -> DataFrame:
        return read_table(self.spark, self.root, "rate_obs")

    @property
    def entities(self) -> DataFrame:
        return read_table(self.spark, self.root, "entity_info")

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.root, "quarterly_history")

    @property
    def estimates(self) -> DataFrame:
        return read_table(self.spark, self.root, "estimate_vintages")

    @property
    def sectors(self) -> DataFrame:
        return read_table(self.spark, self.root, "sector_panel")


SCAN_TABLES_SQL = "SELECT " + ", ".join(REPORT_HISTORY_COLUMNS) + " FROM quarterly_history"
