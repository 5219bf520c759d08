"""Parsers and what builds on them, against results worked out by hand. All workbooks are made up for the tests."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from valuelens.operators import history as hist
from valuelens.operators import sheets as sh
from valuelens.plans import update as upd
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import SCHEMAS
from valuelens.sources.workbooks import (DECODED_SCHEMA, load_rate_workbooks, rate_workbook_rows,
                                         rejected_rate_workbooks)

D = dt.date
ODD, PLAIN = "ix-a-eps-est 2024 05 10.xlsx", "ix-a-eps-est 2024 08 09 r2.xlsx"


def _cells(file, sheet, rows):
    """Cells from ``{row: {col: value}}``: text, number or date."""
    out = []
    for row, cols in rows.items():
        for col, v in cols.items():
            kind = ("text", "num", "date")[1 if isinstance(v, float) else 2 if isinstance(v, dt.date) else 0]
            out.append((file, sheet, row, col, *[v if kind == k else None for k in ("text", "num", "date")]))
    return out


@pytest.fixture(scope="module")
def cells(spark):
    """One workbook with a text date, ``NM``, a repeated cell, a starred year and gaps; one without actuals."""
    estimates = {
        1: {1: "Date", 4: "5/8/2024 (close)"}, 2: {1: "Price", 4: 500.0},
        4: {1: "ESTIMATES"},
        5: {1: D(2024, 6, 30), 3: 10.0, 4: 9.0, 6: 12.0, 7: "NM", 9: 40.0, 10: 36.0},
        6: {1: D(2024, 9, 30), 3: 11.0, 4: 9.5, 6: 12.5, 7: 13.5, 9: 41.0, 10: 37.0},
        7: {1: "3/31/2024 (prelim.)", 2: 480.0},
        9: {1: "ACTUALS"},
        10: {1: "12/31/2023 (prelim.)", 2: 470.0, 3: 9.0, 4: "NM", 9: 35.0, 10: 0.0},
        11: {1: D(2023, 9, 30), 2: 430.0, 3: 8.0, 4: 7.0, 9: 33.0, 10: 30.0},
        12: {1: "a note without a date", 2: 1.0},
        13: {2: 99.0}, 14: {1: D(2022, 12, 31), 2: 400.0, 3: 7.0},
        16: {1: "QTR", 2: "2023*", 3: 2022.0, 5: 2020.0},
        17: {1: "Q3", 2: 0.12, 3: 0.11}, 18: {1: "Q4 (prelim.)", 3: 0.10, 5: 0.09}, 19: {1: "Year", 2: 0.5}}
    quarterly = {1: {1: "header"}, 3: {1: "END"}, 4: {1: D(2023, 12, 31), 4: 2.0, 5: 50.0, 8: 7.0, 9: 8000.0},
                 5: {1: D(2023, 9, 30), 4: 1.5, 6: 90.0}, 7: {1: D(2023, 6, 30), 4: 1.0}}
    sectors = {6: {4: "no data", 5: "2023 OPERATING EPS", 6: "2024E OPERATING EPS", 7: "2023 OPERATING P/E", 9: "2022 OPERATING EPS"},
               8: {1: "Some Index", 3: "x", 5: 100.0, 6: 110.0, 7: 20.0, 9: 5.0},
               9: {1: "Some Index Real Estate (new)  ", 3: "y", 5: 10.0, 7: "NM"},
               63: {5: 95.0, 7: 21.0}, 64: {7: 31.0}}
    rows = (_cells(ODD, sh.ESTIMATES_SHEET, estimates) + _cells(ODD, sh.QUARTERLY_SHEET, quarterly)
            + _cells(ODD, sh.SECTOR_SHEET, sectors))
    rows += rows[:7] + _cells(PLAIN, sh.ESTIMATES_SHEET, {3: {1: "ESTIMATES"}, 4: {1: D(2024, 9, 30), 3: 1.0}, 6: {1: "actuals"}})
    return spark.createDataFrame(rows, SCHEMAS["sheet_cells"]).repartition(5)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_actuals_and_prices(cells):
    assert _rows(sh.load_actuals(cells), "yr_qtr", "price", "op_eps", "rep_eps", "op_eps_12m", "rep_eps_12m") == [
        ("2023-Q3", 430.0, 8.0, 7.0, 33.0, 30.0), ("2023-Q4", 470.0, 9.0, None, 35.0, 0.0)]
    assert _rows(sh.snapshot_prices(cells), "file", "kind", "date", "yr_qtr", "price") == [
        (ODD, "as_of", D(2024, 5, 8), "2024-Q2", 500.0), (ODD, "provisional", D(2024, 3, 31), "2024-Q1", 480.0)]


def test_forecasts_need_an_as_of_date(cells):
    assert _rows(sh.load_estimates(cells), "file", "entity", "vintage", "yr_qtr", "op_eps", "rep_pe") == [
        (ODD, "IX-A", "2024-Q2", "2024-Q1", None, None), (ODD, "IX-A", "2024-Q2", "2024-Q2", 10.0, None),
        (ODD, "IX-A", "2024-Q2", "2024-Q3", 11.0, 13.5)]


def test_fundamentals_end_at_a_blank_row(cells):
    assert _rows(sh.load_fundamentals(cells), "yr_qtr", "div_ps", "sales_ps", "bk_val_ps", "divisor") == [
        ("2023-Q3", 1.5, None, 90.0, None), ("2023-Q4", 2.0, 50.0, None, 8000.0)]


def test_margins_have_a_row_for_every_year_before_a_gap(cells):
    assert _rows(sh.load_margins(cells), "yr_qtr", "op_margin") == [
        ("2022-Q3", 0.11), ("2022-Q4", 0.10), ("2023-Q3", 0.12), ("2023-Q4", None)]


def test_sectors_have_a_row_for_every_year_before_a_gap(cells):
    assert _rows(sh.sector_measures(cells), "sector", "year", "op_eps", "op_pe", "rep_eps", "rep_pe") == [
        ("INDEX", "2023", 100.0, 20.0, 95.0, 21.0), ("INDEX", "2024", 110.0, None, None, None),
        ("Real_Estate", "2023", 10.0, None, None, 31.0), ("Real_Estate", "2024", None, None, None, None)]


def _actuals(eps):
    """One workbook per value of ``eps`` for the same quarter, a week apart; None leaves the value out."""
    out = []
    for week, value in enumerate(eps, 1):
        row = {1: D(2023, 12, 31), 2: 100.0, 4: 1.0} | ({} if value is None else {3: value})
        out += _cells(f"ix-a-eps-est 2024 02 {week:02d}.xlsx", sh.ESTIMATES_SHEET, {1: {1: "Actuals"}, 2: row})
    return out


def test_rate_workbooks_are_read_by_position(spark):
    def sheet(name, rows):
        return [(*c, None) for c in _cells(f"{name}.xlsx", "S", rows)]
    good = sheet("R1", {5: {1: D(1999, 1, 1), 2: 9.0}, 12: {1: D(2024, 1, 1), 2: 1.5, 3: 7.0}, 13: {1: D(2024, 1, 2)}, 15: {3: 1.0}})
    cut = sheet("R2", {12: {1: D(2024, 1, 1), 2: 1.5}, 13: {2: 2.0}})
    empty = sheet("R3", {1: {1: "only a title"}})
    broken = [("R4.xlsx", None, None, None, None, None, None, "BadZipFile: made up")]
    rows = rate_workbook_rows(spark.createDataFrame(good + cut + empty + broken, DECODED_SCHEMA))
    assert _rows(load_rate_workbooks(rows), "series", "date", "real_int_rate") == [
        ("R1", D(2024, 1, 1), 1.5), ("R1", D(2024, 1, 2), None)]
    assert _rows(rejected_rate_workbooks(rows), "source", "reason") == [
        ("R2", "no_last_date"), ("R3", "no_last_date"), ("R4", "unreadable")]


def test_history_guard_compares_quarters(spark, cells):
    loads = spark.createDataFrame([("IX-A", ODD), ("IX-C", "none.xlsx")], "entity string, file string")
    history = spark.createDataFrame([("IX-A", q, 1.0) for q in ("2023-Q1", "2023-Q2", "2023-Q3")] + [("IX-A", "2023-Q4", None)],
                                    "entity string, yr_qtr string, op_eps double")
    guard = upd.history_guard(loads, cells, history)
    assert _rows(guard, "entity", "stored_quarters", "loaded_quarters", "lacking", "merged") == [
        ("IX-A", 3, 2, ["2023-Q1", "2023-Q2"], False), ("IX-C", 0, 0, [], True)]
    assert _rows(upd.guard_rejects(guard), "source", "reason") == [(ODD, "lost_quarters")]


def test_retired_versions_leave_no_files(spark):
    import os
    root = tempfile.mkdtemp(prefix="retired-")
    other = VersionedStore(spark, root)
    other.publish({"t": spark.range(9)})
    store = VersionedStore(spark, root)
    for n in range(2, 5):
        store.publish({"t": spark.range(n), "u": spark.range(1)})
    store.new_attempt()
    store.write_files({"t": spark.range(7)}, 5)
    assert store.retire() == [2, 5] and store.retire() == []
    assert store.roles("t").count() == 2 and store.latest_version("t") == 4
    assert other.read("t", 1).count() == 9  # written by another store object
    left = [os.path.basename(d) for d, _, files in os.walk(f"{root}/t") if any(f.endswith(".parquet") for f in files)]
    assert len(left) == 3


def test_rebuild_without_rates_or_usable_files(spark, cells):
    arrivals = spark.createDataFrame([(1, "p", ODD, 1, None)], SCHEMAS["file_arrivals"])
    info, none = spark.createDataFrame([("IX-A", "a", "R", "USD", "x")], SCHEMAS["entity_info"]), spark.createDataFrame([], SCHEMAS["rate_obs"])
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="rebuild-"))
    upd.rebuild(store, arrivals, cells, none, info)
    assert {r.yr_qtr: r.real_int_rate for r in store.read("quarterly_history").collect()} == dict.fromkeys(
        ("2023-Q3", "2023-Q4", "2024-Q1", "2024-Q2"))
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="rebuild-"))
    upd.rebuild(store, arrivals.where("false"), cells, none, info)
    assert store.read("quarterly_history").count() == store.read("ledger").count() == 0


def _most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def many_files(spark, cells, monkeypatch):
    """The cells of 60 copies of each made-up workbook, with room for few of them in a task."""
    monkeypatch.setattr(sh, "CELLS_PER_TASK", 100)
    return cells.crossJoin(spark.range(60)).withColumn("file", F.concat("id", F.lit("-"), "file")).drop("id")


def test_more_sectors_are_parsed_by_more_tasks(many_files):
    rows = sh.sector_measures(many_files)
    assert rows.count() == 240 and _most_rows_in_a_task(rows) <= 40


def test_more_rows_are_enriched_by_more_tasks(spark, many_files):
    rates, entities = (spark.createDataFrame([], SCHEMAS[t]) for t in ("rate_obs", "entity_info"))
    rows = hist.enrich_workbooks(many_files, rates, entities)
    assert rows.count() == 120 and _most_rows_in_a_task(rows) <= 20


def test_more_actual_rows_are_parsed_by_more_tasks(many_files):
    rows = sh.load_actuals(many_files)
    assert rows.count() == 120 and _most_rows_in_a_task(rows) <= 20


def test_more_provisional_rows_are_added_by_more_tasks(many_files):
    rows = hist.append_provisional(many_files)
    assert rows.count() == 240 and _most_rows_in_a_task(rows) <= 40


def test_more_operating_sectors_are_parsed_by_more_tasks(many_files):
    rows = sh.load_sectors(many_files)
    assert rows.count() == 240 and _most_rows_in_a_task(rows) <= 40


@pytest.fixture
def some_files(spark, cells, monkeypatch):
    """The cells of 60 copies of each made-up workbook, for fewer tasks than Spark shuffles to by default."""
    many = cells.crossJoin(spark.range(60)).withColumn("file", F.concat("id", F.lit("-"), "file")).drop("id")
    monkeypatch.setattr(sh, "CELLS_PER_TASK", many.count() // 6)
    return many


def test_few_enriched_rows_stay_in_several_tasks(spark, some_files):
    rates, entities = (spark.createDataFrame([], SCHEMAS[t]) for t in ("rate_obs", "entity_info"))
    rows = hist.enrich_workbooks(some_files, rates, entities)
    assert rows.count() == 120 and _most_rows_in_a_task(rows) <= 120 // 2


def test_few_rows_for_gaps_stay_in_several_tasks(spark, some_files):
    rates, entities = (spark.createDataFrame([], SCHEMAS[t]) for t in ("rate_obs", "entity_info"))
    rows = hist.enrich_workbooks(some_files, rates, entities).where("op_eps is not null")
    assert rows.count() == 120 and _most_rows_in_a_task(rows) <= 120 // 2


def test_few_actual_rows_stay_in_several_tasks(some_files):
    rows = sh.load_actuals(some_files)
    assert rows.count() == 120 and _most_rows_in_a_task(rows) <= 120 // 2


def test_few_provisional_rows_stay_in_several_tasks(some_files):
    rows = hist.append_provisional(some_files)
    assert rows.count() == 240 and _most_rows_in_a_task(rows) <= 240 // 2


def test_few_operating_sectors_stay_in_several_tasks(some_files):
    rows = sh.load_sectors(some_files)
    assert rows.count() == 240 and _most_rows_in_a_task(rows) <= 240 // 2


def _tasks_fed_by_the_table(df):
    """To how many tasks the cells go straight from the table; for over 200 Spark gathers them in memory first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return int(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)[-1])


@pytest.fixture
def very_many_files(many_files, monkeypatch):
    """Cells for more tasks than Spark can send them to without gathering them."""
    monkeypatch.setattr(sh, "CELLS_PER_TASK", many_files.count() // 250)
    return many_files


def test_actual_cells_are_not_gathered_when_read(very_many_files):
    rows = sh.load_actuals(very_many_files)
    assert _tasks_fed_by_the_table(rows) <= 200 and rows.count() == 120


def test_provisional_cells_are_not_gathered_when_read(very_many_files):
    rows = hist.append_provisional(very_many_files)
    assert _tasks_fed_by_the_table(rows) <= 200 and rows.count() == 240


def test_operating_sector_cells_are_not_gathered_when_read(very_many_files):
    rows = sh.load_sectors(very_many_files)
    assert _tasks_fed_by_the_table(rows) <= 200 and rows.count() == 240
