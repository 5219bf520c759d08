"""Parse workbook sheets held as a cell table ``(file, sheet, row, col, text, num, date)``.

Blocks are found by text anchors in column A. Every parser scans the cells once
and shuffles them once, by file: windows over a file's cells find the anchors
and the blank row or column that ends each block, and the cells inside are then
turned into rows without another shuffle. A file's cells are bounded by the size
of a workbook, and more cells are dealt over more tasks. Repeated identical cells are harmless: every aggregate is a
``min``, ``max`` or set.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from valuelens.functions.labels import (INDEX_NAME, measure_header, quarter_label, raw_header,
                                        sector_name, year_header)
from valuelens.functions.periods import cell_date, file_entity, quarter_key

#: Sheet names of a workbook.
ESTIMATES_SHEET = "ESTIMATES&PEs"
QUARTERLY_SHEET = "QUARTERLY DATA"
SECTOR_SHEET = "SECTOR EPS"
#: Column-A anchors (whole text, case-sensitive).
AS_OF_KEYS = ("Date", "Data as of the close of:")
ESTIMATES_KEYS = ("ESTIMATES",)
ACTUALS_KEYS = ("ACTUALS", "Actuals")
QTR_KEYS = ("QTR",)
END_KEYS = ("END",)
#: Column of the as-of date and price, and rows of the provisional line above the actuals.
AS_OF_COL = 4
PROVISIONAL_OFFSET = 2
#: Column numbers of the actual and forecast blocks on the estimates sheet.
ACTUAL_COLS = {"price": 2, "op_eps": 3, "rep_eps": 4, "op_pe": 6, "rep_pe": 7,
               "op_eps_12m": 9, "rep_eps_12m": 10}
ESTIMATE_COLS = {k: v for k, v in ACTUAL_COLS.items() if k != "price"}
#: Column numbers of the fundamentals block on the quarterly sheet.
FUNDAMENTAL_COLS = {"div_ps": 4, "sales_ps": 5, "bk_val_ps": 6, "capex_ps": 7, "divisor": 9}
#: Sector sheet: header row, label rows (operating, then reported), and the
#: row and start column scanned for the blank column before the data.
SECTOR_HEADER_ROW = 6
SECTOR_OP_ROWS = (8, 19)
SECTOR_REP_ROWS = (63, 74)
SECTOR_SCAN_ROW = 8
SECTOR_SCAN_START = 3
#: Margin grid: number of quarter rows below the QTR header, first year column,
#: and the column from which the first blank header ends the years.
MARGIN_ROWS = 4
MARGIN_FIRST_COL = 2
MARGIN_SCAN_START = 3

#: Cells per task, about 100 workbooks of usual size; larger tables are parsed by more tasks.
CELLS_PER_TASK = 200_000
#: Spark writes a shuffle to this many tasks as it reads; for more it first gathers and sorts what a task sends.
UNSORTED_TASKS = 200

#: Kinds of parsed rows and the columns that hold their measures.
ROW_COLS = {"actual": ACTUAL_COLS, "estimate": ESTIMATE_COLS, "fundamental": FUNDAMENTAL_COLS,
            "as_of": {"price": 2}, "provisional": {"price": 2}, "margin": {"op_margin": 2}}
_SHEET_OF = {k: QUARTERLY_SHEET if k == "fundamental" else ESTIMATES_SHEET for k in ROW_COLS}


def _in_a() -> Column:
    return F.col("col") == 1


def _sheet() -> WindowSpec:
    return Window.partitionBy("file", "sheet")


def sheet(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(F.col("sheet") == name)


def first_gap(present: Column, start: Column) -> Column:
    """Smallest integer >= ``start`` that is not in the array ``present`` (null start: null)."""
    candidates = F.sequence(start, start + F.size(present))
    return F.when(start.isNotNull(), F.array_min(F.array_except(candidates, present)))


def _rows_with(col: int, keys: Sequence[str] | None = None) -> Column:
    cond = F.col("col") == col
    if keys is not None:
        cond = cond & F.col("text").isin(*keys)
    return F.collect_set(F.when(cond, F.col("row")))


def anchor_rows(cells: DataFrame, sheet_name: str, keys: Sequence[str], col: int = 1,
                start: int = 1, stop_keys: Sequence[str] = ()) -> DataFrame:
    """Per file having the sheet: first row >= ``start`` whose ``col`` text is a key,
    and the first later row with no cell in ``col`` (or whose text is a stop key).

    Returns ``file, anchor_row, stop_row``; both null when the anchor is missing.
    """
    anchor = F.min(F.when((F.col("col") == col) & F.col("text").isin(*keys) & (F.col("row") >= start), F.col("row")))
    agg = sheet(cells, sheet_name).groupBy("file").agg(
        anchor.alias("anchor_row"), _rows_with(col).alias("present"),
        _rows_with(col, stop_keys).alias("stops"))
    present = F.array_except("present", "stops")
    return agg.select("file", "anchor_row",
                      first_gap(present, F.col("anchor_row") + 1).alias("stop_row"))


def anchor_cols(cells: DataFrame, sheet_name: str, row: int, start_col: int) -> DataFrame:
    """Per file having the sheet: the first blank column >= ``start_col`` in ``row``,
    and the data columns between it and the next blank column."""
    agg = sheet(cells, sheet_name).groupBy("file").agg(
        F.collect_set(F.when(F.col("row") == row, F.col("col"))).alias("present"))
    blank = first_gap(F.col("present"), F.lit(start_col))
    return agg.select("file", blank.alias("blank_col"), (blank + 1).alias("data_first"),
                      (first_gap(F.col("present"), blank + 2) - 1).alias("data_last"))


def _first_row(keys: Sequence[str], after: Column | int = 0) -> Column:
    """In each sheet, the first row after ``after`` whose column-A text is a key."""
    return F.min(F.when(_in_a() & F.col("text").isin(*keys) & (F.col("row") > after), F.col("row"))).over(_sheet())


def files_together(cells: DataFrame, wanted: Column) -> DataFrame:
    """The ``wanted`` cells, each file's in one task; a task's share stays level however many files there are.

    The number of tasks is given, as Spark would otherwise merge them by their compressed
    size, and cells take many times that size when they are sorted. A large table's cells go
    through ``UNSORTED_TASKS`` tasks first, as one part of its files may hold millions of cells.
    """
    tasks = max(-(-cells.count() // CELLS_PER_TASK), cells.sparkSession.sparkContext.defaultParallelism)
    found = cells.where(wanted)
    if tasks > UNSORTED_TASKS:
        found = found.withColumn("_share", F.hash("file")).repartition(UNSORTED_TASKS, "_share").drop("_share")
    return found.repartition(tasks, "file")


def _by_file(cells: DataFrame, wanted: Column) -> DataFrame:
    """Bring each file's ``wanted`` cells together and add ``run_end``: column-A rows before a blank one."""
    below = F.max(_in_a()).over(_sheet().orderBy("row").rangeBetween(1, 1))
    return files_together(cells, wanted).withColumn(
        "run_end", F.when(_in_a() & ~F.coalesce(below, F.lit(False)), F.col("row")))


def _below(anchor: str, stop: str | None = None) -> Column:
    """Whether a cell lies under the anchor, before the first blank row (and the row ``stop``)."""
    last = F.min(F.when(F.col("run_end") >= F.col(anchor), F.col("run_end"))).over(_sheet())
    inside = (F.col("row") > F.col(anchor)) & (F.col("row") <= last)
    return inside if stop is None else inside & (F.col(stop).isNull() | (F.col("row") < F.col(stop)))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.transform(F.array(value), then)[0]


def _header_cells(here: Column) -> Column:
    """In each sheet, ``(col, raw)`` of the cells ``here``; ``raw`` is null in cells that hold no header."""
    return F.collect_set(F.when(here, F.struct("col", raw_header().alias("raw")))).over(_sheet())


def parsed_rows(cells: DataFrame, kinds: Collection[str]) -> DataFrame:
    """The rows of several blocks at once: ``file, kind, yr_qtr, date`` and the kinds' measures.

    ``actual``, ``estimate`` and ``fundamental`` rows lie below their anchors up to the
    first blank row; ``as_of`` and ``provisional`` are the dated prices above the actuals;
    ``margin`` turns the quarter-by-year grid into one row per quarter, without a date.
    Rows of the other kinds that have no date are left out.
    """
    sheets = {_SHEET_OF[k] for k in kinds}
    cols = sorted({1, AS_OF_COL} | {c for k in kinds for c in ROW_COLS[k].values()})
    wanted = F.col("sheet").isin(*sheets)
    if "margin" not in kinds:
        wanted &= F.col("col").isin(*cols)
    on = {s: F.col("sheet") == s for s in sheets}
    c = _by_file(cells, wanted).select(
        "*", _first_row(AS_OF_KEYS).alias("as_of"), _first_row(ESTIMATES_KEYS).alias("estimate"),
        _first_row(ACTUALS_KEYS).alias("actual"), _first_row(QTR_KEYS).alias("margin"),
        _first_row(END_KEYS).alias("fundamental"))

    # A cell's entries: the kind and row that it belongs to, and its column there (1: the date).
    def entry(kind: str, line: Column, slot: Column | int, period: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), line.cast("int").alias("line"),
                        (slot if isinstance(slot, Column) else F.lit(slot)).cast("int").alias("slot"),
                        (F.lit(None) if period is None else period).cast("string").alias("period"))

    entries, zero = [], F.lit(0)
    for kind in ("actual", "estimate", "fundamental"):
        if kind in kinds:
            stop = "next_actual" if kind == "estimate" else None
            if stop:
                c = c.withColumn(stop, _first_row(ACTUALS_KEYS, F.col("estimate")))
            c = c.withColumn(f"in_{kind}", on[_SHEET_OF[kind]] & _below(kind, stop))
            entries.append(F.when(F.col(f"in_{kind}"), F.array(entry(kind, F.col("row"), F.col("col")))))
    if "as_of" in kinds:
        at = on[ESTIMATES_SHEET] & (F.col("col") == AS_OF_COL)
        entries.append(F.when(at & (F.col("row") == F.col("as_of")), F.array(entry("as_of", zero, 1)))
                       .when(at & (F.col("row") == F.col("as_of") + 1), F.array(entry("as_of", zero, 2))))
    if "provisional" in kinds:
        at = on[ESTIMATES_SHEET] & (F.col("row") == F.col("actual") - PROVISIONAL_OFFSET)
        entries.append(F.when(at, F.array(entry("provisional", zero, F.col("col")))))
    if "margin" in kinds:
        at = on[ESTIMATES_SHEET] & (F.col("row") > F.col("margin")) & (F.col("row") <= F.col("margin") + MARGIN_ROWS)
        place = F.col("row") * 16_384 + F.col("col")  # a sheet has 16,384 columns
        word = quarter_label(raw_header())
        c = c.withColumn("years", _header_cells((F.col("row") == F.col("margin")) & (F.col("col") >= MARGIN_FIRST_COL)))
        # A label opens its quarter's row in every year, so that missing cells give null margins.
        entries.append(F.when(at & _in_a() & word.isin("Q1", "Q2", "Q3", "Q4"), _let(
            first_gap(F.col("years")["col"], F.lit(MARGIN_SCAN_START)), lambda stop: F.transform(
                F.filter("years", lambda y: (y["col"] < stop) & y["raw"].isNotNull()), lambda y: entry(
                    "margin", place - 1 + y["col"], 1, F.concat(year_header(y["raw"]), F.lit("-"), word)))))
            .when(at & ~_in_a(), F.array(entry("margin", place, 2))))

    named = c.select("file", "num", cell_date().alias("day"),
                     F.inline(F.flatten(F.array(*[F.coalesce(e, F.array().cast(
                         "array<struct<kind:string,line:int,slot:int,period:string>>")) for e in entries]))))
    measures: dict[str, list[Column]] = {}
    for kind in kinds:
        for name, col in ROW_COLS[kind].items():
            measures.setdefault(name, []).append((F.col("kind") == kind) & (F.col("slot") == col))
    rows = named.groupBy("file", "kind", "line").agg(
        F.max(F.when(F.col("slot") == 1, F.col("day"))).alias("date"), F.max("period").alias("period"),
        *[F.max(F.when(reduce(or_, where), F.col("num"))).alias(name) for name, where in measures.items()])
    period = F.when(F.col("kind") == "margin", F.col("period")).otherwise(quarter_key("date"))
    return rows.select("file", "kind", period.alias("yr_qtr"), "date", *measures).where("yr_qtr is not null")


def cell_block(cells: DataFrame, sheet_name: str = QUARTERLY_SHEET,
               keys: Sequence[str] = END_KEYS, first_col: int = 1, last_col: int = 9,
               skip_cols: Sequence[int] = (2, 3, 8)) -> DataFrame:
    """The rectangle under an anchor up to the first blank column-A row, one row per sheet row.

    Columns are named by letter: ``a_date``/``a_text`` for column A and the
    ``num`` of every other kept column (``d, e, f, g, i`` by default).
    """
    kept = [c for c in range(first_col, last_col + 1) if c not in skip_cols and c != 1]
    c = _by_file(cells, (F.col("sheet") == sheet_name) & F.col("col").isin(1, *kept)).withColumn("anchor", _first_row(keys))
    return (c.withColumn("inside", _below("anchor")).where("inside").groupBy("file", "row").agg(
        F.max(F.when(_in_a(), F.col("date"))).alias("a_date"), F.max(F.when(_in_a(), F.col("text"))).alias("a_text"),
        *[F.max(F.when(F.col("col") == k, F.col("num"))).alias(chr(ord("a") + k - 1)) for k in kept]))


def snapshot_prices(cells: DataFrame) -> DataFrame:
    """Per workbook, the as-of date and price and the provisional date and price.

    ``as_of``: column D of the first as-of row (its date) and of the row below
    (the price). ``provisional``: column A (date) and B (price) two rows above
    the actuals anchor. No row when the anchor or the date is missing.
    """
    return parsed_rows(cells, ("as_of", "provisional")).select("file", "kind", "date", "yr_qtr", "price")


def as_of_dates(cells: DataFrame) -> DataFrame:
    """``file, as_of_date, vintage``: each workbook's as-of date and its quarter."""
    return parsed_rows(cells, ("as_of",)).select("file", F.col("date").alias("as_of_date"),
                                                 F.col("yr_qtr").alias("vintage"))


def load_actuals(cells: DataFrame) -> DataFrame:
    """Settled quarterly rows below the actuals anchor, up to the first blank column-A row."""
    return parsed_rows(cells, ("actual",)).select("file", "yr_qtr", "date", *ACTUAL_COLS)


def load_estimates(cells: DataFrame) -> DataFrame:
    """Forecast rows under the ESTIMATES anchor, tagged with the vintage of the as-of date."""
    rows = parsed_rows(cells, ("estimate", "as_of"))
    vintage = F.max(F.when(F.col("kind") == "as_of", F.col("yr_qtr"))).over(Window.partitionBy("file"))
    return rows.withColumn("vintage", vintage).where("kind = 'estimate' and vintage is not null").select(
        "file", file_entity("file").alias("entity"), "vintage", "yr_qtr", "date", *ESTIMATE_COLS)


def load_fundamentals(cells: DataFrame) -> DataFrame:
    """Quarterly per-share fundamentals below the END anchor of the quarterly sheet."""
    return parsed_rows(cells, ("fundamental",)).select("file", "yr_qtr", "date", *FUNDAMENTAL_COLS)


def load_margins(cells: DataFrame) -> DataFrame:
    """Turn the quarter-by-year margin grid under QTR into one operating margin per quarter."""
    return parsed_rows(cells, ("margin",)).select("file", "yr_qtr", "op_margin")


def workbook_checks(cells: DataFrame) -> DataFrame:
    """Per file: its as-of date and whether it has forecasts, actuals and fundamentals (by their anchors)."""
    of = {s: F.col("sheet") == s for s in (ESTIMATES_SHEET, QUARTERLY_SHEET)}
    c = files_together(cells, (of[ESTIMATES_SHEET] & F.col("col").isin(1, AS_OF_COL)) | (of[QUARTERLY_SHEET] & _in_a()))

    def has(name: str, keys: Sequence[str]) -> Column:
        return F.coalesce(F.max(of[name] & _in_a() & F.col("text").isin(*keys)), F.lit(False))

    at = of[ESTIMATES_SHEET] & (F.col("col") == AS_OF_COL) & (F.col("row") == F.col("as_of"))
    return c.withColumn("as_of", _first_row(AS_OF_KEYS)).groupBy("file").agg(
        F.max(F.when(at, cell_date())).alias("as_of_date"), has(ESTIMATES_SHEET, ESTIMATES_KEYS).alias("estimates"),
        has(ESTIMATES_SHEET, ACTUALS_KEYS).alias("actuals"), has(QUARTERLY_SHEET, END_KEYS).alias("end"))


def sector_labels(cells: DataFrame) -> DataFrame:
    """Sector names of the operating label rows: ``file, row, sector`` (first row INDEX)."""
    lo, hi = SECTOR_OP_ROWS
    lab = (sheet(cells, SECTOR_SHEET).where(_in_a() & F.col("row").between(lo, hi) & F.col("text").isNotNull())
           .groupBy("file", "row").agg(F.max("text").alias("label")))
    return lab.select("file", "row", _sector(F.col("row"), F.col("label")).alias("sector"))


def _sector(row: Column, label: Column) -> Column:
    return F.when(row == SECTOR_OP_ROWS[0], F.lit(INDEX_NAME)).otherwise(sector_name(label))


def sector_measures(cells: DataFrame, with_reported: bool = True) -> DataFrame:
    """Operating (and reported) EPS and P/E per workbook, sector and year.

    The i-th reported row (from row 63) belongs to the i-th operating label
    (from row 8); estimate years have no reported cells, hence nulls.
    """
    (op_lo, op_hi), (rep_lo, rep_hi) = SECTOR_OP_ROWS, SECTOR_REP_ROWS
    kinds = {"op": F.col("row").between(op_lo, op_hi)} | ({"rep": F.col("row").between(rep_lo, rep_hi)} if with_reported else {})
    c = files_together(cells, (F.col("sheet") == SECTOR_SHEET) & reduce(or_, kinds.values(), F.col("row") == SECTOR_HEADER_ROW))
    c = c.select("file", "row", "col", "text", "num", _header_cells(F.col("row") == SECTOR_HEADER_ROW).alias("headers"),
                 F.collect_set(F.when(F.col("row") == SECTOR_SCAN_ROW, F.col("col"))).over(_sheet()).alias("scanned"))

    # A label opens its sector's row in every data column, so that missing cells give nulls.
    def entry(col: Column, kind: str | None = None, header: Column | None = None) -> Column:
        line = F.when(F.col("row") >= rep_lo, F.col("row") - (rep_lo - op_lo)).otherwise(F.col("row"))
        return F.struct(line.cast("int").alias("line"), col.alias("at"), F.lit(kind).cast("string").alias("kind"),
                        (F.lit(None) if header is None else header).cast("string").alias("header"))

    def opened(blank: Column) -> Column:
        return _let(first_gap(F.col("scanned"), blank + 2), lambda stop: F.transform(F.filter(
            "headers", lambda h: (h["col"] > blank) & (h["col"] < stop) & h["raw"].isNotNull()),
            lambda h: entry(h["col"], header=h["raw"])))

    label = kinds["op"] & _in_a() & F.col("text").isNotNull()
    entries = F.when(label, _let(first_gap(F.col("scanned"), F.lit(SECTOR_SCAN_START)), opened))
    for kind, rows in kinds.items():
        entries = entries.when(rows, F.array(entry(F.col("col"), kind)))
    name = F.when(F.col("header").isNotNull(), _sector(F.col("line"), F.col("text")))
    values = (c.select("file", "text", "num", F.inline(entries)).groupBy("file", "line", "at")
              .agg(F.max("header").alias("header"), F.max(name).alias("sector"),
                   *[F.max(F.when(F.col("kind") == k, F.col("num"))).alias(k) for k in kinds])
              .where("header is not null"))
    cols = {f"{k}_{suffix}": F.max(F.when(F.substring("header", -3, 3) == measure, F.col(k)))
            for k in kinds for suffix, measure in (("eps", "EPS"), ("pe", "P/E"))}
    return (values.groupBy("file", "line", F.substring("header", 1, 4).alias("year"))
            .agg(F.max("sector").alias("sector"), *[value.alias(c) for c, value in cols.items()])
            .select("file", "sector", "year", *cols))


def load_sectors(cells: DataFrame) -> DataFrame:
    """Operating EPS and P/E by year for the index and each sector of every workbook."""
    return sector_measures(cells, with_reported=False)


def clean_sector_names(cells: DataFrame) -> DataFrame:
    """Sector names of the sector-sheet label rows, the first being the index."""
    return sector_labels(cells)


def cell_dates(cells: DataFrame) -> DataFrame:
    """Column-A cells read as dates: a real date, or text starting ``M/D/YYYY``."""
    return (cells.where(F.col("col") == 1).groupBy("file", "sheet", "row")
                 .agg(F.max(cell_date()).alias("value")))


def clean_headers(cells: DataFrame) -> DataFrame:
    """Year headers and quarter labels of the margin grid, and sector-sheet year-measure headers."""
    on_grid, on_sectors = (F.col("sheet") == s for s in (ESTIMATES_SHEET, SECTOR_SHEET))
    c = (files_together(cells, on_grid | (on_sectors & (F.col("row") == SECTOR_HEADER_ROW)))
         .withColumn("qtr", _first_row(QTR_KEYS)))
    below = (F.col("row") > F.col("qtr")) & (F.col("row") <= F.col("qtr") + MARGIN_ROWS)
    kind = (F.when(on_sectors, "measure").when((F.col("row") == F.col("qtr")) & (F.col("col") >= MARGIN_FIRST_COL), "year")
             .when(below & _in_a(), "quarter"))
    clean = (F.when(F.col("kind") == "year", year_header("raw"))
              .when(F.col("kind") == "quarter", quarter_label("raw")).otherwise(measure_header("raw")))
    return (c.withColumn("kind", kind).where("kind is not null").groupBy("file", "sheet", "row", "col", "kind")
            .agg(F.max(raw_header()).alias("raw")).withColumn("clean", clean))


# --- DuckDB SQL stating what each sheet loader returns, written from the block rules --

_CELL_DATE = ("coalesce(date, CASE WHEN regexp_full_match(split_part(text, ' ', 1), "
              "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(text, ' ', 1), "
              "'%m/%d/%Y')::DATE END)")
_YQ = "strftime({d}, '%Y') || '-Q' || quarter({d})"
_RAW = "coalesce(text, CAST(TRY_CAST(num AS BIGINT) AS VARCHAR))"

CELL_DATE_SQL = f"""
SELECT file, sheet, row, max({_CELL_DATE}) AS value FROM sheet_cells WHERE col = 1 GROUP BY ALL
"""

_EST_LAYOUT = f"""
est AS (SELECT * FROM sheet_cells WHERE sheet = 'ESTIMATES&PEs'),
c1 AS (SELECT DISTINCT file, row, coalesce(text, '') AS text FROM est WHERE col = 1),
lay0 AS (
  SELECT f.file,
    (SELECT min(row) FROM c1 WHERE c1.file = f.file AND text IN ('Date', 'Data as of the close of:')) AS as_of_row,
    (SELECT min(row) FROM c1 WHERE c1.file = f.file AND text = 'ESTIMATES') AS est_row,
    (SELECT min(row) FROM c1 WHERE c1.file = f.file AND text IN ('ACTUALS', 'Actuals')) AS act_row,
    (SELECT min(row) FROM c1 WHERE c1.file = f.file AND text = 'QTR') AS qtr_row
  FROM (SELECT DISTINCT file FROM est) f),
lay AS (
  SELECT l.*,
    (SELECT min(p.row + 1) FROM c1 p WHERE p.file = l.file AND p.row >= l.est_row
       AND p.text NOT IN ('ACTUALS', 'Actuals')
       AND NOT EXISTS (SELECT 1 FROM c1 q WHERE q.file = l.file AND q.row = p.row + 1
                       AND q.text NOT IN ('ACTUALS', 'Actuals'))) AS est_stop,
    (SELECT min(p.row + 1) FROM c1 p WHERE p.file = l.file AND p.row >= l.act_row
       AND NOT EXISTS (SELECT 1 FROM c1 q WHERE q.file = l.file AND q.row = p.row + 1)) AS act_stop
  FROM lay0 l),
snap AS (
  SELECT l.file,
    max(CASE WHEN e.row = l.as_of_row AND e.col = 4 THEN {_CELL_DATE.replace('date', 'e.date').replace('text', 'e.text')} END) AS as_of_date,
    max(CASE WHEN e.row = l.as_of_row + 1 AND e.col = 4 THEN e.num END) AS as_of_price,
    max(CASE WHEN e.row = l.act_row - 2 AND e.col = 1 THEN {_CELL_DATE.replace('date', 'e.date').replace('text', 'e.text')} END) AS prov_date,
    max(CASE WHEN e.row = l.act_row - 2 AND e.col = 2 THEN e.num END) AS prov_price
  FROM lay l LEFT JOIN est e ON e.file = l.file GROUP BY l.file)"""

ANCHOR_ROWS_SQL = f"""
WITH {_EST_LAYOUT}
SELECT file, act_row AS anchor_row, act_stop AS stop_row FROM lay
"""

ANCHOR_COLS_SQL = """
WITH sec AS (SELECT * FROM sheet_cells WHERE sheet = 'SECTOR EPS'),
r8 AS (SELECT DISTINCT file, col FROM sec WHERE row = 8),
f AS (SELECT DISTINCT file FROM sec),
b AS (
  SELECT f.file, (SELECT min(c) FROM (SELECT 3 AS c UNION SELECT col + 1 FROM r8 WHERE r8.file = f.file AND col >= 3) g
                  WHERE NOT EXISTS (SELECT 1 FROM r8 WHERE r8.file = f.file AND r8.col = g.c)) AS blank_col
  FROM f)
SELECT b.file, b.blank_col, b.blank_col + 1 AS data_first,
       (SELECT min(c) FROM (SELECT b.blank_col + 2 AS c UNION SELECT col + 1 FROM r8
                             WHERE r8.file = b.file AND col >= b.blank_col + 2) g
        WHERE NOT EXISTS (SELECT 1 FROM r8 WHERE r8.file = b.file AND r8.col = g.c)) - 1 AS data_last
FROM b
"""

CELL_BLOCK_SQL = """
WITH q AS (SELECT * FROM sheet_cells WHERE sheet = 'QUARTERLY DATA'),
c1 AS (SELECT DISTINCT file, row, coalesce(text, '') AS text FROM q WHERE col = 1),
a AS (SELECT file, min(row) AS anchor_row FROM c1 WHERE text = 'END' GROUP BY file),
s AS (SELECT a.file, a.anchor_row,
        (SELECT min(p.row + 1) FROM c1 p WHERE p.file = a.file AND p.row >= a.anchor_row
           AND NOT EXISTS (SELECT 1 FROM c1 x WHERE x.file = a.file AND x.row = p.row + 1)) AS stop_row
      FROM a)
SELECT q.file, q.row,
       max(CASE WHEN col = 1 THEN date END) AS a_date, max(CASE WHEN col = 1 THEN text END) AS a_text,
       max(CASE WHEN col = 4 THEN num END) AS d, max(CASE WHEN col = 5 THEN num END) AS e,
       max(CASE WHEN col = 6 THEN num END) AS f, max(CASE WHEN col = 7 THEN num END) AS g,
       max(CASE WHEN col = 9 THEN num END) AS i
FROM q JOIN s ON s.file = q.file WHERE q.row > s.anchor_row AND q.row < s.stop_row
  AND q.col IN (1, 4, 5, 6, 7, 9)
GROUP BY q.file, q.row
"""

SNAPSHOT_PRICES_SQL = f"""
WITH {_EST_LAYOUT}
SELECT file, 'as_of' AS kind, as_of_date AS date, {_YQ.format(d='as_of_date')} AS yr_qtr,
       as_of_price AS price FROM snap WHERE as_of_date IS NOT NULL
UNION ALL
SELECT file, 'provisional', prov_date, {_YQ.format(d='prov_date')}, prov_price
FROM snap WHERE prov_date IS NOT NULL
"""


def _block_sql(cols: dict[str, int], lo: str, hi: str) -> str:
    picks = ", ".join(f"max(CASE WHEN e.col = {c} THEN e.num END) AS {n}" for n, c in cols.items())
    return f"""
  SELECT e.file, e.row, max(CASE WHEN e.col = 1 THEN {_CELL_DATE.replace('date', 'e.date').replace('text', 'e.text')} END) AS d, {picks}
  FROM est e JOIN lay l ON l.file = e.file
  WHERE e.row > l.{lo} AND e.row < l.{hi} GROUP BY e.file, e.row"""


LOAD_ACTUALS_SQL = f"""
WITH {_EST_LAYOUT}, b AS ({_block_sql(ACTUAL_COLS, 'act_row', 'act_stop')})
SELECT file, {_YQ.format(d='d')} AS yr_qtr, d AS date, {", ".join(ACTUAL_COLS)}
FROM b WHERE d IS NOT NULL
"""

LOAD_ESTIMATES_SQL = f"""
WITH {_EST_LAYOUT}, b AS ({_block_sql(ESTIMATE_COLS, 'est_row', 'est_stop')})
SELECT b.file, upper(split_part(b.file, '-eps-est', 1)) AS entity,
       {_YQ.format(d='s.as_of_date')} AS vintage, {_YQ.format(d='b.d')} AS yr_qtr, b.d AS date,
       {", ".join('b.' + c for c in ESTIMATE_COLS)}
FROM b JOIN snap s ON s.file = b.file WHERE b.d IS NOT NULL AND s.as_of_date IS NOT NULL
"""

LOAD_FUNDAMENTALS_SQL = f"""
WITH q AS (SELECT * FROM sheet_cells WHERE sheet = 'QUARTERLY DATA'),
c1 AS (SELECT DISTINCT file, row, coalesce(text, '') AS text FROM q WHERE col = 1),
a AS (SELECT file, min(row) AS anchor_row FROM c1 WHERE text = 'END' GROUP BY file),
s AS (SELECT a.file, a.anchor_row,
        (SELECT min(p.row + 1) FROM c1 p WHERE p.file = a.file AND p.row >= a.anchor_row
           AND NOT EXISTS (SELECT 1 FROM c1 x WHERE x.file = a.file AND x.row = p.row + 1)) AS stop_row
      FROM a),
b AS (
  SELECT q.file, q.row, max(CASE WHEN q.col = 1 THEN {_CELL_DATE.replace('date', 'q.date').replace('text', 'q.text')} END) AS d,
         {", ".join(f"max(CASE WHEN q.col = {c} THEN q.num END) AS {n}" for n, c in FUNDAMENTAL_COLS.items())}
  FROM q JOIN s ON s.file = q.file WHERE q.row > s.anchor_row AND q.row < s.stop_row
  GROUP BY q.file, q.row)
SELECT file, {_YQ.format(d='d')} AS yr_qtr, d AS date, {", ".join(FUNDAMENTAL_COLS)}
FROM b WHERE d IS NOT NULL
"""

LOAD_MARGINS_SQL = f"""
WITH {_EST_LAYOUT},
hdr AS (
  SELECT e.file, e.col, max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}) AS raw
  FROM est e JOIN lay l ON l.file = e.file WHERE e.row = l.qtr_row AND e.col >= 2 GROUP BY e.file, e.col),
stop AS (
  SELECT f.file, (SELECT min(c) FROM (SELECT 3 AS c UNION SELECT col + 1 FROM hdr h WHERE h.file = f.file AND col >= 3) g
                  WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.file = f.file AND h.col = g.c)) AS stop
  FROM (SELECT DISTINCT file FROM hdr) f),
years AS (SELECT h.file, h.col, split_part(h.raw, '*', 1) AS year FROM hdr h JOIN stop s ON s.file = h.file
          WHERE h.col < s.stop AND h.raw IS NOT NULL),
labels AS (
  SELECT e.file, e.row, split_part(max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}), ' ', 1) AS word
  FROM est e JOIN lay l ON l.file = e.file
  WHERE e.col = 1 AND e.row > l.qtr_row AND e.row <= l.qtr_row + 4 GROUP BY e.file, e.row),
vals AS (
  SELECT e.file, e.row, e.col, max(e.num) AS v FROM est e JOIN lay l ON l.file = e.file
  WHERE e.row > l.qtr_row AND e.row <= l.qtr_row + 4 AND e.col >= 2 GROUP BY ALL)
SELECT lb.file, y.year || '-' || lb.word AS yr_qtr, v.v AS op_margin
FROM labels lb JOIN years y ON y.file = lb.file
LEFT JOIN vals v ON v.file = lb.file AND v.row = lb.row AND v.col = y.col
WHERE lb.word IN ('Q1', 'Q2', 'Q3', 'Q4')
"""

_SECTOR_NAME = ("CASE WHEN row = 8 THEN 'INDEX' ELSE array_to_string(list_slice(string_split("
                "regexp_replace(split_part(label, ' (', 1), '\\s+$', ''), ' '), 3, 1000), '_') END")

CLEAN_SECTOR_NAMES_SQL = f"""
SELECT file, row, {_SECTOR_NAME} AS sector FROM (
  SELECT file, row, max(text) AS label FROM sheet_cells
  WHERE sheet = 'SECTOR EPS' AND col = 1 AND row BETWEEN 8 AND 19 AND text IS NOT NULL GROUP BY file, row)
"""


def _sector_sql(reported: bool) -> str:
    rows = "(s.row BETWEEN 8 AND 19 OR s.row BETWEEN 63 AND 74)" if reported else "s.row BETWEEN 8 AND 19"
    kinds = (("op", "rep") if reported else ("op",))
    picks = ", ".join(
        f"max(CASE WHEN kind = '{k}' AND measure = '{m}' THEN num END) AS {k}_{x}"
        for k in kinds for m, x in (("EPS", "eps"), ("P/E", "pe")))
    cols = ", ".join(f"w.{k}_{x}" for k in kinds for x in ("eps", "pe"))
    return f"""
WITH sec AS (SELECT * FROM sheet_cells WHERE sheet = 'SECTOR EPS'),
lay AS ({ANCHOR_COLS_SQL.replace('WITH sec AS', 'SELECT * FROM (WITH sec AS', 1)})),
hdr AS (
  SELECT s.file, s.col, max({_RAW.replace('text', 's.text').replace('num', 's.num')}) AS raw
  FROM sec s JOIN lay l ON l.file = s.file
  WHERE s.row = 6 AND s.col BETWEEN l.data_first AND l.data_last GROUP BY s.file, s.col
  HAVING max({_RAW.replace('text', 's.text').replace('num', 's.num')}) IS NOT NULL),
h AS (SELECT file, col, substr(raw, 1, 4) AS year, right(raw, 3) AS measure FROM hdr),
labels AS ({CLEAN_SECTOR_NAMES_SQL}),
vals AS (
  SELECT s.file, CASE WHEN s.row >= 63 THEN s.row - 55 ELSE s.row END AS row,
         CASE WHEN s.row >= 63 THEN 'rep' ELSE 'op' END AS kind, h.year, h.measure, s.num
  FROM sec s JOIN h ON h.file = s.file AND h.col = s.col WHERE {rows}),
w AS (SELECT file, row, year, {picks} FROM vals GROUP BY file, row, year),
years AS (SELECT DISTINCT file, year FROM h)
SELECT lb.file, lb.sector, y.year, {cols}
FROM labels lb JOIN years y ON y.file = lb.file
LEFT JOIN w ON w.file = lb.file AND w.row = lb.row AND w.year = y.year
"""


LOAD_SECTORS_SQL = _sector_sql(False)
SECTOR_MEASURES_SQL = _sector_sql(True)

CLEAN_HEADERS_SQL = f"""
WITH {_EST_LAYOUT}
SELECT e.file, e.sheet, e.row, e.col, 'year' AS kind, max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}) AS raw,
       split_part(max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}), '*', 1) AS clean
FROM est e JOIN lay l ON l.file = e.file WHERE e.row = l.qtr_row AND e.col >= 2 GROUP BY ALL
UNION ALL
SELECT e.file, e.sheet, e.row, 1, 'quarter', max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}),
       split_part(max({_RAW.replace('text', 'e.text').replace('num', 'e.num')}), ' ', 1)
FROM est e JOIN lay l ON l.file = e.file
WHERE e.col = 1 AND e.row > l.qtr_row AND e.row <= l.qtr_row + 4 GROUP BY ALL
UNION ALL
SELECT file, sheet, row, col, 'measure', max({_RAW}), substr(max({_RAW}), 1, 4) || ' ' || right(max({_RAW}), 3)
FROM sheet_cells WHERE sheet = 'SECTOR EPS' AND row = 6 GROUP BY ALL
"""
