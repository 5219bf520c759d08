"""Build and merge stored tables: history loads, enrichment, and the three merges.

Merges are keyed anti-joins and unions, so settled rows are never rewritten
and each load touches only its own entities, quarters, years or vintages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import file_entity, workbook_date
from valuelens.operators import sheets as sh
from valuelens.operators.rates import quarter_end_rate
from valuelens.sources.tables import ESTIMATE_COLUMNS, HISTORY_COLUMNS

#: Columns of a workbook's actual rows.
ACTUAL_FIELDS = ["yr_qtr", "date", "price", "op_eps", "rep_eps", "op_pe", "rep_pe",
                 "op_eps_12m", "rep_eps_12m"]
#: Priority of a row's origin when two rows give the same quarter (lower wins).
SOURCE_PRIORITY = {"actual": 0, "as_of": 1, "provisional": 2}


def _one_per_quarter(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Of a workbook's parsed rows, the best one per quarter, its kind as ``source``.

    Per ``(file, yr_qtr)`` a row with operating EPS wins, then the latest date,
    then actual before as-of before provisional. A max-of-struct aggregate.
    """
    rows = rows.where(F.col("kind").isin(*SOURCE_PRIORITY)).withColumnRenamed("kind", "source")
    prio = F.coalesce(*[F.when(F.col("source") == k, F.lit(v)) for k, v in SOURCE_PRIORITY.items()])
    fields = [c for c in fields if c != "yr_qtr"] + ["source"]
    best = F.max(F.struct(F.col("op_eps").isNotNull().alias("_has"), F.col("date").alias("_d"),
                          (-prio).alias("_p"), *fields))
    return (rows.groupBy("file", "yr_qtr").agg(best.alias("b"))
                .select("file", "yr_qtr", *[F.col(f"b.{c}").alias(c) for c in fields]))


def append_provisional(cells: DataFrame) -> DataFrame:
    """A workbook's actual rows plus its price-only as-of and provisional rows, one per quarter."""
    return _one_per_quarter(sh.parsed_rows(cells, tuple(SOURCE_PRIORITY)), ACTUAL_FIELDS)


def enrich_workbooks(cells: DataFrame, rate_obs: DataFrame, entity_info: DataFrame,
                     with_provisional: bool = False) -> DataFrame:
    """Every workbook's actual rows with quarter-end real rate, operating margin and fundamentals.

    All blocks are parsed in one pass over the cells; margins and fundamentals
    are then looked up within each file's quarter, so no actual row is lost or
    repeated. ``with_provisional`` adds the price-only rows.
    """
    extra = ["op_margin", *sh.FUNDAMENTAL_COLS]
    rows = sh.parsed_rows(cells, (*(SOURCE_PRIORITY if with_provisional else ("actual",)), "margin", "fundamental"))
    quarter = Window.partitionBy("file", "yr_qtr")
    rows = rows.select("file", "kind", *ACTUAL_FIELDS, *[F.max(c).over(quarter).alias(c) for c in extra])
    rows = _one_per_quarter(rows, ACTUAL_FIELDS + extra) if with_provisional else rows.where("kind = 'actual'")
    rates = quarter_end_rate(rate_obs).select(
        F.col("series").alias("rate_series"), "yr_qtr", F.col("rate").alias("real_int_rate"))
    return (rows.withColumn("entity", file_entity("file"))
            .join(entity_info.select("entity", "rate_series"), "entity", "left")
            .join(rates, ["rate_series", "yr_qtr"], "left")
            .select("file", "entity", *ACTUAL_FIELDS, "real_int_rate", *extra))


def with_trailing_pe(df: DataFrame) -> DataFrame:
    """Recompute ``op_pe``/``rep_pe`` as price over trailing EPS (null for zero or null)."""
    return (df.withColumn("op_pe", F.try_divide(F.col("price"), F.col("op_eps_12m")))
              .withColumn("rep_pe", F.try_divide(F.col("price"), F.col("rep_eps_12m"))))


def newest_file(files: DataFrame) -> DataFrame:
    """Per entity, the file with the greatest ``(file_date, file)``: ``entity, file``."""
    best = F.max(F.struct("file_date", "file"))
    return files.groupBy("entity").agg(best["file"].alias("file"))


def newest_with_anchor(bounds: DataFrame, anchor: str) -> DataFrame:
    """Per entity, the newest workbook (by name date, then name) whose ``anchor`` is present."""
    files = bounds.where(F.col(anchor).isNotNull()).select(
        "file", file_entity("file").alias("entity"), workbook_date("file").alias("file_date"))
    return newest_file(files.where(F.col("file_date").isNotNull()))


def merge_history(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Merge a history load into stored history, adding ``source``.

    A stored quarter with operating EPS is settled and kept. Every other stored
    quarter of an entity that has a load gives way to the load (or disappears
    when the load lacks it); entities without a load keep their rows.
    """
    settled = stored.where(F.col("op_eps").isNotNull())
    keys = settled.select("entity", "yr_qtr")
    loaded = load.select("entity").distinct()
    new = load.join(keys, ["entity", "yr_qtr"], "left_anti")
    kept = stored.where(F.col("op_eps").isNull()).join(loaded, "entity", "left_anti")
    return (settled.withColumn("source", F.lit("stored"))
            .unionByName(new.withColumn("source", F.lit("load")), allowMissingColumns=True)
            .unionByName(kept.withColumn("source", F.lit("stored"))))


def merge_sectors(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Merge a sector load into the stored panel, adding ``source``.

    A stored year is settled when its INDEX row has reported EPS; settled
    years keep all stored rows. Other years present in the load are replaced
    by the load's rows; stored years absent from the load stay.
    """
    settled_years = (stored.where((F.col("sector") == "INDEX") & F.col("rep_eps").isNotNull())
                           .select("entity", "year").distinct())
    load_years = load.select("entity", "year").distinct()
    settled = stored.join(settled_years, ["entity", "year"], "left_semi")
    new = load.join(settled_years, ["entity", "year"], "left_anti")
    kept = (stored.join(settled_years, ["entity", "year"], "left_anti")
                  .join(load_years, ["entity", "year"], "left_anti"))
    return (settled.withColumn("source", F.lit("stored"))
            .unionByName(new.withColumn("source", F.lit("load")))
            .unionByName(kept.withColumn("source", F.lit("stored"))))


def replace_vintage(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Each loaded ``(entity, vintage)`` replaces all its stored rows; others stay.

    ``load`` holds the rows of one file per ``(entity, vintage)`` (see
    :func:`newest_per_vintage`).
    """
    vint = load.select("entity", "vintage").distinct()
    kept = stored.join(vint, ["entity", "vintage"], "left_anti")
    return (kept.select(*ESTIMATE_COLUMNS).withColumn("source", F.lit("stored"))
            .unionByName(load.select(*ESTIMATE_COLUMNS).withColumn("source", F.lit("load"))))


def newest_per_vintage(estimates_load: DataFrame) -> DataFrame:
    """Keep, per ``(entity, vintage)``, only the rows of the newest file (name date, name)."""
    files = (estimates_load.select("entity", "vintage", "file").distinct()
             .withColumn("file_date", workbook_date("file")))
    best = (files.groupBy("entity", "vintage")
                 .agg(F.max(F.struct("file_date", "file"))["file"].alias("file")))
    return estimates_load.join(best, ["entity", "vintage", "file"], "left_semi")


def normalize_types(history: DataFrame) -> DataFrame:
    """Cast every double measure to single precision, as the stored files use."""
    return history.select(*[F.col(c).cast("float").alias(c) if t == "double" else F.col(c)
                            for c, t in history.dtypes])


def settled_periods(history: DataFrame, panel: DataFrame) -> DataFrame:
    """Settled quarters (operating EPS present) and years (index reported EPS known)."""
    q = history.where(F.col("op_eps").isNotNull()).select(
        "entity", F.lit("quarter").alias("kind"), F.col("yr_qtr").alias("period"))
    y = panel.where((F.col("sector") == "INDEX") & F.col("rep_eps").isNotNull()).select(
        "entity", F.lit("year").alias("kind"), F.col("year").alias("period"))
    return q.unionByName(y).distinct()


SETTLED_PERIODS_SQL = """
SELECT DISTINCT entity, 'quarter' AS kind, yr_qtr AS period FROM quarterly_history
WHERE op_eps IS NOT NULL
UNION
SELECT DISTINCT entity, 'year', year FROM sector_panel WHERE sector = 'INDEX' AND rep_eps IS NOT NULL
"""

NORMALIZE_TYPES_SQL = "SELECT entity, yr_qtr, date, " + ", ".join(
    f"{c}::FLOAT AS {c}" for c in HISTORY_COLUMNS[3:]) + " FROM quarterly_history"



def _duckdb_sql() -> dict[str, str]:
    """DuckDB SQL stating what the loads and merges return, for tests against the tables."""
    from valuelens.operators.rates import QUARTER_END_RATE_SQL
    from valuelens.operators.sheets import (_EST_LAYOUT, _YQ, LOAD_ACTUALS_SQL, LOAD_ESTIMATES_SQL,
                                            LOAD_FUNDAMENTALS_SQL, LOAD_MARGINS_SQL,
                                            SECTOR_MEASURES_SQL)
    fields = ", ".join(ACTUAL_FIELDS[1:])
    appended = f"""
WITH {_EST_LAYOUT},
act AS ({LOAD_ACTUALS_SQL}),
rows AS (
  SELECT file, yr_qtr, {fields}, 'actual' AS source, 0 AS prio FROM act
  UNION ALL
  SELECT file, {_YQ.format(d='as_of_date')}, as_of_date, as_of_price, NULL, NULL, NULL, NULL, NULL, NULL,
         'as_of', 1 FROM snap WHERE as_of_date IS NOT NULL
  UNION ALL
  SELECT file, {_YQ.format(d='prov_date')}, prov_date, prov_price, NULL, NULL, NULL, NULL, NULL, NULL,
         'provisional', 2 FROM snap WHERE prov_date IS NOT NULL)
SELECT file, yr_qtr, {fields}, source FROM (
  SELECT *, row_number() OVER (PARTITION BY file, yr_qtr
                               ORDER BY (op_eps IS NOT NULL) DESC, date DESC, prio) AS rn
  FROM rows) WHERE rn = 1
"""
    enrich = f"""
WITH act AS ({LOAD_ACTUALS_SQL}), mar AS ({LOAD_MARGINS_SQL}), fun AS ({LOAD_FUNDAMENTALS_SQL}),
qer AS ({QUARTER_END_RATE_SQL}),
m AS (SELECT file, yr_qtr, max(op_margin) AS op_margin FROM mar GROUP BY ALL),
f AS (SELECT file, yr_qtr, max(div_ps) AS div_ps, max(sales_ps) AS sales_ps, max(bk_val_ps) AS bk_val_ps,
             max(capex_ps) AS capex_ps, max(divisor) AS divisor FROM fun GROUP BY ALL)
SELECT a.file, upper(split_part(a.file, '-eps-est', 1)) AS entity, a.yr_qtr, a.date, a.price, a.op_eps,
       a.rep_eps, a.op_pe, a.rep_pe, a.op_eps_12m, a.rep_eps_12m, r.rate AS real_int_rate, m.op_margin,
       f.div_ps, f.sales_ps, f.bk_val_ps, f.capex_ps, f.divisor
FROM act a
LEFT JOIN entity_info ei ON ei.entity = upper(split_part(a.file, '-eps-est', 1))
LEFT JOIN qer r ON r.series = ei.rate_series AND r.yr_qtr = a.yr_qtr
LEFT JOIN m ON m.file = a.file AND m.yr_qtr = a.yr_qtr
LEFT JOIN f ON f.file = a.file AND f.yr_qtr = a.yr_qtr
"""
    name_date = ("try_strptime(regexp_extract(file, ' ([0-9]{4} [0-9]{2} [0-9]{2})( r[0-9]+)?\\.xlsx$', 1), "
                 "'%Y %m %d')::DATE")
    merge_hist = f"""
WITH app AS ({appended}),
withact AS (SELECT DISTINCT file FROM sheet_cells
            WHERE sheet = 'ESTIMATES&PEs' AND col = 1 AND text IN ('ACTUALS', 'Actuals')),
cand AS (SELECT file, upper(split_part(file, '-eps-est', 1)) AS entity, {name_date} AS fdate FROM withact),
newest AS (SELECT entity, arg_max(file, (fdate, file)) AS file FROM cand WHERE fdate IS NOT NULL
           GROUP BY entity),
load AS (SELECT n.entity, a.* EXCLUDE (file, source) FROM app a JOIN newest n ON n.file = a.file),
st AS (SELECT entity, {", ".join(ACTUAL_FIELDS)} FROM quarterly_history)
SELECT entity, {", ".join(ACTUAL_FIELDS)}, 'stored' AS source FROM st WHERE op_eps IS NOT NULL
UNION ALL
SELECT entity, {", ".join(ACTUAL_FIELDS)}, 'load' FROM load l
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.entity = l.entity AND st.yr_qtr = l.yr_qtr
                  AND st.op_eps IS NOT NULL)
UNION ALL
SELECT entity, {", ".join(ACTUAL_FIELDS)}, 'stored' FROM st
WHERE op_eps IS NULL AND entity NOT IN (SELECT entity FROM load)
"""
    merge_sec = f"""
WITH sm AS ({SECTOR_MEASURES_SQL}),
cand AS (SELECT DISTINCT file, upper(split_part(file, '-eps-est', 1)) AS entity, {name_date} AS fdate
         FROM sheet_cells WHERE sheet = 'SECTOR EPS'),
newest AS (SELECT entity, arg_max(file, (fdate, file)) AS file FROM cand WHERE fdate IS NOT NULL
           GROUP BY entity),
load AS (SELECT n.entity, s.year, s.sector, s.op_eps, s.op_pe, s.rep_eps, s.rep_pe
         FROM sm s JOIN newest n ON n.file = s.file),
settled AS (SELECT DISTINCT entity, year FROM sector_panel WHERE sector = 'INDEX' AND rep_eps IS NOT NULL)
SELECT p.*, 'stored' AS source FROM sector_panel p WHERE (entity, year) IN (SELECT * FROM settled)
UNION ALL
SELECT l.entity, l.year, l.sector, l.op_eps, l.op_pe, l.rep_eps, l.rep_pe, 'load' FROM load l
WHERE (l.entity, l.year) NOT IN (SELECT * FROM settled)
UNION ALL
SELECT p.*, 'stored' FROM sector_panel p
WHERE (entity, year) NOT IN (SELECT * FROM settled)
  AND (entity, year) NOT IN (SELECT DISTINCT entity, year FROM load)
"""
    replace = f"""
WITH le AS ({LOAD_ESTIMATES_SQL}),
best AS (SELECT entity, vintage, arg_max(file, ({name_date}, file)) AS file
         FROM (SELECT DISTINCT entity, vintage, file FROM le) GROUP BY entity, vintage),
load AS (SELECT le.* FROM le JOIN best b ON b.entity = le.entity AND b.vintage = le.vintage
         AND b.file = le.file)
SELECT e.*, 'stored' AS source FROM estimate_vintages e
WHERE (entity, vintage) NOT IN (SELECT entity, vintage FROM load)
UNION ALL
SELECT entity, vintage, yr_qtr, date, op_eps, rep_eps, op_pe, rep_pe, op_eps_12m, rep_eps_12m, 'load'
FROM load
"""
    return {"append_provisional": appended, "enrich_history": enrich, "merge_history": merge_hist,
            "merge_sectors": merge_sec, "replace_vintage": replace}


DUCKDB_SQL = _duckdb_sql()
APPEND_PROVISIONAL_SQL = DUCKDB_SQL["append_provisional"]
ENRICH_HISTORY_SQL = DUCKDB_SQL["enrich_history"]
MERGE_HISTORY_SQL = DUCKDB_SQL["merge_history"]
MERGE_SECTORS_SQL = DUCKDB_SQL["merge_sectors"]
REPLACE_VINTAGE_SQL = DUCKDB_SQL["replace_vintage"]
