"""Valuation series over quarterly history and forecast vintages.

Trailing and projected P/E, margins, earnings quality, trailing and forward
equity premiums, forecast-versus-actual tables and their coverage. Divisions
use ``try_divide`` so a zero or null divisor gives null rather than an error
(Spark's ANSI mode) or an infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.periods import is_fourth_quarter, key_year
from valuelens.operators.estimates import (FORWARD_EPS_SQL, LIVE_ESTIMATES_SQL,
                                           current_live_targets, forward_eps,
                                           live_estimates)

#: Yearly price growth of the growing projection path, and its quarterly factor.
ANNUAL_PRICE_GROWTH = 1.05
QUARTERLY_PRICE_FACTOR = ANNUAL_PRICE_GROWTH ** 0.25

#: Report measures: name and the trailing 12-month EPS column each uses.
MEASURES = (("op", "op_eps_12m"), ("rep", "rep_eps_12m"))


def _div(a, b) -> F.Column:
    return F.try_divide(a, b)


def trailing_pe(history: DataFrame) -> DataFrame:
    """Trailing P/E per quarter: price over operating and reported 12-month EPS."""
    return history.select("entity", "yr_qtr",
                          _div(F.col("price"), F.col("op_eps_12m")).alias("op_pe"),
                          _div(F.col("price"), F.col("rep_eps_12m")).alias("rep_pe"))


TRAILING_PE_SQL = """
SELECT entity, yr_qtr,
       CASE WHEN op_eps_12m <> 0 THEN price / op_eps_12m END AS op_pe,
       CASE WHEN rep_eps_12m <> 0 THEN price / rep_eps_12m END AS rep_pe
FROM quarterly_history
"""


def margin_pct(history: DataFrame) -> DataFrame:
    """Operating margin per quarter in percent."""
    return history.select("entity", "yr_qtr", (F.col("op_margin") * 100).alias("margin"))


MARGIN_PCT_SQL = "SELECT entity, yr_qtr, op_margin * 100 AS margin FROM quarterly_history"


def quality_expr(rep: str = "rep_eps_12m", op: str = "op_eps_12m") -> F.Column:
    """Reported over operating trailing EPS in whole percent, truncated toward zero."""
    return (_div(F.col(rep), F.col(op)) * 100).try_cast("int")


def earnings_quality(history: DataFrame) -> DataFrame:
    """Quality of earnings per quarter (89.9 reported over 100 operating gives 89)."""
    return history.select("entity", "yr_qtr", quality_expr().alias("quality"))


EARNINGS_QUALITY_SQL = """
SELECT entity, yr_qtr,
       CASE WHEN op_eps_12m <> 0 THEN trunc(rep_eps_12m / op_eps_12m * 100)::INTEGER END AS quality
FROM quarterly_history
"""


def trailing_premium_expr() -> F.Column:
    """Reported trailing earnings yield less the real rate, in percentage points."""
    return _div(F.col("rep_eps_12m"), F.col("price")) * 100 - F.col("real_int_rate")


def trailing_premium(history: DataFrame) -> DataFrame:
    """Equity premium from trailing earnings: reported earnings yield less the real rate."""
    return history.select("entity", "yr_qtr", trailing_premium_expr().alias("premium"))


TRAILING_PREMIUM_SQL = """
SELECT entity, yr_qtr,
       CASE WHEN price <> 0 THEN rep_eps_12m / price * 100 - real_int_rate END AS premium
FROM quarterly_history
"""


def year_end_actual(history: DataFrame) -> DataFrame:
    """Actual calendar-year EPS: trailing 12-month EPS in fourth quarters, null elsewhere."""
    q4 = is_fourth_quarter("yr_qtr")
    return history.select("entity", "yr_qtr",
                          F.when(q4, F.col("op_eps_12m")).alias("op_actual"),
                          F.when(q4, F.col("rep_eps_12m")).alias("rep_actual"))


YEAR_END_ACTUAL_SQL = """
SELECT entity, yr_qtr,
       CASE WHEN yr_qtr LIKE '%4' THEN op_eps_12m END AS op_actual,
       CASE WHEN yr_qtr LIKE '%4' THEN rep_eps_12m END AS rep_actual
FROM quarterly_history
"""


def year_end_rows(history: DataFrame) -> DataFrame:
    """Fourth-quarter rows: each year's trailing earnings and year-end rate."""
    return (history.where(is_fourth_quarter("yr_qtr"))
                   .select("entity", key_year("yr_qtr").alias("year"), "yr_qtr",
                           "op_eps_12m", "rep_eps_12m", "real_int_rate"))


YEAR_END_ROWS_SQL = """
SELECT entity, substr(yr_qtr, 1, 4) AS year, yr_qtr, op_eps_12m, rep_eps_12m, real_int_rate
FROM quarterly_history WHERE yr_qtr LIKE '%4'
"""


def covered_history(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """History quarters that are a vintage of the same entity (each row once)."""
    vintages = estimates.select("entity", F.col("vintage").alias("yr_qtr"))
    return (history.join(vintages, ["entity", "yr_qtr"], "left_semi")
                   .select("entity", "yr_qtr", "date", "price", "op_eps_12m", "rep_eps_12m",
                           "op_margin", "real_int_rate"))


COVERED_HISTORY_SQL = """
SELECT entity, yr_qtr, date, price, op_eps_12m, rep_eps_12m, op_margin, real_int_rate
FROM quarterly_history h
WHERE EXISTS (SELECT 1 FROM estimate_vintages e WHERE e.entity = h.entity AND e.vintage = h.yr_qtr)
"""


def base_price(history: DataFrame) -> DataFrame:
    """Per entity, the price of the last quarter that has trailing EPS (per measure)."""
    def last_price(eps: str) -> F.Column:
        return F.max(F.when(F.col(eps).isNotNull(), F.struct("yr_qtr", "price")))["price"]
    return history.groupBy("entity").agg(last_price("op_eps_12m").alias("base_op"),
                                         last_price("rep_eps_12m").alias("base_rep"))


BASE_PRICE_SQL = """
SELECT entity,
       arg_max(price, yr_qtr) FILTER (WHERE op_eps_12m IS NOT NULL) AS base_op,
       arg_max(price, yr_qtr) FILTER (WHERE rep_eps_12m IS NOT NULL) AS base_rep
FROM quarterly_history GROUP BY entity
"""


def _by_measure(df: DataFrame, cols: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per input row and measure: ``cols`` maps an output name to (op col, rep col)."""
    structs = [F.struct(F.lit(m).alias("measure"),
                        *[F.col(pair[i]).alias(name) for name, pair in cols.items()])
               for i, m in enumerate(("op", "rep"))]
    keep = [c for c in df.columns if c not in {p for pair in cols.values() for p in pair}]
    return df.select(*keep, F.inline(F.array(*structs)))


def price_path(history: DataFrame, estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flat and growing (5 percent a year) price paths over the current vintage's targets."""
    live = (current_live_targets(estimates, ledger)
            .select("entity", "yr_qtr", "pos",
                    F.explode(F.array(*[F.lit(m) for m, _ in MEASURES])).alias("measure")))
    bases = _by_measure(base_price(history), {"base": ("base_op", "base_rep")})
    g = F.lit(QUARTERLY_PRICE_FACTOR)
    return (live.join(bases, ["entity", "measure"], "left")
                .select("entity", "measure", "yr_qtr", F.col("pos").cast("int").alias("i"),
                        F.col("base").alias("fixed_price"),
                        (F.col("base") * F.pow(g, F.col("pos"))).alias("incr_price")))


def _current_live_sql() -> str:
    return """
cur AS (SELECT entity, arg_max(yr_qtr, (file_date, file)) AS vintage
        FROM ledger_entries WHERE used GROUP BY entity),
live AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.entity ORDER BY e.yr_qtr) - 1 AS pos
  FROM estimate_vintages e JOIN cur ON e.entity = cur.entity AND e.vintage = cur.vintage
  WHERE e.date IS NOT NULL AND op_eps IS NOT NULL AND rep_eps IS NOT NULL AND op_pe IS NOT NULL
    AND rep_pe IS NOT NULL AND op_eps_12m IS NOT NULL AND rep_eps_12m IS NOT NULL
    AND e.yr_qtr >= e.vintage),
base AS (
  SELECT entity, 'op' AS measure, arg_max(price, yr_qtr) FILTER (WHERE op_eps_12m IS NOT NULL) AS base
  FROM quarterly_history GROUP BY entity
  UNION ALL
  SELECT entity, 'rep', arg_max(price, yr_qtr) FILTER (WHERE rep_eps_12m IS NOT NULL)
  FROM quarterly_history GROUP BY entity)"""


PRICE_PATH_SQL = f"""
WITH {_current_live_sql()}
SELECT l.entity, m.measure, l.yr_qtr, l.pos::INTEGER AS i, b.base AS fixed_price,
       b.base * power(power(1.05, 0.25), l.pos) AS incr_price
FROM live l CROSS JOIN (VALUES ('op'), ('rep')) m(measure)
LEFT JOIN base b ON b.entity = l.entity AND b.measure = m.measure
"""


def projected_pe(history: DataFrame, estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Historical P/E beside projected P/E under a flat and a growing price path."""
    hist = _by_measure(history.select("entity", "yr_qtr", "price", "op_eps_12m", "rep_eps_12m"),
                       {"eps": ("op_eps_12m", "rep_eps_12m")})
    hist = hist.select("entity", "measure", "yr_qtr", _div(F.col("price"), F.col("eps")).alias("pe"))
    live = _by_measure(current_live_targets(estimates, ledger)
                       .select("entity", "yr_qtr", "pos", "op_eps_12m", "rep_eps_12m"),
                       {"leps": ("op_eps_12m", "rep_eps_12m")})
    bases = _by_measure(base_price(history), {"base": ("base_op", "base_rep")})
    g = F.lit(QUARTERLY_PRICE_FACTOR)
    proj = (live.join(bases, ["entity", "measure"], "left")
                .select("entity", "measure", "yr_qtr",
                        _div(F.col("base"), F.col("leps")).alias("fix_proj_pe"),
                        _div(F.col("base") * F.pow(g, F.col("pos")), F.col("leps"))
                        .alias("incr_proj_pe")))
    return (hist.join(proj, ["entity", "measure", "yr_qtr"], "full")
                .select("entity", "measure", "yr_qtr", "pe", "fix_proj_pe", "incr_proj_pe"))


PROJECTED_PE_SQL = f"""
WITH {_current_live_sql()},
hist AS (
  SELECT entity, 'op' AS measure, yr_qtr, CASE WHEN op_eps_12m <> 0 THEN price / op_eps_12m END AS pe
  FROM quarterly_history
  UNION ALL
  SELECT entity, 'rep', yr_qtr, CASE WHEN rep_eps_12m <> 0 THEN price / rep_eps_12m END
  FROM quarterly_history),
proj AS (
  SELECT l.entity, m.measure, l.yr_qtr,
         CASE WHEN m.eps <> 0 THEN b.base / m.eps END AS fix_proj_pe,
         CASE WHEN m.eps <> 0 THEN b.base * power(power(1.05, 0.25), l.pos) / m.eps END AS incr_proj_pe
  FROM live l
  CROSS JOIN LATERAL (VALUES ('op', l.op_eps_12m), ('rep', l.rep_eps_12m)) m(measure, eps)
  LEFT JOIN base b ON b.entity = l.entity AND b.measure = m.measure)
SELECT coalesce(h.entity, p.entity) AS entity, coalesce(h.measure, p.measure) AS measure,
       coalesce(h.yr_qtr, p.yr_qtr) AS yr_qtr, h.pe, p.fix_proj_pe, p.incr_proj_pe
FROM hist h FULL OUTER JOIN proj p
  ON h.entity = p.entity AND h.measure = p.measure AND h.yr_qtr = p.yr_qtr
"""


def history_with_forecast(history: DataFrame, estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """One timeline per entity: actual trailing EPS beside the current vintage's projection."""
    hist = history.select("entity", "yr_qtr", F.col("op_eps_12m").alias("hist_op_eps_12m"),
                          F.col("rep_eps_12m").alias("hist_rep_eps_12m"))
    proj = current_live_targets(estimates, ledger).select(
        "entity", "yr_qtr", F.col("op_eps_12m").alias("proj_op_eps_12m"),
        F.col("rep_eps_12m").alias("proj_rep_eps_12m"))
    return hist.join(proj, ["entity", "yr_qtr"], "full")


HISTORY_WITH_FORECAST_SQL = f"""
WITH {_current_live_sql()}
SELECT coalesce(h.entity, l.entity) AS entity, coalesce(h.yr_qtr, l.yr_qtr) AS yr_qtr,
       h.op_eps_12m AS hist_op_eps_12m, h.rep_eps_12m AS hist_rep_eps_12m,
       l.op_eps_12m AS proj_op_eps_12m, l.rep_eps_12m AS proj_rep_eps_12m
FROM quarterly_history h FULL OUTER JOIN live l ON h.entity = l.entity AND h.yr_qtr = l.yr_qtr
"""


def quarter_labels(history: DataFrame, estimates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Axis labels of actual and projected quarters: the full key in first quarters, else ``Qn``."""
    label = F.when(F.col("yr_qtr").endswith("1"), F.col("yr_qtr")).otherwise(F.right("yr_qtr", F.lit(2)))
    return history_with_forecast(history, estimates, ledger).select("entity", "yr_qtr", label.alias("label"))


def forward_premium(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Forward earnings yield from each quarter's own vintage and its premium over the rate."""
    fwd = forward_eps(estimates)
    rows = history.select("entity", "yr_qtr", "price", "real_int_rate").join(
        fwd, ["entity", "yr_qtr"], "inner")
    per = _by_measure(rows, {"fwd_eps": ("fwd_op_eps", "fwd_rep_eps")})
    ey = _div(F.col("fwd_eps") * 100, F.col("price"))
    return per.select("entity", "measure", "yr_qtr", "fwd_eps", ey.alias("earnings_yield"),
                      (ey - F.col("real_int_rate")).alias("premium"),
                      F.col("real_int_rate").alias("rate"))


FORWARD_PREMIUM_SQL = f"""
WITH fwd AS ({FORWARD_EPS_SQL}),
rows AS (
  SELECT h.entity, h.yr_qtr, h.price, h.real_int_rate, m.measure, m.fwd_eps
  FROM quarterly_history h JOIN fwd f ON f.entity = h.entity AND f.yr_qtr = h.yr_qtr
  CROSS JOIN LATERAL (VALUES ('op', f.fwd_op_eps), ('rep', f.fwd_rep_eps)) m(measure, fwd_eps))
SELECT entity, measure, yr_qtr, fwd_eps,
       CASE WHEN price <> 0 THEN fwd_eps * 100 / price END AS earnings_yield,
       CASE WHEN price <> 0 THEN fwd_eps * 100 / price END - real_int_rate AS premium,
       real_int_rate AS rate
FROM rows
"""


def valuation_panel(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """One valuation row per covered history quarter (trailing and forward measures)."""
    fwd = forward_eps(estimates).select("entity", "yr_qtr", "fwd_op_eps")
    rows = history.join(fwd, ["entity", "yr_qtr"], "inner")
    fy = _div(F.col("fwd_op_eps") * 100, F.col("price"))
    return rows.select(
        "entity", "yr_qtr",
        _div(F.col("price"), F.col("op_eps_12m")).alias("op_pe"),
        _div(F.col("price"), F.col("rep_eps_12m")).alias("rep_pe"),
        (F.col("op_margin") * 100).alias("margin"),
        quality_expr().alias("quality"),
        (_div(F.col("rep_eps_12m") * 100, F.col("price")) - F.col("real_int_rate"))
        .alias("trailing_premium"),
        "fwd_op_eps", fy.alias("fwd_yield"), (fy - F.col("real_int_rate")).alias("fwd_premium"))


VALUATION_PANEL_SQL = f"""
WITH fwd AS ({FORWARD_EPS_SQL})
SELECT h.entity, h.yr_qtr,
       CASE WHEN op_eps_12m <> 0 THEN price / op_eps_12m END AS op_pe,
       CASE WHEN rep_eps_12m <> 0 THEN price / rep_eps_12m END AS rep_pe,
       op_margin * 100 AS margin,
       CASE WHEN op_eps_12m <> 0 THEN trunc(rep_eps_12m / op_eps_12m * 100)::INTEGER END AS quality,
       CASE WHEN price <> 0 THEN rep_eps_12m * 100 / price END - real_int_rate AS trailing_premium,
       f.fwd_op_eps,
       CASE WHEN price <> 0 THEN f.fwd_op_eps * 100 / price END AS fwd_yield,
       CASE WHEN price <> 0 THEN f.fwd_op_eps * 100 / price END - real_int_rate AS fwd_premium
FROM quarterly_history h JOIN fwd f ON f.entity = h.entity AND f.yr_qtr = h.yr_qtr
"""


def forecast_vs_actual(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per covered vintage, the year-end 12-month EPS forecasts for its own and later years.

    ``actual`` is the history trailing EPS at the vintage quarter when that is
    a fourth quarter.
    """
    live = (live_estimates(estimates)
            .where(is_fourth_quarter("yr_qtr") & (key_year("yr_qtr") >= key_year("vintage")))
            .select("entity", "vintage", key_year("yr_qtr").alias("year"),
                    "op_eps_12m", "rep_eps_12m"))
    hist = history.select("entity", F.col("yr_qtr").alias("vintage"),
                          F.col("op_eps_12m").alias("h_op"), F.col("rep_eps_12m").alias("h_rep"))
    rows = live.join(hist, ["entity", "vintage"], "inner")
    per = _by_measure(rows, {"forecast": ("op_eps_12m", "rep_eps_12m"), "hist": ("h_op", "h_rep")})
    return per.select("entity", "measure", "vintage", "year", "forecast",
                      F.when(is_fourth_quarter("vintage"), F.col("hist")).alias("actual"))


FORECAST_VS_ACTUAL_SQL = f"""
WITH live AS ({LIVE_ESTIMATES_SQL}),
rows AS (
  SELECT l.entity, l.vintage, substr(l.yr_qtr, 1, 4) AS year, m.measure, m.forecast, m.hist
  FROM live l JOIN quarterly_history h ON h.entity = l.entity AND h.yr_qtr = l.vintage
  CROSS JOIN LATERAL (VALUES ('op', l.op_eps_12m, h.op_eps_12m),
                             ('rep', l.rep_eps_12m, h.rep_eps_12m)) m(measure, forecast, hist)
  WHERE l.yr_qtr LIKE '%4' AND substr(l.yr_qtr, 1, 4) >= substr(l.vintage, 1, 4))
SELECT entity, measure, vintage, year, forecast,
       CASE WHEN vintage LIKE '%4' THEN hist END AS actual
FROM rows
"""


def series_coverage(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per entity, measure and forecast year, how many covered vintages forecast that year."""
    return (forecast_vs_actual(history, estimates)
            .groupBy("entity", "measure", "year")
            .agg(F.count("forecast").alias("points")))


SERIES_COVERAGE_SQL = f"""
SELECT entity, measure, year, count(forecast) AS points
FROM ({FORECAST_VS_ACTUAL_SQL}) GROUP BY entity, measure, year
"""
