import pytest

from table_helpers import assert_same_rows, data_dir, duck_for
from valuelens.operators import estimates as est
from valuelens.operators import estimates as est_mod
from valuelens.operators import valuation as val
from valuelens.plans import jobs

CASES = [
    ("live_estimates", est.LIVE_ESTIMATES_SQL, ["entity", "vintage", "yr_qtr"]),
    ("forward_eps", est.FORWARD_EPS_SQL, ["entity", "yr_qtr"]),
    ("current_vintage", est.CURRENT_VINTAGE_SQL, ["entity"]),
    ("trailing_pe", val.TRAILING_PE_SQL, ["entity", "yr_qtr"]),
    ("margin_pct", val.MARGIN_PCT_SQL, ["entity", "yr_qtr"]),
    ("earnings_quality", val.EARNINGS_QUALITY_SQL, ["entity", "yr_qtr"]),
    ("trailing_premium", val.TRAILING_PREMIUM_SQL, ["entity", "yr_qtr"]),
    ("year_end_actual", val.YEAR_END_ACTUAL_SQL, ["entity", "yr_qtr"]),
    ("year_end_rows", val.YEAR_END_ROWS_SQL, ["entity", "yr_qtr"]),
    ("covered_history", val.COVERED_HISTORY_SQL, ["entity", "yr_qtr"]),
    ("base_price", val.BASE_PRICE_SQL, ["entity"]),
    ("price_path", val.PRICE_PATH_SQL, ["entity", "measure", "yr_qtr"]),
    ("projected_pe", val.PROJECTED_PE_SQL, ["entity", "measure", "yr_qtr"]),
    ("history_with_forecast", val.HISTORY_WITH_FORECAST_SQL, ["entity", "yr_qtr"]),
    ("forward_premium", val.FORWARD_PREMIUM_SQL, ["entity", "measure", "yr_qtr"]),
    ("valuation_panel", val.VALUATION_PANEL_SQL, ["entity", "yr_qtr"]),
    ("forecast_vs_actual", val.FORECAST_VS_ACTUAL_SQL, ["entity", "measure", "vintage", "year"]),
    ("series_coverage", val.SERIES_COVERAGE_SQL, ["entity", "measure", "year"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, key):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(sql).fetchdf()
    assert_same_rows(got, want, key)


ACCURACY = [
    ("estimate_revisions", ["entity", "yr_qtr", "vintage"]),
    ("forecast_error", ["entity", "vintage", "yr_qtr"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", ACCURACY, ids=[c[0] for c in ACCURACY])
def test_accuracy_matches_sql(spark, folder, name, key):
    from valuelens.operators import accuracy as acc
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(getattr(acc, f"{name.upper()}_SQL")).fetchdf()
    assert_same_rows(got, want, key)


EST_COLS = ("entity string, vintage string, yr_qtr string, date date, op_eps double, rep_eps double, "
            "op_pe double, rep_pe double, op_eps_12m double, rep_eps_12m double")
HIST_COLS = ("entity string, yr_qtr string, date date, price double, op_eps double, rep_eps double, "
             "op_pe double, rep_pe double, op_eps_12m double, rep_eps_12m double, "
             "real_int_rate double, op_margin double, div_ps double, sales_ps double, "
             "bk_val_ps double, capex_ps double, divisor double")


def _est(spark, entity, vintage, targets):
    import datetime as dt
    rows = [(entity, vintage, q, dt.date(int(q[:4]), 3 * int(q[-1]), 28), e, e - 1, 10.0, 11.0,
             4 * e, 4 * e - 4) for q, e in targets]
    return spark.createDataFrame(rows, EST_COLS)


def test_forward_eps_and_premium_hand_case(spark):
    import datetime as dt
    quarters = ["2023-Q4", "2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4", "2025-Q1"]
    est = _est(spark, "E", "2024-Q1", list(zip(quarters, [9.0, 10.0, 11.0, 12.0, 13.0, 14.0])))
    est = est.unionByName(_est(spark, "F", "2024-Q1", list(zip(quarters[1:4], [1.0, 2.0, 3.0]))))
    fwd = {r.entity: (r.live_targets, r.fwd_op_eps) for r in est_mod.forward_eps(est).collect()}
    assert fwd == {"E": (5, 46.0), "F": (3, None)}
    hist = spark.createDataFrame(
        [("E", "2024-Q1", dt.date(2024, 3, 31), 1000.0) + (None,) * 6 + (2.0,) + (None,) * 6],
        HIST_COLS)
    got = {r.measure: r for r in val.forward_premium(hist, est).collect()}
    assert got["op"].fwd_eps == 46.0
    assert abs(got["op"].earnings_yield - 4.6) < 1e-12 and abs(got["op"].premium - 2.6) < 1e-12
    assert got["op"].rate == 2.0


def test_price_path_and_quality_hand_cases(spark):
    import datetime as dt
    quarters = ["2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4", "2025-Q1"]
    est = _est(spark, "E", "2024-Q1", [(q, 10.0) for q in quarters])
    ledger = spark.createDataFrame(
        [("E", "e-eps-est 2024 02 01.xlsx", dt.date(2024, 2, 1), "2024-Q1", True, None)],
        "entity string, file string, file_date date, yr_qtr string, used boolean, recorded_at timestamp")
    hist = spark.createDataFrame(
        [("E", "2023-Q4", dt.date(2023, 12, 31), 100.0, None, None, None, None, 40.0, 36.0,
          None, None, None, None, None, None, None),
         ("E", "2024-Q1", dt.date(2024, 3, 31), 120.0, None, None, None, None, 100.0, 89.9,
          None, None, None, None, None, None, None),
         ("E", "2024-Q2", dt.date(2024, 6, 30), 130.0) + (None,) * 13], HIST_COLS)
    path = {(r.measure, r.i): (r.fixed_price, r.incr_price)
            for r in val.price_path(hist, est, ledger).collect()}
    assert path[("op", 0)] == (120.0, 120.0)
    assert abs(path[("op", 4)][1] - 120.0 * 1.05) < 1e-9
    q = {r.yr_qtr: r.quality for r in val.earnings_quality(hist).collect()}
    assert q == {"2023-Q4": 90, "2024-Q1": 89, "2024-Q2": None}
