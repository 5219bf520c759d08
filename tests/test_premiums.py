"""Premium comparisons, missing vintages and quarter labels on small tables worked out by hand."""

import datetime as dt

import pytest

from table_helpers import data_dir
from valuelens.operators import premiums, rates, valuation
from valuelens.plans import jobs, reports

HISTORY = "entity string, yr_qtr string, price double, op_eps_12m double, rep_eps_12m double, real_int_rate double"
ESTIMATES = ("entity string, vintage string, date date, yr_qtr string, op_eps double, rep_eps double, "
             "op_eps_12m double, rep_eps_12m double, op_pe double, rep_pe double")
LEDGER = "entity string, file string, file_date date, yr_qtr string, used boolean"


def _history(spark, rows):
    return spark.createDataFrame([(e, q, p, r, r, i) for e, q, p, r, i in rows], HISTORY)


def _vintage(entity, vintage):
    return entity, vintage, dt.date(2024, 3, 31), vintage, *[1.0] * 6


def test_ranks_ties_by_entity_and_leaves_out_missing_premiums(spark):
    history = _history(spark, [("B", "2024-Q1", 100.0, 5.0, 1.0), ("A", "2024-Q1", 100.0, 5.0, 1.0),
                               ("C", "2024-Q1", 100.0, 9.0, 1.0), ("D", "2024-Q1", 100.0, 2.0, 1.0),
                               ("E", "2024-Q1", 100.0, None, 1.0), ("E", "2024-Q2", 100.0, 3.0, 1.0)])
    rows = premiums.premium_ranking(history, spark.createDataFrame([], ESTIMATES)).collect()
    assert sorted((r.yr_qtr, r["rank"], r.entity, r.entities, r.median_premium) for r in rows) == [
        ("2024-Q1", 1, "C", 4, 4.0), ("2024-Q1", 2, "A", 4, 4.0), ("2024-Q1", 3, "B", 4, 4.0),
        ("2024-Q1", 4, "D", 4, 4.0), ("2024-Q2", 1, "E", 1, 2.0)]


def test_fits_next_years_return_on_the_premium(spark):
    history = _history(spark, [
        ("A", "2020-Q1", 100.0, 1.0, 0.0), ("A", "2021-Q1", 110.0, 2.2, 0.0), ("A", "2022-Q1", 132.0, 3.96, 0.0),
        ("A", "2023-Q1", 171.6, None, None), ("A", "2023-Q2", 999.0, 1.0, 0.0),
        ("flat", "2020-Q1", 100.0, 1.0, 0.0), ("flat", "2021-Q1", 100.0, 1.0, 0.0), ("flat", "2022-Q1", 120.0, 1.0, 0.0),
        ("short", "2020-Q1", 0.0, 1.0, 0.0), ("short", "2021-Q1", 5.0, 1.0, 0.0)])
    fit = {r.entity: r for r in premiums.premium_return_fit(history).collect()}
    assert fit["A"].observations == 3
    assert (fit["A"].slope, fit["A"].r2) == pytest.approx((10.0, 1.0))
    assert fit["A"].intercept == pytest.approx(0.0, abs=1e-9)
    assert tuple(fit["flat"])[1:] == (2, None, None, None)
    assert tuple(fit["short"])[1:] == (0, None, None, None)


def test_labels_first_quarters_in_full(spark):
    history = _history(spark, [("A", "2025-Q1", 1.0, 1.0, 1.0), ("A", "2025-Q3", 1.0, 1.0, 1.0)])
    rows = valuation.quarter_labels(history, spark.createDataFrame([], ESTIMATES), spark.createDataFrame([], LEDGER))
    assert sorted(map(tuple, rows.collect())) == [("A", "2025-Q1", "2025-Q1"), ("A", "2025-Q3", "Q3")]


@pytest.mark.parametrize("name,key", [
    ("missing_vintages", ["entity", "yr_qtr"]), ("quarter_labels", ["entity", "yr_qtr"]),
    ("premium_ranking", ["kind", "yr_qtr", "entity"]), ("premium_return_fit", ["entity"])])
def test_keys_are_unique_on_odd_tables(spark, name, key):
    rows = getattr(jobs, name)(spark, data_dir("odd")).toPandas()
    assert not rows.duplicated(key).any()


def test_premium_changes_add_up(spark):
    history = _history(spark, [("A", "2023-Q4", 100.0, 5.0, 1.0), ("A", "2024-Q1", 125.0, 5.0, 1.5), ("A", "2024-Q3", 100.0, 6.0, 1.0),
                               ("A", "2024-Q4", 100.0, None, 1.0), ("B", "2024-Q1", 100.0, 5.0, 1.0)])
    rows = premiums.premium_drivers(history, spark.createDataFrame([], ESTIMATES)).collect()
    assert [(r.kind, r.entity, r.yr_qtr) for r in rows] == [("trailing", "A", "2024-Q1")]
    r = rows[0]
    assert (r.premium, r.change, r.earnings_effect, r.price_effect, r.rate_effect) == pytest.approx((2.5, -1.5, 0.0, -1.0, -0.5))


def test_correction_uses_only_outcomes_known_at_the_time(spark):
    quarters = [f"{y}-Q{q}" for y in (2020, 2021, 2022) for q in (1, 2, 3, 4)]
    history = spark.createDataFrame(
        [("A", q, 100.0, None, None, 1.0, 22.5 if i < 4 else 27.0, None) for i, q in enumerate(quarters)],
        HISTORY + ", op_eps double, rep_eps double")

    def vintage(first, eps):
        at = quarters.index(first)
        return [("A", first, dt.date(2020, 3, 31), q, eps, *[1.0] * 5) for q in quarters[at:at + 4]]
    estimates = spark.createDataFrame(vintage("2020-Q1", 25.0) + vintage("2021-Q1", 30.0) + vintage("2022-Q1", 50.0), ESTIMATES)
    got = {r.yr_qtr: r for r in premiums.corrected_premium(history, estimates).where("measure = 'op'").collect()}
    assert {q: r.past for q, r in got.items()} == {"2020-Q1": 0, "2021-Q1": 1, "2022-Q1": 2}
    assert got["2020-Q1"].ratio is None and got["2020-Q1"].corrected_premium is None
    last = got["2022-Q1"]
    assert (last.fwd_eps, last.ratio, last.corrected_eps, last.corrected_premium) == pytest.approx((200.0, 0.9, 180.0, 179.0))


def test_fundamental_ratios_need_four_quarters_in_a_row(spark):
    cols = "entity string, yr_qtr string, price double, rep_eps_12m double, div_ps double, sales_ps double, bk_val_ps double, capex_ps double"
    rows = [("A", q, 1000.0, 40.0, 5.0, 100.0, 500.0, 10.0) for q in ("2023-Q2", "2023-Q3", "2023-Q4", "2024-Q1", "2024-Q3")]
    got = {r.yr_qtr: tuple(r)[2:] for r in premiums.fundamental_ratios(spark.createDataFrame(rows + [("B", "2024-Q1", 1.0, 0.0, 1.0, 0.0, 0.0, None)], cols))
           .where("entity = 'A'").collect()}
    assert got["2024-Q1"] == (2.0, 50.0, 2.5, 2.0, 8.0, 10.0)
    assert got["2023-Q4"] == got["2024-Q3"] == (None, None, None, 2.0, 8.0, None)


def test_missing_rates_name_the_last_one_before(spark):
    day = dt.date
    files = spark.createDataFrame([("A", day(2024, 5, 4)), ("B", day(2024, 5, 4)), ("A", day(2024, 5, 3)), ("C", day(2024, 5, 4)),
                                   ("D", day(2024, 5, 4))], "entity string, file_date date")
    info = spark.createDataFrame([("A", "R"), ("B", "R"), ("C", None), ("D", "absent")], "entity string, rate_series string")
    obs = spark.createDataFrame([("R", day(2024, 5, 3), 1.5), ("R", day(2024, 5, 3), 1.5), ("R", day(2024, 5, 4), None), ("R", day(2024, 5, 6), 2.0)],
                                "series string, obs_date date, rate double")
    assert sorted(map(tuple, rates.missing_rates(files, info, obs).collect())) == [
        ("R", day(2024, 5, 4), 2, day(2024, 5, 3), 1.5), ("absent", day(2024, 5, 4), 1, None, None)]


def test_report_shows_earnings_of_years_without_a_year_end_forecast(spark):
    # The vintage of 2023-Q4 has no forecast for that quarter, so no forecast row carries the year's earnings.
    history = spark.createDataFrame([("A", "2023-Q4", dt.date(2023, 12, 31), 100.0, 8.0, 7.0, 1.0, 0.1, 2.0, 2.0)],
                                    "entity string, yr_qtr string, date date, price double, op_eps_12m double, rep_eps_12m double, "
                                    "real_int_rate double, op_margin double, op_eps double, rep_eps double")
    estimates = spark.createDataFrame([("A", "2023-Q4", dt.date(2024, 3, 31), "2024-Q1", *[1.0] * 6)], ESTIMATES)
    ledger = spark.createDataFrame([("A", "f", dt.date(2023, 12, 31), "2023-Q4", True)], LEDGER)
    rows = reports.valuation_report(history, estimates, ledger).where("series like '%actual'").collect()
    assert sorted((r.series, r.period, r.value) for r in rows) == [("op:actual", "2023", 8.0), ("rep:actual", "2023", 7.0)]
