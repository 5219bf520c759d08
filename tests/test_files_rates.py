import datetime as dt

import pytest

from table_helpers import assert_same_rows, data_dir, duck_for
from valuelens.functions.periods import parse_workbook_name
from valuelens.operators import files as fil
from valuelens.operators import rates as rat
from valuelens.plans import jobs

CASES = [
    ("file_date", fil.FILE_DATE_SQL, ["file_name"]),
    ("discover_files", fil.DISCOVER_FILES_SQL, ["file"]),
    ("new_files", fil.NEW_FILES_SQL, ["file"]),
    ("latest_file_per_quarter", fil.LATEST_FILE_PER_QUARTER_SQL, ["entity", "yr_qtr"]),
    ("files_to_read", fil.FILES_TO_READ_SQL, ["entity", "yr_qtr"]),
    ("ordered_periods", fil.ORDERED_PERIODS_SQL, ["entity", "pos"]),
    ("load_rates", rat.LOAD_RATES_SQL, ["series", "date"]),
    ("quarter_key", rat.QUARTER_KEY_SQL, ["obs_date"]),
    ("quarter_end_rate", rat.QUARTER_END_RATE_SQL, ["series", "yr_qtr"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, key):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(sql).fetchdf()
    for c in got.columns:
        if "arrived" in c:
            got[c] = got[c].astype("datetime64[us]")
            want[c] = want[c].dt.tz_localize(None).astype("datetime64[us]")
    assert_same_rows(got, want, key)


def test_workbook_names(spark):
    names = ["ix-a-eps-est 2025 06 30.xlsx", "ix-a-eps-est 2025 06 30 r2.xlsx",
             "~$ix-a-eps-est 2025 06 30.xlsx", "IX-A-EPS-EST 2025 06 30.XLSX",
             "ix-a-eps-est  2025 06 30.xlsx", "ix-a-eps-est 2025 02 30.xlsx",
             "notes 2025 06 30.txt", "ix-a-eps-est 2025 06 30.csv"]
    df = parse_workbook_name(spark.createDataFrame([(n,) for n in names], "file_name string"))
    got = {r.file_name: (r.valid, r.entity, r.file_date) for r in df.collect()}
    assert got[names[0]] == (True, "IX-A", dt.date(2025, 6, 30))
    assert got[names[1]] == (True, "IX-A", dt.date(2025, 6, 30))
    for bad in names[2:]:
        assert got[bad] == (False, None, None), bad


def test_quarter_end_keeps_trailing_null(spark):
    obs = spark.createDataFrame(
        [("R", dt.date(2024, 3, 27), 1.9), ("R", dt.date(2024, 3, 28), None),
         ("R", dt.date(2024, 3, 28), None), ("R", dt.date(2024, 4, 2), 2.0)],
        "series string, obs_date date, rate double")
    got = {r.yr_qtr: (r.obs_date, r.rate) for r in rat.quarter_end_rate(obs).collect()}
    assert got == {"2024-Q1": (dt.date(2024, 3, 28), None), "2024-Q2": (dt.date(2024, 4, 2), 2.0)}


def test_quarter_winner_hand_case(spark):
    rows = [("E", f"e-eps-est {d}.xlsx", dt.date(*map(int, d.split())), q)
            for d, q in [("2025 06 17", "2025-Q2"), ("2025 06 30", "2025-Q2"), ("2025 07 24", "2025-Q3")]]
    c = spark.createDataFrame(rows, "entity string, file string, file_date date, yr_qtr string")
    got = {r.yr_qtr: r.file_date for r in fil.quarter_winners(c).collect()}
    assert got == {"2025-Q2": dt.date(2025, 6, 30), "2025-Q3": dt.date(2025, 7, 24)}
