import pytest

from table_helpers import assert_same_rows, data_dir, duck_for
from valuelens.operators import sheets as sh
from valuelens.plans import jobs

CASES = [
    ("cell_date", sh.CELL_DATE_SQL, ["file", "sheet", "row"]),
    ("anchor_rows", sh.ANCHOR_ROWS_SQL, ["file"]),
    ("anchor_cols", sh.ANCHOR_COLS_SQL, ["file"]),
    ("cell_block", sh.CELL_BLOCK_SQL, ["file", "row"]),
    ("snapshot_prices", sh.SNAPSHOT_PRICES_SQL, ["file", "kind"]),
    ("load_actuals", sh.LOAD_ACTUALS_SQL, ["file", "yr_qtr"]),
    ("load_estimates", sh.LOAD_ESTIMATES_SQL, ["file", "yr_qtr"]),
    ("load_fundamentals", sh.LOAD_FUNDAMENTALS_SQL, ["file", "yr_qtr"]),
    ("load_margins", sh.LOAD_MARGINS_SQL, ["file", "yr_qtr"]),
    ("clean_sector_names", sh.CLEAN_SECTOR_NAMES_SQL, ["file", "row"]),
    ("load_sectors", sh.LOAD_SECTORS_SQL, ["file", "sector", "year"]),
    ("sector_measures", sh.SECTOR_MEASURES_SQL, ["file", "sector", "year"]),
    ("clean_headers", sh.CLEAN_HEADERS_SQL, ["file", "sheet", "row", "col"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, key):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(sql).fetchdf()
    assert_same_rows(got, want, key)
