"""Test data folders and comparison of result tables."""

import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["sheet_cells", "file_arrivals", "ledger_entries", "rate_obs", "entity_info",
                  "quarterly_history", "estimate_vintages", "sector_panel"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except Exception:
            return str(v)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, key: list[str]) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    recs = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    idx = [list(pdf.columns).index(k) for k in key]
    return sorted(recs, key=lambda r: tuple((r[i] is None, str(r[i])) for i in idx))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a, e = rows_of(actual, key), rows_of(expected, key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, tol) for x, y in zip(ra, re_)), f"{ra}\n!=\n{re_}"
