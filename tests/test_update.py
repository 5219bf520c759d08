import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir
from valuelens.plans import update as upd
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import HISTORY_COLUMNS, Tables

STAMP = dt.datetime(2030, 1, 1)


def _run(spark, folder):
    t = Tables(spark, data_dir(folder))
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    v = upd.run_update(store, t.arrivals, t.cells, t.rates, t.entities, initial=t,
                       recorded_at=STAMP)
    return t, store, v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_then_rerun_changes_nothing(spark, folder):
    t, store, v = _run(spark, folder)
    assert v is not None
    before = {tbl: sorted(map(tuple, store.read(tbl).collect()), key=str)
              for tbl in ("ledger", "quarterly_history", "estimate_vintages", "sector_panel")}
    again = upd.run_update(store, t.arrivals, t.cells, t.rates, t.entities, initial=t,
                           recorded_at=STAMP)
    assert again is None
    for tbl, rows in before.items():
        assert sorted(map(tuple, store.read(tbl).collect()), key=str) == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settled_rows_never_change(spark, folder):
    t, store, _ = _run(spark, folder)
    settled = t.history.where(F.col("op_eps").isNotNull()).select(*HISTORY_COLUMNS)
    assert settled.subtract(store.read("quarterly_history").select(*HISTORY_COLUMNS)).count() == 0
    new = store.read("quarterly_history")
    assert new.groupBy("entity", "yr_qtr").count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_outcomes(spark, folder):
    t, store, _ = _run(spark, folder)
    led = store.read("ledger")
    rows = led.collect()
    files = {r.file for r in rows}
    assert len(files) == len(rows)
    valid = {r.file for r in t.arrivals.select(F.col("file_name").alias("file")).collect()
             if r.file.endswith(".xlsx") and "-eps-est " in r.file and not r.file.startswith(("~$", "copy"))
             and r.file == r.file.lower()}
    assert valid | {r.file for r in t.ledger.collect()} == files
    used = [r for r in rows if r.outcome == "used"]
    quarters = [(r.entity, r.yr_qtr) for r in used]
    assert len(quarters) == len(set(quarters))
    for r in rows:
        if r.outcome == "stale":
            best = max((u.file_date, u.file) for u in used if (u.entity, u.yr_qtr) == (r.entity, r.yr_qtr))
            assert best > (r.file_date, r.file)
        assert (r.reason is not None) == (r.outcome == "rejected")


def test_unfinished_version_is_never_resolved(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.range(5).toDF("x")
    store.publish({"t": df})
    store.publish({"t": df.limit(3)})
    store.write_files({"t": df.limit(1)}, 3)
    got = {r.role: (r.version, r.rows) for r in store.roles("t").collect()}
    assert got == {"latest": (2, 3), "previous": (1, 5)}


def test_run_summary_counts_rejects(spark):
    t, store, _ = _run(spark, "sf0.1")
    summary = {(r.kind, r.reason): r.sources for r in store.read("run_summary").collect()}
    rejects = store.read("rejects")
    assert sum(v for (k, r), v in summary.items() if r != "accepted") == rejects.count()
    led = store.read("ledger")
    new = led.where(F.col("recorded_at") == STAMP)
    assert summary[("workbook", "accepted")] == new.where(F.col("outcome") != "rejected").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_matches_sql(spark, folder):
    from table_helpers import assert_same_rows, duck_for
    from valuelens.plans import jobs
    root = data_dir(folder)
    got = jobs.rebuild_from_archive(spark, root).toPandas()
    want = duck_for(root).execute(upd.REBUILD_FROM_ARCHIVE_SQL).fetchdf()
    assert_same_rows(got, want, ["entity", "yr_qtr"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_outcomes_match_sql(spark, folder):
    from table_helpers import assert_same_rows, duck_for
    from valuelens.plans import jobs
    root = data_dir(folder)
    got = jobs.ingest_update(spark, root).toPandas()
    want = duck_for(root).execute(upd.INGEST_UPDATE_SQL).fetchdf()
    assert_same_rows(got, want, ["file"])


REFRESH = [("refresh_history", "REFRESH_HISTORY_SQL", ["entity", "yr_qtr"]),
           ("refresh_estimates", "REFRESH_ESTIMATES_SQL", ["entity", "vintage", "yr_qtr"]),
           ("refresh_sectors", "REFRESH_SECTORS_SQL", ["entity", "year", "sector"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", REFRESH, ids=[r[0] for r in REFRESH])
def test_refresh_matches_sql(spark, folder, name, sql, key):
    from table_helpers import assert_same_rows, duck_for
    from valuelens.plans import jobs
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).execute(getattr(upd, sql)).fetchdf()
    assert_same_rows(got, want, key)
