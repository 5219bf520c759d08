import datetime as dt
import tempfile

import pytest

from table_helpers import data_dir
from valuelens.functions.labels import sector_name
from valuelens.functions.periods import cell_date, quarter_key
from valuelens.operators import vintages as vin
from valuelens.plans import jobs
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import ESTIMATE_COLUMNS, Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_vintages_round_trip(spark, folder):
    est = Tables(spark, data_dir(folder)).estimates.select(*ESTIMATE_COLUMNS)
    wide = vin.vintages_wide(est)
    back = vin.vintages_tall(wide).select(*ESTIMATE_COLUMNS)
    assert back.count() == est.count()
    assert back.exceptAll(est).count() == 0 and est.exceptAll(back).count() == 0


def test_vintages_wide_pads_with_nulls(spark):
    est = Tables(spark, data_dir("sf0.01")).estimates
    wide = vin.vintages_wide(est).toPandas()
    per = est.groupBy("entity", "vintage").count().toPandas()
    for r in per.itertuples():
        col = wide[wide.entity == r.entity][r.vintage]
        assert col.notna().sum() == r.count


def test_period_expressions(spark):
    # made-up cells for the test: a real date, prelim text, an impossible date and a note
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 31), None), (None, "3/31/2025 (prelim.)"), (None, "2/30/2025"),
         (None, "Q1 (prelim.)"), (None, None)], "date date, text string")
    got = [r.d for r in df.select(cell_date().alias("d")).collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2025, 3, 31), None, None, None]
    q = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (1, 3, 4, 7, 12)], "d date")
    assert [r.k for r in q.select(quarter_key("d").alias("k")).collect()] == [
        "2024-Q1", "2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4"]


def test_sector_names(spark):
    labels = ["Delta Leaders Real Estate (note)", "Delta Leaders Consumer Staples ",
              "Delta Leaders Health Care (see note)  ", "Alpha Total Energy"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.s for r in df.select(sector_name("label").alias("s")).collect()]
    assert got == ["Real_Estate", "Consumer_Staples", "Health_Care", "Energy"]


def test_reports_cover_every_page(spark):
    root = data_dir("sf0.01")
    pages = {r.page for r in jobs.valuation_report(spark, root).select("page").distinct().collect()}
    assert pages == {"forecast_vs_actual", "pe", "margin", "quality", "trailing_premium",
                     "forward_premium"}
    spages = {r.page for r in jobs.sector_report(spark, root).select("page").distinct().collect()}
    assert spages == {"sector_pe", "pe_correlation", "pe_clustering", "earnings_share",
                      "earnings_share_base"}


def test_rebuild_keeps_previous_version(spark):
    from valuelens.plans import update as upd
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="rebuild-"))
    upd.rebuild(store, t.arrivals, t.cells, t.rates, t.entities, current=t)
    prev = store.read("quarterly_history", store.previous_version("quarterly_history"))
    assert prev.count() == t.history.count()
    new = store.read("quarterly_history")
    assert new.groupBy("entity", "yr_qtr").count().where("count > 1").count() == 0
    led = store.read("ledger")
    assert led.select("file").distinct().count() == led.count()
