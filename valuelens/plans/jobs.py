"""Runnable jobs: one function per query, taking ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``. Each job
reads only what it needs (explicit schemas, pruned columns) and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import accuracy as acc
from valuelens.operators import estimates as est
from valuelens.operators import history as hist
from valuelens.operators import peers
from valuelens.operators import premiums as prem
from valuelens.operators import revisions as rev
from valuelens.operators import sheets as sh
from valuelens.operators import validate as vld
from valuelens.operators import files as fil
from valuelens.operators import rates as rat
from valuelens.operators import sectors as sec
from valuelens.operators import valuation as val
from valuelens.operators import vintages as vin
from valuelens.plans import reports as rep
from valuelens.plans import update as upd
from valuelens.session import new_run_dir
from valuelens.sources import ledger_json as lj
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import (ESTIMATE_COLUMNS, HISTORY_COLUMNS, SECTOR_COLUMNS, Tables,
                                      scan_history)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- valuation -------------------------------------------------------------------------

def live_estimates(spark: SparkSession, root: str) -> DataFrame:
    return est.live_estimates(_t(spark, root).estimates)


def forward_eps(spark: SparkSession, root: str) -> DataFrame:
    return est.forward_eps(_t(spark, root).estimates)


def current_vintage(spark: SparkSession, root: str) -> DataFrame:
    return est.current_vintage(_t(spark, root).ledger)


def trailing_pe(spark: SparkSession, root: str) -> DataFrame:
    return val.trailing_pe(_t(spark, root).history)


def margin_pct(spark: SparkSession, root: str) -> DataFrame:
    return val.margin_pct(_t(spark, root).history)


def earnings_quality(spark: SparkSession, root: str) -> DataFrame:
    return val.earnings_quality(_t(spark, root).history)


def trailing_premium(spark: SparkSession, root: str) -> DataFrame:
    return val.trailing_premium(_t(spark, root).history)


def year_end_actual(spark: SparkSession, root: str) -> DataFrame:
    return val.year_end_actual(_t(spark, root).history)


def year_end_rows(spark: SparkSession, root: str) -> DataFrame:
    return val.year_end_rows(_t(spark, root).history)


def covered_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.covered_history(t.history, t.estimates)


def base_price(spark: SparkSession, root: str) -> DataFrame:
    return val.base_price(_t(spark, root).history)


def price_path(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.price_path(t.history, t.estimates, t.ledger)


def projected_pe(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.projected_pe(t.history, t.estimates, t.ledger)


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.history_with_forecast(t.history, t.estimates, t.ledger)


def forward_premium(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.forward_premium(t.history, t.estimates)


def quarter_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.quarter_labels(t.history, t.estimates, t.ledger)


def premium_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prem.premium_ranking(t.history, t.estimates)


def premium_return_fit(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium_return_fit(_t(spark, root).history)


def premium_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prem.premium_drivers(t.history, t.estimates)


def corrected_premium(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prem.corrected_premium(t.history, t.estimates)


def fundamental_ratios(spark: SparkSession, root: str) -> DataFrame:
    return prem.fundamental_ratios(_t(spark, root).history)


def index_peers(spark: SparkSession, root: str) -> DataFrame:
    return peers.index_peers(_t(spark, root).history)


def valuation_panel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.valuation_panel(t.history, t.estimates)


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.forecast_vs_actual(t.history, t.estimates)


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.series_coverage(t.history, t.estimates)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_history(spark, root)


# --- sectors ---------------------------------------------------------------------------

def select_measures(spark: SparkSession, root: str) -> DataFrame:
    return sec.select_measures(_t(spark, root).sectors)


def year_end_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sec.year_end_rate(t.sectors, t.history)


def last_actual_year(spark: SparkSession, root: str) -> DataFrame:
    return sec.last_actual_year(_t(spark, root).sectors)


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return sec.period_labels(_t(spark, root).sectors)


def sector_wide(spark: SparkSession, root: str) -> DataFrame:
    return sec.sector_wide(_t(spark, root).sectors)


def sector_pe_long(spark: SparkSession, root: str) -> DataFrame:
    return sec.sector_pe_long(_t(spark, root).sectors)


def sector_rank(spark: SparkSession, root: str) -> DataFrame:
    return sec.sector_rank(_t(spark, root).sectors)


def sector_share(spark: SparkSession, root: str) -> DataFrame:
    return sec.sector_share(_t(spark, root).sectors)


def sector_share_stack(spark: SparkSession, root: str) -> DataFrame:
    return sec.sector_share_stack(_t(spark, root).sectors)


def sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sec.sector_correlation(t.sectors, t.history)


def sector_distance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sec.sector_distance(t.sectors, t.history)


def sector_cluster_order(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sec.sector_cluster_order(t.sectors, t.history)


# --- files, ledger and rates -----------------------------------------------------------

def file_date(spark: SparkSession, root: str) -> DataFrame:
    return fil.file_date(_t(spark, root).arrivals)


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    return fil.discover_files(_t(spark, root).arrivals)


def new_files(spark: SparkSession, root: str, store: VersionedStore | None = None) -> DataFrame:
    """Workbooks never seen before; ``seen_files`` in the store becomes the list with them."""
    t = _t(spark, root)
    store = store or VersionedStore(spark, new_run_dir(spark, "seen-files"))
    store.publish({"new_files": fil.new_files(t.arrivals, t.ledger),
                   "seen_files": fil.seen_files(t.arrivals, t.ledger)})
    return store.read("new_files")


def latest_file_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fil.latest_file_per_quarter(t.arrivals, t.ledger)


def files_to_read(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fil.files_to_read(t.arrivals, t.ledger)


def ordered_periods(spark: SparkSession, root: str) -> DataFrame:
    return fil.ordered_periods(_t(spark, root).ledger)


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    return rat.load_rates(_t(spark, root).rates)


def quarter_key(spark: SparkSession, root: str) -> DataFrame:
    return rat.quarter_key(_t(spark, root).rates)


def quarter_end_rate(spark: SparkSession, root: str) -> DataFrame:
    return rat.quarter_end_rate(_t(spark, root).rates)


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rat.missing_rates(fil.new_files(t.arrivals, t.ledger), t.entities, t.rates)


# --- workbook sheets -------------------------------------------------------------------

def cell_date(spark: SparkSession, root: str) -> DataFrame:
    return sh.cell_dates(_t(spark, root).cells)


def clean_headers(spark: SparkSession, root: str) -> DataFrame:
    return sh.clean_headers(_t(spark, root).cells)


def clean_sector_names(spark: SparkSession, root: str) -> DataFrame:
    return sh.clean_sector_names(_t(spark, root).cells)


def anchor_rows(spark: SparkSession, root: str) -> DataFrame:
    return sh.anchor_rows(_t(spark, root).cells, sh.ESTIMATES_SHEET, sh.ACTUALS_KEYS)


def anchor_cols(spark: SparkSession, root: str) -> DataFrame:
    return sh.anchor_cols(_t(spark, root).cells, sh.SECTOR_SHEET, sh.SECTOR_SCAN_ROW,
                          sh.SECTOR_SCAN_START)


def cell_block(spark: SparkSession, root: str) -> DataFrame:
    return sh.cell_block(_t(spark, root).cells)


def snapshot_prices(spark: SparkSession, root: str) -> DataFrame:
    return sh.snapshot_prices(_t(spark, root).cells)


def load_actuals(spark: SparkSession, root: str) -> DataFrame:
    return sh.load_actuals(_t(spark, root).cells)


def load_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return sh.load_fundamentals(_t(spark, root).cells)


def load_estimates(spark: SparkSession, root: str) -> DataFrame:
    return sh.load_estimates(_t(spark, root).cells)


def load_margins(spark: SparkSession, root: str) -> DataFrame:
    return sh.load_margins(_t(spark, root).cells)


def load_sectors(spark: SparkSession, root: str) -> DataFrame:
    return sh.load_sectors(_t(spark, root).cells)


def sector_measures(spark: SparkSession, root: str) -> DataFrame:
    return sh.sector_measures(_t(spark, root).cells)


# --- loads and merges ------------------------------------------------------------------

def append_provisional(spark: SparkSession, root: str) -> DataFrame:
    return hist.append_provisional(_t(spark, root).cells)


def enrich_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hist.enrich_workbooks(t.cells, t.rates, t.entities)


def merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history merged with each entity's newest workbook that has actuals."""
    t = _t(spark, root)
    cells = t.cells
    with_actuals = (sh.sheet(cells, sh.ESTIMATES_SHEET)
                    .where((F.col("col") == 1) & F.col("text").isin(*sh.ACTUALS_KEYS))
                    .select("file").distinct().withColumn("act_row", F.lit(1)))
    newest = hist.newest_with_anchor(with_actuals, "act_row")
    picked = cells.join(newest.select("file"), "file", "left_semi")
    load = (hist.append_provisional(picked).join(newest, "file").drop("file", "source"))
    stored = t.history.select("entity", *hist.ACTUAL_FIELDS)
    return hist.merge_history(stored, load).select("entity", *hist.ACTUAL_FIELDS, "source")


def merge_sectors(spark: SparkSession, root: str) -> DataFrame:
    """The stored sector panel merged with each entity's newest workbook that has a sector sheet."""
    t = _t(spark, root)
    cells = t.cells
    with_sheet = (sh.sheet(cells, sh.SECTOR_SHEET).select("file").distinct()
                  .withColumn("has", F.lit(1)))
    newest = hist.newest_with_anchor(with_sheet, "has")
    load = (sh.sector_measures(cells.join(newest.select("file"), "file", "left_semi"))
            .join(newest, "file").drop("file"))
    return hist.merge_sectors(t.sectors, load).select(*SECTOR_COLUMNS, "source")


def replace_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Stored vintages with every vintage loaded from the workbooks replaced whole."""
    t = _t(spark, root)
    load = hist.newest_per_vintage(sh.load_estimates(t.cells))
    return hist.replace_vintage(t.estimates, load)


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    return hist.normalize_types(_t(spark, root).history)


def settled_periods(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hist.settled_periods(t.history, t.sectors)


def validate_inputs(spark: SparkSession, root: str, store: VersionedStore | None = None) -> DataFrame:
    """Sources that cannot be used; ``reject_counts`` in the store counts them by kind and reason."""
    t = _t(spark, root)
    store = store or VersionedStore(spark, new_run_dir(spark, "input-checks"))
    version, found = store.next_version(), vld.validate_inputs(t.arrivals, t.cells, t.rates)
    store.new_attempt()
    store.write_files({"rejects": found}, version)
    rejects = spark.read.schema(found.schema).parquet(store.table_dir("rejects", version))
    store.write_files({"reject_counts": rejects.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("sources"))}, version)
    store.commit(version, ["rejects", "reject_counts"], note="input checks")
    return rejects


def vintage_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vld.vintage_mismatch(t.arrivals, t.cells)


def missing_vintages(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vld.missing_vintages(t.history, t.estimates, t.ledger)


# --- update runs -----------------------------------------------------------------------

def _updated_store(spark: SparkSession, root: str) -> tuple[VersionedStore, Tables]:
    t = _t(spark, root)
    store = VersionedStore(spark, new_run_dir(spark, "update"))
    upd.run_update(store, t.arrivals, t.cells, t.rates, t.entities, initial=t)
    return store, t


def _latest_or(store: VersionedStore, name: str, fallback: DataFrame) -> DataFrame:
    return store.read(name) if store.latest_version(name) is not None else fallback


def ingest_update(spark: SparkSession, root: str) -> DataFrame:
    """One update run over the tables under ``root``; the per-file outcomes of the new ledger."""
    store, t = _updated_store(spark, root)
    return upd.outcomes(_latest_or(store, "ledger", t.ledger))


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored quarterly history after one update run."""
    store, t = _updated_store(spark, root)
    return _latest_or(store, "quarterly_history", t.history).select(*HISTORY_COLUMNS)


def refresh_estimates(spark: SparkSession, root: str) -> DataFrame:
    """The stored forecast vintages after one update run."""
    store, t = _updated_store(spark, root)
    return _latest_or(store, "estimate_vintages", t.estimates).select(*ESTIMATE_COLUMNS)


def refresh_sectors(spark: SparkSession, root: str) -> DataFrame:
    """The stored sector panel after one update run."""
    store, t = _updated_store(spark, root)
    return _latest_or(store, "sector_panel", t.sectors).select(*SECTOR_COLUMNS)


def history_guard(spark: SparkSession, root: str) -> DataFrame:
    """One update run that refuses workbooks with fewer quarters than are stored; what it compared."""
    t = _t(spark, root)
    store = VersionedStore(spark, new_run_dir(spark, "guarded-update"))
    if upd.run_update(store, t.arrivals, t.cells, t.rates, t.entities, initial=t, guarded=True) is None:
        return upd.history_guard(t.ledger.limit(0), t.cells.limit(0), t.history)
    return store.read("history_guard")


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Fill the gaps of settled quarters; the stored history stays readable as the version before."""
    t = _t(spark, root)
    store = VersionedStore(spark, new_run_dir(spark, "backfill"))
    store.publish({"quarterly_history": t.history}, note="before")
    before = store.read("quarterly_history", schema=t.history.schema)
    store.publish({"quarterly_history": rev.backfill_history(before, t.cells, t.rates, t.entities)}, note="backfilled")
    return store.read("quarterly_history")


def actual_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rev.actual_revisions(t.cells, t.history)


def first_reported_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rev.first_reported_history(t.arrivals, t.cells, t.rates, t.entities)


def weekly_premium(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rev.weekly_premium(t.cells, t.rates, t.entities)


def rebuild_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every stored table from all workbooks with an empty ledger; the new history."""
    t = _t(spark, root)
    store = VersionedStore(spark, new_run_dir(spark, "rebuild"))
    upd.rebuild(store, t.arrivals, t.cells, t.rates, t.entities, current=t)
    return store.read("quarterly_history").select(*HISTORY_COLUMNS)


def ledger_json(spark: SparkSession, root: str) -> DataFrame:
    """Write each entity's ledger as a JSON document (a new store version) and read it back."""
    store = VersionedStore(spark, new_run_dir(spark, "ledger-json"))
    lj.write_ledger_json(store, _t(spark, root).ledger)
    return lj.read_ledger_json(store)


# --- vintages and reports --------------------------------------------------------------

def vintages_wide(spark: SparkSession, root: str) -> DataFrame:
    return vin.vintages_wide(_t(spark, root).estimates)


def vintages_tall(spark: SparkSession, root: str) -> DataFrame:
    """The wide layout built from the stored vintages, unpacked back to forecast rows."""
    return vin.vintages_tall(vin.vintages_wide(_t(spark, root).estimates))


def valuation_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rep.valuation_report(t.history, t.estimates, t.ledger)


def sector_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rep.sector_report(t.sectors, t.history)


# --- forecast accuracy -----------------------------------------------------------------

def estimate_revisions(spark: SparkSession, root: str) -> DataFrame:
    return acc.estimate_revisions(_t(spark, root).estimates)


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.forecast_error(t.history, t.estimates)


def sector_leaf_order(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sec.sector_leaf_order(t.sectors, t.history)
