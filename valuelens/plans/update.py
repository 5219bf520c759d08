"""The update run: record new workbooks, pick quarter winners, refresh the stored tables.

One run, as a data team would schedule it:

1. *Intake*: valid delivered workbooks not in the ledger, each checked
   (unreadable, missing as-of date or blocks). Written first, inside the new
   version, and read back, so later steps never recompute the checks.
2. *Winners*: per ``(entity, quarter)`` the newest of the used ledger files and
   the new files that passed; winners are ``used``, every other file ``stale``,
   failed new files ``rejected``.
3. *Refresh*: only the new winners' cells are parsed. Each entity's newest new
   winner gives the history load and the sector load; every new winner
   replaces its forecast vintage.
4. *Publish*: history, vintages (partitioned by vintage), sector panel,
   rejects, vintage mismatches, a run summary (rejected sources counted per
   kind and reason) and the archived workbook cells are committed together as
   one version; the new ledger is committed after them.

Re-running on its own output finds no new file and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.periods import file_entity, quarter_key
from valuelens.operators import history as hist
from valuelens.operators import sheets as sh
from valuelens.operators.files import new_files, quarter_winners
from valuelens.operators.validate import rate_checks, workbook_checks
from valuelens.sources.store import VersionedStore
from valuelens.sources.workbooks import (decode_workbooks, discover_landing, load_rate_workbooks,
                                         rate_workbook_rows, rejected_rate_workbooks, workbook_cells)
from valuelens.sources.tables import (ESTIMATE_COLUMNS, HISTORY_COLUMNS, SCHEMAS, SECTOR_COLUMNS,
                                      Tables)

#: Columns of the ledger kept by the update run.
LEDGER_COLUMNS = ["entity", "file", "file_date", "yr_qtr", "used", "recorded_at", "outcome",
                  "reason"]
#: Columns of the per-file outcome report.
OUTCOME_COLUMNS = ["entity", "file", "file_date", "yr_qtr", "outcome", "reason"]
#: Tables a run publishes together, before the ledger.
RUN_TABLES = ("quarterly_history", "estimate_vintages", "sector_panel", "rejects",
              "vintage_mismatch", "run_summary")


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def with_outcomes(ledger: DataFrame) -> DataFrame:
    """A ledger with ``outcome`` and ``reason`` (derived from ``used`` when absent)."""
    if "outcome" in ledger.columns:
        return ledger.select(*LEDGER_COLUMNS)
    return ledger.select("entity", "file", "file_date", "yr_qtr", "used", "recorded_at",
                         F.when(F.col("used"), "used").otherwise("stale").alias("outcome"),
                         F.lit(None).cast("string").alias("reason"))


def winners(ledger: DataFrame, checked: DataFrame) -> DataFrame:
    """Quarter winners among used ledger files and new files that passed their checks."""
    used = ledger.where(F.col("used")).select("entity", "file", "file_date",
                                              quarter_key("file_date").alias("yr_qtr"))
    fresh = checked.where(F.col("reason").isNull()).select("entity", "file", "file_date", "yr_qtr")
    return quarter_winners(used.unionByName(fresh))


def new_ledger(ledger: DataFrame, checked: DataFrame, won: DataFrame,
               recorded_at: dt.datetime) -> DataFrame:
    """Every ledger file plus every new file, each with its outcome for this run."""
    old = ledger.select("entity", "file", "file_date", "yr_qtr", "recorded_at",
                        F.col("outcome").alias("_prev"), F.col("reason").alias("_why"))
    new = checked.select("entity", "file", "file_date", "yr_qtr",
                         F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
                         F.when(F.col("reason").isNotNull(), "rejected").alias("_prev"),
                         F.col("reason").alias("_why"))
    rows = old.unionByName(new).join(won.select("file", F.lit(True).alias("_win")), "file", "left")
    outcome = (F.when(F.col("_win"), "used").when(F.col("_prev") == "rejected", "rejected")
                .otherwise("stale"))
    return rows.select("entity", "file", "file_date", "yr_qtr", (outcome == "used").alias("used"),
                       "recorded_at", outcome.alias("outcome"),
                       F.when(outcome == "rejected", F.col("_why")).alias("reason"))


@dataclass
class Refresh:
    """The tables one run publishes, and the cells it parsed."""
    history: DataFrame
    estimates: DataFrame
    sectors: DataFrame
    mismatches: DataFrame
    parsed_cells: DataFrame


def history_guard(loads: DataFrame, cells: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each entity's load with its stored history before anything is merged.

    ``loads`` names one workbook per entity. A workbook that was cut off holds fewer
    quarters than are stored; ``merged`` is false for it. ``lacking`` lists the
    settled quarters that the workbook doesn't have. Quarters are bounded by time.
    """
    have = sh.load_actuals(cells).groupBy("file").agg(F.collect_set("yr_qtr").alias("loaded"))
    settled = history.where("op_eps is not null").groupBy("entity").agg(F.collect_list("yr_qtr").alias("stored"))
    none = F.array().cast("array<string>")
    loaded, stored = F.coalesce("loaded", none), F.coalesce("stored", none)
    return (loads.select("entity", "file").join(have, "file", "left").join(settled, "entity", "left").select(
        "entity", "file", F.size(stored).cast("long").alias("stored_quarters"),
        F.size(loaded).cast("long").alias("loaded_quarters"),
        F.array_sort(F.array_except(stored, loaded)).alias("lacking"), (F.size(loaded) >= F.size(stored)).alias("merged")))


def _identity(name: str, df: DataFrame) -> DataFrame:
    return df


def refresh(to_read: DataFrame, cells: DataFrame, rate_obs: DataFrame, entity_info: DataFrame,
            history: DataFrame, estimates: DataFrame, sectors: DataFrame,
            stage=_identity, guarded: bool = False) -> Refresh:
    """Parse the new winners and merge them into the stored tables.

    ``stage(name, df)`` materialises a small intermediate (the files to read,
    each load) and returns it read back, so later steps start
    from a short Parquet table instead of re-expanding its plan. When ``guarded``,
    entities whose newest workbook has lost quarters keep all their stored rows.
    """
    to_read = stage("to_read", to_read)
    read_cells = cells.join(to_read.select("file"), "file", "left_semi")
    newest = stage("newest", hist.newest_file(to_read.select("entity", "file", "file_date")))
    if guarded:
        loads = read_cells.join(newest.select("file"), "file", "left_semi")
        refused = stage("history_guard", history_guard(newest, loads, history)).where("not merged").select("entity")
        newest, to_read = (t.join(refused, "entity", "left_anti") for t in (newest, to_read))
        read_cells = cells.join(to_read.select("file"), "file", "left_semi")
    h_cells = read_cells.join(newest.select("file"), "file", "left_semi")
    load = hist.enrich_workbooks(h_cells, rate_obs, entity_info, with_provisional=True)
    load = stage("history_load", hist.with_trailing_pe(load).select(*HISTORY_COLUMNS))
    new_hist = hist.merge_history(history.select(*HISTORY_COLUMNS), load).select(*HISTORY_COLUMNS)

    est_load = stage("estimates_load",
                     hist.newest_per_vintage(sh.load_estimates(read_cells)))
    new_est = hist.replace_vintage(estimates.select(*ESTIMATE_COLUMNS), est_load).select(
        *ESTIMATE_COLUMNS)

    sec_load = stage("sectors_load", sh.sector_measures(h_cells)
                     .withColumn("entity", file_entity("file")).drop("file"))
    new_sec = hist.merge_sectors(sectors.select(*SECTOR_COLUMNS), sec_load).select(*SECTOR_COLUMNS)

    as_of = sh.as_of_dates(read_cells).select("file", "vintage")
    mism = (to_read.select("entity", "file", F.col("yr_qtr").alias("file_qtr")).join(as_of, "file")
                   .where(F.col("file_qtr") != F.col("vintage")))
    return Refresh(new_hist, new_est, new_sec, mism, read_cells)


def run_summary(checked: DataFrame, rejects: DataFrame) -> DataFrame:
    """Counts of one run: new workbooks accepted, and rejected sources per kind and reason."""
    accepted = (checked.where(F.col("reason").isNull())
                .agg(F.count(F.lit(1)).alias("sources"))
                .select(F.lit("workbook").alias("kind"), F.lit("accepted").alias("reason"),
                        "sources"))
    rejected = rejects.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("sources"))
    return accepted.unionByName(rejected)


def guard_rejects(guard: DataFrame) -> DataFrame:
    """``source, kind, reason`` of the workbooks that the history guard refused."""
    return guard.where("not merged").select(F.col("file").alias("source"), F.lit("workbook").alias("kind"),
                                            F.lit("lost_quarters").alias("reason"))


def rejects_table(checked: DataFrame, rate_obs: DataFrame) -> DataFrame:
    """``source, kind, reason`` for failed new workbooks and rate series ending in a gap."""
    wb = checked.where(F.col("reason").isNotNull()).select(
        F.col("file").alias("source"), F.lit("workbook").alias("kind"), "reason")
    rs = rate_checks(rate_obs).where(F.col("reason").isNotNull()).select(
        F.col("series").alias("source"), F.lit("rate_series").alias("kind"), "reason")
    return wb.unionByName(rs)


@dataclass
class StoredState:
    ledger: DataFrame
    history: DataFrame
    estimates: DataFrame
    sectors: DataFrame


def stored_state(store: VersionedStore, initial: Tables | None,
                 below: int | None = None) -> StoredState:
    """The current stored tables: the store's latest versions (older than ``below``),
    else the initial tables."""
    spark = store.spark
    committed = store.committed()

    def latest(name: str) -> int | None:
        vs = [v for v, ts in committed.items() if name in ts and (below is None or v < below)]
        return max(vs) if vs else None

    def pick(name: str, attr: str) -> DataFrame:
        v = latest(name)
        if v is not None:
            return store.read(name, v)
        return getattr(initial, attr) if initial is not None else empty(spark, name)
    lv = latest("ledger")
    led = (store.read("ledger", lv) if lv is not None
           else (initial.ledger if initial is not None else empty(spark, "ledger_entries")))
    return StoredState(with_outcomes(led), pick("quarterly_history", "history"),
                       pick("estimate_vintages", "estimates"), pick("sector_panel", "sectors"))


def run_update(store: VersionedStore, arrivals: DataFrame, cells: DataFrame, rate_obs: DataFrame,
               entity_info: DataFrame, initial: Tables | None = None,
               version: int | None = None, recorded_at: dt.datetime | None = None,
               state: StoredState | None = None, guarded: bool = False,
               rejected: DataFrame | None = None, even_idle: bool = False,
               copy_cells: bool = True) -> int | None:
    """One update run into ``store``; returns the ledger's version, or None when idle.

    Does nothing when there is no valid new workbook or no rate series. With an
    explicit ``version`` the run commits versions ``version`` (tables) and
    ``version + 1`` (ledger); a replay writes fresh folders for the same
    versions and its newer commits win, so replaying gives the same tables.

    ``guarded`` refuses workbooks with fewer quarters than are stored (see
    :func:`history_guard`); they stay in the ledger and are reported as rejects.
    ``rejected`` adds sources that were turned down before the run. ``even_idle``
    publishes all tables also when there is nothing new or no rate. Without
    ``copy_cells`` the cells are parsed where they are and not archived again.
    """
    store.new_attempt()
    if version is None:
        version = store.next_version()
    state = state or stored_state(store, initial, below=version)
    now = recorded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found = new_files(arrivals, state.ledger)
    if not even_idle and not (rate_obs.take(1) and found.take(1)):
        return None
    spark = store.spark
    store.write_files({"new_files": found}, version)
    fresh = spark.read.schema(found.schema).parquet(store.table_dir("new_files", version))
    archived = cells.join(fresh.select("file"), "file", "left_semi")
    if copy_cells:
        # The checks and every parse read the copy, so the full cell table is scanned
        # once per run, filtered by a semi join on the (small) set of new files.
        store.write_files({"archive": archived}, version)
        cells = archived = spark.read.parquet(store.table_dir("archive", version))
    store.write_files({"intake": workbook_checks(fresh, archived)}, version)
    checked = spark.read.parquet(store.table_dir("intake", version))
    won = winners(state.ledger, checked)
    used_before = state.ledger.where(F.col("used")).select("file")
    to_read = won.join(used_before, "file", "left_anti")

    def stage(name: str, df: DataFrame) -> DataFrame:
        store.write_files({name: df}, version)
        return spark.read.schema(df.schema).parquet(store.table_dir(name, version))
    r = refresh(to_read, cells, rate_obs, entity_info, state.history, state.estimates,
                state.sectors, stage, guarded)
    turned_down = rejects_table(checked, rate_obs)
    if guarded:
        turned_down = turned_down.unionByName(guard_rejects(spark.read.parquet(store.table_dir("history_guard", version))))
    if rejected is not None:
        turned_down = turned_down.unionByName(rejected)
    rejects = stage("rejects", turned_down)
    store.write_files({"quarterly_history": r.history, "estimate_vintages": r.estimates,
                       "sector_panel": r.sectors, "vintage_mismatch": r.mismatches,
                       "run_summary": run_summary(checked, rejects)},
                      version, partition_by={"estimate_vintages": ["vintage"]})
    store.commit(version, ["new_files", "intake", "to_read", "newest", "history_load",
                           "estimates_load", "sectors_load", *(["history_guard"] if guarded else []),
                           *RUN_TABLES, *(["archive"] if copy_cells else [])], note="update")
    store.publish({"ledger": new_ledger(state.ledger, checked, won, now)}, version=version + 1,
                  note="ledger")
    return version + 1


def outcomes(ledger: DataFrame) -> DataFrame:
    """The per-file outcome report of a ledger."""
    return with_outcomes(ledger).select(*OUTCOME_COLUMNS)


def rebuild(store: VersionedStore, arrivals: DataFrame, cells: DataFrame, rate_obs: DataFrame,
            entity_info: DataFrame, current: Tables | None = None) -> int | None:
    """Reinitialise every stored table from all archived workbooks with an empty ledger.

    The tables being replaced are first published as their own version, so
    they stay readable as the previous version. Nearly all cells are read, so
    they are parsed in place: a rebuild writes only its results and loads.
    """
    spark = store.spark
    if current is not None:
        store.publish({"quarterly_history": current.history,
                       "estimate_vintages": current.estimates,
                       "sector_panel": current.sectors, "ledger": with_outcomes(current.ledger)},
                      partition_by={"estimate_vintages": ["vintage"]}, note="replaced")
    blank = StoredState(with_outcomes(empty(spark, "ledger_entries")),
                        empty(spark, "quarterly_history"), empty(spark, "estimate_vintages"),
                        empty(spark, "sector_panel"))
    return run_update(store, arrivals, cells, rate_obs, entity_info, state=blank, even_idle=True,
                      copy_cells=False)


def update_from_workbooks(store: VersionedStore, folder: str, rate_folder: str, entity_info: DataFrame,
                          initial: Tables | None = None, recorded_at: dt.datetime | None = None) -> int | None:
    """One update run straight from a folder of workbooks and one of rate workbooks.

    Files are chosen by name first; only unseen ones are opened. A broken one is
    rejected as unreadable, and other files are ignored. The rates read become a
    stored table of their own. Returns the ledger's version; with no unseen
    workbook or no usable rate workbook, nothing is written and it returns None.
    """
    spark = store.spark
    found = discover_landing(spark, folder).select("path", "file_name").persist()
    fresh = new_files(found, stored_state(store, initial).ledger).select(F.col("file").alias("file_name"))
    # Spark lists the folder on its driver anyway, so the names fit there.
    paths = [r.path for r in found.join(fresh, "file_name", "left_semi").select("path").toLocalIterator()]
    rates = rate_workbook_rows(decode_workbooks(spark, rate_folder))
    if not paths or not load_rate_workbooks(rates).take(1):
        found.unpersist()
        return None
    version = store.publish({"rates": rates}, note="rates")
    rates = store.read("rates", version)
    done = run_update(store, found, workbook_cells(decode_workbooks(spark, paths)),
                      load_rate_workbooks(rates).select("series", F.col("date").alias("obs_date"),
                                                        F.col("real_int_rate").alias("rate")),
                      entity_info, initial=initial, recorded_at=recorded_at,
                      rejected=rejected_rate_workbooks(rates))
    found.unpersist()
    return done


def _rebuild_sql() -> str:
    """DuckDB SQL stating the history a rebuild returns, for tests against the tables."""
    from valuelens.operators.history import APPEND_PROVISIONAL_SQL
    from valuelens.operators.rates import QUARTER_END_RATE_SQL
    from valuelens.operators.sheets import LOAD_FUNDAMENTALS_SQL, LOAD_MARGINS_SQL
    from valuelens.operators.validate import CHECKED_FILES_SQL
    return f"""
WITH chk AS ({CHECKED_FILES_SQL}),
newest AS (SELECT entity, arg_max(file, (file_date, file)) AS file FROM chk
           WHERE reason IS NULL GROUP BY entity),
app AS ({APPEND_PROVISIONAL_SQL}),
mar AS ({LOAD_MARGINS_SQL}), fun AS ({LOAD_FUNDAMENTALS_SQL}), qer AS ({QUARTER_END_RATE_SQL}),
m AS (SELECT file, yr_qtr, max(op_margin) AS op_margin FROM mar GROUP BY ALL),
f AS (SELECT file, yr_qtr, max(div_ps) AS div_ps, max(sales_ps) AS sales_ps,
             max(bk_val_ps) AS bk_val_ps, max(capex_ps) AS capex_ps, max(divisor) AS divisor
      FROM fun GROUP BY ALL)
SELECT n.entity, a.yr_qtr, a.date, a.price, a.op_eps, a.rep_eps,
       CASE WHEN a.op_eps_12m <> 0 THEN a.price / a.op_eps_12m END AS op_pe,
       CASE WHEN a.rep_eps_12m <> 0 THEN a.price / a.rep_eps_12m END AS rep_pe,
       a.op_eps_12m, a.rep_eps_12m, r.rate AS real_int_rate, m.op_margin,
       f.div_ps, f.sales_ps, f.bk_val_ps, f.capex_ps, f.divisor
FROM newest n JOIN app a ON a.file = n.file
LEFT JOIN entity_info ei ON ei.entity = n.entity
LEFT JOIN qer r ON r.series = ei.rate_series AND r.yr_qtr = a.yr_qtr
LEFT JOIN m ON m.file = a.file AND m.yr_qtr = a.yr_qtr
LEFT JOIN f ON f.file = a.file AND f.yr_qtr = a.yr_qtr
"""


REBUILD_FROM_ARCHIVE_SQL = _rebuild_sql()


def _ingest_sql() -> str:
    """DuckDB SQL stating the per-file outcomes of one update run, for tests."""
    from valuelens.operators.validate import CHECKED_FILES_SQL
    yq = "strftime(file_date, '%Y') || '-Q' || quarter(file_date)"
    return f"""
WITH chk AS ({CHECKED_FILES_SQL}),
new AS (SELECT * FROM chk WHERE file NOT IN (SELECT file FROM ledger_entries)),
cand AS (SELECT entity, file, file_date FROM ledger_entries WHERE used
         UNION ALL SELECT entity, file, file_date FROM new WHERE reason IS NULL),
win AS (SELECT arg_max(file, (file_date, file)) AS file FROM cand GROUP BY entity, {yq}),
rows AS (SELECT entity, file, file_date, yr_qtr, NULL AS why FROM ledger_entries
         UNION ALL SELECT entity, file, file_date, {yq}, coalesce(reason, '') FROM new)
SELECT entity, file, file_date, yr_qtr,
       CASE WHEN file IN (SELECT file FROM win) THEN 'used'
            WHEN why <> '' THEN 'rejected' ELSE 'stale' END AS outcome,
       CASE WHEN file NOT IN (SELECT file FROM win) AND why <> '' THEN why END AS reason
FROM rows
"""


INGEST_UPDATE_SQL = _ingest_sql()


def _refresh_sql() -> tuple[str, str, str]:
    """DuckDB SQL stating the three stored tables after one update run, for tests."""
    from valuelens.operators.history import APPEND_PROVISIONAL_SQL
    from valuelens.operators.rates import QUARTER_END_RATE_SQL
    from valuelens.operators.sheets import (LOAD_ESTIMATES_SQL, LOAD_FUNDAMENTALS_SQL,
                                            LOAD_MARGINS_SQL, SECTOR_MEASURES_SQL)
    from valuelens.operators.validate import CHECKED_FILES_SQL
    yq = "strftime(file_date, '%Y') || '-Q' || quarter(file_date)"
    winners = f"""
chk AS ({CHECKED_FILES_SQL}),
new AS (SELECT * FROM chk WHERE file NOT IN (SELECT file FROM ledger_entries)),
cand AS (SELECT entity, file, file_date FROM ledger_entries WHERE used
         UNION ALL SELECT entity, file, file_date FROM new WHERE reason IS NULL),
win AS (SELECT arg_max(file, (file_date, file)) AS file FROM cand GROUP BY entity, {yq}),
toread AS (SELECT n.entity, n.file, n.file_date FROM new n WHERE n.file IN (SELECT file FROM win)),
newest AS (SELECT entity, arg_max(file, (file_date, file)) AS file FROM toread GROUP BY entity)"""
    history = f"""
WITH {winners},
app AS ({APPEND_PROVISIONAL_SQL}),
mar AS ({LOAD_MARGINS_SQL}), fun AS ({LOAD_FUNDAMENTALS_SQL}), qer AS ({QUARTER_END_RATE_SQL}),
m AS (SELECT file, yr_qtr, max(op_margin) AS op_margin FROM mar GROUP BY ALL),
f AS (SELECT file, yr_qtr, max(div_ps) AS div_ps, max(sales_ps) AS sales_ps,
             max(bk_val_ps) AS bk_val_ps, max(capex_ps) AS capex_ps, max(divisor) AS divisor
      FROM fun GROUP BY ALL),
load AS (
  SELECT n.entity, a.yr_qtr, a.date, a.price, a.op_eps, a.rep_eps,
         CASE WHEN a.op_eps_12m <> 0 THEN a.price / a.op_eps_12m END AS op_pe,
         CASE WHEN a.rep_eps_12m <> 0 THEN a.price / a.rep_eps_12m END AS rep_pe,
         a.op_eps_12m, a.rep_eps_12m, r.rate AS real_int_rate, m.op_margin,
         f.div_ps, f.sales_ps, f.bk_val_ps, f.capex_ps, f.divisor
  FROM newest n JOIN app a ON a.file = n.file
  LEFT JOIN entity_info ei ON ei.entity = n.entity
  LEFT JOIN qer r ON r.series = ei.rate_series AND r.yr_qtr = a.yr_qtr
  LEFT JOIN m ON m.file = a.file AND m.yr_qtr = a.yr_qtr
  LEFT JOIN f ON f.file = a.file AND f.yr_qtr = a.yr_qtr)
SELECT * FROM quarterly_history WHERE op_eps IS NOT NULL
UNION ALL
SELECT * FROM load l WHERE NOT EXISTS (
  SELECT 1 FROM quarterly_history h WHERE h.entity = l.entity AND h.yr_qtr = l.yr_qtr
  AND h.op_eps IS NOT NULL)
UNION ALL
SELECT * FROM quarterly_history WHERE op_eps IS NULL AND entity NOT IN (SELECT entity FROM load)
"""
    estimates = f"""
WITH {winners},
le AS ({LOAD_ESTIMATES_SQL}),
lr AS (SELECT le.*, t.file_date FROM le JOIN toread t ON t.file = le.file),
best AS (SELECT entity, vintage, arg_max(file, (file_date, file)) AS file
         FROM (SELECT DISTINCT entity, vintage, file, file_date FROM lr) GROUP BY entity, vintage),
load AS (SELECT lr.* FROM lr JOIN best b ON b.entity = lr.entity AND b.vintage = lr.vintage
         AND b.file = lr.file)
SELECT * FROM estimate_vintages WHERE (entity, vintage) NOT IN (SELECT entity, vintage FROM load)
UNION ALL
SELECT entity, vintage, yr_qtr, date, op_eps, rep_eps, op_pe, rep_pe, op_eps_12m, rep_eps_12m
FROM load
"""
    sectors = f"""
WITH {winners},
sm AS ({SECTOR_MEASURES_SQL}),
load AS (SELECT n.entity, s.year, s.sector, s.op_eps, s.op_pe, s.rep_eps, s.rep_pe
         FROM sm s JOIN newest n ON n.file = s.file),
settled AS (SELECT DISTINCT entity, year FROM sector_panel WHERE sector = 'INDEX' AND rep_eps IS NOT NULL)
SELECT * FROM sector_panel WHERE (entity, year) IN (SELECT * FROM settled)
UNION ALL
SELECT * FROM load WHERE (entity, year) NOT IN (SELECT * FROM settled)
UNION ALL
SELECT * FROM sector_panel WHERE (entity, year) NOT IN (SELECT * FROM settled)
  AND (entity, year) NOT IN (SELECT DISTINCT entity, year FROM load)
"""
    return history, estimates, sectors


REFRESH_HISTORY_SQL, REFRESH_ESTIMATES_SQL, REFRESH_SECTORS_SQL = _refresh_sql()
