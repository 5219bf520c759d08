"""Delivered workbook files and the ledger: discovery, new files, quarter winners.

The ledger records every workbook seen; ``used`` marks the file whose
forecasts form an entity's vintage for a quarter. Choosing a quarter's winner
is a max-of-struct aggregate keyed by ``(entity, yr_qtr)``, which combines
map-side, so an entity with many deliveries never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import parse_workbook_name, quarter_key


def file_date(arrivals: DataFrame) -> DataFrame:
    """Every distinct delivered file name with ``valid``, ``entity`` and ``file_date``."""
    names = arrivals.select("file_name").distinct()
    return parse_workbook_name(names, "file_name").select("file_name", "valid", "entity",
                                                          "file_date")


FILE_DATE_SQL = r"""
WITH n AS (SELECT DISTINCT file_name FROM file_arrivals),
p AS (SELECT file_name,
             regexp_matches(file_name, '^([a-z0-9-]+)-eps-est ([0-9]{4}) ([0-9]{2}) ([0-9]{2})( r[0-9]+)?\.xlsx$') AS ok,
             try_strptime(regexp_extract(file_name, ' ([0-9]{4} [0-9]{2} [0-9]{2})( r[0-9]+)?\.xlsx$', 1),
                          '%Y %m %d')::DATE AS d
      FROM n)
SELECT file_name, (ok AND d IS NOT NULL) AS valid,
       CASE WHEN ok AND d IS NOT NULL THEN upper(regexp_extract(file_name, '^([a-z0-9-]+)-eps-est', 1)) END
         AS entity,
       CASE WHEN ok THEN d END AS file_date
FROM p
"""


def workbook_files(arrivals: DataFrame) -> DataFrame:
    """Distinct valid workbook names: ``entity, file, file_date, yr_qtr``."""
    return (file_date(arrivals).where(F.col("valid"))
            .select("entity", F.col("file_name").alias("file"), "file_date",
                    quarter_key("file_date").alias("yr_qtr")))


def discover_files(arrivals: DataFrame) -> DataFrame:
    """Workbooks present in the landing log, once each, with first arrival and delivery count."""
    parsed = parse_workbook_name(arrivals.select("file_name", "arrived_at"), "file_name")
    return (parsed.where(F.col("valid"))
                  .groupBy("file_name")
                  .agg(F.first("entity").alias("entity"), F.first("file_date").alias("file_date"),
                       F.min("arrived_at").alias("first_arrived_at"),
                       F.count(F.lit(1)).alias("deliveries"))
                  .select("entity", F.col("file_name").alias("file"), "file_date",
                          "first_arrived_at", "deliveries"))


DISCOVER_FILES_SQL = f"""
WITH f AS ({FILE_DATE_SQL})
SELECT f.entity, a.file_name AS file, f.file_date,
       min(a.arrived_at) AT TIME ZONE 'UTC' AS first_arrived_at,
       count(*) AS deliveries
FROM file_arrivals a JOIN f ON f.file_name = a.file_name
WHERE f.valid GROUP BY f.entity, a.file_name, f.file_date
"""


def new_files(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid delivered workbooks never recorded in the ledger (re-deliveries once)."""
    seen = ledger.select(F.col("file"))
    return workbook_files(arrivals).join(seen, "file", "left_anti").select(
        "entity", "file", "file_date", "yr_qtr")


NEW_FILES_SQL = f"""
WITH f AS ({FILE_DATE_SQL})
SELECT entity, file_name AS file, file_date,
       strftime(file_date, '%Y') || '-Q' || quarter(file_date) AS yr_qtr
FROM f WHERE valid AND file_name NOT IN (SELECT file FROM ledger_entries)
"""


def seen_files(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """The new seen list: ledger files united with the new valid workbooks."""
    return (ledger.select("file")
            .unionByName(new_files(arrivals, ledger).select("file")).distinct())


def quarter_winners(candidates: DataFrame) -> DataFrame:
    """Per ``(entity, yr_qtr)`` the candidate with the greatest ``(file_date, file)``."""
    best = F.max(F.struct("file_date", "file"))
    return (candidates.groupBy("entity", "yr_qtr").agg(best.alias("b"))
                      .select("entity", "yr_qtr", "b.file", "b.file_date"))


def candidates(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Used ledger files plus new valid workbooks, with the quarter of their file date."""
    used = ledger.where(F.col("used")).select("entity", "file", "file_date",
                                              quarter_key("file_date").alias("yr_qtr"))
    return used.unionByName(new_files(arrivals, ledger))


def latest_file_per_quarter(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """The newest workbook per entity and quarter among used and newly delivered files."""
    return quarter_winners(candidates(arrivals, ledger))


LATEST_FILE_PER_QUARTER_SQL = f"""
WITH n AS ({NEW_FILES_SQL}),
c AS (SELECT entity, file, file_date,
             strftime(file_date, '%Y') || '-Q' || quarter(file_date) AS yr_qtr
      FROM ledger_entries WHERE used
      UNION ALL SELECT entity, file, file_date, yr_qtr FROM n)
SELECT entity, yr_qtr, arg_max(file, (file_date, file)) AS file, max(file_date) AS file_date
FROM c GROUP BY entity, yr_qtr
"""


def files_to_read(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Quarter winners that were not used before: the only workbooks to parse."""
    used = ledger.where(F.col("used")).select("file")
    return latest_file_per_quarter(arrivals, ledger).join(used, "file", "left_anti").select(
        "entity", "yr_qtr", "file", "file_date")


FILES_TO_READ_SQL = f"""
SELECT * FROM ({LATEST_FILE_PER_QUARTER_SQL}) w
WHERE w.file NOT IN (SELECT file FROM ledger_entries WHERE used)
"""


def ordered_periods(ledger: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` newest used ledger entries per entity, ``pos`` 1 being the newest.

    ``row_number() <= n`` lets Spark apply a partial group limit before the
    shuffle, so each entity sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("entity").orderBy(F.col("file_date").desc(), F.col("file").desc())
    return (ledger.where(F.col("used"))
                  .select("entity", "file", "file_date", "yr_qtr",
                          F.row_number().over(w).alias("pos"))
                  .where(F.col("pos") <= n)
                  .select("entity", "pos", "file", "file_date", "yr_qtr"))


ORDERED_PERIODS_SQL = """
SELECT entity, pos::INTEGER AS pos, file, file_date, yr_qtr FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY file_date DESC, file DESC) AS pos
  FROM ledger_entries WHERE used) WHERE pos <= 4
"""
