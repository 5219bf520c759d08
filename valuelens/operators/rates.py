"""Daily real-rate observations: cleaning, quarter keys and quarter-end rates.

The rate table holds a fixed set of series and does not grow with entities, so
its quarter-end aggregate (series x quarters) is small by construction and is
safe to broadcast into joins with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import quarter_key as quarter_key_expr


def load_rates(rate_obs: DataFrame) -> DataFrame:
    """One value per ``(series, date)`` in percent; a missing observation stays null."""
    return (rate_obs.groupBy("series", "obs_date")
                    .agg(F.max("rate").alias("real_int_rate"))
                    .select("series", F.col("obs_date").alias("date"), "real_int_rate"))


LOAD_RATES_SQL = """
SELECT series, obs_date AS date, max(rate) AS real_int_rate FROM rate_obs GROUP BY series, obs_date
"""


def quarter_key(rate_obs: DataFrame) -> DataFrame:
    """Each distinct observation date with its quarter key and year and quarter numbers."""
    d = rate_obs.select("obs_date").distinct()
    return d.select("obs_date", quarter_key_expr("obs_date").alias("yr_qtr"),
                    F.year("obs_date").alias("year"), F.quarter("obs_date").alias("quarter"))


QUARTER_KEY_SQL = """
SELECT DISTINCT obs_date, strftime(obs_date, '%Y') || '-Q' || quarter(obs_date) AS yr_qtr,
       year(obs_date)::INTEGER AS year, quarter(obs_date)::INTEGER AS quarter
FROM rate_obs
"""


def quarter_end_rate(rate_obs: DataFrame) -> DataFrame:
    """The last observation of each quarter per series, null when that observation is null.

    ``max`` of a ``(obs_date, rate)`` struct picks the latest date; repeated
    rows are exact copies, so they count once. It combines map-side.
    """
    last = F.max(F.struct("obs_date", "rate"))
    return (rate_obs.groupBy("series", quarter_key_expr("obs_date").alias("yr_qtr"))
                    .agg(last.alias("l"))
                    .select("series", "yr_qtr", "l.obs_date", "l.rate"))


QUARTER_END_RATE_SQL = """
SELECT DISTINCT series, yr_qtr, obs_date, rate FROM (
  SELECT series, obs_date, rate, strftime(obs_date, '%Y') || '-Q' || quarter(obs_date) AS yr_qtr,
         max(obs_date) OVER (PARTITION BY series, strftime(obs_date, '%Y') || '-Q' || quarter(obs_date))
           AS last_date
  FROM rate_obs) WHERE obs_date = last_date
"""


def latest_rate(dates: DataFrame, rate_obs: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``rate``: the newest observation with a rate up to each row's ``date``.

    Each observation is spread over the days until the next one, so this is an
    equal join on series and day; a series has one row a day, however many dates ask.
    """
    known = (rate_obs.where("rate is not null").groupBy(F.col("series").alias("rate_series"), "obs_date")
             .agg(F.max("rate").alias("rate")))
    following = F.lead("obs_date").over(Window.partitionBy("rate_series").orderBy("obs_date"))
    known = known.withColumn("following", following)
    days = known.where("following is not null").select(
        "rate_series", F.explode(F.sequence("obs_date", F.date_sub("following", 1))).alias("date"),
        F.struct("obs_date", "rate").alias("known"))
    newest = known.where("following is null").select("rate_series", F.struct("obs_date", "rate").alias("newest"))
    found = F.coalesce("known", F.when(F.col("date") >= F.col("newest.obs_date"), F.col("newest")))
    return (dates.join(days, ["rate_series", "date"], "left").join(newest, "rate_series", "left")
            .select(*[F.col(c) for c in dates.columns], found["obs_date"].alias("rate_date"), found["rate"].alias("rate")))


def missing_rates(new_files: DataFrame, entity_info: DataFrame, rate_obs: DataFrame) -> DataFrame:
    """Dates of new workbooks on which their rate series has no rate, with the last known one before.

    Workbooks whose entity names no series are left out. ``workbooks`` counts those waiting for the rate.
    """
    asked = (new_files.select("entity", F.col("file_date").alias("date")).join(entity_info.select("entity", "rate_series"), "entity")
             .where("rate_series is not null").groupBy("rate_series", "date").agg(F.count(F.lit(1)).alias("workbooks")))
    return latest_rate(asked, rate_obs).where("rate_date is null or rate_date < date").select(
        F.col("rate_series").alias("series"), "date", "workbooks", F.col("rate_date").alias("last_date"),
        F.col("rate").alias("last_rate"))
