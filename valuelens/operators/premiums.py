"""Equity premiums compared: between the indexes, and with the returns that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.periods import quarter_index
from valuelens.operators.estimates import forward_eps, with_live_position
from valuelens.operators.valuation import forward_premium, trailing_premium, trailing_premium_expr


def premium_ranking(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Entities ranked by equity premium per kind and quarter, highest first, with the median.

    Kinds are ``trailing``, ``forward_op`` and ``forward_rep``. Ties rank by entity;
    entities without a premium in a quarter are not ranked there.
    """
    trailing = trailing_premium(history).select(F.lit("trailing").alias("kind"), "yr_qtr", "entity", "premium")
    forward = forward_premium(history, estimates).select(
        F.concat(F.lit("forward_"), "measure").alias("kind"), "yr_qtr", "entity", "premium")
    quarter = Window.partitionBy("kind", "yr_qtr")
    return (trailing.unionByName(forward).where(F.col("premium").isNotNull())
            .select("kind", "yr_qtr", "entity", "premium",
                    F.row_number().over(quarter.orderBy(F.desc("premium"), "entity")).alias("rank"),
                    F.count(F.lit(1)).over(quarter).alias("entities"),
                    F.median("premium").over(quarter).alias("median_premium")))


def premium_return_fit(history: DataFrame) -> DataFrame:
    """Per entity, the least-squares line of next year's price return on the trailing premium.

    A quarter counts if it has a premium and the same quarter of the next year a price.
    The line is null when the premium never varies, ``r2`` also when the return does not.
    """
    quarter = F.substring("yr_qtr", 1, 4).cast("int") * 4 + F.substring("yr_qtr", -1, 1).cast("int")
    year_later = Window.partitionBy("entity").orderBy("quarter").rangeBetween(4, 4)
    change = (F.try_divide(F.max("price").over(year_later), F.col("price")) - 1) * 100
    seen = (history.select("entity", "price", quarter.alias("quarter"), trailing_premium_expr().alias("x"))
            .select("entity", "x", change.alias("y"))
            .withColumn("used", F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("entity", F.when(F.col("used"), F.col("x")).alias("x"), F.when(F.col("used"), F.col("y")).alias("y")))
    x_varies, y_varies = (F.min(c) < F.max(c) for c in ("x", "y"))
    return seen.groupBy("entity").agg(
        F.count("x").alias("observations"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r2"))


def premium_drivers(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each quarterly change of an equity premium, split into earnings, price and real rate.

    The three effects are in percentage points and add up to ``change``; a quarter
    counts if it and the calendar quarter before it both have a premium.
    """
    earnings = {"trailing": "rep_eps_12m", "forward_op": "fwd_op_eps", "forward_rep": "fwd_rep_eps"}
    rows = history.join(forward_eps(estimates), ["entity", "yr_qtr"], "left").select(
        "entity", "yr_qtr", quarter_index("yr_qtr").alias("quarter"), F.col("price").alias("p"), F.col("real_int_rate").alias("r"),
        F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("e")) for kind, c in earnings.items()])))
    rows = rows.withColumn("premium", F.try_divide(F.col("e") * 100, F.col("p")) - F.col("r")).where("premium is not null")
    before = F.max(F.struct("premium", "e", "p", "r")).over(
        Window.partitionBy("kind", "entity").orderBy("quarter").rangeBetween(-1, -1))
    rows = rows.withColumn("was", before).where("was is not null")
    e0, p0, r0 = (F.col(f"was.{c}") for c in "epr")
    e1, p1, r1 = (F.col(c) for c in "epr")
    return rows.select("kind", "entity", "yr_qtr", "premium", (F.col("premium") - F.col("was.premium")).alias("change"),
                       (50 * (e1 - e0) * (1 / p0 + 1 / p1)).alias("earnings_effect"),
                       (50 * (1 / p1 - 1 / p0) * (e0 + e1)).alias("price_effect"), (r0 - r1).alias("rate_effect"))


def corrected_premium(history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Forward earnings and premium corrected by how earlier forecasts turned out.

    ``ratio`` is actual over forecast earnings of the entity's ``past`` vintages, of which
    all four target quarters were over before the row's quarter and have actual
    earnings, so nothing later than the forecast itself is used.
    """
    targets = with_live_position(estimates).where("pos < 4").select(
        "entity", "vintage", "yr_qtr", *[F.col(f"{m}_eps").alias(f"{m}_said") for m in ("op", "rep")])
    actual = history.select("entity", "yr_qtr", "op_eps", "rep_eps")
    known = targets.join(actual, ["entity", "yr_qtr"]).select(
        "entity", "vintage", quarter_index("yr_qtr").alias("quarter"), F.inline(F.array(*[F.struct(
            F.lit(m).alias("measure"), F.col(f"{m}_said").alias("said"), F.col(f"{m}_eps").alias("came")) for m in ("op", "rep")])))
    known = (known.where("came is not null").groupBy("entity", "measure", "vintage")
             .agg(F.count(F.lit(1)).alias("n"), F.max("quarter").alias("quarter"), F.sum("said").alias("said"), F.sum("came").alias("came"))
             .where("n = 4").select("entity", "measure", "quarter", "said", "came"))
    asked = forward_premium(history, estimates).withColumn("quarter", quarter_index("yr_qtr"))
    earlier = Window.partitionBy("entity", "measure").orderBy("quarter").rangeBetween(Window.unboundedPreceding, -1)
    rows = asked.unionByName(known, allowMissingColumns=True).select(
        *asked.columns, F.count("said").over(earlier).alias("past"), F.sum("said").over(earlier).alias("all_said"),
        F.sum("came").over(earlier).alias("all_came")).where("yr_qtr is not null")
    ratio = F.when(F.col("all_said") > 0, F.col("all_came") / F.col("all_said"))
    return rows.withColumn("ratio", ratio).select(
        "entity", "measure", "yr_qtr", "fwd_eps", "premium", "past", "ratio", (F.col("fwd_eps") * F.col("ratio")).alias("corrected_eps"),
        (F.col("earnings_yield") * F.col("ratio") - F.col("rate")).alias("corrected_premium"))


def fundamental_ratios(history: DataFrame) -> DataFrame:
    """Dividend yield, payout, price to sales and book, return on book and capital spending per quarter.

    Twelve-month figures need the row's quarter and the three before it; a missing
    part or a zero divisor gives null.
    """
    year = Window.partitionBy("entity").orderBy("quarter").rangeBetween(-3, 0)
    rows = history.withColumn("quarter", quarter_index("yr_qtr"))
    rows = rows.withColumns({c: F.when(F.count(f"{c}_ps").over(year) == 4, F.sum(f"{c}_ps").over(year)) for c in ("div", "sales", "capex")})

    def ratio(part: str, whole: str, factor: int = 1) -> Column:
        return F.try_divide(F.col(part) * factor, F.col(whole))

    return rows.select(
        "entity", "yr_qtr", ratio("div", "price", 100).alias("div_yield"), ratio("div", "rep_eps_12m", 100).alias("payout"),
        ratio("price", "sales").alias("price_sales"), ratio("price", "bk_val_ps").alias("price_book"),
        ratio("rep_eps_12m", "bk_val_ps", 100).alias("return_on_book"), ratio("capex", "sales", 100).alias("capex_share"))
