"""Price-series analytics over the curated daily prices (one price per ISIN and date).

Every window here is partitioned by ISIN and ordered by date. One ISIN has
at most one quote per calendar day, so a partition is bounded by the length
of the calendar, not by the number of assets or rows in the data set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import week_start, weekdays_between


def _by_date() -> Window:
    return Window.partitionBy("isin").orderBy("quote_date")


def resample(quotes: DataFrame, period: str) -> DataFrame:
    """Open, high, low, close, mean and count per ISIN and calendar period ('month' or 'week')."""
    if period == "month":
        key = F.trunc("quote_date", "month").alias("month")
    elif period == "week":
        key = week_start(F.col("quote_date")).alias("week_start")
    else:
        raise ValueError(f"unknown period {period!r}")
    return quotes.groupBy("isin", key).agg(
        F.min_by("price_gbp", "quote_date").alias("open"),
        F.max("price_gbp").alias("high"),
        F.min("price_gbp").alias("low"),
        F.max_by("price_gbp", "quote_date").alias("close"),
        F.avg("price_gbp").alias("mean"),
        F.count(F.lit(1)).alias("quotes"),
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Simple and log return between consecutive quote dates, with the gap in days."""
    prev_p = F.lag("price_gbp").over(_by_date())
    prev_d = F.lag("quote_date").over(_by_date())
    r = quotes.select("isin", "quote_date", F.col("price_gbp").alias("price"), prev_p.alias("prev_price"), prev_d.alias("prev_date"))
    r = r.where(F.col("prev_date").isNotNull())
    ret = F.try_divide("price", "prev_price") - 1
    return r.select(
        "isin",
        "quote_date",
        "price",
        "prev_price",
        ret.alias("ret"),
        F.log(F.try_divide("price", "prev_price")).alias("log_ret"),
        F.datediff("quote_date", "prev_date").alias("gap_days"),
    )


def rolling_volatility(returns: DataFrame, window: int = 21, periods_per_year: int = 252) -> DataFrame:
    w = _by_date().rowsBetween(-(window - 1), 0)
    n = F.count("log_ret").over(w)
    sd = F.stddev_samp("log_ret").over(w)
    return returns.select(
        "isin",
        "quote_date",
        F.when(n >= window, sd * math.sqrt(periods_per_year)).alias(f"vol_{window}"),
        n.cast("int").alias("n"),
    )


def moving_averages(quotes: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    ws, wl = _by_date().rowsBetween(-(short - 1), 0), _by_date().rowsBetween(-(long - 1), 0)
    ma = quotes.select(
        "isin",
        "quote_date",
        F.col("price_gbp").alias("price"),
        F.when(F.count("price_gbp").over(ws) >= short, F.avg("price_gbp").over(ws)).alias(f"ma_{short}"),
        F.when(F.count("price_gbp").over(wl) >= long, F.avg("price_gbp").over(wl)).alias(f"ma_{long}"),
    )
    s, l = F.col(f"ma_{short}"), F.col(f"ma_{long}")
    ps, pl = F.lag(s).over(_by_date()), F.lag(l).over(_by_date())
    both = s.isNotNull() & l.isNotNull() & ps.isNotNull() & pl.isNotNull()
    cross = F.when(both & (s > l) & (ps <= pl), F.lit("up")).when(both & (s < l) & (ps >= pl), F.lit("down"))
    return ma.withColumn("cross", cross)


def drawdowns(quotes: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per ISIN with peak, trough and recovery dates."""
    run = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    dd = quotes.select(
        "isin", "quote_date", F.col("price_gbp").alias("price"), F.max("price_gbp").over(run).alias("peak")
    ).withColumn("dd", 1 - F.try_divide("price", "peak"))
    worst = dd.groupBy("isin").agg(F.max("dd").alias("max_drawdown"))
    trough = (
        dd.join(worst, "isin")
        .where((F.col("dd") == F.col("max_drawdown")) & (F.col("max_drawdown") > 0))
        .groupBy("isin")
        .agg(F.min_by("peak", "quote_date").alias("peak_price"), F.min("quote_date").alias("trough_date"))
    )
    dates = (
        dd.join(trough, "isin")
        .groupBy("isin")
        .agg(
            F.min(F.when((F.col("quote_date") <= F.col("trough_date")) & (F.col("price") == F.col("peak_price")), F.col("quote_date"))).alias("peak_date"),
            F.min(F.when((F.col("quote_date") > F.col("trough_date")) & (F.col("price") >= F.col("peak_price")), F.col("quote_date"))).alias("recovery_date"),
            F.first("trough_date").alias("trough_date"),
        )
    )
    return worst.join(dates, "isin", "left").select(
        "isin", F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"), "peak_date", "trough_date", "recovery_date"
    )


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Runs of missing Monday-to-Friday dates between consecutive quotes of an ISIN."""
    g = quotes.select("isin", F.lag("quote_date").over(_by_date()).alias("p"), F.col("quote_date").alias("t")).where(F.col("p").isNotNull())
    g = g.withColumn("missing", weekdays_between(F.col("p"), F.col("t"))).where("missing >= 1")
    nxt = F.date_add("p", 1)
    gap_start = F.when(F.dayofweek(nxt) == 7, F.date_add("p", 3)).when(F.dayofweek(nxt) == 1, F.date_add("p", 2)).otherwise(nxt)
    prv = F.date_sub("t", 1)
    gap_end = F.when(F.dayofweek(prv) == 1, F.date_sub("t", 3)).when(F.dayofweek(prv) == 7, F.date_sub("t", 2)).otherwise(prv)
    return g.select("isin", gap_start.alias("gap_start"), gap_end.alias("gap_end"), "missing")


def price_outliers(returns: DataFrame, lookback: int = 60, threshold: float = 6.0) -> DataFrame:
    w = _by_date().rowsBetween(-lookback, -1)
    s = returns.select(
        "isin", "quote_date", "price", "prev_price", "log_ret",
        F.stddev_samp("log_ret").over(w).alias("sigma"), F.count("log_ret").over(w).alias("_n"),
    )
    s = s.where((F.col("_n") >= lookback) & (F.col("sigma") > 0)).withColumn("z", F.col("log_ret") / F.col("sigma"))
    return s.where(F.abs("z") > threshold).select("isin", "quote_date", "price", "prev_price", "log_ret", "z")


def top_movers(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Best and worst k ISINs by monthly close-to-close return in each month.

    ``row_number() <= k`` over a month partition is planned as a window group
    limit, so each task keeps only its top k per month before the shuffle.
    """
    wm = Window.partitionBy("isin").orderBy("month")
    r = monthly.select(
        "isin", "month", "close", F.lag("close").over(wm).alias("_pc"), F.lag("month").over(wm).alias("_pm")
    ).where(F.col("_pm") == F.add_months("month", -1)).withColumn("ret", F.try_divide("close", "_pc") - 1)
    r = r.where(F.col("ret").isNotNull())
    best = r.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.col("ret").desc(), "isin"))).where(F.col("rank") <= k)
    worst = r.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.col("ret").asc(), "isin"))).where(F.col("rank") <= k)
    return best.withColumn("side", F.lit("best")).unionByName(worst.withColumn("side", F.lit("worst"))).select(
        "month", "side", F.col("rank").cast("int").alias("rank"), "isin", "ret"
    )


def return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of daily returns per ISIN (Greenwald-Khanna sketch)."""
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    agg = returns.groupBy("isin").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("ret", qs, accuracy).alias("_q"))
    return agg.select("isin", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p01", "p05", "p50", "p95", "p99"])])
