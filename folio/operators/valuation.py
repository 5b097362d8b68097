"""Valuation: as-of prices, month-end holdings values and daily assets under management.

Spark has no as-of join, so the latest price on or before a date is found by
placing quotes and calendar dates in one per-ISIN sequence and carrying the
last price forward (``last(..., ignorenulls=True)`` over a window ordered by
date, quotes before calendar rows of the same date). Each ISIN's sequence is
bounded by the calendar, so no window partition grows with the data volume.
Holdings are first reduced to one delta per position and month (or per ISIN
and day for AUM) before any calendar grid is built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import FIRST_DAY, LAST_DAY, business_days, is_weekday
from folio.operators.holdings import POSITION


def carry_forward_prices(quotes: DataFrame, first: dt.date, last: dt.date, date_col: str = "valuation_date") -> DataFrame:
    """Latest quote on or before each month end in [first, last], per ISIN.

    ``quotes``: isin, quote_date, price_gbp (one row per key). Returns isin,
    ``date_col``, price and quote_date for every month end from the ISIN's
    first quote. Month-end rows are generated per ISIN with ``explode`` over
    the calendar, so no join is needed to build the grid.
    """
    lo, hi = F.last_day(F.lit(first)), F.last_day(F.lit(last))
    firsts = quotes.groupBy("isin").agg(F.min("quote_date").alias("_first"))
    m0 = F.greatest(F.last_day("_first"), lo)
    grid = firsts.where(F.last_day("_first") <= hi).select(
        "isin", F.explode(F.sequence(m0, F.greatest(m0, hi), F.expr("interval 1 month"))).alias("_d")
    ).select(
        "isin", F.last_day("_d").alias("_d"), F.lit(1).alias("_is_cal"),
        F.lit(None).cast("double").alias("_p"), F.lit(None).cast("date").alias("_qd"),
    )
    q = quotes.select("isin", F.col("quote_date").alias("_d"), F.lit(0).alias("_is_cal"), F.col("price_gbp").alias("_p"), F.col("quote_date").alias("_qd"))
    w = Window.partitionBy("isin").orderBy("_d", "_is_cal").rowsBetween(Window.unboundedPreceding, 0)
    seq = q.unionByName(grid).select(
        "isin", "_d", "_is_cal", F.last("_p", ignorenulls=True).over(w).alias("price"), F.last("_qd", ignorenulls=True).over(w).alias("quote_date")
    )
    return seq.where("_is_cal = 1").select("isin", F.col("_d").alias(date_col), "price", "quote_date")


def month_no(day: Column) -> Column:
    """Months counted through the years (year * 12 + month - 1), which makes month arithmetic exact."""
    return F.year(day) * 12 + F.month(day) - 1


def position_spans(ledger: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Units and net invested per position from each month with trades to the one before the next: ``start, stop``.

    Trades are summed per position and month, and the sums run forward over
    the position's trading months (one window, partitioned by position).
    """
    t = ledger.where(F.col("isin").isNotNull())
    monthly = t.groupBy(*POSITION, F.last_day("trade_date").alias("_m")).agg(
        F.sum("units").alias("d_units"), F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("d_amount")
    )
    w = Window.partitionBy(*POSITION).orderBy("_m")
    run = monthly.select(
        *POSITION,
        "_m",
        F.sum("d_units").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("units"),
        F.sum("d_amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("net_invested"),
        F.lead("_m").over(w).alias("_next"),
    )
    lo, hi = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    start = F.greatest(month_no(F.col("_m")), F.lit(lo))
    stop = F.least(F.coalesce(month_no(F.col("_next")) - 1, F.lit(hi)), F.lit(hi))
    return run.select(*POSITION, "units", "net_invested", start.alias("start"), stop.alias("stop")).where("start <= stop")


def valuation_month_end(ledger: DataFrame, quotes: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY, by_account: bool = False) -> DataFrame:
    """Every position at every month end, valued at the latest price on or before it.

    An ISIN's month-end prices are one row, bounded by the calendar, and meet
    spans of months in which a position doesn't change. A row for each month
    is made only after that, so these many rows aren't shuffled. With
    ``by_account`` the spans are dealt by account before, and sums and windows
    over accounts need no shuffle of the months either.
    """
    month = F.struct(month_no(F.col("valuation_date")).alias("month"), "price", "quote_date")
    prices = carry_forward_prices(quotes, first, last).groupBy("isin").agg(F.array_sort(F.collect_list(month)).alias("_months"))
    # An ISIN has a price for every month from its first one on.
    def of_span(field: str) -> Column:
        return F.transform(F.sequence("start", "stop"), lambda k: F.get(F.col("_months"), k - F.col("_months")[0]["month"])[field])

    spans = position_spans(ledger, first, last).join(prices, "isin", "left").select(
        *POSITION, "units", "net_invested", "start", of_span("price").alias("price"), of_span("quote_date").alias("quote_date")
    )
    if by_account:
        spans = spans.repartition("kind", "customer_id")
    each = spans.select(*POSITION, "units", "net_invested", "start", F.posexplode(F.arrays_zip("price", "quote_date")).alias("_nth", "_q"))
    k, value = F.col("start") + F.col("_nth"), F.col("units") * F.col("_q.price")
    return each.select(
        *POSITION,
        F.last_day(F.make_date(F.floor(k / 12).cast("int"), (k % 12 + 1).cast("int"), F.lit(1))).alias("valuation_date"),
        "units",
        "net_invested",
        F.col("_q.price").alias("price"),
        F.col("_q.quote_date").alias("quote_date"),
        value.alias("value"),
        (value - F.col("net_invested")).alias("gain"),
    ).select(*POSITION, "valuation_date", "units", "net_invested", "price", F.datediff("valuation_date", "quote_date").alias("quote_age_days"), "value", "gain")


def place_among(day: Column, dates: Sequence[dt.date]) -> Column:
    """The place of the first of the sorted ``dates`` on or after a day; their number where all lie before it."""
    return reduce(add, [(day > F.lit(d)).cast("int") for d in dates])


def _on_every_date(rows: DataFrame, keys: Sequence[str], dates: Sequence[dt.date], date_col: str) -> DataFrame:
    """Repeat each row of a key, made on the date at ``_at``, for the dates up to its next one."""
    following = F.lead("_at").over(Window.partitionBy(*keys).orderBy("_at"))
    spans = rows.withColumn("_to", F.coalesce(following, F.lit(len(dates))) - 1)
    each = spans.withColumn("_on", F.explode(F.sequence("_at", "_to")))
    return each.withColumn(date_col, F.element_at(F.array(*map(F.lit, dates)), F.col("_on") + 1)).drop("_at", "_to", "_on")


def positions_on(trades: DataFrame, dates: Sequence[dt.date], at: Column | None = None) -> DataFrame:
    """Units and net invested of every position on each of some dates, from its first trade on.

    ``at`` is the place in ``dates`` of the first one on which a trade counts;
    by default that is the first on or after its trade date. Trades are summed
    between dates before any window runs, so a position of any number of
    trades has at most one row for each date.
    """
    counted = trades.where(F.col("isin").isNotNull()).withColumn("_at", place_among(F.col("trade_date"), dates) if at is None else at)
    between = counted.where(F.col("_at") < len(dates)).groupBy(*POSITION, "_at").agg(
        F.sum("units").alias("_units"), F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("_amount")
    )
    upto = Window.partitionBy(*POSITION).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    run = between.select(*POSITION, "_at", F.sum("_units").over(upto).alias("units"), F.sum("_amount").over(upto).alias("net_invested"))
    return _on_every_date(run, POSITION, dates, "valuation_date")


def prices_on(quotes: DataFrame, dates: Sequence[dt.date], at: Column | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Each ISIN's latest quote on or before each of some dates: ``isin, valuation_date, price, quote_date``.

    Of several quotes of one day the greatest by ``order``, then the highest
    price counts. ``at`` works as in :func:`positions_on`.
    """
    latest = F.struct("quote_date", *order, "price_gbp")
    counted = quotes.withColumn("_at", place_among(F.col("quote_date"), dates) if at is None else at).where(F.col("_at") < len(dates))
    upto = Window.partitionBy("isin").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    run = counted.groupBy("isin", "_at").agg(F.max(latest).alias("_q")).withColumn("_q", F.max("_q").over(upto))
    run = run.select("isin", "_at", F.col("_q.price_gbp").alias("price"), F.col("_q.quote_date").alias("quote_date"))
    return _on_every_date(run, ["isin"], dates, "valuation_date")


def valued(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions at their dates' prices; without an earlier quote, price and value are NULL."""
    value = F.col("units") * F.col("price")
    return positions.join(prices, ["isin", "valuation_date"], "left").select(
        *POSITION, "valuation_date", "units", "net_invested", "price",
        F.datediff("valuation_date", "quote_date").alias("quote_age_days"), value.alias("value"), (value - F.col("net_invested")).alias("gain"),
    )


def valuation_on(ledger: DataFrame, quotes: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Every position on each of some dates, which may be any days, at the latest price on or before it.

    Meant for up to a few hundred dates; their number is bounded by the caller, not by the data.
    """
    dates = sorted(set(dates))
    return valued(positions_on(ledger, dates), prices_on(quotes, dates))


def latest_quotes(wanted: DataFrame, quotes: DataFrame) -> DataFrame:
    """The latest quote on or before each wanted (``isin``, ``day``): adds ``price`` and ``quote_date``.

    Wanted days and quotes form one sequence for each ISIN, no longer than the
    calendar allows.
    """
    asked = wanted.select("isin", "day").where("isin is not null and day is not null").distinct().withColumn("_asked", F.lit(1))
    known = quotes.select("isin", F.col("quote_date").alias("day"), F.lit(0).alias("_asked"), F.struct("price_gbp", "quote_date").alias("_q"))
    upto = Window.partitionBy("isin").orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(known, allowMissingColumns=True).withColumn("_q", F.last("_q", ignorenulls=True).over(upto))
    found = found.where("_asked = 1").select("isin", "day", F.col("_q.price_gbp").alias("price"), F.col("_q.quote_date").alias("quote_date"))
    return wanted.join(found, ["isin", "day"], "left")


def account_value_monthly(valuation: DataFrame) -> DataFrame:
    return valuation.groupBy("kind", "customer_id", "valuation_date").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
        F.sum("net_invested").alias("net_invested"),
        F.count(F.lit(1)).alias("holdings"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    ).withColumn("complete", F.col("unpriced") == 0)


def daily_aum(ledger: DataFrame, quotes: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Total value of all holdings on every business day.

    Every account holds an ISIN at the same price, so the value is summed per
    ISIN first: units of all accounts and the number of open positions per
    ISIN and day, then units x price. Trades are reduced to one row per ISIN
    and day before the per-ISIN calendar window runs.
    """
    spark = ledger.sparkSession
    t = ledger.where(F.col("isin").isNotNull())
    pos_first = t.groupBy(*POSITION).agg(F.min("trade_date").alias("first_trade"))
    new_pos = pos_first.groupBy("isin", F.col("first_trade").alias("_d")).agg(F.count(F.lit(1)).alias("_new_pos"))
    units = t.groupBy("isin", F.col("trade_date").alias("_d")).agg(F.sum("units").alias("_du"))
    q = quotes.select("isin", F.col("quote_date").alias("_d"), F.col("price_gbp").alias("_p"))
    # Unit changes, new positions and quotes are stacked (no joins); calendar rows sort after them.
    events = units.unionByName(new_pos, allowMissingColumns=True).unionByName(q, allowMissingColumns=True).withColumn(
        "_is_cal", F.lit(0)
    )
    days = business_days(spark, first, last)
    isins = events.select("isin").distinct()
    grid = isins.select(
        "isin", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_d"), F.lit(1).alias("_is_cal")
    ).where(is_weekday(F.col("_d")))
    seq = events.unionByName(grid, allowMissingColumns=True)
    w = Window.partitionBy("isin").orderBy("_d", "_is_cal").rowsBetween(Window.unboundedPreceding, 0)
    run = seq.select(
        "isin",
        "_d",
        "_is_cal",
        F.last("_p", ignorenulls=True).over(w).alias("price"),
        F.sum(F.coalesce(F.col("_du"), F.lit(0.0))).over(w).alias("units"),
        F.sum(F.coalesce(F.col("_new_pos"), F.lit(0))).over(w).alias("positions"),
    ).where("_is_cal = 1 AND positions > 0")
    per_day = run.groupBy(F.col("_d").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("units") * F.col("price"))), F.lit(0.0)).alias("aum"),
        F.sum(F.when(F.col("price").isNull(), F.col("positions")).otherwise(0)).cast("bigint").alias("unpriced"),
    )
    acct_first = t.groupBy("kind", "customer_id").agg(F.min("trade_date").alias("_d"))
    new_acct = acct_first.groupBy("_d").agg(F.count(F.lit(1)).alias("_new"))
    # The calendar has one row per business day, so this running count over it is bounded by the calendar.
    acct_seq = new_acct.withColumn("_is_cal", F.lit(0)).unionByName(
        days.select(F.col("day").alias("_d"), F.lit(1).alias("_is_cal")), allowMissingColumns=True
    )
    wa = Window.orderBy("_d", "_is_cal").rowsBetween(Window.unboundedPreceding, 0)
    accounts = acct_seq.select("_d", "_is_cal", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(wa).alias("accounts")).where("_is_cal = 1").select(F.col("_d").alias("day"), F.col("accounts").cast("bigint").alias("accounts"))
    out = accounts.join(per_day, "day", "left")
    return out.select(
        "day", F.coalesce(F.col("aum"), F.lit(0.0)).alias("aum"), "accounts", F.coalesce(F.col("unpriced"), F.lit(0)).cast("bigint").alias("unpriced")
    ).where(is_weekday(F.col("day")))
