"""Cash statements: curated cash ledger, reconciliation, balances and flows.

Cash accounts are (kind, customer_id). Rows are summed by account and day in
every task before they are shuffled; running balances are windows over these
sums, partitioned by account, so an account has at most one row for each day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import LAST_DAY, parse_uk_date, uk_tax_year
from folio.functions.numbers import clean_number
from folio.functions.text import trim_ws
from folio.sources.feeds import Feed
from folio.sources.landing import Landing, owner

CATEGORIES = ("deposits", "withdrawals", "purchases", "sales", "fees", "interest", "dividends", "other")
PENNY = 0.005


def category(details: Column) -> Column:
    """Category by the first matching prefix of the lower-cased, trimmed details."""
    d = F.lower(trim_ws(details))
    return (
        F.when(d.startswith("deposit") | d.startswith("regular deposit"), F.lit("deposits"))
        .when(d.startswith("withdrawal"), F.lit("withdrawals"))
        .when(d.startswith("bought"), F.lit("purchases"))
        .when(d.startswith("sold"), F.lit("sales"))
        .when(d.startswith("account fee"), F.lit("fees"))
        .when(d.startswith("interest"), F.lit("interest"))
        .when(d.startswith("dividend"), F.lit("dividends"))
        .otherwise(F.lit("other"))
    )


def cash_ledger(rows: DataFrame, feed: Feed) -> DataFrame:
    """Typed, categorised cash rows of one feed, dated rows only; with ``customer_id`` where the rows carry it."""
    return rows.select(
        F.lit(feed.kind).alias("kind"),
        *owner(rows),
        parse_uk_date(F.col("Date")).alias("day"),
        trim_ws(F.col("Details")).alias("details"),
        category(F.col("Details")).alias("category"),
        clean_number(F.col("Amount")).alias("amount"),
        clean_number(F.col("Balance")).alias("stated_balance"),
        "delivery_id",
    ).where(F.col("day").isNotNull())


def union_ledgers(landing: Landing, feeds: tuple[Feed, ...]) -> DataFrame:
    """Cash rows of several feeds without replays, typed before all of them meet the manifest in one join."""
    parts = [cash_ledger(landing.cells(f), f).withColumn("feed_nm", F.lit(f.name)) for f in feeds]
    rows = landing.delivered(reduce(DataFrame.unionByName, parts))
    return rows.select("kind", "customer_id", "day", "details", "category", "amount", "stated_balance", "delivery_id")


def daily_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per account and day: day amount, running balance, stated balances and whether one matches."""
    daily = ledger.groupBy("kind", "customer_id", "day").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("amount").alias("day_amount"),
        F.array_sort(F.collect_set("stated_balance")).alias("stated_balances"),
    )
    w = Window.partitionBy("kind", "customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("computed_balance", F.coalesce(F.sum("day_amount").over(w), F.lit(0.0)))
    near = F.filter("stated_balances", lambda b: F.abs(b - F.col("computed_balance")) < PENNY)
    return daily.withColumn(
        "matched", F.when(F.size("stated_balances") > 0, F.size(near) > 0)
    ).withColumn("matched_balance", F.element_at(near, 1))


def reconciliation(ledger: DataFrame) -> DataFrame:
    return daily_reconciliation(ledger).select(
        "kind", "customer_id", "day", "day_amount", "computed_balance", "stated_balances", "matched"
    )


def balance_daily(ledger: DataFrame) -> DataFrame:
    d = daily_reconciliation(ledger)
    return d.select(
        "kind",
        "customer_id",
        "day",
        F.col("movements").cast("bigint").alias("movements"),
        F.col("day_amount").alias("net_amount"),
        F.col("computed_balance").alias("closing_balance"),
        F.when(F.col("matched"), F.col("computed_balance")).alias("stated_closing"),
    )


def month_end_balances(balances: DataFrame, last: dt.date = LAST_DAY) -> DataFrame:
    """Each account's balance at every month end from its first movement to ``last``: ``kind, customer_id, valuation_date, balance``.

    ``balances`` has a row for each account and day with movements. They are reduced to one for each month before any window runs.
    """
    account = ("kind", "customer_id")
    months = balances.where(F.col("day") <= F.lit(last)).groupBy(*account, F.trunc("day", "month").alias("month")).agg(F.max_by("closing_balance", "day").alias("balance"))
    months = months.withColumn("following", F.lead("month").over(Window.partitionBy(*account).orderBy("month")))
    upto = F.coalesce(F.add_months("following", -1), F.trunc(F.lit(last), "month"))
    each = months.select(*account, "balance", F.explode(F.sequence("month", upto, F.expr("interval 1 month"))).alias("month"))
    return each.select(*account, F.last_day("month").alias("valuation_date"), "balance")


def flows_monthly(ledger: DataFrame) -> DataFrame:
    """Monthly sums per category (0 when none) and net, per account."""
    aggs = [F.coalesce(F.sum(F.when(F.col("category") == c, F.col("amount"))), F.lit(0.0)).alias(c) for c in CATEGORIES]
    return ledger.groupBy("kind", "customer_id", F.trunc("day", "month").alias("month")).agg(
        *aggs, F.sum("amount").alias("net")
    )


def isa_subscriptions(ledger: DataFrame) -> DataFrame:
    """ISA deposits per customer and UK tax year."""
    d = F.lower(trim_ws(F.col("details")))
    deposits = ledger.where((d.startswith("deposit") | (d == "regular deposit")) & (F.col("amount") > 0))
    return deposits.groupBy("customer_id", uk_tax_year(F.col("day")).alias("tax_year")).agg(
        F.sum("amount").alias("deposits"),
        F.count(F.lit(1)).alias("deposit_rows"),
        F.min("day").alias("first_deposit"),
        F.max("day").alias("last_deposit"),
    )


def latest_balance(ledger: DataFrame) -> DataFrame:
    """Per account, the reconciliation row of its greatest day."""
    r = reconciliation(ledger)
    w = Window.partitionBy("kind", "customer_id").orderBy(F.col("day").desc())
    return (
        r.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("kind", "customer_id", F.col("day").alias("last_day"), F.col("computed_balance").alias("balance"), "matched")
    )


def cash_trade_breaks(cash: DataFrame, ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per account and day: cash paid for purchases / received from sales against the traded amounts.

    ``cash`` is the curated cash ledger, ``ledger`` the trade ledger (same
    accounts: ISA and pension). Both sides are stacked and summed per account
    and day in one grouped aggregate, so no join is needed and only days with
    purchase or sale activity on either side appear.
    """
    c = cash.where(F.col("category").isin("purchases", "sales")).select(
        "kind", "customer_id", "day",
        F.when(F.col("category") == "purchases", -F.col("amount")).alias("cash_purchases"),
        F.when(F.col("category") == "sales", F.col("amount")).alias("cash_sales"),
        F.lit(None).cast("double").alias("traded_purchases"),
        F.lit(None).cast("double").alias("traded_sales"),
    )
    t = ledger.where(F.col("kind").isin("isa", "pension") & F.col("amount").isNotNull()).select(
        "kind", "customer_id", F.col("trade_date").alias("day"),
        F.lit(None).cast("double").alias("cash_purchases"),
        F.lit(None).cast("double").alias("cash_sales"),
        F.when(F.col("units") > 0, F.col("amount")).alias("traded_purchases"),
        F.when(F.col("units") < 0, -F.col("amount")).alias("traded_sales"),
    )
    sums = c.unionByName(t).groupBy("kind", "customer_id", "day").agg(
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in ("cash_purchases", "traded_purchases", "cash_sales", "traded_sales")]
    )
    pd_, sd = F.col("cash_purchases") - F.col("traded_purchases"), F.col("cash_sales") - F.col("traded_sales")
    return sums.select(
        "kind", "customer_id", "day", "cash_purchases", "traded_purchases", pd_.alias("purchase_diff"),
        "cash_sales", "traded_sales", sd.alias("sales_diff"),
        ((F.abs(pd_) <= tolerance) & (F.abs(sd) <= tolerance)).alias("matched"),
    )
