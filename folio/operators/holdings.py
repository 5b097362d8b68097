"""Positions from the trade ledger: daily and current holdings, average-cost gains.

A position is (kind, customer_id, isin). Trades are summed by position and day
in every task before they are shuffled, and windows run over these sums. So a
position of any number of trades has at most one row for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("kind", "customer_id", "isin")


def priced_trades(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("isin").isNotNull())


def holdings_daily(ledger: DataFrame) -> DataFrame:
    """Day sums and running units / net invested per position and trade date."""
    day = priced_trades(ledger).groupBy(*POSITION, "trade_date").agg(
        F.sum("units").alias("day_units"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("day_amount"),
    )
    w = Window.partitionBy(*POSITION).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return day.withColumn("units", F.sum("day_units").over(w)).withColumn("net_invested", F.sum("day_amount").over(w))


def holdings_current(ledger: DataFrame) -> DataFrame:
    return priced_trades(ledger).groupBy(*POSITION).agg(
        F.sum("units").alias("units"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("net_invested"),
        F.count(F.lit(1)).alias("trades"),
        F.min("trade_date").alias("first_trade"),
        F.max("trade_date").alias("last_trade"),
    )


def _daily_events(ledger: DataFrame) -> DataFrame:
    """Per position and date: purchase units/amount and sale units/amount (sales summed)."""
    t = ledger.where(F.col("isin").isNotNull() & F.col("amount").isNotNull())
    buy, sell = F.col("units") > 0, F.col("units") < 0
    return t.groupBy(*POSITION, "trade_date").agg(
        F.coalesce(F.sum(F.when(buy, F.col("units"))), F.lit(0.0)).alias("buy_units"),
        F.coalesce(F.sum(F.when(buy, F.col("amount"))), F.lit(0.0)).alias("buy_amount"),
        F.coalesce(F.sum(F.when(sell, F.col("units"))), F.lit(0.0)).alias("sell_units"),
        F.coalesce(F.sum(F.when(sell, F.col("amount"))), F.lit(0.0)).alias("sell_amount"),
        F.count_if(sell).alias("sells"),
    )


def average_cost_pools(ledger: DataFrame) -> DataFrame:
    """Run the pooled average-cost recurrence per position, JVM-side.

    Each position's dated events (bounded by its trading days) are folded in
    date order with ``aggregate``; purchases of a date come before its sales.
    Returns one row per position with the list of sales and the final pool.
    """
    ev = _daily_events(ledger)
    per_pos = ev.groupBy(*POSITION).agg(
        F.array_sort(
            F.collect_list(F.struct("trade_date", "buy_units", "buy_amount", "sell_units", "sell_amount", "sells"))
        ).alias("events")
    )
    sale_type = "array<struct<trade_date:date,units:double,proceeds:double,cost:double,gain:double>>"
    init = F.struct(
        F.lit(0.0).alias("pu"), F.lit(0.0).alias("pc"), F.lit(None).cast(sale_type).alias("sales")
    )

    def step(acc, e):
        pu1 = acc["pu"] + e["buy_units"]
        pc1 = acc["pc"] + e["buy_amount"]
        has_sale = e["sells"] > 0
        u = e["sell_units"]
        cost = F.when(pu1 > 0, pc1 * (-u) / pu1)
        sale = F.struct(
            e["trade_date"].alias("trade_date"),
            u.alias("units"),
            (-e["sell_amount"]).alias("proceeds"),
            cost.alias("cost"),
            ((-e["sell_amount"]) - cost).alias("gain"),
        )
        sales = F.when(has_sale, F.concat(F.coalesce(acc["sales"], F.array().cast(sale_type)), F.array(sale))).otherwise(acc["sales"])
        pu2 = F.when(has_sale, pu1 + u).otherwise(pu1)
        pc2 = F.when(has_sale, pc1 - F.coalesce(cost, F.lit(0.0))).otherwise(pc1)
        return F.struct(pu2.alias("pu"), pc2.alias("pc"), sales.alias("sales"))

    folded = per_pos.select(*POSITION, F.aggregate("events", init, step).alias("pool"))
    return folded.select(
        *POSITION,
        F.col("pool.pu").alias("pool_units"),
        F.col("pool.pc").alias("pool_cost"),
        F.coalesce(F.col("pool.sales"), F.array().cast(sale_type)).alias("sales"),
    )


def realized_gains(ledger: DataFrame) -> DataFrame:
    """One row per sale date of each position: units, proceeds, average cost and gain."""
    pools = average_cost_pools(ledger)
    return pools.select(*POSITION, F.explode("sales").alias("s")).select(
        *POSITION, "s.trade_date", "s.units", "s.proceeds", "s.cost", "s.gain"
    )
