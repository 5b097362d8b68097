"""Stateful streams: latest price per ISIN, running cash balance per account, windowed daily flows.

State lives in Spark's state store inside the query checkpoint, so it
survives restarts. Results are upserted into a keyed table kept as an
append-only change log: each micro-batch writes its changed keys under
``epoch=<batch id>`` (rewriting the same epoch on a retried batch), and the
current table is the newest change per key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from folio.operators.cash import PENNY
from folio.session import ship_package


def changelog_sink(target_dir: str):
    """foreachBatch writer: the batch's changed rows go to ``<target>/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_dir}/epoch={epoch_id}")

    return write


def read_changelog(spark: SparkSession, target_dir: str, keys: list[str]) -> DataFrame:
    """Current table of a change log: the newest row per key."""
    log = spark.read.parquet(target_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "epoch")


def latest_price_query(quotes: DataFrame, target_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep, per ISIN, the price of its greatest quote date (latest-landed delivery for that date).

    ``quotes`` is a stream of standardized quote rows with ``landed_ts`` and
    ``is_replay``; replays are ignored. The aggregate state per ISIN is one
    struct, and only changed ISINs are emitted each micro-batch.
    """
    best = F.max(F.struct("quote_date", "landed_ts", "delivery_id", "price_gbp")).alias("best")
    agg = quotes.where(~F.coalesce(F.col("is_replay"), F.lit(False))).groupBy("isin").agg(best).select(
        "isin", F.col("best.quote_date").alias("last_quote_date"), F.col("best.price_gbp").alias("last_price")
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


_BAL_OUT = "kind string, customer_id bigint, last_day date, balance double, matched boolean"
_BAL_STATE = "total double, last_day date, stated string, has_rows boolean"


def _balance_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a micro-batch of one account's dated cash rows into its running state.

    State: total of all amounts so far, the greatest day, and the stated
    balances of that day. Rows for earlier days (late files) only add to the
    total, so the final state does not depend on arrival order.
    """
    if state.exists:
        total, last_day, stated, has_rows = state.get
        stated = json.loads(stated)
    else:
        total, last_day, stated, has_rows = 0.0, None, [], False
    for pdf in batches:
        if pdf.empty:
            continue
        amounts = pdf["amount"].dropna()
        if len(amounts):
            total = (total or 0.0) + float(amounts.sum())
        has_rows = True
        day_max = pdf["day"].max()
        bal = pdf.loc[pdf["day"] == day_max, "stated_balance"].dropna().tolist()
        if last_day is None or day_max > last_day:
            last_day, stated = day_max, sorted(set(bal))
        elif day_max == last_day:
            stated = sorted(set(stated) | set(bal))
    state.update((total, last_day, json.dumps(stated), has_rows))
    matched = None if not stated else any(abs(b - total) < PENNY for b in stated)
    yield pd.DataFrame(
        {"kind": [key[0]], "customer_id": [key[1]], "last_day": [last_day], "balance": [total], "matched": [matched]}
    )


def cash_balance_query(cash: DataFrame, target_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running balance and last reconciliation status per cash account from a stream of cash rows.

    ``cash`` carries kind, customer_id, day, amount, stated_balance (dated,
    non-replayed rows). Keyed state per account via applyInPandasWithState.
    """
    ship_package()
    s = cash.groupBy("kind", "customer_id").applyInPandasWithState(
        _balance_step, _BAL_OUT, _BAL_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return (
        s.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def daily_flows_query(cash: DataFrame, target_dir: str, checkpoint_dir: str, watermark: str = "800 days") -> StreamingQuery:
    """Daily deposit and withdrawal totals per account kind, in event time.

    Deposits and withdrawals are told by ``category``: purchases, fees and
    income are neither. A day's totals are written anew in every batch that
    changes them; read them with :func:`read_changelog` by ``day`` and
    ``kind``. Rows older than the latest day seen minus ``watermark`` are
    dropped as too late. A statement file covers a year and may arrive
    months after it, hence the default.
    """
    ev = cash.withColumn("event_ts", F.col("day").cast("timestamp")).withWatermark("event_ts", watermark)
    total = lambda category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))), F.lit(0.0)).alias(category)
    agg = ev.groupBy(F.window("event_ts", "1 day"), "kind").agg(total("deposits"), total("withdrawals"), F.count(F.lit(1)).alias("rows"))
    return (
        agg.select(F.col("window.start").cast("date").alias("day"), "kind", "deposits", "withdrawals", "rows")
        .writeStream.outputMode("update")
        .foreachBatch(changelog_sink(target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
