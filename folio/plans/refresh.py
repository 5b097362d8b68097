"""Whole-warehouse refresh: raw loads, curated tables, refined tables, in dependency order.

Each step writes one table and then records (layer, table, rows) in the
run's log. A restarted run skips logged steps and redoes the step that was
interrupted (its table is replaced, so nothing is duplicated); rerunning a
finished run changes nothing. Tables carry the key of the run that wrote them:
one that another landing root or job has replaced since, or that this catalog
doesn't know, is written again. Later layers read the tables written by
earlier steps, so every step starts from materialised input with a short
lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cash as cash_ops
from folio.operators import dimensions as dims
from folio.operators import holdings as hold
from folio.operators import ledger as led
from folio.operators import quotes as qts
from folio.operators import valuation as val
from folio.operators.ingest import load_parquet_feed
from folio.plans.catalog import ensure_layers, publish, qualified, set_properties, table_location
from folio.plans.state import CommitLog, scope_key
from folio.sources.feeds import (
    ASSET_QUOTATIONS,
    CASH_FEEDS,
    DIM_ASSET,
    DIM_CUSTOMER,
    FEEDS,
)
from folio.sources.landing import Landing

RUN_LOG_SCHEMA = "step bigint, layer string, table_name string, rows bigint"


#: Table property that names the run which wrote the table.
WRITER = "refresh_run"


def _writer(spark: SparkSession, layer: str, name: str) -> str | None:
    fqn = qualified(layer, name)
    if not spark.catalog.tableExists(fqn):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {fqn}").where(F.col("key") == WRITER).first()
    return found and found["value"]


def _steps(spark: SparkSession, lz: Landing) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    manifest = lz.manifest()
    steps: list[tuple[str, str, Callable[[], DataFrame]]] = []
    for f in FEEDS:
        steps.append(("raw", f.table, lambda f=f: load_parquet_feed(spark, f, lz.cells(f), manifest).table))

    def curated(name: str) -> DataFrame:
        return spark.table(qualified("curated", name))

    def std_quotes():
        out = qts.standardize_quotes(lz.rows(ASSET_QUOTATIONS)).select("isin", "quote_date", "price_gbp", "delivery_id", "landed_ts")
        return publish(out, "curated", "slv_asset_quotations", "Typed quote rows of every delivery")

    def quotes_daily():
        replay = lz.deliveries((ASSET_QUOTATIONS.name,)).select("delivery_id", "is_replay")
        return publish(qts.dedupe_quotes(curated("slv_asset_quotations").join(replay, "delivery_id", "left")), "curated", "slv_quotes_daily", "Daily price per ISIN")

    def ledger():
        return publish(led.build_ledger(lz), "curated", "slv_trade_ledger", "Signed trades of every statement feed")

    def cash():
        return publish(cash_ops.union_ledgers(lz, CASH_FEEDS), "curated", "slv_cash_ledger", "Typed, categorised cash rows")

    steps += [
        ("curated", "slv_asset_quotations", std_quotes),
        ("curated", "slv_quotes_daily", quotes_daily),
        ("curated", "slv_dim_asset", lambda: publish(dims.current_assets(lz.rows(DIM_ASSET)), "curated", "slv_dim_asset", "Current asset master")),
        ("curated", "slv_dim_asset_history", lambda: publish(dims.asset_history(lz.rows(DIM_ASSET)), "curated", "slv_dim_asset_history", "Asset versions")),
        ("curated", "slv_dim_customer_history", lambda: publish(dims.customer_history(lz.rows(DIM_CUSTOMER)), "curated", "slv_dim_customer_history", "Customer versions")),
        ("curated", "slv_trade_ledger", ledger),
        ("curated", "slv_cash_ledger", cash),
        ("refined", "gld_holdings_daily", lambda: publish(hold.holdings_daily(curated("slv_trade_ledger")), "refined", "gld_holdings_daily", "Running holdings")),
        ("refined", "gld_cash_balance_daily", lambda: publish(cash_ops.balance_daily(curated("slv_cash_ledger")), "refined", "gld_cash_balance_daily", "Daily cash balances")),
        (
            "refined",
            "gld_valuation_month_end",
            lambda: publish(
                val.valuation_month_end(curated("slv_trade_ledger"), curated("slv_quotes_daily")),
                "refined", "gld_valuation_month_end", "Month-end value of every holding",
            ),
        ),
    ]
    return steps


def refresh_all_layers(spark: SparkSession, root: str, scale: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Refresh every layer from the landing root; resumable and idempotent.

    A run belongs to the deliveries it finds: it resumes where it stopped,
    does nothing once complete, and starts anew when deliveries have come in.

    ``scale`` names the run (runs of different landing roots or scales keep
    separate logs). ``stop_after`` ends the run after that many new steps,
    as an interrupted run would.
    """
    ensure_layers(spark)
    lz = Landing(spark, root)
    content = F.sum(F.xxhash64("delivery_id", "feed_nm", "landing_file").cast("decimal(38,0)"))
    found = lz.manifest().agg(F.count(F.lit(1)), content).first()
    run = f"{scope_key(root)}-{scope_key(f'{scale}|{found[0]}|{found[1]}')}"
    log = CommitLog(spark, f"{table_location(spark, 'refined', '_refresh_runs')}/{run}", RUN_LOG_SCHEMA)
    logged = {r["table_name"] for r in log.entries().select("table_name").collect()}
    ran = 0
    for i, (layer, name, fn) in enumerate(_steps(spark, lz)):
        if name in logged and _writer(spark, layer, name) == run:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        rows = fn().count()
        set_properties(spark, layer, name, {WRITER: run})
        log.append(spark.createDataFrame([(i, layer, name, rows)], RUN_LOG_SCHEMA))
        ran += 1
    entries = log.entries()
    return entries.groupBy("table_name").agg(F.max_by("layer", "step").alias("layer"), F.max_by("rows", "step").alias("rows")).select(
        "layer", "table_name", "rows"
    )
