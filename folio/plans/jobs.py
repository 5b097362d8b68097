"""Warehouse jobs: one function per published dataset, each taking (spark, landing_root).

Every job reads the landing zone (one Parquet table of delivered cells per
feed plus the manifest), builds its result lazily from the shared curated
building blocks below, writes the table its layer keeps (where it keeps
one) and returns the result. Building blocks are composed, not
materialised, so Catalyst plans each job end to end; refresh_all_layers
materialises them in dependency order instead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.joins import join_null_safe

from folio.functions.dates import LAST_DAY
from folio.functions.numbers import lenient_double, literal_double
from folio.functions.text import blank_to_null, norm_name
from folio.operators import cash as cash_ops
from folio.operators import deliveries as dlv
from folio.operators import dimensions as dims
from folio.operators import holdings as hold
from folio.operators import ledger as led
from folio.operators import market as mkt
from folio.operators import performance as perf
from folio.operators import quotes as qts
from folio.operators import share_plan as spl
from folio.operators import valuation as val
from folio.plans.catalog import materialize, publish, register, release, table_location
from folio.plans.incremental import append_history, upsert_deliveries
from folio.plans.state import scope_key
from folio.sources.feeds import (
    ASSET_QUOTATIONS,
    CASH_FEEDS,
    DIM_ASSET,
    DIM_CUSTOMER,
    FEEDS,
    FUND_PLATFORM,
    ISA_CASH,
    ISA_TRANSACTIONS,
    PENSION_CASH,
    PENSION_TRANSACTIONS,
    SHARE_PLAN,
    TRADE_FEEDS,
)
from folio.sources.landing import Landing

# ---------------------------------------------------------------- building blocks


def standardized_quotes(lz: Landing) -> DataFrame:
    return qts.standardize_quotes(lz.rows(ASSET_QUOTATIONS))


def daily_quotes(lz: Landing) -> DataFrame:
    """One price per ISIN and date (latest-landed delivery wins)."""
    return qts.dedupe_quotes(standardized_quotes(lz))


def ledger_of(lz: Landing) -> DataFrame:
    return led.build_ledger(lz)


def cash_of(lz: Landing, feeds=CASH_FEEDS) -> DataFrame:
    return cash_ops.union_ledgers(lz, feeds)


def curated_ledger(lz: Landing) -> DataFrame:
    """The trade ledger, stored once per job and read back.

    Jobs that use the ledger several times read the stored copy instead of
    re-deriving it from the landing files in every branch of their plan.
    """
    if "ledger" not in lz.memo:
        lz.memo["ledger"] = materialize(ledger_of(lz), "trade_ledger")
    return lz.memo["ledger"]


def curated_quotes(lz: Landing) -> DataFrame:
    """Daily prices, stored once per job and read back."""
    if "quotes" not in lz.memo:
        lz.memo["quotes"] = materialize(daily_quotes(lz), "quotes_daily")
    return lz.memo["quotes"]


def valuation_of(lz: Landing, by_account: bool = False) -> DataFrame:
    return val.valuation_month_end(curated_ledger(lz), curated_quotes(lz), by_account=by_account)


def valuation_at(lz: Landing, day: dt.date, ledger: DataFrame | None = None) -> DataFrame:
    """Every position at one date only, which may be any day; jobs with a stored ``ledger`` pass it on."""
    return val.valuation_on(ledger_of(lz) if ledger is None else ledger, daily_quotes(lz), [day])


def account_values_of(lz: Landing) -> DataFrame:
    return val.account_value_monthly(valuation_of(lz, by_account=True))


def account_returns_of(lz: Landing) -> DataFrame:
    return perf.account_returns(account_values_of(lz), curated_ledger(lz))


def assets_current_of(lz: Landing) -> DataFrame:
    return dims.current_assets(lz.rows(DIM_ASSET))


def customers_current_of(lz: Landing) -> DataFrame:
    return dims.merge_customers(None, lz.rows(DIM_CUSTOMER)).drop("landed_ts")


def _lz(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# ---------------------------------------------------------------- curated: quotes


def standardize_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned quotes with cells bound by each delivery's header; table slv_asset_quotations."""
    out = standardized_quotes(_lz(spark, root)).select("isin", "quote_date", "price_gbp", "delivery_id", "landed_ts")
    return publish(out, "curated", "slv_asset_quotations", "Typed quote rows of every delivery")


def dedupe_quotations(spark: SparkSession, root: str) -> DataFrame:
    """One price per ISIN and date, restatements replacing earlier prices; table slv_quotes_daily."""
    return publish(daily_quotes(_lz(spark, root)), "curated", "slv_quotes_daily", "Daily price per ISIN")


def upsert_curated_quotes(spark: SparkSession, root: str, deliveries_per_merge: int | None = None, max_merges: int | None = None) -> DataFrame:
    """Merge each new quotes delivery into slv_quotes_daily; reruns are no-ops and a stopped run resumes."""
    lz = _lz(spark, root)
    state = f"{table_location(spark, 'curated', 'slv_quotes_daily__merges')}/{scope_key(root)}"
    std = standardized_quotes(lz)
    deliveries = lz.deliveries((ASSET_QUOTATIONS.name,)).select("delivery_id", "landed_ts")
    current = upsert_deliveries(
        spark, state, deliveries,
        lambda ids: std.join(ids, "delivery_id", "left_semi"),
        qts.merge_quotes, deliveries_per_merge, max_merges,
    )
    if current is None:
        return spark.createDataFrame([], "isin string, quote_date date, price_gbp double, delivery_id bigint")
    register(spark, "curated", "slv_quotes_daily", current, "Daily price per ISIN, merged per delivery")
    return spark.read.parquet(current).select("isin", "quote_date", "price_gbp", "delivery_id")


def expectations_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows breaking a named rule, with the rules broken; rejects table slv_asset_quotations_rejects."""
    kept, rejected = qts.apply_quote_expectations(_lz(spark, root).rows(ASSET_QUOTATIONS))
    # Rows that pass every rule continue to curation as typed quotes.
    passing = qts.standardize_quotes(kept, already_bound=True).select("isin", "quote_date", "price_gbp", "delivery_id", "landed_ts")
    publish(passing, "curated", "slv_asset_quotations_checked", "Typed quote rows that pass every data rule")
    return publish(rejected, "curated", "slv_asset_quotations_rejects", "Quote rows rejected by data rules")


def isin_validation(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return qts.isin_checks(lz.rows(ASSET_QUOTATIONS), lz.cells(DIM_ASSET))


def orphan_quotes(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return qts.orphan_quote_isins(standardized_quotes(lz), lz.cells(DIM_ASSET))


def quarantine_quote_drift(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine quote rows of drifted files and unparsable prices; clean rows go to the raw table."""
    clean, quarantined = qts.quarantine_drift(_lz(spark, root).rows(ASSET_QUOTATIONS))
    typed = clean.select(
        blank_to_null(F.col("quote_date_dt")).alias("quote_date_dt"),
        blank_to_null(F.col("isin")).alias("isin"),
        lenient_double(F.col("asset_price_GBP_amt")).alias("asset_price_GBP_amt"),
        F.col("landing_file").alias("audit_source_nm_txt"),
    )
    publish(typed, "raw", "brz_asset_quotations_checked", "Quote rows that passed header and price checks")
    return publish(quarantined, "raw", "brz_asset_quotations_quarantine", "Quote rows set aside with raw text and file")


def ingest_quotations_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Quotes bound by each file's own header; rejected deliveries go to brz_asset_quotations_rejected_files."""
    accepted, rejected = qts.quotes_by_header(_lz(spark, root).rows(ASSET_QUOTATIONS))
    publish(rejected, "raw", "brz_asset_quotations_rejected_files", "Quote deliveries whose header is unusable")
    return accepted.withColumn("audit_insert_ts", F.current_timestamp()).select(
        "quote_date_dt", "isin", "asset_price_GBP_amt", "audit_source_nm_txt", "audit_source_system_nm"
    )


# ---------------------------------------------------------------- curated: dimensions


def current_dim_asset(spark: SparkSession, root: str) -> DataFrame:
    return publish(assets_current_of(_lz(spark, root)), "curated", "slv_dim_asset", "Current asset master")


def scd2_dim_asset(spark: SparkSession, root: str) -> DataFrame:
    out = dims.asset_history(_lz(spark, root).rows(DIM_ASSET))
    return publish(out, "curated", "slv_dim_asset_history", "Asset versions with validity intervals")


def scd2_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    out = dims.customer_history(_lz(spark, root).rows(DIM_CUSTOMER))
    return publish(out, "curated", "slv_dim_customer_history", "Customer versions with validity intervals")


def upsert_dim_customer(spark: SparkSession, root: str, deliveries_per_merge: int | None = None) -> DataFrame:
    lz = _lz(spark, root)
    state = f"{table_location(spark, 'curated', 'slv_dim_customer__merges')}/{scope_key(root)}"
    rows = lz.rows(DIM_CUSTOMER)
    deliveries = lz.deliveries((DIM_CUSTOMER.name,)).select("delivery_id", "landed_ts")
    current = upsert_deliveries(
        spark, state, deliveries, lambda ids: rows.join(ids, "delivery_id", "left_semi"), dims.merge_customers, deliveries_per_merge
    )
    if current is None:
        return spark.createDataFrame([], "customer_id bigint, customer_nm string, country_cd string, segment_nm string, delivery_id bigint")
    register(spark, "curated", "slv_dim_customer", current, "Current customers, merged per delivery")
    return spark.read.parquet(current).select("customer_id", "customer_nm", "country_cd", "segment_nm", "delivery_id")


# ---------------------------------------------------------------- curated: trades and cash


def trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    return publish(ledger_of(_lz(spark, root)), "curated", "slv_trade_ledger", "Signed trades of every statement feed")


def resolve_truncated_names(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return led.truncated_name_matches(ledger_of(lz), lz.cells(DIM_ASSET))


def orphan_trades(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return led.orphan_names(ledger_of(lz), lz.cells(DIM_ASSET))


def fund_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Similarity matches for names that neither the exact nor the prefix rule resolves."""
    lz = _lz(spark, root)
    assets = lz.cells(DIM_ASSET)
    prefix = led.truncated_name_matches(ledger_of(lz), assets)
    still = prefix.where(F.col("isin").isNull()).select("instrument_nm")
    return led.similar_names(still, assets)


def trade_arithmetic_check(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    parts = [led.arithmetic_breaks(lz.rows(f, drop_replays=True), f) for f in (ISA_TRANSACTIONS, PENSION_TRANSACTIONS, FUND_PLATFORM)]
    return reduce(DataFrame.unionByName, parts)


def switch_pairs(spark: SparkSession, root: str) -> DataFrame:
    return led.switch_legs(_lz(spark, root).rows(FUND_PLATFORM, drop_replays=True))


def trade_ledger_enrichment(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    ledger = ledger_of(lz).where(F.col("isin").isNotNull())
    hist = dims.asset_history(lz.rows(DIM_ASSET)).select("isin", "valid_from", "valid_to", "asset_class_nm", "asset_type_nm")
    j = ledger.join(hist, (ledger["isin"] == hist["isin"]) & (ledger["trade_date"] >= hist["valid_from"]) & (
        hist["valid_to"].isNull() | (ledger["trade_date"] < hist["valid_to"])
    ), "left").drop(hist["isin"])
    q = daily_quotes(lz).select("isin", F.col("quote_date").alias("trade_date"), F.col("price_gbp").alias("quote_price"))
    j = j.join(q, ["isin", "trade_date"], "left")
    return j.select(
        "kind", "customer_id", "trade_date", "isin", "units", "price", "amount", "asset_class_nm", "asset_type_nm",
        "quote_price", (F.col("price") - F.col("quote_price")).alias("price_diff"),
    )


def standardize_cash_statements(spark: SparkSession, root: str) -> DataFrame:
    out = cash_of(_lz(spark, root)).select(
        "kind", "customer_id", "day", "details", "category", "amount", "stated_balance", "delivery_id"
    )
    return publish(out, "curated", "slv_cash_ledger", "Typed, categorised cash rows")


def cash_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return cash_ops.reconciliation(cash_of(_lz(spark, root)))


def cash_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    out = cash_ops.balance_daily(cash_of(_lz(spark, root)))
    return publish(out, "refined", "gld_cash_balance_daily", "End-of-day cash balance per account")


def cash_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cash_ops.flows_monthly(cash_of(_lz(spark, root)))


def cash_trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """ISA and pension accounts: cash paid or received per day against that day's traded amounts."""
    lz = _lz(spark, root)
    return cash_ops.cash_trade_breaks(cash_of(lz), ledger_of(lz))


def isa_subscriptions_by_tax_year(spark: SparkSession, root: str) -> DataFrame:
    return cash_ops.isa_subscriptions(cash_of(_lz(spark, root), (ISA_CASH,)))


# ---------------------------------------------------------------- refined: holdings


def holdings_daily(spark: SparkSession, root: str) -> DataFrame:
    out = hold.holdings_daily(ledger_of(_lz(spark, root)))
    return publish(out, "refined", "gld_holdings_daily", "Running units and net invested per position and trade date")


def holdings_current(spark: SparkSession, root: str) -> DataFrame:
    return hold.holdings_current(ledger_of(_lz(spark, root)))


def realized_gains_average_cost(spark: SparkSession, root: str) -> DataFrame:
    return hold.realized_gains(ledger_of(_lz(spark, root)))


def unrealized_gains(spark: SparkSession, root: str, valuation_date: dt.date = LAST_DAY) -> DataFrame:
    lz = _lz(spark, root)
    ledger = curated_ledger(lz)
    v = valuation_at(lz, valuation_date, ledger).where(F.col("units") != 0)
    pools = hold.average_cost_pools(ledger).select(*hold.POSITION, "pool_cost")
    j = join_null_safe(v, pools, list(hold.POSITION), "left")
    return j.select(
        *hold.POSITION, "units", "value", "net_invested",
        (F.col("value") - F.col("net_invested")).alias("gain_vs_invested"),
        "pool_cost", (F.col("value") - F.col("pool_cost")).alias("gain_vs_cost"),
    )


# ---------------------------------------------------------------- refined: market


def price_resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    return mkt.resample(daily_quotes(_lz(spark, root)), "month")


def price_resample_weekly(spark: SparkSession, root: str) -> DataFrame:
    return mkt.resample(daily_quotes(_lz(spark, root)), "week").drop("mean")


def asset_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    out = mkt.daily_returns(daily_quotes(_lz(spark, root))).select("isin", "quote_date", "ret", "log_ret", "gap_days")
    return publish(out, "refined", "gld_asset_returns_daily", "Daily simple and log returns per ISIN")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return mkt.rolling_volatility(mkt.daily_returns(daily_quotes(_lz(spark, root))))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return mkt.moving_averages(daily_quotes(_lz(spark, root)))


def asset_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return mkt.drawdowns(daily_quotes(_lz(spark, root)))


def quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    return mkt.quote_gaps(daily_quotes(_lz(spark, root)))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return mkt.price_outliers(mkt.daily_returns(daily_quotes(_lz(spark, root))))


def top_movers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return mkt.top_movers(mkt.resample(daily_quotes(_lz(spark, root)), "month"))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mkt.return_quantiles(mkt.daily_returns(daily_quotes(_lz(spark, root))))


def approx_distinct_holders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per ISIN and year (HyperLogLog sketches at 1% relative error).

    A sketch of few buyers is small, and a task keeps a bounded number of
    sketches at a time, however many ISINs are held.
    """
    t = ledger_of(_lz(spark, root)).where(F.col("isin").isNotNull() & (F.col("units") > 0))
    return t.groupBy("isin", F.year("trade_date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).alias("holders")
    )


def approx_top_funds(spark: SparkSession, root: str, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Most traded fund names by rows; counts combine map-side, so only one row per name and task is shuffled."""
    lz = _lz(spark, root)
    names = [lz.cells(f).select(F.col("InvestmentName").alias("n")) for f in TRADE_FEEDS] + [
        lz.cells(FUND_PLATFORM).select(F.col("fund_name").alias("n"))
    ]
    allnames = reduce(DataFrame.unionByName, names).select(norm_name(F.col("n")).alias("name"))
    counts = allnames.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("est_count"))
    # Names under min_share of all rows are never reported; the total is one scalar aggregate.
    total = counts.agg(F.sum("est_count")).collect()[0][0] or 0
    top = counts.where(F.col("est_count") >= F.lit(min_share * total)).orderBy(F.col("est_count").desc(), "name").limit(k)
    return top


def asset_return_correlation(spark: SparkSession, root: str, min_common: int = 60) -> DataFrame:
    from folio.operators.correlation import pairwise_correlation

    r = mkt.daily_returns(daily_quotes(_lz(spark, root))).select("isin", "quote_date", "log_ret")
    return pairwise_correlation(r, min_common)


# ---------------------------------------------------------------- refined: valuation and performance


def valuation_month_end(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    out = publish(valuation_of(lz), "refined", "gld_valuation_month_end", "Month-end value of every holding")
    # The published table no longer depends on this job's stored copies of the ledger and prices.
    for key in ("ledger", "quotes"):
        release(spark, lz.memo.pop(key))
    return out


def account_value_monthly(spark: SparkSession, root: str) -> DataFrame:
    return account_values_of(_lz(spark, root))


def daily_assets_under_management(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return val.daily_aum(curated_ledger(lz), curated_quotes(lz))


def account_returns_monthly(spark: SparkSession, root: str) -> DataFrame:
    return account_returns_of(_lz(spark, root))


def time_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    return perf.time_weighted(account_returns_of(_lz(spark, root)))


def money_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    ledger = curated_ledger(lz)
    return perf.money_weighted(ledger, val.account_value_monthly(valuation_at(lz, LAST_DAY, ledger)))


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    return perf.risk_metrics(account_returns_of(_lz(spark, root)))


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    values = account_values_of(lz)
    return perf.performance_by_year(values, perf.account_returns(values, curated_ledger(lz)))


def executive_summary(spark: SparkSession, root: str, valuation_date: dt.date = LAST_DAY, k: int = 5) -> DataFrame:
    return perf.executive_summary(valuation_at(_lz(spark, root), valuation_date), valuation_date, k)


def concentration_risk(spark: SparkSession, root: str) -> DataFrame:
    return perf.concentration(valuation_at(_lz(spark, root), LAST_DAY))


def allocation_rollup(spark: SparkSession, root: str, valuation_date: dt.date = LAST_DAY) -> DataFrame:
    lz = _lz(spark, root)
    return perf.allocation_rollup(valuation_at(lz, valuation_date), assets_current_of(lz), valuation_date)


def portfolio_rebalance_drift(spark: SparkSession, root: str) -> DataFrame:
    return perf.rebalance_drift(valuation_of(_lz(spark, root), by_account=True))


def customer_portfolio_summary(spark: SparkSession, root: str, valuation_date: dt.date = LAST_DAY) -> DataFrame:
    lz = _lz(spark, root)
    v = val.account_value_monthly(valuation_at(lz, valuation_date))
    per = v.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.sum("value").alias("value"),
        F.sum("net_invested").alias("net_invested"),
    )
    cust = customers_current_of(lz).select("customer_id", "customer_nm", "segment_nm", "country_cd")
    return per.join(cust, "customer_id", "left").select(
        "customer_id", "accounts", "kinds", "value", "net_invested", "customer_nm", "segment_nm", "country_cd"
    )


def segment_country_cube(spark: SparkSession, root: str) -> DataFrame:
    s = customer_portfolio_summary(spark, root).select(
        F.coalesce("segment_nm", F.lit("Unknown")).alias("segment_nm"),
        F.coalesce("country_cd", F.lit("Unknown")).alias("country_cd"),
        "value",
    )
    c = s.cube("segment_nm", "country_cd").agg(
        F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("customers"), F.sum("value").alias("value")
    )
    return c.select("segment_nm", "country_cd", F.col("grouping").cast("int").alias("grouping"), "customers", "value")


# ---------------------------------------------------------------- monitoring


def _rows_by_feed(lz: Landing, feeds) -> dict[str, tuple[DataFrame, list[str]]]:
    return {f.name: (lz.cells(f), f.columns) for f in feeds}


def replayed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return dlv.replays(lz.manifest(), _rows_by_feed(lz, FEEDS))


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    return dlv.completeness(lz.manifest(), {f.name: lz.cells(f).select("delivery_id") for f in FEEDS})


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    feeds = (ASSET_QUOTATIONS, ISA_CASH, ISA_TRANSACTIONS, PENSION_CASH, PENSION_TRANSACTIONS)
    return dlv.late_rows(lz.delivered(dlv.dates_received({f: lz.cells(f) for f in feeds}))).select(
        "delivery_id", "feed_nm", "customer_id", "landed_ts", "late_rows", "max_lag_days"
    )


def quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    f1 = dlv.rule_failures(lz.cells(ASSET_QUOTATIONS), ASSET_QUOTATIONS, "quote_date_dt", ["asset_price_GBP_amt"])
    f2 = dlv.rule_failures(lz.cells(ISA_TRANSACTIONS), ISA_TRANSACTIONS, "Date", ["Quantity", "Price", "Cost"])
    return dlv.quality_trend(f1.unionByName(f2), lz.manifest())


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    feeds = [f.name for f in (ISA_CASH, ISA_TRANSACTIONS, PENSION_CASH, PENSION_TRANSACTIONS)]
    return dlv.statement_gaps(_lz(spark, root).manifest(), feeds)


def duplicate_statement_rows(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    parts = [dlv.duplicate_rows(lz.cells(f), f, "InvestmentName", "Cost") for f in TRADE_FEEDS]
    parts += [dlv.duplicate_rows(lz.cells(f), f, "Details", "Amount") for f in CASH_FEEDS]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- share plan


def share_plan_vesting_schedule(spark: SparkSession, root: str) -> DataFrame:
    return spl.vesting_schedule(_lz(spark, root).rows(SHARE_PLAN, drop_replays=True))


def share_plan_value_check(spark: SparkSession, root: str) -> DataFrame:
    return spl.value_check(_lz(spark, root).rows(SHARE_PLAN, drop_replays=True))


def share_plan_expiring(spark: SparkSession, root: str, horizon_days: int = 365) -> DataFrame:
    return spl.expiring(_lz(spark, root).rows(SHARE_PLAN, drop_replays=True), LAST_DAY, horizon_days)


# ---------------------------------------------------------------- raw histories


def append_quote_history(spark: SparkSession, root: str) -> DataFrame:
    """Append-only raw quotes history keyed by landing file; replays and reruns add nothing."""
    lz = _lz(spark, root)
    rows = lz.rows(ASSET_QUOTATIONS).where(F.col("quote_date_dt").isNotNull() & (F.col("quote_date_dt") != "")).select(
        "delivery_id",
        "quote_date_dt",
        blank_to_null(F.col("isin")).alias("isin"),
        literal_double(F.col("asset_price_GBP_amt")).alias("asset_price_GBP_amt"),
        F.col("landing_file").alias("load_id"),
        "landed_ts",
    )
    firsts = lz.deliveries((ASSET_QUOTATIONS.name,)).where(~F.col("is_replay"))
    hist_root = f"{table_location(spark, 'raw', 'brz_asset_quotations_history')}/{scope_key(root)}"
    h = append_history(spark, hist_root, rows, firsts)
    return h.select("quote_date_dt", "isin", "asset_price_GBP_amt", "load_id", "landed_ts")


def append_trade_history(spark: SparkSession, root: str) -> DataFrame:
    lz = _lz(spark, root)
    parts = []
    for f in TRADE_FEEDS:
        r = lz.rows(f).where(F.col("Date").isNotNull() & (F.col("Date") != ""))
        parts.append(
            r.select(
                "delivery_id",
                F.lit(f.name).alias("feed"),
                F.col("customer_id").cast("bigint").alias("customer_id"),
                "Date",
                blank_to_null(F.col("InvestmentName")).alias("InvestmentName"),
                blank_to_null(F.col("TransactionDetails")).alias("TransactionDetails"),
                *[literal_double(F.col(c)).alias(c) for c in ("Quantity", "Price", "Cost")],
                F.col("landing_file").alias("load_id"),
                "landed_ts",
            )
        )
    firsts = lz.deliveries(tuple(f.name for f in TRADE_FEEDS)).where(~F.col("is_replay"))
    hist_root = f"{table_location(spark, 'raw', 'brz_trade_history')}/{scope_key(root)}"
    h = append_history(spark, hist_root, reduce(DataFrame.unionByName, parts), firsts)
    return h.select("feed", "customer_id", "Date", "InvestmentName", "TransactionDetails", "Quantity", "Price", "Cost", "load_id", "landed_ts")


def ingest_parquet_landing(spark: SparkSession, root: str, feeds: tuple = (DIM_CUSTOMER,)) -> DataFrame:
    """Load feeds delivered as Parquet landing files, binding columns by name, into their raw tables."""
    from folio.operators.ingest import load_parquet_feed

    lz = _lz(spark, root)
    tables = [load_parquet_feed(spark, f, lz.cells(f), lz.manifest()).table for f in feeds]
    return reduce(DataFrame.unionByName, tables)
