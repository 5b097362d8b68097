"""Physical-plan checks: built-in expressions only, pruned scans, no cartesian products."""

from __future__ import annotations

import pytest

from folio.plans import jobs

# Jobs whose semantics need per-group Python (root finding, Gram blocks) are not listed.
PURE_SPARK = [
    "standardize_quotations", "trade_ledger", "cash_reconciliation", "holdings_daily", "realized_gains_average_cost",
    "valuation_month_end", "account_returns_monthly", "risk_metrics", "daily_assets_under_management",
    "executive_summary", "replayed_deliveries", "late_deliveries", "quality_monitor", "top_movers_monthly",
    "resolve_truncated_names", "portfolio_rebalance_drift", "isin_validation",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = {
    # Jobs that publish a table return the stored table; check the plan that produced it instead.
    "standardize_quotations": lambda lz: jobs.standardized_quotes(lz),
    "trade_ledger": lambda lz: jobs.ledger_of(lz),
    "holdings_daily": lambda lz: jobs.hold.holdings_daily(jobs.ledger_of(lz)),
    "valuation_month_end": lambda lz: jobs.val.valuation_month_end(jobs.ledger_of(lz), jobs.daily_quotes(lz)),
}


@pytest.mark.parametrize("name", PURE_SPARK)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    df = LAZY[name](jobs.Landing(spark, small_dir)) if name in LAZY else getattr(jobs, name)(spark, small_dir)
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.orphan_quotes(spark, small_dir))
    dim_scans = [line for line in plan.splitlines() if "dim_asset.parquet" in line]
    assert dim_scans and all("ReadSchema: struct<isin:string>" in line for line in dim_scans)


def test_top_k_uses_window_group_limit(spark, small_dir):
    plan = plan_text(jobs.top_movers_monthly(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(("build", "reads"), [(jobs.ledger_of, 3), (jobs.cash_of, 1), (lambda lz: jobs.late_deliveries(lz.spark, lz.root), 1)])
def test_feeds_meet_the_manifest_together(spark, small_dir, build, reads):
    """A join for each feed would keep as many sorted tables in one task; only share plans, of which the latest is sought first, read it twice on their own."""
    plan = plan_text(build(jobs.Landing(spark, small_dir)))
    assert sum("FileScan" in line and "landing_manifest.parquet" in line for line in plan.splitlines()) == reads


@pytest.mark.parametrize("name", ["unrealized_gains", "money_weighted_return"])
def test_statements_are_read_once(spark, small_dir, name):
    """Both jobs use the trade ledger twice and read its stored copy."""
    assert "isa_transactions_statement.parquet" not in plan_text(getattr(jobs, name)(spark, small_dir))
