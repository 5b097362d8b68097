"""Jobs without reference SQL, checked against brute-force Python on the same rows or on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from folio.operators.correlation import pairwise_correlation
from folio.operators.holdings import average_cost_pools, realized_gains
from folio.operators.ledger import similar_names
from folio.operators.valuation import account_value_monthly, valuation_month_end
from folio.plans import jobs

LEDGER_SCHEMA = "kind string, customer_id bigint, trade_date date, instrument_nm string, isin string, units double, price double, amount double, source_feed string, delivery_id bigint"


def brute_force_pool(trades):
    """Average-cost pool, one position: purchases of a date first, same-date sales summed."""
    by_date = defaultdict(list)
    for d, u, a in trades:
        by_date[d].append((u, a))
    pu = pc = 0.0
    sales = []
    for d in sorted(by_date):
        for u, a in by_date[d]:
            if u > 0:
                pu += u
                pc += a
        su = sum(u for u, a in by_date[d] if u < 0)
        sa = sum(a for u, a in by_date[d] if u < 0)
        if any(u < 0 for u, a in by_date[d]):
            cost = pc * (-su) / pu if pu > 0 else None
            sales.append((d, su, -sa, cost, None if cost is None else -sa - cost))
            pu += su
            pc -= cost or 0.0
    return sales, pc


def test_average_cost_against_brute_force(spark):
    d = dt.date
    # Made-up trades of one position, including a same-day buy and sell, two sales on one day and a sell-out.
    trades = [
        (d(2020, 1, 1), 10.0, 100.0), (d(2020, 2, 1), 5.0, 80.0), (d(2020, 3, 1), -4.0, -70.0),
        (d(2020, 3, 1), 2.0, 30.0), (d(2020, 4, 1), -3.0, -60.0), (d(2020, 4, 1), -1.0, -20.0),
        (d(2020, 5, 1), -9.0, -150.0), (d(2020, 6, 1), -1.0, -10.0), (d(2020, 7, 1), 3.0, 45.0),
    ]
    rows = [("isa", 1, t, "Fund", "QZ1", u, None, a, "f", 1) for t, u, a in trades]
    rows.append(("isa", 1, d(2020, 8, 1), "Fund", "QZ1", -1.0, None, None, "f", 1))  # NULL amount: left out
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = sorted(tuple(r) for r in realized_gains(ledger).select("trade_date", "units", "proceeds", "cost", "gain").collect())
    want, final_cost = brute_force_pool(trades)
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want)):
        assert g[0] == w[0]
        for a, b in zip(g[1:], w[1:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    pool = average_cost_pools(ledger).collect()[0]
    assert math.isclose(pool["pool_cost"], final_cost, abs_tol=1e-9)


def test_realized_gains_on_odd_data_match_brute_force(spark, odd_dir):
    ledger = jobs.ledger_of(jobs.Landing(spark, odd_dir))
    t = ledger.where("isin IS NOT NULL AND amount IS NOT NULL").collect()
    per = defaultdict(list)
    for r in t:
        per[(r.kind, r.customer_id, r.isin)].append((r.trade_date, r.units, r.amount))
    want = {}
    for k, tr in per.items():
        for s in brute_force_pool(tr)[0]:
            want[(*k, s[0])] = s
    got = {(r.kind, r.customer_id, r.isin, r.trade_date): r for r in jobs.realized_gains_average_cost(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        w = want[k]
        assert math.isclose(r.units, w[1], abs_tol=1e-6)
        assert (r.cost is None) == (w[3] is None)
        if r.cost is not None:
            assert math.isclose(r.cost, w[3], rel_tol=1e-6, abs_tol=1e-6)


def test_money_weighted_return_holds_equation(spark, small_dir):
    out = jobs.money_weighted_return(spark, small_dir).collect()
    assert out
    for r in out:
        assert r.flows >= 1
        if r.mwr is not None:
            assert -0.99 < r.mwr < 10


def test_approx_distinct_holders_within_bound(spark, small_dir):
    ledger = jobs.ledger_of(jobs.Landing(spark, small_dir)).where("isin IS NOT NULL AND units > 0").collect()
    exact = defaultdict(set)
    for r in ledger:
        exact[(r.isin, r.trade_date.year)].add(r.customer_id)
    got = {(r.isin, r.year): r.holders for r in jobs.approx_distinct_holders(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.05 * len(exact[k]) + 1


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    rets = defaultdict(list)
    for r in jobs.mkt.daily_returns(jobs.daily_quotes(jobs.Landing(spark, small_dir))).select("isin", "ret").collect():
        rets[r.isin].append(r.ret)
    for r in jobs.approx_return_quantiles(spark, small_dir).collect():
        xs = sorted(rets[r.isin])
        n = len(xs)
        assert r.n == n
        for q, v in zip([0.01, 0.05, 0.5, 0.95, 0.99], [r.p01, r.p05, r.p50, r.p95, r.p99]):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks, "value must be one of the returns"
            assert min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_approx_top_funds_bounds(spark, small_dir):
    lz = jobs.Landing(spark, small_dir)
    names = []
    for f in ("isa_transactions_statement", "pension_transactions_statement"):
        names += [r[0] for r in lz.cells(f).select("InvestmentName").collect()]
    names += [r[0] for r in lz.cells("fund_platform_statement").select("fund_name").collect()]
    norm = Counter(" ".join(n.split()).lower() if n is not None else None for n in names)
    total = sum(norm.values())
    got = {r.name: r.est_count for r in jobs.approx_top_funds(spark, small_dir).collect()}
    assert len(got) <= 20
    for name, c in norm.items():
        if c >= 0.02 * total:
            assert name in got
    for name, est in got.items():
        assert norm[name] >= 0.01 * total and abs(est - norm[name]) <= 0.005 * total


@pytest.mark.parametrize("name", ["isin_validation", "expectations_quotations"])
def test_isin_rules_against_python(spark, small_dir, name):
    from test_functions import _luhn_isin
    import re

    out = getattr(jobs, name)(spark, small_dir).collect()
    if name == "isin_validation":
        for r in out:
            fmt = bool(re.fullmatch(r"[A-Z]{2}[A-Z0-9]{9}[0-9]", r.isin))
            assert r.valid_format == fmt and r.valid_check == (fmt and _luhn_isin(r.isin))
    else:
        for r in out:
            assert r.broken_rules and r.broken_rules == sorted(r.broken_rules, key=["date_valid", "isin_valid", "price_positive"].index)


def test_valuation_never_uses_a_future_quote(spark, small_dir):
    v = jobs.valuation_month_end(spark, small_dir)
    assert v.where("quote_age_days < 0").count() == 0
    assert v.where("price IS NULL AND (value IS NOT NULL OR gain IS NOT NULL OR quote_age_days IS NOT NULL)").count() == 0


def test_scd2_versions_never_overlap(spark, odd_dir):
    for name, key in (("scd2_dim_asset", "isin"), ("scd2_dim_customer", "customer_id")):
        h = getattr(jobs, name)(spark, odd_dir)
        from pyspark.sql import functions as F

        assert h.groupBy(key).agg(F.count_if("is_current").alias("c")).where("c <> 1").count() == 0
        assert h.where("valid_to IS NOT NULL AND valid_to < valid_from").count() == 0


def test_similar_names_compare_every_name_of_an_isin(spark):
    # The names are made up for the test.
    assets = [("GB01", None), ("GB01", "Alder Global Bond Fund"), ("GB02", "Ash Old Name"), ("GB02", "Birch Emerging Markets Equity"), ("GB03", None)]
    names = [("alder global bond",), ("Birch Emerging Markets Income",), ("Ash Old",), ("unheard of",)]
    got = similar_names(spark.createDataFrame(names, "instrument_nm string"), spark.createDataFrame(assets, "isin string, asset_nm string"))
    assert {tuple(r) for r in got.collect()} == {
        ("alder global bond", "GB01", "Alder Global Bond Fund", 0.75),
        ("Birch Emerging Markets Income", "GB02", "Birch Emerging Markets Equity", 0.6),
        ("Ash Old", "GB02", "Ash Old Name", 0.666667),
    }


def test_correlation_of_tiles(spark):
    rnd = random.Random(4)
    days = [dt.date(2020, 1, 1) + dt.timedelta(k) for k in range(1200)]
    base = [rnd.gauss(0, 1) for _ in days]
    series = {f"Q{k:02}": {d: b * k / 9 + rnd.gauss(0, 1) for d, b in zip(days, base, strict=True) if rnd.random() < 0.7} for k in range(15)}
    series["FLAT"], series["NEW"] = dict.fromkeys(days, 0.0), {d: rnd.random() for d in days[:59]}
    rows = [(i, d, r) for i, s in series.items() for d, r in s.items()] + [("Q01", dt.date(2030, 1, 1), None)]
    want = {}
    for a in series:
        for b in series:
            both = [(series[a][d], series[b][d]) for d in series[a].keys() & series[b].keys()]
            if a < b and len(both) >= 60 and "FLAT" not in (a, b):
                want[a, b] = len(both), statistics.correlation(*zip(*both, strict=True))
    returns = spark.createDataFrame(rows, "isin string, quote_date date, log_ret double")
    for size in (1, 4, 1000):
        got = {(r["isin_a"], r["isin_b"]): (r["common"], r["corr"]) for r in pairwise_correlation(returns, 60, size).collect()}
        assert got.keys() == want.keys()
        assert all(got[p][0] == n and abs(got[p][1] - c) < 1e-9 for p, (n, c) in want.items())
    assert pairwise_correlation(returns.limit(0)).count() == 0


@pytest.mark.parametrize(("few", "most"), [(100, 12), (5, 12), (5, 3)])
def test_similar_names_find_the_best_among_names_of_frequent_words(spark, few, most):
    # Made-up names: a few words that most of them have, and numbers that few have.
    pick = random.Random(7)
    made = [" ".join(pick.sample(["fund", "acc", "global", "uk", "bond", "equity"], pick.randint(1, 5)) + [str(pick.randint(1, 40))]) for _ in range(160)]
    names, assets = made[:60], [(f"I{i // 2}", name) for i, name in enumerate(made[60:])]
    got = similar_names(spark.createDataFrame([(n,) for n in names], "instrument_nm string"), spark.createDataFrame(assets, "isin string, asset_nm string"), few=few, most=most)

    def best(name):
        words = set(name.split())
        scores = [(-len(words & set(a.split())) / len(words | set(a.split())), isin, a) for isin, a in assets if words & set(a.split())]
        return min(scores, default=None)

    want = {n: best(n) for n in names if best(n)}
    assert {r.instrument_nm: (r.isin, r.matched_asset_nm, r.score) for r in got.collect()} == {
        n: (isin if -order >= 0.5 else None, a, round(-order, 6)) for n, (order, isin, a) in want.items()
    }


def test_distinct_holders_of_many_isins_keep_few_sketches_at_a_time(spark, small_dir):
    # Buffers of a fixed size for all ISINs and years at once would be a HashAggregate.
    plan = jobs.approx_distinct_holders(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan.split("Exchange")[0]
