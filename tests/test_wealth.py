"""Wealth reports against reference SQL and brute-force versions."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from folio.operators.valuation import latest_quotes, valuation_on
from folio.plans import jobs
from folio.sources.landing import Landing


def test_any_day_can_be_valued(spark, odd_dir):
    lz = Landing(spark, odd_dir)
    ledger, quotes = jobs.ledger_of(lz), jobs.daily_quotes(lz)
    days = [dt.date(2018, 2, 28), dt.date(2025, 6, 15), dt.date(2016, 1, 3)]
    trades, prices = ledger.where("isin is not null").collect(), sorted((q.isin, q.quote_date, q.price_gbp) for q in quotes.collect())
    expected = {}
    for day in days:
        latest = {isin: price for isin, on, price in prices if on <= day}
        for t in trades:
            if t.trade_date <= day:
                key = (t.kind, t.customer_id, t.isin, day)
                expected[key] = (expected.get(key, (0,))[0] + t.units, latest.get(t.isin))
    got = {(r.kind, r.customer_id, r.isin, r.valuation_date): (r.units, r.price) for r in valuation_on(ledger, quotes, days).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - units) < 1e-6 and got[k][1] == price for k, (units, price) in expected.items())
    assert jobs.executive_summary(spark, odd_dir, dt.date(2025, 6, 15)).count() > 0


def test_latest_quotes_and_missing_keys(spark):
    quotes = spark.createDataFrame([("A", dt.date(2020, 1, 2), 1.0), ("A", dt.date(2020, 1, 5), 2.0)], "isin string, quote_date date, price_gbp double")
    days = [("A", dt.date(2020, 1, d)) for d in (1, 2, 4, 5, 9, 9)] + [("B", dt.date(2020, 1, 9)), (None, dt.date(2020, 1, 9)), ("A", None)]
    got = latest_quotes(spark.createDataFrame(days, "isin string, day date"), quotes).collect()
    assert sorted(str(r.price) for r in got) == sorted(map(str, [None, 1.0, 1.0, 2.0, 2.0, 2.0, None, None, None]))
