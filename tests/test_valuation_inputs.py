"""Hand-made cases for returns, share-plan checks, histories and the refresh."""

from __future__ import annotations

import datetime as dt

from folio.operators.dimensions import scd2_versions
from folio.operators.market import daily_returns
from folio.operators.share_plan import value_check


def test_zero_price_gives_no_return_but_keeps_the_quote(spark):
    rows = [("A", dt.date(2024, 1, d), p) for d, p in ((1, 2.0), (2, 0.0), (3, 3.0))]
    got = daily_returns(spark.createDataFrame(rows, "isin string, quote_date date, price_gbp double")).orderBy("quote_date").collect()
    assert [(r["ret"], r["log_ret"]) for r in got] == [(-1.0, None), (None, None)]


def test_share_plan_difference_is_quantity_times_price_minus_estimate(spark):
    schema = (
        "delivery_id long, allocation_date string, plan string, outstanding_quantity string, available_quantity string, market_price string, "
        "estimated_current_outstanding_value string, estimated_current_available_value string"
    )
    got = value_check(spark.createDataFrame([(1, "01/02/2024", "p", "10", "4", "2.5", "20", "10")], schema)).first()
    assert (got["outstanding_diff"], got["available_diff"]) == (5.0, 0.0)


def test_last_snapshot_of_a_day_is_the_current_version(spark):
    day = dt.date(2024, 1, 1)
    rows = [("k", "old", day, dt.datetime(2024, 1, 1, 8), 2), ("k", "new", day, dt.datetime(2024, 1, 1, 9), 1)]
    snapshots = spark.createDataFrame(rows, "id string, v string, snapshot_date date, landed_ts timestamp, delivery_id long")
    got = scd2_versions(snapshots, "id", ("v",), (), ["landed_ts", "delivery_id"]).collect()
    assert [(r["v"], r["valid_from"], r["is_current"]) for r in got] == [("new", day, True)]
