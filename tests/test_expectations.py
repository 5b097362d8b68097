"""Generic rules, keyed deduplication, orphan checks and verbatim column names, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from folio.operators.expectations import ExpectationFailed, Rule, apply_rules, keep_first, orphans
from folio.operators.ingest import load_feed
from folio.sources.feeds import Feed


def test_rules_warn_drop_fail_and_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (3, None)], "id int, price double")
    rules = [Rule("positive", F.col("price") > 0, "drop"), Rule("small", F.col("price") < 3, "warn")]
    kept, rejected = apply_rules(df, rules)
    assert sorted(r.id for r in kept.collect()) == [1]
    got = {r.id: r.broken_rules for r in rejected.collect()}
    assert got == {1: ["small"], 2: ["positive"], 3: ["positive", "small"]}
    with pytest.raises(ExpectationFailed):
        apply_rules(df, [Rule("present", F.col("price").isNotNull(), "fail")])
    with pytest.raises(ValueError):
        Rule("x", F.lit(True), "ignore")


def test_keep_first_and_orphans(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 11.0), ("b", 1, 5.0), ("b", 1, 6.0)], "k string, v int, p double")
    out = {r.k: (r.v, r.p) for r in keep_first(df, ["k"], [F.col("v").desc(), F.col("p").desc()]).collect()}
    assert out == {"a": (2, 11.0), "b": (1, 6.0)}
    dim = spark.createDataFrame([("a",)], "k string")
    facts = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    assert [r.k for r in orphans(facts, dim, ["k"]).collect()] == ["c"]


def test_verbatim_column_names_survive_write_and_read(spark, tmp_dir):
    # Made-up feed whose declared names carry spaces, '/' and a trailing dot.
    feed = Feed(
        "odd_names",
        StructType([
            StructField("Trade Date", StringType()), StructField("Strike price / Cost basis", DoubleType()),
            StructField("Switch No.", IntegerType()),
        ]),
        "ONEVIEW",
        "names with spaces",
    )
    import os

    os.makedirs(f"{tmp_dir}/odd", exist_ok=True)
    with open(f"{tmp_dir}/odd/f.csv", "w") as fh:
        fh.write("a,b,c\n01/02/2024,1.5,7\n,2,8\n")
    r = load_feed(spark, feed, f"{tmp_dir}/odd")
    assert r.table.columns[:3] == ["Trade Date", "Strike price / Cost basis", "Switch No."]
    row = r.table.select("`Switch No.`", "`Strike price / Cost basis`").collect()
    assert [(x[0], x[1]) for x in row] == [(7, 1.5)]


def test_standardize_types_spec(spark):
    import datetime as dt
    from decimal import Decimal

    from folio.operators.standardize import snake_case, standardize_types

    # Made-up statement rows in mixed formats.
    df = spark.createDataFrame(
        [(" 05/03/2018 ", "(1,234.50)", " gb ", "Fund  A ", "7"), ("2018-03-06", "£12", "", "", "x"), ("n/a", None, None, None, None)],
        "`Trade Date` string, `Value` string, `Country Code` string, `Fund name` string, `Switch No.` string",
    )
    spec = {
        "Trade Date": ("date", "d/M/yyyy", "yyyy-MM-dd"),
        "Value": ("decimal", 18, 2),
        "Country Code": ("code",),
        "Fund name": ("text",),
        "Switch No.": ("int",),
    }
    out = standardize_types(df, spec)
    assert out.columns == ["trade_date", "value", "country_code", "fund_name", "switch_no"]
    rows = [tuple(r) for r in out.collect()]
    assert rows[0] == (dt.date(2018, 3, 5), Decimal("-1234.50"), "GB", "Fund  A", 7)
    assert rows[1] == (dt.date(2018, 3, 6), Decimal("12.00"), None, None, None)
    assert rows[2] == (None, None, None, None, None)
    assert snake_case("InvestmentName") == "investment_name" and snake_case("Strike price / Cost basis") == "strike_price_cost_basis"
