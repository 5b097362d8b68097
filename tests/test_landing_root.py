"""Loading a whole landing root, setting drifted rows aside, and replacing tables safely, on small made-up files."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from folio.operators.ingest import load_feed, load_parquet_feed
from folio.plans.catalog import publish
from folio.plans.refresh import refresh_all_layers
from folio.sources.feeds import ASSET_QUOTATIONS

QUOTES = "landing/market/quotes"
CASH = "landing/statements/isa_cash/customer_id=7"
HEADER = "quote_date_dt,isin,asset_price_GBP_amt\n"


def _write(root: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as out:
            out.write(text)


@pytest.fixture
def root(tmp_dir):
    _write(
        tmp_dir,
        {
            f"{QUOTES}/jan 1+.csv/a.csv": HEADER + '2024-01-02,QZ1,1.5\n,QZ1,2\n2024-01-03,QZ1,"1,234.5"\n2024-01-04,QZ1,  \n',
            f"{QUOTES}/jan 1+.csv/b.csv": HEADER + "2024-01-02,QZ1,1.5\n",
            f"{QUOTES}/feb.csv/c.csv": "isin,Quote-Date DT,asset_price_GBP_amt\nQZ1,2024-02-01,3\n",
            f"{QUOTES}/mar.csv/d.csv": '"Quote date DT",ISIN,"asset price, GBP amt"\n2024-03-01,QZ1,4\n',
            f"{QUOTES}/apr.csv/e.csv": "day,isin,price\n2024-04-01,QZ1,5\n",
            f"{QUOTES}/may.csv/f.csv": HEADER,
            f"{CASH}/2024.csv/g.csv": 'Date,Details,Amount,Balance\n1/2/2024,"Sold A, all",£5,x\n',
        },
    )
    return tmp_dir


def test_numbers_are_typed_alike_from_csv_and_parquet(spark, tmp_dir):
    cells = ["12d", "1f", "0x1p3", "+Inf", "-Infinity", "NaN", " 7 ", "1e3"]
    _write(tmp_dir, {"feed/a.csv": HEADER + "".join(f"2024-01-0{k + 1},QZ1,{c}\n" for k, c in enumerate(cells))})
    text = spark.createDataFrame([(f"2024-01-0{k + 1}", "QZ1", c, 1) for k, c in enumerate(cells)], "quote_date_dt string, isin string, asset_price_GBP_amt string, delivery_id bigint")
    manifest = spark.createDataFrame([(1, "a.csv")], "delivery_id bigint, landing_file string")
    for load in (lambda: load_feed(spark, ASSET_QUOTATIONS, f"{tmp_dir}/feed"), lambda: load_parquet_feed(spark, ASSET_QUOTATIONS, text, manifest)):
        found = [r[0] for r in load().table.orderBy("quote_date_dt").select("asset_price_GBP_amt").collect()]
        assert found[:5] == [None, None, None, math.inf, -math.inf] and math.isnan(found[5]) and found[6:] == [7.0, 1000.0]


def test_a_failed_write_leaves_the_table(spark):
    publish(spark.range(3), "refined", "gld_trial", "first")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish(broken, "refined", "gld_trial", "second")
    table = spark.table("investment_portfolio_refined.gld_trial")
    assert table.count() == 3
    # A job may read the table that it replaces.
    assert publish(table.select(F.col("id") + 1), "refined", "gld_trial").count() == 3


def test_refresh_notices_tables_of_another_root(spark, small_dir, odd_dir):
    first = {r.table_name: r.rows for r in refresh_all_layers(spark, odd_dir, scale="one").collect()}
    refresh_all_layers(spark, small_dir, scale="two", stop_after=12)
    again = {r.table_name: r.rows for r in refresh_all_layers(spark, odd_dir, scale="one").collect()}
    assert again == first
    layers = {"brz": "raw", "slv": "curated", "gld": "refined"}
    assert {t: spark.table(f"investment_portfolio_{layers[t[:3]]}.{t}").count() for t in first} == first
