"""Raw-layer loading: feed declarations and CSV typing semantics on small hand-written files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from folio.operators.ingest import load_feed, load_parquet_feed, typed_cells
from folio.plans.catalog import LAYERS
from folio.sources.feeds import ASSET_QUOTATIONS, DIM_ASSET, FEEDS, SOURCE_SYSTEMS


def test_feed_declarations():
    names = {f.name for f in FEEDS}
    assert len(FEEDS) == 11 and len(names) == 11
    assert {"asset_quotations", "dim_asset", "dim_company", "dim_wrapper", "dim_customer"} <= names
    for f in FEEDS:
        assert f.table == "brz_" + f.name
        assert f.system in SOURCE_SYSTEMS
        assert f.required_column == f.schema.fields[0].name and f.required_column
        assert f.file_name().endswith(".csv")
    assert len({f.file_name() for f in FEEDS}) == 11


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_typing_and_required_column(spark, tmp_dir):
    # Made-up quote file exercising positional binding and lenient typing.
    body = (
        "isin,quote_date_dt,asset_price_GBP_amt\n"  # header names ignored: bind by position
        "2024-01-02,QZ1,12.5\n"
        "2024-01-03,QZ1,\"1,234.50\"\n"
        "2024-01-04,QZ1, 7.25 \n"
        "2024-01-05,QZ1,1e3\n"
        "2024-01-06,QZ1,n/a\n"
        ",QZ1,1\n"
        "\"\",QZ1,2\n"
        " ,QZ1,3\n"
        "NULL,QZ1,4\n"
        "2024-01-07,QZ1\n"
        "2024-01-08,QZ1,5,extra\n"
        "\n"
        "2024-01-09,QZ1,6\n"
        "2024-01-09,QZ1,6\n"
        "quote_date_dt,isin,asset_price_GBP_amt\n"
    )
    _write(f"{tmp_dir}/feed/quotes.csv", body)
    r = load_feed(spark, ASSET_QUOTATIONS, f"{tmp_dir}/feed")
    rows = sorted((x[0], x[2]) for x in r.table.select("quote_date_dt", "isin", "asset_price_GBP_amt").collect())
    prices = dict()
    for d, p in rows:
        prices.setdefault(d, []).append(p)
    assert prices["2024-01-02"] == [12.5]
    assert prices["2024-01-03"] == [None]
    assert prices["2024-01-04"] == [7.25]
    assert prices["2024-01-05"] == [1000.0]
    assert prices["2024-01-06"] == [None]
    assert prices[" "] == [3.0] and prices["NULL"] == [4.0]
    assert prices["2024-01-07"] == [None] and prices["2024-01-08"] == [5.0]
    assert prices["2024-01-09"] == [6.0, 6.0]
    assert prices["quote_date_dt"] == [None]
    assert r.rows_read == 14 and r.rows_kept == 12
    audit = r.table.select("audit_insert_ts", "audit_source_nm_txt", "audit_source_system_nm").distinct().collect()
    assert len(audit) == 1 and audit[0][0] is not None and audit[0][1].endswith("quotes.csv") and audit[0][2] == "LOCAL"
    dbs = {d.name for d in spark.catalog.listDatabases()}
    assert {v[0] for v in LAYERS.values()} <= dbs


def test_integer_required_column_drops_unparsable_ids(spark, tmp_dir):
    # Made-up asset rows: only plain integers survive as the required column.
    body = "id,isin,nm,s,m,c,t,i,cur\n007,QZ1,A,,,,,,\n7.0,QZ2,B,,,,,,\nx,QZ3,C,,,,,,\n2147483648,QZ4,D,,,,,,\n 12,QZ5,E,,,,,,\n"
    _write(f"{tmp_dir}/assets/a.csv", body)
    r = load_feed(spark, DIM_ASSET, f"{tmp_dir}/assets")
    assert [(x[0], x[1]) for x in r.table.select("fdasst_asset_id", "isin").collect()] == [(7, "QZ1")]


def test_parquet_landing_types_like_csv(spark, tmp_dir):
    cells = spark.createDataFrame(
        [("2024-01-02", "QZ1", " 12.5 ", 1), ("", "QZ1", "1", 1), (None, "QZ1", "1", 1), ("2024-01-03", "", "£3", 2)],
        "quote_date_dt string, isin string, asset_price_GBP_amt string, delivery_id bigint",
    )
    manifest = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "delivery_id bigint, landing_file string")
    typed = typed_cells(cells, ASSET_QUOTATIONS).collect()
    assert typed[0][2] == 12.5 and typed[1][0] is None and typed[3][1] is None and typed[3][2] is None
    r = load_parquet_feed(spark, ASSET_QUOTATIONS, cells, manifest)
    assert r.rows_read == 4 and r.rows_kept == 2
    assert sorted(x[0] for x in r.table.select("audit_source_nm_txt").collect()) == ["a.csv", "b.csv"]


def test_raw_row_path_has_no_shuffle(spark, tmp_dir):
    _write(f"{tmp_dir}/q/x.csv", "a,b,c\n2024-01-02,QZ1,1\n")
    from folio.operators.ingest import raw_rows, scan_feed

    plan = raw_rows(scan_feed(spark, ASSET_QUOTATIONS, f"{tmp_dir}/q"), ASSET_QUOTATIONS, None)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_bundled_deliveries(spark, tmp_dir):
    # Made-up deliveries that share a file; each line ends with its delivery's id.
    _write(f"{tmp_dir}/bundles/1.csv", "a,b,c,delivery_id\n2024-01-02,QZ1,1,7\n2024-01-03,QZ1,,8\n,QZ1,1,8\n")
    _write(f"{tmp_dir}/bundles/2.csv", "a,b,c,delivery_id\n2024-01-02,QZ1,1,7\n")
    manifest = spark.createDataFrame([(7, "x.csv"), (8, "y.csv")], "delivery_id bigint, landing_file string")
    r = load_feed(spark, ASSET_QUOTATIONS, f"{tmp_dir}/bundles", manifest, bundled=True)
    got = sorted(tuple(x) for x in r.table.select("quote_date_dt", "asset_price_GBP_amt", "audit_source_nm_txt").collect())
    assert got == [("2024-01-02", 1.0, "x.csv")] * 2 + [("2024-01-03", None, "y.csv")]
    assert (r.rows_read, r.rows_kept) == (4, 3)
