"""Incremental jobs: per-delivery upserts, append-only histories and the resumable refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import compare
from folio.plans import jobs
from folio.plans.incremental import append_history
from folio.plans.refresh import refresh_all_layers


def rows(df):
    return df.collect(), df.columns


def _same(a, b):
    ra, ca = rows(a)
    import pandas as pd

    problems = compare(ra, ca, pd.DataFrame([tuple(r) for r in b.collect()], columns=b.columns))
    assert not problems, problems


def test_upsert_one_at_a_time_equals_dedupe_and_resumes(spark, small_dir):
    expected = jobs.dedupe_quotations(spark, small_dir)
    # Stop after three single-delivery merges, then resume: the final table equals the one-shot result.
    partial = jobs.upsert_curated_quotes(spark, small_dir, deliveries_per_merge=1, max_merges=3)
    assert partial.count() < expected.count()
    done = jobs.upsert_curated_quotes(spark, small_dir, deliveries_per_merge=7)
    _same(done, expected)
    again = jobs.upsert_curated_quotes(spark, small_dir)
    _same(again, expected)


def test_customer_upsert_rerun_is_noop(spark, odd_dir):
    first = jobs.upsert_dim_customer(spark, odd_dir, deliveries_per_merge=1)
    second = jobs.upsert_dim_customer(spark, odd_dir)
    _same(first, second)
    keys = [r[0] for r in first.select("customer_id").collect()]
    assert len(keys) == len(set(keys))


def test_history_appends_each_landing_file_once(spark, small_dir):
    h1 = jobs.append_quote_history(spark, small_dir)
    n1 = h1.count()
    h2 = jobs.append_quote_history(spark, small_dir)
    assert h2.count() == n1
    loads = h2.groupBy("load_id").count().count()
    assert loads == h2.select("load_id").distinct().count()


def test_refresh_resumes_after_a_stop(spark, odd_dir):
    stopped = refresh_all_layers(spark, odd_dir, scale="resume-test", stop_after=5)
    assert stopped.count() == 5
    finished = {r["table_name"]: r["rows"] for r in refresh_all_layers(spark, odd_dir, scale="resume-test").collect()}
    assert len(finished) == 21
    rerun = {r["table_name"]: r["rows"] for r in refresh_all_layers(spark, odd_dir, scale="resume-test").collect()}
    assert rerun == finished
    whole = {r["table_name"]: r["rows"] for r in refresh_all_layers(spark, odd_dir, scale="one-go").collect()}
    assert whole == finished
    assert finished["gld_valuation_month_end"] == jobs.valuation_month_end(spark, odd_dir).count()


def test_history_of_many_loads_has_few_folders(spark, tmp_dir):
    rows = spark.range(600).select((F.col("id") % 300).alias("delivery_id"), F.col("id").alias("value"), F.format_string("%d", F.col("id") % 300).alias("load_id"))
    firsts = spark.range(299).select(F.col("id").alias("delivery_id"))
    for _ in range(2):
        found = append_history(spark, f"{tmp_dir}/history", rows, firsts)
    assert {(r["load_id"], r["value"]) for r in found.collect()} == {(str(k % 300), k) for k in range(600) if k % 300 < 299} and found.count() == 598
    batches = os.listdir(f"{tmp_dir}/history/data")
    assert len(batches) == 1 and len(os.listdir(f"{tmp_dir}/history/data/{batches[0]}")) < 100
