"""Streams of small made-up delivery files into raw tables."""

from __future__ import annotations

import os

from folio.plans.catalog import publish
from folio.sources.feeds import ASSET_QUOTATIONS
from folio.streaming.files import start_feed_ingest, streamed_rows


def _deliver(folder: str, delivery: int, *rows: str) -> None:
    os.makedirs(f"{folder}/delivery_id={delivery}", exist_ok=True)
    with open(f"{folder}/delivery_id={delivery}/a.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(["quote_date_dt,isin,asset_price_GBP_amt", *rows]) + "\n")


def test_raw_table_grows_by_each_new_file_once(spark, tmp_dir):
    landing, checkpoint = f"{tmp_dir}/landing", f"{tmp_dir}/checkpoint"
    manifest = spark.createDataFrame([(k, f"file {k}") for k in range(9)], "delivery_id bigint, landing_file string")

    def run(progress: str = checkpoint) -> list[tuple]:
        start_feed_ingest(spark, ASSET_QUOTATIONS, landing, progress, manifest, max_files_per_trigger=1).awaitTermination()
        table = streamed_rows(spark, ASSET_QUOTATIONS)
        assert table.where("audit_insert_ts is null").count() == 0
        return sorted(tuple(r) for r in table.select("delivery_id", "quote_date_dt", "asset_price_GBP_amt", "audit_source_nm_txt").collect())

    _deliver(landing, 1, "2024-01-02,QZ1,1.5", ",QZ1,2", "2024-01-03,QZ1,12d")
    _deliver(landing, 2, "2024-01-02,QZ1,1.5")
    first = [(1, "2024-01-02", 1.5, "file 1"), (1, "2024-01-03", None, "file 1"), (2, "2024-01-02", 1.5, "file 2")]
    assert run() == first
    assert run() == first
    _deliver(landing, 3, "2024-01-04,QZ1,3")
    # A batch load takes the table over; the stream's next start brings its own rows back.
    publish(spark.range(1), "raw", ASSET_QUOTATIONS.table)
    assert run() == [*first, (3, "2024-01-04", 3.0, "file 3")]
    assert run(f"{tmp_dir}/another") == [*first, (3, "2024-01-04", 3.0, "file 3")]
