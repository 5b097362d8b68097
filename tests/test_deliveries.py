"""Delivery monitoring on made-up deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.operators.deliveries import replays


@pytest.mark.parametrize("threshold", ["-1", "10485760"])
def test_replays_of_many_feeds(spark, tmp_dir, threshold):
    names = [f"feed_{k}" for k in range(11)]
    feed = F.element_at(F.array(*map(F.lit, names)), (F.col("id") % 11 + 1).cast("int"))
    # Deliveries from 1100 on repeat those 1100 before them; every third one has changed.
    manifest = spark.range(1210).select(F.col("id").alias("delivery_id"), feed.alias("feed_nm"), (F.col("id") % 1100).cast("string").alias("landing_file"), F.timestamp_seconds("id").alias("landed_ts"))
    manifest.write.parquet(f"{tmp_dir}/manifest")
    rows = {}
    for k, name in enumerate(names):
        changed = (F.col("d") >= 1100) & (F.col("d") % 3 == 0) & (F.col("r") == 0)
        cells = spark.range(110 * (k * 20 + 1)).select((F.col("id") % 110 * 11 + k).alias("d"), F.floor(F.col("id") / 110).alias("r"))
        cells.select(F.col("d").alias("delivery_id"), F.when(changed, "new").otherwise(F.col("r").cast("string")).alias("cell")).write.parquet(f"{tmp_dir}/{name}")
        rows[name] = spark.read.parquet(f"{tmp_dir}/{name}"), ["cell"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = {r["delivery_id"]: (r["first_delivery_id"], r["identical"]) for r in replays(spark.read.parquet(f"{tmp_dir}/manifest"), rows).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {d: (d - 1100, d % 3 != 0) for d in range(1100, 1210)}
