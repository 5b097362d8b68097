"""Incremental maintenance: per-delivery upserts and append-only raw histories.

Parquet tables have no MERGE, so an upsert writes the merged table as a new
version and then logs the merged deliveries with that version. Merges are
commutative and idempotent (the newest delivery by landed_ts, delivery_id
wins), so merging deliveries one at a time, in batches, again after a stop,
or twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.plans.state import CommitLog, latest, new_id

MERGE_LOG_SCHEMA = "delivery_id bigint, version string, seq bigint"


def upsert_deliveries(
    spark: SparkSession,
    state_root: str,
    deliveries: DataFrame,
    batch_rows: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    deliveries_per_merge: int | None = None,
    max_merges: int | None = None,
) -> str | None:
    """Merge every not-yet-merged delivery, in arrival order, into a versioned table.

    ``deliveries``: delivery_id, landed_ts of the feed. ``batch_rows`` maps a
    DataFrame of delivery ids to that batch's rows; ``merge`` folds a batch
    into the current table. Each merge writes ``<state_root>/v/<id>`` and
    then logs its deliveries. ``max_merges`` stops early (a planned stop);
    the next call resumes at the next unmerged delivery. Returns the path of
    the current version.
    """
    log = CommitLog(spark, f"{state_root}/log", MERGE_LOG_SCHEMA)
    done = log.entries()
    pending = deliveries.select("delivery_id", "landed_ts").join(done.select("delivery_id"), "delivery_id", "left_anti")
    w = Window.orderBy("landed_ts", "delivery_id")
    size = deliveries_per_merge or 1 << 62
    # One row per pending delivery (file metadata, not data rows), numbered in arrival order.
    # Written out so the batch numbering is fixed before the log starts to grow.
    plan_path = f"{state_root}/plans/{new_id()}"
    pending.withColumn("_batch", F.floor((F.row_number().over(w) - 1) / F.lit(size))).write.parquet(plan_path)
    numbered = spark.read.parquet(plan_path)
    batches = [r[0] for r in numbered.select("_batch").distinct().orderBy("_batch").collect()]
    current = latest(log, "seq", "version")
    seq_row = done.agg(F.max("seq")).collect()[0][0]
    seq = int(seq_row) if seq_row is not None else 0
    for i, b in enumerate(batches):
        if max_merges is not None and i >= max_merges:
            break
        ids = numbered.where(F.col("_batch") == b).select("delivery_id")
        base = spark.read.parquet(current) if current else None
        merged = merge(base, batch_rows(ids))
        version = f"{state_root}/v/{new_id()}"
        merged.write.parquet(version)
        seq += 1
        log.append(ids.select("delivery_id", F.lit(version).alias("version"), F.lit(seq).cast("bigint").alias("seq")))
        current = version
    return current


HISTORY_LOG_SCHEMA = "batch_id string, load_id string"
#: Folders that a batch's loads are dealt out to by the hash of their load_id; there may be millions of loads of a few rows.
LOAD_PARTS = 64


def append_history(
    spark: SparkSession,
    history_root: str,
    rows: DataFrame,
    first_deliveries: DataFrame,
) -> DataFrame:
    """Append the rows of every first delivery of a landing file not yet in the history.

    ``rows`` carry ``load_id`` (the landing file) and ``delivery_id``;
    ``first_deliveries`` lists (delivery_id) of the first delivery of each
    landing file. New rows are written, partitioned by the hash of load_id, into
    a new batch directory, so a load lies in one folder; then the batch's load ids are logged; the history is
    the union of logged batches. Returns the history as stored.
    """
    log = CommitLog(spark, f"{history_root}/log", HISTORY_LOG_SCHEMA)
    present = log.entries().select("load_id")
    new_rows = rows.join(first_deliveries.select("delivery_id"), "delivery_id", "left_semi").join(present, "load_id", "left_anti")
    loads = new_rows.select("load_id").distinct()
    if loads.limit(1).count() > 0:
        batch_id = new_id()
        # Rebalance: each folder's rows go to few files, and adaptive execution still splits
        # a load that is much larger than the rest instead of sending it all to one task.
        (
            new_rows.drop("delivery_id")
            .withColumn("load_part", F.pmod(F.hash("load_id"), F.lit(LOAD_PARTS)))
            .hint("rebalance", "load_part")
            .write.partitionBy("load_part")
            .parquet(f"{history_root}/data/batch_id={batch_id}")
        )
        log.append(loads.select(F.lit(batch_id).alias("batch_id"), "load_id"))
    return read_history(spark, history_root)


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    log = CommitLog(spark, f"{history_root}/log", HISTORY_LOG_SCHEMA)
    batches = [r[0] for r in log.entries().select("batch_id").distinct().collect()]
    if not batches:
        return None
    data = spark.read.option("basePath", f"{history_root}/data").parquet(*[f"{history_root}/data/batch_id={b}" for b in batches])
    return data.drop("batch_id", "load_part")
