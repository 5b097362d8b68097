"""File-stream ingestion of landing feeds with Structured Streaming.

New delivery files under a feed's landing directory (layout
``<dir>/delivery_id=<id>/*.csv``, or bundles whose lines end with their
delivery's id) are read once each, across restarts, by
the file source and appended to the feed's raw table; progress lives in the
query's checkpoint and the Parquet file sink's commit log, so a stopped and
restarted query neither loses nor repeats a file. Each micro-batch types, filters and audits its rows exactly
as the batch loader does; ``audit_insert_ts`` is the micro-batch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.text import quote_ident
from folio.operators.ingest import feed_properties, raw_rows, typed_cells
from folio.plans.catalog import current_location, qualified, register, table_location
from folio.plans.state import scope_key
from folio.sources.csv import with_delivery
from folio.sources.feeds import Feed


def feed_stream(spark: SparkSession, feed: Feed, source_dir: str, typed: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over a feed's delivery files (declared or all-text schema) with ``delivery_id``."""
    schema = with_delivery(feed.schema if typed else feed.text_schema)
    reader = spark.readStream.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(source_dir)


def stream_table(spark: SparkSession, feed: Feed, checkpoint_dir: str) -> str:
    """Point the feed's raw table at the files of one stream and return their folder.

    The folder is named by the stream's checkpoint: a restarted stream, also
    in a new session, goes on with the same table, and a new one starts with
    an empty table. A batch load of the feed replaces the table but leaves the
    stream's files, and the next start of the stream brings them back.
    """
    folder = f"{table_location(spark, 'raw', feed.table)}/stream-{scope_key(checkpoint_dir)}"
    if current_location(spark, "raw", feed.table) != folder:
        columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in with_delivery(feed.schema).fields[:-1])
        audit = "audit_insert_ts timestamp, audit_source_nm_txt string, audit_source_system_nm string, delivery_id bigint"
        register(spark, "raw", feed.table, folder, feed.comment, feed_properties(feed), f"{columns}, {audit}")
    return folder


def streamed_rows(spark: SparkSession, feed: Feed) -> DataFrame:
    """The feed's raw table with all files that streams have appended by now."""
    name = qualified("raw", feed.table)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def start_feed_ingest(
    spark: SparkSession,
    feed: Feed,
    source_dir: str,
    checkpoint_dir: str,
    manifest: DataFrame,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append newly arrived delivery files of ``feed`` to its raw table (:func:`stream_table`), each once.

    Runs until the files present at start are processed (available-now
    trigger) and stops; start it again with the same checkpoint to pick up
    later arrivals.
    """
    stream = feed_stream(spark, feed, source_dir, False, max_files_per_trigger).withColumn("_source_path", F.col("_metadata.file_path"))
    out = raw_rows(typed_cells(stream, feed), feed, manifest, keep_delivery=True)
    return (
        out.writeStream.format("parquet")
        .option("path", stream_table(spark, feed, checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .outputMode("append")
        .start()
    )
