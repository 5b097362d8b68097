"""Raw-layer ingestion: typed, audited copies of the delivered feeds.

One job per feed: scan the delivered CSV files with the declared schema, add
three audit columns (load time, source file, source system), drop rows whose
required (first) column is NULL after typing, and publish the result as
``brz_<feed>`` in the raw layer. The row path is scan -> filter -> project ->
write with no shuffle; the only join maps delivery ids to landing file names
through the manifest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField

from folio.functions.numbers import lenient_double, strict_int, strict_long
from folio.functions.text import blank_to_null, col_of
from folio.plans.catalog import ensure_layers, publish
from folio.plans.state import path_exists
from folio.sources.csv import csv_scan, find_files, landing_file, with_delivery
from folio.sources.feeds import Feed

AUDIT_COLUMNS = ("audit_insert_ts", "audit_source_nm_txt", "audit_source_system_nm")


def add_audit(df: DataFrame, source_name: Column, system: str) -> DataFrame:
    """Append load time (one value per query), source file name and source system."""
    return df.withColumns(
        {
            "audit_insert_ts": F.current_timestamp(),
            "audit_source_nm_txt": source_name,
            "audit_source_system_nm": F.lit(system),
        }
    )


def drop_null_key(df: DataFrame, column: str) -> DataFrame:
    """Expectation ``valid_key``: keep rows whose required column is not NULL."""
    return df.where(col_of(column).isNotNull())


def scan_feed(spark: SparkSession, feed: Feed, feed_dir: str, bundled: bool = False, **options: str) -> DataFrame:
    """Delivered CSV files of one feed, typed by the declared schema.

    Cells are read as text and typed by :func:`typed_cells`, because the CSV
    reader's own parser also takes such texts as ``12d`` for numbers. Adds
    ``_source_path`` (the file the row came from) and, with the per-delivery
    layout or from bundles, ``delivery_id``.
    """
    df = csv_scan(spark, feed_dir, with_delivery(feed.text_schema) if bundled else feed.text_schema, **options)
    return typed_cells(df.withColumn("_source_path", F.col("_metadata.file_path")), feed)


def raw_rows(scanned: DataFrame, feed: Feed, manifest: DataFrame | None, keep_delivery: bool = False) -> DataFrame:
    """Required-column drop, audit columns and the declared column order."""
    kept = drop_null_key(scanned, feed.required_column)
    source = F.col("_source_path")
    if manifest is not None and "delivery_id" in scanned.columns:
        names = manifest.select("delivery_id", F.col("landing_file").alias("_landing_file"))
        kept = kept.join(names, "delivery_id", "left")
        source = F.coalesce(F.col("_landing_file"), source)
    audited = add_audit(kept, source, feed.system)
    extra = ["delivery_id"] if keep_delivery and "delivery_id" in scanned.columns else []
    return audited.select(*[col_of(c) for c in feed.columns], *AUDIT_COLUMNS, *extra)


def feed_properties(feed: Feed) -> dict[str, str]:
    return {
        "feed": feed.name,
        "source_system": feed.system,
        "required_column": feed.required_column,
        "layer": "raw",
    }


@dataclass
class LoadResult:
    table: DataFrame
    table_name: str
    rows_read: int
    rows_kept: int


def load_feed(spark: SparkSession, feed: Feed, feed_dir: str, manifest: DataFrame | None = None, bundled: bool = False) -> LoadResult:
    """Ingest one feed into ``brz_<feed>``, replacing the table. ``bundled`` tells that its files are bundles of deliveries.

    Rows read and rows dropped are counted with an observation in the same
    pass as the write, so the input is scanned once.
    """
    ensure_layers(spark)
    obs = Observation(f"load_{feed.name}")
    scanned = scan_feed(spark, feed, feed_dir, bundled).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(col_of(feed.required_column).isNull()).alias("rows_dropped"),
    )
    table = publish(raw_rows(scanned, feed, manifest), "raw", feed.table, feed.comment, feed_properties(feed))
    metrics = obs.get
    read = int(metrics.get("rows_read", 0) or 0)
    dropped = int(metrics.get("rows_dropped", 0) or 0)
    return LoadResult(table, feed.table, read, read - dropped)


def load_feeds(spark: SparkSession, feeds: tuple[Feed, ...], feed_dirs: dict[str, str], manifest: DataFrame | None = None, bundled: bool = False) -> DataFrame:
    """Ingest every feed; one row per raw table with rows read and kept."""
    out = []
    for f in feeds:
        r = load_feed(spark, f, feed_dirs[f.name], manifest, bundled)
        out.append((r.table_name, r.rows_read, r.rows_kept))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_kept bigint")


def load_landing_root(spark: SparkSession, root: str, feeds: tuple[Feed, ...]) -> DataFrame:
    """Load every file below a landing root into the feeds' raw tables, replacing their contents.

    A feed's files lie below ``<root>/<feed.folder>``, each in a folder named
    as its landing file; a repeated delivery is one more file there. A feed
    without a folder gets an empty table. Returns ``table_name, landing_file,
    files, rows_read, rows_kept`` for each landing file found.
    """
    ensure_layers(spark)
    reports = []
    for feed in feeds:
        folder = f"{root.rstrip('/')}/{feed.folder}"
        if not path_exists(spark, folder):
            none = spark.createDataFrame([], feed.schema).withColumn("_source_path", F.lit(""))
            publish(raw_rows(none, feed, None), "raw", feed.table, feed.comment, feed_properties(feed))
            continue
        rows = scan_feed(spark, feed, folder, recursiveFileLookup="true").withColumn("_source_path", landing_file(F.col("_source_path"), feed.folder))
        publish(raw_rows(rows, feed, None), "raw", feed.table, feed.comment, feed_properties(feed))
        counted = rows.select(F.col("_source_path").alias("landing_file"), F.lit(0).alias("file"), F.lit(1).alias("row"), col_of(feed.required_column).isNotNull().cast("int").alias("kept"))
        found = find_files(spark, folder).select(landing_file(F.col("path"), feed.folder).alias("landing_file"), F.lit(1).alias("file"), F.lit(0).alias("row"), F.lit(0).alias("kept"))
        sums = [F.sum(c).alias(name) for c, name in (("file", "files"), ("row", "rows_read"), ("kept", "rows_kept"))]
        reports.append(found.union(counted).groupBy("landing_file").agg(*sums).select(F.lit(feed.table).alias("table_name"), "landing_file", "files", "rows_read", "rows_kept"))
    if not reports:
        return spark.createDataFrame([], "table_name string, landing_file string, files bigint, rows_read bigint, rows_kept bigint")
    return reduce(DataFrame.union, reports)


def typed_cell(field: StructField) -> Column:
    """A delivered text cell as its declared type.

    Empty text is NULL; doubles accept decimal or exponent literals (trimmed)
    and NaN / Inf / Infinity; integers accept an optional sign and digits in
    range and nothing else.
    """
    types = {DoubleType: lenient_double, IntegerType: strict_int, LongType: strict_long}
    return types.get(type(field.dataType), blank_to_null)(col_of(field.name))


def typed_cells(cells: DataFrame, feed: Feed) -> DataFrame:
    """Type delivered text cells by the declared schema (:func:`typed_cell`). Columns bind by name."""
    typed = [typed_cell(f).alias(f.name) for f in feed.schema.fields]
    return cells.select(*typed, *[x for x in ("delivery_id", "_source_path") if x in cells.columns])


def load_parquet_feed(spark: SparkSession, feed: Feed, cells: DataFrame, manifest: DataFrame) -> LoadResult:
    """Ingest a feed delivered as Parquet text cells (bound by name) into ``brz_<feed>``."""
    ensure_layers(spark)
    obs = Observation(f"load_parquet_{feed.name}")
    typed = typed_cells(cells, feed).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(col_of(feed.required_column).isNull()).alias("rows_dropped"),
    )
    typed = typed.withColumn("_source_path", F.lit(None).cast("string"))
    table = publish(raw_rows(typed, feed, manifest), "raw", feed.table, feed.comment, feed_properties(feed))
    metrics = obs.get
    read = int(metrics.get("rows_read", 0) or 0)
    dropped = int(metrics.get("rows_dropped", 0) or 0)
    return LoadResult(table, feed.table, read, read - dropped)
