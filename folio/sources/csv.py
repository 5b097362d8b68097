"""CSV and Parquet scans of delivered landing files.

Landing CSV layout: one directory per feed, holding one sub-directory per
delivery named ``delivery_id=<id>`` with that delivery's CSV file(s). The
manifest maps a delivery id to the landing file name it was sent as. Where
there are very many small deliveries, they may lie together in bundles: files
directly in the feed's directory in which each line ends with its delivery's id.
Files of neither layout are read as they are and named by their own path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def with_delivery(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("delivery_id", LongType(), True)])


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType | str, **options: str) -> DataFrame:
    """Read CSV files, skipping each header line and binding fields by position.

    The schema is applied on read and never inferred. Spark's permissive mode
    turns a cell that does not parse into NULL and keeps the row; short rows
    are padded with NULL and long rows cut.
    """
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read Parquet landing files; columns bind by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path) if isinstance(path, str) else reader.parquet(*path)


def landing_file(path: Column, folder: str) -> Column:
    """The landing file that a delivered file belongs to: its folder, from ``folder`` on."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, f"^.*/({folder}/.*)/[^/]+$", 1)


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of all files below a folder; their contents aren't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line below a folder as it was delivered: ``line, path``. Each file's header is left out."""
    whole = {"header": "true", "sep": "\u0001", "quote": "", "recursiveFileLookup": "true"}
    return csv_scan(spark, folder, "line string", **whole).select("line", F.col("_metadata.file_path").alias("path"))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The first line of every file below a folder: ``path, header``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    return lines.where("block = 0").groupBy("path").agg(F.min_by("value", "at").alias("header"))
