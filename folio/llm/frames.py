"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import ship_package

#: Stands in for a missing document id while ids travel as plain integers.
NO_ID = -(2**63)
#: White space between words: space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"

ship_package()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder.

    This is the folder named in ``spark.checkpoint.dir``. Where a session
    names none, the folder ``_checkpoints`` of the warehouse is set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            context.getConf().get("spark.checkpoint.dir")
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        )
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def send_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Give every executor a local copy of a small file; returns its name for ``SparkFiles.get``.

    The original stays in the shared folder, where executors that start later find it.
    """
    folder = new_folder(spark, "files")
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-{uuid.uuid4().hex}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(target.toString())
    return target.getName()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with :func:`new_folder`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and whole texts only: a null text is empty, a null id is ``NO_ID``."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def with_null_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Undo the stand-in for missing ids in the named columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in columns})
