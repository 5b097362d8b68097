"""Exact duplicates by content hash, compared byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import SPACES


def normalised(text_col: str = "text"):
    """The text with each run of white space replaced by one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; a null text counts as empty. Of each group the row
    with the smallest id stays. Grouping is by a 128-bit hash *and* the
    normalised text itself, so Spark compares the bytes and two texts with
    one hash never merge. Copies are combined before the shuffle, so a group
    of any size reaches its task as one row for each input partition.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Rows without an id never displace others; a group of only
    such rows has a null ``keep_id`` and all of them stay. Repeated rows with
    one id count one by one in ``group_size`` and share ``kept``. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("text"))
    groups = (
        rows.groupBy(F.unhex(F.md5("text")).alias("content_hash"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
