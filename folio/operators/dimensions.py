"""Curated dimensions: current asset master, slowly changing histories, customer upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.numbers import strict_int, strict_long
from folio.functions.text import blank_to_null, clean_code, clean_text, trim_ws

ASSET_TEXT = (
    "asset_nm",
    "asset_short_nm",
    "stock_market_nm",
    "asset_class_nm",
    "asset_type_nm",
    "asset_income_treatment_nm",
    "asset_base_currency_cd",
)
ASSET_TRACKED = ("asset_nm", "asset_class_nm", "stock_market_nm", "asset_type_nm")


def asset_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Cleaned asset rows, one per (isin, snapshot delivery).

    Within one snapshot an ISIN listed twice keeps the row with the smallest
    asset id (NULL last), then the smallest name.
    """
    cleaned = rows.select(
        clean_code(F.col("isin")).alias("isin"),
        strict_int(F.col("fdasst_asset_id"), trim=True).alias("asset_id"),
        *[clean_text(F.col(c)).alias(c) for c in ASSET_TEXT],
        "delivery_id",
        "landed_ts",
    ).where(F.col("isin").isNotNull())
    w = Window.partitionBy("isin", "delivery_id").orderBy(
        F.col("asset_id").asc_nulls_last(), F.col("asset_nm").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ASSET_TEXT[1:]]
    )
    return cleaned.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_assets(rows: DataFrame) -> DataFrame:
    """One row per ISIN from the latest snapshot that lists it."""
    snap = asset_snapshot_rows(rows)
    w = Window.partitionBy("isin").orderBy(F.col("landed_ts").desc(), F.col("delivery_id").desc())
    return (
        snap.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("isin", "asset_id", *ASSET_TEXT, F.col("delivery_id").alias("snapshot_delivery_id"))
    )


def _changed(cols: tuple[str, ...], w: Window) -> Column:
    """True on the first row of a key and where any tracked value differs from the previous row."""
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return F.when(F.lag(F.lit(1)).over(w).isNull(), F.lit(True)).otherwise(diff)


def scd2_versions(snapshots: DataFrame, key: str, tracked: tuple[str, ...], carried: tuple[str, ...], order: list[str]) -> DataFrame:
    """Collapse dated snapshot rows of each key into validity intervals.

    ``snapshots`` holds one row per key and snapshot with ``snapshot_date``.
    A version starts where a tracked value changes (NULL equals NULL);
    absence from a snapshot does not close it. Of several snapshots on one
    day the last to arrive counts. Carried columns come from the
    version's first row.
    """
    last_of_day = Window.partitionBy(key, "snapshot_date").orderBy(*[F.desc(c) for c in order])
    snapshots = snapshots.withColumn("_nth", F.row_number().over(last_of_day)).where("_nth = 1").drop("_nth")
    w = Window.partitionBy(key).orderBy(*order)
    starts = snapshots.withColumn("_new", _changed(tracked, w)).where("_new")
    wv = Window.partitionBy(key).orderBy("snapshot_date", *order[1:])
    return (
        starts.withColumn("valid_to", F.lead("snapshot_date").over(wv))
        .select(key, *carried, *tracked, F.col("snapshot_date").alias("valid_from"), "valid_to")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def asset_history(rows: DataFrame) -> DataFrame:
    """Validity intervals per ISIN for name, class, market and type."""
    snap = asset_snapshot_rows(rows).withColumn("snapshot_date", F.to_date("landed_ts"))
    v = scd2_versions(snap, "isin", ASSET_TRACKED, (), ["landed_ts", "delivery_id"])
    return v.select("isin", "asset_nm", "asset_class_nm", "stock_market_nm", "asset_type_nm", "valid_from", "valid_to", "is_current")


def customer_delivery_rows(rows: DataFrame, trim_text: bool) -> DataFrame:
    """One row per (customer_id, delivery); repeats keep the greatest (segment, country, name), NULL lowest."""
    text = (lambda c: blank_to_null(trim_ws(F.col(c)))) if trim_text else (lambda c: F.col(c))
    typed = rows.select(
        strict_long(F.col("customer_id"), trim=True).alias("customer_id"),
        text("customer_nm").alias("customer_nm"),
        text("country_cd").alias("country_cd"),
        text("segment_nm").alias("segment_nm"),
        "delivery_id",
        "landed_ts",
    ).where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id", "delivery_id").orderBy(
        F.col("segment_nm").desc_nulls_last(), F.col("country_cd").desc_nulls_last(), F.col("customer_nm").desc_nulls_last()
    )
    return typed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def customer_history(rows: DataFrame) -> DataFrame:
    """Customer versions per change of segment or country."""
    snap = customer_delivery_rows(rows, trim_text=False).withColumn("snapshot_date", F.to_date("landed_ts"))
    v = scd2_versions(snap, "customer_id", ("segment_nm", "country_cd"), ("customer_nm",), ["landed_ts", "delivery_id"])
    return v.select("customer_id", "customer_nm", "country_cd", "segment_nm", "valid_from", "valid_to", "is_current")


def merge_customers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert customer rows: the row of the latest-landed delivery replaces the stored one entirely.

    Commutative and idempotent on (landed_ts, delivery_id), so merging
    deliveries one at a time or together gives the same table.
    """
    cols = ["customer_id", "customer_nm", "country_cd", "segment_nm", "delivery_id", "landed_ts"]
    incoming = customer_delivery_rows(batch, trim_text=True).select(*cols)
    union = incoming if current is None else current.select(*cols).unionByName(incoming)
    w = Window.partitionBy("customer_id").orderBy(F.col("landed_ts").desc(), F.col("delivery_id").desc())
    return union.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
