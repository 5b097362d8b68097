"""The landing zone: delivered cells per feed and the delivery manifest.

Landing data is kept as one Parquet table per feed whose columns hold each
CSV cell as delivered (text) plus ``delivery_id``, the file the row came in.
``landing_manifest`` has one row per delivered file. Everything here is a lazy
DataFrame; joins to the manifest are equi-joins on ``delivery_id`` that
Spark broadcasts only when the manifest side is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the size at run
time); otherwise they fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources.feeds import MANIFEST, Feed

MANIFEST_COLUMNS = ("delivery_id", "feed_nm", "landing_file", "customer_id", "landed_ts", "header_line", "declared_rows")

# Delivery order used everywhere: arrival time, then delivery id.
ARRIVAL_ORDER = ("landed_ts", "delivery_id")


def owner(rows: DataFrame) -> list[Column]:
    """The typed ``customer_id`` of rows that already carry it, else no column."""
    return [F.col("customer_id").cast("bigint").alias("customer_id")] if "customer_id" in rows.columns else []


class Landing:
    """Reader for a landing root holding ``<table>.parquet`` per feed and the manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.memo: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def cells(self, feed: Feed | str) -> DataFrame:
        """Delivered cells of one feed, every row, as text plus ``delivery_id``."""
        name = feed if isinstance(feed, str) else feed.name
        return self.spark.read.parquet(self.path(name))

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(self.path(MANIFEST)).select(*MANIFEST_COLUMNS)

    def deliveries(self, feed_names: tuple[str, ...] | None = None) -> DataFrame:
        """Manifest rows with replay flags.

        A delivery is a replay when an earlier-landed delivery (ties by smaller
        delivery id) had the same landing file. The window is partitioned by
        landing file, so each partition holds one file's few deliveries.
        """
        m = self.manifest()
        if feed_names is not None:
            m = m.where(F.col("feed_nm").isin(list(feed_names)))
        w = Window.partitionBy("landing_file").orderBy(*ARRIVAL_ORDER)
        return m.withColumn("is_replay", F.row_number().over(w) > 1).withColumn(
            "first_delivery_id", F.first("delivery_id").over(w)
        )

    def rows(self, feed: Feed, drop_replays: bool = False) -> DataFrame:
        """Cells of a feed with the delivery's manifest attributes attached.

        Adds ``landing_file``, ``customer_id``, ``landed_ts``, ``header_line``
        and ``is_replay``. With ``drop_replays`` the rows of replayed deliveries
        are left out.
        """
        cells = self.cells(feed)
        attrs = [c for c in ("landing_file", "customer_id", "landed_ts", "header_line", "is_replay") if c not in cells.columns]
        # The replay window runs over the whole manifest and is filtered afterwards, so every
        # feed's branch of a plan shares one manifest shuffle (Spark reuses identical exchanges).
        d = self.deliveries().where(F.col("feed_nm") == feed.name).select("delivery_id", *attrs)
        rows = cells.join(d, "delivery_id", "left")
        if drop_replays:
            rows = rows.where(~F.coalesce(F.col("is_replay"), F.lit(False)))
        return rows

    def delivered(self, rows: DataFrame, feed_col: str = "feed_nm") -> DataFrame:
        """Parsed rows of several feeds with ``customer_id`` and ``landed_ts`` of their delivery, replays left out.

        ``feed_col`` names each row's feed. All feeds meet the manifest in one
        join, which moves only the columns that are left of the cells.
        """
        d = self.deliveries().select("delivery_id", F.col("feed_nm").alias(feed_col), F.col("customer_id").cast("bigint").alias("customer_id"), "landed_ts", "is_replay")
        return rows.join(d, ["delivery_id", feed_col], "left").where(~F.coalesce(F.col("is_replay"), F.lit(False))).drop("is_replay")
