"""Delivery monitoring: replays, completeness, lateness, coverage, duplicates and rule rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.joins import join_null_safe

from folio.functions.dates import parse_iso_date, parse_uk_date
from folio.functions.numbers import LITERAL_RE
from folio.functions.text import col_of
from folio.sources.feeds import Feed
from folio.sources.landing import ARRIVAL_ORDER


def content_key(columns: list[str]) -> Column:
    """Exact text key of a row's source cells, NULL distinct from empty and equal to NULL."""
    return F.to_json(F.struct(*[col_of(c) for c in columns]), {"ignoreNullFields": "false"})


def replays(manifest: DataFrame, rows_by_feed: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Deliveries repeating an earlier delivery of the same feed and landing file, and whether content matches.

    Content equality is a multiset comparison: (row, count) pairs of the replay
    must all appear in the first delivery and both must have as many distinct
    rows. It is computed with grouped counts and one equi-join.
    """
    w = Window.partitionBy("feed_nm", "landing_file").orderBy(*ARRIVAL_ORDER)
    m = manifest.withColumn("_rn", F.row_number().over(w)).withColumn("first_delivery_id", F.first("delivery_id").over(w))
    rep = m.where("_rn > 1").select("delivery_id", "feed_nm", "landing_file", "first_delivery_id")
    # Only rows of replays and of the deliveries they repeat are compared: a semi-join on that
    # (small, per-file) id set runs before any row is hashed or shuffled.
    involved = rep.select("delivery_id").unionByName(rep.select(F.col("first_delivery_id").alias("delivery_id"))).distinct()
    rows = reduce(
        DataFrame.unionByName,
        [df.select("delivery_id", content_key(cols).alias("_k"), F.lit(name).alias("_feed")) for name, (df, cols) in rows_by_feed.items()],
    )
    # Feeds are put together before they are grouped: Spark takes a union of equally grouped tables for
    # grouped itself, and fails where it then splits or joins up the partitions of only some of them.
    counts = rows.join(involved, "delivery_id", "left_semi").groupBy("delivery_id", "_k", "_feed").agg(F.count(F.lit(1)).alias("_c")).drop("_feed")
    distinct_n = counts.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = rep.select("delivery_id", "first_delivery_id")
    rc = counts.join(pairs, "delivery_id")
    fc = counts.select(F.col("delivery_id").alias("first_delivery_id"), "_k", "_c")
    matched = rc.join(fc, ["first_delivery_id", "_k", "_c"]).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_m"))
    nr = distinct_n.select("delivery_id", F.col("_n").alias("_nr"))
    nf = distinct_n.select(F.col("delivery_id").alias("first_delivery_id"), F.col("_n").alias("_nf"))
    out = rep.join(nr, "delivery_id", "left").join(nf, "first_delivery_id", "left").join(matched, "delivery_id", "left")
    nr_, nf_, m_ = (F.coalesce(F.col(c), F.lit(0)) for c in ("_nr", "_nf", "_m"))
    return out.select(
        "delivery_id", "feed_nm", "landing_file", "first_delivery_id", ((nr_ == nf_) & (m_ == nr_)).alias("identical")
    )


def completeness(manifest: DataFrame, rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    received = reduce(
        DataFrame.unionByName,
        [df.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_received")).withColumn("feed_nm", F.lit(name)) for name, df in rows_by_feed.items()],
    )
    j = manifest.join(received, ["feed_nm", "delivery_id"], "left")
    got = F.coalesce(F.col("rows_received"), F.lit(0)).cast("bigint")
    status = F.when(F.col("declared_rows").isNull(), F.lit("undeclared")).when(F.col("declared_rows") == got, F.lit("ok")).otherwise(F.lit("mismatch"))
    return j.select("delivery_id", "feed_nm", "declared_rows", got.alias("rows_received"), status.alias("status"))


def business_date(feed: Feed) -> Column:
    if feed.name == "asset_quotations":
        return parse_iso_date(F.col("quote_date_dt"))
    return parse_uk_date(F.col("Date"))


def dates_received(cells_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """The business dates in each delivery: ``delivery_id, feed_nm, dates``, an array of each ``day`` and its number of ``rows``.

    Rows are counted by date before anything else, so a delivery of any size
    becomes one row, no longer than the calendar.
    """
    dated = [cells.select("delivery_id", F.lit(f.name).alias("feed_nm"), business_date(f).alias("day")) for f, cells in cells_by_feed.items()]
    counts = reduce(DataFrame.unionByName, dated).where(F.col("day").isNotNull()).groupBy("delivery_id", "feed_nm", "day").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("delivery_id", "feed_nm").agg(F.collect_list(F.struct("day", "rows")).alias("dates"))


def late_rows(received: DataFrame) -> DataFrame:
    """Deliveries holding rows dated before the latest date of earlier-landed deliveries of their stream.

    ``received``: delivery_id, feed_nm, customer_id, landed_ts and the
    ``dates`` of :func:`dates_received` (replays excluded). The per-stream
    window holds one row per delivery.
    """
    w = (
        Window.partitionBy("feed_nm", "customer_id")
        .orderBy(F.unix_micros(F.col("landed_ts").cast("timestamp")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    j = received.withColumn("_prior", F.max(F.array_max("dates.day")).over(w))
    late = j.withColumn("_late", F.filter("dates", lambda d: d["day"] < F.col("_prior"))).where(F.size("_late") > 0)
    return late.select(
        "delivery_id", "feed_nm", "customer_id", "landed_ts",
        F.aggregate("_late", F.lit(0).cast("bigint"), lambda n, d: n + d["rows"]).alias("late_rows"),
        F.datediff("_prior", F.array_min("_late.day")).cast("int").alias("max_lag_days"),
    )


def statement_gaps(manifest: DataFrame, feed_names: list[str]) -> DataFrame:
    years = manifest.where(F.col("feed_nm").isin(feed_names)).select(
        "feed_nm", "customer_id", F.regexp_extract("landing_file", r"([0-9]{4})\.csv$", 1).alias("_y")
    ).where(F.col("_y") != "").select("feed_nm", "customer_id", F.col("_y").cast("int").alias("year")).distinct()
    span = years.groupBy("feed_nm", "customer_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    every = span.where(F.col("_hi") - F.col("_lo") > 1).select(
        "feed_nm", "customer_id", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("year")
    )
    return join_null_safe(every, years, ["feed_nm", "customer_id", "year"], "left_anti").select(
        "feed_nm", "customer_id", F.col("year").alias("missing_year")
    )


def duplicate_rows(rows: DataFrame, feed: Feed, description: str, amount: str) -> DataFrame:
    cols = [col_of(c) for c in feed.columns]
    g = rows.groupBy("delivery_id", *cols).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    return g.select(
        F.lit(feed.name).alias("source_feed"),
        "delivery_id",
        F.col("Date").alias("date_txt"),
        col_of(description).alias("description"),
        col_of(amount).alias("amount_txt"),
        F.col("copies").cast("bigint").alias("copies"),
    )


QUALITY_RULES = ("date_missing", "date_unparsable", "number_unparsable")


def rule_failures(rows: DataFrame, feed: Feed, date_col: str, number_cols: list[str]) -> DataFrame:
    """Per delivery: rows seen and failures of each quality rule, one row per rule."""
    d = col_of(date_col)
    blank = d.isNull() | (F.trim(d) == "")
    parsed = parse_iso_date(d) if feed.name == "asset_quotations" else parse_uk_date(d)
    num_bad = reduce(
        lambda a, b: a | b,
        [
            (col_of(c).isNotNull() & (F.regexp_replace(col_of(c), r"^\s+|\s+$", "") != "") & ~F.regexp_replace(col_of(c), r"^\s+|\s+$", "").rlike(LITERAL_RE))
            for c in number_cols
        ],
    )
    per = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(blank).alias("date_missing"),
        F.count_if(~blank & parsed.isNull()).alias("date_unparsable"),
        F.count_if(num_bad).alias("number_unparsable"),
    )
    stacked = per.select(
        "delivery_id",
        "rows_seen",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows_failed")) for r in QUALITY_RULES])).alias("_r"),
    ).select("delivery_id", "rows_seen", "_r.rule", "_r.rows_failed")
    return stacked.withColumn("feed_nm", F.lit(feed.name))


def quality_trend(failures: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each delivery's failure rate per rule and its change from the delivery of the feed before it.

    Deliveries are compared within the month they landed in; a month's first
    one takes the last rate of the latest month before. So no task holds all
    deliveries of a feed, only those of a month, or one row for each month.
    """
    j = failures.join(manifest.select("delivery_id", "landed_ts"), "delivery_id", "left")
    rate = F.try_divide(F.col("rows_failed").cast("double"), F.col("rows_seen"))
    j = j.withColumns({"failure_rate": rate, "_month": F.trunc("landed_ts", "month")})
    months = j.groupBy("feed_nm", "rule", "_month").agg(F.max_by(F.struct("failure_rate"), F.struct(*ARRIVAL_ORDER)).alias("_last"))
    earlier = months.select("feed_nm", "rule", "_month", F.lag("_last").over(Window.partitionBy("feed_nm", "rule").orderBy("_month")).alias("_earlier"))
    within = Window.partitionBy("feed_nm", "rule", "_month").orderBy(*ARRIVAL_ORDER)
    j = join_null_safe(j.withColumn("_before", F.lag(F.struct("failure_rate")).over(within)), earlier, ["feed_nm", "rule", "_month"])
    before = F.when(F.col("_before").isNotNull(), F.col("_before.failure_rate")).otherwise(F.col("_earlier.failure_rate"))
    return j.select(
        "delivery_id", "feed_nm", "rule", "landed_ts",
        F.col("rows_seen").cast("bigint").alias("rows_seen"), F.col("rows_failed").cast("bigint").alias("rows_failed"),
        "failure_rate", (F.col("failure_rate") - before).alias("rate_change"),
    )
