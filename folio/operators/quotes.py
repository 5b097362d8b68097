"""Curated market prices: header binding, cleaning, rules and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import parse_iso_date
from folio.functions.isin import isin_check_holds, isin_valid_format
from folio.functions.numbers import LITERAL_RE, clean_number, literal_double
from folio.functions.text import blank_to_null, clean_code, trim_ws
from folio.operators.expectations import Rule, apply_rules
from folio.sources.feeds import ASSET_QUOTATIONS

QUOTE_COLUMNS = tuple(ASSET_QUOTATIONS.columns)  # quote_date_dt, isin, asset_price_GBP_amt
DECLARED_HEADER = ",".join(QUOTE_COLUMNS)


def header_names(header_line: Column) -> Column:
    """The delivered header as an array of trimmed column names."""
    return F.transform(F.split(F.trim(header_line), ","), lambda x: F.trim(x))


def header_is_permutation(header_line: Column, names: tuple[str, ...]) -> Column:
    h = header_names(header_line)
    return F.coalesce(F.array_sort(h) == F.array_sort(F.array(*[F.lit(n) for n in names])), F.lit(False))


def bind_by_header(rows: DataFrame, names: tuple[str, ...], fallback_positional: bool = True) -> DataFrame:
    """Re-bind stored cells to the columns the delivery's header names.

    The stored columns hold the cells in delivered order; ``header_line``
    names them. When the header is not a permutation of ``names`` the cells
    keep their positional binding (or become NULL without ``fallback_positional``).
    Adds ``header_ok``.
    """
    h = header_names(F.col("header_line"))
    ok = header_is_permutation(F.col("header_line"), names)
    bound = {}
    for target in names:
        expr = None
        for pos, stored in enumerate(names):
            cond = F.element_at(h, pos + 1) == F.lit(target)
            expr = F.when(cond, F.col(stored)) if expr is None else expr.when(cond, F.col(stored))
        positional = F.col(target) if fallback_positional else F.lit(None).cast("string")
        bound[target] = F.when(ok, expr).otherwise(positional)
    return rows.withColumns(bound).withColumn("header_ok", ok)


def standardize_quotes(rows: DataFrame, already_bound: bool = False) -> DataFrame:
    """Typed quote rows: trimmed upper ISIN, ISO date, cleaned price.

    ``rows`` are quote cells with the manifest attributes attached (cells
    still in delivered order unless ``already_bound``). Every row with a
    usable ISIN, date and price is kept, replays included.
    """
    bound = rows if already_bound else bind_by_header(rows, QUOTE_COLUMNS)
    return (
        bound.select(
            clean_code(F.col("isin")).alias("isin"),
            parse_iso_date(F.col("quote_date_dt")).alias("quote_date"),
            clean_number(F.col("asset_price_GBP_amt")).alias("price_gbp"),
            "delivery_id",
            "landed_ts",
            "is_replay",
        )
        .where(F.col("isin").isNotNull() & F.col("quote_date").isNotNull() & F.col("price_gbp").isNotNull())
    )


def dedupe_quotes(std: DataFrame) -> DataFrame:
    """One price per (isin, quote_date) from the latest-landed delivery.

    Replayed deliveries are ignored. Ties on arrival go to the greater
    delivery id, then the higher price. The aggregate combines map-side,
    so only one candidate per key and partition crosses the shuffle.
    """
    best = F.max(F.struct("landed_ts", "delivery_id", "price_gbp")).alias("best")
    return (
        std.where(~F.coalesce(F.col("is_replay"), F.lit(False)))
        .groupBy("isin", "quote_date")
        .agg(best)
        .select("isin", "quote_date", F.col("best.price_gbp").alias("price_gbp"), F.col("best.delivery_id").alias("delivery_id"))
    )


def merge_quotes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of standardized quote rows into the daily price table.

    Both sides carry ``landed_ts``; the newest delivery wins per key and the
    highest price within one delivery. The merge is commutative and
    idempotent, so replays, reruns and resumed runs converge on the same table.
    """
    cols = ["isin", "quote_date", "price_gbp", "delivery_id", "landed_ts"]
    incoming = batch.where(~F.coalesce(F.col("is_replay"), F.lit(False))).select(*cols)
    union = incoming if current is None else current.select(*cols).unionByName(incoming)
    best = F.max(F.struct("landed_ts", "delivery_id", "price_gbp")).alias("best")
    return union.groupBy("isin", "quote_date").agg(best).select(
        "isin",
        "quote_date",
        F.col("best.price_gbp").alias("price_gbp"),
        F.col("best.delivery_id").alias("delivery_id"),
        F.col("best.landed_ts").alias("landed_ts"),
    )


def bound_quote_cells(rows: DataFrame) -> DataFrame:
    """Quote rows with cells bound by header (positional when the header is unusable)."""
    return bind_by_header(rows, QUOTE_COLUMNS)


def quotes_by_header(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw quote rows bound by each delivery's header.

    Returns (accepted rows, rejected deliveries). Deliveries whose header is
    not a permutation of the declared names are rejected whole.
    """
    bound = bind_by_header(rows, QUOTE_COLUMNS, fallback_positional=False)
    accepted = (
        bound.where(F.col("header_ok"))
        .withColumn("quote_date_dt", blank_to_null(F.col("quote_date_dt")))
        .where(F.col("quote_date_dt").isNotNull())
        .select(
            "quote_date_dt",
            blank_to_null(F.col("isin")).alias("isin"),
            literal_double(F.col("asset_price_GBP_amt")).alias("asset_price_GBP_amt"),
            F.col("landing_file").alias("audit_source_nm_txt"),
            F.lit(ASSET_QUOTATIONS.system).alias("audit_source_system_nm"),
        )
    )
    rejected = (
        bound.where(~F.col("header_ok"))
        .groupBy("delivery_id", "landing_file", "header_line")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return accepted, rejected


def quarantine_drift(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quote rows into (clean, quarantined) by header and price checks."""
    header_bad = F.coalesce(F.trim(F.col("header_line")) != F.lit(DECLARED_HEADER), F.lit(True))
    price = F.col("asset_price_GBP_amt")
    t = F.regexp_replace(price, r"^\s+|\s+$", "")
    price_bad = price.isNotNull() & (t != "") & ~t.rlike(LITERAL_RE)
    reason = F.when(header_bad, F.lit("header_mismatch")).when(price_bad, F.lit("unparsable_price"))
    tagged = rows.withColumn("reason", reason)
    cells = ["delivery_id", "landing_file", *QUOTE_COLUMNS]
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*cells, "reason")
    clean = tagged.where(F.col("reason").isNull()).select(*cells)
    return clean, quarantined


QUOTE_RULES = ("date_valid", "isin_valid", "price_positive")


def quote_rule_checks(bound: DataFrame) -> dict[str, Column]:
    """Named rules over header-bound raw quote cells; NULL counts as failure."""
    isin = F.upper(trim_ws(F.col("isin")))
    return {
        "date_valid": F.coalesce(parse_iso_date(F.col("quote_date_dt")).isNotNull(), F.lit(False)),
        "isin_valid": F.coalesce(isin_check_holds(isin), F.lit(False)),
        "price_positive": F.coalesce(clean_number(F.col("asset_price_GBP_amt")) > 0, F.lit(False)),
    }


def apply_quote_expectations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (passing rows, rejected rows with ``broken_rules`` in rule order); every rule drops."""
    bound = bound_quote_cells(rows)
    checks = quote_rule_checks(bound)
    kept, rejected = apply_rules(bound, [Rule(r, checks[r], "drop") for r in QUOTE_RULES])
    return kept, rejected.select("delivery_id", *QUOTE_COLUMNS, "broken_rules")


def isin_checks(quote_rows: DataFrame, assets: DataFrame) -> DataFrame:
    """Format, check digit and master membership for every ISIN seen."""
    q = (
        bound_quote_cells(quote_rows)
        .select(clean_code(F.col("isin")).alias("isin"))
        .where(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(F.count(F.lit(1)).alias("quote_rows"))
    )
    m = assets.select(clean_code(F.col("isin")).alias("isin")).where(F.col("isin").isNotNull()).distinct()
    m = m.withColumn("in_master", F.lit(True))
    both = q.join(m, "isin", "full")
    return both.select(
        "isin",
        isin_valid_format(F.col("isin")).alias("valid_format"),
        isin_check_holds(F.col("isin")).alias("valid_check"),
        F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        F.coalesce(F.col("quote_rows"), F.lit(0)).cast("bigint").alias("quote_rows"),
    )


def orphan_quote_isins(std: DataFrame, assets: DataFrame) -> DataFrame:
    """Quote ISINs absent from every asset snapshot, with row counts and date range."""
    master = assets.select(clean_code(F.col("isin")).alias("isin")).where(F.col("isin").isNotNull()).distinct()
    return (
        std.join(master, "isin", "left_anti")
        .groupBy("isin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
        )
    )
