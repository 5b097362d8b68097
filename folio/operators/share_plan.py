"""Share-plan statements: vesting schedule, value checks and expiring allocations.

Each share-plan statement is a snapshot listing every allocation made up to
its date, so schedules read only each customer's latest statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import LAST_DAY, parse_uk_date
from folio.functions.numbers import clean_number
from folio.functions.text import trim_ws
from folio.operators.ledger import latest_share_plan_statements


def vesting_schedule(rows: DataFrame) -> DataFrame:
    latest = latest_share_plan_statements(rows)
    t = latest.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_ws(F.col("instrument")).alias("instrument"),
        F.trunc(parse_uk_date(F.col("available_from")), "month").alias("month"),
        clean_number(F.col("outstanding_quantity")).alias("q"),
    ).where(F.col("month").isNotNull() & F.col("q").isNotNull())
    return t.groupBy("customer_id", "instrument", "month").agg(
        F.sum("q").alias("units_vesting"), F.count(F.lit(1)).alias("allocations")
    )


def value_check(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    n = {c: clean_number(F.col(c)) for c in (
        "outstanding_quantity", "available_quantity", "market_price",
        "estimated_current_outstanding_value", "estimated_current_available_value",
    )}
    out_diff = n["outstanding_quantity"] * n["market_price"] - n["estimated_current_outstanding_value"]
    avail_diff = n["available_quantity"] * n["market_price"] - n["estimated_current_available_value"]
    t = rows.select(
        "delivery_id",
        F.col("allocation_date").alias("allocation_date_txt"),
        "plan",
        out_diff.alias("outstanding_diff"),
        avail_diff.alias("available_diff"),
    )
    # A check that is not evaluable (NULL difference) does not fail; either evaluable failure reports the row.
    fails = F.coalesce(F.abs("outstanding_diff") > tolerance, F.lit(False)) | F.coalesce(F.abs("available_diff") > tolerance, F.lit(False))
    return t.where(fails)


def expiring(rows: DataFrame, as_of: dt.date = LAST_DAY, horizon_days: int = 365) -> DataFrame:
    """Allocations of each customer's latest statement still outstanding and expiring within the horizon."""
    latest = latest_share_plan_statements(rows)
    t = latest.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_ws(F.col("plan")).alias("plan"),
        trim_ws(F.col("instrument")).alias("instrument"),
        parse_uk_date(F.col("allocation_date")).alias("allocation_date"),
        parse_uk_date(F.col("expiry_date")).alias("expiry_date"),
        clean_number(F.col("outstanding_quantity")).alias("outstanding_quantity"),
        clean_number(F.col("market_price")).alias("market_price"),
    )
    t = t.where(
        (F.col("outstanding_quantity") > 0)
        & (F.col("expiry_date") >= F.lit(as_of))
        & (F.col("expiry_date") <= F.date_add(F.lit(as_of), horizon_days))
    )
    return t.withColumn("days_to_expiry", F.datediff("expiry_date", F.lit(as_of))).withColumn(
        "outstanding_value", F.col("outstanding_quantity") * F.col("market_price")
    )
