"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UK_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The business calendar the warehouse values holdings on.
FIRST_DAY = dt.date(2016, 1, 1)
LAST_DAY = dt.date(2025, 12, 31)


def parse_uk_date(c: Column) -> Column:
    """Statement dates: day/month/year, zero-padded or not; anything else is NULL."""
    return F.when(c.rlike(UK_DATE_RE), F.try_to_date(c, "d/M/yyyy"))


def parse_iso_date(c: Column) -> Column:
    """Quote dates: yyyy-MM-dd; anything else is NULL."""
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def week_start(c: Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", c).cast("date")


def is_weekday(c: Column) -> Column:
    """Monday to Friday (dayofweek: 1 = Sunday ... 7 = Saturday)."""
    return ~F.dayofweek(c).isin(1, 7)


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday dates strictly between two dates (start < end).

    Closed form over whole weeks plus the remainder, so no row is generated per day.
    """
    first = F.date_add(start, 1)
    days = F.datediff(end, start) - 1
    full_weeks = F.floor(days / 7)
    rem = days - full_weeks * 7
    # weekday index of the first day, Monday = 0 ... Sunday = 6
    wd = (F.dayofweek(first) + 5) % 7
    # weekdays among the remaining `rem` days starting at weekday `wd`
    rem_weekdays = F.greatest(F.least(rem, 5 - wd), F.lit(0)) + F.greatest(rem - (7 - wd), F.lit(0))
    return F.when(days <= 0, F.lit(0)).otherwise(full_weeks * 5 + rem_weekdays).cast("int")


def month_ends(spark: SparkSession, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One row per last calendar day of each month in [first, last]: ``valuation_date``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.last_day(F.lit(first)), F.last_day(F.lit(last)), F.expr("interval 1 month"))
        ).alias("m")
    ).select(F.last_day("m").alias("valuation_date"))


def business_days(spark: SparkSession, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Every Monday-to-Friday date in [first, last]: ``day``."""
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
        .where(is_weekday(F.col("day")))
    )


def uk_tax_year(c: Column) -> Column:
    """UK tax year (6 April to 5 April) named by its starting year."""
    return F.when(
        (F.month(c) > 4) | ((F.month(c) == 4) & (F.dayofmonth(c) >= 6)), F.year(c)
    ).otherwise(F.year(c) - 1)
