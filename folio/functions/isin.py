"""ISIN format and check-digit expressions (ISO 6166)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISIN_FORMAT_RE = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]$"


def isin_valid_format(c: Column) -> Column:
    """Two letters, nine letters or digits, one digit."""
    return F.coalesce(c.rlike(ISIN_FORMAT_RE), F.lit(False))


def _digits_from_right(c: Column) -> Column:
    # Letters become 10..35 (A=10), digits stay; all digits, the last one first.
    chars = F.split(c, "")
    numbers = F.transform(chars, lambda ch: F.when(ch >= "A", (F.ascii(ch) - 55).cast("string")).otherwise(ch))
    return F.split(F.reverse(F.array_join(numbers, "")), "")


def isin_check_holds(c: Column) -> Column:
    """Luhn check over the letter-expanded ISIN, counted from the right.

    Valid only for values already in the right format; returns False otherwise.
    The digits are an argument of the sum, not part of its steps, so they are
    made once for each value.
    """

    def add(total: Column, digit: Column) -> Column:
        return total + digit

    def weigh(digit: Column, place: Column) -> Column:
        d = digit.try_cast("int")
        return F.when(place % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    luhn = F.aggregate(F.transform(_digits_from_right(c), weigh), F.lit(0), add)
    return isin_valid_format(c) & F.coalesce(luhn % 10 == 0, F.lit(False))
