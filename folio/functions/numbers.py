"""Number parsing expressions for cells delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import trim_ws

# A decimal or exponent literal with an optional sign, e.g. 12, -1.5, .5, 1e3.
LITERAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Special values the CSV reader accepts for a double column.
SPECIAL_RE = r"^[+-]?(NaN|Inf|Infinity)$"
# A plain decimal number without exponent.
DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Optional sign and digits only.
INTEGER_RE = r"^[+-]?[0-9]+$"


def _ascii_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_literal(c: Column) -> Column:
    """True when the trimmed text is a decimal or exponent literal."""
    return _ascii_trim(c).rlike(LITERAL_RE)


def lenient_double(c: Column) -> Column:
    """Raw-layer typing of a double cell, as the CSV reader does it.

    The trimmed text is parsed when it is a decimal or exponent literal or
    NaN / Inf / Infinity with an optional sign; anything else is NULL and the
    row is kept.
    """
    t = _ascii_trim(c)
    special = (
        F.when(t.rlike(r"NaN$"), F.lit(float("nan")))
        .when(t.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(LITERAL_RE), t.try_cast("double"))
        .when(t.rlike(SPECIAL_RE), special)
        .otherwise(F.lit(None).cast("double"))
    )


def literal_double(c: Column) -> Column:
    """A decimal or exponent literal (trimmed) as a double; anything else, NaN and Inf included, is NULL."""
    t = _ascii_trim(c)
    return F.when(t.rlike(LITERAL_RE), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def strict_int(c: Column, trim: bool = False) -> Column:
    """Integer typing: optional sign and digits within 32-bit range, else NULL."""
    t = trim_ws(c) if trim else c
    return F.when(t.rlike(INTEGER_RE), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def strict_long(c: Column, trim: bool = False) -> Column:
    """64-bit integer typing: optional sign and digits within range, else NULL."""
    t = trim_ws(c) if trim else c
    return F.when(t.rlike(INTEGER_RE), t.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def clean_number(c: Column) -> Column:
    """Curated-layer number cleaning for statement amounts and prices.

    White space is trimmed, the pound sign and thousands commas dropped, and
    ``(x)`` read as ``-x``. Whatever is then not a plain decimal is NULL.
    Most cells are plain decimals as delivered and need one match only, which
    keeps this cheap when Catalyst evaluates it in both a filter and a
    projection.
    """
    plain = c.rlike(DECIMAL_RE.replace("$", r"\z"))
    t = F.translate(trim_ws(c), "£,", "")
    parens = F.regexp_extract(t, r"^\((.*)\)$", 1)
    signed = F.when(parens != "", F.concat(F.lit("-"), trim_ws(parens))).otherwise(t)
    digits = F.regexp_extract(signed, DECIMAL_RE.replace("^", "^(").replace("$", ")$"), 1)
    return F.when(plain, c.try_cast("double")).when(digits != "", digits.try_cast("double")).otherwise(F.lit(None).cast("double"))


def is_blank(c: Column) -> Column:
    """NULL or only white space."""
    return c.isNull() | (trim_ws(c) == "")
