"""Text cleaning expressions.

All helpers return JVM-side Column expressions so they stay inside
whole-stage codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the class \s covers every Unicode white-space
# character, including the non-breaking space some providers append.
_UWS = r"(?U)\s"
# The same characters as a literal set, for trimming without a regex:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def quote_ident(name: str) -> str:
    """Backtick-quote a column name, doubling embedded backticks.

    Column names such as ``Switch No.`` or ``Strike price / Cost basis``
    are only safe in SQL text and in ``F.col`` when quoted.
    """
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """Column reference that tolerates spaces, dots and slashes in the name."""
    return F.col(quote_ident(name))


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Trim and collapse every run of Unicode white space to one space; most texts need neither."""
    uneven = c.rlike("[^ -~]") | c.contains("  ") | c.startswith(" ") | c.endswith(" ")
    return F.when(uneven, trim_ws(F.regexp_replace(c, rf"{_UWS}+", " "))).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column) -> Column:
    """Collapse white space, keep case, and turn empty text into NULL."""
    return blank_to_null(collapse_ws(c))


def norm_name(c: Column) -> Column:
    """Matching key for free-text names: lower case, white space collapsed and trimmed."""
    return F.lower(collapse_ws(c))


def clean_code(c: Column) -> Column:
    """Codes such as ISINs: trimmed and upper-cased; empty becomes NULL."""
    return blank_to_null(F.upper(trim_ws(c)))
