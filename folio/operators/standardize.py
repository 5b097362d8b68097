"""Spec-driven type standardisation for delivered text columns.

A spec maps each source column to a kind:

* ``("text",)``            - trimmed, blank is NULL
* ``("code",)``            - trimmed, upper-cased, blank is NULL
* ``("number",)``          - cleaned number (pound sign, thousands commas, parentheses) as double
* ``("decimal", p, s)``    - cleaned number as decimal(p, s)
* ``("int",)``             - optional sign and digits, else NULL
* ``("date", f1, f2, ..)`` - the first format that parses (ordered), else NULL

Output columns are renamed to snake_case. One projection, JVM-side.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.numbers import clean_number, strict_long
from folio.functions.text import blank_to_null, clean_code, col_of, trim_ws


def snake_case(name: str) -> str:
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip())
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.strip("_").lower()


def standardize_column(c: Column, kind: tuple) -> Column:
    k = kind[0]
    if k == "text":
        return blank_to_null(trim_ws(c))
    if k == "code":
        return clean_code(c)
    if k == "number":
        return clean_number(c)
    if k == "decimal":
        return clean_number(c).cast(f"decimal({kind[1]},{kind[2]})")
    if k == "int":
        return strict_long(c, trim=True)
    if k == "date":
        t = blank_to_null(trim_ws(c))
        return F.coalesce(*[F.try_to_date(t, fmt) for fmt in kind[1:]])
    raise ValueError(f"unknown kind {kind!r}")


def standardize_types(df: DataFrame, spec: dict[str, tuple], keep: list[str] | None = None) -> DataFrame:
    """Apply ``spec`` to ``df``; columns not in the spec are dropped unless listed in ``keep``."""
    out = [standardize_column(col_of(name), kind).alias(snake_case(name)) for name, kind in spec.items()]
    return df.select(*out, *[col_of(k) for k in (keep or [])])
