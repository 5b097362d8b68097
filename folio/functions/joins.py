"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (``<=>``), keeping one copy of each key.

    Account keys may hold a NULL customer id; a plain ``=`` join would drop
    those rows. Spark plans ``<=>`` keys as ordinary hash/sort-merge join
    keys, so this costs nothing over a normal equi-join.
    """
    tmp = {k: f"__rk_{k}" for k in keys}
    r = right.select(*[F.col(k).alias(tmp[k]) for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[tmp[k]]) for k in keys]
    j = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return j
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        j = j.select(*[F.coalesce(left[k], F.col(tmp[k])).alias(k) for k in keys], *[c for c in j.columns if c not in keys and c not in tmp.values()])
        return j
    return j.drop(*tmp.values())
