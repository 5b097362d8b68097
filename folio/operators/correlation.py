"""Pairwise return correlation between ISINs over their common dates.

Pearson correlation over common dates needs, per pair, the sums n, Σa, Σb,
Σa², Σb², Σab restricted to dates where both have a return. Those are inner
products of masked return vectors. ISINs are dealt out to tiles of about a
thousand, and each two tiles meet in one group, where numpy multiplies their
return matrices, some hundred dates at a time. So the memory of a task is
bounded however many ISINs there are, and only finished pairs leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.plans.catalog import materialize
from folio.session import ship_package

#: ISINs that a tile has, about.
TILE_ISINS = 1000
#: Dates whose returns are multiplied at once.
_DATES = 500


def _matrix(days: np.ndarray, rets: np.ndarray, row: np.ndarray, rows: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns of ``_DATES`` days from the first on, one row for each ISIN, and where there are any."""
    here = (days >= first) & (days < first + _DATES)
    x, m = np.zeros((rows, _DATES)), np.zeros((rows, _DATES))
    x[row[here], days[here] - first] = np.nan_to_num(rets[here])
    m[row[here], days[here] - first] = 1.0
    return x, m


def _correlate(low: int, high: int, tiles: pa.Table, min_common: int) -> pa.Table:
    """All pairs of ISINs from two tiles, or within one."""
    tiles = tiles.sort_by("isin").combine_chunks()
    isins, tile = tiles.column("isin"), tiles.column("tile").to_numpy()
    sizes = tiles.column("days").combine_chunks().value_lengths().to_numpy()
    days = tiles.column("days").combine_chunks().flatten().to_numpy()
    rets = tiles.column("rets").combine_chunks().flatten().to_numpy()
    members = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    sides = []
    for side in members:
        number = np.full(len(tile), -1, np.int32)
        number[side] = np.arange(len(side))
        row = np.repeat(number, sizes)
        sides.append((days[row >= 0], rets[row >= 0], row[row >= 0], len(side)))
    n, sa, sb, saa, sbb, sab = np.zeros((6, len(members[0]), len(members[1])))
    for first in np.unique(days // _DATES) * _DATES:
        (x, mx), (y, my) = (_matrix(*side, first) for side in sides)
        for total, left, right in ((n, mx, my), (sa, x, my), (sb, mx, y), (saa, x * x, my), (sbb, mx, y * y), (sab, x, y)):
            total += left @ right.T
    var_a, var_b = n * saa - sa * sa, n * sbb - sb * sb
    ok = (n >= min_common) & (var_a > 1e-12 * n * saa) & (var_b > 1e-12 * n * sbb)
    if low == high:
        ok = np.triu(ok, 1)
    a, b = np.nonzero(ok)
    corr = np.clip((n * sab - sa * sb)[a, b] / np.sqrt(var_a[a, b] * var_b[a, b]), -1.0, 1.0)
    one, other = members[0][a], members[1][b]
    names = [isins.take(pa.array(pick(one, other))) for pick in (np.minimum, np.maximum)]
    return pa.table([*names, pa.array(n[a, b].astype(np.int64)), pa.array(corr)], names=["isin_a", "isin_b", "common", "corr"])


def pairwise_correlation(returns: DataFrame, min_common: int = 60, tile_isins: int = TILE_ISINS) -> DataFrame:
    """``returns``: isin, quote_date, log_ret (one row per key). Pairs isin_a < isin_b."""
    ship_package()
    known = returns.where(F.col("isin").isNotNull() & F.col("log_ret").isNotNull() & ~F.isnan("log_ret"))
    # An ISIN has at most one return a day.
    series = known.groupBy("isin").agg(F.collect_list(F.struct(F.unix_date("quote_date").alias("day"), "log_ret")).alias("s"))
    series = series.select("isin", F.col("s.day").alias("days"), F.col("s.log_ret").alias("rets"))
    series = materialize(series, "return_series")
    tiles = -(-series.count() // tile_isins) or 1
    tile = F.pmod(F.xxhash64("isin"), F.lit(tiles)).cast("int")
    met = series.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    pairs = met.groupBy(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return pairs.applyInArrow(lambda key, rows: _correlate(key[0].as_py(), key[1].as_py(), rows, min_common), "isin_a string, isin_b string, common long, corr double")
