"""Named data rules with actions, and generic keyed deduplication / orphan checks.

A rule is a boolean Column that must hold for a row; a NULL result counts as
a failure. Actions:

* ``warn``  - the row is kept and reported;
* ``drop``  - the row is removed from the kept output and reported;
* ``fail``  - any failing row makes the check raise (one aggregate pass).

Everything is evaluated as JVM-side expressions in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    holds: Column
    action: str = "drop"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}")


class ExpectationFailed(Exception):
    pass


def apply_rules(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Return (kept rows, rejected rows with ``broken_rules`` in rule order).

    Rejected rows are every row that breaks at least one rule of any action;
    kept rows are those that break no ``drop`` rule. A broken ``fail`` rule
    raises :class:`ExpectationFailed`.
    """
    broken = F.filter(
        F.array(*[F.when(~F.coalesce(r.holds, F.lit(False)), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    tagged = df.withColumn("broken_rules", broken)
    fatal = [r.name for r in rules if r.action == "fail"]
    if fatal:
        hits = tagged.select(F.exists("broken_rules", lambda x: x.isin(fatal)).alias("_f")).where("_f").limit(1).count()
        if hits:
            raise ExpectationFailed(f"rules failed: {fatal}")
    dropping = [r.name for r in rules if r.action == "drop"]
    drop_hit = F.exists("broken_rules", lambda x: x.isin(dropping)) if dropping else F.lit(False)
    kept = tagged.where(~drop_hit).drop("broken_rules")
    rejected = tagged.where(F.size("broken_rules") > 0)
    return kept, rejected


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (make it total, e.g. end with a unique column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def orphans(facts: DataFrame, dim: DataFrame, on: list[str]) -> DataFrame:
    """Fact rows whose non-NULL reference is missing from the dimension."""
    present = facts
    for c in on:
        present = present.where(F.col(c).isNotNull())
    return present.join(dim.select(*on).distinct(), on, "left_anti")
