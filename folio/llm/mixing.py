"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import stored

#: A source table of up to so many rows (under 200 MB) is copied to every executor; a longer one is joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Poisson means above this are drawn as a sum of equal parts, which has the same distribution.
LARGEST_MEAN = 50


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) that depends only on the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) * F.lit(2.0**-53)


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... events, as far as a double can tell them from 1."""
    last = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(state["upto"], F.element_at(state["upto"], -1) + p).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["upto"])


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Mean copies of a document for each source: ``source, n_docs, rate``.

    ``weights`` gives each source's share of the mixture, in any unit; sources
    it leaves out get none. Without it all sources weigh the same. The
    mixture has as many documents as ``docs``, on average.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in weights.items()], F.lit(0.0))
    counts = stored(counts.withColumn("weight", weight))
    total = counts.agg(F.sum("n_docs").alias("docs"), F.sum("weight").alias("weight")).first()
    share = F.try_divide(F.col("weight"), F.lit(total["weight"] or 0.0))
    return counts.select("source", "n_docs", F.coalesce(share * (total["docs"] or 0) / F.col("n_docs"), F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 1,
    source_col: str = "source",
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    Each document gets a Poisson number of copies whose mean is its source's
    rate (see :func:`repetition_rates`), found by inverting the distribution
    at a number hashed from ``seed`` and the whole row: a rerun gives the same
    mixture, and different documents with the same id, or none, are drawn
    apart. Every copy then goes to a random partition and a random place in it.

    Returns all columns of ``docs`` and ``copy_number`` (from 1; it replaces a
    column of that name). A null source is a source of its own; rows that
    are equal throughout get equally many copies; an empty table stays empty.
    """
    rates = repetition_rates(docs, source_col, weights).where("rate > 0")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    draws = rates.select("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("upto"))
    if rates.count() <= BROADCAST_SOURCES:
        draws = F.broadcast(draws)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.struct("*")).alias("key"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("upto", lambda p: p < _uniform(F.lit(seed), F.col("key"), part))),
    )
    copies = (
        rows.join(draws, F.col(f"doc.{source_col}").eqNullSafe(F.col("source")))
        .withColumn("n", drawn)
        .where("n > 0")
        .select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_number"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy_number"))
    )
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "copy_number"]
    return copies.repartition("place").sortWithinPartitions("place").select(*kept, "copy_number")
