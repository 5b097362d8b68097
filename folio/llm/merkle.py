"""Merkle trees over the rows of a dataset, built and opened several levels at a time.

Rows are leaves. Within a tree, every ``fanout`` consecutive nodes form a run,
whose digests joined in order give the parent's; the last run may be shorter.
A second tree of the same kind stands on the roots of the first ones, so one
digest vouches for the whole dataset, and each row can be checked against it
with the digests beside its path alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from folio.llm.frames import stored

#: A block of a tree has up to so many nodes at its foot; all levels in it are built at once.
BLOCK_NODES = 64
#: Stands for a node's own digest among those of its run.
_OWN = "."


def digest(*values: Column) -> Column:
    """SHA-256, in hex, of values that can't run into one another: each is its UTF-8 length, a colon and itself; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, run: F.sha2(F.replace(run, F.lit(_OWN), below), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof alone, joined from the leaf up and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(_OWN), F.lit(""))


def _numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Give the rows of each tree consecutive places in the given order, however many a tree has.

    Rows are dealt out by ranges of tree and order; only the number of rows of
    each tree in each range is then summed up in order. Also returns the
    number of rows in the largest tree.
    """
    rows = stored(rows.withColumn("tie", F.monotonically_increasing_id()))
    keys = ["tree", *order, "tie"]
    at = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    parts = at.groupBy("tree", F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    within = W.partitionBy("tree").orderBy("part")
    parts = stored(
        parts.select(
            F.col("tree").alias("of"),
            "part",
            (F.sum("n").over(within.rowsBetween(W.unboundedPreceding, 0)) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(W.partitionBy("tree")).alias("size"),
        )
    )
    largest = parts.agg(F.max("size")).first()[0] or 0
    placed = at.join(parts, (F.col("tree") == F.col("of")) & (F.shiftright("at", 33) == F.col("part")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("of", "part", "shift", "at", "tie"), largest


def _block_levels(fanout: int) -> int:
    """The most levels that a block can have."""
    return max(k for k in range(1, 7) if k == 1 or fanout**k <= BLOCK_NODES)


def _parents(nodes: Column, fanout: int) -> Column:
    """Digests of the runs that consecutive nodes form."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * fanout + 1, fanout), ""), 256))


def _climb(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees from their leaves ``tree, size, place, digest``.

    Returns the blocks, from the lowest layer up, as ``tree, block, levels``
    (the digests of each level in the block, its one top node last), and the
    roots as ``tree, digest``.
    """
    height = _block_levels(fanout)
    span = fanout**height
    layers, roots = [], [nodes.where("size = 1").select("tree", "digest")]
    while largest > 1:
        blocks = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / span).alias("block"))
        blocks = blocks.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        # A small tree ends within its block.
        levels = F.size(F.filter(F.array(*[F.lit(fanout**k) for k in range(height)]), lambda nodes: nodes < F.col("size")))
        grown = F.aggregate(F.sequence(F.lit(1), levels), F.array("nodes.digest"), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fanout))))
        layer = stored(blocks.select("tree", "size", "block", grown.alias("levels")))
        layers.append(layer.drop("size"))
        top = F.element_at(F.element_at("levels", -1), 1).alias("digest")
        nodes = layer.select("tree", F.ceil(F.col("size") / span).alias("size"), F.col("block").alias("place"), top)
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // span)
    return layers, reduce(DataFrame.union, roots)


def _path(at: Column, fanout: int) -> Column:
    """For the node at a place of a block's foot, the run that its path crosses on each level, with ``.`` for its own slot."""

    def run(level, number):
        place = F.floor(at / F.pow(F.lit(fanout), number)).cast("int")
        slot = place % fanout
        return F.array_join(F.transform(F.slice(level, place - slot + 1, fanout), lambda node, k: F.when(k == slot, _OWN).otherwise(node)), "")

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), run)


def _open(nodes: DataFrame, layers: list[DataFrame], fanout: int) -> DataFrame:
    """Add to nodes with ``tree, place`` their ``proof`` up to the root of their tree."""
    span, none = fanout ** _block_levels(fanout), F.array().cast("array<string>")
    above = None
    for layer in reversed(layers):
        if above is None:
            blocks = layer.withColumn("above", none)
        else:
            blocks = layer.join(above, ["tree", "block"], "left").withColumn("above", F.coalesce("above", none))
        if layer is not layers[0]:
            foot = blocks.select("tree", "block", "levels", "above", F.explode(F.sequence(F.lit(0), F.size(F.element_at("levels", 1)) - 1)).alias("at"))
            above = stored(foot.select("tree", (F.col("block") * span + F.col("at")).alias("block"), F.concat(_path(F.col("at"), fanout), "above").alias("above")))
    if not layers:
        return nodes.withColumn("proof", none)
    found = nodes.withColumn("block", F.floor(F.col("place") / span)).join(blocks, ["tree", "block"], "left")
    proof = F.coalesce(F.concat(_path(F.col("place") % span, fanout), "above"), none)
    return found.withColumn("proof", proof).drop("block", "levels", "above")


def merkle_manifest(rows: DataFrame, leaf: Column, tree: Column, order: Column, fanout: int = 2) -> DataFrame:
    """Build a tree for each value of ``tree`` and one above them, and open both for every row.

    ``leaf`` is a row's digest in hex (:func:`digest`), ``order`` its place among
    the rows of its tree. Trees stand in the upper tree by their value as text,
    null first, UTF-8 bytewise. A tree of one row has that row's digest as root.

    Returns for each row ``row`` (all of its columns, whatever their names),
    ``leaf, subroot, root`` and ``proof``, for each level from the leaf to the
    root the run of digests that the node lies in (see :func:`fold` and
    :func:`siblings`). Rows of a tree with equal or null ``order`` stand by
    leaf digest, nulls first; repeated rows are leaves of their own. An empty
    table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves, largest = _numbered(rows.select(F.struct("*").alias("row"), name.alias("tree"), order.alias("rank"), leaf.alias("digest")), ["rank", "digest"])
    leaves = stored(leaves)
    layers, roots = _climb(leaves.select("tree", "size", "place", "digest"), largest, fanout)

    upper, largest = _numbered(roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("rank")), ["rank"])
    upper = stored(upper)
    upper_layers, top = _climb(upper.select("tree", "size", "place", "digest"), largest, fanout)
    root = (top.first() or {"digest": None})["digest"]
    roots = stored(_open(upper, upper_layers, fanout).select(F.col("rank").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("upper")))

    opened = _open(leaves, layers, fanout).join(roots, "tree")
    return opened.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), F.concat("proof", "upper").alias("proof"))
