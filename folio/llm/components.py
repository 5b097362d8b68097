"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import stored


def _followed(moves: DataFrame) -> DataFrame:
    """Each move continued by those that start where it ends, until none leads on."""
    while True:
        onward = moves.select(F.col("old").alias("at"), F.col("new").alias("beyond"))
        longer = moves.select("old", "new").join(onward, F.col("new") == F.col("at"))
        moves = stored(longer.select("old", F.col("beyond").alias("new"), (F.col("beyond") != F.col("new")).alias("longer")))
        if moves.where("longer").isEmpty():
            return moves


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node, class_id``.

    ``links`` has the columns ``a`` and ``b``. In each round every name moves
    to the least of its neighbours and itself and on along their moves to the
    end, in steps of doubled length; then links are renamed. At least half of
    the linked names go in each round. Links are never collected.
    """
    links = stored(links.where("a != b").distinct())
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("b")).select("old", F.least("old", "b").alias("new")))
        moves = _followed(moves)
        names = stored(names.join(moves, F.col("name") == F.col("old"), "left").select("node", F.coalesce("new", "name").alias("name")))
        first, second = (moves.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab")
        renamed = links.join(first, "a").join(second, "b").where("new_a != new_b")
        links = stored(renamed.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    return names.select("node", F.col("name").alias("class_id"))
