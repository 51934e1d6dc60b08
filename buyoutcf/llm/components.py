"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyoutcf.llm.common import stored


def _to_the_end(step: DataFrame) -> DataFrame:
    """Replacements (node, to) followed until they end; each pass doubles the distance."""
    while True:
        moves = step.where("node != to")
        further = moves.select(F.col("node").alias("to"), F.col("to").alias("further"))
        if further.join(moves.select("to"), "to", "left_semi").isEmpty():
            return step
        step = stored(step.join(further, "to", "left").select("node", F.coalesce("further", "to").alias("to")))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the links (a, b).

    In each round every node is replaced by its smallest neighbour, that one by
    its own, and so on to a node without smaller neighbours. At most half of the
    nodes are left after two rounds, however long the chains of links are, and
    links whose ends meet go. The replacements, followed in order, lead from a
    node to its component.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while not links.isEmpty():
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = _to_the_end(stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("to"))))
        steps.append(step)
        moved = links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        moved = moved.join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x != y")
        links = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), "to")
        found = found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(found)
