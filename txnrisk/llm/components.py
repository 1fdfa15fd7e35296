"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import WorkingTables, saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is
    named by its smallest node.

    Each round points every node at the smallest node next to it and replaces
    the edges by edges between what their ends point at.  Nodes that are not
    pointed at drop out, so the graph shrinks by half or more each round.
    """
    working = WorkingTables()
    edges = working.saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    pointers = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = working.saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to")), "steps")
        pointers.append(steps)
        to = lambda side: steps.select(F.col("a").alias(side), F.col("to").alias(f"{side}_to"))
        # An end and the node it points at stay connected through the new edge.
        moved = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        chained = steps.join(steps.select(F.col("a").alias("to"), F.col("to").alias("next")), "to").select(F.col("to").alias("a"), F.col("next").alias("b"))
        edges = working.saved(moved.unionByName(chained).where("a <> b").distinct(), "edges")
    if not pointers:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = pointers[-1].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for steps in reversed(pointers[:-1]):
        above = result.select(F.col("node").alias("to"), "component")
        result = steps.join(above, "to", "left").select(F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
    result = saved(result, "components")
    working.remove()
    return result
