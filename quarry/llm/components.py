"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``edges(a, b)``; the component is its least id.

    Each round sends every node to the least of itself and its neighbours and
    keeps the edges between different targets, which at least halves the nodes
    that are left. The rounds' maps are then applied in turn. Minima are formed
    before any shuffle, so a hub with very many neighbours costs no more.
    """
    steps = []
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("to")))
        steps.append(step)
        ends = lambda c: step.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}"))
        moved = edges.join(ends("a"), "a").join(ends("b"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        # a node sent to one that moves on itself stays connected with it
        chains = step.select(F.col("to").alias("a")).join(ends("a"), "a").select("a", F.col("to_a").alias("b"))
        edges = materialize(moved.union(chains).where("a <> b").distinct())
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    result = steps[0].select("id", F.col("to").alias("component"))
    for step in steps[1:]:
        onward = step.select(F.col("id").alias("component"), "to")
        result = result.join(onward, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return result


def merge_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found`` so far, after more ``links(a, b)`` between any nodes.

    Only the components that the links join take part again.
    """
    if links.isEmpty():
        return found
    root = lambda c: found.select(F.col("id").alias(c), F.col("component").alias(f"root_{c}"))
    roots = links.join(root("a"), "a", "left").join(root("b"), "b", "left")
    more = components(materialize(roots.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).distinct()))
    onward = more.select(F.col("id").alias("component"), F.col("component").alias("to"))
    moved = found.join(onward, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return materialize(moved.unionByName(more.join(found, "id", "left_anti")))
