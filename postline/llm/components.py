"""Connected components of a graph given as an edge list, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.tables import stored


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node among it and them.

    Moves the larger neighbours, or with ``smaller`` the smaller ones and the
    node itself. Every move keeps the components as they are.
    """
    if smaller:
        sides = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    # The smallest neighbour is combined before the shuffle and joined back,
    # so a node with very many neighbours never meets them in one task.
    lowest = stored(
        sides.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")), "component-lows"
    )
    moved = sides.join(lowest, "node")
    if smaller:
        ends = F.explode(F.array("node", "other"))
        moved = moved.select("low", ends.alias("end"))
    else:
        moved = moved.filter("other > node").select("low", F.col("other").alias("end"))
    return moved.filter("end <> low").select(F.col("low").alias("a"), F.col("end").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has the columns ``a`` and ``b``; loops, copies and either
    direction are fine, and edges with a null end are ignored. Returns ``node``
    and ``component``. The result is a set of stars: no further contraction
    changes it. No edges give no rows.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "component-edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    state = None
    while True:
        edges = stored(_star(_star(edges, smaller=False), smaller=True), "component-edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
