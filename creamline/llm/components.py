"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or smaller) neighbours of each node to its least neighbour.

    Least neighbours come from an aggregation with partial results, and the
    join that hands them out is one whose large partitions Spark can split, so
    a node with very many edges is no bottleneck.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(turned) if larger else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = around.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        # every node has an edge here, so its own link to the least comes with it
        out = linked.select(F.explode(F.array("b", "a")).alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``a``, ``b``: every node but the least of each component, with that least node.

    ``edges`` has the integer columns ``a`` and ``b``; direction, loops and
    repeated edges don't matter. Alternates between connecting larger and
    smaller neighbours to the least one until every component is a star. Each of the two
    steps reads the edges several times, so what it reads is stored: planned as one query,
    the first step would be in it once for every reading, and a driver has to hold that plan.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "edges")
    state = None
    while True:
        for larger in (True, False):
            edges = stored(_stars(edges, larger), "edges")
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges
