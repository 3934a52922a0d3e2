"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sinks.intermediate import settled, written


def star_step(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Links each node's neighbours (larger ones, or smaller ones and itself) to its least neighbour.

    ``edges`` has rows (a, b) with a > b.  The least neighbour is a partial
    aggregate, written before it is joined with one row per node, so that Spark can
    split a node that most edges touch.
    """
    if to_larger:
        near = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        near = edges.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = written(least.select("node", F.least("node", "least").alias("least")), "least-neighbours")
    linked = near.join(least, "node")
    if to_larger:
        linked = linked.where("other > node").select("other", "least")
    else:
        linked = linked.select("other", "least").union(least.select("node", "least"))
    return linked.toDF("a", "b").where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for all nodes with edges.

    ``edges`` has two columns of integers.  Large-star and small-star steps
    alternate until every node hangs on its component's smallest one; their number
    grows with the logarithm of the longest path.  Each round is written, so lost
    executors cost one round at most.  Nodes in no edge between two different
    nodes are left out.
    """
    a, b = edges.columns
    edges = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        edges = settled(lambda: star_step(star_step(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
