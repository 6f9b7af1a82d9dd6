"""Connected components of an edge list, as DataFrames.

Rounds alternate two steps. In the first, every node links its larger
neighbours to the smallest node it knows; in the second it does so with its
smaller neighbours. The edges turn into one star per component, centred on
its smallest node, in a number of rounds that grows with the logarithm of
the longest chain. A hub's edges are spread by Spark's skew handling, and no
task ever holds a component.

Every step is written to the shared work folder and read back: the plan and
its size estimates do not grow with the rounds, and a lost executor costs one
step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlab.plans.output import written


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (node, other): link each node and its others to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = edges.join(smallest, "node").select(F.col("other").alias("src"), F.col("low").alias("dst"))
    own = smallest.select(F.col("node").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(own).where("src != dst").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every node with an edge, but for each component's smallest
    node, beside that smallest node. ``edges`` has columns src and dst, in
    either direction; loops and repeats do not matter."""
    now = written(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "component_edges")
    state = _state(now)
    while state[0]:
        both = now.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
            now.select(F.col("dst").alias("node"), F.col("src").alias("other")))
        low = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        now = written(_link_to_smallest(larger.distinct()), "component_edges")
        before, state = state, _state(now)
        if before == state:
            break
    return now


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """(id, component): the component is the smallest id connected to the
    node. ``nodes`` has column ``node``; ``edges`` has columns ``src`` and
    ``dst`` (either direction)."""
    stars = component_stars(edges).select(F.col("src").alias("id"), F.col("dst").alias("low"))
    return nodes.select(F.col(node).alias("id")).distinct().join(stars, "id", "left").select(
        "id", F.coalesce("low", "id").alias("component"))
