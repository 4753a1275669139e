"""Connected components of a graph given as an edge DataFrame.

Groups that would form cliques (every article sharing a headline linked to
every other) are expressed as stars instead: each member links to one hub
node for the shared value, so the edge count grows linearly with the group.

Edges are kept as (node, lower), the lower end being the smaller node. Each
round first points every edge at the smallest known neighbour of its lower
end, then gathers the lower ends of each node around the smallest of them.
The number of rounds grows with the logarithm of the longest path, and the
loop ends when a round changes nothing: every component is then a star around
its smallest node. The per-node minimum is a partial aggregate and the joins
have one row per node on one side, so adaptive execution can split a hub.
Lineage is cut with `checkpoint()` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.plans.storage import shared_dir


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("_of")).agg(F.min("lower").alias("_low"))


def _point_down(edges: DataFrame) -> DataFrame:
    """Replaces each edge's lower end by that end's own smallest neighbour, where it has one."""
    joined = edges.join(_smallest(edges), F.col("lower") == F.col("_of"), "left")
    return joined.select("node", F.coalesce("_low", "lower").alias("lower")).distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Links all lower ends of a node to the smallest of them, and the node too."""
    joined = edges.join(_smallest(edges), F.col("node") == F.col("_of"))
    ends = F.explode(F.array("node", "lower")).alias("node")
    return joined.select(ends, F.col("_low").alias("lower")).filter(F.col("node") != F.col("lower")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "lower"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node; the component is its smallest node.

    `edges` has columns src and dst (undirected) of one orderable type; edges
    with a null end are ignored. `nodes` adds isolated nodes. Node order
    decides the representative, so callers can encode which nodes may
    represent a component in a prefix.
    """
    shared_dir(edges.sparkSession)
    stars = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("lower"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(stars)
    while now != before:
        stars = _gather(_point_down(stars)).checkpoint()
        before, now = now, _state(stars)
    every = stars.select("node", F.col("lower").alias("component")).unionByName(
        stars.select(F.col("lower").alias("node"), F.col("lower").alias("component"))
    )
    if nodes is not None:
        every = every.unionByName(nodes.select("node", F.col("node").alias("component")))
    else:
        loops = edges.filter(F.col("src") == F.col("dst"))
        every = every.unionByName(loops.select(F.col("src").alias("node"), F.col("src").alias("component")))
    return every.groupBy("node").agg(F.min("component").alias("component"))
