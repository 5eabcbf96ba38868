"""Connected components on DataFrames by alternating star contraction.

Every round hangs each vertex's neighbours under the least vertex around it,
first the larger neighbours, then the smaller ones.  Paths shrink like under
pointer jumping, so a long chain needs a few rounds rather than one per link,
and the loop runs until nothing changes.  Each round's edges are written to the
shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.session import stored


def star_edges(members: DataFrame, group: str, vertex: str) -> DataFrame:
    """Connect every member of a group to the group's least vertex.

    Gives the same connectivity as linking all pairs of the group with one
    edge per member instead of one per pair.
    """
    hubs = members.groupBy(group).agg(F.min(vertex).alias("hub"))
    return members.join(hubs, group).where(F.col(vertex) != F.col("hub")).select(
        F.col(vertex).alias("src"), F.col("hub").alias("dst")
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Move every vertex's larger neighbours under the least vertex next to it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Move every vertex and its smaller neighbours under the least of them.

    ``edges`` point from the larger vertex to the smaller one.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("least"))
    return (
        moved.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .unionByName(least.withColumnRenamed("least", "dst"))
        .distinct()
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex that has an edge; ``root`` is its component's least vertex.

    ``edges`` has ``src`` and ``dst`` and is read as undirected; self-links
    and links to NULL say nothing and are left out.
    """
    oriented = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    current = stored(oriented.distinct(), "components")
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("src").alias("vertex"), F.col("dst").alias("root"))
        mark = seen
        current = stored(_hang_smaller(_hang_larger(current)), "components")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: component is the least ``label`` in the vertex's component.

    ``vertices`` has columns ``vertex`` and ``label`` (comparable values);
    ``edges`` has ``src`` and ``dst`` vertex columns and is read as undirected.
    """
    placed = vertices.join(component_roots(edges), "vertex", "left").select(
        "vertex", "label", F.coalesce("root", "vertex").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("label").alias("component"))
    return placed.join(least, "root").select("vertex", "component")
