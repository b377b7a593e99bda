"""Connected components of an undirected graph held as DataFrames.

Alternating large-star and small-star steps. Every edge points from a larger to
a smaller vertex. A large-star step links each vertex's larger neighbours to the
least vertex of its neighbourhood, a small-star step does the same for its
smaller neighbours. Neither step adds edges or changes what is connected, and the
graph shrinks to one star around the least vertex of each component, in a number
of rounds that grows with the logarithm of a component's diameter, chains
included. Each round is checkpointed to the shared checkpoint folder, which cuts
the lineage and lets a lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import work_root


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """One step over ``(u, v)`` edges with u > v; returns edges of the same form."""
    if smaller:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = near.join(least, "u")
    if smaller:
        # the vertex itself follows its neighbours to their least
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.where("u > v").distinct()


def _print(edges: DataFrame) -> tuple:
    """Edge count and an order-free hash sum, to tell whether a round changed anything."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """``(v, component)`` for every vertex that is not the least of its component.

    ``edges`` has columns ``a`` and ``b`` (either direction); loops, repeats and
    edges with a null end have no effect.
    """
    work_root(edges.sparkSession)
    now = (
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
        .checkpoint()
    )
    seen = _print(now)
    while seen[0]:
        now = _star(_star(now, smaller=False), smaller=True).checkpoint()
        before, seen = seen, _print(now)
        if seen == before:
            break
    return now.select(F.col("u").alias("v"), F.col("v").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(v, component, size)``: component is the least vertex reachable from v.

    ``vertices`` has a column ``v``; ``edges`` has ``a`` and ``b`` (either
    direction). Vertices without edges form components of size 1.
    """
    labels = (
        vertices.select("v")
        .distinct()
        .join(component_stars(edges), "v", "left")
        .select("v", F.coalesce("component", "v").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("v", "component", "size")
