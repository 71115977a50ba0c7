"""Connected components of an edge table, by alternating star operations.

Each round links every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to the smallest of them. Components shrink to
stars around their smallest node in a logarithmic number of rounds. A round is
a minimum per node (combined before the shuffle) and a join that adaptive
execution can split for a node with very many edges; no node's edges are
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.llm.scratch import drop_stored, stored_at


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").filter("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``component`` is the smallest node of the component. Edges with a null end
    and edges from a node to itself link nothing and are ignored; repeated
    edges change nothing.
    """
    a, b = F.col(left), F.col(right)
    table, path = stored_at(
        edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "edges")
    state = None
    while True:
        # Stars around their smallest node are the fixed point of a round.
        now = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(now) == state or not now[0]:
            return table.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                table.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = tuple(now)
        newer, newer_path = stored_at(_small_star(_large_star(table)), "edges")
        drop_stored(table, path)
        table, path = newer, newer_path
