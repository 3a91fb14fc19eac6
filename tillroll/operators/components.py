"""Connected components of a graph held as an edge table.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones. Trees flatten to
stars in a number of rounds that grows with the logarithm of the longest path.
Each round is written to shared storage, so a lost executor repeats one round
at most, and no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One round over (a, b) edges with a > b; hub nodes only ever meet as joined rows."""
    if larger:
        links = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = edges
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = links.join(least, links["a"] == least["node"])
    if larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select(F.col("node"), "low"))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    Direction, repeats, loops and edges with a null end don't matter. A node
    that is missing from the result is alone. No edges give no rows.
    """
    x, y = F.col(left), F.col(right)
    now = materialize(
        edges.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "components")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = mark
        now = materialize(_star(_star(now, larger=True), larger=False), "components")
