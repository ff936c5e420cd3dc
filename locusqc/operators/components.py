"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: whole numbers); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to
    its smallest one, then its smaller neighbours and itself. The number of steps grows with
    the logarithm of the longest chain. Each step is written to the shared folder. Edges from a
    node to itself, and edges with a null end, are ignored.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = stored(
            edges.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", "m"))
            .distinct(),
            "components",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo")).distinct()
    )
