"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.storage import checkpointed


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every linked node; a component is its least node.

    Alternates two rewiring steps until nothing changes: each node hands its larger
    neighbours to its least one, then its smaller neighbours. The number of rounds grows
    with the logarithm of a component's diameter, and no step gathers a node's neighbours
    in one place. Self-links and rows with a null end are ignored.
    """
    edges = links.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u > v").distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = (both.join(least.withColumn("m", F.least("m", "u")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u > v").distinct())
        edges = checkpointed(edges)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct())
