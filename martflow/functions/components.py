"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import fresh_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` per node of ``edges``; a component is named by its smallest node.

    Each round points every neighbour of a node, and the node itself, at the smallest node in
    sight, first among larger neighbours and then among smaller ones. The number of edges never
    grows and the rounds grow with the logarithm of the longest chain. Every round is written to
    the shared working folder, so a lost executor costs one round at most. Edges with a NULL end
    and loops are left out.
    """
    spark = edges.sparkSession

    def keep(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Point the larger (or smaller) neighbours of each node at the smallest node beside it."""
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = pairs.join(least, "u")
        moved = moved.where("v > u") if larger else moved
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger:
            out = out.unionByName(least.select("u", F.col("m").alias("v")))
        return out.where("u != v").distinct()

    # u is always the larger end
    links = keep(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} != {b}").distinct()
    )
    seen = None
    while True:
        links = keep(star(star(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
