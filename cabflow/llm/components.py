"""Connected components of a distributed graph: union-find by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Each round hangs a node's larger neighbours on its smallest one, then
    its smaller ones, which is a union followed by path shortening; links
    become stars in a number of rounds that grows with the logarithm of the
    longest path.  Minima are pre-aggregated before their shuffle, no
    neighbour list is ever gathered, and every round is written to shared
    storage.  Nulls, self links and repeated links are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (_with_lowest(both).where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "lowest").alias("root")))
        smaller = _with_lowest(larger)
        edges = written(
            smaller.select("node", F.col("lowest").alias("root"))
            .unionByName(smaller.where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root")))
            .distinct(), "links")
        before, seen = seen, _fingerprint(edges)
        if seen == before:
            break
    roots = edges.select(F.col("root").alias("node")).distinct()
    return edges.unionByName(roots.withColumn("root", F.col("node"))).withColumnRenamed("root", "component")


def _with_lowest(edges: DataFrame) -> DataFrame:
    return edges.join(edges.groupBy("node").agg(F.min("root").alias("lowest")), "node")


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
