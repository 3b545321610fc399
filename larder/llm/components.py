"""Connected components of a link table that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Links that one task takes, once there are enough of them for every core.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of undirected links with the smallest node it can reach.

    Returns (node, component), one row for each node that has a link; self-links count as
    nodes. Each step hangs all larger neighbours of a node on its smallest one and then all
    smaller ones, which halves long chains, so the number of steps grows with the logarithm
    of the longest path. A node with very many neighbours is reduced by partial aggregation
    and joined with adaptive skew splitting. Every step is checkpointed in the shared folder.
    """
    nodes = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    edges = nodes.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = _state(edges)
    # Links are small next to what they were found in, and every task of a step leaves files behind.
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, before["links"] // LINKS_PER_TASK)
    edges = edges.coalesce(tasks)
    while True:
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(tasks).checkpoint()
        edges = (
            both.join(smallest, "u").select(F.explode(F.array(F.greatest("u", "v"), "u")).alias("u"), F.col("m").alias("v"))
            .coalesce(tasks).distinct().coalesce(tasks)
        )
        roots = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(roots, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        )
        state = _state(edges)
        if state == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        before = state


def _state(edges: DataFrame) -> Row:
    """The number of links and a checksum; a step that changes neither was the last."""
    return edges.agg(F.count("*").alias("links"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("checksum")).first()
