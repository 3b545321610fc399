"""Lloyd's clustering with vectors cut into blocks of dimensions, exact in whole numbers.

A task holds one block of dimensions of its vectors and the matching slice of the centroids.
It computes partial squared distances, which are added per vector, and the smallest sum
decides the cluster. Then every block sums its own dimensions per cluster and so renews its
own slice. All blocks of a vector lie in one partition, dealt once by row, so no round moves
vectors: only sums per cluster and block are shuffled and reach the driver, which keeps the
centroids (clusters x dimensions numbers).

A vector takes part if it has the right number of components, all finite and below
``LARGEST``; others are left out. Repeated rows, also of one vec_id, count each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS, BLOCK = 64, 16
SCALE = 1024
#: Larger components would take squared distances beyond 64 bits.
LARGEST = float(1 << 17)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """The usable vectors as (vec_id, row_, parts): components times 1,024, rounded down."""
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")).cast("long"))
    kept = vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", whole.alias("parts")).checkpoint()
    return kept.withColumn("row_", F.monotonically_increasing_id())


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select("parts", chance.alias("chance")).orderBy("chance", "parts").limit(clusters).collect()
    return np.array([row["parts"] for row in chosen], np.int64)


def cut_blocks(vectors: DataFrame, size: int = BLOCK) -> DataFrame:
    """One row per vector and block of dimensions; all blocks of a vector share a partition."""
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.expr(f"transform(sequence(0, size(parts) - 1, {size}), (at, i) -> struct(i as block, slice(parts, at + 1, {size}) as part))")
    return vectors.repartition(partitions, "row_").select("row_", "vec_id", F.inline(cuts)).checkpoint()


def assign(blocks: DataFrame, centroids: np.ndarray, size: int = BLOCK) -> DataFrame:
    """(row_, vec_id, cluster, distance): partial distances of each block, added up; the first smallest wins."""
    slices = [centroids[:, at : at + size] for at in range(0, centroids.shape[1], size)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, part = batch["block"].to_numpy(), batch["part"]
            found, at = np.zeros((batch.num_rows, len(centroids)), np.int64), part.offsets.to_numpy()
            for number in np.unique(block):
                rows, width = np.flatnonzero(block == number), slices[number].shape[1]
                values = part.values.to_numpy()[at[rows][:, None] + np.arange(width)]
                for cluster, centroid in enumerate(slices[number]):
                    found[rows, cluster] = ((values - centroid) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch["row_"], batch["vec_id"], *map(pa.array, found.T)], names=["row_", "vec_id", *names])

    names = [f"to_{cluster}" for cluster in range(len(centroids))]
    vec_id = blocks.schema["vec_id"].dataType.simpleString()
    parts = blocks.mapInArrow(partial, f"row_ long, vec_id {vec_id}, " + ", ".join(f"{name} long" for name in names))
    total = parts.groupBy("row_").agg(F.first("vec_id").alias("vec_id"), F.array(*[F.sum(name) for name in names]).alias("distances"))
    least = F.array_min("distances")
    return total.select("row_", "vec_id", (F.array_position("distances", least) - 1).cast("int").alias("cluster"), least.alias("distance"))


def renew(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """Means of the clusters, rounded down, each slice from the sums of its own blocks; empty clusters stay."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"sum_{i}") for i in range(size)]
    joined = blocks.select("row_", "block", "part").join(assigned.select("row_", "cluster"), "row_")
    renewed = centroids.copy()
    for row in joined.groupBy("cluster", "block").agg(F.count("*").alias("n"), *sums).collect():
        start = row["block"] * size
        width = min(size, centroids.shape[1] - start)
        renewed[row["cluster"], start : start + width] = [row[f"sum_{i}"] // row["n"] for i in range(width)]
    return renewed


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster (vec_id, embedding); returns vec_id, cluster, distance and centroid (the cluster's final one).

    ``distance`` is squared and in units of 1/1,024. Ties go to the cluster with the smaller
    number. An empty table gives an empty result.
    """
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("parts").alias("centroid"))
    blocks = cut_blocks(whole)
    for _ in range(rounds):
        centroids = renew(blocks, assign(blocks, centroids), centroids)
    final = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in centroid]) for centroid in centroids])
    return assign(blocks, centroids).select("vec_id", "cluster", "distance", final[F.col("cluster")].alias("centroid"))
