"""Global row positions in a total order, computed in parallel.

A ``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned and sorted on the order, checkpointed to the shared folder (so the
sampled range boundaries and the row order stay fixed if a task is retried), counted per
partition, and each row's position is its partition's offset plus its place inside the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id() keeps the partition index above bit 33


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column: the row's position when sorted by ``order``.

    ``order`` must be a total order (a unique key) for positions to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = sorted(
        (row["p"], row["n"]) for row in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p, count in counts:
        offsets += [F.lit(p), F.lit(running)]
        running += count
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    start = F.element_at(F.create_map(*offsets), part)
    inside = F.col("_mid") - F.shiftleft(part, _INDEX_BITS)
    return tagged.withColumn(name, (start + inside).cast("long")).drop("_mid")
