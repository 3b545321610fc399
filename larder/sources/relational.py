"""The bonus system's relational tables read over JDBC in parallel id ranges.

``id`` is the cursor column and the partition column: the range from the cursor to the
current largest id is cut into ``partitions`` slices, each read by its own task, and the
``id > cursor`` predicate is sent to the database. Credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import START_ID
from larder.schemas import SOURCES

BONUS_TABLES = {"bonus_users": "users", "bonus_ranks": "ranks", "bonus_outbox": "outbox"}


def read_bonus_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    after: int = START_ID,
    partitions: int = 8,
    schema: str = "public",
) -> DataFrame:
    """Rows of bonus table ``name`` (``bonus_users``, ``bonus_ranks`` or ``bonus_outbox``)
    with ``id`` above ``after``, read in ``partitions`` parallel id ranges."""
    table = f"{schema}.{BONUS_TABLES[name]}"
    bounds = (
        spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table} WHERE id > {int(after)}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds["hi"] is None:
        return spark.createDataFrame([], SOURCES[name])
    rows = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )
    return rows.where(F.col("id") > F.lit(after)).select(*[F.col(f.name).cast(f.dataType) for f in SOURCES[name].fields])
