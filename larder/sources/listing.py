"""Paged listings of the delivery-service API.

The API returns records in listing order, a page at a time from an offset. A reader starts
after the saved offset, takes up to ``page_cap`` consecutive pages and stops at the first
empty page; a short page is kept. ``TableListing`` serves the listing from a table that
carries each record's ``api_offset`` (an export of the API, or a replica); the live API is
read by :mod:`larder.sources.paged_api`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import DEFAULT_PAGE_SIZE, START_ID
from larder.operators.positions import with_positions


class TableListing:
    """An API listing held in a table; pages are runs of ``page_size`` rows in offset order."""

    def __init__(self, records: DataFrame, page_size: int = DEFAULT_PAGE_SIZE, offset_col: str = "api_offset"):
        if page_size <= 0:
            raise ValueError("page_size must be positive")
        self.records = records
        self.page_size = page_size
        self.offset_col = offset_col

    def pages(self, after: int, page_cap: int) -> DataFrame:
        """Records of up to ``page_cap`` pages after offset ``after``, with a 0-based ``page_no``.

        The cap bounds the read to ``page_cap * page_size`` rows, taken as a top-k on the
        offset; page numbers are positions within that bounded set.
        """
        limit = page_cap * self.page_size
        head = self.records.where(F.col(self.offset_col) > F.lit(after)).orderBy(self.offset_col).limit(limit)
        position = F.row_number().over(Window.orderBy(self.offset_col)) - 1
        return head.withColumn("page_no", (position / F.lit(self.page_size)).cast("int"))

    def backlog(self, after: int, page_cap: int) -> tuple[DataFrame, DataFrame]:
        """All records after offset ``after``, and their offsets with the 0-based ``run`` that reads each when every run takes ``page_cap`` pages.

        Only the offsets are sorted, not the records.
        """
        records = self.records.where(F.col(self.offset_col) > F.lit(after))
        run = F.floor(F.col("position") / F.lit(page_cap * self.page_size))
        return records, with_positions(records.select(self.offset_col), [self.offset_col]).select(self.offset_col, run.alias("run"))


def listing_runs(records: DataFrame, starts: DataFrame, page_cap: int, offset_col: str = "api_offset") -> DataFrame:
    """Add to each record the run_no, from 1, and the page_no within it, from 0, that read it.

    ``starts`` holds in first_offset where the server begins a page; a page ends at the next
    start, and pages without records do not exist. Each run reads the next ``page_cap`` pages
    after the last offset of the run before, until one reads nothing. So runs are consecutive
    stretches of pages, and all are numbered in one pass instead of one job per run.
    """
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = records.where(F.col(offset_col) > START_ID).select(F.col(offset_col).alias("at"), F.struct("*").alias("record"))
    marks = starts.where("first_offset is not null").select(F.col("first_offset").alias("at"), F.col("first_offset").alias("start")).distinct()
    ordered = read.unionByName(marks, allowMissingColumns=True).repartitionByRange(partitions, "at").checkpoint()
    ordered = ordered.withColumn("part", F.spark_partition_id())
    # One row per partition: the last page start before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ordered.groupBy("part").agg(F.max("start").alias("last")).select("part", F.max("last").over(earlier).alias("carried"))
    inside = F.max("start").over(Window.partitionBy("part").orderBy("at"))
    paged = ordered.withColumn("start", inside).join(carried, "part").where("record is not null").select(
        "record", F.coalesce("start", "carried", F.lit(START_ID)).alias("start")
    )
    pages = with_positions(paged.select("start").distinct(), ["start"])
    return paged.join(pages, "start").select(
        "record.*", (F.floor(F.col("position") / page_cap) + 1).cast("int").alias("run_no"), (F.col("position") % page_cap).cast("int").alias("page_no")
    )
