"""The delivery-service API read page by page on the executors.

The API lists records in a fixed order and serves them by ``offset`` and ``limit``. A read
starts after the saved offset and asks for up to ``page_cap`` pages of ``page_size``
records. Each page is one input partition, fetched by its own task, so pages are fetched
in parallel. An HTTP error fails the task and the whole read: nothing is written and the
cursor stays. Reading stops at the first empty page; only the gap-free prefix of pages
before it is returned, so records listed while the read ran are never skipped. The same
format reads the listing as a stream, with its offsets in the query's checkpoint.

The endpoint is a URL template with ``{offset}`` and ``{limit}`` fields; headers (such as
credentials) come from the caller as a JSON object.
"""

from __future__ import annotations

import json
import sys
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from larder.config import DEFAULT_PAGE_SIZE, START_ID

PAGE_SCHEMA = "page_no int, api_offset long, record string"
#: A micro-batch is read by at most this many tasks, each taking several pages if there are more.
MOST_TASKS = 10_000


class _Page(InputPartition):
    """Records ``[first, end)`` of the listing."""

    def __init__(self, page_no: int, first: int, end: int):
        super().__init__(page_no)
        self.page_no, self.first, self.end = page_no, first, end


class _Api:
    """The listing's endpoint, as the reader's options describe it."""

    def __init__(self, options: dict):
        self.url = options["url"]
        self.headers = json.loads(options.get("headers", "{}"))
        self.first = int(options.get("after", START_ID)) + 1
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.page_cap = int(options.get("page_cap", 1))
        self.timeout = float(options.get("timeout", "60"))

    def request(self, offset: int, limit: int) -> list:
        request = urllib.request.Request(self.url.format(offset=offset, limit=limit), headers=self.headers)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.loads(response.read().decode("utf-8"))[:limit]

    def records(self, page: _Page) -> Iterator[tuple]:
        """Records of a page; the server may send fewer than asked, so go on after the last one."""
        offset = page.first
        while offset < page.end:
            found = self.request(offset, min(self.page_size, page.end - offset))
            if not found:
                return
            for i, record in enumerate(found):
                yield (page.page_no, offset + i, json.dumps(record, ensure_ascii=False, sort_keys=True))
            offset += len(found)

    def end(self, known: int) -> int:
        """The offset after the listing's last record, of which ``known`` records exist for sure.

        Steps that double find an offset without a record, and halving closes in on the first
        one, so the number of requests grows with the logarithm of what is new.
        """
        step = 1
        while self.request(known + step - 1, 1):
            known, step = known + step, step * 2
        low, high = known, known + step - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.request(middle, 1) else (low, middle)
        return low


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.api = _Api(options)

    def partitions(self) -> list[_Page]:
        first, size = self.api.first, self.api.page_size
        return [_Page(n, first + n * size, first + (n + 1) * size) for n in range(self.api.page_cap)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        empty = True
        for record in self.api.records(partition):
            empty = False
            yield record
        if empty:
            yield (partition.page_no, None, None)


class PagedApiStreamReader(DataSourceStreamReader):
    """The listing as a stream whose offset is the next record to read.

    Spark keeps the offsets in the query's checkpoint. A micro-batch takes everything listed
    since the last one, pages in parallel; if any page fails, the micro-batch fails and a
    restarted query reads the same records again.
    """

    def __init__(self, options: dict):
        self.api = _Api(options)
        self.known = self.api.first

    def initialOffset(self) -> dict:
        return {"next": self.api.first}

    def latestOffset(self) -> dict:
        self.known = self.api.end(self.known)
        return {"next": self.known}

    def partitions(self, start: dict, end: dict) -> list[_Page]:
        pages = -(-(end["next"] - start["next"]) // self.api.page_size)
        size = self.api.page_size * max(1, -(-pages // MOST_TASKS))
        return [_Page(n, at, min(at + size, end["next"])) for n, at in enumerate(range(start["next"], end["next"], size))]

    def read(self, partition: _Page) -> Iterator[tuple]:
        offset = partition.first - 1
        for record in self.api.records(partition):
            offset = record[1]
            yield record
        if offset + 1 < partition.end:
            raise RuntimeError(f"the listing ended at offset {offset + 1}, but had records up to {partition.end - 1}")


class PagedApiDataSource(DataSource):
    """``format("paged_api")`` for ``spark.read`` and ``spark.readStream``: a listing API read in pages by parallel tasks."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)

    def streamReader(self, schema) -> PagedApiStreamReader:
        return PagedApiStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("paged_api")`` known; it is shipped to the Python workers by value, so executors need no installed package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)


def fetch_pages(
    spark: SparkSession,
    url: str,
    after: int = START_ID,
    page_size: int = DEFAULT_PAGE_SIZE,
    page_cap: int = 1,
    headers: dict | None = None,
) -> DataFrame:
    """Records of up to ``page_cap`` pages after offset ``after``, as ``(page_no, api_offset,
    record)`` with ``record`` the JSON text of one record; pages from the first empty one on
    are dropped."""
    register(spark)
    raw = (
        spark.read.format("paged_api")
        .option("url", url)
        .option("headers", json.dumps(headers or {}))
        .option("after", str(after))
        .option("page_size", str(page_size))
        .option("page_cap", str(page_cap))
        .load()
        # Fetched once: the pages are written to the shared checkpoint folder, so finding the
        # first empty page and any retried downstream task never call the API again.
        .checkpoint(eager=True)
    )
    first_empty = raw.where(F.col("record").isNull()).agg(F.min("page_no")).first()[0]
    records = raw.where(F.col("record").isNotNull())
    if first_empty is not None:
        records = records.where(F.col("page_no") < F.lit(first_empty))
    return records


def typed_records(pages: DataFrame, schema: str, *more: str) -> DataFrame:
    """Parse fetched records into the columns of ``schema`` (a DDL string), keeping the offset and the columns ``more``."""
    parsed = F.from_json(F.col("record"), schema, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})
    return pages.select("api_offset", parsed.alias("r"), *more).select("api_offset", "r.*", *more)


class HttpListing:
    """A listing read from the live API, with the interface of ``TableListing``.

    ``schema`` is the DDL of one record (without the offset). ``headers`` carry the caller's
    credentials.
    """

    def __init__(self, spark: SparkSession, url: str, schema: str, page_size: int = DEFAULT_PAGE_SIZE,
                 headers: dict | None = None, offset_col: str = "api_offset"):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.page_size = page_size
        self.headers = headers
        self.offset_col = offset_col

    def _typed(self, fetched: DataFrame, *more) -> DataFrame:
        return typed_records(fetched, self.schema, *more).withColumnRenamed("api_offset", self.offset_col)

    def pages(self, after: int, page_cap: int) -> DataFrame:
        """Records of up to ``page_cap`` pages after offset ``after``, with a 0-based ``page_no``."""
        return self._typed(fetch_pages(self.spark, self.url, after, self.page_size, page_cap, self.headers), "page_no")

    def backlog(self, after: int, page_cap: int) -> tuple[DataFrame, DataFrame]:
        """All records after offset ``after``, and the same with the 0-based ``run`` that reads each when every run takes ``page_cap`` pages."""
        api = _Api({"url": self.url, "headers": json.dumps(self.headers or {})})
        pages = -(-(api.end(after + 1) - after - 1) // self.page_size)
        fetched = fetch_pages(self.spark, self.url, after, self.page_size, max(pages, 1), self.headers)
        runs = self._typed(fetched.withColumn("run", F.floor(F.col("page_no") / F.lit(page_cap))), "run")
        return runs.drop("run"), runs
