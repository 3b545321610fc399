"""Connected components of small link tables made up for the test."""

from __future__ import annotations

import os

from larder.llm.components import connected_components
from larder.session import shared_folder


def _files(folder: str) -> int:
    return sum(name.startswith("part-") for _, _, names in os.walk(folder) for name in names)


def test_steps_on_few_links_leave_few_files(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    folder, partitions = shared_folder(spark).removeprefix("file:"), 40 * spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        had = _files(folder)
        found = {row["node"]: row["component"] for row in connected_components(links).collect()}
        left = _files(folder) - had
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {n: 1 for n in range(1, 41)} | {100: 100, 101: 100}
    assert left <= 2 * partitions  # the distinct links themselves are written by as many tasks as they came in
