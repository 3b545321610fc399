"""The paged API reader against page files served through file:// URLs.

The records are made up for the test; each page file is what the API would return for
one offset.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError

from larder.sources.paged_api import fetch_pages, typed_records

RECORDS = [{"_id": f"c{i}", "name": f"Courier {i}"} for i in range(8)]


def _serve(folder: str, page_size: int, pages: int, records=RECORDS) -> str:
    """Answer every offset below ``pages * page_size``, as the API would; later ones fail."""
    for offset in range(pages * page_size):
        with open(os.path.join(folder, f"{offset}.json"), "w", encoding="utf-8") as out:
            json.dump(records[offset : offset + page_size], out)
    return "file://" + folder + "/{offset}.json"


def test_pages_stop_at_the_first_empty_page(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = _serve(folder, page_size=3, pages=5)
    rows = fetch_pages(spark, url, after=-1, page_size=3, page_cap=5).orderBy("api_offset").collect()
    assert [r.api_offset for r in rows] == list(range(8))
    assert [r.page_no for r in rows] == [0, 0, 0, 1, 1, 1, 2, 2]
    typed = typed_records(fetch_pages(spark, url, page_size=3, page_cap=5), "_id string, name string")
    assert sorted(r._id for r in typed.collect()) == sorted(r["_id"] for r in RECORDS)


def test_page_cap_bounds_the_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = _serve(folder, page_size=3, pages=5)
    rows = fetch_pages(spark, url, after=-1, page_size=3, page_cap=2).collect()
    assert sorted(r.api_offset for r in rows) == list(range(6))


def test_an_empty_first_page_reads_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = _serve(folder, page_size=3, pages=5)
    # After offset 8 the listing is exhausted: the page at offset 9 is served empty.
    assert fetch_pages(spark, url, after=8, page_size=3, page_cap=1).count() == 0


def test_a_failed_fetch_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = _serve(folder, page_size=3, pages=2)  # pages past offset 3 are missing: the fetch errors
    with pytest.raises((Py4JJavaError, Exception)):
        fetch_pages(spark, url, after=-1, page_size=3, page_cap=4).collect()


def test_couriers_stage_from_the_http_listing(spark, warehouse_root):
    from larder.plans.staging import stage_couriers
    from larder.sources.paged_api import HttpListing
    from larder.warehouse.store import Warehouse

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = _serve(folder, page_size=3, pages=5)
    wh = Warehouse(spark, warehouse_root)
    runs = stage_couriers(wh, HttpListing(spark, url, "_id string, name string", page_size=3), page_cap=2)
    assert [r.rows_read for r in runs] == [6, 2, 0]
    assert wh.cursor("stg", "couriers_origin_to_stg_workflow").last_loaded_offset == 7
    assert wh.read("stg", "deliverysystem_couriers").count() == 8
