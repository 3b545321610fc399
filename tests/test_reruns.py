"""Loads that are repeated, interrupted or fed out of order. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder import config as C
from larder.functions.json import parse_bonus_transaction
from larder.plans import model, staging
from larder.schemas import SOURCES
from larder.sources.paged_api import fetch_pages
from larder.warehouse.store import Warehouse

DAY = dt.datetime(2022, 5, 1)


def _users(spark, *rows):
    return spark.createDataFrame([(key, name, key, when) for key, name, when in rows], SOURCES["user_docs"])


def test_idle_polls_in_a_row_change_nothing(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    source = _users(spark, ("u1", "One", DAY), ("u2", "Two", DAY))
    reports = [staging.stage_user_documents(wh, source, cap=10) for _ in range(4)]
    assert [sum(r.rows_read for r in run) for run in reports] == [2, 0, 0, 0]
    assert staging.current_documents(wh, "ordersystem_users").count() == 2


def test_a_load_killed_before_its_commit_can_run_again(spark, warehouse_root, monkeypatch):
    wh = Warehouse(spark, warehouse_root)
    source = _users(spark, ("u1", "One", DAY))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_commit", lambda *a, **b: (_ for _ in ()).throw(RuntimeError("killed")))
        with pytest.raises(RuntimeError, match="killed"):
            staging.stage_user_documents(wh, source, cap=10)
    again = Warehouse(spark, warehouse_root)
    staging.stage_user_documents(again, source, cap=10)
    assert again.read("stg", "ordersystem_users").count() == 1


def test_an_unfinished_commit_file_is_ignored(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.save_cursor("stg", "w", staging.Cursor(last_loaded_id=7))
    folder = warehouse_root.removeprefix("file://") + "/_commits"
    with open(f"{folder}/000000000002.json.x.draft", "w", encoding="utf-8") as out:
        out.write('{"seq": 2, "ki')
    again = Warehouse(spark, warehouse_root)
    again.save_cursor("stg", "w", staging.Cursor(last_loaded_id=8))
    assert Warehouse(spark, warehouse_root).cursor("stg", "w").last_loaded_id == 8


def test_document_versions_staged_late_reach_the_model(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    later = DAY + dt.timedelta(days=1)
    for rows in ([("u1", "New", later)], [("u1", "Old", DAY), ("u2", "Late", DAY)]):
        staging.land_document_batch(wh, staging.land_documents(_users(spark, *rows)), "ordersystem_users")
        model.load_dm_users(wh)
    assert {r.user_id: r.user_name for r in wh.read("dds", "dm_users").collect()} == {"u1": "New", "u2": "Late"}
    assert wh.cursor("dds", C.WF_DDS_USERS).last_loaded_ts == later


def test_short_server_pages_lose_no_record(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [{"_id": f"c{n}"} for n in range(9)]
    for offset in range(13):  # the server sends two records whatever was asked
        with open(os.path.join(folder, f"{offset}.json"), "w", encoding="utf-8") as out:
            json.dump(records[offset : offset + 2], out)
    rows = fetch_pages(spark, "file://" + folder + "/{offset}.json", page_size=4, page_cap=3).collect()
    assert sorted(r.api_offset for r in rows) == list(range(9))


def test_a_quoted_list_of_payments_is_no_array(spark):
    values = ['{"order_id": "o", "product_payments": "[{}]"}', '{"order_id": "o", "product_payments": [{"quantity": 1}]}', '{"order_id": "o"}']
    parsed = parse_bonus_transaction(spark.createDataFrame([(v,) for v in values], "event_value string"))
    assert [r[0] for r in parsed.select(F.col("p.is_array")).collect()] == [False, True, False]


def test_a_first_load_writes_each_document_version_once(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    later = DAY + dt.timedelta(days=1)
    source = _users(spark, ("u1", "Old", DAY), ("u1", "New", later), ("u1", "New", later), ("u2", "Only", DAY))
    assert [r.rows_read for r in staging.stage_user_documents(wh, source, cap=2)] == [2, 1, 0]
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{warehouse_root}/stg")
    assert sorted((r.object_id, r.update_ts) for r in written.collect()) == [("u1", DAY), ("u1", later), ("u2", DAY)]
    assert sorted((r.object_id, r.update_ts) for r in wh.read("stg", "ordersystem_users").collect()) == [("u1", later), ("u2", DAY)]


def test_held_documents_keep_what_loading_them_needs(spark):
    order = spark.createDataFrame([("CLOSED", DAY, "r1", "u1")], "order_status string, order_date timestamp_ntz, restaurant_key string, user_key string")
    held = order.select(F.lit("o1").alias("object_id"), model.order_fields().alias("object_value"), F.lit(DAY).alias("update_ts"))
    assert model.typed_orders(held).select(*order.columns).collect() == order.collect()
    schema = "delivery_key string, order_key string, courier_key string, ts timestamp_ntz, tip_sum decimal(14,2), rate smallint"
    delivery = spark.createDataFrame([("d1", "o1", "c1", DAY, Decimal("10.10"), 4)], schema)
    held = delivery.select(
        F.lit("d1").alias("object_id"), model.delivery_fields().alias("object_value"), *[F.lit(None).alias(c) for c in ("object_ts", "updated_at", "api_offset")]
    )
    assert model.typed_deliveries(held).select(*delivery.columns).collect() == delivery.collect()
