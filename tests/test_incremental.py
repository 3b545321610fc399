"""Incremental loads over two batches of made-up rows (built on the four-order fixture)."""

from __future__ import annotations

import copy
import datetime as dt
import json
from types import SimpleNamespace

import pytest

from larder import config as C
from larder.jobs.pipeline import stage_sources
from larder.operators.quality import BatchRejected
from larder.plans import model, staging
from larder.schemas import LAYERS, SOURCES
from larder.warehouse.store import Warehouse
from test_golden import golden_sources

O5 = dt.datetime(2022, 6, 3, 11, 0)
O6 = dt.datetime(2022, 6, 3, 11, 0, 0, 400000)  # closes in the same second as o5
LATER = dt.datetime(2022, 7, 1)


def _extra(spark, first: SimpleNamespace) -> SimpleNamespace:
    """Batch 2: everything of batch 1 plus new and changed rows."""

    def add(name, rows):
        return getattr(first, name).unionByName(spark.createDataFrame(rows, SOURCES[name]))

    def order(key, date):
        return (key, date, "CLOSED", ("r1",), ("u2",), [("p1", "p1", 120.0, 1)], [("CLOSED", date)], 0.0, 0.0, 0.0, 0.0, date)

    payload = {"user_id": 2, "order_id": "o6", "order_date": "2022-06-03 11:00:00",
               "product_payments": [{"product_id": "p1", "quantity": 1, "price": 120.0, "bonus_payment": 0, "bonus_grant": 0}]}
    return SimpleNamespace(
        user_docs=add("user_docs", [("u1", "User One Renamed", "user1", LATER)]),
        # Same name again, without p2: no new restaurant version, a new p1 version, p2 stays open.
        restaurant_docs=add("restaurant_docs", [("r1", "Пельменная", [("p1", "Pelmeni", 130.0)], LATER)]),
        order_docs=add("order_docs", [order("o5", O5), order("o6", O6)]),
        # A late row: a higher id whose event time is older than rows already loaded.
        bonus_outbox=add("bonus_outbox", [(200, dt.datetime(2022, 6, 3, 11, 0), "bonus_transaction", json.dumps(payload))]),
        api_couriers=add("api_couriers", [(2, "c1", "Courier One Renamed")]),
        api_deliveries=first.api_deliveries,
        bonus_users=first.bonus_users,
        bonus_ranks=first.bonus_ranks,
    )


def _first(spark) -> SimpleNamespace:
    base = golden_sources(spark)
    # The sale of o5 arrives in batch 1, before its order document.
    payload = {"user_id": 2, "order_id": "o5", "order_date": "2022-06-03 11:00:00",
               "product_payments": [{"product_id": "p1", "quantity": "2", "price": 120.0, "bonus_payment": 0, "bonus_grant": 1}]}
    extra = spark.createDataFrame([(100, O5, "bonus_transaction", json.dumps(payload))], SOURCES["bonus_outbox"])
    return SimpleNamespace(**{**vars(base), "bonus_outbox": base.bonus_outbox.unionByName(extra)})


def test_document_cursor_is_tie_safe_and_skips_the_start_instant(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    ts = dt.datetime(2022, 2, 1, 12, 0, 0, 500000)
    rows = [("a", "A", "a", ts), ("b", "B", "b", ts), ("c", "C", "c", ts), ("z", "Z", "z", C.START_TS)]
    docs = spark.createDataFrame(rows, SOURCES["user_docs"])
    runs = staging.stage_user_documents(wh, docs, cap=2)
    assert [r.rows_read for r in runs] == [2, 1, 0]
    assert runs[-1].cursor.last_loaded_ts == ts and runs[-1].cursor.last_loaded_key == "c"
    assert sorted(r.object_id for r in wh.read("stg", "ordersystem_users").collect()) == ["a", "b", "c"]


def test_edits_below_the_id_cursor_are_not_read(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    staging.stage_bonus_users(wh, spark.createDataFrame([(1, "u1"), (2, "u2")], SOURCES["bonus_users"]))
    edited = spark.createDataFrame([(1, "u1-edited"), (2, "u2")], SOURCES["bonus_users"])
    report = staging.stage_bonus_users(wh, edited)[0]
    assert report.rows_read == 0 and report.cursor.last_loaded_id == 2
    assert sorted(tuple(r) for r in wh.read("stg", "bonussystem_users").collect()) == [(1, "u1"), (2, "u2")]


def test_resume_after_a_stop_between_facts_and_cursor(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    stage_sources(wh, golden_sources(spark), ["bonus_outbox", "user_docs", "restaurant_docs", "order_docs"])
    for load in (model.load_dm_users, model.load_dm_restaurants, model.load_dm_timestamps, model.load_dm_products, model.load_dm_orders):
        load(wh)
    model.load_fct_product_sales(wh, stop_before_cursor=True)
    assert wh.cursor("dds", C.WF_DDS_SALES) is None
    restarted = Warehouse(spark, warehouse_root)
    model.load_fct_product_sales(restarted)
    facts = restarted.read("dds", "fct_product_sales")
    assert facts.count() == 5 and facts.select("event_id", "line_pos").distinct().count() == 5


def test_failing_policy_rejects_the_whole_batch(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    base = golden_sources(spark)
    # A truncated payload, made up for the test.
    broken = spark.createDataFrame([(50, O5, "bonus_transaction", '{"order_id": "o1", "product_pay')], SOURCES["bonus_outbox"])
    stage_sources(wh, SimpleNamespace(**{**vars(base), "bonus_outbox": base.bonus_outbox.unionByName(broken)}),
                  ["bonus_outbox", "user_docs", "restaurant_docs", "order_docs"])
    for load in (model.load_dm_users, model.load_dm_restaurants, model.load_dm_timestamps, model.load_dm_products, model.load_dm_orders):
        load(wh)
    with pytest.raises(BatchRejected):
        model.load_fct_product_sales(wh, on_error="fail")
    assert wh.read("dds", "fct_product_sales").count() == 0 and wh.cursor("dds", C.WF_DDS_SALES) is None
    model.load_fct_product_sales(wh)
    assert wh.read("dds", "fct_product_sales").count() == 5
    assert [r.record_key for r in wh.quarantined("fct_product_sales").collect()] == ["50"]


def test_menus_of_restaurants_not_loaded_are_held_until_they_are(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    nameless = [("r9", None, [("p9", "Soup", 3.0)], O5)]
    staging.stage_restaurant_documents(wh, spark.createDataFrame(nameless, SOURCES["restaurant_docs"]))
    for load in (model.load_dm_restaurants, model.load_dm_products):
        load(wh)
    assert wh.read("dds", "dm_products").count() == 0 and wh.read("dds", "held_menus").count() == 1
    named = nameless + [("r9", "Kitchen", [], LATER)]
    staging.stage_restaurant_documents(wh, spark.createDataFrame(named, SOURCES["restaurant_docs"]))
    for load in (model.load_dm_restaurants, model.load_dm_products):
        load(wh)
    product = wh.read("dds", "dm_products").collect()
    assert [(r.product_id, r.active_from) for r in product] == [("p9", O5)] and wh.read("dds", "held_menus").count() == 0
    assert product[0].restaurant_id == wh.read("dds", "dm_restaurants").first().id


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    schema = "user_id string, user_name string, user_login string"
    model.upsert_buckets(wh, "dm_users", spark.createDataFrame([(f"u{n}", "old", "x") for n in range(200)], schema), "user_id")
    table = wh._tables["dds", "dm_users"]
    before, ids = dict(zip(table.parts, table.paths)), {r.user_id: r.id for r in wh.read("dds", "dm_users").collect()}
    model.upsert_buckets(wh, "dm_users", spark.createDataFrame([("u7", "new", "x"), ("u7b", "new", "x")], schema), "user_id")
    table = wh._tables["dds", "dm_users"]
    changed = [part for part, path in zip(table.parts, table.paths) if before.get(part) != path]
    assert len(before) == len(table.parts) == C.TABLE_BUCKETS and 1 <= len(changed) <= 2
    rows = {r.user_id: r for r in wh.read("dds", "dm_users").collect()}
    assert len(rows) == 201 and rows["u7"].user_name == "new" and {k: r.id for k, r in rows.items() if k in ids} == ids
    assert rows["u7b"].id > max(ids.values())


def test_closed_versions_are_never_rewritten(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    closed = []
    for number in range(3):
        docs = [("r1", f"Name {n}", [], O5 + dt.timedelta(days=n)) for n in range(number + 1)]
        staging.stage_restaurant_documents(wh, spark.createDataFrame(docs, SOURCES["restaurant_docs"]))
        model.load_dm_restaurants(wh)
        table = wh._tables["dds", "dm_restaurants"]
        paths = [path for path, part in zip(table.paths, table.parts) if part == "closed"]
        assert paths[: len(closed)] == closed and table.parts.count("open") == 1
        closed = paths
    assert sorted(r.restaurant_name for r in wh.read("dds", "dm_restaurants").collect()) == ["Name 0", "Name 1", "Name 2"]


def test_a_listing_is_logged_once_over_several_loads(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    records = lambda n: spark.createDataFrame([(k, f"c{k}", "x") for k in range(n)], SOURCES["api_couriers"])
    starts = spark.createDataFrame([(0,), (1,), (1,), (4,), (5,), (9,)], "first_offset long")
    assert [staging.log_listing(wh, records(n), starts, "couriers", "_id", 2).rows_read for n in (5, 5, 10)] == [5, 0, 5]
    log = [(r.api_offset, r.run_no, r.page_no) for r in wh.read("stg", "api_listing_log").orderBy("api_offset").collect()]
    assert log == [(0, 1, 0), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 2, 0), (5, 3, 0), (6, 3, 0), (7, 3, 0), (8, 3, 0), (9, 3, 1)]


def _state(wh):
    """Which immutable directories make up every table, and the saved cursors."""
    return copy.deepcopy((wh._tables, wh._cursors))
