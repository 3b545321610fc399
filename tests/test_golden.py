"""A four-order warehouse run through all three layers to known report rows.

All rows here are made up for the test: two users, two restaurants, two couriers, four
orders (one cancelled), their bonus transactions and three deliveries.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder.jobs.pipeline import stage_sources, ALL_SOURCES
from larder.plans import marts, model
from larder.schemas import SOURCES
from larder.warehouse.store import Warehouse

D = Decimal
LOADED = dt.datetime(2022, 5, 1)
ORDERS = [
    # order, restaurant, user, date, status, lines (product, qty, price, bonus paid, bonus granted)
    ("o1", "r1", "u1", dt.datetime(2022, 6, 1, 12, 0), "CLOSED", [("p1", 2, 120.0, 0, 12), ("p2", 1, 60.5, 10, 3)]),
    ("o2", "r1", "u2", dt.datetime(2022, 6, 1, 18, 30), "CLOSED", [("p2", 2, 60.5, 0, 6)]),
    ("o3", "r2", "u1", dt.datetime(2022, 6, 2, 9, 15), "CLOSED", [("p3", 3, 1000.0, 100, 150)]),
    ("o4", "r2", "u2", dt.datetime(2022, 6, 2, 10, 0), "CANCELLED", [("p3", 1, 1000.0, 0, 0)]),
]
DELIVERIES = [("d1", "o1", "c1", 5, 20.00), ("d2", "o2", "c1", 4, 10.10), ("d3", "o3", "c2", 5, 100.00)]


def golden_sources(spark) -> SimpleNamespace:
    users = [("u1", "User One", "user1", LOADED), ("u2", "User Two", "user2", LOADED)]
    restaurants = [
        ("r1", "Пельменная", [("p1", "Pelmeni", 120.0), ("p2", "Vareniki", 60.5)], LOADED),
        ("r2", "Noodle Bar", [("p3", "Ramen", 1000.0)], LOADED),
    ]
    orders, outbox = [], []
    for n, (key, rest, user, date, status, lines) in enumerate(ORDERS, start=1):
        items = [(p, p, price, qty) for p, qty, price, _, _ in lines]
        statuses = [("OPEN", date - dt.timedelta(minutes=30)), (status, date)]
        orders.append((key, date, status, (rest,), (user,), items, statuses, 0.0, 0.0, 0.0, 0.0, date))
        payload = {
            "user_id": n,
            "order_id": key,
            "order_date": date.strftime("%Y-%m-%d %H:%M:%S"),
            "product_payments": [
                {"product_id": p, "product_name": p, "price": price, "quantity": qty, "product_cost": price * qty,
                 "bonus_payment": bp, "bonus_grant": bg}
                for p, qty, price, bp, bg in lines
            ],
        }
        outbox.append((n, date, "bonus_transaction", json.dumps(payload)))
    outbox.append((99, dt.datetime(2022, 6, 3), "user_rank", json.dumps({"user_id": 1, "rank_id": 2})))
    couriers = [(0, "c1", "Courier One"), (1, "c2", "Courier Two")]
    dates = {o[0]: o[3] for o in ORDERS}
    deliveries = [
        (i, order, dates[order] + dt.timedelta(milliseconds=250), d, courier, "addr", dates[order], rate, 0.0, tip)
        for i, (d, order, courier, rate, tip) in enumerate(DELIVERIES)
    ]
    frames = {
        "user_docs": users,
        "restaurant_docs": restaurants,
        "order_docs": orders,
        "bonus_outbox": outbox,
        "api_couriers": couriers,
        "api_deliveries": deliveries,
        "bonus_users": [(1, "u1"), (2, "u2")],
        "bonus_ranks": [(1, "Bronze", D("0"), D("0"))],
    }
    return SimpleNamespace(**{name: spark.createDataFrame(rows, SOURCES[name]) for name, rows in frames.items()})


@pytest.fixture(scope="module")
def golden(spark):
    from larder.session import new_run_folder

    wh = Warehouse(spark, new_run_folder(spark, "golden"))
    stage_sources(wh, golden_sources(spark), ALL_SOURCES)
    model.load_model(wh)
    marts.refresh_settlement_report(wh)
    marts.refresh_courier_payments_report(wh)
    return wh


def test_settlement_report_rows(golden):
    rows = {
        r["restaurant_id"]: r
        for r in golden.read("cdm", "dm_settlement_report").collect()
    }
    assert set(rows) == {"r1", "r2"}
    r1 = rows["r1"]
    assert (r1.settlement_date, r1.orders_count, r1.orders_total_sum) == (dt.date(2022, 6, 1), 2, D("421.50"))
    assert (r1.orders_bonus_payment_sum, r1.orders_bonus_granted_sum) == (D("10.00"), D("21.00"))
    # The reward uses the unrounded fee: 306.13, not 306.12.
    assert (r1.order_processing_fee, r1.restaurant_reward_sum) == (D("105.38"), D("306.13"))
    r2 = rows["r2"]
    assert (r2.settlement_date, r2.orders_count, r2.orders_total_sum) == (dt.date(2022, 6, 2), 1, D("3000.00"))
    assert (r2.order_processing_fee, r2.restaurant_reward_sum) == (D("750.00"), D("2150.00"))


def test_courier_report_rows(golden):
    rows = {r["courier_origin_id"]: r for r in golden.read("cdm", "dm_courier_payments_report").collect()}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1.settlement_year, c1.settlement_month, c1.orders_count) == (2022, 6, 2)
    # A mean of exactly 4.5 belongs to the 8% tier, where the 175 floor wins.
    assert (c1.orders_total_sum, c1.rate_avg, c1.courier_order_sum) == (D("421.50"), D("4.50"), D("175.00"))
    assert (c1.courier_tips_sum, c1.courier_reward_sum) == (D("30.10"), D("203.60"))
    assert (c2.orders_total_sum, c2.rate_avg, c2.courier_order_sum, c2.courier_reward_sum) == (
        D("3000.00"), D("5.00"), D("300.00"), D("395.00")
    )


def test_other_event_types_are_ignored(golden):
    facts = golden.read("dds", "fct_product_sales")
    assert facts.count() == 5
    assert facts.where(F.col("event_id") == 99).count() == 0


def test_second_run_changes_nothing(spark, golden):
    before = golden.read("cdm", "dm_settlement_report").collect()
    facts_before = sorted(golden.read("dds", "fct_product_sales").collect())
    stage_sources(golden, golden_sources(spark), ALL_SOURCES)
    model.load_model(golden)
    after = marts.refresh_settlement_report(golden).collect()
    assert sorted(before) == sorted(after)
    assert sorted(golden.read("dds", "fct_product_sales").collect()) == facts_before
