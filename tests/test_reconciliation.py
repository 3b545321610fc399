"""Comparisons between systems and between reports. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from larder.jobs import reconciliation
from larder.plans import model

DAY = dt.datetime(2023, 5, 1)


def _line(**values) -> dict:
    return {"product_id": "p", "quantity": 2, "price": 10, "bonus_payment": 1, "bonus_grant": 0.5} | values


def _outbox(spark, events: list[tuple[str, object]]):
    rows = [(n, DAY + dt.timedelta(hours=n), kind, value if isinstance(value, str) else json.dumps(value)) for n, (kind, value) in enumerate(events, 1)]
    return spark.createDataFrame(rows, "id long, event_ts timestamp_ntz, event_type string, event_value string")


def test_lines_without_order_or_readable_quantity_are_kept(spark):
    events = _outbox(spark, [
        ("bonus_transaction", {"product_payments": [_line(), _line(quantity="many")]}),
        ("bonus_transaction", '{"order_id": "o", "product_payments": [{'),
        ("BONUS_TRANSACTION", {"order_id": "o", "product_payments": [_line()]}),
    ])
    rows = model.valid_payment_lines(model.payment_events(events)).orderBy("line_pos").collect()
    assert [(r.event_id, r.line_pos, r.order_id, r.quantity) for r in rows] == [(1, 0, None, 2), (1, 1, None, None)]


def test_disagreeing_orders_and_account_statement(spark, warehouse_root):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{warehouse_root}/{name}.parquet")

    put("order_docs", [("same", DAY, "CLOSED", 20.0), ("twice", DAY, "CLOSED", 20.0), ("open", DAY, "OPEN", 5.0), ("bare", DAY, "CLOSED", None)],
        "_id string, update_ts timestamp_ntz, final_status string, cost double")
    put("api_deliveries", [(0, "same", "d0", 9.0), (1, "same", "d0", 20.0), (2, "twice", "d1", 20.0), (3, None, "d2", 1.0), (4, "unknown", "d3", 7.0)],
        "api_offset long, order_id string, delivery_id string, order_sum double")
    paid = lambda order: ("bonus_transaction", {"user_id": 1, "order_id": order, "product_payments": [_line()]})
    _outbox(spark, [
        paid("same"), paid("twice"), paid("twice"), ("user_rank", {"user_id": 1, "rank_id": 7}), ("user_rank", {"user_id": 1, "rank_id": None}),
        ("user_balance", {"user_id": 1, "balance": 3.25}), ("user_balance", "{"),
    ]).write.parquet(f"{warehouse_root}/bonus_outbox.parquet")
    put("bonus_users", [(1, "a"), (2, "b")], "id long, order_user_id string")
    put("bonus_ranks", [(7, "gold")], "id long, name string")

    found = {r.order_key: r.problems for r in reconciliation.order_amount_reconciliation(spark, warehouse_root).collect()}
    assert found == {
        "twice": ["sales_amount_differs"],
        "bare": ["no_delivery_amount", "no_document_amount", "no_sales_amount"],
        "unknown": ["no_document_amount", "no_sales_amount"],
    }
    accounts = {r.id: tuple(r)[2:] for r in reconciliation.bonus_account_statement(spark, warehouse_root).collect()}
    assert accounts == {1: (7, "gold", Decimal("3.25"), 2, Decimal(2), Decimal(1)), 2: (None, None, None, 0, Decimal(0), Decimal(0))}
