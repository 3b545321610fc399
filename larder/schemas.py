"""Schemas of the source tables and of every warehouse table.

Every table has a declared ``StructType``; nothing is inferred. Warehouse tables that have
not been written yet read as empty DataFrames of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

from larder.config import MONEY, RANK_AMOUNT, RATING


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, SH, TS, D = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.ShortType(),
    T.TimestampNTZType(),
    T.DateType(),
)

# ---------------------------------------------------------------- sources
MENU_ITEM = _schema(("_id", S), ("name", S), ("price", T.DoubleType()))
ORDER_ITEM = _schema(("id", S), ("name", S), ("price", T.DoubleType()), ("quantity", I))
ORDER_STATUS = _schema(("status", S), ("dttm", TS))

SOURCES: dict[str, T.StructType] = {
    "bonus_ranks": _schema(
        ("id", L), ("name", S), ("bonus_percent", RANK_AMOUNT), ("min_payment_threshold", RANK_AMOUNT)
    ),
    "bonus_users": _schema(("id", L), ("order_user_id", S)),
    "bonus_outbox": _schema(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S)),
    "user_docs": _schema(("_id", S), ("name", S), ("login", S), ("update_ts", TS)),
    "restaurant_docs": _schema(
        ("_id", S), ("name", S), ("menu", T.ArrayType(MENU_ITEM)), ("update_ts", TS)
    ),
    "order_docs": _schema(
        ("_id", S),
        ("date", TS),
        ("final_status", S),
        ("restaurant", _schema(("id", S))),
        ("user", _schema(("id", S))),
        ("order_items", T.ArrayType(ORDER_ITEM)),
        ("statuses", T.ArrayType(ORDER_STATUS)),
        ("cost", T.DoubleType()),
        ("payment", T.DoubleType()),
        ("bonus_payment", T.DoubleType()),
        ("bonus_grant", T.DoubleType()),
        ("update_ts", TS),
    ),
    "api_couriers": _schema(("api_offset", L), ("_id", S), ("name", S)),
    "api_deliveries": _schema(
        ("api_offset", L),
        ("order_id", S),
        ("order_ts", TS),
        ("delivery_id", S),
        ("courier_id", S),
        ("address", S),
        ("delivery_ts", TS),
        ("rate", I),
        ("order_sum", T.DoubleType()),
        ("tip_sum", T.DoubleType()),
    ),
}

# ---------------------------------------------------------------- staging
DOCUMENT = _schema(("object_id", S), ("object_value", S), ("update_ts", TS))

STAGING: dict[str, T.StructType] = {
    "bonussystem_users": SOURCES["bonus_users"],
    "bonussystem_ranks": SOURCES["bonus_ranks"],
    "bonussystem_events": SOURCES["bonus_outbox"],
    "ordersystem_users": DOCUMENT,
    "ordersystem_restaurants": DOCUMENT,
    "ordersystem_orders": DOCUMENT,
    # Append-only logs of every landed document version, read by the model layer.
    "ordersystem_users_versions": DOCUMENT,
    "ordersystem_restaurants_versions": DOCUMENT,
    "ordersystem_orders_versions": DOCUMENT,
    # Which run and page read each record of an API listing.
    "api_listing_log": _schema(("listing", S), ("api_offset", L), ("record_id", S), ("run_no", I), ("page_no", I)),
    "deliverysystem_couriers": _schema(("object_id", S), ("object_value", S), ("updated_at", TS), ("api_offset", L)),
    "deliverysystem_deliveries": _schema(
        ("object_id", S), ("object_value", S), ("object_ts", TS), ("updated_at", TS), ("api_offset", L)
    ),
}

# ---------------------------------------------------------------- model
MODEL: dict[str, T.StructType] = {
    "dm_users": _schema(("id", L), ("user_id", S), ("user_name", S), ("user_login", S)),
    "dm_restaurants": _schema(
        ("id", L), ("restaurant_id", S), ("restaurant_name", S), ("active_from", TS), ("active_to", TS)
    ),
    "dm_timestamps": _schema(
        ("id", L), ("ts", TS), ("year", SH), ("month", SH), ("day", SH), ("time", S), ("date", D)
    ),
    "dm_couriers": _schema(("id", L), ("origin_id", S), ("name", S)),
    "dm_products": _schema(
        ("id", L),
        ("product_id", S),
        ("product_name", S),
        ("product_price", MONEY),
        ("restaurant_id", L),
        ("active_from", TS),
        ("active_to", TS),
    ),
    "dm_orders": _schema(
        ("id", L),
        ("user_id", L),
        ("restaurant_id", L),
        ("timestamp_id", L),
        ("order_key", S),
        ("order_status", S),
        ("update_ts", TS),
    ),
    "dm_deliveries": _schema(
        ("id", L),
        ("origin_id", S),
        ("timestamp_id", L),
        ("order_id", L),
        ("courier_id", L),
        ("tip_sum", MONEY),
        ("rate", SH),
        ("staged_at", TS),
    ),
    "fct_product_sales": _schema(
        ("id", L),
        ("event_id", L),
        ("line_pos", I),
        ("product_id", L),
        ("order_id", L),
        ("count", I),
        ("price", MONEY),
        ("total_sum", MONEY),
        ("bonus_payment", MONEY),
        ("bonus_grant", MONEY),
    ),
    # Retry sets: rows that missed a lookup and are tried again on every later run.
    "held_menus": _schema(("object_id", S), ("object_value", S), ("update_ts", TS)),
    "held_orders": _schema(("object_id", S), ("object_value", S), ("update_ts", TS)),
    "held_deliveries": _schema(
        ("object_id", S), ("object_value", S), ("object_ts", TS), ("updated_at", TS), ("api_offset", L)
    ),
    "held_sales_lines": _schema(
        ("event_id", L),
        ("line_pos", I),
        ("order_id", S),
        ("product_id", S),
        ("count", I),
        ("price", MONEY),
        ("bonus_payment", MONEY),
        ("bonus_grant", MONEY),
        ("reason", S),
    ),
}

# ---------------------------------------------------------------- marts
SETTLEMENT_REPORT = _schema(
    ("restaurant_id", S),
    ("restaurant_name", S),
    ("settlement_date", D),
    ("orders_count", I),
    ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY),
    ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY),
    ("restaurant_reward_sum", MONEY),
)
COURIER_PAYMENTS_REPORT = _schema(
    ("courier_origin_id", S),
    ("courier_id", L),
    ("courier_name", S),
    ("settlement_year", SH),
    ("settlement_month", SH),
    ("orders_count", I),
    ("orders_total_sum", MONEY),
    ("rate_avg", RATING),
    ("order_processing_fee", MONEY),
    ("courier_order_sum", MONEY),
    ("courier_tips_sum", MONEY),
    ("courier_reward_sum", MONEY),
)
MARTS: dict[str, T.StructType] = {
    "dm_settlement_report": SETTLEMENT_REPORT,
    "dm_courier_payments_report": COURIER_PAYMENTS_REPORT,
}

LAYERS: dict[str, dict[str, T.StructType]] = {"stg": STAGING, "dds": MODEL, "cdm": MARTS}

# Saved cursors: one row per save; the latest save per key is current.
CURSOR = _schema(
    ("workflow_key", S),
    ("last_loaded_id", L),
    ("last_loaded_ts", TS),
    ("last_loaded_offset", L),
    ("last_loaded_key", S),
    ("seq", L),
)

# Rejected rows of any load, with the names of their failed rules.
QUARANTINE = _schema(
    ("source", S),
    ("record_key", S),
    ("reasons", T.ArrayType(S)),
    ("payload", S),
    ("seq", L),
)
