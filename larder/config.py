"""Constants shared by every layer: cursor starts, interval ends, money types, workflow keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Document and time cursors start just after this instant; rows at exactly this time are never read.
START_TS = dt.datetime(2022, 1, 1, 0, 0, 0)
# Id and offset cursors start here and are exclusive.
START_ID = -1
# End of an open SCD2 interval.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)

MONEY = T.DecimalType(14, 2)
MONEY_SUM = T.DecimalType(24, 2)
RANK_AMOUNT = T.DecimalType(19, 5)
RATING = T.DecimalType(3, 2)

# Default caps of the source readers.
DOCUMENT_BATCH_CAP = 10_000
COURIER_PAGE_CAP = 5
DELIVERY_PAGE_CAP = 50
DEFAULT_PAGE_SIZE = 1_000

# Large dimensions are stored in so many buckets by the hash of their key, unless the table has others already.
TABLE_BUCKETS = 16

# Workflow keys under which each loader saves its cursor.
WF_STG_BONUS_USERS = "users_origin_to_stg_workflow"
WF_STG_BONUS_RANKS = "ranks_origin_to_stg_workflow"
WF_STG_BONUS_EVENTS = "events_origin_to_stg_workflow"
WF_STG_USER_DOCS = "ordersystem_users_origin_to_stg_workflow"
WF_STG_RESTAURANT_DOCS = "ordersystem_restaurants_origin_to_stg_workflow"
WF_STG_ORDER_DOCS = "ordersystem_orders_origin_to_stg_workflow"
WF_STG_COURIERS = "couriers_origin_to_stg_workflow"
WF_STG_DELIVERIES = "deliveries_origin_to_stg_workflow"

WF_DDS_USERS = "dds_dm_users_workflow"
WF_DDS_RESTAURANTS = "dds_dm_restaurants_workflow"
WF_DDS_TIMESTAMPS = "dds_dm_timestamps_workflow"
WF_DDS_COURIERS = "dds_dm_couriers_workflow"
WF_DDS_PRODUCTS = "dds_dm_products_workflow"
WF_DDS_ORDERS = "dds_dm_orders_workflow"
WF_DDS_DELIVERIES = "dds_dm_deliveries_workflow"
WF_DDS_SALES = "dds_dm_sales_workflow"

MODEL_WORKFLOWS = (
    WF_DDS_USERS,
    WF_DDS_RESTAURANTS,
    WF_DDS_TIMESTAMPS,
    WF_DDS_COURIERS,
    WF_DDS_PRODUCTS,
    WF_DDS_ORDERS,
    WF_DDS_DELIVERIES,
    WF_DDS_SALES,
)
STAGING_WORKFLOWS = (
    WF_STG_BONUS_USERS,
    WF_STG_BONUS_RANKS,
    WF_STG_BONUS_EVENTS,
    WF_STG_USER_DOCS,
    WF_STG_RESTAURANT_DOCS,
    WF_STG_ORDER_DOCS,
    WF_STG_COURIERS,
    WF_STG_DELIVERIES,
)

# Terminal order statuses, compared case-sensitively.
TERMINAL_STATUSES = ("CLOSED", "CANCELLED")
CLOSED = "CLOSED"
BONUS_TRANSACTION = "bonus_transaction"
