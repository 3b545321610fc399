"""Model jobs: build each dimension and the sales fact from the sources, and derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import config as C
from larder.jobs.pipeline import build_delivery_warehouse, build_sales_warehouse, open_warehouse, stage_sources
from larder.jobs.model_sql import MODEL_TABLES_SQL
from larder.operators.merge import latest_per_key
from larder.plans import model, staging
from larder.plans.model import open_versions
from larder.sources.tables import SourceFolder, read_source
from larder.warehouse.store import Warehouse


def _warehouse(spark: SparkSession, source_dir: str, sources: list[str]) -> Warehouse:
    wh = open_warehouse(spark)
    stage_sources(wh, SourceFolder(spark, source_dir), sources)
    return wh


# ------------------------------------------------------------------ natural-key views

def users_view(wh: Warehouse) -> DataFrame:
    return wh.read("dds", "dm_users").select("id", "user_id", "user_name", "user_login")


def restaurants_view(wh: Warehouse) -> DataFrame:
    return wh.read("dds", "dm_restaurants")


def products_view(wh: Warehouse) -> DataFrame:
    restaurants = wh.read("dds", "dm_restaurants").select(
        F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key")
    )
    return wh.read("dds", "dm_products").join(restaurants, "restaurant_id", "left").select(
        "id", "product_id", "active_from", "product_name", "product_price", "restaurant_key", "active_to"
    )


def orders_view(wh: Warehouse) -> DataFrame:
    users = wh.read("dds", "dm_users").select(F.col("id").alias("user_id"), F.col("user_id").alias("user_key"))
    restaurants = wh.read("dds", "dm_restaurants").select(
        F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key")
    )
    times = wh.read("dds", "dm_timestamps").select(F.col("id").alias("timestamp_id"), "ts")
    return (
        wh.read("dds", "dm_orders")
        .join(users, "user_id", "left")
        .join(restaurants, "restaurant_id", "left")
        .join(times, "timestamp_id", "left")
        .select("order_key", "order_status", "user_key", "restaurant_key", "ts")
    )


def deliveries_view(wh: Warehouse) -> DataFrame:
    couriers = wh.read("dds", "dm_couriers").select(F.col("id").alias("courier_id"), F.col("origin_id").alias("courier_key"))
    orders = wh.read("dds", "dm_orders").select(F.col("id").alias("order_id"), "order_key")
    times = wh.read("dds", "dm_timestamps").select(F.col("id").alias("timestamp_id"), "ts")
    return (
        wh.read("dds", "dm_deliveries")
        .join(couriers, "courier_id", "left")
        .join(orders, "order_id", "left")
        .join(times, "timestamp_id", "left")
        .select(F.col("origin_id").alias("delivery_key"), "order_key", "courier_key", "ts", "tip_sum", "rate")
    )


def sales_view(wh: Warehouse) -> DataFrame:
    orders = wh.read("dds", "dm_orders").select(F.col("id").alias("order_id"), "order_key")
    products = wh.read("dds", "dm_products").select(F.col("id").alias("product_id"), F.col("product_id").alias("product_key"))
    return (
        wh.read("dds", "fct_product_sales")
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select("event_id", "line_pos", "order_key", "product_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant")
    )


# ------------------------------------------------------------------ dimension and fact builds

def build_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension: one row per user id, updated in place."""
    wh = _warehouse(spark, source_dir, ["user_docs"])
    model.load_dm_users(wh)
    return users_view(wh)


def build_dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The restaurant dimension, versioned on name changes."""
    wh = _warehouse(spark, source_dir, ["restaurant_docs"])
    model.load_dm_restaurants(wh)
    return restaurants_view(wh)


def build_dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: one row per distinct terminal-status second."""
    wh = _warehouse(spark, source_dir, ["order_docs"])
    model.load_dm_timestamps(wh)
    return wh.read("dds", "dm_timestamps")


def build_dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier dimension: one row per courier, updated in place."""
    wh = _warehouse(spark, source_dir, ["api_couriers"])
    model.load_dm_couriers(wh)
    return wh.read("dds", "dm_couriers")


def _products_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = _warehouse(spark, source_dir, ["restaurant_docs"])
    model.load_dm_restaurants(wh)
    model.load_dm_products(wh)
    return wh


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, re-versioned on every restaurant update."""
    return products_view(_products_warehouse(spark, source_dir))


def current_menu_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every product, including items later dropped from their menu."""
    products = products_view(_products_warehouse(spark, source_dir))
    return open_versions(products).select("product_id", "product_name", "product_price", "restaurant_key", "active_from")


def build_dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension, with user, open restaurant version and time row looked up."""
    wh = _warehouse(spark, source_dir, ["user_docs", "restaurant_docs", "order_docs"])
    model.load_dm_users(wh)
    model.load_dm_restaurants(wh)
    model.load_dm_timestamps(wh)
    model.load_dm_orders(wh)
    return orders_view(wh)


def build_dim_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery dimension, with courier, order and time row looked up."""
    wh = _warehouse(spark, source_dir, ["user_docs", "restaurant_docs", "order_docs", "api_couriers", "api_deliveries"])
    model.load_dm_users(wh)
    model.load_dm_restaurants(wh)
    model.load_dm_timestamps(wh)
    model.load_dm_couriers(wh)
    model.load_dm_orders(wh)
    model.load_dm_deliveries(wh)
    return deliveries_view(wh)


def build_fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product sales fact: one row per payment line of a bonus transaction."""
    return sales_view(build_sales_warehouse(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales total and line count per order that has fact lines."""
    sales = sales_view(build_sales_warehouse(spark, source_dir))
    return sales.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_sum").cast(C.MONEY_SUM).alias("total_sum")
    )


def courier_monthly_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery rating per courier and month, with delivery and distinct order counts."""
    from larder.plans.marts import mean_rating

    wh = build_delivery_warehouse(spark, source_dir)
    deliveries = deliveries_view(wh)
    groups = deliveries.groupBy(
        "courier_key", F.year("ts").cast("smallint").alias("year"), F.month("ts").cast("smallint").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("order_key").alias("orders"),
        F.sum("rate").cast("long").alias("rate_sum"),
        F.count("rate").alias("rate_count"),
    )
    return groups.select(
        "courier_key", "year", "month", "deliveries", "orders", "rate_sum", mean_rating("rate_sum", "rate_count").alias("rate_avg")
    )


# ------------------------------------------------------------------ typed records (no warehouse)

def latest_user_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every user document over the whole feed."""
    return latest_per_key(read_source(spark, source_dir, "user_docs"), ["_id"], ["update_ts"])


def typed_delivery_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery's latest API record as typed columns (seconds, decimals, small ints)."""
    records = latest_per_key(read_source(spark, source_dir, "api_deliveries"), ["delivery_id"], ["api_offset"])
    landed = staging.delivery_envelope(records).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    typed = model.typed_deliveries(landed)
    return typed.select(
        F.col("delivery_key").alias("delivery_id"),
        F.col("order_key").alias("order_id"),
        F.col("courier_key").alias("courier_id"),
        F.col("ts").alias("order_ts"),
        "tip_sum",
        "rate",
    )


def typed_order_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's staged document (latest after the start) as typed columns."""
    docs = read_source(spark, source_dir, "order_docs").where(F.col("update_ts") > F.lit(C.START_TS))
    landed = staging.land_documents(latest_per_key(docs, ["_id"], ["update_ts"]))
    typed = model.typed_orders(landed)
    return typed.select(
        "order_key",
        "order_status",
        "order_date",
        "restaurant_key",
        "user_key",
        F.col("item_count").cast("int").alias("item_count"),
    )


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per status change of each order's latest document."""
    latest = latest_per_key(
        read_source(spark, source_dir, "order_docs").select("_id", "update_ts", "statuses"), ["_id"], ["update_ts"]
    )
    history = latest.select(F.col("_id").alias("order_key"), F.posexplode("statuses").alias("pos", "s"))
    return history.select("order_key", F.col("pos").cast("int").alias("pos"), F.col("s.status").alias("status"), F.col("s.dttm").alias("dttm"))


def bonus_payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payment lines of every bonus transaction; events that are no valid JSON are quarantined."""
    wh = open_warehouse(spark)
    parsed = model.payment_events(read_source(spark, source_dir, "bonus_outbox"))
    rejected = parsed.where("not p.valid_json")
    wh.quarantine(
        "bonus_payment_lines",
        rejected.select(F.col("event_id").alias("record_key"), F.array(F.lit("invalid_json")).alias("reasons"), F.col("event_value").alias("payload")),
    )
    return model.valid_payment_lines(parsed)


def courier_ids_across_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate ids of couriers upserted in two offset batches; ids given once never change.

    Ids given in a later batch are all greater than earlier ones, so the batch where a
    courier first appeared follows from its id and the largest id after batch 1.
    """
    from larder.operators.merge import max_value, upsert

    couriers = read_source(spark, source_dir, "api_couriers")
    bounds = couriers.agg(F.min("api_offset"), F.max("api_offset")).first()
    middle = ((bounds[0] or 0) + (bounds[1] or 0)) // 2
    wh = open_warehouse(spark)
    last_first_batch_id = 0
    for batch_no, batch in ((1, couriers.where(F.col("api_offset") <= middle)), (2, couriers.where(F.col("api_offset") > middle))):
        rows = latest_per_key(batch, ["_id"], ["api_offset"]).select(F.col("_id").alias("origin_id"), "name")
        wh.replace("dds", "dm_couriers", upsert(wh.read("dds", "dm_couriers"), rows, ["origin_id"], id_col="id"))
        if batch_no == 1:
            last_first_batch_id = max_value(wh.read("dds", "dm_couriers"), "id")
    first = F.when(F.col("id") <= F.lit(last_first_batch_id), F.lit(1)).otherwise(F.lit(2))
    return wh.read("dds", "dm_couriers").select("origin_id", "name", first.alias("first_batch"), "id")


# ------------------------------------------------------------------ reference SQL (DuckDB)

BUILD_FACT_PRODUCT_SALES_SQL = MODEL_TABLES_SQL + "SELECT * FROM fact"
BUILD_DIM_ORDERS_SQL = MODEL_TABLES_SQL + "SELECT order_key, order_status, user_key, restaurant_key, ts FROM dim_orders"
BUILD_DIM_DELIVERIES_SQL = MODEL_TABLES_SQL + "SELECT * FROM dim_deliveries"
CURRENT_MENU_PRODUCTS_SQL = MODEL_TABLES_SQL + """
SELECT product_id, product_name, product_price, restaurant_key, active_from FROM dim_products
WHERE active_to = TIMESTAMP '2099-12-31 00:00:00'
"""
ORDER_TOTALS_SQL = MODEL_TABLES_SQL + """
SELECT order_key, line_count, CAST(total AS DECIMAL(24, 2)) AS total_sum FROM order_totals
"""
COURIER_MONTHLY_RATING_SQL = MODEL_TABLES_SQL + """
SELECT courier_key, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
       count(*) AS deliveries, count(DISTINCT order_key) AS orders, CAST(sum(rate) AS BIGINT) AS rate_sum,
       CAST(round(CAST(sum(rate) AS DECIMAL(38, 10)) / count(*), 2) AS DECIMAL(3, 2)) AS rate_avg
FROM dim_deliveries GROUP BY ALL
"""
LATEST_USER_DOCUMENT_SQL = """
SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
"""
TYPED_DELIVERY_RECORDS_SQL = """
SELECT delivery_id, order_id, courier_id, date_trunc('second', order_ts) AS order_ts,
       CAST(tip_sum AS DECIMAL(14, 2)) AS tip_sum, CAST(rate AS SMALLINT) AS rate
FROM api_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY api_offset DESC) = 1
"""
ORDER_STATUS_HISTORY_SQL = """
SELECT _id AS order_key, CAST(i AS INTEGER) AS pos, statuses[i + 1].status AS status, statuses[i + 1].dttm AS dttm
FROM (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1) d,
     range(len(coalesce(d.statuses, []))) AS t(i)
"""
BONUS_PAYMENT_LINES_SQL = MODEL_TABLES_SQL + """
SELECT event_id, line_pos, event_ts, order_id, product_id, quantity, price, bonus_payment, bonus_grant
FROM accepted_lines
"""

# Business columns of the dimensions (every column but the surrogate id).
DIM_USERS_SQL = MODEL_TABLES_SQL + "SELECT user_id, user_name, user_login FROM dim_users"
DIM_RESTAURANTS_SQL = MODEL_TABLES_SQL + "SELECT restaurant_id, restaurant_name, active_from, active_to FROM dim_restaurants"
DIM_TIMESTAMPS_SQL = MODEL_TABLES_SQL + """
SELECT ts, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month, CAST(day(ts) AS SMALLINT) AS day,
       strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM dim_timestamps
"""
DIM_COURIERS_SQL = MODEL_TABLES_SQL + "SELECT origin_id, name FROM dim_couriers"
DIM_PRODUCTS_SQL = MODEL_TABLES_SQL + """
SELECT product_id, active_from, product_name, product_price, restaurant_key, active_to FROM dim_products
"""
TYPED_ORDER_RECORDS_SQL = """
SELECT _id AS order_key, final_status AS order_status, date_trunc('second', date) AS order_date,
       restaurant.id AS restaurant_key, "user".id AS user_key, CAST(len(order_items) AS INTEGER) AS item_count
FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
"""
