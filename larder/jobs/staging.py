"""Staging jobs: mirror and land each source, and inspect cursors and batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import config as C
from larder.functions.json import canonical_json
from larder.jobs.pipeline import ALL_SOURCES, open_warehouse, stage_sources
from larder.operators.positions import with_positions
from larder.plans import staging
from larder.sources.listing import TableListing
from larder.sources.tables import SourceFolder, read_source


def _staged(spark: SparkSession, source_dir: str, source: str, table: str) -> DataFrame:
    wh = open_warehouse(spark)
    stage_sources(wh, SourceFolder(spark, source_dir), [source])
    return wh.read("stg", table)


def stage_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus accounts mirrored by id after an exclusive id cursor."""
    return _staged(spark, source_dir, "bonus_users", "bonussystem_users")


def stage_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty ranks mirrored one row per run; rule-breaking ranks are quarantined."""
    return _staged(spark, source_dir, "bonus_ranks", "bonussystem_ranks")


def stage_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bonus outbox mirrored by id, every event type, payloads kept as text."""
    return _staged(spark, source_dir, "bonus_outbox", "bonussystem_events")


def stage_user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current user documents landed as canonical JSON in capped runs."""
    return _staged(spark, source_dir, "user_docs", "ordersystem_users")


def stage_restaurant_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current restaurant documents landed as canonical JSON in capped runs."""
    return _staged(spark, source_dir, "restaurant_docs", "ordersystem_restaurants")


def stage_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order documents landed as canonical JSON in capped runs."""
    return _staged(spark, source_dir, "order_docs", "ordersystem_orders")


def stage_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers landed from the paged API listing, five pages per run."""
    return _staged(spark, source_dir, "api_couriers", "deliverysystem_couriers").drop("api_offset")


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries landed from the paged API listing, fifty pages per run."""
    return _staged(spark, source_dir, "api_deliveries", "deliverysystem_deliveries").drop("api_offset")


def api_listing_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read both API listings to their end, with the pages that the server cuts, and tell which run and page read each record."""
    wh = open_warehouse(spark)
    starts = spark.read.parquet(f"{source_dir}/api_pages.parquet")
    for listing, key, cap in (("couriers", "_id", C.COURIER_PAGE_CAP), ("deliveries", "delivery_id", C.DELIVERY_PAGE_CAP)):
        records = read_source(spark, source_dir, f"api_{listing}")
        staging.log_listing(wh, records, starts.where(F.col("listing") == listing), listing, key, cap)
    return wh.read("stg", "api_listing_log")


_CURSOR_REPORT = T.StructType(
    [
        T.StructField("workflow_key", T.StringType()),
        T.StructField("last_loaded_id", T.LongType()),
        T.StructField("last_loaded_ts", T.TimestampNTZType()),
        T.StructField("last_loaded_offset", T.LongType()),
    ]
)
_ID_WORKFLOWS = (C.WF_STG_BONUS_USERS, C.WF_STG_BONUS_RANKS, C.WF_STG_BONUS_EVENTS)
_TS_WORKFLOWS = (C.WF_STG_USER_DOCS, C.WF_STG_RESTAURANT_DOCS, C.WF_STG_ORDER_DOCS)


def workflow_cursor_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging workflow's saved cursor after all eight sources are staged once from empty."""
    wh = open_warehouse(spark)
    stage_sources(wh, SourceFolder(spark, source_dir), ALL_SOURCES)
    rows = []
    for key in C.STAGING_WORKFLOWS:
        saved = wh.cursor("stg", key)
        if key in _ID_WORKFLOWS:
            rows.append((key, saved.last_loaded_id if saved else C.START_ID, None, None))
        elif key in _TS_WORKFLOWS:
            rows.append((key, None, saved.last_loaded_ts if saved else C.START_TS, None))
        else:
            rows.append((key, None, None, saved.last_loaded_offset if saved else C.START_ID))
    return spark.createDataFrame(rows, _CURSOR_REPORT)


def order_document_catch_up_runs(spark: SparkSession, source_dir: str, cap: int = C.DOCUMENT_BATCH_CAP) -> DataFrame:
    """Stage order documents in runs of at most ``cap`` until caught up; one row per run."""
    wh = open_warehouse(spark)
    reports = staging.stage_order_documents(wh, read_source(spark, source_dir, "order_docs"), cap)
    rows = [
        (
            n,
            r.rows_read,
            r.cursor.last_loaded_ts if r.cursor else None,
            r.cursor.last_loaded_key if r.cursor else None,
        )
        for n, r in enumerate(reports, start=1)
    ]
    schema = "run_no int, rows_read int, cursor_update_ts timestamp_ntz, cursor_id string"
    return spark.createDataFrame(rows, schema)


def land_with_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert deliveries in two offset batches loaded at fixed times; every written row carries
    its batch's load time, changed or not."""
    deliveries = read_source(spark, source_dir, "api_deliveries")
    bounds = deliveries.agg(F.min("api_offset"), F.max("api_offset")).first()
    middle = ((bounds[0] or 0) + (bounds[1] or 0)) // 2
    wh = open_warehouse(spark)
    batches = (
        (deliveries.where(F.col("api_offset") <= middle), dt.datetime(2024, 1, 1)),
        (deliveries.where(F.col("api_offset") > middle), dt.datetime(2024, 1, 2)),
    )
    for batch, load_time in batches:
        staging.land_api_batch(
            wh, batch, "deliverysystem_deliveries", staging.delivery_envelope, load_time
        )
    staged = wh.read("stg", "deliverysystem_deliveries")
    value = F.from_json("object_value", "rate int, tip_sum double")
    return staged.select("object_id", "object_ts", value["rate"].alias("rate"), value["tip_sum"].alias("tip_sum"), "updated_at")


def canonical_document_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order document version with its canonical JSON text."""
    docs = read_source(spark, source_dir, "order_docs").dropDuplicates(["_id", "update_ts"])
    return docs.select("_id", "update_ts", canonical_json(docs).alias("doc_json"))


def next_outbox_batch(spark: SparkSession, source_dir: str, after: int = C.START_ID, cap: int = 10_000) -> DataFrame:
    """The ``cap`` lowest outbox ids above ``after``, whatever their event time."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    return outbox.where(F.col("id") > F.lit(after)).orderBy("id").limit(cap)


def next_order_document_batch(
    spark: SparkSession,
    source_dir: str,
    after_ts: dt.datetime = C.START_TS,
    after_id: str | None = None,
    cap: int = C.DOCUMENT_BATCH_CAP,
) -> DataFrame:
    """The ``cap`` smallest distinct ``(update_ts, _id)`` versions after a tie-safe cursor."""
    docs = read_source(spark, source_dir, "order_docs")
    batch = staging.next_document_batch(docs, after_ts, after_id, cap)
    return batch.select("_id", "update_ts", "final_status", "date")


def next_delivery_pages(
    spark: SparkSession,
    source_dir: str,
    after: int = C.START_ID,
    page_size: int = C.DEFAULT_PAGE_SIZE,
    page_cap: int = C.DELIVERY_PAGE_CAP,
) -> DataFrame:
    """Up to ``page_cap`` pages of the delivery listing after offset ``after``."""
    listing = TableListing(read_source(spark, source_dir, "api_deliveries"), page_size)
    return listing.pages(after, page_cap).select("page_no", "api_offset", "delivery_id")


def delivery_offset_runs(
    spark: SparkSession, source_dir: str, page_size: int = C.DEFAULT_PAGE_SIZE, page_cap: int = C.DELIVERY_PAGE_CAP
) -> DataFrame:
    """Replay the delivery offset cursor run by run until a run reads nothing.

    A run reads the next ``page_cap`` pages of ``page_size`` records after the cursor, so
    run ``n`` holds the records at listing positions ``[(n-1) * cap * size, n * cap * size)``.
    Positions come from one distributed pass, and every run's count and cursor from one
    aggregate, instead of one job per run.
    """
    from pyspark.sql import Window

    per_run = page_size * page_cap
    listing = with_positions(read_source(spark, source_dir, "api_deliveries").select("api_offset"), ["api_offset"])
    runs = listing.groupBy((F.floor(F.col("position") / F.lit(per_run)) + 1).cast("int").alias("run_no")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.max("api_offset").alias("cursor_after")
    )
    # One row per run: a small table, ordered in one task to chain each run's starting cursor.
    chained = runs.withColumn(
        "cursor_before",
        F.coalesce(F.lag("cursor_after").over(Window.orderBy("run_no")), F.lit(C.START_ID).cast("long")),
    )
    last = chained.agg(F.max("run_no").alias("run_no"), F.max("cursor_after").alias("cursor_after"))
    final = last.select(
        F.coalesce(F.col("run_no") + 1, F.lit(1)).cast("int").alias("run_no"),
        F.coalesce("cursor_after", F.lit(C.START_ID).cast("long")).alias("cursor_before"),
        F.lit(0).cast("long").alias("rows_read"),
        F.coalesce("cursor_after", F.lit(C.START_ID).cast("long")).alias("cursor_after"),
    )
    return chained.select("run_no", "cursor_before", "rows_read", "cursor_after").unionByName(final)


def staged_orders_changed_since(
    spark: SparkSession, source_dir: str, after: dt.datetime = dt.datetime(2023, 1, 1)
) -> DataFrame:
    """Staged order documents whose current version is newer than a model-load cursor."""
    from larder.operators.merge import latest_per_key

    docs = read_source(spark, source_dir, "order_docs").where(F.col("update_ts") > F.lit(C.START_TS))
    current = latest_per_key(docs.select("_id", "update_ts", "final_status"), ["_id"], ["update_ts"])
    return current.where(F.col("update_ts") > F.lit(after)).select(
        F.col("_id").alias("object_id"), "update_ts", "final_status"
    )


def outbox_batches(outbox: DataFrame, size: int = 10_000) -> DataFrame:
    """Outbox rows with ``batch_no``: consecutive runs of ``size`` rows in id order."""
    positioned = with_positions(outbox, ["id"])
    return positioned.withColumn("batch_no", F.floor(F.col("position") / F.lit(size)).cast("int"))


def outbox_batch_high_water_marks(spark: SparkSession, source_dir: str, size: int = 10_000) -> DataFrame:
    """Row count and high-water marks of each consecutive id batch of the outbox."""
    batches = outbox_batches(read_source(spark, source_dir, "bonus_outbox"), size)
    return batches.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("event_ts").alias("max_event_ts"),
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)
API_LISTING_CATCH_UP_SQL = """
WITH records AS (
  SELECT 'couriers' AS listing, api_offset, _id AS record_id, 5 AS cap FROM api_couriers
  UNION ALL SELECT 'deliveries', api_offset, delivery_id, 50 FROM api_deliveries
), paged AS (
  SELECT r.*, dense_rank() OVER (PARTITION BY r.listing ORDER BY coalesce(p.first_offset, -1)) - 1 AS page
  FROM records r ASOF LEFT JOIN (SELECT DISTINCT listing, first_offset FROM api_pages) p
  ON r.listing = p.listing AND r.api_offset >= p.first_offset
  WHERE r.api_offset >= 0
)
SELECT listing, api_offset, record_id, CAST(page // cap + 1 AS INTEGER) AS run_no, CAST(page % cap AS INTEGER) AS page_no
FROM paged
"""
DELIVERY_OFFSET_RUNS_SQL = """
WITH runs AS (
    SELECT CAST((row_number() OVER (ORDER BY api_offset) - 1) // 50000 + 1 AS INTEGER) AS run_no, api_offset
    FROM api_deliveries
), per_run AS (
    SELECT run_no, count(*) AS rows_read, max(api_offset) AS cursor_after FROM runs GROUP BY run_no
)
SELECT run_no, coalesce(lag(cursor_after) OVER (ORDER BY run_no), -1) AS cursor_before, rows_read, cursor_after
FROM per_run
UNION ALL
SELECT coalesce(max(run_no), 0) + 1, coalesce(max(cursor_after), -1), 0, coalesce(max(cursor_after), -1) FROM per_run
"""
NEXT_OUTBOX_BATCH_SQL = "SELECT * FROM bonus_outbox WHERE id > -1 ORDER BY id LIMIT 10000"
NEXT_ORDER_DOCUMENT_BATCH_SQL = """
SELECT DISTINCT ON (_id, update_ts) _id, update_ts, final_status, date FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
ORDER BY update_ts, _id LIMIT 10000
"""
NEXT_DELIVERY_PAGES_SQL = """
SELECT CAST((row_number() OVER (ORDER BY api_offset) - 1) // 1000 AS INTEGER) AS page_no, api_offset, delivery_id
FROM (SELECT * FROM api_deliveries WHERE api_offset > -1 ORDER BY api_offset LIMIT 50000)
"""
STAGED_ORDERS_CHANGED_SINCE_SQL = """
SELECT _id AS object_id, update_ts, final_status
FROM (SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
WHERE update_ts > TIMESTAMP '2023-01-01 00:00:00'
"""
OUTBOX_BATCH_HIGH_WATER_MARKS_SQL = """
SELECT CAST(batch_no AS INTEGER) AS batch_no, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       max(event_ts) AS max_event_ts
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 10000 AS batch_no FROM bonus_outbox)
GROUP BY batch_no
"""
STAGE_BONUS_USERS_SQL = "SELECT id, order_user_id FROM bonus_users"
STAGE_BONUS_EVENTS_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox"
STAGE_BONUS_RANKS_SQL = """
SELECT * FROM bonus_ranks
WHERE length(name) <= 2048 AND bonus_percent >= 0 AND min_payment_threshold >= 0
"""
LAND_WITH_LOAD_TIME_SQL = """
WITH bounds AS (SELECT (min(api_offset) + max(api_offset)) // 2 AS middle FROM api_deliveries),
latest AS (
    SELECT * FROM api_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY api_offset DESC) = 1
)
SELECT l.delivery_id AS object_id, l.order_ts AS object_ts, l.rate, l.tip_sum,
       CASE WHEN EXISTS (SELECT 1 FROM api_deliveries d, bounds b WHERE d.delivery_id = l.delivery_id AND d.api_offset > b.middle)
            THEN TIMESTAMP '2024-01-02 00:00:00' ELSE TIMESTAMP '2024-01-01 00:00:00' END AS updated_at
FROM latest l
"""
WORKFLOW_CURSOR_STATE_SQL = """
SELECT 'users_origin_to_stg_workflow' AS workflow_key, coalesce(max(id), -1) AS last_loaded_id,
       CAST(NULL AS TIMESTAMP) AS last_loaded_ts, CAST(NULL AS BIGINT) AS last_loaded_offset FROM bonus_users
UNION ALL SELECT 'ranks_origin_to_stg_workflow', coalesce(max(id), -1), NULL, NULL FROM bonus_ranks
UNION ALL SELECT 'events_origin_to_stg_workflow', coalesce(max(id), -1), NULL, NULL FROM bonus_outbox
UNION ALL SELECT 'ordersystem_users_origin_to_stg_workflow', NULL,
    coalesce(max(update_ts) FILTER (WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'), TIMESTAMP '2022-01-01 00:00:00'), NULL
    FROM user_docs
UNION ALL SELECT 'ordersystem_restaurants_origin_to_stg_workflow', NULL,
    coalesce(max(update_ts) FILTER (WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'), TIMESTAMP '2022-01-01 00:00:00'), NULL
    FROM restaurant_docs
UNION ALL SELECT 'ordersystem_orders_origin_to_stg_workflow', NULL,
    coalesce(max(update_ts) FILTER (WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'), TIMESTAMP '2022-01-01 00:00:00'), NULL
    FROM order_docs
UNION ALL SELECT 'couriers_origin_to_stg_workflow', NULL, NULL, coalesce(max(api_offset), -1) FROM api_couriers
UNION ALL SELECT 'deliveries_origin_to_stg_workflow', NULL, NULL, coalesce(max(api_offset), -1) FROM api_deliveries
"""
ORDER_DOCUMENT_CATCH_UP_RUNS_SQL = """
WITH pairs AS (
    SELECT DISTINCT _id, update_ts FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
), runs AS (
    SELECT CAST((row_number() OVER (ORDER BY update_ts, _id) - 1) // 10000 + 1 AS INTEGER) AS run_no, update_ts, _id
    FROM pairs
), per_run AS (
    SELECT run_no, CAST(count(*) AS INTEGER) AS rows_read, max((update_ts, _id)) AS last FROM runs GROUP BY run_no
)
SELECT run_no, rows_read, last[1] AS cursor_update_ts, last[2] AS cursor_id FROM per_run
UNION ALL
SELECT coalesce(max(run_no), 0) + 1, 0, arg_max(last[1], run_no), arg_max(last[2], run_no) FROM per_run
"""
