"""Model loads: dimensions, versioned dimensions and the sales fact (the ``dds`` layer).

Each loader reads the staged rows after its own cursor, turns them into typed rows, looks up
surrogate ids, routes rule-breaking rows to a quarantine and rows whose lookup misses to a
retry set, merges the rest into its table and moves its cursor. All of it is published in one
commit. Rows held for retry are read again on every later run, so a fact arriving before its
order is loaded once, when the order arrives.

With ``on_error="fail"``, a loader that finds a rule-breaking row raises
:class:`~larder.operators.quality.BatchRejected` instead, and its table, cursor, retry set and
quarantine stay as they were.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import config as C
from larder.functions.json import SECONDS_FORMAT, parse_bonus_transaction, number_value, quantity_value
from larder.functions.money import to_money
from larder.functions.time import calendar_parts, cut_to_second
from larder.operators.merge import assign_ids, latest_per_key, max_value, scd2_merge, upsert
from larder.operators.quality import failed_rules, null_columns, set_aside, split_by_reasons
from larder.plans.staging import RunReport, _id_cursor, current_documents
from larder.warehouse.store import Cursor, Warehouse

_TS_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}

USER_DOC = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("login", T.StringType())]
)
RESTAURANT_DOC = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "menu",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("price", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)
ORDER_DOC = T.StructType(
    [
        T.StructField("final_status", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField(
            "statuses",
            T.ArrayType(
                T.StructType([T.StructField("status", T.StringType()), T.StructField("dttm", T.TimestampNTZType())])
            ),
        ),
        T.StructField("order_items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    ]
)
COURIER_DOC = T.StructType([T.StructField("_id", T.StringType()), T.StructField("name", T.StringType())])
DELIVERY_DOC = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("courier_id", T.StringType()),
        T.StructField("rate", T.StringType()),
        T.StructField("tip_sum", T.StringType()),
    ]
)


def parse_doc(col: str, schema: T.StructType):
    return F.from_json(F.col(col), schema, _TS_FORMAT)


def _doc_delta(wh: Warehouse, log: str, workflow: str) -> DataFrame:
    """Document versions landed since the model's last load, however old their update time is.

    An emptied model (see ``empty_model``) starts from the current version of each document.
    """
    saved = wh.cursor("dds", workflow)
    if saved is not None and saved.last_loaded_id == C.START_ID:
        return current_documents(wh, log.removesuffix("_versions"))
    return wh.read_since("stg", log, (saved.last_loaded_id if saved else None) or 0, spread=True)


def _save_pair_cursor(wh: Warehouse, workflow: str, delta: DataFrame, log: str) -> RunReport:
    """Save the log's last commit, from which the next load goes on, and the newest version seen."""
    stats = delta.agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("update_ts", "object_id")).alias("last")).first()
    if not stats["rows"]:
        return RunReport(0, wh.cursor("dds", workflow))
    last, saved = (stats["last"]["update_ts"], stats["last"]["object_id"]), wh.cursor("dds", workflow)
    if saved is not None and saved.last_loaded_ts is not None:
        last = max(last, (saved.last_loaded_ts, saved.last_loaded_key or ""))
    cursor = Cursor(last_loaded_id=wh.last_commit("stg", log), last_loaded_ts=last[0], last_loaded_key=last[1])
    wh.save_cursor("dds", workflow, cursor)
    return RunReport(int(stats["rows"]), cursor)


def one_commit(load):
    """Make a loader publish its tables and its cursor together, or nothing."""

    @wraps(load)
    def run(wh: Warehouse, *args, **options) -> RunReport:
        with wh.one_commit():
            return load(wh, *args, **options)

    return run


def _set_aside(wh: Warehouse, table: str, rejected: DataFrame, key: str, payload: str, on_error: str) -> None:
    rows = rejected.select(F.col(key).alias("record_key"), "reasons", F.col(payload).alias("payload"))
    set_aside(wh, table, rows, on_error)


def keep_text_of_rejected(typed: DataFrame, reasons: F.Column) -> DataFrame:
    """Add the ``reasons`` to reject each row and keep the document's text only where there are any,
    so that later joins move typed columns instead of whole documents."""
    return typed.withColumn("reasons", reasons).withColumn("object_value", F.when(F.size("reasons") > 0, F.col("object_value")))


def upsert_buckets(wh: Warehouse, table: str, batch: DataFrame, key: str, order: list[str] | None = None) -> None:
    """Upsert ``batch``, one row per ``key``, into a dimension stored by the hash of its key; only the
    buckets that the batch's keys fall in are read and written again."""
    stored = [part for part in wh.parts("dds", table) if part]
    buckets = int(stored[0].split("-of-")[1]) if stored else C.TABLE_BUCKETS
    part = F.format_string("%d-of-%d", F.pmod(F.xxhash64(key), F.lit(buckets)), F.lit(buckets))
    touched, last = [], 0
    if stored:
        touched = sorted(row["part"] for row in batch.select(part.alias("part")).distinct().collect())
        last = max_value(wh.read("dds", table), "id")
    if touched or not stored:
        merged = upsert(wh.read("dds", table, parts=touched), batch, [key], order=order, id_col="id", start_after=last, one_per_key=True)
        wh.replace_parts("dds", table, merged.withColumn("part", part))


def write_versions(wh: Warehouse, table: str, current: DataFrame) -> None:
    """Store a versioned dimension's open rows anew and add the rows that were closed; earlier history is never rewritten."""
    current = current.checkpoint()  # new ids must be the same in both writes
    wh.replace("dds", table, current.where(F.col("active_to") == F.lit(C.OPEN_END)), part="open")
    wh.append("dds", table, current.where(F.col("active_to") != F.lit(C.OPEN_END)), part="closed")


def open_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("active_to") == F.lit(C.OPEN_END))


# ------------------------------------------------------------------ users

def typed_users(versions: DataFrame) -> DataFrame:
    """User documents as ``(user_id, user_name, user_login, update_ts, object_value)``."""
    doc = parse_doc("object_value", USER_DOC)
    return versions.select(
        F.col("object_id").alias("user_id"),
        doc["name"].alias("user_name"),
        doc["login"].alias("user_login"),
        "update_ts",
        "object_value",
    )


@one_commit
def load_dm_users(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Upsert changed users on ``user_id``; a user with a null name or login is quarantined."""
    delta = _doc_delta(wh, "ordersystem_users_versions", C.WF_DDS_USERS)
    users = keep_text_of_rejected(typed_users(current_documents(wh, "ordersystem_users")), null_columns(["user_name", "user_login"]))
    changed = users.join(delta.select(F.col("object_id").alias("user_id")), "user_id", "left_semi").persist()
    _set_aside(wh, "dm_users", changed.where(F.size("reasons") > 0), "user_id", "object_value", on_error)
    upsert_buckets(wh, "dm_users", changed.where(F.size("reasons") == 0).select("user_id", "user_name", "user_login"), "user_id")
    changed.unpersist()
    return _save_pair_cursor(wh, C.WF_DDS_USERS, delta, "ordersystem_users_versions")


# ------------------------------------------------------------------ restaurants (SCD2 on name)

def restaurant_versions(versions: DataFrame) -> DataFrame:
    """Distinct landed restaurant versions as ``(restaurant_id, active_from, restaurant_name)``."""
    doc = parse_doc("object_value", RESTAURANT_DOC)
    return versions.dropDuplicates(["object_id", "update_ts"]).select(
        F.col("object_id").alias("restaurant_id"),
        F.col("update_ts").alias("active_from"),
        doc["name"].alias("restaurant_name"),
        "object_value",
    )


@one_commit
def load_dm_restaurants(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Open a new restaurant version only when its name changes; close the previous one."""
    delta = _doc_delta(wh, "ordersystem_restaurants_versions", C.WF_DDS_RESTAURANTS)
    good, bad = split_by_reasons(restaurant_versions(delta), null_columns(["restaurant_name"]))
    current, stale = scd2_merge(
        wh.read("dds", "dm_restaurants"),
        good.drop("object_value"),
        key="restaurant_id",
        values=["restaurant_name"],
        tracked=["restaurant_name"],
    )
    rejected = bad.unionByName(
        stale.withColumn("object_value", F.lit(None).cast("string")).withColumn(
            "reasons", F.array(F.lit("older_than_open_version"))
        ),
        allowMissingColumns=True,
    )
    _set_aside(wh, "dm_restaurants", rejected, "restaurant_id", "object_value", on_error)
    write_versions(wh, "dm_restaurants", current)
    return _save_pair_cursor(wh, C.WF_DDS_RESTAURANTS, delta, "ordersystem_restaurants_versions")


# ------------------------------------------------------------------ timestamps

def terminal_times(orders: DataFrame) -> DataFrame:
    """Distinct terminal-status times, cut to seconds, of the latest version of each order."""
    statuses = parse_doc("object_value", ORDER_DOC)["statuses"]
    terminal = F.filter(statuses, lambda s: s["status"].isin(*C.TERMINAL_STATUSES) & s["dttm"].isNotNull())
    times = orders.select("object_id", "update_ts", F.transform(terminal, lambda s: cut_to_second(s["dttm"])).alias("times"))
    return latest_per_key(times, ["object_id"], ["update_ts"]).select(F.explode("times").alias("ts")).distinct()


def timestamp_rows(times: DataFrame) -> DataFrame:
    parts = calendar_parts(F.col("ts"))
    return times.select("ts", *[c.alias(name) for name, c in parts.items()])


@one_commit
def load_dm_timestamps(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Add one time row per new terminal-status second; years outside 2022-2499 are quarantined."""
    delta = _doc_delta(wh, "ordersystem_orders_versions", C.WF_DDS_TIMESTAMPS)
    rows = timestamp_rows(terminal_times(delta)).persist()
    good, bad = split_by_reasons(rows, failed_rules({"year_2022_to_2499": F.col("year").between(2022, 2499)}))
    _set_aside(wh, "dm_timestamps", bad.withColumn("payload", F.col("ts").cast("string")), "ts", "payload", on_error)
    dim = wh.read("dds", "dm_timestamps")
    new = good.join(dim.select("ts"), "ts", "left_anti")
    wh.append("dds", "dm_timestamps", assign_ids(new, max_value(dim, "id")))
    rows.unpersist()
    return _save_pair_cursor(wh, C.WF_DDS_TIMESTAMPS, delta, "ordersystem_orders_versions")


# ------------------------------------------------------------------ couriers

@one_commit
def load_dm_couriers(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Upsert staged couriers on ``origin_id``; a null name is quarantined."""
    saved = wh.cursor("dds", C.WF_DDS_COURIERS)
    staged = wh.read("stg", "deliverysystem_couriers", spread=True)
    if saved is not None and saved.last_loaded_ts is not None:
        staged = staged.where(F.col("updated_at") > F.lit(saved.last_loaded_ts))
    doc = parse_doc("object_value", COURIER_DOC)
    typed = staged.select(F.col("object_id").alias("origin_id"), doc["name"].alias("name"), "updated_at", "object_value")
    good, bad = split_by_reasons(typed, null_columns(["name"]))
    _set_aside(wh, "dm_couriers", bad, "origin_id", "object_value", on_error)
    dim = wh.read("dds", "dm_couriers")
    wh.replace("dds", "dm_couriers", upsert(dim, good.select("origin_id", "name"), ["origin_id"], id_col="id"))
    stats = staged.agg(F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("last")).first()
    if not stats["rows"]:
        return RunReport(0, saved)
    cursor = Cursor(last_loaded_ts=stats["last"])
    wh.save_cursor("dds", C.WF_DDS_COURIERS, cursor)
    return RunReport(int(stats["rows"]), cursor)


# ------------------------------------------------------------------ products (SCD2, every version)

def menu_items(restaurant_versions_df: DataFrame) -> DataFrame:
    """One row per menu item of each distinct restaurant version."""
    doc = parse_doc("object_value", RESTAURANT_DOC)
    versions = restaurant_versions_df.dropDuplicates(["object_id", "update_ts"])
    items = versions.select(
        F.col("object_id").alias("restaurant_key"),
        F.col("update_ts").alias("active_from"),
        F.posexplode(doc["menu"]).alias("pos", "item"),
    )
    return items.select(
        F.col("item._id").alias("product_id"),
        "active_from",
        F.col("item.name").alias("product_name"),
        F.col("item.price").alias("price_text"),
        to_money(F.col("item.price")).alias("product_price"),
        "restaurant_key",
        "pos",
    )


@one_commit
def load_dm_products(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Re-version every item listed by each restaurant update; items dropped from a menu stay open.

    Items with a null or negative price are quarantined and the earlier row stays open.
    ``restaurant_id`` is the surrogate of the restaurant's version open at load time. Menus of
    restaurants that are not loaded are held and tried again on every later run.
    """
    delta = _doc_delta(wh, "ordersystem_restaurants_versions", C.WF_DDS_PRODUCTS)
    restaurants = open_versions(wh.read("dds", "dm_restaurants")).select(
        F.col("restaurant_id").alias("restaurant_key"), F.col("id").alias("restaurant_id")
    )
    menus = delta.unionByName(wh.read("dds", "held_menus"))
    loaded = F.col("object_id") == F.col("restaurant_key")
    items = menu_items(menus.join(restaurants, loaded, "left_semi"))
    good, bad = split_by_reasons(
        items,
        failed_rules({"price_present": F.col("product_price").isNotNull(), "price_nonnegative": F.col("product_price") >= 0}),
    )
    rejected = bad.select(
        "product_id", "reasons", F.to_json(F.struct("restaurant_key", "active_from", "product_name", "price_text")).alias("payload")
    )
    _set_aside(wh, "dm_products", rejected, "product_id", "payload", on_error)
    versions = good.join(restaurants, "restaurant_key").select(
        "product_id", "active_from", "product_name", "product_price", "restaurant_id"
    )
    current, _ = scd2_merge(
        wh.read("dds", "dm_products"),
        versions,
        key="product_id",
        values=["product_name", "product_price", "restaurant_id"],
    )
    write_versions(wh, "dm_products", current)
    wh.replace("dds", "held_menus", menus.join(restaurants, loaded, "left_anti"))
    return _save_pair_cursor(wh, C.WF_DDS_PRODUCTS, delta, "ordersystem_restaurants_versions")


# ------------------------------------------------------------------ orders

def typed_orders(versions: DataFrame) -> DataFrame:
    """Order documents with their status, time cut to seconds and referenced ids."""
    doc = parse_doc("object_value", ORDER_DOC)
    return versions.select(
        F.col("object_id").alias("order_key"),
        doc["final_status"].alias("order_status"),
        cut_to_second(doc["date"]).alias("order_date"),
        doc["restaurant"]["id"].alias("restaurant_key"),
        doc["user"]["id"].alias("user_key"),
        F.when(doc["order_items"].isNotNull(), F.size(doc["order_items"])).alias("item_count"),
        "update_ts",
        "object_id",
        "object_value",
    )


def order_fields() -> F.Column:
    """The fields of a typed order that loading it needs, as a document that ``typed_orders`` reads again."""
    return F.to_json(
        F.struct(
            F.col("order_status").alias("final_status"),
            F.col("order_date").alias("date"),
            F.struct(F.col("restaurant_key").alias("id")).alias("restaurant"),
            F.struct(F.col("user_key").alias("id")).alias("user"),
        ),
        {"timestampNTZFormat": SECONDS_FORMAT},
    )


def order_lookups(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Attach surrogate user, open-restaurant and time ids (null where a lookup misses)."""
    users = wh.read("dds", "dm_users").select(F.col("user_id").alias("user_key"), F.col("id").alias("user_id"))
    restaurants = open_versions(wh.read("dds", "dm_restaurants")).select(
        F.col("restaurant_id").alias("restaurant_key"), F.col("id").alias("restaurant_id")
    )
    times = wh.read("dds", "dm_timestamps").select(F.col("ts").alias("order_date"), F.col("id").alias("timestamp_id"))
    return (
        orders.join(users, "user_key", "left")
        .join(restaurants, "restaurant_key", "left")
        .join(times, "order_date", "left")
    )


@one_commit
def load_dm_orders(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Upsert orders on ``order_key``; an order whose user, open restaurant or time row is
    missing is held and retried on every later run. No order breaks a rule, so ``on_error``
    changes nothing."""
    delta = _doc_delta(wh, "ordersystem_orders_versions", C.WF_DDS_ORDERS)
    # Typed first: whole documents are neither shuffled nor held.
    typed = typed_orders(delta.unionByName(wh.read("dds", "held_orders"))).drop("item_count", "object_id", "object_value")
    looked_up = order_lookups(wh, latest_per_key(typed, ["order_key"], ["update_ts"])).persist()
    found = F.col("user_id").isNotNull() & F.col("restaurant_id").isNotNull() & F.col("timestamp_id").isNotNull()
    matched = looked_up.where(found)
    rows = matched.select(*wh.schema("dds", "dm_orders").names[1:])
    upsert_buckets(wh, "dm_orders", rows, "order_key", order=["update_ts"])
    wh.replace("dds", "held_orders", looked_up.where(~found).select(F.col("order_key").alias("object_id"), order_fields().alias("object_value"), "update_ts"))
    looked_up.unpersist()
    return _save_pair_cursor(wh, C.WF_DDS_ORDERS, delta, "ordersystem_orders_versions")


# ------------------------------------------------------------------ deliveries

def typed_deliveries(staged: DataFrame) -> DataFrame:
    doc = parse_doc("object_value", DELIVERY_DOC)
    return staged.select(
        F.col("object_id").alias("delivery_key"),
        doc["order_id"].alias("order_key"),
        doc["courier_id"].alias("courier_key"),
        cut_to_second(doc["order_ts"]).alias("ts"),
        to_money(doc["tip_sum"]).alias("tip_sum"),
        doc["rate"].try_cast("smallint").alias("rate"),
        "object_id",
        "object_value",
        "object_ts",
        "updated_at",
        "api_offset",
    )


def delivery_fields() -> F.Column:
    """The fields of a typed delivery that loading it needs, as a document that ``typed_deliveries`` reads again."""
    fields = F.struct(
        F.col("delivery_key").alias("delivery_id"),
        F.col("order_key").alias("order_id"),
        F.col("ts").alias("order_ts"),
        F.col("courier_key").alias("courier_id"),
        "rate",
        "tip_sum",
    )
    return F.to_json(fields, {"timestampNTZFormat": SECONDS_FORMAT})


def delivery_rules() -> dict:
    return {
        "rate_present": F.col("rate").isNotNull(),
        "rate_0_to_5": F.col("rate").between(0, 5),
        "tip_present": F.col("tip_sum").isNotNull(),
        "tip_nonnegative": F.col("tip_sum") >= 0,
    }


@one_commit
def load_dm_deliveries(wh: Warehouse, on_error: str = "quarantine") -> RunReport:
    """Upsert deliveries on their id after looking up courier, order and time row.

    Rule-breaking deliveries are quarantined; lookup misses are held and retried.
    """
    saved = wh.cursor("dds", C.WF_DDS_DELIVERIES)
    staged = wh.read("stg", "deliverysystem_deliveries", spread=True)
    if saved is not None and saved.last_loaded_ts is not None:
        staged = staged.where(F.col("updated_at") > F.lit(saved.last_loaded_ts))
    held = wh.read("dds", "held_deliveries")
    # Typed first: only rejected deliveries keep their document.
    rows = keep_text_of_rejected(typed_deliveries(staged.unionByName(held)), failed_rules(delivery_rules())).drop("object_id")
    # Staging has one row per delivery, so only held ones can repeat it.
    typed = (latest_per_key(rows, ["delivery_key"], ["updated_at"]) if wh.has("dds", "held_deliveries") else rows).persist()
    good = typed.where(F.size("reasons") == 0).drop("reasons", "object_value")
    bad = typed.where(F.size("reasons") > 0)
    _set_aside(wh, "dm_deliveries", bad, "delivery_key", "object_value", on_error)
    couriers = wh.read("dds", "dm_couriers").select(F.col("origin_id").alias("courier_key"), F.col("id").alias("courier_id"))
    orders = wh.read("dds", "dm_orders").select("order_key", F.col("id").alias("order_id"))
    times = wh.read("dds", "dm_timestamps").select("ts", F.col("id").alias("timestamp_id"))
    looked_up = good.join(couriers, "courier_key", "left").join(orders, "order_key", "left").join(times, "ts", "left").persist()
    found = F.col("courier_id").isNotNull() & F.col("order_id").isNotNull() & F.col("timestamp_id").isNotNull()
    rows = looked_up.where(found).select(
        F.col("delivery_key").alias("origin_id"),
        "timestamp_id",
        "order_id",
        "courier_id",
        "tip_sum",
        "rate",
        F.col("updated_at").alias("staged_at"),
    )
    upsert_buckets(wh, "dm_deliveries", rows, "origin_id", order=["staged_at"])
    still_held = looked_up.where(~found).select(
        F.col("delivery_key").alias("object_id"), delivery_fields().alias("object_value"), "object_ts", "updated_at", "api_offset"
    )
    wh.replace("dds", "held_deliveries", still_held)
    looked_up.unpersist()
    typed.unpersist()
    stats = staged.agg(F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("last")).first()
    if not stats["rows"]:
        return RunReport(0, saved)
    cursor = Cursor(last_loaded_ts=stats["last"])
    wh.save_cursor("dds", C.WF_DDS_DELIVERIES, cursor)
    return RunReport(int(stats["rows"]), cursor)


# ------------------------------------------------------------------ sales fact

def payment_events(events: DataFrame) -> DataFrame:
    """Bonus transactions (exact event type) with their payload parsed once."""
    chosen = events.where(F.col("event_type") == F.lit(C.BONUS_TRANSACTION)).select(
        F.col("id").alias("event_id"), "event_ts", "event_value"
    )
    return parse_bonus_transaction(chosen)


def line_is_bad(line) -> F.Column:
    """A payment line whose quantity is not an integer or whose amounts are not numbers."""
    return (
        quantity_value(line["quantity"]).isNull()
        | number_value(line["price"]).isNull()
        | number_value(line["bonus_payment"]).isNull()
        | number_value(line["bonus_grant"]).isNull()
    )


def rejection_reason() -> F.Column:
    """The first reason a parsed bonus transaction cannot become payment lines, else null."""
    return (
        F.when(~F.col("p.valid_json"), F.lit("invalid_json"))
        .when(F.col("p.order_id").isNull(), F.lit("missing_order_id"))
        .when(~F.col("p.is_array"), F.lit("missing_payments"))
        .when(F.exists(F.col("p.lines"), line_is_bad), F.lit("bad_line"))
    )


def line_columns() -> list[F.Column]:
    """The typed columns of a payment line ``l`` at ``line_pos``."""
    return [
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("l.product_id").alias("product_id"),
        quantity_value(F.col("l.quantity")).alias("quantity"),
        to_money(F.col("l.price")).alias("price"),
        to_money(F.col("l.bonus_payment")).alias("bonus_payment"),
        to_money(F.col("l.bonus_grant")).alias("bonus_grant"),
    ]


def payment_lines(parsed: DataFrame) -> DataFrame:
    """Typed payment lines of accepted transactions: one row per array element, 0-based ``line_pos``."""
    lines = parsed.select(
        "event_id", "event_ts", F.col("p.order_id").alias("order_id"), F.posexplode("p.lines").alias("line_pos", "l")
    )
    line_pos, *values = line_columns()
    return lines.select("event_id", line_pos, "event_ts", "order_id", *values)


def valid_payment_lines(parsed: DataFrame) -> DataFrame:
    """Payment lines of all transactions that are valid JSON; what a line lacks or has unreadable is null."""
    return payment_lines(parsed.where("p.valid_json"))


def line_rules() -> dict:
    return {
        "bonus_grant_nonnegative": F.col("bonus_grant") >= 0,
        "bonus_payment_nonnegative": F.col("bonus_payment") >= 0,
        "price_nonnegative": F.col("price") >= 0,
        "quantity_nonnegative": F.col("count") >= 0,
    }


def parse_events(events: DataFrame) -> DataFrame:
    """Bonus transactions parsed once, each with its rejection ``reason`` (null if accepted)."""
    return payment_events(events).withColumn("reason", rejection_reason())


def typed_events(events: DataFrame) -> DataFrame:
    """The typed payment lines of accepted bonus transactions and, with their ``reason`` and text, the rejected ones.

    An event without lines gives one row whose ``line_pos`` is null.
    """
    parsed = parse_events(events)
    lines = parsed.select(
        "event_id",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("event_value")).alias("event_value"),
        F.col("p.order_id").alias("order_id"),
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("p.lines"))).alias("line_pos", "l"),
    )
    return lines.select("event_id", "reason", "event_value", "order_id", *line_columns())


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejected_events)`` of parsed transactions."""
    rejected = parsed.where(F.col("reason").isNotNull()).select("event_id", "reason", "event_value")
    lines = payment_lines(parsed.where(F.col("reason").isNull()))
    return lines, rejected


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejected_events)`` of a batch of outbox rows."""
    return split_parsed(parse_events(events))


def fact_id() -> F.Column:
    """The fact's surrogate id, derived from its replay key ``(event_id, line_pos)``."""
    return F.col("event_id") * F.lit(1 << 20) + F.col("line_pos")


def sales_lookups(wh: Warehouse, lines: DataFrame) -> DataFrame:
    orders = wh.read("dds", "dm_orders").select(F.col("order_key").alias("order_id"), F.col("id").alias("order_sk"))
    products = open_versions(wh.read("dds", "dm_products")).select("product_id", F.col("id").alias("product_sk"))
    return lines.join(orders, "order_id", "left").join(products, "product_id", "left")


@one_commit
def load_fct_product_sales(
    wh: Warehouse,
    events: DataFrame | None = None,
    stop_before_cursor: bool = False,
    on_error: str = "quarantine",
) -> RunReport:
    """Turn bonus transactions after the id cursor (and held lines) into facts.

    The cursor is the outbox id, so a row written late with an old ``event_ts`` is still
    read. Facts are keyed on ``(event_id, line_pos)``; a rerun after a failure between the
    fact write and the cursor save skips lines already stored. Lines whose order or open
    product is not loaded yet are held and retried; malformed events and lines breaking a
    rule are quarantined.
    """
    after = _id_cursor(wh, "dds", C.WF_DDS_SALES)
    if events is None:
        delta = wh.read("stg", "bonussystem_events", spread=True).where(F.col("id") > F.lit(after))
        first_new = after + 1
    else:
        # A micro-batch of a stream: its position is the stream offset, not the id cursor.
        delta = events
        first_new = delta.agg(F.min("id")).first()[0]
        first_new = after + 1 if first_new is None else first_new
    # The payloads are parsed once per run; what the writes below reuse are typed lines and the text of rejected events.
    parsed = typed_events(delta).persist()
    rejected = parsed.where(F.col("reason").isNotNull())
    lines = parsed.where(F.col("reason").isNull() & F.col("line_pos").isNotNull()).withColumnRenamed("quantity", "count")
    good, bad = split_by_reasons(lines, failed_rules(line_rules()))
    set_aside(
        wh,
        "fct_product_sales",
        rejected.select(
            F.col("event_id").cast("string").alias("record_key"), F.array("reason").alias("reasons"), F.col("event_value").alias("payload")
        ).unionByName(
            bad.select(
                F.concat_ws(":", F.col("event_id").cast("string"), F.col("line_pos").cast("string")).alias("record_key"),
                "reasons",
                F.to_json(F.struct("order_id", "product_id", "count", "price", "bonus_payment", "bonus_grant")).alias("payload"),
            )
        ),
        on_error,
    )
    held = wh.read("dds", "held_sales_lines").drop("reason")
    candidates = good.select(*held.columns).unionByName(held)
    # Lines seldom repeat, and their keys are far smaller than the lines that dropping copies shuffles.
    key = ["event_id", "line_pos"]
    if not candidates.groupBy(*key).count().where("count > 1").isEmpty():
        candidates = candidates.repartition(*key).dropDuplicates(key)
    looked_up = sales_lookups(wh, candidates).persist()
    matched = looked_up.where(F.col("order_sk").isNotNull() & F.col("product_sk").isNotNull())
    # A line may already be stored when an earlier run stopped between its fact write and
    # its cursor save: such lines are new ones after the cursor or held ones, so only stored
    # facts from the lowest candidate event id on are checked (a filter Parquet can prune).
    lowest_held = held.agg(F.min("event_id")).first()[0]
    low = first_new if lowest_held is None else min(first_new, lowest_held)
    stored = wh.read("dds", "fct_product_sales").where(F.col("event_id") >= F.lit(low)).select("event_id", "line_pos")
    unstored = matched if stored.isEmpty() else matched.join(stored, ["event_id", "line_pos"], "left_anti")
    rows = unstored.select(
        fact_id().alias("id"),
        "event_id",
        "line_pos",
        F.col("product_sk").alias("product_id"),
        F.col("order_sk").alias("order_id"),
        "count",
        "price",
        (F.col("count") * F.col("price")).cast(C.MONEY).alias("total_sum"),
        "bonus_payment",
        "bonus_grant",
    )
    wh.append("dds", "fct_product_sales", rows)
    reason = F.when(F.col("order_sk").isNull(), F.lit("order_not_loaded")).otherwise(F.lit("product_not_open"))
    still_held = looked_up.where(F.col("order_sk").isNull() | F.col("product_sk").isNull()).withColumn("reason", reason)
    wh.replace("dds", "held_sales_lines", still_held.select(*wh.schema("dds", "held_sales_lines").names))
    looked_up.unpersist()
    parsed.unpersist()
    stats = delta.agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("last")).first()
    if stats["rows"] and events is not None and after >= stats["last"]:
        return RunReport(int(stats["rows"]), wh.cursor("dds", C.WF_DDS_SALES))
    if not stats["rows"] or stop_before_cursor:
        return RunReport(int(stats["rows"] or 0), wh.cursor("dds", C.WF_DDS_SALES))
    cursor = Cursor(last_loaded_id=int(stats["last"]))
    wh.save_cursor("dds", C.WF_DDS_SALES, cursor)
    return RunReport(int(stats["rows"]), cursor)


def empty_model(wh: Warehouse) -> None:
    """Empty all model tables, reports, held and quarantined rows, and start the model's cursors afresh.

    Staging and its cursors stay, so the loaders can build everything again from it.
    """
    with wh.one_commit():
        for layer in ("dds", "cdm", "quarantine"):
            for name in wh.names(layer):
                wh.clear(layer, name)
        for workflow in C.MODEL_WORKFLOWS:
            wh.save_cursor("dds", workflow, Cursor(last_loaded_id=C.START_ID))


def load_model(wh: Warehouse, couriers: bool = True) -> dict[str, RunReport]:
    """Run every model loader once, in dependency order."""
    reports = {
        "dm_users": load_dm_users(wh),
        "dm_restaurants": load_dm_restaurants(wh),
        "dm_timestamps": load_dm_timestamps(wh),
    }
    if couriers:
        reports["dm_couriers"] = load_dm_couriers(wh)
    reports["dm_products"] = load_dm_products(wh)
    reports["dm_orders"] = load_dm_orders(wh)
    if couriers:
        reports["dm_deliveries"] = load_dm_deliveries(wh)
    reports["fct_product_sales"] = load_fct_product_sales(wh)
    return reports
