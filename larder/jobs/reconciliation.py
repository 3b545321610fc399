"""Jobs that hold the source systems against each other: order amounts and bonus accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import config as C
from larder.functions.money import to_money
from larder.operators.merge import latest_per_key
from larder.plans import model
from larder.sources.tables import read_source


def order_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on whose amount the order, bonus and delivery systems disagree, with the problems found.

    Closed orders are checked, and order ids that only the bonus or delivery system knows.
    Every side is summed per order before the systems are joined, so a transaction sent twice
    or an order delivered twice shows up as a difference.
    """
    documents = latest_per_key(
        read_source(spark, source_dir, "order_docs").select("_id", "update_ts", "final_status", "cost"), ["_id"], ["update_ts"]
    ).select(F.col("_id").alias("order_key"), "final_status", to_money(F.col("cost")).alias("document_amount"), F.lit(True).alias("documented"))
    lines = model.valid_payment_lines(model.payment_events(read_source(spark, source_dir, "bonus_outbox")))
    sales = lines.groupBy(F.col("order_id").alias("order_key")).agg(
        F.sum(F.col("quantity") * F.col("price")).cast(C.MONEY_SUM).alias("sales_amount")
    )
    delivered = latest_per_key(
        read_source(spark, source_dir, "api_deliveries").select("delivery_id", "api_offset", "order_id", "order_sum"), ["delivery_id"], ["api_offset"]
    )
    deliveries = delivered.groupBy(F.col("order_id").alias("order_key")).agg(
        F.sum(to_money(F.col("order_sum"))).cast(C.MONEY_SUM).alias("delivery_amount")
    )
    problems = {
        "delivery_amount_differs": F.col("delivery_amount") != F.col("document_amount"),
        "no_delivery_amount": F.col("delivery_amount").isNull(),
        "no_document_amount": F.col("document_amount").isNull(),
        "no_sales_amount": F.col("sales_amount").isNull(),
        "sales_amount_differs": F.col("sales_amount") != F.col("document_amount"),
    }
    known = documents.where("order_key is not null")
    for side in (sales, deliveries):
        known = known.join(side.where("order_key is not null"), "order_key", "full")
    checked = known.where(F.col("documented").isNull() | (F.col("final_status") == F.lit(C.CLOSED)))
    found = F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in problems.items())))
    return checked.select("order_key", "document_amount", "sales_amount", "delivery_amount", found.alias("problems")).where(F.size("problems") > 0)


def _total(lines: Column, field: str) -> Column:
    """Sum of an amount over an array of payment lines; lines without a readable amount add nothing."""
    nothing = F.lit(0).cast(C.MONEY_SUM)
    total = F.aggregate(lines, nothing, lambda sum_, line: (sum_ + F.coalesce(to_money(line[field]), F.lit(0).cast(C.MONEY))).cast(C.MONEY_SUM))
    return F.coalesce(total, nothing)


def bonus_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bonus account's current rank and balance, and the points it paid and earned.

    Rank and balance come from the latest event by business time, then id, since some events
    are written late. Of several transactions of one order only the last one written counts.
    """
    outbox = read_source(spark, source_dir, "bonus_outbox")
    value = F.from_json("event_value", "user_id string, rank_id string, balance string")
    states = outbox.where(F.col("event_type").isin("user_rank", "user_balance") & F.try_parse_json("event_value").isNotNull()).select(
        value["user_id"].try_cast("long").alias("id"),
        F.struct("event_ts", F.col("id").alias("event_id")).alias("at"),
        F.when(F.col("event_type") == "user_rank", value["rank_id"].try_cast("long")).alias("rank_id"),
        F.when(F.col("event_type") == "user_balance", to_money(value["balance"])).alias("balance"),
    )
    latest = states.groupBy("id").agg(
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name) for name in ("rank_id", "balance"))
    )
    transactions = model.payment_events(outbox).where("p.valid_json and p.order_id is not null").select(
        value["user_id"].try_cast("long").alias("id"), F.col("p.order_id").alias("order_id"), "event_id",
        _total(F.col("p.lines"), "bonus_payment").alias("paid"), _total(F.col("p.lines"), "bonus_grant").alias("granted"),
    )
    points = latest_per_key(transactions, ["id", "order_id"], ["event_id"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"), F.sum("granted").alias("granted")
    )
    ranks = read_source(spark, source_dir, "bonus_ranks").select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"))
    accounts = read_source(spark, source_dir, "bonus_users").join(latest, "id", "left").join(points, "id", "left").join(ranks, "rank_id", "left")
    return accounts.select(
        "id", "order_user_id", "rank_id", "rank_name", "balance", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        *(F.coalesce(name, F.lit(0)).cast(C.MONEY_SUM).alias(f"bonus_{name}") for name in ("paid", "granted")),
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)

_EVENTS = """
WITH events AS (
  SELECT id, event_ts, event_type, CASE WHEN json_valid(event_value) THEN CAST(event_value AS JSON) END AS doc FROM bonus_outbox
), payments AS (
  SELECT id, doc ->> '$.order_id' AS order_id, unnest(CAST(doc -> '$.product_payments' AS JSON[])) AS line
  FROM events WHERE event_type = 'bonus_transaction' AND json_type(doc, '$.product_payments') = 'ARRAY'
)
"""
ORDER_AMOUNT_RECONCILIATION_SQL = _EVENTS + """
, documents AS (
  SELECT _id, final_status, CAST(cost AS DECIMAL(14, 2)) AS amount FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), sales AS (
  SELECT order_id, CAST(sum(TRY_CAST(line ->> '$.quantity' AS INTEGER) * TRY_CAST(line ->> '$.price' AS DECIMAL(14, 2))) AS DECIMAL(24, 2)) AS amount
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
), deliveries AS (
  SELECT order_id, CAST(sum(CAST(order_sum AS DECIMAL(14, 2))) AS DECIMAL(24, 2)) AS amount
  FROM (SELECT * FROM api_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY api_offset DESC) = 1)
  WHERE order_id IS NOT NULL GROUP BY order_id
), ids AS (
  SELECT _id AS order_key FROM documents WHERE final_status = 'CLOSED'
  UNION (SELECT order_id FROM sales UNION SELECT order_id FROM deliveries EXCEPT SELECT _id FROM documents)
), amounts AS (
  SELECT order_key, d.amount AS document_amount, s.amount AS sales_amount, v.amount AS delivery_amount
  FROM ids LEFT JOIN documents d ON d._id = order_key LEFT JOIN sales s ON s.order_id = order_key LEFT JOIN deliveries v ON v.order_id = order_key
)
SELECT order_key, document_amount, sales_amount, delivery_amount, string_split(found, ',') AS problems FROM (
  SELECT *, concat_ws(',',
    CASE WHEN delivery_amount <> document_amount THEN 'delivery_amount_differs' END,
    CASE WHEN delivery_amount IS NULL THEN 'no_delivery_amount' END,
    CASE WHEN document_amount IS NULL THEN 'no_document_amount' END,
    CASE WHEN sales_amount IS NULL THEN 'no_sales_amount' END,
    CASE WHEN sales_amount <> document_amount THEN 'sales_amount_differs' END) AS found
  FROM amounts) WHERE found <> ''
"""
BONUS_ACCOUNT_STATEMENT_SQL = _EVENTS + """
, ranks AS (
  SELECT TRY_CAST(doc ->> '$.user_id' AS BIGINT) AS user_id, TRY_CAST(doc ->> '$.rank_id' AS BIGINT) AS rank_id
  FROM events WHERE event_type = 'user_rank' AND TRY_CAST(doc ->> '$.rank_id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
), balances AS (
  SELECT TRY_CAST(doc ->> '$.user_id' AS BIGINT) AS user_id, TRY_CAST(doc ->> '$.balance' AS DECIMAL(14, 2)) AS balance
  FROM events WHERE event_type = 'user_balance' AND TRY_CAST(doc ->> '$.balance' AS DECIMAL(14, 2)) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
), transactions AS (
  SELECT id, TRY_CAST(doc ->> '$.user_id' AS BIGINT) AS user_id, doc ->> '$.order_id' AS order_id
  FROM events WHERE event_type = 'bonus_transaction' AND doc ->> '$.order_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, order_id ORDER BY id DESC) = 1
), points AS (
  SELECT user_id, count(DISTINCT t.order_id) AS orders, sum(TRY_CAST(line ->> '$.bonus_payment' AS DECIMAL(14, 2))) AS paid,
         sum(TRY_CAST(line ->> '$.bonus_grant' AS DECIMAL(14, 2))) AS granted
  FROM transactions t LEFT JOIN payments p ON p.id = t.id GROUP BY user_id
)
SELECT u.id, order_user_id, r.rank_id, n.name AS rank_name, balance, coalesce(orders, 0) AS orders,
       CAST(coalesce(paid, 0) AS DECIMAL(24, 2)) AS bonus_paid, CAST(coalesce(granted, 0) AS DECIMAL(24, 2)) AS bonus_granted
FROM bonus_users u LEFT JOIN ranks r ON r.user_id = u.id LEFT JOIN bonus_ranks n ON n.id = r.rank_id
LEFT JOIN balances b ON b.user_id = u.id LEFT JOIN points p ON p.user_id = u.id
"""
