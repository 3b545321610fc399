"""Reference SQL (DuckDB dialect) stating the first-load model over the source tables.

Written independently of the Spark code, as plain set logic over the source tables (views
named after them), so tests can compare each job's output with it. ``MODEL_TABLES_SQL`` is a
``WITH`` prefix defining the model after one load from empty; query statements follow it.
"""

MODEL_TABLES_SQL = """
WITH
current_users AS (
    SELECT * FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
dim_users AS (
    SELECT _id AS user_id, name AS user_name, login AS user_login
    FROM current_users WHERE name IS NOT NULL AND login IS NOT NULL
),
restaurant_versions AS (
    SELECT DISTINCT _id, update_ts, name FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND name IS NOT NULL
),
dim_restaurants AS (
    SELECT restaurant_id, restaurant_name, active_from,
           coalesce(lead(active_from) OVER (PARTITION BY restaurant_id ORDER BY active_from),
                    TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM (
        SELECT _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
               lag(name) OVER (PARTITION BY _id ORDER BY update_ts) AS previous_name
        FROM restaurant_versions
    )
    WHERE previous_name IS NULL OR previous_name <> restaurant_name
),
current_orders AS (
    SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
dim_timestamps AS (
    SELECT DISTINCT date_trunc('second', s.dttm) AS ts
    FROM (SELECT unnest(statuses) AS s FROM current_orders)
    WHERE s.status IN ('CLOSED', 'CANCELLED') AND year(s.dttm) BETWEEN 2022 AND 2499
),
dim_orders AS (
    SELECT o._id AS order_key, o.final_status AS order_status, o."user".id AS user_key,
           o.restaurant.id AS restaurant_key, date_trunc('second', o.date) AS ts
    FROM current_orders o
    JOIN dim_users u ON u.user_id = o."user".id
    JOIN dim_restaurants r ON r.restaurant_id = o.restaurant.id
                          AND r.active_to = TIMESTAMP '2099-12-31 00:00:00'
    JOIN dim_timestamps t ON t.ts = date_trunc('second', o.date)
),
restaurant_documents AS (
    SELECT DISTINCT ON (_id, update_ts) * FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
),
menu_items AS (
    SELECT _id AS restaurant_key, update_ts AS active_from, unnest(menu) AS m FROM restaurant_documents
),
dim_products AS (
    SELECT product_id, active_from, product_name, product_price, restaurant_key,
           coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from),
                    TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM (
        SELECT DISTINCT ON (m._id, active_from) m._id AS product_id, active_from, m.name AS product_name,
               CAST(m.price AS DECIMAL(14, 2)) AS product_price, restaurant_key
        FROM menu_items WHERE m.price IS NOT NULL AND m.price >= 0
    )
),
payment_events AS (
    SELECT id AS event_id, event_ts, event_value FROM bonus_outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
      AND json_extract_string(event_value, '$.order_id') IS NOT NULL
      AND json_type(event_value, '$.product_payments') = 'ARRAY'
),
raw_lines AS (
    SELECT e.event_id, CAST(i AS INTEGER) AS line_pos, e.event_ts,
           json_extract_string(e.event_value, '$.order_id') AS order_id,
           json_extract(e.event_value, '$.product_payments[' || i || ']') AS l
    FROM payment_events e, range(CAST(json_array_length(e.event_value, '$.product_payments') AS BIGINT)) AS t(i)
),
typed_lines AS (
    SELECT event_id, line_pos, event_ts, order_id,
           json_extract_string(l, '$.product_id') AS product_id,
           TRY_CAST(json_extract_string(l, '$.quantity') AS INTEGER) AS quantity,
           TRY_CAST(json_extract_string(l, '$.price') AS DECIMAL(14, 2)) AS price,
           TRY_CAST(json_extract_string(l, '$.bonus_payment') AS DECIMAL(14, 2)) AS bonus_payment,
           TRY_CAST(json_extract_string(l, '$.bonus_grant') AS DECIMAL(14, 2)) AS bonus_grant
    FROM raw_lines
),
accepted_lines AS (
    SELECT * FROM typed_lines WHERE event_id NOT IN (
        SELECT event_id FROM typed_lines
        WHERE quantity IS NULL OR price IS NULL OR bonus_payment IS NULL OR bonus_grant IS NULL
    )
),
fact AS (
    SELECT l.event_id, l.line_pos, o.order_key, l.product_id AS product_key, l.quantity AS count, l.price,
           CAST(l.quantity * l.price AS DECIMAL(14, 2)) AS total_sum, l.bonus_payment, l.bonus_grant
    FROM accepted_lines l
    JOIN dim_orders o ON o.order_key = l.order_id
    WHERE l.product_id IN (SELECT product_id FROM dim_products WHERE active_to = TIMESTAMP '2099-12-31 00:00:00')
      AND l.quantity >= 0 AND l.price >= 0 AND l.bonus_payment >= 0 AND l.bonus_grant >= 0
),
current_couriers AS (
    SELECT * FROM api_couriers QUALIFY row_number() OVER (PARTITION BY _id ORDER BY api_offset DESC) = 1
),
dim_couriers AS (
    SELECT _id AS origin_id, name FROM current_couriers WHERE name IS NOT NULL
),
current_deliveries AS (
    SELECT * FROM api_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY api_offset DESC) = 1
),
dim_deliveries AS (
    SELECT d.delivery_id AS delivery_key, d.order_id AS order_key, d.courier_id AS courier_key,
           date_trunc('second', d.order_ts) AS ts, CAST(d.tip_sum AS DECIMAL(14, 2)) AS tip_sum,
           CAST(d.rate AS SMALLINT) AS rate
    FROM current_deliveries d
    JOIN dim_couriers c ON c.origin_id = d.courier_id
    JOIN dim_orders o ON o.order_key = d.order_id
    JOIN dim_timestamps t ON t.ts = date_trunc('second', d.order_ts)
    WHERE d.rate BETWEEN 0 AND 5 AND d.tip_sum >= 0
),
settlement_rows AS (
    SELECT restaurant_id, restaurant_name, settlement_date, orders_count,
           CAST(round(total, 2) AS DECIMAL(14, 2)) AS orders_total_sum,
           CAST(round(bonus_paid, 2) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
           CAST(round(bonus_granted, 2) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
           CAST(round(total * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
           CAST(round(total - bonus_paid - total * 0.25, 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
    FROM (
        SELECT r.restaurant_id, r.restaurant_name, CAST(o.ts AS DATE) AS settlement_date,
               CAST(count(DISTINCT o.order_key) AS INTEGER) AS orders_count,
               sum(f.total_sum) AS total, sum(f.bonus_payment) AS bonus_paid, sum(f.bonus_grant) AS bonus_granted
        FROM fact f
        JOIN dim_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
        JOIN dim_restaurants r ON r.restaurant_id = o.restaurant_key
                              AND r.active_to = TIMESTAMP '2099-12-31 00:00:00'
        GROUP BY ALL
    )
),
settlement_report AS (
    SELECT * FROM settlement_rows
    WHERE orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0 AND orders_bonus_granted_sum >= 0
      AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0
      AND settlement_date BETWEEN DATE '2022-01-01' AND DATE '2049-12-31'
),
order_totals AS (
    SELECT order_key, count(*) AS line_count, sum(total_sum) AS total FROM fact GROUP BY order_key
),
courier_groups AS (
    SELECT c.origin_id AS courier_origin_id, c.name AS courier_name,
           CAST(year(d.ts) AS SMALLINT) AS settlement_year, CAST(month(d.ts) AS SMALLINT) AS settlement_month,
           CAST(count(DISTINCT d.order_key) AS INTEGER) AS orders_count, count(d.delivery_key) AS deliveries,
           sum(ot.total) AS total, sum(d.rate) AS rate_sum, count(d.rate) AS rate_count, sum(d.tip_sum) AS tips
    FROM dim_couriers c
    LEFT JOIN dim_deliveries d ON d.courier_key = c.origin_id
    LEFT JOIN order_totals ot ON ot.order_key = d.order_key
    GROUP BY ALL
),
courier_tiers AS (
    SELECT *,
           CASE WHEN rate_count > 0 AND rate_sum < 4 * rate_count THEN 0.05
                WHEN rate_count > 0 AND rate_sum < 4.5 * rate_count THEN 0.07
                WHEN rate_count > 0 AND rate_sum < 4.9 * rate_count THEN 0.08
                ELSE 0.10 END AS tier_percent,
           CASE WHEN rate_count > 0 AND rate_sum < 4 * rate_count THEN 100
                WHEN rate_count > 0 AND rate_sum < 4.5 * rate_count THEN 150
                WHEN rate_count > 0 AND rate_sum < 4.9 * rate_count THEN 175
                ELSE 200 END AS tier_floor
    FROM courier_groups
),
courier_rows AS (
    SELECT courier_origin_id, courier_name, settlement_year, settlement_month, orders_count,
           CAST(round(total, 2) AS DECIMAL(14, 2)) AS orders_total_sum,
           CAST(CASE WHEN rate_count > 0 THEN round(CAST(rate_sum AS DECIMAL(38, 10)) / rate_count, 2) END
                AS DECIMAL(3, 2)) AS rate_avg,
           CAST(round(total * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
           CAST(round(greatest(coalesce(tier_percent * total, tier_floor), tier_floor), 2) AS DECIMAL(14, 2))
               AS courier_order_sum,
           CAST(round(tips, 2) AS DECIMAL(14, 2)) AS courier_tips_sum,
           CAST(round(greatest(coalesce(tier_percent * total, tier_floor), tier_floor) + tips * 0.95, 2)
                AS DECIMAL(14, 2)) AS courier_reward_sum,
           tier_percent, tier_floor, total, deliveries
    FROM courier_tiers
)
"""
