"""Marts (the ``cdm`` layer): the daily restaurant settlement and the monthly courier payouts.

Both are recomputed in full from the model on each refresh. Amounts are summed exactly as
decimals and rounded once, half away from zero, when stored. A refresh computes the report,
quarantines rows that break its rules, checks the key is unique, and only then replaces the
previous report; if a check fails the previous report stays whole and readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config as C
from larder.functions.money import dec, round_money
from larder.functions.tiers import courier_order_sum
from larder.operators.quality import assert_unique, set_aside, failed_rules, null_columns
from larder.schemas import COURIER_PAYMENTS_REPORT, SETTLEMENT_REPORT
from larder.warehouse.store import Warehouse

FEE_SHARE = "0.25"  # processing fee: a quarter of the order total
TIP_SHARE = "0.95"  # couriers keep 95% of tips
SETTLEMENT_FIRST_DAY = dt.date(2022, 1, 1)
SETTLEMENT_LAST_DAY = dt.date(2049, 12, 31)

SETTLEMENT_AMOUNTS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)


def open_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("active_to") == F.lit(C.OPEN_END))


# ------------------------------------------------------------------ settlement

def settlement_rows(wh: Warehouse) -> DataFrame:
    """Settlement rows after rounding and before validation.

    Sales lines of CLOSED orders, grouped by the order's date and the restaurant version
    the order points to. Only orders pointing to an open version count, so an order whose
    restaurant was renamed after the order loaded leaves the report (kept as in the source
    system's rule). Lines are first rolled up per order, so the fact joins the orders once
    per order rather than once per line and ``orders_count`` needs no distinct count.
    """
    fact = wh.read("dds", "fct_product_sales")
    per_order = (
        fact.groupBy("order_id")
        .agg(
            F.sum("total_sum").alias("total_sum"),
            F.sum("bonus_payment").alias("bonus_payment"),
            F.sum("bonus_grant").alias("bonus_grant"),
        )
    )
    orders = (
        wh.read("dds", "dm_orders")
        .where(F.col("order_status") == F.lit(C.CLOSED))
        .select(F.col("id").alias("order_id"), "timestamp_id", F.col("restaurant_id").alias("restaurant_sk"))
    )
    times = wh.read("dds", "dm_timestamps").select(F.col("id").alias("timestamp_id"), F.col("date").alias("settlement_date"))
    restaurants = open_versions(wh.read("dds", "dm_restaurants")).select(
        F.col("id").alias("restaurant_sk"), "restaurant_id", "restaurant_name"
    )
    # The sums join last, so they are shuffled once.
    joined = per_order.join(orders.join(times, "timestamp_id").join(restaurants, "restaurant_sk"), "order_id")
    sums = joined.groupBy("settlement_date", "restaurant_id", "restaurant_name").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_paid"),
        F.sum("bonus_grant").alias("bonus_granted"),
    )
    fee = F.col("total") * dec(FEE_SHARE)
    return sums.select(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        F.col("orders_count").cast("int").alias("orders_count"),
        round_money(F.col("total")).alias("orders_total_sum"),
        round_money(F.col("bonus_paid")).alias("orders_bonus_payment_sum"),
        round_money(F.col("bonus_granted")).alias("orders_bonus_granted_sum"),
        round_money(fee).alias("order_processing_fee"),
        round_money(F.col("total") - F.col("bonus_paid") - fee).alias("restaurant_reward_sum"),
    )


def settlement_rules() -> dict:
    return {
        "amounts_nonnegative": F.least(*[F.col(c) >= 0 for c in SETTLEMENT_AMOUNTS]),
        "date_in_range": F.col("settlement_date").between(F.lit(SETTLEMENT_FIRST_DAY), F.lit(SETTLEMENT_LAST_DAY)),
        "no_nulls": F.size(null_columns(SETTLEMENT_REPORT.names)) == 0,
    }


def settlement_checked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("failed_rules", failed_rules(settlement_rules()))


def refresh_settlement_report(wh: Warehouse, on_error: str = "quarantine") -> DataFrame:
    """Recompute the settlement report, quarantine failing rows, check, then replace it.

    With ``on_error="fail"``, any failing row leaves the report as it was and raises.
    """
    # Computed once: the check, the quarantine and the replacement read the same rows.
    checked = settlement_checked(settlement_rows(wh)).persist()
    try:
        accepted = checked.where(F.size("failed_rules") == 0).select(*SETTLEMENT_REPORT.names)
        rejected = checked.where(F.size("failed_rules") > 0)
        assert_unique(accepted, ["settlement_date", "restaurant_id"], "dm_settlement_report")
        set_aside(
            wh,
            "dm_settlement_report",
            rejected.select(
                F.concat_ws("|", "restaurant_id", F.col("settlement_date").cast("string")).alias("record_key"),
                F.col("failed_rules").alias("reasons"),
                F.to_json(F.struct(*SETTLEMENT_REPORT.names)).alias("payload"),
            ),
            on_error,
        )
        wh.replace("cdm", "dm_settlement_report", accepted)
    finally:
        checked.unpersist()
    return wh.read("cdm", "dm_settlement_report")


# ------------------------------------------------------------------ courier payments

def order_totals(wh: Warehouse) -> DataFrame:
    """Sales total per order surrogate id (an aggregate joined before the deliveries, so a
    delivery is not multiplied by its order's lines)."""
    return (
        wh.read("dds", "fct_product_sales")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_sum").alias("order_total"))
    )


def courier_month_groups(wh: Warehouse) -> DataFrame:
    """Unrounded sums per courier and month; a courier without deliveries gives one row with
    null year and month and no orders.

    Deliveries are aggregated per courier and month before the couriers are attached, so
    the large joins stream the deliveries (adaptive execution can split a courier holding a
    large share of them) and the couriers join only the small aggregate.
    """
    couriers = wh.read("dds", "dm_couriers").select(
        F.col("id").alias("courier_id"), F.col("origin_id").alias("courier_origin_id"), F.col("name").alias("courier_name")
    )
    deliveries = wh.read("dds", "dm_deliveries").select("courier_id", "order_id", "timestamp_id", "rate", "tip_sum")
    times = wh.read("dds", "dm_timestamps").select(F.col("id").alias("timestamp_id"), "year", "month")
    totals = order_totals(wh).select("order_id", "order_total")
    per_month = (
        deliveries.join(times, "timestamp_id", "left")
        .join(totals, "order_id", "left")
        .groupBy("courier_id", "year", "month")
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("order_total").alias("total"),
            F.sum("rate").alias("rate_sum"),
            F.count("rate").alias("rate_count"),
            F.sum("tip_sum").alias("tips"),
            F.count("order_id").alias("deliveries"),
        )
    )
    return couriers.join(per_month, "courier_id", "left").select(
        "courier_id",
        "courier_origin_id",
        "courier_name",
        "year",
        "month",
        F.coalesce("orders_count", F.lit(0)).alias("orders_count"),
        "total",
        "rate_sum",
        F.coalesce("rate_count", F.lit(0)).alias("rate_count"),
        "tips",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
    )


def mean_rating(rate_sum: str, rate_count: str):
    """``rate_sum / rate_count`` rounded once, half away from zero, to 2 places.

    Computed with integer division (ratings are non-negative), so no intermediate rounding
    can move a mean across a boundary; null when there are no ratings.
    """
    hundredths = F.expr(f"({rate_sum} * 200 + {rate_count}) div (2 * {rate_count})")
    return F.when(F.col(rate_count) > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(C.RATING))


def courier_payment_rows(wh: Warehouse) -> DataFrame:
    """Courier payment rows after rounding and before validation."""
    g = courier_month_groups(wh)
    order_sum = courier_order_sum(F.col("total"), F.col("rate_sum"), F.col("rate_count"))
    return g.select(
        "courier_origin_id",
        "courier_id",
        "courier_name",
        F.col("year").cast("smallint").alias("settlement_year"),
        F.col("month").cast("smallint").alias("settlement_month"),
        F.col("orders_count").cast("int").alias("orders_count"),
        round_money(F.col("total")).alias("orders_total_sum"),
        mean_rating("rate_sum", "rate_count").alias("rate_avg"),
        round_money(F.col("total") * dec(FEE_SHARE)).alias("order_processing_fee"),
        round_money(order_sum).alias("courier_order_sum"),
        round_money(F.col("tips")).alias("courier_tips_sum"),
        round_money(order_sum + F.col("tips") * dec(TIP_SHARE)).alias("courier_reward_sum"),
    )


def refresh_courier_payments_report(wh: Warehouse, on_error: str = "quarantine") -> DataFrame:
    """Recompute the courier report, quarantine rows holding a null, check, then replace it.

    With ``on_error="fail"``, any such row leaves the report as it was and raises.
    """
    rows = courier_payment_rows(wh).withColumn("null_columns", null_columns(COURIER_PAYMENTS_REPORT.names)).persist()
    accepted = rows.where(F.size("null_columns") == 0).select(*COURIER_PAYMENTS_REPORT.names)
    rejected = rows.where(F.size("null_columns") > 0)
    assert_unique(accepted, ["settlement_year", "settlement_month", "courier_id"], "dm_courier_payments_report")
    set_aside(
        wh,
        "dm_courier_payments_report",
        rejected.select(
            F.concat_ws(
                "|", "courier_origin_id", F.col("settlement_year").cast("string"), F.col("settlement_month").cast("string")
            ).alias("record_key"),
            F.col("null_columns").alias("reasons"),
            F.to_json(F.struct(*COURIER_PAYMENTS_REPORT.names)).alias("payload"),
        ),
        on_error,
    )
    wh.replace("cdm", "dm_courier_payments_report", accepted)
    rows.unpersist()
    return wh.read("cdm", "dm_courier_payments_report")
