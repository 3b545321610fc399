"""Operators and column functions on small rows built in the test, including odd ones."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.config import OPEN_END
from larder.functions.json import canonical_json, parse_bonus_transaction, quantity_value
from larder.functions.time import cut_to_second
from larder.operators.merge import latest_per_key, scd2_merge, upsert
from larder.operators.positions import with_positions
from larder.operators.quality import failed_rules, null_columns
from larder.plans import staging
from larder.plans.marts import mean_rating
from larder.plans.model import parse_events, rejection_reason, valid_payment_lines
from larder.sources.tables import read_source
from larder.warehouse.store import Warehouse

T0 = dt.datetime(2022, 3, 1)


def test_latest_per_key_keeps_newest_and_collapses_copies(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "z"), ("a", 3, "z"), ("b", 2, None)], "k string, v int, name string"
    )
    got = sorted(latest_per_key(df, ["k"], ["v"]).collect())
    assert [tuple(r) for r in got] == [("a", 3, "z"), ("b", 2, None)]


def test_upsert_keeps_ids_and_never_goes_back(spark):
    target = spark.createDataFrame([(1, "a", "old", 5)], "id long, k string, v string, ts int")
    batch = spark.createDataFrame([("a", "new", 6), ("b", "b1", 1), ("a", "older", 4)], "k string, v string, ts int")
    merged = {r.k: r for r in upsert(target, batch, ["k"], order=["ts"], id_col="id").collect()}
    assert merged["a"].id == 1 and merged["a"].v == "new"
    assert merged["b"].id > 1
    stale = spark.createDataFrame([("a", "stale", 2)], "k string, v string, ts int")
    again = {r.k: r for r in upsert(target, stale, ["k"], order=["ts"], id_col="id").collect()}
    assert again["a"].v == "old"


def _dim(spark, rows):
    return spark.createDataFrame(rows, "id long, k string, name string, active_from timestamp_ntz, active_to timestamp_ntz")


def _versions(spark, rows):
    return spark.createDataFrame(rows, "k string, active_from timestamp_ntz, name string")


def test_scd2_on_change_opens_rows_only_for_new_names(spark):
    empty = _dim(spark, [])
    versions = _versions(
        spark,
        [("r", T0, "A"), ("r", T0 + dt.timedelta(days=1), "A"), ("r", T0 + dt.timedelta(days=2), "B"),
         ("r", T0 + dt.timedelta(days=3), "A")],
    )
    merged, stale = scd2_merge(empty, versions, "k", ["name"], tracked=["name"])
    rows = sorted(merged.collect(), key=lambda r: r.active_from)
    assert [r.name for r in rows] == ["A", "B", "A"]
    assert rows[0].active_to == rows[1].active_from and rows[-1].active_to == OPEN_END
    assert len({r.id for r in rows}) == 3 and stale.count() == 0


def test_scd2_replay_is_a_no_op_and_closes_on_later_change(spark):
    target = _dim(spark, [(7, "r", "A", T0, OPEN_END)])
    replay, _ = scd2_merge(target, _versions(spark, [("r", T0, "A")]), "k", ["name"], tracked=["name"])
    assert [tuple(r) for r in replay.collect()] == [(7, "r", "A", T0, OPEN_END)]
    later = T0 + dt.timedelta(hours=5)
    merged, _ = scd2_merge(target, _versions(spark, [("r", later, "B")]), "k", ["name"], tracked=["name"])
    rows = {r.name: r for r in merged.collect()}
    assert rows["A"].id == 7 and rows["A"].active_to == later and rows["B"].active_to == OPEN_END


def test_scd2_every_version_and_out_of_order_versions(spark):
    target = _dim(spark, [(1, "p", "A", T0, OPEN_END)])
    versions = _versions(spark, [("p", T0 + dt.timedelta(days=1), "A"), ("p", T0 - dt.timedelta(days=1), "Z")])
    merged, stale = scd2_merge(target, versions, "k", ["name"])
    assert merged.count() == 2
    assert [r.name for r in stale.collect()] == ["Z"]


def test_canonical_json_sorts_keys_and_keeps_text(spark):
    df = spark.createDataFrame(
        [("x1", "Пельмени", (2, None), T0.replace(microsecond=123456))],
        "b_id string, a_name string, nested struct<z:int, a:string>, ts timestamp_ntz",
    )
    text = df.select(canonical_json(df).alias("j")).first().j
    assert text.index('"a_name"') < text.index('"b_id"') < text.index('"nested"') < text.index('"ts"')
    assert text.index('"a":null') < text.index('"z":2')
    assert "Пельмени" in text and '"2022-03-01 00:00:00"' in text
    assert json.loads(text)["nested"] == {"a": None, "z": 2}


def test_bonus_payload_parsing_and_rejections(spark):
    # Payloads made up for the test, including a truncated one and a quoted quantity.
    good = json.dumps({"order_id": "o", "product_payments": [{"product_id": "p", "quantity": "2", "price": 1.5,
                                                               "bonus_payment": 0, "bonus_grant": 0.1}]})
    rows = [
        (1, good),
        (2, '{"order_id": "o", "product_paym'),
        (3, json.dumps({"product_payments": []})),
        (4, json.dumps({"order_id": "o", "product_payments": {"x": 1}})),
        (5, json.dumps({"order_id": "o", "product_payments": [{"product_id": "p", "quantity": 1.5, "price": 1,
                                                                "bonus_payment": 0, "bonus_grant": 0}]})),
        (6, json.dumps({"order_id": "o", "product_payments": []})),
    ]
    df = parse_bonus_transaction(spark.createDataFrame(rows, "id long, event_value string"))
    reasons = dict(df.select("id", rejection_reason().alias("r")).collect())
    assert reasons == {1: None, 2: "invalid_json", 3: "missing_order_id", 4: "missing_payments", 5: "bad_line", 6: None}
    quantity = df.where("id = 1").select(quantity_value(F.col("p.lines")[0]["quantity"])).first()[0]
    assert quantity == 2


def test_payment_element_that_is_no_object_rejects_its_event_and_keeps_the_other_lines(spark):
    line = '{"product_id": "a", "quantity": 2, "price": 1.5, "bonus_payment": 0, "bonus_grant": 0}'
    quoted = json.dumps(line)
    odd = ["1", '"text"', "null", f"[{line}]", quoted, "true"]
    rows = [(n, "bonus_transaction", T0, f'{{"order_id": "o", "product_payments": [{e}, {line}]}}') for n, e in enumerate(odd)]
    events = parse_events(spark.createDataFrame(rows, "id long, event_type string, event_ts timestamp_ntz, event_value string"))
    assert {r.event_id: r.reason for r in events.collect()} == {n: "bad_line" for n in range(len(odd))}
    lines = sorted((r.event_id, r.line_pos, r.product_id, r.quantity) for r in valid_payment_lines(events).collect())
    assert lines == [row for n in range(len(odd)) for row in ((n, 0, None, None), (n, 1, "a", 2))]


def test_mean_rating_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(899, 200), (9, 2), (0, 3), (None, 0)], "rate_sum long, rate_count long")
    assert [r[0] for r in df.select(mean_rating("rate_sum", "rate_count")).collect()] == [
        Decimal("4.50"), Decimal("4.50"), Decimal("0.00"), None
    ]


def test_money_is_exact_decimal(spark):
    from larder.functions.money import to_money

    df = spark.createDataFrame([(3, 0.145)], "q int, p double")
    total = df.select((F.col("q") * to_money(F.col("p"))).cast("decimal(14,2)")).first()[0]
    assert total == Decimal("0.45")


def test_cut_to_second_never_rounds_up(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 1, 23, 59, 59, 999999),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(cut_to_second(F.col("t"))).collect()] == [dt.datetime(2022, 1, 1, 23, 59, 59), None]


def test_rules_and_null_columns(spark):
    df = spark.createDataFrame([(-1, None), (3, "x")], "a int, b string")
    got = df.select(failed_rules({"a_nonnegative": F.col("a") >= 0, "b_short": F.length("b") < 1}), null_columns(["a", "b"])).collect()
    assert got[0][0] == ["a_nonnegative"] and got[0][1] == ["b"]
    assert got[1][0] == ["b_short"] and got[1][1] == []


def test_positions_are_dense_in_order(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "k").repartition(7)
    rows = with_positions(df, ["k"]).collect()
    assert sorted((r.k, r.position) for r in rows) == [(k, i) for i, k in enumerate(range(0, 1000, 3))]


def test_upsert_shuffles_each_side_once(spark):
    target = spark.range(5).selectExpr("id", "concat('k', id) k", "'old' v", "5 ts").checkpoint()
    batch = spark.createDataFrame([("k1", "new", 6), ("k2", "stale", 4), ("k9", "first", 1), (None, "no key", 1)], "k string, v string, ts int").checkpoint()
    merged = upsert(target, batch, ["k"], order=["ts"], id_col="id", start_after=4, one_per_key=True)
    rows = {r.k: r for r in merged.collect()}
    assert {k: r.v for k, r in rows.items()} == {"k0": "old", "k1": "new", "k2": "old", "k3": "old", "k4": "old", "k9": "first", None: "no key"}
    assert rows["k1"].id == 1 and min(rows["k9"].id, rows[None].id) > 4 and rows["k9"].id != rows[None].id
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_a_later_catch_up_leaves_stored_documents_unshuffled(spark, warehouse_root):
    def docs(rows):
        return spark.createDataFrame(rows, "_id string, name string, login string, update_ts timestamp_ntz")

    wh = Warehouse(spark, warehouse_root)
    staging.stage_user_documents(wh, docs([("a", "A", "a", T0), ("b", "B", "b", T0), ("b", "B", "b", T0)]))
    later = T0 + dt.timedelta(days=1)
    staging.add_newest_documents(
        wh, "ordersystem_users", spark.createDataFrame([("a", "older", T0 - dt.timedelta(days=1)), ("b", "newer", later), ("c", "first", T0)],
                                                       "object_id string, object_value string, update_ts timestamp_ntz")
    )
    rows = {r.object_id: r.update_ts for r in wh.read("stg", "ordersystem_users").collect()}
    assert rows == {"a": T0, "b": later, "c": T0}
    assert wh.read("stg", "ordersystem_users").count() == 3


def test_only_exports_of_few_splits_are_spread_over_the_cores(spark, warehouse_root):
    cores = spark.sparkContext.defaultParallelism
    users = spark.range(1000).selectExpr("id", "cast(id as string) as order_user_id")
    for files in (1, cores - 1):
        users.repartition(files).write.parquet(f"{warehouse_root}/{files}/bonus_users.parquet")
    one, many = (read_source(spark, f"{warehouse_root}/{files}", "bonus_users") for files in (1, cores - 1))
    assert (one.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (cores, cores - 1)
    assert one.distinct().count() == many.distinct().count() == 1000
