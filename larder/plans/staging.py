"""Staging loads: copy each source into ``stg`` by key and move its cursor.

* Bonus database tables are mirrored by ``id`` after an exclusive id cursor.
* Document versions are landed as canonical JSON after a tie-safe ``(update_ts, _id)``
  cursor, at most ``cap`` documents per run. They are appended to a version log, which the
  model layer reads, so versioned dimensions see every version. The current document per id
  is the log merged on read with a compacted snapshot; the snapshot is rewritten once a
  catch-up ends.
* API records are read in runs of pages after an offset cursor and stamped with the load time.

The runs of a backlog are consecutive stretches of one order, so all of them are numbered in
one pass and landed in one write: a backlog takes the same number of jobs however many runs it
holds. Data and cursor are published in one commit; a repeated load changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import config as C
from larder.functions.json import MICROS_FORMAT, canonical_json
from larder.operators.merge import latest_per_key, upsert
from larder.operators.positions import with_positions
from larder.operators.quality import failed_rules, split_by_reasons
from larder.sources.listing import TableListing, listing_runs
from larder.warehouse.store import Cursor, Warehouse


@dataclass
class RunReport:
    """What one loader run read and where it left its cursor."""

    rows_read: int
    cursor: Cursor | None


def _id_cursor(wh: Warehouse, layer: str, key: str) -> int:
    saved = wh.cursor(layer, key)
    return C.START_ID if saved is None or saved.last_loaded_id is None else saved.last_loaded_id


# ------------------------------------------------------------------ bonus database

def stage_by_id(wh: Warehouse, source: DataFrame, table: str, workflow: str) -> RunReport:
    """Mirror every source row with ``id`` above the cursor into ``stg.table`` (upsert on id)."""
    after = _id_cursor(wh, "stg", workflow)
    delta = source.where(F.col("id") > F.lit(after))
    stats = delta.agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")).first()
    if not stats["rows"]:
        return RunReport(0, wh.cursor("stg", workflow))
    cursor = Cursor(last_loaded_id=int(stats["max_id"]))
    with wh.one_commit():
        wh.replace("stg", table, upsert(wh.read("stg", table), delta, ["id"]))
        wh.save_cursor("stg", workflow, cursor)
    return RunReport(int(stats["rows"]), cursor)


def append_new_ids(wh: Warehouse, rows: DataFrame, table: str, low: int) -> None:
    """Append the rows whose id is not stored yet. Only stored ids from ``low`` on are
    checked (a filter Parquet statistics can prune), and rows are compared with them only if
    there are any, as after a load that stopped halfway."""
    stored = wh.read("stg", table).where(F.col("id") >= F.lit(low)).select("id")
    wh.append("stg", table, rows if stored.isEmpty() else rows.join(stored, "id", "left_anti"))


def stage_log_by_id(wh: Warehouse, source: DataFrame, table: str, workflow: str) -> RunReport:
    """Mirror an append-only source (rows never change once written) by id: rows above the
    cursor are appended unless a repeated run stored them already."""
    after = _id_cursor(wh, "stg", workflow)
    delta = source.where(F.col("id") > F.lit(after))
    stats = delta.agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")).first()
    if not stats["rows"]:
        return RunReport(0, wh.cursor("stg", workflow))
    cursor = Cursor(last_loaded_id=int(stats["max_id"]))
    with wh.one_commit():
        append_new_ids(wh, delta, table, after + 1)
        wh.save_cursor("stg", workflow, cursor)
    return RunReport(int(stats["rows"]), cursor)


def rank_rules() -> dict:
    """Staging rules of loyalty ranks."""
    return {
        "bonus_percent_nonnegative": F.col("bonus_percent") >= 0,
        "min_payment_threshold_nonnegative": F.col("min_payment_threshold") >= 0,
        "name_max_2048": F.length("name") <= 2048,
    }


def stage_ranks_run(wh: Warehouse, source: DataFrame, cap: int = 1) -> RunReport:
    """One run of the rank mirror: the ``cap`` lowest ids above the cursor.

    Rows breaking a staging rule go to the quarantine with their failed rules; the cursor
    still moves past them so later rows load.
    """
    after = _id_cursor(wh, "stg", C.WF_STG_BONUS_RANKS)
    batch = source.where(F.col("id") > F.lit(after)).orderBy("id").limit(cap)
    rows = batch.collect()  # at most ``cap`` rows
    if not rows:
        return RunReport(0, wh.cursor("stg", C.WF_STG_BONUS_RANKS))
    batch = wh.spark.createDataFrame(rows, source.schema)
    good, bad = split_by_reasons(batch, failed_rules(rank_rules()))
    wh.replace("stg", "bonussystem_ranks", upsert(wh.read("stg", "bonussystem_ranks"), good, ["id"]))
    wh.quarantine(
        "bonus_ranks",
        bad.select(F.col("id").alias("record_key"), "reasons", F.to_json(F.struct("id", "name")).alias("payload")),
    )
    cursor = Cursor(last_loaded_id=max(r["id"] for r in rows))
    wh.save_cursor("stg", C.WF_STG_BONUS_RANKS, cursor)
    return RunReport(len(rows), cursor)


def run_until_empty(step, *args, **kwargs) -> list[RunReport]:
    """Repeat a loader run until one reads nothing; returns every run, the empty one included."""
    reports = []
    while True:
        report = step(*args, **kwargs)
        reports.append(report)
        if report.rows_read == 0:
            return reports


# ------------------------------------------------------------------ documents

def _pair_cursor(wh: Warehouse, layer: str, workflow: str) -> tuple[dt.datetime, str]:
    saved = wh.cursor(layer, workflow)
    if saved is None or saved.last_loaded_ts is None:
        return C.START_TS, None
    return saved.last_loaded_ts, saved.last_loaded_key


def after_pair(ts_col: str, key_col: str, ts: dt.datetime, key: str | None):
    """``(ts_col, key_col) > (ts, key)``; with no key, everything after ``ts``."""
    if key is None:
        return F.col(ts_col) > F.lit(ts)
    return (F.col(ts_col) > F.lit(ts)) | ((F.col(ts_col) == F.lit(ts)) & (F.col(key_col) > F.lit(key)))


def next_document_batch(source: DataFrame, ts: dt.datetime, key: str | None, cap: int | None) -> DataFrame:
    """Distinct ``(update_ts, _id)`` versions after the cursor, oldest first, at most ``cap``.

    Exact repeats count once. A batch edge may fall between documents sharing an
    ``update_ts``; the next batch, started from the last pair taken, returns the rest.
    """
    delta = source.where(after_pair("update_ts", "_id", ts, key)).dropDuplicates(["_id", "update_ts"])
    if cap is not None:
        delta = delta.orderBy("update_ts", "_id").limit(cap)
    return delta


def land_documents(batch: DataFrame) -> DataFrame:
    """Wrap document versions as ``(object_id, object_value, update_ts)``."""
    return batch.select(
        F.col("_id").alias("object_id"),
        canonical_json(batch).alias("object_value"),
        F.col("update_ts"),
    )


def land_document_batch(wh: Warehouse, landed: DataFrame, table: str) -> str:
    """Append landed versions to the table's version log; the cost is that of the batch.

    The current document per id is read by :func:`current_documents` and rewritten only
    when the log is compacted.
    """
    return wh.append("stg", f"{table}_versions", landed)


def current_documents(wh: Warehouse, table: str) -> DataFrame:
    """The newest landed version of each document: the compacted snapshot merged with the
    log parts appended after it. A version older than the stored one never wins."""
    snapshot = wh.read("stg", table)
    pending = wh.read_since("stg", f"{table}_versions", wh.covers("stg", table))
    if wh.last_commit("stg", f"{table}_versions") <= wh.covers("stg", table):
        return snapshot
    return latest_per_key(snapshot.unionByName(pending), ["object_id"], ["update_ts"])


def land_versions(wh: Warehouse, landed: DataFrame, table: str) -> dict[str, str]:
    """Append each distinct version to the table's version log, with the newest of each document in a
    directory of their own; returns the directories by ``newest``. The documents are shuffled once."""
    newest_first = Window.partitionBy("object_id").orderBy(F.desc("update_ts"))
    later = F.lag("update_ts").over(newest_first)
    versions = landed.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") != F.col("update_ts")))
    return wh.append_split("stg", f"{table}_versions", versions.withColumn("newest", F.col("later").isNull()), "newest")


def compact_documents(wh: Warehouse, table: str) -> None:
    """Rewrite the current-document snapshot to include every landed version."""
    last = wh.last_commit("stg", f"{table}_versions")
    if last > wh.covers("stg", table) or not wh.has("stg", table):
        wh.replace("stg", table, current_documents(wh, table), covers=last)


def add_newest_documents(wh: Warehouse, table: str, newest: DataFrame) -> None:
    """Rewrite the snapshot with ``newest``, one version per document and all that was landed since.

    Only ids and times are compared. Documents found on both sides are usually few, and the
    optimizer then leaves them out where they are read instead of shuffling every document.
    """
    stored = wh.read("stg", table)
    times = stored.select("object_id", F.col("update_ts").alias("stored_ts"))
    on_both = newest.select("object_id", "update_ts").join(times, "object_id").persist()
    on_both.count()  # held first, so that its true size is known when the joins are planned
    kept = stored.join(on_both.where("update_ts >= stored_ts").select("object_id"), "object_id", "left_anti")
    added = newest.join(on_both.where("update_ts < stored_ts").select("object_id"), "object_id", "left_anti")
    wh.replace("stg", table, kept.unionByName(added), covers=wh.last_commit("stg", f"{table}_versions"))
    on_both.unpersist()


# ------------------------------------------------------------------ delivery-service API

def next_load_time(wh: Warehouse, table: str, column: str) -> dt.datetime:
    """The run's load time: now in whole seconds, and always after the previous run's."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if not wh.has("stg", table):
        return now
    last = wh.read("stg", table).agg(F.max(column)).first()[0]
    return now if last is None or now > last else last + dt.timedelta(seconds=1)


def land_api_batch(
    wh: Warehouse,
    read: DataFrame,
    table: str,
    envelope,
    load_time: dt.datetime,
    offset_col: str = "api_offset",
) -> None:
    """Upsert API records on their key with ``updated_at`` set to the batch's load time,
    whether the record changed or not. The highest offset wins, in whatever order batches come."""
    staged = envelope(read, offset_col).withColumn("updated_at", F.lit(load_time).cast("timestamp_ntz"))
    # Records are seldom listed twice: only those that are get shuffled to find the latest.
    repeated = staged.groupBy("object_id").count().where("count > 1").select(F.col("object_id").alias("repeated_id")).persist()
    repeated.count()  # held first, so that its true size is known when the joins are planned
    is_repeated = F.col("object_id").eqNullSafe(F.col("repeated_id"))
    copies = latest_per_key(staged.join(repeated, is_repeated, "left_semi"), ["object_id"], ["api_offset"])
    latest = staged.join(repeated, is_repeated, "left_anti").unionByName(copies)
    wh.replace("stg", table, upsert(wh.read("stg", table), latest, ["object_id"], order=["api_offset"], one_per_key=True))
    repeated.unpersist()


def run_reports(runs: DataFrame, last: str, cursor) -> list[RunReport]:
    """What each run of a backlog read (``runs`` has its number in ``run``) and where it left the
    cursor, made by ``cursor`` from the run's greatest ``last``; one small row per run."""
    found = runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows"), F.max(last).alias("last")).orderBy("run").collect()
    return [RunReport(int(run["rows"]), cursor(run["last"])) for run in found]


def stage_listing(wh: Warehouse, listing: TableListing, table: str, workflow: str, page_cap: int, envelope) -> list[RunReport]:
    """Read an API listing to its end in runs of up to ``page_cap`` pages; the last, empty run is reported as well."""
    saved = wh.cursor("stg", workflow)
    after = C.START_ID if saved is None or saved.last_loaded_offset is None else saved.last_loaded_offset
    read, runs = listing.backlog(after, page_cap)
    reports = run_reports(runs, listing.offset_col, lambda last: Cursor(last_loaded_offset=int(last)))
    if reports:
        with wh.one_commit():
            land_api_batch(wh, read, table, envelope, next_load_time(wh, table, "updated_at"), listing.offset_col)
            wh.save_cursor("stg", workflow, reports[-1].cursor)
    return [*reports, RunReport(0, wh.cursor("stg", workflow))]


def log_listing(wh: Warehouse, records: DataFrame, starts: DataFrame, listing: str, key_col: str, page_cap: int) -> RunReport:
    """Read a listing whose server sets the page sizes to its end and log which run and page read each record.

    ``starts`` has in ``first_offset`` where pages begin. Runs take ``page_cap`` pages each after the
    saved cursor and are numbered on from earlier loads. The log and the cursor are published
    together, so a load in which any page fails leaves both as they were.
    """
    workflow = f"{listing}_listing_log_workflow"
    saved = wh.cursor("stg", workflow)
    after = saved.last_loaded_offset if saved else C.START_ID
    earlier = wh.read("stg", "api_listing_log").where(F.col("listing") == listing).agg(F.coalesce(F.max("run_no"), F.lit(0))).first()[0]
    fresh = records.where(F.col("api_offset") > F.lit(after)).select("api_offset", F.col(key_col).alias("record_id"))
    read = listing_runs(fresh, starts, page_cap).select(
        F.lit(listing).alias("listing"), "api_offset", "record_id", (F.col("run_no") + earlier).cast("int").alias("run_no"), "page_no"
    )
    with wh.one_commit():
        written = wh.spark.read.parquet(wh.append("stg", "api_listing_log", read))
        rows, last = written.agg(F.count(F.lit(1)), F.max("api_offset")).first()
        if not rows:
            return RunReport(0, saved)
        cursor = Cursor(last_loaded_offset=int(last))
        wh.save_cursor("stg", workflow, cursor)
    return RunReport(int(rows), cursor)


def courier_envelope(batch: DataFrame, offset_col: str = "api_offset") -> DataFrame:
    return batch.select(
        F.col("_id").alias("object_id"),
        canonical_json(batch, ["_id", "name"]).alias("object_value"),
        F.col(offset_col).cast("long").alias("api_offset"),
    )


def delivery_envelope(batch: DataFrame, offset_col: str = "api_offset") -> DataFrame:
    fields = [c for c in batch.columns if c != offset_col]
    return batch.select(
        F.col("delivery_id").alias("object_id"),
        canonical_json(batch, fields, MICROS_FORMAT).alias("object_value"),
        F.col("order_ts").alias("object_ts"),
        F.col(offset_col).cast("long").alias("api_offset"),
    )


# ------------------------------------------------------------------ whole-source loads

def stage_bonus_users(wh: Warehouse, source: DataFrame) -> list[RunReport]:
    return [stage_by_id(wh, source, "bonussystem_users", C.WF_STG_BONUS_USERS)]


def stage_bonus_events(wh: Warehouse, source: DataFrame) -> list[RunReport]:
    return [stage_log_by_id(wh, source, "bonussystem_events", C.WF_STG_BONUS_EVENTS)]


def stage_bonus_ranks(wh: Warehouse, source: DataFrame) -> list[RunReport]:
    return run_until_empty(stage_ranks_run, wh, source)


def stage_documents(wh: Warehouse, source: DataFrame, table: str, workflow: str, cap: int | None) -> list[RunReport]:
    """Land documents in runs of at most ``cap`` until caught up, then compact the snapshot.

    The keys of pending versions get their global position in ``(update_ts, _id)`` order (a
    distributed pass, see ``with_positions``); run ``n`` is positions ``n * cap`` up to the next
    run. The documents themselves are not sorted. The last, empty run is reported as well.
    """
    ts, key = _pair_cursor(wh, "stg", workflow)
    pending = source.where(after_pair("update_ts", "_id", ts, key))
    run = F.lit(0) if cap is None else F.floor(F.col("position") / F.lit(cap))
    positioned = with_positions(pending.select("update_ts", "_id").distinct(), ["update_ts", "_id"]).withColumn("run", run.cast("long"))
    last = positioned.withColumn("last", F.struct("update_ts", "_id"))
    reports = run_reports(last, "last", lambda last: Cursor(last_loaded_ts=last["update_ts"], last_loaded_key=last["_id"]))
    if reports:
        first = not wh.has("stg", table) and not wh.has("stg", f"{table}_versions")
        compacted = wh.has("stg", table) and wh.last_commit("stg", f"{table}_versions") <= wh.covers("stg", table)
        with wh.one_commit():
            landed = land_versions(wh, land_documents(pending), table)
            wh.save_cursor("stg", workflow, reports[-1].cursor)
        if first:  # the newest versions landed are all current documents
            wh.share("stg", table, landed["true"], covers=wh.last_commit("stg", f"{table}_versions"))
        elif compacted:
            add_newest_documents(wh, table, wh.spark.read.schema(wh.schema("stg", table)).parquet(landed["true"]))
        else:
            compact_documents(wh, table)
    return [*reports, RunReport(0, wh.cursor("stg", workflow))]


def stage_user_documents(wh: Warehouse, source: DataFrame, cap: int | None = C.DOCUMENT_BATCH_CAP) -> list[RunReport]:
    return stage_documents(wh, source, "ordersystem_users", C.WF_STG_USER_DOCS, cap)


def stage_restaurant_documents(
    wh: Warehouse, source: DataFrame, cap: int | None = C.DOCUMENT_BATCH_CAP
) -> list[RunReport]:
    return stage_documents(wh, source, "ordersystem_restaurants", C.WF_STG_RESTAURANT_DOCS, cap)


def stage_order_documents(wh: Warehouse, source: DataFrame, cap: int | None = C.DOCUMENT_BATCH_CAP) -> list[RunReport]:
    return stage_documents(wh, source, "ordersystem_orders", C.WF_STG_ORDER_DOCS, cap)


def stage_couriers(wh: Warehouse, listing: TableListing, page_cap: int = C.COURIER_PAGE_CAP) -> list[RunReport]:
    return stage_listing(wh, listing, "deliverysystem_couriers", C.WF_STG_COURIERS, page_cap, courier_envelope)


def stage_deliveries(wh: Warehouse, listing: TableListing, page_cap: int = C.DELIVERY_PAGE_CAP) -> list[RunReport]:
    return stage_listing(wh, listing, "deliverysystem_deliveries", C.WF_STG_DELIVERIES, page_cap, delivery_envelope)
