"""Whole-warehouse runs: stage every source, build the model in dependency order, refresh
both marts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from larder.config import DEFAULT_PAGE_SIZE
from larder.plans import marts, model, staging
from larder.session import new_run_folder
from larder.sources.listing import TableListing
from larder.sources.tables import SourceFolder
from larder.warehouse.store import Warehouse

ALL_SOURCES = (
    "bonus_ranks",
    "bonus_users",
    "bonus_outbox",
    "user_docs",
    "restaurant_docs",
    "order_docs",
    "api_couriers",
    "api_deliveries",
)


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``, or a new one below the shared checkpoint folder."""
    return Warehouse(spark, root or new_run_folder(spark, "warehouse"))


def stage_sources(wh: Warehouse, src: SourceFolder, names: Iterable[str] = ALL_SOURCES, page_size: int = DEFAULT_PAGE_SIZE) -> dict:
    """Run each staging loader until caught up."""
    runs = {}
    loaders = {
        "bonus_users": lambda: staging.stage_bonus_users(wh, src.bonus_users),
        "bonus_ranks": lambda: staging.stage_bonus_ranks(wh, src.bonus_ranks),
        "bonus_outbox": lambda: staging.stage_bonus_events(wh, src.bonus_outbox),
        "user_docs": lambda: staging.stage_user_documents(wh, src.user_docs),
        "restaurant_docs": lambda: staging.stage_restaurant_documents(wh, src.restaurant_docs),
        "order_docs": lambda: staging.stage_order_documents(wh, src.order_docs),
        "api_couriers": lambda: staging.stage_couriers(wh, TableListing(src.api_couriers, page_size)),
        "api_deliveries": lambda: staging.stage_deliveries(wh, TableListing(src.api_deliveries, page_size)),
    }
    for name in names:
        runs[name] = loaders[name]()
    return runs


def load_sales_model(wh: Warehouse) -> None:
    """Model tables behind the settlement report (no courier side)."""
    model.load_dm_users(wh)
    model.load_dm_restaurants(wh)
    model.load_dm_timestamps(wh)
    model.load_dm_products(wh)
    model.load_dm_orders(wh)
    model.load_fct_product_sales(wh)


def build_sales_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """Stage the bonus outbox and the three document feeds, then build the sales model."""
    wh = open_warehouse(spark, root)
    src = SourceFolder(spark, source_dir)
    stage_sources(wh, src, ["bonus_outbox", "user_docs", "restaurant_docs", "order_docs"])
    load_sales_model(wh)
    return wh


def build_full_warehouse(spark: SparkSession, source_dir: str, root: str | None = None, marts_too: bool = True) -> Warehouse:
    """Stage all eight sources, build every model table and (optionally) both marts."""
    wh = open_warehouse(spark, root)
    stage_sources(wh, SourceFolder(spark, source_dir))
    model.load_model(wh)
    if marts_too:
        marts.refresh_settlement_report(wh)
        marts.refresh_courier_payments_report(wh)
    return wh


def rebuild_from_staging(wh: Warehouse) -> None:
    """Empty the model and the reports and build them again from what staging holds."""
    model.empty_model(wh)
    model.load_model(wh)
    marts.refresh_settlement_report(wh)
    marts.refresh_courier_payments_report(wh)


def build_delivery_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """Everything the courier report needs: the sales model plus couriers and deliveries."""
    wh = open_warehouse(spark, root)
    src = SourceFolder(spark, source_dir)
    stage_sources(
        wh, src, ["bonus_outbox", "user_docs", "restaurant_docs", "order_docs", "api_couriers", "api_deliveries"]
    )
    model.load_model(wh)
    return wh
