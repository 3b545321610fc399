"""Versioned Parquet tables, saved cursors and quarantines below one root folder."""

from larder.warehouse.store import Warehouse

__all__ = ["Warehouse"]
