"""Exact money arithmetic: decimals throughout, rounded once when stored."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.config import MONEY


def dec(value: str) -> Column:
    """A decimal literal; a Python float would turn the whole expression into a double."""
    return F.lit(Decimal(value))


def to_money(c: Column) -> Column:
    """A source amount (double or text) as ``decimal(14,2)``, half away from zero.

    Text that is not a number gives null rather than failing the load, so callers can
    route the row to a quarantine.
    """
    return F.round(c.try_cast("decimal(38,10)"), 2).cast(MONEY)


def round_money(c: Column) -> Column:
    """Round an exact amount once, half away from zero, to the stored ``decimal(14,2)``."""
    return F.round(c, 2).cast(MONEY)
