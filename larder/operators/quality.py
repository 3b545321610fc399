"""Data-quality operators. Parquet tables have no constraints, so each kind of constraint is a
job that returns the offending rows, and loads route those rows to a quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Sorted names of the rules whose predicate is false; a null predicate passes (as SQL
    ``CHECK`` constraints do)."""
    names = [F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in rules.items()]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def null_columns(columns: Sequence[str]) -> Column:
    """Sorted names of the listed columns that are null."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def split_by_reasons(df: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejected rows carry a non-empty ``reasons`` array."""
    tagged = df.withColumn("reasons", reasons)
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0)
    return accepted, rejected


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with ``occurrences`` (nulls in a key are skipped)."""
    keys = list(keys)
    present = df.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) if len(keys) > 1 else df.where(
        F.col(keys[0]).isNotNull()
    )
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference finds no parent row (a foreign-key check)."""
    parents = parent.select(F.col(parent_col).alias("_parent")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        parents, F.col(child_col) == F.col("_parent"), "left_anti"
    )


class BatchRejected(ValueError):
    """A load was refused whole because of the rows in ``examples`` (key and reasons of up to five)."""

    def __init__(self, table: str, examples: list):
        self.table, self.examples = table, [(row["record_key"], list(row["reasons"])) for row in examples]
        super().__init__(f"{table}: load rejected because of rows such as {self.examples}")


def set_aside(wh, table: str, rejected: DataFrame, on_error: str = "quarantine") -> None:
    """Send rejected rows (``record_key``, ``reasons``, ``payload``) to the quarantine or, with
    ``on_error="fail"``, raise :class:`BatchRejected` if there is any."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if on_error == "quarantine":
        wh.quarantine(table, rejected)
    elif examples := rejected.select(F.col("record_key").cast("string").alias("record_key"), "reasons").limit(5).collect():
        raise BatchRejected(table, examples)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise if ``keys`` repeat in ``df``; used before a table replaces its previous version."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {list(keys)} repeats, e.g. {dup[0].asDict()}")
