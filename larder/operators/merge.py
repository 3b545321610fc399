"""Keyed merges on immutable tables: latest-row reduction, upserts, surrogate ids and SCD2.

Each function takes the current target and a batch and returns the target's next whole
content (or the rows to append). Nothing is written here, so batch loads and streaming
``foreachBatch`` share the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.config import OPEN_END


#: More partitions than any one write has.
MOST_PARTITIONS = 1 << 17


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order``.

    Written as ``max_by`` over a struct, a hash aggregate with a map-side partial step, so a
    key holding a large share of the rows is reduced before the shuffle instead of being
    sorted in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of a numeric column, ``default`` when empty (one small aggregate)."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)


def assign_ids(df: DataFrame, start_after: int, id_col: str = "id") -> DataFrame:
    """Give each row a new surrogate id above ``start_after``.

    Ids are distinct, positive and greater than every id given before; they are not dense.
    Partitions take turns, so a write uses up ``MOST_PARTITIONS`` ids per row of its largest
    partition. Ids depend on the partitioning, so the frame must be written right away and
    the written ids read back, never recomputed.
    """
    made = F.monotonically_increasing_id()
    partition, row = F.shiftright(made, 33), made.bitwiseAND(F.lit((1 << 33) - 1))
    turn = F.when(partition < MOST_PARTITIONS, partition).otherwise(F.raise_error(F.lit("too many partitions to number their rows")))
    return df.withColumn(id_col, F.lit(start_after + 1) + row * F.lit(MOST_PARTITIONS) + turn)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    id_col: str | None = None,
    start_after: int | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Insert new keys and overwrite existing ones; the last row applied wins.

    ``batch`` is first reduced to one row per key by ``order``, unless it has ``one_per_key``. When ``order`` is given, a
    batch row older than the stored row (by the same columns) does not replace it. With
    ``id_col``, an existing key keeps its surrogate id and a new key gets one above
    ``start_after``, by default the target's largest.
    """
    keys = list(keys)
    columns = target.columns
    if order and not one_per_key:
        batch = latest_per_key(batch, keys, order)
    if not order and not id_col:
        kept = target.join(batch.select(*keys), keys, "left_anti")
        return kept.select(*columns).unionByName(batch.select(*columns))
    # One join finds the ids, compares the versions and keeps the rest, so each side is shuffled once.
    new = batch.select(*keys, F.struct(*[c for c in columns if c != id_col]).alias("_new"))
    both = target.select(*keys, F.struct(*columns).alias("_old")).join(new, keys, "full_outer")
    wins = F.col("_new").isNotNull()
    if order:
        newer = F.struct(*[F.col("_new")[c] for c in order]) >= F.struct(*[F.col("_old")[c] for c in order])
        wins = wins & (F.col("_old")[order[0]].isNull() | newer)
    merged = {c: F.when(wins, F.col("_new")[c]).otherwise(F.col("_old")[c]) for c in columns if c != id_col}
    if id_col:
        start = max_value(target, id_col) if start_after is None else start_after
        both = assign_ids(both, start, "_fresh_id")
        merged[id_col] = F.coalesce(F.col("_old")[id_col], F.col("_fresh_id"))
    return both.select(*[merged[c].alias(c) for c in columns])


def scd2_merge(
    target: DataFrame,
    versions: DataFrame,
    key: str,
    values: Sequence[str],
    tracked: Sequence[str] | None = None,
    id_col: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Apply versions to an SCD2 table of half-open ``[active_from, active_to)`` intervals.

    ``versions`` holds ``key``, ``active_from`` and ``values``. Versions are applied per key
    in ``active_from`` order after the key's open row. With ``tracked``, a version opens a new
    row only if a tracked column differs from the previous version (change detection);
    without it every version opens one. The previous open row closes at the next kept
    version's ``active_from``. Closed history is neither read into the result nor changed.

    Returns ``(current, out_of_order)``. ``current`` holds all rows that were open and all new
    ones, with those that this merge closes; the target's closed rows are not part of it.
    Versions not after the key's open row that are not already stored are returned for
    quarantine; exact replays are dropped.
    """
    cols = target.columns
    open_rows = target.where(F.col("active_to") == F.lit(OPEN_END))

    versions = versions.dropDuplicates([key, "active_from"])
    open_from = open_rows.select(key, F.col("active_from").alias("_open_from"))
    versions = versions.join(open_from, key, "left")
    late = F.col("_open_from").isNotNull() & (F.col("active_from") <= F.col("_open_from"))
    fresh = versions.where(~late).drop("_open_from")
    stale = versions.where(late).drop("_open_from").join(
        target.select(key, "active_from"), [key, "active_from"], "left_anti"
    )

    candidates = open_rows.select(key, "active_from", *values, F.col(id_col), F.lit(True).alias("_stored")).unionByName(
        fresh.select(key, "active_from", *values, F.lit(None).cast("long").alias(id_col), F.lit(False).alias("_stored"))
    )
    by_key = Window.partitionBy(key).orderBy("active_from")
    if tracked:
        prev = F.struct(*[F.lag(c).over(by_key) for c in tracked])
        cur = F.struct(*[F.col(c) for c in tracked])
        first = F.row_number().over(by_key) == 1
        candidates = (
            candidates.withColumn("_keep", first | ~prev.eqNullSafe(cur) | F.col("_stored"))
            .where("_keep")
            .drop("_keep")
        )
    chained = candidates.withColumn(
        "active_to", F.coalesce(F.lead("active_from").over(by_key), F.lit(OPEN_END))
    )
    start = max_value(target, id_col)
    stored = chained.where("_stored")
    added = assign_ids(chained.where(~F.col("_stored")).drop(id_col), start, id_col)
    return stored.select(*cols).unionByName(added.select(*cols)), stale


def same_columns(left: Sequence[str], right: Sequence[str]) -> Column:
    """Null-safe equality of two column lists."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond
