"""Keyed merges of a batch into a target table, written as set operations.

Every rule that depends on order takes it from explicit arrival columns, never from the
physical row order, so the same input gives the same table on any partitioning.  Rules
that keep "the first" or "the last" row per key are aggregates (``min_by``/``max_by``),
which Spark combines partially before the shuffle: a key holding a third of all rows
costs one partial row per task, not a third of the data in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["src_file", "src_line"]


def arrival(*cols: str) -> Column:
    """Arrival order as one comparable value."""
    return F.struct(*[F.col(c) for c in (cols or ARRIVAL)])


def first_per_key(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """One row per key: the values of the row that is smallest in ``order``."""
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def last_per_key(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """One row per key: the values of the row that is largest in ``order``."""
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: list[str], order: Column,
                  columns: list[str] | None = None) -> DataFrame:
    """Rows to append under ``ON CONFLICT DO NOTHING``.

    An existing target row wins; among new rows with one key, the first in ``order`` wins.
    Returns only the rows to append.  ``target=None`` is an empty target (a first load),
    which needs no anti-join.
    """
    columns = columns or target.columns
    values = [c for c in columns if c not in keys]
    first = first_per_key(batch, keys, values, order)
    if target is not None:
        first = first.join(target.select(*keys), keys, "left_anti")
    return first.select(*columns)


def insert_new_distinct(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows to append: distinct batch rows whose key is not in the target.

    Unlike ``insert_ignore``, differing rows that share one new key all go in.
    ``target=None`` is an empty target.
    """
    rows = batch.distinct()
    if target is None:
        return rows
    return rows.select(*target.columns).join(target.select(*keys).distinct(), keys, "left_anti")


def upsert_first_last(target: DataFrame, batch: DataFrame, keys: list[str], keep_first: list[str],
                      take_last: list[str], order: Column) -> DataFrame:
    """The whole merged table under ``ON CONFLICT DO UPDATE SET <take_last>``.

    ``keep_first`` columns come from the earliest row per key, the target's if it has
    one; ``take_last`` columns come from the latest batch row, or stay as in the target.
    Applying two batches one after the other gives the same table as applying both at once.
    """
    cols = keys + keep_first + take_last
    o_type = batch.select(order.alias("o")).schema["o"].dataType
    new = batch.select(*cols, F.struct(F.lit(1).alias("p"), order.alias("o")).alias("_r"))
    old = target.select(*cols, F.struct(F.lit(0).alias("p"), F.lit(None).cast(o_type).alias("o")).alias("_r"))
    merged = new.unionByName(old).groupBy(*keys).agg(
        F.min_by(F.struct(*keep_first), F.col("_r")).alias("_f"),
        F.max_by(F.struct(*take_last), F.col("_r")).alias("_l"))
    return merged.select(*keys, *[F.col("_f")[c].alias(c) for c in keep_first],
                         *[F.col("_l")[c].alias(c) for c in take_last]).select(*target.columns)


def last_write_wins(target: DataFrame | None, batch: DataFrame, keys: list[str], values: list[str],
                    order: Column) -> DataFrame:
    """The whole table after inserting ``batch`` where an insert on an existing key replaces it.

    The latest batch row per key wins; target rows survive only for keys the batch lacks.
    """
    new = batch.select(*keys, *values, F.struct(F.lit(1).alias("p"), order.alias("o")).alias("_r"))
    if target is not None:
        o_type = batch.select(order.alias("o")).schema["o"].dataType
        lowest = F.struct(F.lit(0).alias("p"), F.lit(None).cast(o_type).alias("o"))
        old = target.select(*keys, *values, lowest.alias("_r"))
        new = new.unionByName(old)
    return last_per_key(new, keys, values, F.col("_r"))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """The whole newest row per key, newest by ``order`` (e.g. ts, then arrival)."""
    return last_per_key(df, keys, values, F.struct(*[F.col(c) for c in order]))
