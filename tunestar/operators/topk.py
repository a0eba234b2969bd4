"""Grouped counts and top-k reports with a total order on ties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: list[str | Column], counted: Column | None = None,
                name: str = "plays") -> DataFrame:
    """``count(*)`` per group, or ``count(counted)`` when given (a NULL group then counts 0)."""
    agg = F.count(F.lit(1)) if counted is None else F.count(counted)
    return df.groupBy(*keys).agg(agg.alias(name))


def top_k(counts: DataFrame, keys: list[str], k: int, count_col: str = "plays") -> DataFrame:
    """The k groups with the largest count, ties by the keys ascending with NULL last.

    Sort plus limit plans as ``TakeOrderedAndProject``: each task keeps its own top k and
    only those reach the final merge.
    """
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return counts.orderBy(*order).limit(k)


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in key order, for a quick look after a load."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
