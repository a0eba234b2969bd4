"""Joins of a large, skewed fact side to a smaller lookup side.

One song, one user or one missing key may hold a third of all plays.  The joins are plain
equi-joins, so Spark's size estimates hold: a small lookup side is broadcast, and beyond that
adaptive execution splits the fact rows of a hot key over several tasks.  That needs
``spark.sql.adaptive.skewJoin.enabled``, which is on by default.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str],
                how: str = "left") -> DataFrame:
    """``fact`` joined to ``lookup`` on fact_keys[i] = lookup_keys[i] (NULL never matches).

    ``how`` is ``left`` or ``inner``.  The lookup columns named in ``lookup_keys`` are
    dropped from the output; rows fan out when several lookup rows match.
    """
    names = {k: f"_lk_{i}" for i, k in enumerate(lookup_keys)}
    lookup = lookup.withColumnsRenamed(names)
    match = reduce(Column.__and__, [fact[f] == lookup[names[k]] for f, k in zip(fact_keys, lookup_keys)])
    return fact.join(lookup, match, how).drop(*names.values())


def lookup_first(fact: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str],
                 values: list[str], order: Column) -> DataFrame:
    """Per-row lookup returning at most one match: the lookup row smallest in ``order``.

    The lookup side is first reduced to one row per key, so the join never fans out and
    the fact keeps its row count; a miss gives NULL values.
    """
    one = (lookup.groupBy(*lookup_keys).agg(F.min_by(F.struct(*values), order).alias("_v"))
           .select(*lookup_keys, *[F.col("_v")[c].alias(c) for c in values]))
    return lookup_join(fact, one, fact_keys, lookup_keys)
