"""The previous or next row in order within a key, without ordering a whole key in one task.

``lag()`` over a window partitioned by a key sorts all of that key's rows in one task; a
user holding a third of all rows would sort a third of the data alone.  ``with_previous``
cuts each key's rows into buckets (an hour of event time, say), takes ``lag()`` inside
each (key, bucket), and gives each bucket's first row the last row of the key's previous
non-empty bucket, found through a window over one row per bucket.  ``with_next`` does the same
the other way round.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + v`` for each of ``values``: its value on the previous row of the same
    key in ``order`` (NULL on a key's first row).

    ``bucket`` must not decrease along ``order`` within a key (e.g. event hour for event time).
    """
    return _with_neighbour(df, keys, bucket, order, values, prefix, back=True)


def with_next(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str],
              prefix: str = "next_") -> DataFrame:
    """``with_previous`` for the next row (NULL on a key's last row)."""
    return _with_neighbour(df, keys, bucket, order, values, prefix, back=False)


def _with_neighbour(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str],
                    prefix: str, back: bool) -> DataFrame:
    direction = [F.asc(c) if back else F.desc(c) for c in order]
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*direction)
    lagged = b.withColumn("_first", F.row_number().over(within) == 1)
    for v in values:
        lagged = lagged.withColumn(prefix + v, F.lag(v).over(within))
    edge = (F.max_by if back else F.min_by)(F.struct(*values), F.struct(*order))
    edges = b.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(F.asc("_bucket") if back else F.desc("_bucket"))
    found = edges.select(*keys, "_bucket", F.lag("_edge").over(across).alias("_other"))
    joined = lagged.join(found, [*keys, "_bucket"], "left")
    for v in values:
        joined = joined.withColumn(prefix + v, F.when(F.col("_first"), F.col("_other")[v]).otherwise(F.col(prefix + v)))
    return joined.drop("_bucket", "_first", "_other")


def with_latest(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the last ``value`` that is not NULL up to and including each row of a key in
    ``order``; NULL before the first one.  ``bucket`` as for ``with_previous``."""
    b = df.withColumn("_bucket", bucket)
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    edges = b.groupBy(*keys, "_bucket").agg(F.max_by(value, known).alias("_edge"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = edges.select(*keys, "_bucket", F.last("_edge", ignorenulls=True).over(earlier).alias("_before"))
    return (b.withColumn(name, F.last(value, ignorenulls=True).over(so_far)).join(before, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce(name, "_before")).drop("_bucket", "_before"))
