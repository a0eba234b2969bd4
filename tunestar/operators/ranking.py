"""Places in a ranking without sorting a whole ranking in one task.

A ``row_number()`` over a group sorts that group in a single task.  Here the rows of each
(group, score) are numbered in ``parts`` pieces, and a running sum over the far smaller table
of piece sizes gives every piece its first place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_place(df: DataFrame, keys: list[str], score: str, ties: list[str], name: str = "place", parts: int = 64) -> DataFrame:
    """Adds ``name``: 1, 2, ... within ``keys`` by ``score`` descending; rows with equal scores
    follow a fixed order that depends on the ``ties`` columns alone."""
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*ties), F.lit(parts)))
    sizes = cut.groupBy(*keys, score, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy(F.desc(score), "_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(*keys, score, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, score, "_part").orderBy(*ties)
    return (cut.withColumn("_own", F.row_number().over(within)).join(first, [*keys, score, "_part"])
            .withColumn(name, F.col("_before") + F.col("_own")).drop("_part", "_own", "_before"))
