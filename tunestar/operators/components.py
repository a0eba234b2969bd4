"""Connected components of a link table, as joins and aggregates that Spark distributes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpointed


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b): component is the
    smallest node it can reach.

    Alternates two star steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node around it.  Every node's neighbours are reduced
    by a minimum, so a node with very many links is no larger task.  NULL ends and links of a
    node to itself are ignored.  ``keep`` stores the links after each turn and cuts their lineage.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct())
    mark = None
    while mark != (mark := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        if not mark[0]:
            break
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")), F.struct("a", F.col("m").alias("b"))))).select("col.*")
        edges = keep(small.where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
