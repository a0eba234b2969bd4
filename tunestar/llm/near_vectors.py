"""Links between near-identical vectors, found through an inverted multi-index.

Each half of a unit vector is quantised by its own codebook; the product of both codebooks is
a grid of cells, and every vector is filed under one cell of its label.  A query visits the
cells around it in the order of the summed distances of both halves, as far as the target
recall needs; how far that is comes from simulated partners at the similarity threshold.
What the visits bring together is compared exactly, in double precision.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.common import stored
from tunestar.llm.components import components


def unit(vectors: np.ndarray) -> np.ndarray:
    v = np.asarray(vectors, np.float64)
    v = v / np.abs(v).max(1, keepdims=True)  # keeps squares of very large and small values finite
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every codeword."""
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ codes.T + (codes ** 2).sum(1), 0)


def codebook(x: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means from a fixed random start."""
    codes = x[np.random.default_rng(3).choice(len(x), min(words, len(x)), replace=False)]
    for _ in range(rounds):
        near = distances(x, codes).argmin(1)
        total = np.zeros_like(codes)
        np.add.at(total, near, x)
        count = np.bincount(near, minlength=len(codes))[:, None]
        codes = np.where(count > 0, total / np.maximum(count, 1), codes)
    return codes


@dataclass
class MultiIndex:
    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def _both(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return distances(x[:, :cut], self.halves[0]), distances(x[:, cut:], self.halves[1])

    def cell(self, x: np.ndarray) -> np.ndarray:
        a, b = self._both(x)
        return a.argmin(1) * len(self.halves[1]) + b.argmin(1)

    def calibrate(self, x: np.ndarray, similarity: float, recall: float) -> None:
        """Sets the reach at which ``recall`` of partners exactly at ``similarity`` lie in a
        visited cell; partners are the given vectors turned in random directions."""
        rng = np.random.default_rng(5)
        turn = rng.normal(size=x.shape)
        turn = unit(turn - (turn * x).sum(1, keepdims=True) * x)
        partner = similarity * x + (1 - similarity ** 2) ** 0.5 * turn
        a, b = self._both(x)
        i, j = np.divmod(self.cell(partner), len(self.halves[1]))
        row = np.arange(len(x))
        self.reach = float(np.quantile(a[row, i] + b[row, j] - a.min(1) - b.min(1), recall)) + 1e-9

    def visited(self, x: np.ndarray) -> list[np.ndarray]:
        """Cells of each query in multi-sequence order: ascending sums of one distance from each
        half's sorted list, up to the reach beyond the nearest cell."""
        out = []
        for a, b in zip(*self._both(x)):
            i, j = np.argsort(a), np.argsort(b)
            a, b, limit = a[i], b[j], a.min() + b.min() + self.reach
            rows = np.searchsorted(b, limit - a, "right")  # for each first half, how many second halves
            first = np.repeat(np.arange(len(a)), rows)
            second = np.arange(len(first)) - np.repeat(np.cumsum(rows) - rows, rows)
            order = np.argsort(a[first] + b[second], kind="stable")
            out.append((i[first] * len(b) + j[second])[order])
        return out


def fit(vectors: DataFrame, similarity: float, recall: float, sample: int, per_cell: int) -> MultiIndex:
    """An index fitted on about ``sample`` vectors chosen by a hash of their ids.

    The grid has about one cell for each ``per_cell`` vectors of a label.
    """
    n, labels = vectors.agg(F.count(F.lit(1)), F.approx_count_distinct("label")).first()
    share = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) / 1e6
    some = vectors.where(share < sample / max(n, 1)).select("vector").toPandas()["vector"]
    if not len(some):
        some = vectors.limit(1).toPandas()["vector"]
    x = unit(np.stack(some))
    words, cut = int(np.clip((n / max(labels, 1) / per_cell) ** 0.5, 1, 1024)), (x.shape[1] + 1) // 2
    index = MultiIndex((codebook(x[:, :cut], words), codebook(x[:, cut:], words)))
    index.calibrate(x, similarity, recall)
    return index


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no NULL or non-finite component, not all zero."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def linked(keys, rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For one block of a cell: how many copies each visitor links to, and edges that connect
    everything linked here (each vector with the smallest id it reaches in the block)."""
    at_home = rows["home"].to_numpy()
    home, guest = rows[at_home], rows[~at_home]
    empty = pd.DataFrame({"a": [], "b": [], "links": []})
    if not len(home) or not len(guest):
        return empty
    near = unit(np.stack(guest["vector"])) @ unit(np.stack(home["vector"])).T >= similarity
    gid, hid = guest["id"].to_numpy(), home["id"].to_numpy()
    near &= gid[:, None] != hid
    links = near @ home["copies"].to_numpy()
    g, h = np.nonzero(near)
    if not len(g):
        return empty
    low_g, low_h = gid.copy(), hid.copy()
    while True:
        before = low_g.sum(), low_h.sum()
        np.minimum.at(low_h, h, low_g[g])
        np.minimum.at(low_g, g, low_h[h])
        if before == (low_g.sum(), low_h.sum()):
            break
    some = links > 0
    return pd.DataFrame({"a": np.r_[gid[some], hid], "b": np.r_[low_g[some], low_h],
                         "links": np.r_[links[some], np.zeros(len(hid), np.int64)]})


def near_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.9999, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", sample: int = 10_000, per_cell: int = 200,
                 block: int = 1_000) -> DataFrame:
    """(id, n_links, component_id) of every vector: how many others of its label have a cosine
    of ``similarity`` or more, and the smallest id reachable by such links.

    Vectors without label or direction link with nothing.  Equal vectors of a label count as
    links to each other and are compared once for all.  Cells with many vectors or visitors
    are split into blocks of about ``block`` each way.  Ids must be distinct whole numbers; rows
    with a NULL id stay as they are, without links.  Labels are of any type that Spark can group by.  Vectors of one label must have one length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    good = good.withColumn("vector", F.transform("vector", lambda v: v + F.lit(0.0)))  # -0.0 equals 0.0
    same = good.groupBy("label", F.xxhash64("vector").alias("key"), F.sha2(F.to_json("vector"), 256).alias("sha")).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    keyed = stored(good.select("id", "label", F.xxhash64("vector").alias("key"), F.sha2(F.to_json("vector"), 256).alias("sha"), "vector")
                   .join(same, ["label", "key", "sha"]).select("id", "label", "first", "copies", "vector"), "vectors")
    leaders = keyed.where("id = first").select("id", "label", "copies", "vector")
    if leaders.isEmpty():
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    index = fit(leaders, similarity, recall, sample, per_cell)

    def file(batches):
        for b in batches:
            if len(b):
                x = unit(np.stack(b["vector"]))
                yield b.assign(cell=index.cell(x), visits=index.visited(x))
    places = T.StructType([*leaders.schema, T.StructField("cell", T.LongType()), T.StructField("visits", T.ArrayType(T.LongType()))])
    filed = stored(leaders.mapInPandas(file, places), "cells")
    homes = filed.select("id", "label", "copies", "vector", "cell", F.lit(True).alias("home"))
    guests = filed.select("id", "label", "copies", "vector", F.explode("visits").alias("cell"), F.lit(False).alias("home"))
    sizes = (homes.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("nh"))
             .join(guests.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("ng")), ["label", "cell"]))
    homes = homes.join(sizes, ["label", "cell"]).withColumn("h", F.pmod(F.xxhash64("id"), "nh")).withColumn(
        "g", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ng") - 1)))
    guests = guests.join(sizes, ["label", "cell"]).withColumn("g", F.pmod(F.xxhash64("id"), "ng")).withColumn(
        "h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nh") - 1)))
    cols = ["label", "cell", "h", "g", "id", "copies", "vector", "home"]

    def compare(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return linked(keys, rows, similarity)
    found = stored(homes.select(*cols).unionByName(guests.select(*cols)).groupBy("label", "cell", "h", "g")
                   .applyInPandas(compare, "a long, b long, links long"), "links")
    parts = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    named = (leaders.select(F.col("id").alias("first")).join(links, "first", "left")
             .join(parts.withColumnRenamed("node", "first"), "first", "left"))
    result = keyed.select("id", "first", "copies").join(named, "first").select(
        "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    return (rows.select("id").join(result, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
