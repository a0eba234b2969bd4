"""Near-duplicate documents by SetSketch registers over word shingles.

A document's sketch holds, for each of many hash functions, the smallest exponential value of
its shingles on a logarithmic scale.  Two sketches merge by taking maxima.  Equal runs of
registers (bands) bring candidates together; the counts of larger, smaller and equal registers
give the joint likelihood of their similarity, which rejects chance candidates; the full
shingle sets decide.

Documents with equal sets collapse to their smallest id first.  In each band bucket, members
are compared with few chosen ones and not with each other: in the first pass each document
with its most frequent bucket leader, later with more and more members of buckets that still
hold several components.  A bucket is done when it holds one component or all its pairs were
looked at, so no link between components is lost and large groups of copies cost one
comparison a document.  Crowded buckets that the first pass leaves open come from passages
that many unlike documents share.  There, documents meet again by their rarest shingles only:
two sets at the wanted similarity must share one of these, early enough in both for the rest
to suffice, which a common passage alone does not bring about.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import blank_words, broadcast_if_small, rounds, stored
from tunestar.llm.components import components

REGISTERS, BAND = 128, 4         # 32 bands of four: a pair at 0.75 is missed once in 200,000
BASE, RATE = 1.02, 20.0          # scale of the registers, rate of the exponential values
ODD = np.uint64(0x9E3779B97F4A7C15)
SALTS = np.random.default_rng(11).integers(1, 2**63, (2, REGISTERS), np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; one without words none.
    """
    number: dict[bytes, int] = defaultdict(count().__next__)
    docs = [np.fromiter(map(number.__getitem__, blank_words(t)), np.int64) for t in texts]
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
    out = []
    for d in docs:
        h, n = word[d], min(size, len(d))
        s = np.full(len(d) - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            s = s * ODD + h[k:len(h) - n + k + 1]
        out.append(np.unique(mixed(s)))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each non-empty set, one row each."""
    flat, size = np.concatenate(sets), np.array([len(s) for s in sets])
    start, low = np.cumsum(size) - size, np.empty((len(sets), REGISTERS), np.uint64)
    for i in range(REGISTERS):
        low[:, i] = np.minimum.reduceat((flat ^ SALTS[0, i]) * SALTS[1, i], start)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def sketch(text: Column, size: int = 5, sets_per_round: int = 64) -> Column:
    """``text`` as struct(n_shingles, set_a, set_b, registers, bands); a text without words has
    no registers and no bands.  set_a and set_b are two sums that tell different sets apart."""
    def row(s: np.ndarray, r: np.ndarray) -> tuple:
        band = [xxhash.xxh3_64_intdigest(r[k:k + BAND].tobytes(), k) - 2**63 for k in range(0, REGISTERS, BAND)]
        return (len(s), int(s.sum(dtype=np.uint64).astype(np.int64)),
                int(mixed(s ^ ODD).sum(dtype=np.uint64).astype(np.int64)), r.tobytes(), band)

    @F.pandas_udf(SKETCH)
    def make(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in rounds(batches):
            sets, rows = shingle_sets(texts, size), []
            for i in range(0, len(sets), sets_per_round):
                some = sets[i:i + sets_per_round]
                full = [s for s in some if len(s)]
                found = iter(registers(full) if full else ())
                rows += [row(s, next(found)) if len(s) else (0, 0, 0, b"", []) for s in some]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "registers", "bands"])
    return make(text)


def log_likelihood(larger: np.ndarray, smaller: np.ndarray, u: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Log-likelihood of Jaccard similarity ``j`` given how many registers of the first set are
    larger and smaller, and its share ``u`` of both sets' sizes."""
    def p(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    v = 1 - u
    more, less = p(u - v * j), p(v - u * j)
    return (larger * np.log(more) + smaller * np.log(less)
            + (REGISTERS - larger - smaller) * np.log(np.maximum(1 - more - less, 1e-12)))


def may_reach(reg_a: pd.Series, reg_b: pd.Series, n_a: pd.Series, n_b: pd.Series, least: pd.Series) -> pd.Series:
    """Whether a similarity of at least ``least`` remains plausible: its best likelihood is not
    e**16 times below that of the best similarity overall."""
    a, b = (np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (reg_a, reg_b))
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    u = (n_a / (n_a + n_b)).to_numpy()
    top = np.minimum(u / (1 - u), (1 - u) / u)
    best = np.full((2, len(a)), -np.inf)
    for j in np.linspace(0, 1, 65):
        value = np.where(j <= top + 1e-9, log_likelihood(larger, smaller, u, np.minimum(j, top)), -np.inf)
        best[0] = np.maximum(best[0], value)
        best[1] = np.where(j >= least, np.maximum(best[1], value), best[1])
    return pd.Series(best[1] > best[0] - 16)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int, size: int, per_group: int = 200) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets reach ``percent`` similarity; ``a`` leads.

    Texts travel to groups of one leader and up to about ``per_group`` others, so a leader of
    very many documents has many groups.  Where the ids are few they are broadcast, after
    counting them, and only their texts travel.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / per_group).alias("n"))
    pairs = pairs.join(groups, "a").withColumn("part", F.pmod(F.xxhash64("b"), "n"))
    roles = stored(pairs.select("a", "part", F.col("b").alias("id")).union(
        pairs.select("a", "part", F.col("a").alias("id")).distinct()), "roles")
    roles = broadcast_if_small(roles)

    def check(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(rows["text"].tolist(), size)
        lead = sets[int(np.flatnonzero(rows["id"] == keys[0])[0])]
        both = np.array([len(np.intersect1d(lead, s, assume_unique=True)) for s in sets])
        union = np.array([len(s) for s in sets]) + len(lead) - both
        found = rows["id"][(100 * both >= percent * union) & (rows["id"] != keys[0])]
        return pd.DataFrame({"a": keys[0], "b": found})

    return docs.join(roles, "id").groupBy("a", "part").applyInPandas(check, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every document with an id.

    Documents link when their distinct ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; component_id is the smallest id reachable by links.  Documents without
    words link with nothing.  Ids must be whole numbers; rows with a NULL id are left out, and
    rows that repeat an id take the fate of that id.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stored(docs.select("id", sketch(F.col("text"), size).alias("s")).select("id", "s.*"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    first = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first")), "sets")
    leaders = sketches.join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    leaders = stored(leaders.select("id", "n_shingles", "registers", "bands"), "leaders")

    members = leaders.select("id", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(heads, "band").select("band", "id", "a"), "bands")
    pairs = (members.where("id != a").groupBy("id", "a").count().groupBy(F.col("id").alias("b"))
             .agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")))
    parts, done = None, 0
    for turn in count():
        pairs = stored(plausible(pairs, leaders, percent), "pairs")
        if parts is None or not pairs.isEmpty():
            links = stored(confirmed(pairs, docs, percent, size), "near")
            if parts is None or not links.isEmpty():
                parts = components(links if parts is None else links.union(parts))
        if turn == 0:
            members = stored(split_crowded(members, leaders, docs, parts, percent, size), "bands")
        members = open_buckets(members, parts, done)
        if members.isEmpty():
            break
        done, step = (16 * done or 1), done
        enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
        pairs = (members.alias("x").where((F.col("rank") > step) & (F.col("rank") <= done))
                 .join(members.alias("y"), "band").where("y.rank > x.rank and x.component != y.component").where(enough)
                 .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    whole = first.join(parts.withColumnRenamed("node", "first"), "first", "left")
    whole = whole.select(*same, F.coalesce("component", "first").alias("component"))
    return (sketches.select("id", *same).join(whole, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def plausible(pairs: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sketches leave the wanted similarity possible."""
    test = F.pandas_udf(may_reach, "boolean")
    side = [leaders.select(F.col("id").alias(x), F.col("registers").alias("r" + x), F.col("n_shingles").alias("n" + x)) for x in "ab"]
    return (pairs.join(side[0], "a").join(side[1], "b")
            .where(test("ra", "rb", "na", "nb", F.lit(percent / 100))).select("a", "b"))


def with_components(members: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` with their component, and the size n of each band that has several components."""
    named = members.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    several = named.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.count(F.lit(1)).alias("n")).where("lo != hi")
    return named, several.select("band", "n")


def cell(shingles: np.ndarray) -> np.ndarray:
    """The cell of each shingle in a table of 2**18 counts."""
    return (shingles >> np.uint64(46)).astype(np.int64)


def cell_counts(docs: DataFrame, size: int, slices: int = 16) -> np.ndarray:
    """How many shingles of all documents fall into each cell; the table's size is fixed.

    Each task returns its table in ``slices`` rows, which are added up slice by slice.
    """
    def count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2**18, np.int64)
        for texts in rounds(b["text"] for b in batches):
            total += np.bincount(cell(np.concatenate(shingle_sets(texts, size))), minlength=len(total))
        if total.any():
            yield pd.DataFrame({"slice": range(slices), "n": [part.tobytes() for part in np.split(total, slices)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"][:1], "n": [sum(np.frombuffer(n, np.int64) for n in rows["n"]).tobytes()]})
    kind = "slice int, n binary"
    rows = docs.select("text").mapInPandas(count_cells, kind).groupBy("slice").applyInPandas(add, kind).collect()
    total = np.zeros((slices, 2**18 // slices), np.int64)
    for part, n in rows:
        total[part] = np.frombuffer(n, np.int64)
    return total.reshape(-1)


def rarest(text: Column, counts: np.ndarray, percent: int, size: int) -> Column:
    """The rarest shingles of ``text``, rarest first, of which any text at ``percent`` similarity
    has at least one.  All texts must use the same ``counts``; these set the order only."""
    @F.pandas_udf("array<long>")
    def make(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in rounds(batches):
            yield pd.Series([s[np.argsort(counts[cell(s)], kind="stable")][:len(s) * (100 - percent) // 100 + 1].view(np.int64)
                             for s in shingle_sets(texts, size)])
    return make(text)


def split_crowded(members: DataFrame, leaders: DataFrame, docs: DataFrame, parts: DataFrame, percent: int,
                  size: int, crowd: int = 32) -> DataFrame:
    """(band, id, n_shingles, rest) of the buckets with several components.

    Members of buckets with more than ``crowd`` members get one bucket for each of their rarest
    shingles instead; ``rest`` is how many of their shingles are not rarer than that one.
    """
    named, several = with_components(members, parts)
    left = named.join(several, "band").select("band", "id", "n").join(leaders.select("id", "n_shingles"), "id")
    left = stored(left, "left")
    crowded = broadcast_if_small(stored(left.where(F.col("n") > crowd).select("id", "n_shingles").distinct(), "crowded"))
    texts = docs.join(crowded, "id")
    rare = texts.select("id", "n_shingles", F.posexplode(rarest(F.col("text"), cell_counts(texts, size), percent, size)))
    return left.where(F.col("n") <= crowd).select("band", "id", "n_shingles", F.col("n_shingles").alias("rest")).union(
        rare.select(F.col("col").alias("band"), "id", "n_shingles", F.col("n_shingles") - F.col("pos")))


def open_buckets(members: DataFrame, parts: DataFrame, done: int, share: int = 1000) -> DataFrame:
    """``members`` of buckets with several components and members beyond the first ``done`` that
    were not yet compared with the rest, with their component and their rank in the bucket.

    Tasks rank shares of a bucket with about ``share`` members each, one share after the other.
    """
    named, several = with_components(members.select("band", "id", "n_shingles", "rest"), parts)
    ranked = named.join(several.where(F.col("n") > done + 1), "band")
    ranked = ranked.withColumn("share", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / share)))
    before = F.sum("size").over(Window.partitionBy("band").orderBy("share")) - F.col("size")
    sizes = ranked.where(F.col("n") > share).groupBy("band", "share").agg(F.count(F.lit(1)).alias("size")).select("band", "share", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("band", "share").orderBy("id"))
    ranked = ranked.withColumn("rank", rank).join(sizes, ["band", "share"], "left")
    return stored(ranked.withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))).drop("n", "share", "before"), "open")
