"""Hard negatives for contrastive training: close vectors that carry another label.

An anchor's positives are its best-scoring vectors of the same label.  The hard negatives of a
positive are the best vectors of other labels whose score is a good part of the positive's but
clearly below it.

Scores are inner products.  Every vector is stored with the mean and the deviation of each of its
segments.  For two segments of n components, n * mean * mean, plus or minus n * deviation *
deviation, bounds their product.  The sums of these bounds over a few long segments rule rows out
first, over more and shorter ones next; what remains is scored exactly.  A row is only ruled out
when it can't be among the best, so the result equals a full comparison.

Neither anchors nor vectors travel whole: both are dealt into parts by their ids, each pair of parts is one
task, and a task returns at most the wanted number of rows for each question.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import stored

SCALE = 256                      # components are rounded down to multiples of 1/256
SEGMENTS = 16                    # the shortest stored segments
LEVELS = (4, 16)                 # how many segments each pass looks at
ANCHORS, ROWS = 4096, 16384      # about how many of each meet in a task, in small tables
VECTOR = "id long, label string, vector binary, means binary, deviations binary"


def with_summaries(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id, label, vector) with scaled components and the summaries of their segments.

    Vectors shorter than ``width`` are continued with zeros.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["vector"].map(len).to_numpy(np.int64)
            x = np.zeros((len(batch), width))
            if size.sum():
                x[np.arange(width) < size[:, None]] = np.concatenate(batch["vector"].to_numpy())
            x = np.floor(SCALE * x)
            parts = x.reshape(len(x), SEGMENTS, -1)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "vector": [v.tobytes() for v in x.astype("<f4")],
                                "means": [m.tobytes() for m in parts.mean(2).astype("<f4")],
                                "deviations": [d.tobytes() for d in parts.std(2).astype("<f4")]})
    return rows.mapInPandas(pack, VECTOR)


class Vectors:
    """Packed vectors as matrices, with the summaries of any coarser cut."""

    def __init__(self, rows: pd.DataFrame):
        self.id = rows["id"].to_numpy(np.int64)
        self.x, self.mean, self.deviation = (np.frombuffer(b"".join(rows[c]), "<f4").reshape(len(rows), -1).astype(float)
                                             for c in ("vector", "means", "deviations"))
        self.norm = np.sqrt((self.x ** 2).sum(1))

    def summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of ``segments`` equal parts, scaled so that their products need no factor."""
        mean = self.mean.reshape(len(self.id), segments, -1)
        square = (mean ** 2 + self.deviation.reshape(mean.shape) ** 2).mean(2)
        mean, length = mean.mean(2), self.x.shape[1] / segments
        return mean * np.sqrt(length), np.sqrt(np.maximum(square - mean ** 2, 0) * length)


def best_rows(anchors: Vectors, rows: Vectors, of: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray,
              most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(question, row, score) of the ``most`` best rows for each question.

    Question q asks for ``allowed`` rows that score from low[q] to high[q] with anchor of[q];
    equal scores go to the smaller id.
    """
    low, alive = low.astype(float), allowed[of]
    slack = 1 + 1e-5 * np.outer(anchors.norm, rows.norm)  # more than the rounding of stored summaries
    for level in LEVELS:
        (m, d), (rm, rd) = anchors.summary(level), rows.summary(level)
        middle, spread = m @ rm.T, d @ rd.T + slack
        alive &= ((middle + spread)[of] >= low[:, None]) & ((middle - spread)[of] <= high[:, None])
        if len(rows.id) > most:
            # The exact scores of the most promising rows show what the others must reach.
            guess = np.argpartition(np.where(alive, -middle[of], np.inf), most - 1)[:, :most]
            score = np.einsum("qd,qkd->qk", anchors.x[of], rows.x[guess])
            fits = np.take_along_axis(alive, guess, 1) & (score >= low[:, None]) & (score <= high[:, None])
            low = np.where(fits.all(1), score.min(1), low)
    q, r = np.nonzero(alive)
    if 4 * len(q) > alive.size:  # most rows are left: one product of matrices is the faster way
        score = (anchors.x @ rows.x.T)[of[q], r]
    else:
        score = np.concatenate([np.einsum("pd,pd->p", anchors.x[of[q[i:i + 65536]]], rows.x[r[i:i + 65536]])
                                for i in range(0, len(q), 65536)] or [np.empty(0)])
    fits = (score >= low[q]) & (score <= high[q])
    q, r, score = q[fits], r[fits], score[fits]
    order = np.lexsort((rows.id[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < most
    return q[top], r[top], score[top]


def search(questions: DataFrame, rows: DataFrame, count: int, same_label: bool, most: int, low: int | None = None,
           high: int | None = None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score, rank) of the best rows for each question.

    ``questions`` are packed vectors with the arrays ``positives`` and ``scores``: each of their
    places is a question for rows that score ``low`` to ``high`` percent of that score, or for
    the best rows of all where ``low`` is None.  ``count`` is the number of rows.
    """
    parts = -(-questions.count() // ANCHORS) or 1
    chunks = -(-count // min(max(ROWS, count // 1000), 1 << 20)) or 1

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(F.lit(own), "id"), F.lit(own_n)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other_n - 1}L)"))).groupBy("part", "chunk"))

    def compare(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(given):
            labels, _ = pd.factorize(pd.concat([asked["label"], given["label"]]))
            own, other = labels[:len(asked)], labels[len(asked):]
            for label in np.unique(own) if same_label else [None]:
                use = np.flatnonzero(other == label) if same_label else np.arange(len(given))
                mine = np.flatnonzero(own == label) if same_label else np.arange(len(asked))
                some = Vectors(given.iloc[use])
                step = max(1, (1 << 19) // max(len(use), 1))
                for i in range(0, len(mine) if len(use) else 0, step):
                    out.append(answer(asked.iloc[mine[i:i + step]], own[mine[i:i + step]], some, other[use]))
        return pd.concat(out) if out else pd.DataFrame([], columns=FOUND)

    def answer(asked: pd.DataFrame, own: np.ndarray, some: Vectors, other: np.ndarray) -> pd.DataFrame:
        anchors, of = Vectors(asked), np.repeat(np.arange(len(asked)), asked["positives"].map(len))
        positive, of_positive = (np.concatenate(asked[c].to_numpy()).astype(np.int64) for c in ("positives", "scores"))
        least, top = ((np.full(len(of), -np.inf), np.full(len(of), np.inf)) if low is None
                      else (-(-low * of_positive // 100), high * of_positive // 100))
        allowed = ((own[:, None] == other) == same_label) & (anchors.id[:, None] != some.id)
        q, r, score = best_rows(anchors, some, of, least, top, allowed, most)
        return pd.DataFrame({"anchor_id": anchors.id[of[q]], "positive_id": positive[q], "positive_score": of_positive[q],
                             "id": some.id[r], "score": score.astype(np.int64)})
    asked = dealt(questions, "part", parts, "chunk", chunks)
    found = asked.cogroup(dealt(rows, "chunk", chunks, "part", parts)).applyInPandas(
        compare, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows where ``anchor`` holds.  Each has up to ``positives`` positives, and each
    of these up to ``negatives`` negatives that score ``low`` to ``high`` percent of it.  Higher
    scores come first, then smaller ids.

    Scores are inner products of the components times 256, rounded down; they are exact while
    these stay below 2**24 and their sums below 2**53.  Rows without an id or a label take no part,
    nor do those with a NULL vector or a NULL or non-finite component.  A shorter vector counts as
    continued with zeros.  Of rows that share an id, the smallest by label and vector takes part.
    Anchors without positives, and positives without negatives in range, give no rows; an empty
    table gives none.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"),
                                                                        F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = -(-(longest or 1) // SEGMENTS) * SEGMENTS
    packed = stored(with_summaries(rows.select("id", "label", "vector"), width), "summaries")
    anchors = stored(packed.join(rows.where("anchor").select("id"), "id", "left_semi"), "anchors")

    nothing = F.array(F.lit(0).cast("long"))
    near = search(anchors.withColumn("positives", nothing).withColumn("scores", nothing), packed, count, True, positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("near"))
    questions = anchors.join(near.select("id", F.col("near.id").alias("positives"), F.col("near.score").alias("scores")), "id")
    found = search(stored(questions, "questions"), packed, count, False, negatives, low, high)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
