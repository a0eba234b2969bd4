"""Draws the documents that look most like a target collection, by importance resampling.

An untrained pre-tokeniser splits lower-cased texts into words with their offsets.  Pairs of
offsets mark runs of words; each run's checksum picks a bucket of a histogram.  A bucket's gain
is the log-ratio of its share in the target and in the documents, a document's weight the mean
gain of its runs.  Random noise added to the weights turns the highest scores into a sample
without replacement, in which a document's chance follows its weight.

Texts are split once.  Later steps read the buckets of their runs, two bytes for each.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import rounds, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII characters that are no digit and no small letter


def run_buckets(texts: list[str], longest: int, buckets: int) -> list[tuple[int, np.ndarray]]:
    """For each text its number of words and the buckets of all runs of 1 to ``longest`` words."""
    from tokenizers import Regex, pre_tokenizers
    split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
    known: dict[str, int] = {}
    out = []
    for text in texts:
        words = split.pre_tokenize_str(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace"))
        runs = [word for word, _ in words]
        if longest > 1:
            size = np.array([end - start for _, (start, end) in words], np.int64) + 1
            joined, end = " ".join(runs), np.cumsum(size) - 1
            first = (end - size + 1).tolist()
            for k in range(1, longest):
                runs += [joined[a:b] for a, b in zip(first, end[k:].tolist())]
        for run in set(runs).difference(known):
            known[run] = zlib.crc32(run.encode()) % buckets
        out.append((len(words), np.fromiter(map(known.__getitem__, runs), np.uint16, len(runs))))
    return out


def bucketed(docs: DataFrame, longest: int, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, runs) of every row; ``runs`` holds the bucket of each run of words."""
    @F.pandas_udf("n_words long, runs binary")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in rounds(batches):
            yield pd.DataFrame([(n, runs.tobytes()) for n, runs in run_buckets(texts, longest, buckets)], columns=["n_words", "runs"])
    found = docs.select(F.col(id_col).alias("id"), split(F.col(text_col)).alias("s"))
    return stored(found.select("id", "s.*"), "runs")


def histogram(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in batch["runs"]:
                total += np.bincount(np.frombuffer(some, "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})
    rows = runs.select("runs").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log-ratio of each bucket's share in ``target`` and ``source``."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``.

    Of the rows with at least ``least_words`` words, the ``percent`` with the highest scores are
    drawn and ranked from 1; all other ranks are NULL.  Ties go to the smaller id, rows without
    an id last.  Runs of 1 to ``longest`` words count as often as they occur, in at most 65,536
    ``buckets``.  NULL and empty texts have no runs and the weight 0.  Rows that repeat an id are
    scored and drawn one by one.  Without a target all buckets take part as if it had no words;
    an empty ``docs`` gives an empty result.
    """
    runs = bucketed(docs, longest, buckets, id_col, text_col)
    gain = gains(histogram(runs, buckets), histogram(bucketed(target, longest, buckets, target_col, target_col), buckets))

    @F.pandas_udf("n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [gain[np.frombuffer(some, "<u2")] for some in batch]
            yield pd.DataFrame({"n_features": [len(g) for g in own], "weight": [int(g.sum()) // max(len(g), 1) for g in own]})
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(head, 16, 10).cast("double") + 0.5) / 2**32)))
    scored = runs.select("id", "n_words", weigh("runs").alias("w")).select("id", "n_words", "w.*")
    scored = stored(scored.withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole thousandths of a logarithm, so there are few different ones at any size.
    per_score = scored.where(F.col("n_words") >= least_words).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    wanted = percent * int(per_score["count"].sum()) // 100
    before = per_score["count"].cumsum() - per_score["count"]
    places = [(int(s), int(b)) for s, b in zip(per_score["score"], before) if b < wanted]
    above = F.broadcast(docs.sparkSession.createDataFrame(places, "score long, above long"))
    lowest = places[-1][0] if places else None
    may = (F.col("n_words") >= least_words) & (F.col("score") >= F.lit(lowest)) if places else F.lit(False)
    order = Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last(), "n_features", "weight")
    drawn = scored.where(may).withColumn("place", F.row_number().over(order)).join(above, "score")
    rank = (F.col("above") + F.col("place")).cast("long")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (drawn.select(*columns, F.when(rank <= wanted, rank).alias("rank"))
            .union(scored.where(~may).select(*columns, F.lit(None).cast("long"))))
