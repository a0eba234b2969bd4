"""Language-model scores by deleted interpolation over all training documents.

N-gram counts of every order are turned into maximum-likelihood estimates and mixed, together
with an even chance for any word.  The mixture weights depend on the longest context seen in
training and on how often it was; estimates for longer ones have none, so the chances of all
next words add up to one.  Expectation-maximisation learns them on the counts of documents deleted from training.

The count table is as large as the corpus, so no task holds it.  Documents are packed into
blocks of word numbers.  Each block sends its distinct n-grams, sorted, to hash buckets; a
bucket adds the counts of all blocks up and answers every block in the block's own order.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import blank_words, buckets, stored
from tunestar.llm.near_texts import ODD, mixed

TRAIN, WEIGHTS, SCORE = 0, 1, 2  # what a document is for: counts, mixture weights, nothing
START, END = np.uint64(1), np.uint64(2)  # marks around a text; words hash to values beyond
# Runs of words keep 55 bits of their hash: of a trillion runs, one in 36,000 shares its key.  The
# empty low byte is not stored when runs travel.
HIGH, NOT_ZERO = np.uint64(2**64 - 256), np.uint64(256)
STEPS = 65  # context frequencies fall into one bucket for each power of two
FINE = 4  # log-probabilities are binned in quarters of a power of two to learn the weights


def packed(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, compressed: unused high bytes cost nothing."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 3)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def pack_blocks(batches: Iterator[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents with one role and about ``chars`` characters together."""
    waiting: dict[int, list] = defaultdict(list)
    size: dict[int, int] = defaultdict(int)

    def block(role: int) -> pd.DataFrame:
        number: dict[bytes, int] = defaultdict(count().__next__)
        ids, texts = zip(*waiting.pop(role))
        words = [np.fromiter(map(number.__getitem__, t), np.uint32) for t in texts]
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) | 4 for w in number), np.uint64, len(number))
        size[role] = 0
        return pd.DataFrame([{"block": uuid.uuid4().int >> 65, "role": role, "ids": list(ids), "sizes": [len(w) for w in words],
                              "words": packed(np.concatenate(words)), "hashes": hashes.tobytes()}])
    for batch in batches:
        for i, role, text in zip(batch["id"], batch["role"], batch["text"]):
            waiting[role].append((i, blank_words(text)))
            size[role] += len(text or "")
            if size[role] >= chars:
                yield block(role)
    for role in list(waiting):
        yield block(role)


class Grams:
    """The n-grams of a block at every token: words, then the end, after a start mark."""

    def __init__(self, row: pd.Series, order: int):
        size = np.asarray(row["sizes"], np.int64)
        hashes, words = np.frombuffer(row["hashes"], np.uint64), unpacked(row["words"], "<u4")
        first = np.cumsum(size + 2) - size - 2
        seq = np.empty(len(words) + 2 * len(size), np.uint64)
        place = np.arange(len(words)) + 1 + 2 * np.repeat(np.arange(len(size)), size)
        seq[place], seq[first], seq[first + size + 1] = hashes[words], START, END
        self.first, self.size, self.token = first, size + 1, np.full(len(seq), True)
        self.token[first] = False
        at = np.arange(len(seq)) - np.repeat(first, size + 2)
        # keys[k][i]: the k+1 marks and words up to place i; 0 where the text has fewer.
        self.keys = [seq]
        for k in range(1, order):
            longer = np.zeros(len(seq), np.uint64)
            longer[k:] = mixed(self.keys[-1][:-1][k - 1:] * ODD + seq[k:] + np.uint64(k)) & HIGH | NOT_ZERO
            self.keys.append(np.where(at >= k, longer, 0))


def questions(batches: Iterator[pd.DataFrame], order: int, parts: int) -> Iterator[pd.DataFrame]:
    """Each block's distinct n-grams for every bucket, with their counts in the block."""
    for batch in batches:
        for _, row in batch.iterrows():
            for k, keys in enumerate(Grams(row, order).keys):
                keys, n = np.unique(keys[keys > 0], return_counts=True)
                cuts = np.searchsorted(keys, np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64))
                out = [(k, b, row["block"], row["role"], packed(np.diff(x, prepend=x.dtype.type(0))), packed(c.astype("<u4")))
                       for b, (x, c) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts))) if len(x)]
                yield pd.DataFrame(out, columns=["gram", "bucket", "block", "role", "keys", "counts"])


ANSWER = "gram int, bucket int, block long, role int, counts binary, kept binary, types long, tokens long, kept_types long, kept_tokens long"


def answers(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: the training counts of every block's n-grams, in the block's order.

    Blocks for the weights also get the counts without such documents.  One more row, without
    a block, sums the bucket's words up.
    """
    grams = [np.cumsum(unpacked(k, "<u8"), dtype=np.uint64) for k in rows["keys"]]
    role = np.repeat(rows["role"].to_numpy(), [len(g) for g in grams])
    n = np.concatenate([unpacked(c, "<u4") for c in rows["counts"]]).astype(np.float64)
    names, where = np.unique(np.concatenate(grams), return_inverse=True)
    kept = np.bincount(where, n * (role == TRAIN), len(names))
    total = kept + np.bincount(where, n * (role == WEIGHTS), len(names))
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    out = rows[["gram", "bucket", "block", "role"]].assign(types=0, tokens=0, kept_types=0, kept_tokens=0)
    out["counts"] = [packed(total[w].astype("<u4")) for w in np.split(where, cuts)]
    out["kept"] = [packed(kept[w].astype("<u4")) if r == WEIGHTS else b"" for w, r in zip(np.split(where, cuts), rows["role"])]
    if keys[0] == 0:
        real = names != START
        out.loc[len(out)] = {"gram": 0, "bucket": keys[1], "block": None, "role": SCORE, "counts": b"", "kept": b"",
                             "types": int((total[real] > 0).sum()), "tokens": int(total[real].sum()),
                             "kept_types": int((kept[real] > 0).sum()), "kept_tokens": int(kept[real].sum())}
    return out[["gram", "bucket", "block", "role", "counts", "kept", "types", "tokens", "kept_types", "kept_tokens"]]


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """The bucket of each token (column) by its longest context seen and by how often that was.

    Row k of ``seen`` has the count of the context of k words; longer ones are never more frequent.
    """
    longest = np.maximum((seen > 0).sum(0) - 1, 0)
    return longest * STEPS + np.ceil(np.log2(np.take_along_axis(seen, longest[None], 0)[0] + 1)).astype(np.int64)


def estimates(grams: Grams, replies: pd.DataFrame, column: str, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: how often it was seen, the maximum-likelihood estimate of each order, and
    the bucket of its context."""
    seen = []
    for k, keys in enumerate(grams.keys):
        names, where = np.unique(keys[keys > 0], return_inverse=True)
        mine = replies[replies["gram"] == k].sort_values("bucket")
        counts = np.concatenate([unpacked(c, "<u4") for c in mine[column]]) if len(mine) else np.zeros(len(names))
        all_places = np.zeros(len(keys))
        all_places[keys > 0] = counts[where]
        seen.append(all_places)
    context = np.stack([np.full(len(seen[0]), float(tokens))] + [np.r_[0, s[:-1]] for s in seen[:-1]])[:, grams.token]
    seen = np.stack(seen)[:, grams.token]
    return seen[0], np.divide(seen, context, out=np.zeros_like(seen), where=context > 0), context_bucket(context)


def learn(bins: np.ndarray, weight: np.ndarray, chance: float, rounds: int = 100) -> np.ndarray:
    """Mixture weights by expectation-maximisation: for each context bucket (row), one for each
    order and a last one for the even chance.

    Orders whose context was not seen have the weight 0.  Buckets with few tokens lean towards
    the average weights of the orders that they have.
    """
    context, prob = bins[:, 0], np.where(bins[:, 1:] < 0, 0.0, 2.0 ** (-bins[:, 1:] / FINE))
    mix = even_mixture(prob.shape[1])
    prob, usable = np.c_[prob, np.full(len(prob), chance)], mix > 0
    for _ in range(rounds):
        share = mix[context] * prob
        share *= (weight / share.sum(1))[:, None]
        total = np.stack([np.bincount(context, s, len(mix)) for s in share.T], 1)
        average = usable * (total.sum(0) / total.sum() + 1e-9)
        mix = total + average / average.sum(1, keepdims=True)
        mix /= mix.sum(1, keepdims=True)
    return mix


def even_mixture(order: int) -> np.ndarray:
    """For each context bucket, equal weights for the orders whose context was seen and the even chance."""
    usable = np.repeat(np.c_[np.tri(order), np.ones(order)], STEPS, 0)
    return usable / usable.sum(1, keepdims=True)


def score_texts(docs: DataFrame, train: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text",
                block_chars: int = 4_000_000) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Rows where ``train`` holds teach the model; a tenth of them, chosen by a hash of the id, set
    the mixture weights and then count like the rest.  ``score`` is the log10 probability of
    the text's words and end, ``base_score`` that of a smoothed unigram model.  NULL and empty
    texts are just an end.  Repeated rows count and are scored as often as they occur.  Without
    training rows every word has the same chance.
    """
    role = F.when(~F.coalesce(train, F.lit(False)), SCORE).when(F.pmod(F.xxhash64(F.lit("weights"), id_col), F.lit(10)) == 0, WEIGHTS).otherwise(TRAIN)
    rows = docs.select(F.col(id_col).alias("id"), role.alias("role"), F.col(text_col).alias("text"))
    blocks = stored(rows.mapInPandas(lambda b: pack_blocks(b, block_chars),
                                     "block long, role int, ids array<long>, sizes array<int>, words binary, hashes binary"), "blocks")
    # Buckets and tasks grow with the texts, so that no task does.
    parts = max(buckets(docs), blocks.count() // 16)
    tasks = parts // 4
    asked = blocks.mapInPandas(lambda b: questions(b, order, parts), "gram int, bucket int, block long, role int, keys binary, counts binary")
    told = stored(asked.repartition(tasks, "gram", "bucket").groupBy("gram", "bucket").applyInPandas(answers, ANSWER), "ngrams")
    sums = told.where("block is null").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens", "kept_types", "kept_tokens")]).first()
    types, tokens, kept_types, kept_tokens = map(int, sums)

    def bin_tokens(keys: tuple, block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(block.iloc[0], order)
        _, prob, context = estimates(grams, replies, "kept", kept_tokens)
        fine = np.where(prob > 0, np.round(-FINE * np.log2(np.maximum(prob, 1e-300))), -1).astype(np.int64)
        bins, n = np.unique(np.c_[context, fine.T], axis=0, return_counts=True)
        return pd.DataFrame({"bin": bins.tolist(), "n": n})

    def of_role(df: DataFrame, test: str) -> object:
        return df.where(test).repartition(tasks, "block").groupBy("block")
    bins = (of_role(blocks, f"role = {WEIGHTS}").cogroup(of_role(told, f"block is not null and role = {WEIGHTS}"))
            .applyInPandas(bin_tokens, "bin array<long>, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas())
    if len(bins):
        mix = learn(np.stack(bins["bin"]), bins["n"].to_numpy(float), 1 / (kept_types + 1))
    else:
        mix = even_mixture(order)

    def score(keys: tuple, block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(block.iloc[0], order)
        seen, prob, context = estimates(grams, replies, "counts", tokens)
        mixture = (np.vstack([prob, np.full(len(seen), 1 / (types + 1))]).T * mix[context]).sum(1)
        start = np.cumsum(grams.size) - grams.size
        return pd.DataFrame({
            "id": block["ids"].iloc[0], "n_tokens": grams.size, "n_known": np.add.reduceat((seen > 0).astype(np.int64), start),
            "train_tokens": tokens, "base_score": np.add.reduceat(np.log10((seen + 0.5) / (tokens + 0.5 * (types + 1))), start),
            "score": np.add.reduceat(np.log10(mixture), start)})
    return (of_role(blocks, "true").cogroup(of_role(told, "block is not null"))
            .applyInPandas(score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
