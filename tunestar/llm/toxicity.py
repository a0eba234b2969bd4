"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of the hashed rows of the word and of its first letters, so
unseen forms share what their beginnings taught.  Filters over one, two and three words are
pooled by their maximum over the whole text and feed a logistic unit.  Filters are linear
before pooling, so they are applied once to each distinct word of a batch and only added up
along the text.  The decision threshold is calibrated for each language; the language of a
text is guessed from the same hashed words, never read from a column.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import LETTERS, broadcast_if_small, rounds, stored
from tunestar.llm.language import labelled_sample

ROWS, DIM, FILTERS, WIDTHS = 1 << 17, 12, 6, (1, 2, 3)
TAPS = [(w, k) for w in WIDTHS for k in range(w)]
THRESHOLD = 0.7  # scores are shifted so that each language decides here
BINS = 20  # of scores, for each unit of the net's scale


def hashed(word: str) -> tuple[int, int, int, int]:
    """Rows of the word (two independent ones), its first five and its first seven letters."""
    return (crc32(word.encode("utf-8", "surrogatepass")) % ROWS, crc32(b"2" + word.encode("utf-8", "surrogatepass")) % ROWS,
            crc32(b"5" + word[:5].encode("utf-8", "surrogatepass")) % ROWS,
            crc32(b"7" + word[:7].encode("utf-8", "surrogatepass")) % ROWS)


class Words:
    """The distinct words of some texts, as hashed rows, and each text as word numbers.

    A text without letters is one empty word.
    """

    def __init__(self, texts: list[str | None]):
        number: dict[str, int] = defaultdict(count().__next__)
        docs = [np.fromiter(map(number.__getitem__, LETTERS.findall((t or "").lower()) or [""]), np.int32) for t in texts]
        self.rows = np.array([hashed(w) for w in number], np.int64).reshape(-1, 4)
        self.flat = np.concatenate([*docs, np.empty(0, np.int32)])
        self.size = np.array([len(d) for d in docs], np.int64)
        self.start = np.cumsum(self.size) - self.size


@dataclass
class Net:
    embed: np.ndarray   # ROWS x DIM
    taps: np.ndarray    # DIM x (tap, filter)
    bias: np.ndarray    # width x filter
    out: np.ndarray     # width x filter
    shift: float

    def pooled(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, and the place it starts at."""
        response = (self.embed[w.rows].sum(1) @ self.taps).reshape(-1, len(TAPS), FILTERS)
        best = np.empty((len(w.size), len(WIDTHS), FILTERS), np.float32)
        place = np.zeros(best.shape, np.int64)
        left = np.repeat(w.size, w.size) - (np.arange(len(w.flat)) - np.repeat(w.start, w.size))
        for i, width in enumerate(WIDTHS):
            along = np.zeros((len(w.flat), FILTERS), np.float32)
            for t, (tap_width, k) in enumerate(TAPS):
                if tap_width == width:  # words past a text's end count as blanks
                    n = max(len(w.flat) - k, 0)
                    along[:n] += np.where((left[:n] > k)[:, None], response[w.flat[k:], t], 0)
            best[:, i] = np.maximum.reduceat(along, w.start)
            hit = along == np.repeat(best[:, i], w.size, 0)
            for f in range(FILTERS):
                at = np.flatnonzero(hit[:, f])
                place[:, i, f] = at[np.searchsorted(at, w.start)]
        return best, place

    def logit(self, best: np.ndarray) -> np.ndarray:
        return (np.maximum(best + self.bias, 0) * self.out).sum((1, 2)) + self.shift


def train_net(texts: list[str], labels: np.ndarray, steps: int = 700, batch: int = 64, rate: float = 0.02) -> Net:
    """A net fitted by AdaGrad in about ``steps`` batches; only the places that won the pooling
    pass gradients back.

    The first embedding channel starts from the smoothed log-odds of each hashed row, which
    points the first filter at words that tell the classes apart.
    """
    rng = np.random.default_rng(7)
    docs = [Words([t]) for t in texts]
    seen = np.full((2, ROWS), 0.5, np.float32)
    for d, y in zip(docs, labels):
        seen[int(y), np.unique(d.rows)] += 1
    embed = rng.normal(0, 0.05, (ROWS, DIM)).astype(np.float32)
    totals = np.bincount(labels.astype(int), minlength=2)[:, None] + 1
    embed[:, 0] = np.clip(np.diff(np.log(seen / totals), axis=0)[0], -2, 4) / 4
    taps = rng.normal(0, 0.2, (DIM, len(TAPS), FILTERS)).astype(np.float32)
    taps[0, :, :2] = 1
    net = Net(embed, taps.reshape(DIM, -1), np.zeros((len(WIDTHS), FILTERS), np.float32),
              np.full((len(WIDTHS), FILTERS), 0.1, np.float32), 0.0)
    power = {k: np.full(np.shape(getattr(net, k)), 1e-4, np.float32) for k in ("taps", "bias", "out")}
    row_power, shift_power = np.full(ROWS, 1e-4, np.float32), 1e-4
    weight = np.where(labels > 0, (labels == 0).sum() + 1, (labels > 0).sum() + 1) / len(labels)
    for _ in range(-(-steps * batch // len(docs))):
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), batch):
            pick = order[at:at + batch]
            some = [docs[i] for i in pick]
            base = np.cumsum([0, *(len(d.rows) for d in some)])
            w = Words([])
            w.rows = np.concatenate([d.rows for d in some])
            w.flat = np.concatenate([d.flat + b for d, b in zip(some, base)])
            w.size = np.array([len(d.flat) for d in some])
            w.start = np.cumsum(w.size) - w.size
            best, place = net.pooled(w)
            error = (1 / (1 + np.exp(-net.logit(best))) - labels[pick]) * weight[pick]
            active = best + net.bias > 0
            back = error[:, None, None] * net.out * active
            grads = {"out": (error[:, None, None] * np.maximum(best + net.bias, 0)).sum(0) / batch,
                     "bias": back.sum(0) / batch, "taps": np.zeros((DIM, len(TAPS), FILTERS), np.float32)}
            rows, row_grads = [], []
            end = (w.start + w.size)[:, None]
            for t, (width, k) in enumerate(TAPS):
                i = WIDTHS.index(width)
                inside = place[:, i] + k < end
                word = w.rows[w.flat[np.minimum(place[:, i] + k, len(w.flat) - 1)]]
                g = back[:, i] * inside
                grads["taps"][:, t] = np.einsum("df,dfe->ef", g, net.embed[word].sum(2)) / batch
                rows.append(word.reshape(-1, 4))
                row_grads.append((g[:, :, None] * net.taps.reshape(DIM, len(TAPS), FILTERS)[:, t].T).reshape(-1, DIM))
            grads["taps"] = grads["taps"].reshape(DIM, -1)
            for k, g in grads.items():
                power[k] += g * g
                setattr(net, k, getattr(net, k) - rate * g / np.sqrt(power[k]))
            shift_power += error.mean() ** 2
            net.shift -= rate * error.mean() / shift_power ** 0.5
            rows, row_grads = np.repeat(np.concatenate(rows), 1, 0), np.concatenate(row_grads) / batch
            distinct, where = np.unique(rows, return_inverse=True)
            total = np.zeros((len(distinct), DIM), np.float32)
            np.add.at(total, where.reshape(rows.shape), row_grads[:, None])
            row_power[distinct] += (total ** 2).mean(1)
            net.embed[distinct] -= rate * total / np.sqrt(row_power[distinct])[:, None]
    return net


@dataclass
class Classifier:
    net: Net
    language: np.ndarray   # ROWS x language: log-probability of hashed words
    threshold: np.ndarray  # for each language, on the net's scale

    def guess(self, w: Words) -> np.ndarray:
        """Most likely language of each text by its hashed words."""
        each = self.language[w.rows[:, 0]][w.flat]
        return np.add.reduceat(each, w.start).argmax(1)

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Guessed language of each text and its score on the net's scale."""
        w = Words(texts)
        return self.guess(w), self.net.logit(self.net.pooled(w)[0])

    def score(self, texts: list[str | None]) -> np.ndarray:
        guess, z = self.judge(texts)
        z = z - self.threshold[guess]
        return 1 / (1 + np.exp(-np.clip(z + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def best_threshold(z: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the least weight of errors; of equally good ones, the middle of the widest gap."""
    z, where = np.unique(z, return_inverse=True)
    toxic, clean = np.bincount(where, weight * labels), np.bincount(where, weight * (1 - labels))
    cuts = np.r_[z[0] - 2, (z[1:] + z[:-1]) / 2, z[-1] + 2]
    gaps = np.r_[4, np.diff(z), 4]
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    return float(cuts[np.lexsort((-gaps, np.round(errors, 6)))[0]])


def thresholds(languages: int, guess: np.ndarray, z: np.ndarray, labels: np.ndarray, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each language's threshold from groups of ``rows`` texts with equal guess, score and label.

    A language with under 40 texts, or with one class only, takes the common threshold.
    """
    found = np.full(languages, best_threshold(z, labels, rows * weight))
    for k in range(languages):
        own = guess == k
        if rows[own].sum() >= 40 and 0 < labels[own].sum() < own.sum():
            found[k] = best_threshold(z[own], labels[own], (rows * weight)[own])
    return found


def fit(texts: list[str | None], labels: list[int], langs: list[str | None], every: int = 5) -> Classifier:
    """One of ``every`` rows sets the thresholds, the rest train the net; with 0, all train it
    and the thresholds are left at 0."""
    y = np.array(labels, np.float64)
    names = sorted({x for x in langs if x is not None}) or [""]
    counts = np.full((ROWS, len(names)), 0.01, np.float32)
    for text, lang in zip(texts, langs):
        if lang is not None:
            w = Words([text])
            np.add.at(counts, (w.rows[w.flat, 0], names.index(lang)), 1)
    language = np.log(counts / counts.sum(0))
    held = np.arange(len(texts)) % every == every - 1 if every else np.zeros(len(texts), bool)
    net = train_net([t for t, h in zip(texts, held) if not h], y[~held])
    model = Classifier(net, language, np.zeros(len(names)))
    if held.any():
        guess, z = model.judge([t for t, h in zip(texts, held) if h])
        model.threshold = thresholds(len(names), guess, z, y[held], np.ones(len(z)), np.ones(len(z)))
    return model


def score_counts(docs: DataFrame, labels: DataFrame, model: Classifier, id_col: str, text_col: str, label_col: str) -> pd.DataFrame:
    """(guess, bin, label, n): how many labelled texts of each guessed language and class have
    a score in each bin of the net's scale."""
    @F.pandas_udf("guess int, bin int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in rounds(batches, 2_000_000):
            guess, z = model.judge(texts)
            yield pd.DataFrame({"guess": guess, "bin": np.round(np.clip(z, -50, 50) * BINS)})
    found = docs.select(id_col, text_col).join(broadcast_if_small(labels), id_col)
    return (found.select(place(text_col).alias("p"), F.col(label_col).cast("int").alias("label")).groupBy("p.guess", "p.bin", "label")
            .agg(F.count(F.lit(1)).alias("n")).toPandas())


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2_000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", label_col: str = "toxic") -> Classifier | None:
    """A classifier whose net learns from about ``per_class`` labelled whole texts of each class,
    and whose thresholds come from all other labelled texts.

    The sample is chosen from the labels alone, by a hash of the id, and only then meets the
    texts; a fifth of the ids never enter it.  The other texts count so that each class has its
    share of all labelled texts: thresholds do not depend on the size of the table.  Rows
    without a label teach nothing; with fewer than two classes there is no model.
    """
    labels = labels.select(id_col, label_col).where(F.col(label_col).isNotNull())
    spare = F.pmod(F.xxhash64(F.lit("thresholds"), id_col), F.lit(5)) == 0
    sample = stored(labelled_sample(labels.where(~spare), per_class, id_col, label_col), "sample")
    rows = (docs.select(id_col, text_col, lang_col).join(F.broadcast(sample), id_col)
            .orderBy(F.xxhash64(id_col), id_col).select(text_col, label_col, lang_col).collect())
    if len({r[1] for r in rows}) < 2:
        return None
    texts, known, langs = map(list, zip(*rows))
    model = fit(texts, known, langs, every=0)
    rest = score_counts(docs, labels.join(F.broadcast(sample.select(id_col)), id_col, "left_anti"), model, id_col, text_col, label_col)
    y, n = rest["label"].to_numpy(float), rest["n"].to_numpy(float)
    outside = np.array([n[y == 0].sum(), n[y == 1].sum()])
    if not outside.all():  # too few labelled texts to spare any
        return fit(texts, known, langs)
    share = (outside + np.bincount(np.array(known, int), minlength=2)) / outside
    model.threshold = thresholds(len(model.threshold), rest["guess"].to_numpy(), rest["bin"].to_numpy() / BINS, y, n, share[y.astype(int)])
    return model


def toxicity(text: Column, model: Classifier | None) -> Column:
    """Score from 0 to 1 of each text; NULL counts as empty.  Without a model every score is 0."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in rounds(batches, 2_000_000):
            yield pd.Series(model.score(texts))
    return F.lit(0.0) if model is None else score(text)
