"""Language identification by unigram pieces with the segmentation summed out.

A word's probability in a language is the sum, over all ways to cut it into pieces of a fixed
public vocabulary, of the product of the pieces' probabilities.  The forward algorithm adds
those up, for all distinct words of a batch at once.  Piece probabilities of each language
come from expectation-maximisation on the words of all labelled texts: tasks add up how often
each piece is used in their share of the distinct words, and only these sums are gathered.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import LETTERS, rounds, stored

UNKNOWN = "und"
FAR, FAR_SHORT = 1.5, 8.0  # how far below the usual log-probability per letter a text may lie


def vocabulary(path: str) -> list[str]:
    """Letter pieces of a sentencepiece model file, lower-cased."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p))


# ASCII letters in lower case, everything else as a blank.
ASCII_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256))


def parts(text: str | None) -> list[str]:
    """The words of a text: runs of letters, however long."""
    text = text or ""
    if text.isascii():
        return text.encode().translate(ASCII_LETTERS).decode().split()
    return LETTERS.findall(text.lower())


class Pieces:
    """The vocabulary as a letter tree, walked from many places of many words at once."""

    def __init__(self, pieces: list[str]):
        nodes, self.size = {"": 0}, len(pieces) + 1
        for p in pieces:
            for i in range(1, len(p) + 1):
                nodes.setdefault(p[:i], len(nodes))
        step = np.array(sorted((nodes[n[:-1]] << 32 | ord(n[-1]), k) for n, k in nodes.items() if n),
                        np.int64).reshape(-1, 2)
        self.key, self.child = step[:, 0].copy(), step[:, 1].copy()
        self.piece = np.zeros(len(nodes), np.int64)  # 0: a node inside longer pieces only
        self.piece[[nodes[p] for p in pieces]] = np.arange(1, self.size)
        self.single = np.array([True, *(len(p) == 1 for p in pieces)])

    def places(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, length, piece) of all pieces that start at a letter and end within its word.

        ``left`` counts the letters from each place to its word's end.  A letter that is no
        piece by itself counts as piece 0, the unknown letter.
        """
        at, node, out, size = np.arange(len(letters)), np.zeros(len(letters), np.int64), [], 0
        while len(at):
            size += 1
            key = node << 32 | letters[at + size - 1]
            i = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            known = self.key[i] == key if len(self.key) else np.zeros(len(at), bool)
            piece = np.where(known, self.piece[self.child[i]], 0) if len(self.key) else np.zeros(len(at), np.int64)
            use = np.full(len(at), True) if size == 1 else piece > 0
            out.append((at[use], np.full(use.sum(), size), piece[use]))
            more = known & (left[at] > size)
            at, node = at[more], self.child[i[more]]
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3


class Sweep:
    """Adds up all cuts of many words from one end, place by place for all words at once.

    Sums are kept as logarithms, so words of any length keep their precision.
    """

    def __init__(self, piece: np.ndarray, known: np.ndarray, found: np.ndarray, depth: np.ndarray, step: int):
        """Each piece leads from place ``known`` to place ``found``, ``depth`` letters from the end
        that the sweep starts at; ``found - step`` is the place one letter before."""
        order = np.lexsort((found, depth))
        self.piece, self.known, found, depth = (x[order].astype(np.int32) for x in (piece, known, found, depth))
        self.start = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        self.found, self.step = found[self.start], step
        each = np.arange(1, depth.max(initial=0) + 2)
        self.pieces, self.places = np.searchsorted(depth, each), np.searchsorted(depth[self.start], each)

    def run(self, prob: np.ndarray, places: int) -> np.ndarray:
        """Place x column: log of the summed probability of all ways to it, for each column of ``prob``."""
        total = np.zeros((places, prob.shape[1]))
        for i in range(len(self.pieces) - 1):
            p, g = slice(self.pieces[i], self.pieces[i + 1]), slice(self.places[i], self.places[i + 1])
            start = self.start[g] - self.pieces[i]
            before = total[self.found[g] - self.step]
            ways = np.exp(total[self.known[p]] - np.repeat(before, np.diff(start, append=p.stop - p.start), 0)) * prob[self.piece[p]]
            total[self.found[g]] = before + np.log(np.add.reduceat(ways, start))
        return total


class Lattice:
    """Every piece at every place of the given words.

    A word of n letters has n + 1 places, from before its first letter to after its last.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        self.length = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), self.length)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        place, size, self.piece = pieces.places(letters, self.length[word] - at)
        self.word, self.at, self.size = word[place], at[place], size
        self.left = place + self.word
        self.last = np.cumsum(self.length + 1) - 1
        self.forward = Sweep(self.piece, self.left, self.left + size, self.at + size, 1)

    def log_probability(self, prob: np.ndarray) -> np.ndarray:
        """Word x column: the probability of each word, all cuts summed, for each column of ``prob``."""
        return self.forward.run(prob, self.length.sum() + len(self.length))[self.last]

    def expected(self, prob: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, weighted, over all cuts."""
        right, places = self.left + self.size, self.length.sum() + len(self.length)
        before = self.forward.run(prob[:, None], places)[:, 0]
        after = Sweep(self.piece, right, self.left, self.length[self.word] - self.at, -1).run(prob[:, None], places)[:, 0]
        share = np.exp(before[self.left] + after[right] - before[self.last][self.word]) * prob[self.piece]
        return np.bincount(self.piece, share * weight[self.word], len(prob))


class Words:
    """Words of the texts so far, numbered, with their log-probability in each language.

    Most words of a text were in earlier ones, so only new words are worked out.  Beyond
    ``most`` letters all are forgotten, which bounds the memory.
    """

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self._forget()

    def __reduce__(self):
        return Words, (self.most,)  # models travel to tasks without the words of their texts

    def _forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.each, self.length = None, np.empty(0, np.int64)

    def numbered(self, texts: list[str | None], pieces: Pieces, prob: np.ndarray) -> list[np.ndarray]:
        """The numbers of each text's words, for ``each`` and ``length`` until the next call."""
        if self.length.sum() > self.most:
            self._forget()
        docs = [np.fromiter(map(self.number.__getitem__, parts(t)), np.int64) for t in texts]
        lattice = Lattice(list(islice(self.number, len(self.length), None)), pieces)
        each = lattice.log_probability(prob.T.copy())
        self.each = each if self.each is None else np.concatenate([self.each, each])
        self.length = np.concatenate([self.length, lattice.length])
        return docs


@dataclass
class Model:
    languages: list[str]
    pieces: Pieces
    prob: np.ndarray  # language x piece
    words: Words = field(default_factory=Words, repr=False, compare=False)

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and its number of letters."""
        docs = self.words.numbered(texts, self.pieces, self.prob)
        flat, owner = np.concatenate([*docs, np.empty(0, np.int64)]), np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        total = np.stack([np.bincount(owner, own[flat], len(docs)) for own in self.words.each.T], 1)
        return total, np.bincount(owner, self.words.length[flat], len(docs))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its posterior under equal priors."""
        total, letters = self.totals(texts)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], np.where(letters > 0, score, 0.0))

    def of_seen_pieces(self) -> "Model":
        """The same model without longer pieces that its texts never had.

        The half count of such a piece makes a strange word cheap for its length, which does
        not matter between languages but hides that a text is in none of them.
        """
        seen = self.prob > self.prob.min(1, keepdims=True) * (1 + 1e-9)
        return Model(self.languages, self.pieces, np.where(seen | self.pieces.single, self.prob, 0))

    def closest(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text with letters, the number of its best language and its log-probability
        per letter there."""
        total, letters = self.totals(texts)
        total, letters = total[letters > 0], letters[letters > 0]
        return total.argmax(1), total.max(1) / letters

    def fits(self, texts: list[str | None], usual: np.ndarray) -> np.ndarray:
        """Whether each text has letters about as probable as is ``usual`` in its best language.

        The mean over few letters strays further, so short texts are given more room.
        """
        total, letters = self.totals(texts)
        n = np.maximum(letters, 1)
        return (letters > 0) & (total.max(1) / n >= usual[total.argmax(1)] - FAR - FAR_SHORT / np.sqrt(n))


def learn(languages: list[str], tree: Pieces, expected: Callable[[np.ndarray], np.ndarray], rounds: int = 6,
          start: np.ndarray | None = None) -> Model:
    """Piece probabilities of each language.

    ``expected`` tells how often each language's words use each piece under given
    probabilities.  Each language begins with ``start`` or else with equal ones; half a count
    for every piece keeps unseen ones possible.
    """
    prob = np.full((len(languages), tree.size), 1 / tree.size) if start is None else start
    for _ in range(rounds if languages else 0):
        used = expected(prob) + 0.5
        prob = used / used.sum(1, keepdims=True)
    return Model(languages, tree, prob)


def fit(counts: dict[str, Counter], pieces: list[str], rounds: int = 6) -> Model:
    """A model from each language's word counts, for counts that fit in memory."""
    languages, tree = sorted(counts), Pieces(pieces)

    def expected(prob: np.ndarray) -> np.ndarray:
        return np.stack([Lattice(list(counts[k]), tree).expected(p, np.array([*counts[k].values()], float)) for k, p in zip(languages, prob)])
    return learn(languages, tree, expected, rounds)


def labelled_sample(docs: DataFrame, per_language: int, key: str, lang_col: str) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of their key."""
    sizes = {r[0]: r[1] for r in docs.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col(lang_col) == lang) & (share < per_language / n))
    return docs.where(chosen)


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, word, n) of some texts at a time."""
    for batch in batches:
        for lang, some in batch.groupby("lang"):
            for texts in rounds(iter([some["text"]]), 4_000_000):
                counts = Counter(w for t in texts for w in parts(t))
                if counts:
                    yield pd.DataFrame({"lang": [lang] * len(counts), "word": list(counts), "n": list(counts.values())})


def train(docs: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model from all texts of each language in ``docs``.

    The first four rounds find a start from words that occur three times or more; the last two
    use every word.  Rows without text or language teach nothing; without any labelled row the
    model knows no language and every text gets ``und``.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = labelled.mapInPandas(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = stored(counts.repartition(tasks), "words")
    languages, tree = sorted(r[0] for r in words.select("lang").distinct().collect()), Pieces(pieces)

    def expected(words: DataFrame, prob: np.ndarray) -> np.ndarray:
        def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            used = np.zeros_like(prob)
            for batch in batches:
                for lang, some in batch.groupby("lang"):
                    k = languages.index(lang)
                    used[k] += Lattice(list(some["word"]), tree).expected(prob[k], some["n"].to_numpy(float))
            k, piece = np.nonzero(used)
            yield pd.DataFrame({"k": k, "piece": piece, "used": used[k, piece]})
        found = words.mapInPandas(use, "k int, piece int, used double").groupBy("k", "piece").agg(F.sum("used").alias("used")).toPandas()
        total = np.zeros_like(prob)
        total[found["k"], found["piece"]] = found["used"]
        return total
    start = learn(languages, tree, partial(expected, words.where("n > 2")), rounds=4).prob
    return learn(languages, tree, partial(expected, words), rounds=2, start=start)


def language(text: Column, model: Model) -> Column:
    """``text`` as struct(lang_pred, score): ``und`` with score 0 for NULL or no letters."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in rounds(batches, 1_000_000):
            known = model.predict(texts) if model.languages else ([UNKNOWN] * len(texts), 0.0)
            yield pd.DataFrame({"lang_pred": known[0], "score": known[1]})
    return predict(text)


def usual(texts: DataFrame, model: Model) -> np.ndarray | None:
    """For each language, the median log-probability per letter, to a thousandth, of the texts
    closest to it; that of all texts for a language without any.  None without texts."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in rounds((b.iloc[:, 0] for b in batches), 1_000_000):
            best, each = model.closest(some)
            yield pd.DataFrame({"k": best, "each": np.round(each, 3)})
    counts = stored(texts.mapInPandas(place, "k int, each double").groupBy("k", "each").agg(F.count(F.lit(1)).alias("n")), "usual")
    median = F.percentile("each", F.lit(0.5), F.col("n"))
    overall = counts.agg(median).first()[0]
    each = dict(counts.groupBy("k").agg(median).collect())
    return None if overall is None else np.array([each.get(k, overall) for k in range(len(model.languages))])


def recognised(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Column:
    """Whether a text is in one of the languages that ``docs`` has labelled texts of.

    Four fifths of the ids teach the model; the labelled texts of the rest show how probable a
    language's texts usually are.  Texts without letters are never recognised; without labelled
    texts in both parts, all others are.
    """
    held_out = F.pmod(F.xxhash64(F.lit("usual"), id_col), F.lit(5)) == 0
    model = train(docs.where(~held_out), pieces, text_col=text_col, lang_col=lang_col)
    model = model.of_seen_pieces() if model.languages else model
    known = usual(docs.where(held_out & F.col(lang_col).isNotNull()).select(text_col), model) if model.languages else None

    @F.pandas_udf("boolean")
    def test(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in rounds(batches, 1_000_000):
            yield pd.Series([bool(LETTERS.search(t)) for t in texts] if known is None else model.fits(texts, known), dtype=bool)
    return test(text_col)
