"""BPE encoding and decoding with a fixed public vocabulary of word-end pieces.

The words of a batch are encoded together.  Their symbols lie in one flat numpy array; each
round looks every neighbouring pair up by binary search over the sorted pair keys, finds each
word's lowest rank and merges its pairs of that rank, until no word has a known pair.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
import unicodedata
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tunestar.llm.common import rounds

NO_RANK = np.int32(2**31 - 1)
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLIT = regex.compile(PATTERN)
# Beyond these blocks character classes differ between Unicode versions, so texts that go
# further are normalised and split with the tables of the tokenizers library.
# Four control characters are white space to Python alone.
CONTROL = regex.compile(r"[\x1c-\x1f]")
WIDE = regex.compile(r"[^\x00-\x1b\x20-\u052f\u2010-\u2027\u20ac]")


def byte_characters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Bpe:
    """Vocabulary, merge table and special tokens of a tokenizer file with word-end suffixes."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = vocab | self.specials
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.last = np.array([vocab[c + end] for c in chars], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(PATTERN), "removed", invert=True)
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")

    def parts(self, text: str) -> list[str]:
        """The text in parts that encode alone: runs without white space, lower-cased.

        Parts that are one finished word each, such as special tokens, begin with a line break.
        """
        if "<|" not in text:
            return self._plain(text)
        out, at = [], 0
        for m in self.special.finditer(text):
            out += self._plain(text[at:m.start()])
            out.append("\n" + m[0])
            at = m.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        if not text.isascii() or CONTROL.search(text):
            if WIDE.search(text):
                text = self.normalizer.normalize_str(text)
                return ["\n" + w for w, _ in self.splitter.pre_tokenize_str(text)]
            # Each character is lower-cased alone, so a capital sigma never takes its final form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and each word's start in it (one more at the end)."""
        raw = [b"" if w in self.specials else w.encode("utf-8", "surrogatepass") for w in words]
        length = np.array([len(r) for r in raw], np.int64)
        text = np.frombuffer(b"".join(raw), np.uint8)
        word = np.repeat(np.arange(len(words)), length)
        sym = self.inner[text]
        ends = np.cumsum(length)[length > 0] - 1
        sym[ends] = self.last[text[ends]]
        done_word, done_sym = [], []
        special = [i for i, w in enumerate(words) if w in self.specials]
        if special:
            done_word.append(np.array(special))
            done_sym.append(np.array([self.specials[words[i]] for i in special]))
        while len(sym):
            rank, at = self._ranks(sym, word)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(np.r_[first, len(word)])
            lowest = np.minimum.reduceat(rank, first)
            active = np.repeat(lowest != NO_RANK, count)
            hit = (rank == np.repeat(lowest, count)) & active
            done_word.append(word[~active])
            done_sym.append(sym[~active])
            hit = self._every_other(hit)
            sym = np.where(hit, self.merged[at], sym)
            keep = active & ~np.r_[False, hit[:-1]]
            sym, word = sym[keep], word[keep]
        word, sym = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (done_word, done_sym))
        order = np.argsort(word, kind="stable")
        return sym[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def _ranks(self, sym: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pair that starts at each symbol, and its place in the merge table."""
        key = np.r_[sym[:-1] << 32 | sym[1:], -1]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & np.r_[word[1:] == word[:-1], False]
        return np.where(known, self.ranks[at], NO_RANK), at

    @staticmethod
    def _every_other(hit: np.ndarray) -> np.ndarray:
        """Of pairs that overlap (the same symbol three times or more), every other from the left."""
        if not (hit[1:] & hit[:-1]).any():
            return hit
        i = np.arange(len(hit))
        start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], i, 0))
        return hit & ((i - start) % 2 == 0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        number: dict[str, int] = defaultdict(count().__next__)
        docs = [np.fromiter(map(number.__getitem__, self.parts(t)), np.int64) for t in texts]
        words, first = [], [0]
        for part in number:
            words += [part[1:]] if part[0] == "\n" else SPLIT.findall(part)
            first.append(len(words))
        ids, start = self.encode_words(words)
        ids, start = ids.astype("<u4"), start[first]
        size = np.diff(start)
        out = []
        for words in docs:
            n = size[words]
            skip = np.repeat(start[words] - (np.cumsum(n) - n), n)
            out.append(ids[skip + np.arange(len(skip))])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by blanks: the vocabulary comes without a decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def load(spark: SparkSession, path: str) -> Bpe:
    """The tokenizer file at ``path`` (local to the driver; about 2 MB, sent to the tasks)."""
    with open(path, encoding="utf-8") as f:
        return Bpe(f.read())


def tokens(text: Column, bpe: Bpe) -> Column:
    """``text`` as struct(n_tokens, ids, decoded): ids as packed little-endian unsigned 32-bit
    integers, and the text they decode to.

    NULL counts as an empty text and has no tokens.  One function does both, so a task keeps one
    Python process and one vocabulary.
    """
    @F.pandas_udf("n_tokens long, ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in rounds(batches):
            ids = bpe.encode(texts)
            yield pd.DataFrame({"n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids], "decoded": pd.Series(map(bpe.decode, ids), dtype=object)})
    return encode(text)


def encode_documents(docs: DataFrame, bpe: Bpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) of every text: its tokens and what they decode to.

    Each row gives one row, repeated or not; an empty table gives none.
    """
    return docs.select(F.col(id_col), tokens(F.col(text_col), bpe).alias("t")).select(id_col, "t.*")
