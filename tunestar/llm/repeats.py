"""Removes text that already occurs in an earlier document, by sorting suffixes to a fixed depth.

A suffix matters only through its first ``DEPTH`` bytes.  Suffixes are dealt out by an anchor,
the 24 bytes with the smallest hash inside that depth, which equal windows share wherever they
stand.  Neighbouring windows with one anchor form a run.  Blocks of documents first learn which
of their anchors others have too; only runs with such anchors travel, each distinct text of a
block once.  Hashes just bring runs together, and sorting decides: eight bytes at a time, most
significant first, going on only with groups that are still equal.  Whole runs are sorted
first, as copies agree in them, then the windows of those that differ.  The groups left at full
depth are exactly the repeated windows.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import buckets, stored
from tunestar.llm.near_texts import ODD, mixed

DEPTH, GRAM = 50, 24
WINDOWS = 1_000_000  # windows that a task sorts at once


def pack(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents, sorted by id, with about ``size`` bytes of text together."""
    def block(rows: list) -> pd.DataFrame:
        ids, texts = zip(*sorted(rows))
        return pd.DataFrame([{"block": uuid.uuid4().int >> 65, "ids": ids, "sizes": [len(t) for t in texts], "text": b"".join(texts)}])
    rows, total = [], 0
    for batch in batches:
        for i, text in zip(batch["id"], batch["text"]):
            rows.append((i, (text or "").encode("utf-8", "surrogatepass")))
            total += len(rows[-1][1])
            if total >= size:
                yield block(rows)
                rows, total = [], 0
    if rows:
        yield block(rows)


def runs(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: start and size of their text, anchor hash and
    document, in the order of the text."""
    whole, n = np.empty(0, np.int64), len(text) - DEPTH + 1
    none = whole, whole, np.empty(0, np.uint64), whole
    if n <= 0:
        return none
    word = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    m = len(text) - GRAM + 1
    gram = mixed(mixed(word[:m] * ODD) + word[8:m + 8] * ODD ^ mixed(word[16:m + 16] + ODD))
    low = np.arange(m, dtype=np.int32)
    for step in (1, 2, 4, 8, DEPTH - GRAM + 1 - 16):  # the last step joins two spans of 16
        a, b = low[:-step], low[step:]
        low = np.where(gram[b] <= gram[a], b, a)
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)[:n]
    start = np.flatnonzero(np.arange(n) + DEPTH <= ends[doc])
    if not len(start):
        return none
    low, doc = low[start], doc[start]
    first = np.flatnonzero(changes(low, doc))
    begin, last = start[first], start[np.r_[first[1:], len(start)] - 1]
    return begin, last + DEPTH - begin, gram[low[first]], doc[first]


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the ``keys`` differs from the value before."""
    return np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])][:len(keys[0])]


def placed(anchors: np.ndarray, parts: int) -> np.ndarray:
    """Anchors as their bucket, in the high half, and half of their hash.

    That half is enough: anchors that share it by chance only sort some texts more.
    """
    bucket = (anchors >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return bucket << np.uint64(32) | anchors & np.uint64(2**32 - 1)


def bucket_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each bucket begins in sorted ``keys``, and the end of the last one."""
    return np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))


def ask(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Each block's distinct anchors for every bucket."""
    for batch in batches:
        for _, row in batch.iterrows():
            keys = np.unique(placed(runs(row["text"], np.asarray(row["sizes"], np.int64))[2], parts))
            edge = bucket_edges(keys, parts)
            yield pd.DataFrame([(b, row["block"], keys[edge[b]:edge[b + 1]].astype("<u4").tobytes()) for b in np.flatnonzero(np.diff(edge))],
                               columns=["bucket", "block", "keys"])


def shared(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block of one bucket, a bit for every anchor: whether another block has it too."""
    _, which, n = np.unique(np.frombuffer(b"".join(rows["keys"]), "<u4"), return_inverse=True, return_counts=True)
    bits = np.split(n[which] > 1, np.cumsum([len(k) // 4 for k in rows["keys"]])[:-1])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "bits": [np.packbits(b).tobytes() for b in bits]})


def first_equal(text: bytes, at: np.ndarray, size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each of the strings at ``at``, the number of the first one that equals it.

    Only strings of one ``group`` are compared, and these must have one size.
    """
    word = np.ndarray((len(text) + 1,), ">u8", text + bytes(8), strides=(1,))
    first = live = np.arange(len(at))
    first = first.copy()
    for depth in range(0, int(size.max(initial=0)), 8):
        left = size[live] - depth
        digit = word[np.minimum(at[live] + depth, len(text))].astype(np.uint64) >> (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)
        digit[left <= 0] = 0
        order = np.lexsort((digit, group))
        live, group, digit = live[order], group[order], digit[order]
        group = np.cumsum(changes(group, digit)) - 1
        keep = np.bincount(group)[group] > 1
        live, group = live[keep], group[keep]
        if not len(live):
            return first
    first[live] = live[np.flatnonzero(changes(group))][np.cumsum(changes(group)) - 1]
    return first


SENT = "bucket int, block long, ids binary, keys binary, sizes binary, places binary, starts binary, text binary"


def send(block: pd.DataFrame, common: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The distinct texts of runs with shared anchors, for the buckets of these, with all their
    places in the document of the smallest id.

    Places in other documents of the block are settled; they go on as ranges without text.
    """
    row = block.iloc[0]
    text, ids = row["text"], np.asarray(row["ids"], np.int64)
    begin, size, anchor, doc = runs(text, np.asarray(row["sizes"], np.int64))
    owner, (names, which) = ids[doc], np.unique(placed(anchor, parts), return_inverse=True)
    edge, meets = bucket_edges(names, parts), np.zeros(len(names), bool)
    for b, bits in zip(common["bucket"], common["bits"]):
        meets[edge[b]:edge[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=edge[b + 1] - edge[b])
    earliest = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, owner)
    meets[which[owner > earliest[which]]] = True
    mine = np.flatnonzero(meets[which])
    begin, size, owner, key = begin[mine], size[mine], owner[mine], names[which[mine]]
    first = first_equal(text, begin, size, key << np.uint64(7) | size.astype(np.uint64))  # runs have 76 bytes at most
    gone, out = owner[first] < owner, []
    if gone.any():
        out.append((row["block"] % parts, row["block"], b"", b"", size[gone].astype("<u4").tobytes(), b"", begin[gone].astype("<u4").tobytes(), b""))
    here = np.flatnonzero(~gone)
    here = here[np.lexsort((first[here], key[here]))]
    head = np.flatnonzero(changes(first[here]))
    places, one = np.diff(np.r_[head, len(here)]), here[head]
    edge, place = bucket_edges(key[one], parts), np.r_[head, len(here)]
    for b in np.flatnonzero(np.diff(edge)):
        i, j = edge[b], edge[b + 1]
        some = one[i:j]
        texts = b"".join(text[x:y] for x, y in zip(begin[some].tolist(), (begin + size)[some].tolist()))
        out.append((b, row["block"], owner[some].tobytes(), key[some].astype("<u4").tobytes(), size[some].astype("<u4").tobytes(),
                    places[i:j].astype("<u4").tobytes(), begin[here[place[i]:place[j]]].astype("<u4").tobytes(), zstandard.compress(texts)))
    return pd.DataFrame(out, columns=["bucket", "block", "ids", "keys", "sizes", "places", "starts", "text"])


def window_parts(text: bytes, start: Callable[[np.ndarray], np.ndarray], total: int) -> Iterator[np.ndarray]:
    """The numbers of ``total`` windows in parts of about ``WINDOWS``; equal windows share a part.

    ``start`` gives the places of numbered windows in ``text``.
    """
    parts = -(-total // WINDOWS)
    if parts < 2:
        yield np.arange(total)
        return
    word, part = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)), np.empty(total, np.uint16)
    for i in range(0, total, WINDOWS):
        at = start(np.arange(i, min(i + WINDOWS, total)))
        part[i:i + WINDOWS] = mixed(mixed(word[at] * ODD) + word[at + DEPTH // 2] * ODD ^ mixed(word[at + DEPTH - 8] + ODD)) % np.uint64(parts)
    for p in range(parts):
        yield np.flatnonzero(part == p)


def repeated(text: bytes, size: np.ndarray, key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the given runs, which stand one after another in ``text``, that an owner with a
    smaller id has too: number of the run, start and end within it."""
    by_owner = np.argsort(owner, kind="stable")
    at, size, key, owner = (np.cumsum(size) - size)[by_owner], size[by_owner], key[by_owner], owner[by_owner]
    first = first_equal(text, at, size, key << np.uint64(7) | size.astype(np.uint64))
    gone = owner[first] < owner
    whole, rest = np.flatnonzero(gone), np.flatnonzero(~gone)
    _, which, n = np.unique(key[rest], return_inverse=True, return_counts=True)
    rest = rest[n[which] > 1]
    hits = [np.empty(0, np.int64)]
    windows = size[rest] - DEPTH + 1
    before = np.cumsum(windows) - windows

    def places(number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.searchsorted(before, number, "right") - 1
        return rest[i], number - before[i]

    def start(number: np.ndarray) -> np.ndarray:
        run, inner = places(number)
        return at[run] + inner
    for number in window_parts(text, start, int(windows.sum())):
        run, inner = places(number)
        first = first_equal(text, at[run] + inner, np.full(len(run), DEPTH), key[run])
        hits.append(number[owner[run[first]] < owner[run]])
    run, inner = places(np.sort(np.concatenate(hits)))
    head = np.flatnonzero(changes(run, inner - np.arange(len(inner))))
    tail = np.r_[head[1:], len(run)][:len(head)] - 1
    return (by_owner[np.r_[whole, run[head]]], np.r_[np.zeros(len(whole), np.int64), inner[head]],
            np.r_[size[whole], inner[tail] + DEPTH])


def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The byte ranges of each block that repeat earlier documents."""
    settled = rows[rows["text"].str.len() == 0]
    out = [(b, s, (np.frombuffer(s, "<u4") + np.frombuffer(n, "<u4")).tobytes()) for b, s, n in zip(settled["block"], settled["starts"], settled["sizes"])]
    rows = rows[rows["text"].str.len() > 0]
    if len(rows):
        size, places, starts = (np.frombuffer(b"".join(rows[c]), "<u4").astype(np.int64) for c in ("sizes", "places", "starts"))
        key, owner = np.frombuffer(b"".join(rows["keys"]), "<u4").astype(np.uint64), np.frombuffer(b"".join(rows["ids"]), np.int64)
        block = np.repeat(np.arange(len(rows)), [len(n) // 4 for n in rows["sizes"]])
        run, start, end = repeated(b"".join(map(zstandard.decompress, rows["text"])), size, key, owner)
        order = np.argsort(run, kind="stable")
        run, start, end = run[order], start[order], end[order]
        n = places[run]  # a range is removed at every place of its run
        at = starts[np.repeat((np.cumsum(places) - places)[run] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        start, end, edge = at + np.repeat(start, n), at + np.repeat(end, n), np.searchsorted(np.repeat(block[run], n), np.arange(len(rows) + 1))
        out += [(b, start[i:j].astype("<u4").tobytes(), end[i:j].astype("<u4").tobytes())
                for b, i, j in zip(rows["block"], edge[:-1], edge[1:]) if j > i]
    return pd.DataFrame(out, columns=["block", "starts", "ends"])


def cut(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with their removed ranges and the bytes that stay."""
    row = block.iloc[0]
    data = np.frombuffer(row["text"], np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for starts, ends in zip(found["starts"], found["ends"]):
        np.add.at(change, np.frombuffer(starts, "<u4"), 1)
        np.add.at(change, np.frombuffer(ends, "<u4"), -1)
    gone, out, at = np.cumsum(change[:-1]) > 0, [], 0
    for i, n in zip(row["ids"], row["sizes"]):
        g = gone[at:at + n]
        edge = np.flatnonzero(np.diff(np.r_[False, g, False]))
        out.append((i, n, [{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()], data[at:at + n][~g].tobytes()))
        at += n
    return pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """(id, n_bytes, spans, kept): each document's bytes without those covered by a window of
    ``DEPTH`` bytes that also starts in a document with a smaller id.

    ``spans`` are the maximal removed byte ranges (end exclusive).  Windows are judged on the
    input.  NULL texts are empty; rows that share an id never remove each other's text; rows
    without an id are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    blocks = stored(rows.mapInPandas(lambda b: pack(b, block_bytes), "block long, ids array<long>, sizes array<int>, text binary"), "texts", long_rows=True)
    parts = max(buckets(docs), blocks.count() // 2)  # buckets grow in number with the texts, not in size
    asked = blocks.mapInPandas(lambda b: ask(b, parts), "bucket int, block long, keys binary")
    common = asked.groupBy("bucket").applyInPandas(shared, "block long, bucket int, bits binary")

    def meet(keys: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return send(block, found, parts)
    sent = blocks.groupBy("block").cogroup(common.groupBy("block")).applyInPandas(meet, SENT)
    found = sent.groupBy("bucket").applyInPandas(sort_bucket, "block long, starts binary, ends binary")

    def finish(keys: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return cut(block, found)
    return (blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        finish, "id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary").withColumnRenamed("id", id_col))
