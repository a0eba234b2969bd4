"""Finds passages of a benchmark in documents by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a search string (an item of
fewer words is one string).  Strings of one length share a table: for each block of two words,
how far the search may move on when a text has that block under the end of the string.
Blocks no string holds skip almost a whole window; blocks that end a string select its bucket,
and comparing all words confirms or rejects the place.
"""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import alnum_words

HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class Table:
    """The search strings of one length: shifts by block, and strings by their last block."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.bucket: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)

    def add(self, words: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.bucket[words[-self.block:]].setdefault(words, set()).update([item] if item is not None else [])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence, from left to right."""
        length, block, shift = self.length, self.block, self.shift.get
        skip, end, n = length - block + 1, length, len(words)
        while end <= n:
            last = tuple(words[end - block:end])
            step = shift(last, skip)
            if step:
                end += step
                continue
            items = self.bucket[last].get(tuple(words[end - length:end]))
            if items is not None:
                yield end - length, items
            end += 1


def tables(items: list[tuple[str | None, str | None]], window: int) -> list[Table]:
    """Search tables for (item id, text) pairs, one for each length of string."""
    by_length: dict[int, Table] = {}
    for item, text in items:
        words = tuple(alnum_words(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, Table(size)).add(words[i:i + size], item)
    return list(by_length.values())


def search(text: str | None, tabs: list[Table]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count, merged word ranges that occurrences cover, and the items they belong to."""
    words, found, items = alnum_words(text), [], set()
    for t in tabs:
        for start, ids in t.find(words):
            found.append((start, start + t.length))
            items |= ids
    spans: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return len(words), spans, items


def passages(text: Column, items: list[tuple[str | None, str | None]], window: int = 10) -> Column:
    """``text`` as struct(n_words, spans, items) against the given (item id, text) pairs."""
    tabs = tables(items, window)

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [search(t, tabs) for t in batch]
            yield pd.DataFrame({
                "n_words": [r[0] for r in rows],
                "spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
                "items": [sorted(r[2]) for r in rows]})
    return find(text)


def slices(items: DataFrame, slice_chars: int, id_col: str, text_col: str) -> list[list[tuple]]:
    """The benchmark's rows on the driver, in slices of about ``slice_chars`` characters.

    Its size is measured first.  A slice is what one task holds in memory, so a larger
    benchmark means more passes over the documents and not larger tasks.
    """
    chars = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = 1 + chars // slice_chars
    part = F.pmod(F.xxhash64(F.col(text_col)), F.lit(n))
    return [[(r[0], r[1]) for r in items.where(part == i).select(F.col(id_col).cast("string"), text_col).collect()]
            for i in range(n)]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  slice_chars: int = 20_000_000) -> DataFrame:
    """(id, n_words, spans, items) of every document: where it repeats benchmark items.

    ``spans`` are maximal ranges of hit words (end exclusive), ``items`` the ids whose strings
    occur.  NULL texts have no words, empty items no strings; strings of items without an id
    are found but not listed.  An empty benchmark hits nothing.  Repeated rows give repeated
    results.
    """
    out = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.lit(0).cast("long").alias("n_words"),
                      F.expr("cast(array() as array<array<struct<start:int,end:int>>>)").alias("_spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    for part in slices(items, slice_chars, item_col, item_text_col):
        out = (out.withColumn("_hit", passages(F.col("_text"), part, window))
               .select(id_col, "_text", F.col("_hit.n_words").alias("n_words"),
                       F.concat("_spans", F.array("_hit.spans")).alias("_spans"),
                       F.array_union("items", "_hit.items").alias("items")))
    return out.select(id_col, "n_words", merged(F.flatten("_spans")).alias("spans"),
                      F.array_sort("items").alias("items"))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text", slice_chars: int = 20_000_000) -> DataFrame:
    """The rows of ``docs``, as they are, whose text repeats no passage of the benchmark."""
    for part in slices(items, slice_chars, item_col, item_text_col):
        docs = docs.where(F.size(passages(F.col(text_col), part, window)["spans"]) == 0)
    return docs


def merged(spans: Column) -> Column:
    """Overlapping and touching ranges joined; needed where several slices hit one document."""
    def add(out, span):
        last = F.element_at(out, -1)
        joins = (F.size(out) > 0) & (span.start <= F.try_element_at(out, F.lit(-1)).end)
        wider = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when(joins, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(wider))).otherwise(
            F.concat(out, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start:int,end:int>>)"), add)
