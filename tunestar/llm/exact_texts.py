"""Groups of texts that are equal but for white space, found by counting quotient filters.

The high bits of a text's 64-bit fingerprint, its quotient, name a place in the filter; the
rest, its remainder, is kept there in order together with how often it was added.  Every task
fills filters for its own rows.  As remainders are sorted, filters merge without loss by
interleaving them and adding their counts, slice by slice over the range of quotients.

Fingerprints counted once belong to texts without a copy, and nothing more happens to these.
The texts of all others are compared as a whole, byte for byte: Spark groups by the text itself
and combines equal texts before they move, so a text with very many copies costs one row a task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import broadcast_if_small, stored

SLICE = 2_000_000  # about how many fingerprints one task merges


class Filter:
    """Counts of 64-bit fingerprints, each stored as the remainder of its quotient."""

    def __init__(self, prints: np.ndarray, counts: np.ndarray, bits: int):
        """``prints`` in ascending order; a repeated one is stored once, with the sum of its counts."""
        new = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][:len(prints)])
        prints, self.bits = prints[new], bits
        self.counts = np.add.reduceat(counts, new) if len(new) else counts
        self.quotients, self.runs = np.unique(prints >> np.uint64(64 - bits), return_counts=True)
        self.remainders = prints << np.uint64(bits) >> np.uint64(bits)

    @classmethod
    def of(cls, prints: np.ndarray, bits: int) -> "Filter":
        return cls(np.sort(prints), np.ones(len(prints), np.int64), bits)

    def prints(self) -> np.ndarray:
        return np.repeat(self.quotients, self.runs) << np.uint64(64 - self.bits) | self.remainders

    def slices(self, most: int) -> Iterator[tuple[int, "Filter"]]:
        """The filter cut into equal ranges of its quotients; ``most`` is a power of two."""
        prints = self.prints()
        part = (prints >> np.uint64(64 - self.bits)).astype(np.int64) * most >> self.bits
        for k in np.unique(part):
            yield int(k), Filter(prints[part == k], self.counts[part == k], self.bits)

    def row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in STORED.items()}

    @classmethod
    def merged(cls, rows: pd.DataFrame, bits: int) -> "Filter":
        """One filter with the sum of all counts; a stable sort interleaves the sorted runs."""
        q, runs, rest, counts = (np.concatenate([np.frombuffer(x, kind) for x in rows[name]]) for name, kind in STORED.items())
        prints = np.repeat(q, runs) << np.uint64(64 - bits) | rest
        order = np.argsort(prints, kind="stable")
        return cls(prints[order], counts[order], bits)


STORED = {"quotients": "<u8", "runs": "<u4", "remainders": "<u8", "counts": "<i8"}


def repeated_prints(prints: DataFrame) -> DataFrame:
    """(print, copies) of every fingerprint that more than one row of ``prints`` has."""
    rows = prints.count()
    most = 1 << max(0, rows // SLICE).bit_length()
    bits = max(8, rows.bit_length(), most.bit_length())

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []

        def cut() -> pd.DataFrame:
            whole = Filter.of(np.concatenate(waiting), bits)
            waiting.clear()
            return pd.DataFrame([{"slice": k, **part.row()} for k, part in whole.slices(most)])
        for batch in batches:
            waiting.append(batch["print"].to_numpy(np.int64).view(np.uint64))
            if sum(map(len, waiting)) >= SLICE:
                yield cut()
        if waiting:
            yield cut()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Filter.merged(rows, bits)
        again = whole.counts > 1
        return pd.DataFrame({"print": whole.prints()[again].view(np.int64), "copies": whole.counts[again]})
    filters = prints.select("print").mapInPandas(fill, "slice int, quotients binary, runs binary, remainders binary, counts binary")
    return filters.groupBy("slice").applyInPandas(merge, "print long, copies long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", print_bits: int = 64) -> DataFrame:
    """(id, keep_id, group_size, text_sha256) of every row.

    Texts are equal when they are identical after deleting blanks, tabs, line feeds, vertical
    tabs, form feeds and carriage returns.  ``keep_id`` is the id of the group's row with the
    most characters in its original text, then the smallest id; rows without an id come last.
    NULL counts as an empty text, and all texts without other characters are one group.  Rows
    that repeat an id are members of their own.  An empty table gives an empty result.
    ``text_sha256`` is the digest of the text without white space.  ``print_bits`` shortens the
    fingerprints, which changes the work but never the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    mask = -1 << (64 - print_bits)
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("size"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"))
    rows = rows.withColumn("print", F.xxhash64("bare").bitwiseAND(F.lit(mask)))
    digest = F.unhex(F.sha2("bare", 256)).alias("digest")
    prints = stored(rows.select("id", "size", "print", digest, F.lit("").alias("told_by")), "prints")
    repeated = broadcast_if_small(stored(repeated_prints(prints), "repeated").select("print"))

    # Whole texts decide: a fingerprint stands for one text only if all its texts are equal.
    texts = rows.select("print", "bare").join(repeated, "print").distinct()
    shared = stored(texts.groupBy("print").count().where("count > 1").select("print"), "shared")
    if not shared.isEmpty():
        shared = broadcast_if_small(shared)
        apart = rows.join(shared, "print").select("id", "size", "print", digest, F.col("bare").alias("told_by"))
        prints = stored(prints.join(shared, "print", "left_anti").select(*apart.columns).union(apart), "prints")

    longest = F.min(F.struct((-F.col("size")).alias("short"), F.col("id").isNull().alias("none"), "id"))["id"]
    groups = (prints.join(repeated, "print", "left_semi").groupBy("print", "told_by")
              .agg(longest.alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    found = prints.join(broadcast_if_small(stored(groups, "groups")), ["print", "told_by"], "left")
    return found.select(F.col("id").alias(id_col), F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
                        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
