"""What the corpus operators share: table access, document folds, materialised steps, words."""

from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import fresh_folder, warehouse_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """crc32 of the key written as text, modulo ``folds``: a split that any system can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


LONG_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 4}


def stored(df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts lineage: later steps and retries after a lost executor read the files.  Sessions
    without ``spark.checkpoint.dir`` use a folder under their warehouse, which is shared too.
    ``long_rows`` is for rows of megabytes: tasks write and read few of them at a time.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/checkpoints"
    path = fresh_folder(base, name)
    df.write.options(compression="zstd", **(LONG_ROWS if long_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, which are counted first;
    a larger one joins by shuffling.  Meant for tables of few narrow columns."""
    return F.broadcast(df) if df.count() <= rows else df


def buckets(df: DataFrame) -> int:
    """How many hash buckets to deal keys into: a few for each shuffle partition, which
    deployments already size to their data."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def gathered(items: Column, state: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]], chunk: int = 128) -> Column:
    """The lists that ``step`` gives for each of ``items``, joined into one.

    ``step`` takes a running state and an item and returns the next state and a list.  Every
    ``chunk`` items share a short list of their own, so that the long one is copied seldom.
    """
    def add(acc: Column, item: Column) -> Column:
        after, some = step(acc["state"], item)
        return F.struct(after.alias("state"), F.concat(acc["out"], some).alias("out"))

    def joined(known: Column) -> Column:
        def add_chunk(acc: Column, begin: Column) -> Column:
            part = F.aggregate(F.slice(known, begin, chunk), F.struct(acc["state"].alias("state"), none.alias("out")), add)
            return F.transform(F.array(part), lambda p: F.struct(p["state"].alias("state"), F.concat(acc["out"], p["out"]).alias("out")))[0]
        begins = F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(chunk))
        return F.aggregate(begins, F.struct(state.alias("state"), none.alias("out")), add_chunk, lambda acc: acc["out"])
    return F.transform(F.array(items), joined)[0]  # items are computed once, not for every chunk


# Bytes that separate ASCII words (everything below 0x80 but digits and letters), as blanks;
# capital letters become small.  Bytes of other characters stay, so they belong to words.
ALNUM = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALNUM).split()


def blank_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


LETTERS = regex.compile(r"\p{L}+")


def rounds(batches: Iterator[pd.Series], chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of all batches in lists of about ``chars`` characters, NULL as an empty text.

    Tasks work on one list at a time, so their memory does not depend on how many rows or how
    long texts a batch brings; a single longer text is a list of its own.
    """
    for batch in batches:
        some, size = [], 0
        for text in batch:
            text = text or ""
            if some and size + len(text) > chars:
                yield some
                some, size = [], 0
            some.append(text)
            size += len(text)
        if some:
            yield some
