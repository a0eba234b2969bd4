"""Writers: Parquet (plain and partitioned), quoted CSV, JSON lines and bucketed tables."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import session_setting

OPEN_FILES = 100  # files that one task writes at once; each takes about half a megabyte of buffers


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], spread: list[str] | None = None,
                      tasks: int | None = None, mode: str = "overwrite") -> None:
    """Parquet table partitioned into folders by ``by``, replacing earlier content.

    Rows are range-partitioned on ``by`` plus the ``spread`` columns and sorted by them within
    each task.  Each task then writes a contiguous run of folders one after the other.  Because
    the range also covers ``spread``, one very large folder (year 0, a busy month) is cut across
    several tasks instead of landing in one.  Adaptive execution merges small ranges; ``tasks``
    fixes their number instead, which pays where thousands of folders take longer to create than
    to fill.  Overwriting removes all earlier partitions, whatever mode the session prefers.
    """
    order = [*by, *(spread or [])]
    ranged = df.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order)
    ranged.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def folder_tasks(df: DataFrame) -> int:
    """How many tasks should write a table of thousands of small folders."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def write_csv_quoted(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """CSV with a header, every field in double quotes and embedded quotes doubled.

    Rows are range-partitioned by ``order``, so the part files read in name order give the
    rows in that order; each part starts with the header, which readers skip per file.
    Outer spaces and empty strings are written as they are.
    """
    out = df
    if order:
        out = df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)
    (out.write.mode("overwrite")
     .option("header", "true").option("quoteAll", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("encoding", "UTF-8").option("lineSep", "\n")
     .csv(path))


def write_json_lines(df: DataFrame, path: str, by: list[str] | None = None, compression: str = "none", max_records: int = 0,
                     gather: bool = True) -> None:
    """JSON lines, optionally one folder per value of ``by`` (a delivery folder per file date)
    and at most ``max_records`` in a file (0: no limit).

    Without ``gather`` rows are neither shuffled nor sorted: each task writes its own files into up
    to ``OPEN_FILES`` folders side by side, and sorts only what belongs into further ones.
    """
    writer = (df.repartition(*by) if by and gather else df).write.mode("overwrite").option("ignoreNullFields", "true").option("compression", compression)
    writer = writer.option("maxRecordsPerFile", max_records)
    unsorted = by and not gather
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)) if unsorted else nullcontext():
        (writer.partitionBy(*by) if by else writer).json(path)


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: list[str],
                  sort: list[str], mode: str = "append") -> None:
    """Catalog table at ``path`` bucketed by ``key`` and sorted by ``sort`` within buckets.

    Two tables bucketed alike on the join key join without an exchange.
    """
    (df.write.mode(mode).format("parquet").option("path", path)
     .bucketBy(buckets, *key).sortBy(*sort).saveAsTable(table))


def insert_bucketed(df: DataFrame, table: str, buckets: int, key: list[str], spread: int = 4, overwrite: bool = False) -> None:
    """Inserts into a bucketed table with at most ``spread`` files for each bucket.

    Rows meet by their bucket and one of ``spread`` numbers before they are written.  Without
    that, each task would write a file for every bucket it holds.  A key with very many rows is
    written by up to ``spread`` tasks.
    """
    columns = df.columns
    placed = df.withColumn("_bucket", F.pmod(F.hash(*key), F.lit(buckets))).withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(spread)))
    placed.repartition("_bucket", "_part").select(*columns).write.insertInto(table, overwrite=overwrite)


def save_sorted(df: DataFrame, table: str, path: str, sort: list[str], mode: str = "append") -> None:
    """Catalog table at ``path`` whose files are sorted by ``sort`` (min/max skipping on read)."""
    out = df.sortWithinPartitions(*sort) if sort else df
    out.write.mode(mode).format("parquet").option("path", path).saveAsTable(table)
