"""Every version of a user's name, gender and level, and the version each play belongs to.

A batch of log files is reduced to moments: one row for each user and millisecond with the values
of the last row that arrived, and how many plays started then.  Moments of all batches are
stored, so a later batch, late events included, changes the history as if it had been there from
the start.  Versions are the runs of equal values along a user's moments.

Moments are ordered in pieces of a day, so a user with very many rows is no larger task.  Each
piece is reduced to its own runs first; only those are then followed from day to day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tunestar.functions import as_int, ms_to_timestamp
from tunestar.plans.relational import split_by_file_date
from tunestar.session import output_root
from tunestar.sources import sinks, tables

VALUES = ["first_name", "last_name", "gender", "level"]
KNOWN = -(1 << 62)  # the time of a row from the known users: before everything
DAY_MS = 86_400_000
MOMENTS = ("user_id int, at bigint, first_name string, last_name string, gender string, level string, "
           "arrival struct<src_file:string,src_line:int>, plays bigint")
VERSION_DAYS = ("user_id int, piece bigint, at bigint, first_name string, last_name string, gender string, level string, "
                "plays bigint, version int")
HISTORY = ("user_id int, version int, first_name string, last_name string, gender string, level string, "
           "valid_from timestamp_ntz, valid_to timestamp_ntz, plays bigint")


def log_moments(log: DataFrame) -> DataFrame:
    """One row for each user and time of the log, on any page."""
    rows = log.select(as_int(F.col("userId")).alias("user_id"), F.col("ts").alias("at"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level", F.struct("src_file", "src_line").alias("arrival"),
                      (F.col("page") == "NextSong").cast("long").alias("plays"))
    return merged(rows.where("user_id IS NOT NULL AND at IS NOT NULL"))


def known_moments(known_users: DataFrame) -> DataFrame:
    """The users of earlier loads, with a time before all others."""
    return known_users.select(F.col("user_id").cast("int"), F.lit(KNOWN).cast("long").alias("at"), *VALUES,
                              F.struct(F.lit("").alias("src_file"), F.lit(0).alias("src_line")).alias("arrival"), F.lit(0).cast("long").alias("plays"))


def merged(rows: DataFrame, *within: str) -> DataFrame:
    """Rows of one user and time as one: the values that arrived last, and all plays.

    Columns of ``within`` depend on user and time, and are kept.
    """
    last = F.max_by(F.struct(*VALUES, "arrival"), "arrival").alias("v")
    return rows.groupBy("user_id", *within, "at").agg(last, F.sum("plays").alias("plays")).select("user_id", *within, "at", "v.*", "plays")


def changed(order: WindowSpec) -> Column:
    """Whether a row's values differ from those of the row before; the first row's always do."""
    values = F.struct(*VALUES)
    return ~values.eqNullSafe(F.lag(values).over(order))


def runs(moments: DataFrame, piece_ms: int = DAY_MS) -> DataFrame:
    """(user_id, piece, at, values, plays): one row per run of equal values within a piece of time.

    ``moments`` may hold several rows of one user and time.  All steps work where the rows of a
    user and piece have met, so they are shuffled once.
    """
    met = moments.withColumn("piece", F.floor(F.col("at") / piece_ms)).repartition("user_id", "piece")
    order = Window.partitionBy("user_id", "piece").orderBy("at")
    begun = merged(met, "piece").withColumn("begin", F.when(changed(order), F.col("at")))
    placed = begun.withColumn("begin", F.max("begin").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.groupBy("user_id", "piece", F.col("begin").alias("at"), *VALUES).agg(F.sum("plays").alias("plays"))


def numbered(found: DataFrame) -> DataFrame:
    """``runs`` with the version each belongs to, from 1 for each user."""
    order = Window.partitionBy("user_id").orderBy("at")
    begun = found.withColumn("begin", changed(order).cast("int"))
    return begun.withColumn("version", F.sum("begin").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("begin")


def versions(found: DataFrame) -> DataFrame:
    """The history: one row per version of ``numbered`` runs."""
    each = found.groupBy("user_id", "version", *VALUES).agg(F.min("at").alias("start"), F.sum("plays").alias("plays"))
    order = Window.partitionBy("user_id").orderBy("version")

    def time(at):
        return F.when(at != KNOWN, ms_to_timestamp(at))
    return each.select("user_id", "version", *VALUES, time(F.col("start")).alias("valid_from"),
                       time(F.lead("start").over(order)).alias("valid_to"), "plays")


def with_version(plays: DataFrame, found: DataFrame, piece_ms: int = DAY_MS) -> DataFrame:
    """``plays`` with the version of the last of the ``numbered`` runs that began until then."""
    marks = found.select("user_id", "piece", "at", "version", F.lit(False).alias("is_play"))
    rows = plays.withColumns({"piece": F.floor(F.col("at") / piece_ms), "is_play": F.lit(True)})
    so_far = Window.partitionBy("user_id", "piece").orderBy("at", "is_play").rowsBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(marks, allowMissingColumns=True)
    return both.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("is_play").drop("piece", "is_play")


def load(spark: SparkSession, log: DataFrame, known_users: DataFrame, out: str, batch: str) -> DataFrame:
    """Merges one batch of the log into the history stored under ``out`` and returns that history.

    Loading a batch again under the same name replaces it.  Besides ``user_history``, each play is
    stored in ``user_plays`` with the version that was valid at its time.
    """
    sinks.write_parquet(known_moments(known_users), f"{out}/moments/batch=0-known")
    sinks.write_parquet(log_moments(log), f"{out}/moments/batch={batch}")
    plays = log.where("page = 'NextSong'").select(as_int(F.col("userId")).alias("user_id"), F.col("ts").alias("at"), "song", "artist", "src_file", "src_line")
    sinks.write_parquet(plays.where("user_id IS NOT NULL"), f"{out}/plays/batch={batch}")

    moments = spark.read.schema(f"{MOMENTS}, batch string").parquet(f"{out}/moments").drop("batch")
    sinks.write_parquet(numbered(runs(moments)), f"{out}/version_days")
    found = spark.read.schema(VERSION_DAYS).parquet(f"{out}/version_days")
    sinks.write_parquet(versions(found), f"{out}/user_history")
    plays = spark.read.schema("user_id int, at bigint, song string, artist string, src_file string, src_line int, batch string").parquet(f"{out}/plays")
    told = with_version(plays.drop("batch"), found)
    sinks.write_parquet(told.select("src_file", "src_line", "user_id", "version", ms_to_timestamp(F.col("at")).alias("start_time"), "song", "artist"),
                        f"{out}/user_plays")
    return spark.read.schema(HISTORY).parquet(f"{out}/user_history")


def user_history_load(spark: SparkSession, root: str, out: str | None = None, last_day: str = "2018-11-15") -> DataFrame:
    """Every version of each user's attributes, from the log in two batches by file date."""
    out = out or output_root(spark, "user_history_load")
    known = tables.known_users(spark, root)
    one, two = split_by_file_date(tables.play_log(spark, root), last_day)
    load(spark, one, known, out, f"to-{last_day}")
    return load(spark, two, known, out, f"after-{last_day}")
