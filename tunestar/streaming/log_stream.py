"""Continuous ingestion of delivered activity-log files with Structured Streaming.

Log files land in a delivery folder as JSON lines.  Three streaming jobs read them:

* ``ingest_plays``  appends every play with its catalogue lookup to a Parquet fact
  table.  The file sink's commit log and the query checkpoint make the append
  exactly-once across stops and restarts.
* ``stream_users``  upserts the users dimension per micro-batch.  The merge keeps each
  user's first and last arrival positions, so it does not depend on the order in which
  files are picked up, and re-running a batch after a failure changes nothing.  Each
  batch writes a new version of the table, so a crash mid-write never damages the
  version the next batch reads.
* ``stream_daily_plays`` keeps per-day play totals in the streaming state store, with no
  watermark, so late-delivered plays still fold into the day they happened; each
  micro-batch publishes the totals as a new version.

Runs use ``availableNow`` triggers: each start processes what has landed in bounded
micro-batches (``max_files_per_trigger``) and stops; the next start resumes from the
checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_int, ms_to_timestamp, utc_date, utc_date_from_path
from tunestar.plans import relational as rel
from tunestar.sources import sinks

FACT_COLUMNS = ["src_file", "src_line", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def deliver(log: DataFrame, landing: str, delivery: str, max_records: int = 1_000_000) -> None:
    """Lands log rows in ``landing/<delivery>`` as gzipped JSON lines, one folder per source file.

    Rows keep their ``src_file`` and ``src_line``, so they are written where they are read,
    without a shuffle.  A file holds at most ``max_records``, since one task reads it.
    """
    by_file = log.withColumn("delivered_file", F.col("src_file"))
    sinks.write_json_lines(by_file, f"{landing.rstrip('/')}/{delivery}", by=["delivered_file"], compression="gzip", max_records=max_records, gather=False)


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of log rows from every JSON file landing anywhere under ``landing``.

    A malformed line stops the stream, as it stops a batch load.
    """
    return (spark.readStream.schema(schemas.PLAY_LOG).option("mode", "FAILFAST").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).json(landing))


# --- plays -----------------------------------------------------------------------------


def play_facts(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each streamed play with the relational lookup (lowest matching song id, NULL on a miss).

    ``lookup`` is ``relational.first_match_lookup`` of the loaded dimensions, materialised
    once so that micro-batches do not rebuild it.
    """
    matched = rel.match_plays_with(rel.plays(stream), lookup)
    return matched.select(
        "src_file", "src_line", ms_to_timestamp(F.col("ts")).alias("start_time"),
        as_int(F.col("userId")).alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def ingest_plays(spark: SparkSession, landing: str, lookup: DataFrame, sink: str,
                 checkpoint: str, max_files_per_trigger: int = 8) -> None:
    """Appends the plays of every file landed so far to the Parquet table at ``sink``."""
    facts = play_facts(read_deliveries(spark, landing, max_files_per_trigger), lookup)
    q = (facts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()


# --- users dimension ---------------------------------------------------------------------

USER_STATE = ("user_id int, first_ord struct<p:int,src_file:string,src_line:int>, first_name string, "
              "last_name string, gender string, last_ord struct<p:int,src_file:string,src_line:int>, "
              "level string")


def seed_state(known_users: DataFrame) -> DataFrame:
    """Known users as state rows that win 'first' and lose 'last' against any play."""
    base = F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("src_file"),
                    F.lit(None).cast("int").alias("src_line"))
    return known_users.select(F.col("user_id").cast("int").alias("user_id"), base.alias("first_ord"),
                              "first_name", "last_name", "gender", base.alias("last_ord"), "level")


def batch_state(batch: DataFrame) -> DataFrame:
    """Plays of integer users as state rows."""
    o = F.struct(F.lit(1).alias("p"), F.col("src_file"), F.col("src_line"))
    return (rel.plays(batch).select(as_int(F.col("userId")).alias("user_id"), o.alias("first_ord"),
                                    F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                                    "gender", o.alias("last_ord"), "level")
            .where(F.col("user_id").isNotNull()))


def merge_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Commutative, idempotent merge: first names by the smallest first_ord, level by the largest last_ord."""
    both = state.unionByName(rows)
    merged = both.groupBy("user_id").agg(
        F.min_by(F.struct("first_ord", "first_name", "last_name", "gender"), F.col("first_ord")).alias("f"),
        F.max_by(F.struct("last_ord", "level"), F.col("last_ord")).alias("l"))
    return merged.select("user_id", "f.first_ord", "f.first_name", "f.last_name", "f.gender",
                         "l.last_ord", "l.level")


SEED_VERSION = -1


def write_users_version(state_rows: DataFrame, state: str, version: int) -> None:
    """Writes (or rewrites) one version of the users state; other versions are left alone."""
    (state_rows.withColumn("batch", F.lit(version).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(state))


def read_users_version(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The newest version of the users state, older than batch ``before`` if given."""
    versions = spark.read.schema(f"{USER_STATE}, batch long").parquet(state)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    latest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).drop("batch")


def stream_users(spark: SparkSession, landing: str, known_users: DataFrame, state: str, checkpoint: str,
                 max_files_per_trigger: int = 8) -> None:
    """Upserts the users dimension at ``state`` with every file landed so far.

    The known users are (re)written as the seed version on every start; each micro-batch
    merges into the newest version older than itself and writes its own version, so a
    batch replayed after a failure rewrites the same version with the same rows.
    """
    write_users_version(seed_state(known_users), state, SEED_VERSION)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_state(read_users_version(spark, state, before=batch_id), batch_state(batch))
        write_users_version(merged, state, batch_id)

    q = (read_deliveries(spark, landing, max_files_per_trigger).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def users_table(spark: SparkSession, state: str) -> DataFrame:
    """The users dimension as of the newest version."""
    return read_users_version(spark, state).select("user_id", "first_name", "last_name", "gender", "level")


# --- daily play totals -------------------------------------------------------------------


def daily_counts(stream: DataFrame) -> DataFrame:
    p = stream.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()).select(
        utc_date(F.col("ts")).alias("day"), utc_date_from_path(F.col("src_file")).alias("file_day"))
    return p.groupBy("day").agg(F.count(F.lit(1)).alias("plays"),
                                F.count_if(F.col("file_day") > F.col("day")).alias("late_plays"))


def stream_daily_plays(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int = 8) -> None:
    """Keeps per-day totals in the state store; each micro-batch writes the whole (small)
    totals table as a new version under ``out``, so readers never see a half-written one."""

    def publish(totals: DataFrame, batch_id: int) -> None:
        (totals.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out))

    q = (daily_counts(read_deliveries(spark, landing, max_files_per_trigger)).writeStream
         .outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The per-day totals as of the newest version."""
    versions = spark.read.schema("day date, plays long, late_plays long, batch long").parquet(out)
    latest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).drop("batch")
