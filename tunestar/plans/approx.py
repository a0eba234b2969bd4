"""Cheap approximate metrics with bounded error, built on Spark's sketches.

Distinct counts use HyperLogLog sketches that list small groups exactly and have a bounded
size, merged before the shuffle, so memory does not grow with the number of users.
Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import as_int, utc_date
from tunestar.sources import tables

# 2**14 registers keep the relative standard deviation under 1%, so estimates stay well
# inside 5% of the true count.
SKETCH_BITS = 14


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct integer users per UTC day, any page."""
    log = tables.play_log(spark, root).where(F.col("ts").isNotNull() & as_int(F.col("userId")).isNotNull())
    return (log.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS))).cast("double").alias("users_estimate")))


def approx_listeners_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners of every artist text in the log."""
    log = tables.play_log(spark, root)
    p = log.where((F.col("page") == "NextSong") & (F.col("userId") != "") & F.col("artist").isNotNull())
    return (p.groupBy("artist")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS))).cast("double").alias("listeners_estimate")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_session_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of plays per (user, session); rank error 1/accuracy."""
    log = tables.play_log(spark, root)
    sessions = (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
                .groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("plays")))
    q = sessions.agg(F.percentile_approx("plays", QUANTILES, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("v").alias("value"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("double").alias("plays_per_session"))


def approx_top_songs(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Songs with at least ``share`` of all plays, with their play counts.

    Counts are exact per (song, artist) group, combined before the shuffle; only the total
    play count, a single number, goes through Spark's driver to set the threshold.
    """
    log = tables.play_log(spark, root)
    p = log.where(F.col("page") == "NextSong")
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    total = p.count()
    return (counts.where(F.col("plays") >= F.lit(share * total))
            .select("song", "artist", F.col("plays").cast("double").alias("plays_estimate")))
