"""Data-quality reports over the raw inputs and the built stars.

They make visible what the loads silently absorb: late and repeated deliveries, session
ids shared by users, rows that cannot load, NULLs in NOT NULL columns and keys that
whole-row deduplication leaves repeated.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_int, utc_date, utc_date_from_path
from tunestar.operators.checks import null_counts, repeated_keys
from tunestar.plans import lake
from tunestar.plans import relational as rel
from tunestar.plans import warehouse as wh
from tunestar.session import output_root
from tunestar.sources import tables


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows, rows whose UTC event date is before the file's date, and the
    largest lateness in days (0 when none is late)."""
    log = tables.play_log(spark, root)
    file_day = utc_date_from_path(F.col("src_file"))
    lateness = F.datediff(file_day, utc_date(F.col("ts")))
    late = lateness > 0
    return (log.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
                 F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).alias("max_days_late")))


def perhaps_repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every row that equals another in ``columns``, and the few others that share a hash with one.

    Grouping by many columns keeps and sorts whole rows.  Counting hashes first leaves that to the
    rows it can concern; the others pass by a table of the repeated hashes without being kept.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi").drop("_hash")


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once: rows equal in all eighteen event fields."""
    groups = (perhaps_repeated(tables.play_log(spark, root), schemas.EVENT_COLUMNS).groupBy(*schemas.EVENT_COLUMNS)
              .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("src_file", "src_line")).alias("_first"))
              .where("copies > 1"))
    return groups.select(F.col("_first.src_file").alias("first_src_file"),
                         F.col("_first.src_line").alias("first_src_line"),
                         "copies", "ts", "userId", "sessionId", "itemInSession", "page")


def shared_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session ids used by two or more logged-in users, with their users and all their rows."""
    log = tables.play_log(spark, root).where(F.col("sessionId").isNotNull())
    return (log.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
                 F.count(F.lit(1)).alias("records"))
            .where("users >= 2"))


def artist_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue artists whose records give two or more distinct locations."""
    songs = tables.song_catalog(spark, root)
    return (songs.groupBy("artist_id")
            .agg(F.count_distinct("artist_location").alias("locations"), F.count(F.lit(1)).alias("records"))
            .where("locations >= 2"))


def input_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file with its record count and first and last line, per input table."""
    parts = []
    for name in ("play_log", "song_catalog", "event_csv"):
        df = tables.read_input(spark, root, name)
        parts.append(df.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("records"), F.min("src_line").alias("first_line"),
            F.max("src_line").alias("last_line")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# --- validation of raw log rows --------------------------------------------------------

REASONS = ["no_ts", "no_session", "no_page", "bad_user", "play_without_song", "play_without_user"]


def rejection_reason(log: DataFrame):
    """The first rule a raw log row breaks, or NULL when it breaks none."""
    play = F.col("page") == "NextSong"
    user = F.col("userId")
    bad_user = ~((user == "") | as_int(user).isNotNull()) | user.isNull()
    return (F.when(F.col("ts").isNull(), "no_ts")
            .when(F.col("sessionId").isNull(), "no_session")
            .when(F.col("page").isNull(), "no_page")
            .when(bad_user, "bad_user")
            .when(play & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()),
                  "play_without_song")
            .when(play & (user == ""), "play_without_user"))


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass on unchanged, rejected rows as src_file, src_line, reason)."""
    checked = log.withColumn("_reason", rejection_reason(log))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).select(
        "src_file", "src_line", F.col("_reason").alias("reason"))
    return valid, rejected


def event_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes rejected log rows with their reason to a quarantine table and the other rows
    to a clean table; returns the quarantine table."""
    out = out or output_root(spark, "event_quarantine")
    valid, rejected = split_valid(tables.play_log(spark, root))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid.write.mode("overwrite").parquet(f"{out}/valid_events")
    return spark.read.parquet(f"{out}/quarantine")


# --- constraint reports on the built stars -----------------------------------------------


def star_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared NOT NULL column of the relational and warehouse stars."""
    songs, artists = rel.loaded_dimensions(spark, root)
    built = {
        "relational": {"songplays": rel.relational_songplays(spark, root),
                       "users": rel.relational_users(spark, root), "songs": songs, "artists": artists,
                       "time": rel.relational_time(spark, root)},
        "warehouse": {"songplays": wh.warehouse_songplays(spark, root),
                      "users": wh.warehouse_users(spark, root), "songs": wh.warehouse_songs(spark, root),
                      "artists": wh.warehouse_artists(spark, root), "time": wh.warehouse_time(spark, root)},
    }
    parts = [null_counts(df, schemas.NOT_NULL[p][t], profile=p, table_name=t)
             for p, tabs in built.items() for t, df in tabs.items()]
    return reduce(DataFrame.unionByName, parts)


def star_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys that occur on two or more rows in the lake and warehouse stars."""
    checks = [
        ("lake", "songs", lake.lake_songs(spark, root), "song_id"),
        ("lake", "artists", lake.lake_artists(spark, root), "artist_id"),
        ("lake", "users", lake.lake_users(spark, root), "user_id"),
        ("warehouse", "songs", wh.warehouse_songs(spark, root), "song_id"),
        ("warehouse", "artists", wh.warehouse_artists(spark, root), "artist_id"),
    ]
    parts = [repeated_keys(df, [key]).select(
        F.lit(p).alias("profile"), F.lit(t).alias("table_name"),
        F.col(key).cast("string").alias("key_value"), "copies") for p, t, df, key in checks]
    return reduce(DataFrame.unionByName, parts)


def song_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue song ids whose records disagree on title, artist, year or duration.

    Such ids are why whole-row deduplication leaves repeated song keys in the lake and
    warehouse stars and why the relational star keeps only the first arrival.
    """
    songs = tables.song_catalog(spark, root)
    variant = F.struct("title", "artist_id", "year", "duration")
    return (songs.groupBy("song_id")
            .agg(F.count_distinct(variant).alias("variants"), F.count(F.lit(1)).alias("records"))
            .where("variants >= 2"))
