"""Usage questions over the stars and the raw log.

Star queries aggregate the fact table by its foreign key first and join the (much
smaller) aggregate to the dimension afterwards.  The partial aggregation before the
shuffle means a user or song holding a third of all plays costs one row per task, and the
dimension join sees one row per key instead of one per play.

Top-k results break ties by their group keys, ascending with NULL last, so results are
deterministic; the count column is ``plays``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import as_int, label, ms_to_timestamp, utc_date, weekday_index
from tunestar.operators.ordered import with_previous
from tunestar.operators.topk import top_k
from tunestar.plans import relational as rel
from tunestar.plans import warehouse as wh
from tunestar.sources import tables


def _count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


# --- relational star -------------------------------------------------------------------


def top_locations_of(facts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(facts.groupBy("location").agg(F.count(F.lit(1)).alias("plays")), ["location"], k)


def top_user_agents_of(facts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(facts.groupBy("user_agent").agg(F.count(F.lit(1)).alias("plays")), ["user_agent"], k)


def top_users_of(facts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Plays per 'first , last' label; users with equal labels merge."""
    per_user = _count_by(facts, ["user_id"])
    named = per_user.join(users, "user_id").select(
        label(F.col("first_name"), " , ", F.col("last_name")).alias("user_name"), "n")
    return top_k(named.groupBy("user_name").agg(F.sum("n").alias("plays")), ["user_name"], k)


def top_user_songs_of(facts: DataFrame, users: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Plays per (user label, song title); a user's unmatched plays share a NULL title."""
    per_pair = _count_by(facts, ["user_id", "song_id"])
    named = (per_pair.join(users, "user_id")
             .join(songs.select("song_id", "title"), "song_id", "left")
             .select(label(F.col("first_name"), " , ", F.col("last_name")).alias("user_name"), "title", "n"))
    return top_k(named.groupBy("user_name", "title").agg(F.sum("n").alias("plays")), ["user_name", "title"], k)


def plays_by_weekday_of(facts: DataFrame) -> DataFrame:
    """Plays per weekday, Monday 0 first.

    The time dimension holds exactly one row per fact start_time, so its weekday is
    computed from start_time directly instead of joining the dimension.
    """
    return (facts.groupBy(weekday_index(F.col("start_time")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("weekday"))


def plays_by_hour_of(facts: DataFrame) -> DataFrame:
    return (facts.groupBy(F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("hour"))


def catalogue_match_rate_of(facts: DataFrame) -> DataFrame:
    return (facts.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched_plays"))
            .withColumn("match_share", F.col("matched_plays") / F.col("plays"))
            .orderBy("day"))


def _relational_plays(spark, root):
    """One row per relational fact, for reports that need neither ids nor songs."""
    return rel.play_columns(rel.plays(tables.play_log(spark, root)))


def _relational_matches(spark, root, songs, artists):
    """The same with the song each play found."""
    return rel.play_columns(rel.match_plays(rel.plays(tables.play_log(spark, root)), songs, artists), "song_id")


def top_locations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k locations with the most plays in the relational star."""
    return top_locations_of(_relational_plays(spark, root), k)


def top_user_agents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k raw user-agent strings with the most plays in the relational star."""
    return top_user_agents_of(_relational_plays(spark, root), k)


def top_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k 'first , last' labels with the most plays in the relational star."""
    return top_users_of(_relational_plays(spark, root), rel.relational_users(spark, root), k)


def top_user_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k (user label, song title) pairs with the most plays in the relational star."""
    songs, artists = rel.loaded_dimensions(spark, root)
    return top_user_songs_of(_relational_matches(spark, root, songs, artists), rel.relational_users(spark, root), songs, k)


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Relational plays per weekday, Monday 0 first."""
    return plays_by_weekday_of(_relational_plays(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Relational plays per UTC hour of day."""
    return plays_by_hour_of(_relational_plays(spark, root))


def catalogue_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: relational plays, those that found their song, and the share."""
    return catalogue_match_rate_of(_relational_matches(spark, root, *rel.loaded_dimensions(spark, root)))


def unmatched_top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played (song, artist) texts that the relational lookup cannot find."""
    songs, artists = rel.loaded_dimensions(spark, root)
    matched = rel.match_plays(rel.plays(tables.play_log(spark, root)), songs, artists)
    counts = (matched.where(F.col("song_id").isNull()).groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_k(counts, ["song", "artist"], k)


# --- warehouse star --------------------------------------------------------------------


def top_browsers_of(facts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(facts.groupBy("user_agent").agg(F.count("user_agent").alias("plays")), ["user_agent"], k)


def plays_by_month_of(facts: DataFrame) -> DataFrame:
    """Plays per month number, years merged, busiest first (computed from start_time;
    the time dimension holds every fact second)."""
    return (facts.groupBy(F.month("start_time").alias("month")).agg(F.count(F.lit(1)).alias("plays"))
            .orderBy(F.col("plays").desc(), "month"))


def top_artists_of(facts: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Plays per artist name; an artist id on several artist rows counts once per row."""
    per_artist = _count_by(facts, ["artist_id"])
    named = per_artist.join(artists.select("artist_id", "name"), "artist_id")
    counts = named.groupBy(F.col("name").alias("artist_name")).agg(
        F.coalesce(F.sum(F.when(F.col("name").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("plays"))
    return top_k(counts, ["artist_name"], k)


def most_active_users_of(facts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    per_user = _count_by(facts, ["user_id"])
    named = per_user.join(users, "user_id").select(
        label(F.col("last_name"), ",", F.col("first_name")).alias("user_name"), "n")
    counts = named.groupBy("user_name").agg(
        F.coalesce(F.sum(F.when(F.col("user_name").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("plays"))
    return top_k(counts, ["user_name"], k)


def top_songs_of_warehouse(facts: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    per_song = _count_by(facts, ["song_id"])
    named = per_song.join(songs.select("song_id", "title"), "song_id")
    return top_k(named.groupBy("title").agg(F.sum("n").cast("long").alias("plays")), ["title"], k)


def top_browsers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k non-null user agents with the most plays in the warehouse star."""
    return top_browsers_of(wh.plays_without_ids(spark, root), k)


def plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse plays per month number, busiest first."""
    return plays_by_month_of(wh.plays_without_ids(spark, root))


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k artist names with the most warehouse plays."""
    return top_artists_of(wh.plays_without_ids(spark, root), wh.warehouse_artists(spark, root), k)


def most_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k 'last,first' labels with the most warehouse plays."""
    return most_active_users_of(wh.plays_without_ids(spark, root), wh.warehouse_users(spark, root), k)


def warehouse_top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k song titles with the most warehouse plays, joined on song id."""
    return top_songs_of_warehouse(wh.plays_without_ids(spark, root), wh.warehouse_songs(spark, root), k)


# --- raw log ---------------------------------------------------------------------------


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played (song, artist) texts of the raw log, catalogued or not."""
    log = tables.play_log(spark, root)
    counts = (log.where(F.col("page") == "NextSong").groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_k(counts, ["song", "artist"], k)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct integer users on any page, those who played, and all rows.

    Two plain aggregates instead of two distinct counts: rows are first combined per
    (day, user) before the shuffle, then per day, so no row is duplicated to count both.
    """
    log = tables.play_log(spark, root).where(F.col("ts").isNotNull())
    uid = F.when(as_int(F.col("userId")).isNotNull(), F.col("userId"))
    per_user = (log.groupBy(utc_date(F.col("ts")).alias("day"), uid.alias("user"))
                .agg(F.count(F.lit(1)).alias("events"), F.max(F.col("page") == "NextSong").alias("listened")))
    return (per_user.groupBy("day")
            .agg(F.count("user").alias("active_users"),
                 F.count_if(F.col("user").isNotNull() & F.col("listened")).alias("listening_users"),
                 F.sum("events").alias("events"))
            .orderBy("day"))


def _integer_user_plays(spark, root):
    log = tables.play_log(spark, root)
    return (log.where(F.col("page") == "NextSong")
            .withColumn("user_id", as_int(F.col("userId"))).where(F.col("user_id").isNotNull()))


def users_on_both_levels(spark: SparkSession, root: str) -> DataFrame:
    """Users with plays on both free and paid levels, plays per level, and their latest level."""
    p = _integer_user_plays(spark, root)
    counts = p.groupBy("user_id").agg(
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.max_by("level", F.struct("ts", "src_file", "src_line")).alias("last_level"))
    return counts.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))


def session_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Every (user, session) playlist: songs in play order, first and last play time, count.

    Rows of one session are collected into one list, so a session is one group; sessions
    are short, and a busy user's many sessions still spread over many groups.
    """
    p = _integer_user_plays(spark, root)
    entry = F.struct("itemInSession", "src_file", "src_line", "song")
    return (p.groupBy("user_id", F.col("sessionId").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 ms_to_timestamp(F.min("ts")).alias("started"), ms_to_timestamp(F.max("ts")).alias("ended"),
                 F.sort_array(F.collect_list(entry)).alias("_items"))
            .select("user_id", "session_id", "plays", "started", "ended",
                    F.transform("_items", lambda x: x["song"]).alias("songs")))



def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per logged-in user: plays, sessions, active UTC days, first and last play, paid share.

    All figures are aggregates combined before the shuffle, so the busiest user costs one
    partial row per task.
    """
    p = _integer_user_plays(spark, root)
    return (p.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("sessionId").alias("sessions"),
                 F.count_distinct(utc_date(F.col("ts"))).alias("active_days"),
                 ms_to_timestamp(F.min("ts")).alias("first_play"), ms_to_timestamp(F.max("ts")).alias("last_play"),
                 (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share")))


def level_changes(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Every switch of a logged-in user's level, in the user's event order (ts, then arrival).

    A row is a change when its level differs from the user's previous row on any page.
    Rows are compared with ``with_previous`` over hour buckets, so a busy user's history is
    never ordered in one task.
    """
    log = tables.play_log(spark, root)
    rows = (log.where(F.col("ts").isNotNull())
            .select(as_int(F.col("userId")).alias("user_id"), "ts", "level", "src_file", "src_line")
            .where(F.col("user_id").isNotNull()))
    hour = F.floor(F.col("ts") / F.lit(bucket_ms))
    prev = with_previous(rows, ["user_id"], hour, ["ts", "src_file", "src_line"], ["level"])
    return prev.where(F.col("prev_level") != F.col("level")).select(
        "user_id", ms_to_timestamp(F.col("ts")).alias("changed_at"), F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"), "src_file", "src_line")


def session_gaps(spark: SparkSession, root: str, bucket_ms: int = 86_400_000) -> DataFrame:
    """For each logged-in user's session after their first: the previous session and the
    seconds from its last event to this session's first (negative when they overlap).

    Sessions are (user, session id) over rows on any page, ordered by first event time,
    then session id; the previous session is found with ``with_previous`` over day buckets.
    """
    log = tables.play_log(spark, root)
    sessions = (log.where(F.col("ts").isNotNull())
                .select(as_int(F.col("userId")).alias("user_id"), F.col("sessionId").alias("session_id"), "ts")
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "session_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    day = F.floor(F.col("first_ts") / F.lit(bucket_ms))
    prev = with_previous(sessions, ["user_id"], day, ["first_ts", "session_id"], ["session_id", "last_ts"])
    return prev.where(F.col("prev_session_id").isNotNull()).select(
        "user_id", "session_id", ms_to_timestamp(F.col("first_ts")).alias("started"),
        F.col("prev_session_id").alias("previous_session_id"),
        ((F.col("first_ts") - F.col("prev_last_ts")) / F.lit(1000.0)).alias("gap_seconds"))
