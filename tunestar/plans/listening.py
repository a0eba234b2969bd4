"""What users really listened to: how long each play lasted, and which song it was.

A log row only says that a song started.  ``song_listening_time`` ends each play when its song
is over or the user's next play starts.  ``complete_songplays`` gives every play a song: from
the catalogue, from a catalogue song of another length, or one inferred from the log.  ``listening_cube`` counts plays
and listeners for dashboards at any depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_int, utc_date
from tunestar.operators.joins import lookup_join
from tunestar.operators.ordered import with_next
from tunestar.operators.sequence import with_sequence_id
from tunestar.plans import relational
from tunestar.session import output_root
from tunestar.sources import sinks, tables

HOUR_MS = 3_600_000
MATCHES = "songplay_id long, song_id string, artist_id string, match string"


def lasting_plays(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each play of a logged-in user once, with ``next_ts``, the start of the session's next play.

    Deliveries of one event that are equal in all fields count as the earliest one.  ``bucket_ms``
    is how much of a session one task orders; it never changes the result.
    """
    plays = log.where("page = 'NextSong' AND userId != ''")
    once = plays.groupBy(*schemas.EVENT_COLUMNS).agg(F.min(F.struct("src_file", "src_line")).alias("arrival"))
    bucket = F.floor(F.col("ts") / bucket_ms)
    return with_next(once, ["userId", "sessionId"], bucket, ["ts", "itemInSession", "arrival"], ["ts"])


def listening_time(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """(song, artist, plays, cut_short, seconds) of every song that was played.

    Seconds add up as decimals, so their sum does not depend on the order of the rows.
    """
    until_next = (F.col("next_ts") - F.col("ts")) / 1000
    return (lasting_plays(log, bucket_ms).where("song IS NOT NULL AND length IS NOT NULL").groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(until_next < F.col("length")).alias("cut_short"),
        F.sum(F.least("length", until_next).cast("decimal(20,6)")).cast("double").alias("seconds")))


def song_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each song was listened to, and how many of its plays ended early."""
    return listening_time(tables.play_log(spark, root))


def nearest_songs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, candidates): catalogue songs that only their length tells apart."""
    return relational.song_lookup(songs, artists).groupBy("title", "name").agg(
        F.collect_set(F.struct("song_id", "artist_id", "duration")).alias("candidates"))


def complete(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play with the ids of its song and artist, and how they were found (``match``).

    ``none``: the log names no song or artist.  ``exact``: title, artist and length agree with a
    catalogue song.  ``title``: title and artist do; the song nearest in length counts, then the
    lowest id.  ``log``: the catalogue lacks the song; its id is formed from the first play that
    names it, and so is the artist's if the catalogue has none of that name.
    """
    numbered = relational.match_plays(with_sequence_id(plays, "songplay_id"), songs, artists).select(
        "songplay_id", "song", "artist", "length", F.col("song_id").alias("exact_song"), F.col("artist_id").alias("exact_artist"))
    # One lookup row for each song and artist that the log names; popular ones cost one row a task.
    named = numbered.where("song IS NOT NULL AND artist IS NOT NULL").groupBy("song", "artist").agg(F.min("songplay_id").alias("first_play"))
    named = lookup_join(named, nearest_songs(songs, artists), ["song", "artist"], ["title", "name"])
    artist_ids = artists.groupBy(F.col("name").alias("known_name")).agg(F.min("artist_id").alias("known_artist"))
    first_heard = numbered.where("artist IS NOT NULL").groupBy(F.col("artist").alias("heard_name")).agg(F.min("songplay_id").alias("first_heard"))
    named = lookup_join(lookup_join(named, artist_ids, ["artist"], ["known_name"]), first_heard, ["artist"], ["heard_name"])
    named = named.select(F.col("song").alias("title"), F.col("artist").alias("name"), "candidates",
                         F.concat(F.lit("NEW"), "first_play").alias("new_song"),
                         F.coalesce("known_artist", F.concat(F.lit("NEW"), "first_heard")).alias("new_artist"))
    rows = lookup_join(numbered, named, ["song", "artist"], ["title", "name"])

    def distance(s):
        return F.when(F.col("length").isNull(), 0.0).otherwise(F.coalesce(F.abs(s["duration"] - F.col("length")), F.lit(float("inf"))))
    near = F.array_min(F.transform("candidates", lambda s: F.struct(distance(s).alias("far"), s["song_id"].alias("song_id"), s["artist_id"].alias("artist_id"))))
    match = (F.when(F.col("song").isNull() | F.col("artist").isNull(), "none").when(F.col("exact_song").isNotNull(), "exact")
             .when(F.col("candidates").isNotNull(), "title").otherwise("log"))
    rows = rows.withColumn("match", match).withColumn("near", near)

    def found(exact, nearest, new):
        return F.when(F.col("match") == "exact", F.col(exact)).when(F.col("match") == "title", nearest).when(F.col("match") == "log", F.col(new))
    return rows.select("songplay_id", found("exact_song", F.col("near")["song_id"], "new_song").alias("song_id"),
                       found("exact_artist", F.col("near")["artist_id"], "new_artist").alias("artist_id"), "match", "song", "artist", "length")


def complete_load(plays: DataFrame, songs: DataFrame, artists: DataFrame, out: str) -> DataFrame:
    """Writes ``song_matches``, and ``songs`` and ``artists`` with each inferred one added once.

    An inferred song has the length that its plays name most often and no year; an inferred
    artist has a name only.  Returns the stored matches.
    """
    spark = plays.sparkSession
    sinks.write_parquet(complete(plays, songs, artists), f"{out}/song_matches")
    stored = spark.read.schema(f"{MATCHES}, song string, artist string, length double").parquet(f"{out}/song_matches")
    new = stored.where("match = 'log'")
    lengths = new.groupBy("song_id", F.col("song").alias("title"), "artist_id", "length").count()
    new_songs = lengths.groupBy("song_id", "title", "artist_id").agg(
        F.lit(0).alias("year"), F.max_by("length", F.struct("count", "length")).alias("duration"))
    new_artists = (new.where(F.col("artist_id").startswith("NEW")).select("artist_id", F.col("artist").alias("name")).distinct()
                   .join(artists.select("artist_id"), "artist_id", "left_anti"))
    sinks.write_parquet(songs.unionByName(new_songs), f"{out}/songs")
    sinks.write_parquet(artists.unionByName(new_artists, allowMissingColumns=True), f"{out}/artists")
    return stored.select("songplay_id", "song_id", "artist_id", "match")


def complete_songplays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The song and artist of every play, missing songs inferred from the log."""
    songs, artists = relational.loaded_dimensions(spark, root)
    return complete_load(relational.plays(tables.play_log(spark, root)), songs, artists, out or output_root(spark, "complete_songplays"))


DIMENSIONS = ["day", "level", "location", "artist"]
CUBE = "grouped_by string, day date, level string, location string, artist string, plays bigint, listeners bigint"


def groupings(per_user: DataFrame, always: list[str], free: list[str]) -> DataFrame:
    """Plays and listeners by ``always`` and each subset of ``free`` (three at most), from one row of
    plays for each combination of dimensions and user.

    Rows of one user and ``always`` meet in one task.  Sorted there, the first row that a user has in
    a group is the one that counts them as a listener, so a task keeps groups but no users in
    memory, and only the groups and their counts are shuffled.
    """
    rows = per_user.repartition(*always, "user_id")
    # By subset: whether the user's row before is in the same group.  Each smaller subset starts one of three orders.
    counted = {frozenset(free): F.lit(False)}
    for order in [free[i:] + free[:i] for i in range(len(free))]:
        before = F.col(f"_before_{order[0]}")
        rows = rows.withColumn(f"_before_{order[0]}", F.lag(F.struct(*order)).over(Window.partitionBy("user_id", *always).orderBy(*order)))
        for n in range(len(free)):
            same = [before[d].eqNullSafe(F.col(d)) for d in order[:n]]
            counted.setdefault(frozenset(order[:n]), reduce(Column.__and__, same, before.isNotNull()))
    used = F.explode(F.array(*[F.struct(F.lit(n).alias("group"), again.alias("again"), *[F.lit(d in subset).alias(d) for d in free])
                               for n, (subset, again) in enumerate(counted.items())]))
    kept = rows.withColumn("_used", used).select(
        "_used.group", *always, *[F.when(F.col("_used")[d], F.col(d)).alias(d) for d in free], "plays",
        (F.col("user_id").isNotNull() & ~F.col("_used.again")).alias("listener"))
    counts = kept.groupBy("group", *always, *free).agg(F.sum("plays").alias("plays"), F.count_if("listener").alias("listeners"))
    names = F.array(*[F.lit(",".join(d for d in DIMENSIONS if d in {*always, *subset})) for subset in counted])
    return counts.select(names[F.col("group")].alias("grouped_by"), *always, *free, "plays", "listeners")


def build_cube(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners for every combination of the dimensions.

    ``grouped_by`` names those in use; the others are NULL.  Plays are first added up by all
    dimensions and user; the groupings without an artist read a still smaller table.
    """
    plays = log.where("page = 'NextSong'").select(utc_date(F.col("ts")).alias("day"), *DIMENSIONS[1:], as_int(F.col("userId")).alias("user_id"))
    per_user = plays.groupBy(*DIMENSIONS, "user_id").agg(F.count(F.lit(1)).alias("plays"))
    places = DIMENSIONS[:3]
    without_artist = per_user.groupBy(*places, "user_id").agg(F.sum("plays").alias("plays"))
    return groupings(per_user, ["artist"], places).unionByName(
        groupings(without_artist, [], places).withColumn("artist", F.lit(None).cast("string")))


def listening_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Plays and listeners by day, level, location and artist, in all combinations, as a stored table.

    Rows of one grouping lie together and in order of their day, so a dashboard reads few files.
    """
    out = f"{out or output_root(spark, 'listening_cube')}/listening_cube"
    order = ["grouped_by", *DIMENSIONS]
    cube = build_cube(tables.play_log(spark, root)).select(*order, "plays", "listeners")
    sinks.write_parquet(cube.repartitionByRange(*order).sortWithinPartitions(*order), out)
    return spark.read.schema(CUBE).parquet(out)
