"""Songs for each user that they have not played yet, learned from users with similar plays.

Every user is described by how their plays spread over artists (hashed to a fixed number of
columns), and k-means puts users with similar plays into groups.  A song's score for a group is
the share of its users who played it, smoothed by the share among all users, so small groups
lean on what is popular everywhere.

A user who knows p songs finds k new ones among the first k + p of their group's ranking.  So
each user meets that many places, not all songs, and the work grows with the plays.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import as_int
from tunestar.operators.ranking import with_place
from tunestar.session import checkpointed
from tunestar.sources import tables

SONG = ["song", "artist"]


def known_songs(log: DataFrame) -> DataFrame:
    """(user_id, song, artist, plays): the songs that each user played, by their exact texts."""
    plays = log.where("page = 'NextSong'").select(as_int(F.col("userId")).alias("user_id"), *SONG)
    return plays.dropna().groupBy("user_id", *SONG).agg(F.count(F.lit(1)).alias("plays"))


def user_groups(known: DataFrame, groups: int, columns: int = 128, seed: int = 1) -> DataFrame:
    """(user_id, group): users whose plays spread alike over artists share a group."""
    spread = (known.groupBy("user_id", F.pmod(F.xxhash64("artist"), F.lit(columns)).cast("int").alias("column"))
              .agg(F.log1p(F.sum("plays")).alias("weight")))
    per_user = spread.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("column", "weight"))).alias("own"),
                                             F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    place = F.transform(F.sequence(F.lit(0), F.lit(columns - 1)), lambda i: F.coalesce(F.col("own")[i], F.lit(0.0)) / F.col("norm"))
    users = checkpointed(per_user.select("user_id", array_to_vector(place).alias("features")))
    # k-means needs as many different users as groups.
    groups = users.select("features").distinct().limit(groups).count()
    if groups < 2:
        return users.select("user_id", F.lit(0).alias("group"))
    model = KMeans(k=groups, seed=seed, maxIter=10, predictionCol="group").fit(users)
    return model.transform(users).select("user_id", "group")


def group_rankings(known: DataFrame, members: DataFrame, groups: int, weight: int = 50) -> DataFrame:
    """(group, place, song, artist, score) of every song in every group, best first.

    ``weight`` is how many users' worth of evidence the share among all users counts for.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    everyone = members.count()
    per_song = known.groupBy(*SONG).agg((F.count(F.lit(1)) / F.lit(max(everyone, 1))).alias("share"))
    per_group = known.join(members, "user_id").groupBy("group", *SONG).agg(F.count(F.lit(1)).alias("listeners"))
    scored = (per_song.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .join(F.broadcast(sizes), "group").join(per_group, ["group", *SONG], "left"))
    score = (F.coalesce("listeners", F.lit(0)) + weight * F.col("share")) / (F.col("members") + weight)
    return with_place(scored.select("group", *SONG, score.alias("score")), ["group"], "score", SONG)


def recommend(log: DataFrame, k: int = 10, groups: int = 16) -> DataFrame:
    """(user_id, rank, song, artist, score): up to ``k`` songs for every user of ``log`` that
    other users played and they did not; fewer only if no more are left."""
    known = checkpointed(known_songs(log))
    members = checkpointed(user_groups(known, groups))
    ranking = group_rankings(known, members, groups)
    reach = known.groupBy("user_id").agg((F.count(F.lit(1)) + k).alias("reach")).join(members, "user_id")
    offered = reach.select("user_id", "group", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place")).join(ranking, ["group", "place"])
    new = offered.join(known.select("user_id", *SONG), ["user_id", *SONG], "left_anti")
    best = Window.partitionBy("user_id").orderBy("place")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", *SONG, "score"))


def song_recommendations(spark: SparkSession, root: str, k: int = 10, cutoff: str = "2018-11-25") -> DataFrame:
    """Ten new songs for each user, from what users with similar plays listened to before the
    ``cutoff`` day (UTC)."""
    before = F.unix_millis(F.to_timestamp(F.lit(f"{cutoff}T00:00:00Z")))
    return recommend(tables.play_log(spark, root).where(F.col("ts") < before), k)
