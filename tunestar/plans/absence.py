"""How likely each user is to play nothing in the coming days, learned from the log itself.

The last days before the cutoff serve as the example: who had played before them, and who of those
stayed away.  A logistic regression learns from how often users had played, in plays, sessions and
active days for each day of the log, and is then applied to what is known at the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import as_int
from tunestar.session import checkpointed
from tunestar.sources import tables

DAY = 86_400_000  # milliseconds


def habits(plays: DataFrame, until: int) -> DataFrame:
    """(user_id, features) of users with plays before ``until`` (epoch ms): logarithms of their plays,
    sessions and active days, for each day since the first play of anybody."""
    known = plays.where(F.col("ts") < until)
    visits = known.groupBy("user_id", "sessionId", F.floor(F.col("ts") / DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first"))
    users = visits.groupBy("user_id").agg(F.sum("plays").alias("plays"), F.count_distinct("sessionId").alias("sessions"),
                                          F.count_distinct("day").alias("days"))
    span = visits.agg(F.greatest((F.lit(until) - F.min("first")) / DAY, F.lit(1.0)).alias("span"))
    rates = [F.log(F.greatest(c, F.lit(1)) / F.col("span")) for c in ("plays", "sessions", "days")]
    return users.join(F.broadcast(span)).select("user_id", array_to_vector(F.array(*rates)).alias("features"))


def forecast(log: DataFrame, cutoff: int, days: int = 7) -> DataFrame:
    """(user_id, risk) for every user with a play before ``cutoff`` (epoch ms): the probability that
    they play nothing in the ``days`` after it.  Later rows of ``log`` are not looked at.

    Where the example days hold no users, or only users of one kind, all get the same risk: the
    share of absent ones, with one user of either kind added.
    """
    plays = log.where("page = 'NextSong'").select(as_int(F.col("userId")).alias("user_id"), "ts", "sessionId")
    plays = plays.where((F.col("ts") < cutoff) & F.col("user_id").isNotNull())
    start = cutoff - days * DAY
    back = plays.where(F.col("ts") >= start).select("user_id", F.lit(0.0).alias("label")).distinct()
    examples = checkpointed(habits(plays, start).join(back, "user_id", "left").fillna(1.0, ["label"]))
    users, absent = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = habits(plays, cutoff)
    if absent in (0, users):
        return now.select("user_id", F.lit((absent + 1) / (users + 2)).alias("risk"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("risk"))


def absence_forecast(spark: SparkSession, root: str, cutoff: str = "2018-11-23", days: int = 7) -> DataFrame:
    """Risk of each user to play nothing in the week after the ``cutoff`` day begins (UTC)."""
    start = spark.range(1).select(F.unix_millis(F.to_timestamp(F.lit(f"{cutoff}T00:00:00Z")))).first()[0]
    return forecast(tables.play_log(spark, root), start, days)
