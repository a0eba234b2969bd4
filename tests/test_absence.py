"""Forecast absences beat the plain share of absent users and look at nothing after the cutoff."""

from pyspark.sql import functions as F

from tests import rows
from tunestar.plans import absence
from tunestar.sources import tables

CUTOFF = 1542931200000  # 2018-11-23 00:00 UTC


def test_better_than_the_mean(spark, data_dir):
    log = tables.play_log(spark, f"{data_dir}/sf0.1").where("page = 'NextSong' AND userId != ''")
    risk = {r.user_id: r.risk for r in absence.absence_forecast(spark, f"{data_dir}/sf0.1").collect()}
    per_user = log.groupBy(F.col("userId").cast("int").alias("user_id")).agg(
        F.min("ts").alias("first"), F.count_if((F.col("ts") >= CUTOFF) & (F.col("ts") < CUTOFF + 7 * absence.DAY)).alias("after"))
    absent = {r.user_id: float(r.after == 0) for r in per_user.where(F.col("first") < CUTOFF).collect()}
    assert set(risk) == set(absent) and all(0 <= p <= 1 for p in risk.values())
    mean = sum(absent.values()) / len(absent)
    error = sum((risk[u] - y) ** 2 for u, y in absent.items())
    assert error <= 0.95 * sum((mean - y) ** 2 for y in absent.values())


def test_later_rows_change_nothing(spark, sf):
    log = tables.play_log(spark, sf)
    whole, before = ({r.user_id: round(r.risk, 9) for r in absence.forecast(rows_, CUTOFF).collect()}
                     for rows_ in (log, log.where(F.col("ts") < CUTOFF)))
    assert whole == before


def test_few_users(spark):
    """Made-up plays: one user who came back, one who is new, one without an id."""
    day = absence.DAY
    log = rows.log(spark, {"userId": "1", "ts": CUTOFF - 9 * day}, {"userId": "1", "ts": CUTOFF - day}, {"userId": "2", "ts": CUTOFF - 1},
                   {"userId": "", "ts": CUTOFF - day}, {"userId": "3", "ts": CUTOFF})
    assert {tuple(r) for r in absence.forecast(log, CUTOFF).collect()} == {(1, 1 / 3), (2, 1 / 3)}
    assert absence.forecast(rows.log(spark), CUTOFF).collect() == []
