"""Approximate metrics stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from tunestar.plans import analytics, approx
from tunestar.sources import tables


def test_daily_active_users_within_five_percent(spark, sf):
    est = {r.day: r.users_estimate for r in approx.approx_daily_active_users(spark, sf).collect()}
    exact = {r.day: r.active_users for r in analytics.daily_active_users(spark, sf).collect() if r.active_users}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_listeners_per_artist_within_five_percent(spark, sf):
    log = tables.play_log(spark, sf)
    exact = {r.artist: r.n for r in log.where("page = 'NextSong' and userId <> '' and artist is not null")
             .groupBy("artist").agg(F.count_distinct("userId").alias("n")).collect()}
    est = {r.artist: r.listeners_estimate for r in approx.approx_listeners_per_artist(spark, sf).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_session_length_quantiles_rank_bounds(spark, sf):
    log = tables.play_log(spark, sf)
    lengths = sorted(r.n for r in log.where("page = 'NextSong' and userId <> ''")
                     .groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(lengths)
    for r in approx.approx_session_length_quantiles(spark, sf).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.plays_per_session]
        assert any((r.quantile - 0.01) * n <= k <= (r.quantile + 0.01) * n for k in ranks), r


def test_heavy_hitters(spark, sf):
    log = tables.play_log(spark, sf).where("page = 'NextSong'")
    total = log.count()
    exact = {(r.song, r.artist): r.n for r in log.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.song, r.artist): r.plays_estimate for r in approx.approx_top_songs(spark, sf).collect()}
    assert {k for k, v in exact.items() if v >= 0.005 * total} <= got.keys()
    assert all(exact[k] >= 0.004 * total and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())
