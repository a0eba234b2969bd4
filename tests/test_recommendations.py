"""Recommended songs are new to their users, complete, and about as often played as the most popular ones."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import rows
from tunestar.operators.ranking import with_place
from tunestar.plans import recommendations as rec
from tunestar.sources import tables


def test_new_songs_for_everyone_and_enough_hits(spark, sf):
    log = tables.play_log(spark, sf)
    cutoff = 1543104000000  # 2018-11-25 00:00 UTC
    before = {(r.user_id, r.song, r.artist): r.plays for r in rec.known_songs(log.where(F.col("ts") < cutoff)).collect()}
    later = {(r.user_id, r.song, r.artist) for r in rec.known_songs(log.where(F.col("ts") >= cutoff)).collect()}
    per_user, popular = defaultdict(list), Counter()
    for (_, *song), n in before.items():
        popular[tuple(song)] += n
    for r in rec.song_recommendations(spark, sf).orderBy("user_id", "rank").collect():
        per_user[r.user_id].append(r)
    users = {u for u, *_ in before}
    assert set(per_user) == users
    hits = usual = 0
    for user, found in per_user.items():
        new = [s for s, _ in popular.most_common() if (user, *s) not in before][:10]
        assert [r["rank"] for r in found] == list(range(1, len(new) + 1))
        songs = {(r.song, r.artist) for r in found}
        assert len(songs) == len(found) and not any((user, *s) in before for s in songs)
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
        hits += sum((user, *s) in later for s in songs)
        usual += sum((user, *s) in later for s in new)
    assert hits >= 0.75 * usual > 0


def test_users_with_like_plays_share_songs(spark):
    """Made-up plays: two circles of users with own artists; nobody is offered the other circle's songs first."""
    plays = [{"userId": str(u), "song": f"{side}{s}", "artist": f"{side} band {s % 5}", "src_line": u * 100 + s}
             for u in range(40) for side in ["left" if u < 20 else "right"] for s in range(20) if (u + s) % 4]
    found = rec.recommend(rows.log(spark, *plays), k=3, groups=2).collect()
    assert len(found) == 120 and all(r.song.startswith("left" if r.user_id < 20 else "right") for r in found)
    few = rec.recommend(rows.log(spark, *plays[:2], {"userId": "", "song": "x", "artist": "y"}, {"userId": "7", "song": "left1", "artist": "left band 1"}))
    assert {(r.user_id, r.song) for r in few.collect()} == {(7, plays[0]["song"]), (7, plays[1]["song"])} - {(7, "left1")}
    assert rec.recommend(rows.log(spark)).collect() == []


def test_places_follow_the_score(spark):
    scores = [(k % 3, k % 7, f"s{k}") for k in range(500)]
    found = with_place(spark.createDataFrame(scores, "g int, score int, name string"), ["g"], "score", ["name"], parts=5).collect()
    for g in range(3):
        own = sorted((r for r in found if r.g == g), key=lambda r: r.place)
        assert [r.place for r in own] == list(range(1, len(own) + 1))
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
