"""How the three stars differ on small made-up inputs."""

import re

from pyspark.sql import functions as F

from tests import rows
from tunestar.plans import analytics, relational as rel, serving, warehouse as wh


def _songs_two_ids(spark):
    return rows.songs(spark, {"song_id": "SO2", "src_file": "song_data/B.json"},
                      {"song_id": "SO1", "src_file": "song_data/C.json"})


def test_known_user_level_change(spark):
    known = rows.known(spark, (1, "Kim", "Known", "F", "free"))
    log = rows.log(spark, {"userId": "1", "firstName": "Other", "level": "paid"})
    r3 = rel.build_users(rel.plays(log), known).collect()
    assert [(r.first_name, r.level) for r in r3] == [("Kim", "paid")]
    se = wh.staging_events_rows(log)
    assert wh.build_users(se, known).count() == 0


def test_namesakes_merge_in_labels_but_not_in_listeners(spark):
    facts = spark.createDataFrame([(1,), (2,)], "user_id int")
    users = spark.createDataFrame([(1, "Al", "Ng"), (2, "Al", "Ng")], "user_id int, first_name string, last_name string")
    assert [tuple(r) for r in analytics.top_users_of(facts, users).collect()] == [("Al , Ng", 2)]
    extract = rows.csv_events(spark, {"artist": "X", "song": "Hit", "userId": "1", "firstName": "Al", "src_line": 1},
                              {"artist": "X", "song": "Hit", "userId": "2", "firstName": "Al", "src_line": 2})
    listeners = serving.song_listeners(serving.build_by_song(serving.build_extract(extract)), "Hit").collect()
    assert [r.userid for r in listeners] == [1, 2]


def test_serving_last_write_wins_across_users(spark):
    extract = rows.csv_events(spark, {"artist": "A", "song": "s1", "sessionId": "5", "itemInSession": "0", "src_line": 1},
                              {"artist": "B", "song": "s2", "sessionId": "5", "itemInSession": "0", "userId": "9",
                               "src_line": 2},
                              {"artist": "", "song": "s3", "sessionId": "5", "itemInSession": "0", "src_line": 3})
    got = serving.song_at_session_item(serving.build_by_session(serving.build_extract(extract)), 5, 0).collect()
    assert [(r.artist, r.song) for r in got] == [("B", "s2")]


def test_namesakes_merge_in_warehouse_labels(spark):
    facts = spark.createDataFrame([(1,), (2,), (2,)], "user_id int")
    users = spark.createDataFrame([(1, "Al", "Ng", "F", "free"), (2, "Al", "Ng", "M", "paid")],
                                  "user_id int, first_name string, last_name string, gender string, level string")
    assert [tuple(r) for r in analytics.most_active_users_of(facts, users).collect()] == [("Ng,Al", 3)]
