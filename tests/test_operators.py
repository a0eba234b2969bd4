"""Merge rules, dense ids and salted joins against plain Python models of the same rules."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tunestar.operators.joins import lookup_first, lookup_join
from tunestar.operators.merge import arrival, insert_ignore, last_write_wins, upsert_first_last


# Made-up user names and levels for the property test.
user_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["Ann", "Bo", None]),
                               st.sampled_from(["free", "paid"])), max_size=25)


@settings(max_examples=10, deadline=None)
@given(rows=user_rows, split=st.integers(0, 25))
def test_upsert_first_last_equals_row_by_row_model_and_batches_compose(spark, rows, split):
    seq = [(uid, name, lvl, "f", i) for i, (uid, name, lvl) in enumerate(rows)]
    schema = "user_id int, first_name string, level string, src_file string, src_line int"
    target = spark.createDataFrame([(1, "Known", "paid")], "user_id int, first_name string, level string")

    model = {1: ["Known", "paid"]}
    for uid, name, lvl, _, _ in seq:
        if uid in model:
            model[uid][1] = lvl
        else:
            model[uid] = [name, lvl]

    def merge(tgt, part):
        batch = spark.createDataFrame(part, schema)
        return upsert_first_last(tgt, batch, ["user_id"], ["first_name"], ["level"], arrival())

    once = merge(target, seq)
    twice = merge(merge(target, seq[:split]).checkpoint(), seq[split:])
    for result in (once, twice):
        assert {r.user_id: [r.first_name, r.level] for r in result.collect()} == model


def test_insert_ignore_keeps_target_rows_and_first_arrivals(spark):
    target = spark.createDataFrame([("k1", "old")], "k string, v string")
    batch = spark.createDataFrame([("k1", "new", "f", 1), ("k2", "second", "f", 3), ("k2", "first", "f", 2)],
                                  "k string, v string, src_file string, src_line int")
    assert sorted(map(tuple, insert_ignore(target, batch, ["k"], arrival()).collect())) == [("k2", "first")]


def test_last_write_wins_replaces_existing_keys(spark):
    target = spark.createDataFrame([("k1", "old"), ("k3", "kept")], "k string, v string")
    batch = spark.createDataFrame([("k1", "a", "f", 1), ("k1", "b", "f", 2), ("k2", "c", "f", 1)],
                                  "k string, v string, src_file string, src_line int")
    got = sorted(map(tuple, last_write_wins(target, batch, ["k"], ["v"], arrival()).collect()))
    assert got == [("k1", "b"), ("k2", "c"), ("k3", "kept")]


def test_lookup_join_splits_a_hot_key_and_keeps_every_match(spark):
    hot = spark.range(200_000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 50 > 0, F.concat(F.lit("k"), F.col("id") % 97)).alias("key"),
        F.sha2(F.col("id").cast("string"), 256).alias("rest"))
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3)], "lk string, val int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_join(hot.repartition(8), lookup, ["key"], ["lk"])
        counts = {r.val: r.n for r in joined.groupBy("val").agg(F.count("*").alias("n")).collect()}
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    n_hot, n_k1 = hot.where("key = 'hot'").count(), hot.where("key = 'k1'").count()
    assert joined.columns == ["key", "rest", "val"]
    assert counts == {1: n_hot, 2: n_hot, 3: n_k1, None: 200_000 - n_hot - n_k1}


def test_lookup_first_never_fans_out(spark):
    fact = spark.createDataFrame([("t", "f", 1), ("u", "f", 2)], "title string, src_file string, src_line int")
    lookup = spark.createDataFrame([("t", "S2", "A2"), ("t", "S1", "A1")], "lt string, song_id string, artist_id string")
    got = sorted(map(tuple, lookup_first(fact, lookup, ["title"], ["lt"], ["song_id", "artist_id"],
                                         F.col("song_id")).collect()), key=repr)
    assert got == [("t", "f", 1, "S1", "A1"), ("u", "f", 2, None, None)]


def test_with_previous_equals_a_sorted_python_walk(spark):
    from tunestar.operators.ordered import with_previous

    rnd = random.Random(3)
    # One hot key holding most rows, a few small keys, values including NULL.
    rows = [(("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 3)}"), rnd.randint(0, 500), i,
             rnd.choice(["a", "b", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, i int, v string")
    for width in (1, 7, 1000):
        got = with_previous(df, ["k"], F.floor(F.col("t") / width), ["t", "i"], ["v"]).collect()
        want = {}
        for key in {r[0] for r in rows}:
            prev = None
            for _, t, i, v in sorted(r for r in rows if r[0] == key):
                want[i] = prev
                prev = v
        assert {r.i: r.prev_v for r in got} == want


def test_an_empty_batch_leaves_every_target_unchanged(spark):
    from tunestar.operators.merge import insert_new_distinct

    target = spark.createDataFrame([("k1", "v1"), ("k2", "v2")], "k string, v string")
    empty = spark.createDataFrame([], "k string, v string, src_file string, src_line int")
    assert insert_ignore(target, empty, ["k"], arrival()).count() == 0
    assert insert_new_distinct(target, empty.select("k", "v"), ["k"]).count() == 0
    same = sorted(map(tuple, target.collect()))
    assert sorted(map(tuple, last_write_wins(target, empty, ["k"], ["v"], arrival()).collect())) == same
    upserted = upsert_first_last(target, empty, ["k"], [], ["v"], arrival())
    assert sorted(map(tuple, upserted.collect())) == same


def test_results_do_not_depend_on_partition_count(spark, sf):
    from tunestar.plans import relational as rel
    from tunestar.plans import serving
    from tunestar.plans import warehouse as wh

    jobs = [rel.relational_songplays, rel.relational_users, wh.warehouse_songplays, wh.warehouse_users,
            serving.serving_by_session]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            results[n] = [sorted(map(tuple, job(spark, sf).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results["1"] == results["13"]
