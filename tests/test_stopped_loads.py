"""Relational loads that stop anywhere and are run again; warehouse users that are erased."""

import glob

import pytest
from pyspark.sql import functions as F

from tests import rows
from tunestar.plans import relational as rel
from tunestar.plans import warehouse as wh
from tunestar.sources import sinks


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def inputs(spark):
    """Made-up plays of two days, one song each, with a user who changes level."""
    def plays(day, first):
        return [{"userId": str(k % 3 + 1), "level": "paid" if day > 1 else "free", "song": "Tune", "artist": "Band", "length": 218.93179,
                 "ts": 1541107053796 + day * 86_400_000 + k, "src_line": first + k, "src_file": f"log/2018-11-0{day}-events.json"} for k in range(6)]
    return (rows.songs(spark, {}), [rows.log(spark, *plays(1, 1)), rows.log(spark, *plays(2, 1))],
            rows.known(spark, (1, "Old", "Name", "F", "free"), (9, "Other", "User", "M", "paid")))


def tables_of(spark, db):
    return {t: sorted(map(tuple, spark.table(f"{db}.{t}").collect()), key=repr) for t in rel.TABLES}


@pytest.fixture(scope="module")
def full(spark, scratch, inputs):
    songs, (one, two), known = inputs
    rel.load(spark, songs, one.union(two), known, "stop_full", f"{scratch}/stop_full", clean=True)
    return tables_of(spark, "stop_full")


@pytest.mark.parametrize("stop_at", ["songs", "time", "songplays", "users_next", "users", "load_journal"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_load_ends_like_one_full_load(spark, scratch, inputs, full, monkeypatch, stop_at, after):
    songs, (one, two), known = inputs
    db = f"stop_{stop_at}_{after}".lower()
    rel.load(spark, songs, one, known, db, f"{scratch}/{db}", clean=True, batch="one")
    real = rel.append

    def failing(df, table, overwrite=False):
        if after or not table.endswith(f".{stop_at}"):
            real(df, table, overwrite)
        if table.endswith(f".{stop_at}"):
            raise Stopped
    monkeypatch.setattr(rel, "append", failing)
    with pytest.raises(Stopped):
        rel.load(spark, songs, two, known, db, f"{scratch}/{db}", batch="two")
    monkeypatch.setattr(rel, "append", real)
    for _ in range(2):  # a batch that is done changes nothing
        rel.load(spark, songs, two, known, db, f"{scratch}/{db}", batch="two")
        assert tables_of(spark, db) == full


def test_erased_users_leave_no_row_in_any_file(spark, scratch):
    log = rows.log(spark, *[{"userId": str(k % 4 or ""), "song": "Tune", "artist": "Band", "src_line": k} for k in range(40)])
    out = f"{scratch}/erase"
    wh.load(spark, rows.songs(spark, {}), log, rows.known(spark, (2, "A", "B", "F", "free")), "wh_erase", out, clean=True, buckets=3)
    before = {t: spark.table(f"wh_erase.{t}").collect() for t in wh.ERASED}
    found = wh.erase(spark, "wh_erase", [2, 77])
    for t, (removed, left) in found.items():
        stay = [r for r in before[t] if r.user_id != 2]
        assert (removed, left) == (len(before[t]) - len(stay), len(stay)) and removed
        assert sorted(map(repr, spark.table(f"wh_erase.{t}").collect())) == sorted(map(repr, stay))
        assert spark.read.parquet(*glob.glob(f"{out}/{t}/*.parquet")).where("user_id = 2").count() == 0
    layout = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED wh_erase.songplays").collect()}
    assert layout["Num Buckets"] == "3"
    assert {n for n, _ in wh.erase(spark, "wh_erase", [2]).values()} == {0}


def test_bucketed_tables_have_few_files(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS few_files")
    df = spark.range(0, 4000, 1, 16).select(F.col("id").cast("string").alias("k"), "id")
    sinks.save_bucketed(df.where("false"), "few_files.t", f"{scratch}/few_files", 4, ["k"], ["k"], mode="overwrite")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.insert_bucketed(df, "few_files.t", 4, ["k"], spread=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/few_files/*.parquet")) <= 8
    assert spark.table("few_files.t").exceptAll(df).count() == 0 and spark.table("few_files.t").count() == 4000
