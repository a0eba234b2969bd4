"""Loads into catalog tables: constraint failures, reruns, layouts and round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import rows
from tunestar import schemas
from tunestar.plans import relational as rel, serving, warehouse as wh
from tunestar.sources import tables


def _fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_relational_second_load_doubles_facts_with_continuing_ids(spark, scratch, sf):
    out = _fresh(scratch, "rel2")
    args = (tables.song_catalog(spark, sf), tables.play_log(spark, sf), tables.known_users(spark, sf))
    one = rel.load(spark, *args, db="rel_twice", root=out, clean=True)
    two = rel.load(spark, *args, db="rel_twice", root=out)
    assert two["songplays"] == 2 * one["songplays"]
    assert {t: two[t] for t in ("songs", "artists", "users", "time")} == {t: one[t] for t in ("songs", "artists", "users", "time")}
    ids = spark.table("rel_twice.songplays").agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id")).first()
    assert tuple(ids) == (1, two["songplays"], two["songplays"])


def test_incremental_load_equals_full_load(spark, scratch, sf):
    full = rel.relational_load(spark, sf, out=_fresh(scratch, "full"), db="rel_full")
    rel.relational_incremental_load(spark, sf, out=_fresh(scratch, "inc"), db="rel_inc")
    for t in rel.TABLES:
        a, b = spark.table(f"rel_full.{t}"), spark.table(f"rel_inc.{t}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    assert full.count() == 5


def test_incremental_load_builds_songs_once(spark, scratch, data_dir, monkeypatch):
    build, built = rel.build_songs, []
    monkeypatch.setattr(rel, "build_songs", lambda *args: built.append(1) or build(*args))
    rel.relational_incremental_load(spark, f"{data_dir}/sf0.001", out=_fresh(scratch, "once"), db="rel_once")
    assert len(built) == 1


def test_warehouse_fact_to_song_join_needs_no_exchange(spark, scratch, sf):
    out = _fresh(scratch, "wh")
    wh.warehouse_load(spark, sf, out=out, db="wh_layout")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("wh_layout.songplays").join(spark.table("wh_layout.songs"), "song_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert spark.table("wh_layout.constraint_report").where("check like 'repeated%' and rows > 0").count() >= 1


def test_quoted_csv_round_trip_keeps_every_byte(spark, scratch):
    # Made-up field values with commas, quotes, outer spaces, accents and empty strings.
    odd = ['  Lead, "The" ', "Rosé's", "", ' "quoted" ', "a,b,,c"]
    events = rows.csv_events(spark, *[{"artist": "X" + v, "song": v, "length": v, "src_line": i}
                                       for i, v in enumerate(odd, start=1)])
    extract = serving.build_extract(events)
    path = f"{_fresh(scratch, 'csv')}/extract"
    serving.write_extract_csv(extract, path)
    back = serving.read_extract_csv(spark, path)
    want = extract.drop("src_file", "src_line")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    texts = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        with open(f"{path}/{name}", encoding="utf-8") as fh:
            texts.append(fh.read())
    header = ",".join(f'"{c}"' for c in want.columns)
    assert all(t.startswith(header + "\n") for t in texts if t)
    assert '" ""quoted"" "' in "".join(texts) and '"  Lead, ""The"" "' in "".join(texts)


def test_serving_tables_are_bucketed_by_first_key(spark, scratch, sf):
    out = _fresh(scratch, "srv")
    counts = serving.load(spark, tables.event_csv(spark, sf), "srv_layout", out)
    assert counts["by_session"] > 0
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED srv_layout.by_song").collect()}
    assert "song" in desc.get("Bucket Columns", "") and "userid" in desc.get("Sort Columns", "")


def test_quarantine_passes_the_other_rows_on_unchanged(spark, scratch, data_dir):
    from tunestar.plans import quality

    root = f"{data_dir}/odd"
    out = _fresh(scratch, "quarantine")
    rejected = quality.event_quarantine(spark, root, out=out)
    valid = spark.read.parquet(f"{out}/valid_events")
    log = tables.play_log(spark, root)
    assert rejected.count() > 0 and valid.count() + rejected.count() == log.count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= set(quality.REASONS)
    flagged = (log.join(rejected.select("src_file", "src_line").distinct(), ["src_file", "src_line"], "left_anti")
               .select(*log.columns))
    assert valid.exceptAll(flagged).count() == 0 and flagged.exceptAll(valid).count() == 0


def test_warehouse_repeat_load_continues_fact_ids(spark, scratch, sf):
    out = _fresh(scratch, "whrepeat")
    sizes = {r.table_name: r.row_count for r in wh.warehouse_repeat_load(spark, sf, out=out, db="wh_rep").collect()}
    once = wh.warehouse_songplays(spark, sf).count()
    ids = spark.table("wh_rep.songplays").agg(F.min("songplay_id"), F.max("songplay_id"),
                                             F.count_distinct("songplay_id")).first()
    assert sizes["songplays"] == 2 * once and tuple(ids) == (1, 2 * once, 2 * once)
    assert sizes["staging_events"] == tables.play_log(spark, sf).count()


def test_warehouse_load_counts_tables_in_the_pass_that_checks_them(spark, scratch, monkeypatch):
    checked, check = [], wh.constraint_report

    def reported(*args, **how):
        checked.append(check(*args, **how))
        return checked[0]
    monkeypatch.setattr(wh, "constraint_report", reported)
    songs = rows.songs(spark, {}, {}, {"song_id": "SO2", "src_line": 2}, {"song_id": None, "title": None, "src_line": 3})
    log = rows.log(spark, *[{"song": "Tune", "artist": "Band", "userId": u, "src_line": n} for n, u in enumerate(["1", "1", "x", None, ""], 1)], {"src_line": 6})
    sizes = wh.load(spark, songs, log, rows.known(spark), db="wh_once", root=_fresh(scratch, "whonce"), clean=True)
    assert sizes == {t: spark.table(f"wh_once.{t}").count() for t in wh.TABLES} and sizes["songplays"] == 15
    assert {r["table_name"]: r["rows"] for r in checked[0].where(F.col("check") == wh.SIZE).collect()} == {t: sizes[t] for t in wh.STAR_TABLES}
    findings = {(r["table_name"], r["check"]): r["rows"] for r in spark.table("wh_once.constraint_report").collect()}
    assert findings["songplays", "null user_id"] == 9 and findings["songs", "null title"] == 1 and len(findings) == sum(
        len(columns) + 1 for columns in schemas.NOT_NULL["warehouse"].values())


def test_erasing_users_counts_each_table_in_one_pass(spark, scratch):
    log = rows.log(spark, *[{"song": "Tune", "artist": "Band", "userId": u, "src_line": n} for n, u in enumerate(["1", "1", "2", None, "x"], 1)])
    wh.load(spark, rows.songs(spark, {}), log, rows.known(spark), db="wh_erase_once", root=_fresh(scratch, "erase"), clean=True)

    def jobs(name, run):
        spark.sparkContext.setJobGroup(name, name)
        try:
            return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    _, single = jobs("counts", lambda: [spark.table(f"wh_erase_once.{t}").where("user_id = 9").count() for t in wh.ERASED])
    found, used = jobs("erasure", lambda: wh.erase(spark, "wh_erase_once", [9]))
    assert found == {"staging_events": (0, 5), "songplays": (0, 5), "users": (0, 2)} and 0 < used <= single
    assert wh.erase(spark, "wh_erase_once", [1]) == {"staging_events": (2, 3), "songplays": (2, 3), "users": (1, 1)}
    assert {t: spark.table(f"wh_erase_once.{t}").count() for t in wh.ERASED} == {"staging_events": 3, "songplays": 3, "users": 1}


def test_serving_lookups_on_stored_tables_read_one_bucket(spark, scratch, sf):
    out = _fresh(scratch, "srvlookup")
    serving.load(spark, tables.event_csv(spark, sf), "srv_lookup", out, buckets=8)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        stored = serving.song_at_session_item(spark.table("srv_lookup.by_session"), 338, 4)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        rows = stored.collect()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert rows == serving.song_at_session_item_query(spark, sf).collect()


def test_relational_checks_report_repeated_keys_and_nulls(spark):
    from tunestar import schemas

    songs = spark.createDataFrame([("S1", "a", "A", 0, 1.0), ("S1", "b", "A", 0, 2.0), (None, "c", "A", 0, 3.0)],
                                  schemas.SONGS)
    problems = rel.check({"songs": songs})
    assert ("songs", "repeated song_id", 1) in problems and ("songs", "null song_id", 1) in problems
