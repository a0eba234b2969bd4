"""Log streams: results survive stops and restarts and equal the batch results."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests import rows
from tunestar.plans import relational as rel
from tunestar.sources import sinks, tables
from tunestar.streaming import log_stream as ls


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landed_bytes(folder):
    return sum(f.stat().st_size for f in Path(folder).rglob("part-*"))


def test_deliveries_are_compressed_and_complete(spark, scratch, data_dir):
    run = tempfile.mkdtemp(prefix="deliver-", dir=scratch)
    log = tables.play_log(spark, f"{data_dir}/sf0.001")
    log.write.json(f"{run}/plain")
    ls.deliver(log, run, "landing")
    landed = spark.read.schema(log.schema).option("recursiveFileLookup", "true").json(f"{run}/landing")
    assert _same(landed, log) and landed_bytes(f"{run}/landing") < landed_bytes(f"{run}/plain") / 3


def test_deliveries_are_cut_into_files_that_one_task_can_read(spark, scratch):
    run = tempfile.mkdtemp(prefix="deliver-", dir=scratch)
    log = rows.log(spark, *[{"src_line": i} for i in range(1, 41)]).coalesce(1)  # made up: one long source file
    ls.deliver(log, run, "landing", max_records=15)
    landed = spark.read.schema(log.schema).option("recursiveFileLookup", "true").json(f"{run}/landing")
    assert _same(landed, log)
    assert sorted(r["count"] for r in landed.groupBy("_metadata.file_path").count().collect()) == [10, 15, 15]


def test_deliveries_are_written_without_sorting_the_log(spark, scratch, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    run = tempfile.mkdtemp(prefix="deliver-", dir=scratch)
    names = ["log_data/a.json", "log_data/b.json", "log_data/c.json"]
    log = rows.log(spark, *[{"src_file": names[i % 3], "src_line": i} for i in range(40)]).coalesce(1)  # made up: files by turns
    kind, before = type(log.write), spark.conf.get(key)
    write = kind.json
    monkeypatch.setattr(kind, "json", lambda *args, **named: (seen.append(int(spark.conf.get(key))), write(*args, **named)))
    monkeypatch.setattr(sinks, "OPEN_FILES", 2)  # the third file is sorted
    ls.deliver(log, run, "landing", max_records=10)
    landed = spark.read.schema(log.schema).option("recursiveFileLookup", "true").json(f"{run}/landing")
    assert _same(landed, log) and landed.groupBy("_metadata.file_path").count().where("count > 10").isEmpty()
    assert seen == [2] and spark.conf.get(key) == before


def test_ingest_restart_and_rerun_append_each_play_once(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    run = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    log = tables.play_log(spark, root)
    songs, artists = rel.loaded_dimensions(spark, root)
    lookup = rel.first_match_lookup(songs, artists).checkpoint()
    one, two = rel.split_by_file_date(log, "2018-11-10")
    ls.deliver(one, f"{run}/landing", "wave-1")
    ls.ingest_plays(spark, f"{run}/landing", lookup, f"{run}/facts", f"{run}/chk", max_files_per_trigger=2)
    # A restart with nothing new landed adds nothing.
    ls.ingest_plays(spark, f"{run}/landing", lookup, f"{run}/facts", f"{run}/chk")
    ls.deliver(two, f"{run}/landing", "wave-2")
    ls.ingest_plays(spark, f"{run}/landing", lookup, f"{run}/facts", f"{run}/chk", max_files_per_trigger=3)
    got = spark.read.parquet(f"{run}/facts").select(*ls.FACT_COLUMNS)
    batch = rel.build_songplays(rel.plays(log), songs, artists)
    want = rel.match_plays(rel.plays(log), songs, artists)
    assert got.count() == batch.count()
    assert _same(got.select("src_file", "src_line", "song_id"), want.select("src_file", "src_line", "song_id"))


def test_user_merge_is_order_free_and_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    log = tables.play_log(spark, root)
    known = tables.known_users(spark, root)
    one, two = rel.split_by_file_date(log, "2018-11-10")
    seed = ls.seed_state(known)
    forward = ls.merge_state(ls.merge_state(seed, ls.batch_state(one)), ls.batch_state(two))
    backward = ls.merge_state(ls.merge_state(seed, ls.batch_state(two)), ls.batch_state(one))
    again = ls.merge_state(forward, ls.batch_state(two))
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    want = rel.build_users(rel.plays(log), known)
    for got in (forward, backward, again):
        assert _same(got.select(*cols), want.select(*cols))


def test_daily_totals_fold_late_files(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    run = tempfile.mkdtemp(prefix="daily-", dir=scratch)
    log = tables.play_log(spark, root)
    late_first = log.where(F.col("src_file") >= "log_data/2018/11/2018-11-20")
    early = log.where(F.col("src_file") < "log_data/2018/11/2018-11-20")
    for i, wave in enumerate((late_first, early)):
        ls.deliver(wave, f"{run}/landing", f"wave-{i}")
        ls.stream_daily_plays(spark, f"{run}/landing", f"{run}/daily", f"{run}/chk", max_files_per_trigger=3)
    got = ls.daily_totals(spark, f"{run}/daily")
    want = ls.daily_counts(log)
    assert _same(got, want)


def test_user_stream_survives_a_crash_after_writing_a_batch(spark, scratch, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    run = tempfile.mkdtemp(prefix="users-crash-", dir=scratch)
    log = tables.play_log(spark, root)
    known = tables.known_users(spark, root)
    ls.deliver(log, f"{run}/landing", "wave-1")
    real_write = ls.write_users_version
    crashed = []

    def write_then_crash(rows, state, version):
        real_write(rows, state, version)
        if version == 1 and not crashed:
            crashed.append(version)
            raise RuntimeError("simulated crash after the write, before the batch commits")

    monkeypatch.setattr(ls, "write_users_version", write_then_crash)
    try:
        ls.stream_users(spark, f"{run}/landing", known, f"{run}/users", f"{run}/chk", max_files_per_trigger=4)
    except Exception as err:  # the stream stops with the simulated failure
        assert "simulated crash" in str(err)
    assert crashed == [1]
    monkeypatch.setattr(ls, "write_users_version", real_write)
    ls.stream_users(spark, f"{run}/landing", known, f"{run}/users", f"{run}/chk", max_files_per_trigger=4)
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    assert _same(ls.users_table(spark, f"{run}/users"), rel.build_users(rel.plays(log), known).select(*cols))
