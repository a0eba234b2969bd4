"""Raw-file readers and writers round-trip the input tables exactly."""

import os
import tempfile

import pytest

from tunestar import schemas
from tunestar.operators.topk import preview
from tunestar.plans import serving
from tunestar.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positional_extract_ignores_header_names(spark, data_dir):
    events = tables.event_csv(spark, f"{data_dir}/sf0.001")
    renamed = events.toDF(*[f"c{i}" for i in range(17)], "src_file", "src_line")
    assert _same(serving.build_extract(renamed), serving.build_extract(events))


def test_preview_is_in_key_order(spark, data_dir):
    songs = tables.song_catalog(spark, f"{data_dir}/sf0.001")
    got = [r.song_id for r in preview(songs, ["song_id"], 5).collect()]
    assert got == sorted(r.song_id for r in songs.select("song_id").collect())[:5]


def _as_delivered(df, folder, fields):
    """Writes each source file's rows, in line order, as one JSON-lines file of its own."""
    (df.repartition("src_file").sortWithinPartitions("src_file", "src_line")
     .select(*fields, "src_file").write.mode("overwrite").partitionBy("src_file").json(folder))


def test_warehouse_and_serving_loads_from_delivered_files(spark, scratch, data_dir):
    from tunestar.plans import warehouse

    root = f"{data_dir}/sf0.001"
    songs_dir = tempfile.mkdtemp(prefix="songs-", dir=scratch)
    logs_dir = tempfile.mkdtemp(prefix="logs-", dir=scratch)
    csv_dir = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    _as_delivered(tables.song_catalog(spark, root), songs_dir, schemas.SONG_COLUMNS)
    _as_delivered(tables.play_log(spark, root), logs_dir, schemas.EVENT_COLUMNS)
    events = tables.event_csv(spark, root)
    (events.repartition("src_file").sortWithinPartitions("src_file", "src_line")
     .select(*schemas.EVENT_CSV_COLUMNS, "src_file").write.mode("overwrite").partitionBy("src_file")
     .option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(csv_dir))
    known = tables.known_users(spark, root)
    a = warehouse.load_from_files(spark, songs_dir, logs_dir, known, db="wh_files",
                                  root=tempfile.mkdtemp(dir=scratch), clean=True)
    b = warehouse.load(spark, tables.song_catalog(spark, root), tables.play_log(spark, root), known,
                       db="wh_tables", root=tempfile.mkdtemp(dir=scratch), clean=True)
    assert a == b
    c = serving.load_from_files(spark, csv_dir, "srv_files", tempfile.mkdtemp(dir=scratch))
    d = serving.load(spark, events, "srv_tables", tempfile.mkdtemp(dir=scratch))
    assert c == d
    for t in ("by_session", "by_user_session", "by_song"):
        assert _same(spark.table(f"srv_files.{t}"), spark.table(f"srv_tables.{t}")), t
