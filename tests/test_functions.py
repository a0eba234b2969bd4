import datetime

from pyspark.sql import functions as F

from tunestar.functions import (as_int, calendar_parts, label, ms_to_second, ms_to_timestamp, utc_date,
                                utc_date_from_path, weekday_index, weekday_name)


def test_epoch_conversions_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1541107053796,), (1541107053797,)], "ts long")
    rows = df.select(ms_to_timestamp(F.col("ts")).alias("t"), ms_to_second(F.col("ts")).alias("s"),
                     utc_date(F.col("ts")).alias("d")).collect()
    assert rows[0].t == datetime.datetime(2018, 11, 1, 21, 17, 33, 796000)
    assert rows[0].s == datetime.datetime(2018, 11, 1, 21, 17, 33)
    assert rows[1].s == rows[0].s and rows[1].t != rows[0].t
    assert rows[0].d == datetime.date(2018, 11, 1)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(1541107053796,), (1546214400000,), (1672531200000,)], "ts long")
    t = ms_to_timestamp(F.col("ts"))
    rows = df.select(*calendar_parts(t), weekday_index(t).alias("wd"), weekday_name(t).alias("name")).collect()
    assert tuple(rows[0]) == (21, 1, 44, 11, 2018, 3, "Thu")
    assert (rows[1].week, rows[1].year, rows[1].wd) == (1, 2018, 0)
    assert (rows[2].week, rows[2].year, rows[2].name) == (52, 2023, "Sun")


def test_as_int_is_strict(spark):
    df = spark.createDataFrame([("12",), ("",), (" 3",), ("99999999999",), ("x1",), ("-4",), (None,)], "u string")
    assert [r[0] for r in df.select(as_int(F.col("u"))).collect()] == [12, None, None, None, None, -4, None]


def test_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(label(F.col("x"), " , ", F.col("y"))).collect()] == ["a , b", None]


def test_file_date_from_path(spark):
    df = spark.createDataFrame([("log_data/2018/11/2018-11-03-events-000.json",), ("other.json",)], "p string")
    assert [r[0] for r in df.select(utc_date_from_path(F.col("p"))).collect()] == [datetime.date(2018, 11, 3), None]


def test_run_uuid_format_stability_and_run_change(spark):
    import re

    from tunestar.functions import run_uuid
    df = spark.createDataFrame([("f", i) for i in range(200)], "src_file string, src_line int")
    a = [r[0] for r in df.select(run_uuid(F.col("src_file"), F.col("src_line"), nonce="n1")).collect()]
    b = [r[0] for r in df.select(run_uuid(F.col("src_file"), F.col("src_line"), nonce="n1")).collect()]
    c = [r[0] for r in df.select(run_uuid(F.col("src_file"), F.col("src_line"))).collect()]
    assert a == b and len(set(a)) == 200 and not set(a) & set(c)
    pattern = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    assert all(re.fullmatch(pattern, u) for u in a + c)


def test_cluster_settings_apply_to_a_builder():
    from pyspark.sql import SparkSession

    from tunestar.session import CLUSTER_SETTINGS, apply_cluster_settings
    builder = apply_cluster_settings(SparkSession.builder)
    assert all(builder._options[k] == v for k, v in CLUSTER_SETTINGS.items())
