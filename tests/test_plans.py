"""Physical plans: no Python in the hot path, filters and columns reach the scan."""

import datetime
from collections import defaultdict
from itertools import product

import pytest

from tests import rows
from tunestar.plans import analytics, history, listening, quality, relational as rel, warehouse as wh
from tunestar.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, sf):
    plan = _plan(analytics.top_songs(spark, sf))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<artist:string,page:string,song:string>" in plan


def test_star_queries_aggregate_before_the_dimension_join(spark, sf):
    df = analytics.top_users(spark, sf)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The fact is counted per user_id before it meets the users dimension.
    first_join = plan.index("Join Inner")
    assert "Aggregate [user_id" in plan[first_join:]


@pytest.mark.parametrize("job", [rel.relational_songplays, wh.warehouse_songplays])
def test_dense_ids_never_gather_fact_rows_in_one_partition(spark, sf, job):
    lines = _plan(job(spark, sf)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "the per-chunk offsets are summed in one partition"
    for i in singles:
        # Only the per-chunk count table (one row per file chunk) is gathered.
        assert "HashAggregate(keys=[src_file" in lines[i + 1] and "count(1)" in lines[i + 1]


@pytest.mark.parametrize("job", [analytics.top_locations, analytics.top_user_agents, analytics.plays_by_weekday,
                                 analytics.plays_by_hour])
def test_reports_without_lookups_scan_once_and_join_nothing(spark, sf, job):
    plan = job(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", [analytics.top_browsers, analytics.plays_by_month])
def test_warehouse_reports_join_plays_to_songs_once(spark, sf, job):
    assert job(spark, sf)._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_events_delivered_once_are_left_out_before_grouping(spark):
    events = [("a", None, 1), ("a", None, 2), ("a", "b", 3), (None, "a", 4), ("c", "d", 5), ("c", "d", 6), ("c", "d", 7)]
    found = quality.perhaps_repeated(spark.createDataFrame(events, "x string, y string, line int"), ["x", "y"])
    assert found.columns == ["x", "y", "line"]
    lines = {r["line"] for r in found.collect()}
    assert lines >= {1, 2, 5, 6, 7} and 3 not in lines


def test_cube_shuffles_groups_but_not_their_listeners(spark, sf):
    exchanges = [line for line in _plan(listening.build_cube(tables.play_log(spark, sf))).splitlines() if "Exchange hash" in line]
    by_group = [line for line in exchanges if "group" in line]
    assert by_group and not any("user_id" in line for line in by_group)


def test_cube_tasks_keep_groups_but_not_their_listeners(spark, sf):
    by_group = [line for line in _plan(listening.build_cube(tables.play_log(spark, sf))).splitlines() if "Aggregate(keys=[group" in line]
    assert by_group and not any("user_id" in line for line in by_group)


def test_cube_counts_plays_and_users_of_every_group(spark):
    day, places = 86_400_000, ["day", "level", "location", "artist"]
    plays = [{"ts": ts, "level": level, "location": location, "artist": artist, "userId": user}
             for ts in (0, day) for level in ("free", "paid") for location in ("Here", None) for artist in ("Band", None)
             for user in ("1", "2", "", None, "x") if (ts // day + len(level + str(location) + str(artist) + str(user))) % 3]
    plays += plays[::4]
    expected = defaultdict(list)
    for p in plays:
        values = (datetime.date(1970, 1, 1 + p["ts"] // day), p["level"], p["location"], p["artist"])
        for used in product([True, False], repeat=4):
            name = ",".join(d for d, u in zip(places, used) if u)
            expected[name, *[v if u else None for v, u in zip(values, used)]].append(p["userId"])
    found = listening.build_cube(rows.log(spark, *plays, {"page": "Home"})).select("grouped_by", *places, "plays", "listeners").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*k, len(v), len({"1", "2"} & {*v}))) for k, v in expected.items())


def test_history_orders_moments_after_one_shuffle(spark):
    found = history.runs(history.log_moments(rows.log(spark)).localCheckpoint())
    assert _plan(found).count("Exchange") == 1
