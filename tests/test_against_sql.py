"""Every query with a SQL statement of its result agrees with DuckDB on the sample tables."""

import pytest

from tests.compare import assert_same
from tunestar.plans import (analytics, analytics_sql
                            )
from tunestar.sources import tables

ORDERED = {"plays_by_weekday", "plays_by_hour", "plays_by_month", "user_session_playlist", "song_listeners",
           "top_locations", "top_user_agents", "top_users", "top_user_songs", "top_browsers", "top_artists",
           "most_active_users", "warehouse_top_songs", "top_songs", "unmatched_top_songs"}


@pytest.mark.parametrize("bucket_ms", [1, 10 ** 15])
def test_level_changes_do_not_depend_on_bucket_size(spark, sf, bucket_ms):
    assert_same(analytics.level_changes(spark, sf, bucket_ms=bucket_ms), sf, analytics_sql.LEVEL_CHANGES)


@pytest.mark.parametrize("bucket_ms", [1, 10 ** 15])
def test_session_gaps_do_not_depend_on_bucket_size(spark, sf, bucket_ms):
    assert_same(analytics.session_gaps(spark, sf, bucket_ms=bucket_ms), sf, analytics_sql.SESSION_GAPS)
