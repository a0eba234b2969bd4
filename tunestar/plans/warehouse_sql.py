"""DuckDB statements of what the warehouse builders and loads return."""

from tunestar.plans.sql_parts import counts, parts, sec, uid, warehouse

WAREHOUSE_SONGS = warehouse("SELECT * FROM wh_songs")
WAREHOUSE_ARTISTS = warehouse("SELECT * FROM wh_artists")
WAREHOUSE_USERS = warehouse("SELECT * FROM wh_users")
WAREHOUSE_TIME = warehouse("SELECT * FROM wh_time")
WAREHOUSE_TIME_LITERAL = (
    f"SELECT t AS start_time, {parts('t', weekday='CAST(day(t) AS INTEGER)')} "
    f"FROM (SELECT DISTINCT {sec('ts')} AS t FROM play_log WHERE ts IS NOT NULL)")
WAREHOUSE_SONGPLAYS = warehouse("SELECT * FROM wh_facts")

STAGING_EVENTS = f"""
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, ts, userAgent AS user_agent,
       {uid('userId')} AS user_id, src_file, src_line
FROM play_log"""

STAGING_SONGS = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year, src_file, src_line
FROM song_catalog"""

_SIZES = [("staging_events", "play_log"), ("staging_songs", "song_catalog"), ("songplays", "wh_facts"),
          ("users", "wh_users"), ("songs", "wh_songs"), ("artists", "wh_artists"), ("time", "wh_time")]
WAREHOUSE_LOAD_SIZES = warehouse(counts(_SIZES))
WAREHOUSE_REPEAT_LOAD_SIZES = warehouse(counts(
    [p if p[0] != "songplays" else ("songplays", "(SELECT * FROM wh_facts UNION ALL SELECT * FROM wh_facts)")
     for p in _SIZES]))

ERASE_USERS = warehouse("""SELECT * FROM (
  SELECT 'staging_events' AS table_name, {count} FROM (SELECT {uid} AS user_id FROM play_log)
  UNION ALL SELECT 'songplays', {count} FROM wh_facts
  UNION ALL SELECT 'users', {count} FROM wh_users)""".format(
    uid=uid("userId"), count="count(*) FILTER (WHERE user_id IN (10, 49)) AS rows_removed, "
                             "count(*) FILTER (WHERE user_id NOT IN (10, 49) OR user_id IS NULL) AS rows_left"))
