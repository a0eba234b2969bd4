"""DuckDB statements of what the usage questions return."""

from tunestar.plans.sql_parts import ms, relational, uid, warehouse

TOP_LOCATIONS = relational(
    "SELECT location, count(*) AS plays FROM rel_facts GROUP BY location "
    "ORDER BY plays DESC, location ASC NULLS LAST LIMIT 10")
TOP_USER_AGENTS = relational(
    "SELECT user_agent, count(*) AS plays FROM rel_facts GROUP BY user_agent "
    "ORDER BY plays DESC, user_agent ASC NULLS LAST LIMIT 10")
TOP_USERS = relational(
    "SELECT u.first_name || ' , ' || u.last_name AS user_name, count(*) AS plays "
    "FROM rel_facts f JOIN rel_users u ON f.user_id = u.user_id GROUP BY 1 "
    "ORDER BY plays DESC, user_name ASC NULLS LAST LIMIT 10")
TOP_USER_SONGS = relational(
    "SELECT u.first_name || ' , ' || u.last_name AS user_name, s.title, count(*) AS plays "
    "FROM rel_facts f JOIN rel_users u ON f.user_id = u.user_id LEFT JOIN rel_songs s ON f.song_id = s.song_id "
    "GROUP BY 1, 2 ORDER BY plays DESC, user_name ASC NULLS LAST, title ASC NULLS LAST LIMIT 10")
PLAYS_BY_WEEKDAY = relational(
    "SELECT t.weekday, count(*) AS plays FROM rel_facts f JOIN rel_time t ON f.start_time = t.start_time "
    "GROUP BY 1 ORDER BY 1")
PLAYS_BY_HOUR = relational(
    "SELECT t.hour, count(*) AS plays FROM rel_facts f JOIN rel_time t ON f.start_time = t.start_time "
    "GROUP BY 1 ORDER BY 1")
CATALOGUE_MATCH_RATE = relational(
    "SELECT CAST(start_time AS DATE) AS day, count(*) AS plays, count(song_id) AS matched_plays, "
    "CAST(count(song_id) AS DOUBLE) / count(*) AS match_share FROM rel_facts GROUP BY 1 ORDER BY 1")
UNMATCHED_TOP_SONGS = relational(
    "SELECT song, artist, count(*) AS plays FROM rel_matched WHERE song_id IS NULL GROUP BY song, artist "
    "ORDER BY plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST LIMIT 10")

TOP_BROWSERS = warehouse(
    "SELECT user_agent, count(user_agent) AS plays FROM wh_facts GROUP BY user_agent "
    "ORDER BY plays DESC, user_agent ASC NULLS LAST LIMIT 10")
PLAYS_BY_MONTH = warehouse(
    "SELECT t.month, count(t.month) AS plays FROM wh_facts f JOIN wh_time t ON f.start_time = t.start_time "
    "GROUP BY 1 ORDER BY plays DESC, month")
TOP_ARTISTS = warehouse(
    "SELECT a.name AS artist_name, count(a.name) AS plays FROM wh_facts f JOIN wh_artists a "
    "ON f.artist_id = a.artist_id GROUP BY 1 ORDER BY plays DESC, artist_name ASC NULLS LAST LIMIT 10")
MOST_ACTIVE_USERS = warehouse(
    "SELECT u.last_name || ',' || u.first_name AS user_name, count(u.last_name || ',' || u.first_name) AS plays "
    "FROM wh_facts f JOIN wh_users u ON f.user_id = u.user_id GROUP BY 1 "
    "ORDER BY plays DESC, user_name ASC NULLS LAST LIMIT 10")
WAREHOUSE_TOP_SONGS = warehouse(
    "SELECT s.title, count(*) AS plays FROM wh_facts f JOIN wh_songs s ON f.song_id = s.song_id "
    "GROUP BY 1 ORDER BY plays DESC, title ASC NULLS LAST LIMIT 10")

TOP_SONGS = (
    "SELECT song, artist, count(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY song, artist "
    "ORDER BY plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST LIMIT 10")

DAILY_ACTIVE_USERS = f"""
SELECT CAST({ms('ts')} AS DATE) AS day,
       count(DISTINCT CASE WHEN {uid('userId')} IS NOT NULL THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN {uid('userId')} IS NOT NULL AND page = 'NextSong' THEN userId END)
         AS listening_users,
       count(*) AS events
FROM play_log WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

_INT_PLAYS = f"""p AS (
  SELECT {uid('userId')} AS user_id, * FROM play_log
  WHERE page = 'NextSong' AND {uid('userId')} IS NOT NULL)"""

USERS_ON_BOTH_LEVELS = f"""
WITH {_INT_PLAYS},
last AS (SELECT user_id, level AS last_level FROM p
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_file DESC, src_line DESC) = 1)
SELECT c.user_id, c.free_plays, c.paid_plays, last.last_level FROM
  (SELECT user_id, count(*) FILTER (WHERE level = 'free') AS free_plays,
          count(*) FILTER (WHERE level = 'paid') AS paid_plays FROM p GROUP BY user_id) c
JOIN last ON last.user_id = c.user_id
WHERE c.free_plays > 0 AND c.paid_plays > 0"""

SESSION_PLAYLISTS = f"""
WITH {_INT_PLAYS}
SELECT user_id, sessionId AS session_id, count(*) AS plays, {ms('min(ts)')} AS started,
       {ms('max(ts)')} AS ended, list(song ORDER BY itemInSession, src_file, src_line) AS songs
FROM p GROUP BY user_id, sessionId"""

USER_ENGAGEMENT = f"""
WITH {_INT_PLAYS}
SELECT user_id, count(*) AS plays, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CAST({ms('ts')} AS DATE)) AS active_days, {ms('min(ts)')} AS first_play,
       {ms('max(ts)')} AS last_play, count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM p GROUP BY user_id"""

LEVEL_CHANGES = f"""
SELECT user_id, {ms('ts')} AS changed_at, from_level, level AS to_level, src_file, src_line
FROM (SELECT user_id, ts, level, src_file, src_line,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) AS from_level
      FROM (SELECT {uid('userId')} AS user_id, * FROM play_log) r
      WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WHERE from_level <> level"""

SESSION_GAPS = f"""
WITH s AS (
  SELECT user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts
  FROM (SELECT {uid('userId')} AS user_id, * FROM play_log) r
  WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, sessionId),
l AS (
  SELECT *, lag(session_id) OVER w AS prev_id, lag(last_ts) OVER w AS prev_last
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY first_ts, session_id))
SELECT user_id, session_id, {ms('first_ts')} AS started, prev_id AS previous_session_id,
       CAST(first_ts - prev_last AS DOUBLE) / 1000 AS gap_seconds
FROM l WHERE prev_id IS NOT NULL"""
