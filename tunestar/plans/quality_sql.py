"""DuckDB statements of what the data-quality reports return."""

from tunestar import schemas
from tunestar.plans.sql_parts import LAKE, RELATIONAL, WAREHOUSE, file_day, ms, uid, with_ctes

LATE_ARRIVAL_REPORT = f"""
SELECT src_file, count(*) AS records,
       count(*) FILTER (WHERE event_day < fday) AS late_records,
       CAST(coalesce(max(date_diff('day', event_day, fday)) FILTER (WHERE event_day < fday), 0) AS INTEGER)
         AS max_days_late
FROM (SELECT src_file, CAST({ms('ts')} AS DATE) AS event_day, {file_day('src_file')} AS fday FROM play_log)
GROUP BY src_file"""

_EVENT_KEY = ", ".join(schemas.EVENT_COLUMNS)

DUPLICATE_EVENTS_REPORT = f"""
SELECT src_file AS first_src_file, src_line AS first_src_line, copies, ts, userId, sessionId,
       itemInSession, page
FROM (SELECT *, count(*) OVER (PARTITION BY {_EVENT_KEY}) AS copies,
             row_number() OVER (PARTITION BY {_EVENT_KEY} ORDER BY src_file, src_line) AS rn
      FROM play_log)
WHERE copies > 1 AND rn = 1"""

SHARED_SESSIONS = """
SELECT sessionId AS session_id, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       count(*) AS records
FROM play_log WHERE sessionId IS NOT NULL GROUP BY sessionId
HAVING count(DISTINCT CASE WHEN userId <> '' THEN userId END) >= 2"""

ARTIST_LOCATION_CONFLICTS = """
SELECT artist_id, count(DISTINCT artist_location) AS locations, count(*) AS records
FROM song_catalog GROUP BY artist_id HAVING count(DISTINCT artist_location) >= 2"""

INPUT_FILE_MANIFEST = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, src_file, count(*) AS records, min(src_line) AS first_line, "
    f"max(src_line) AS last_line FROM {t} GROUP BY src_file"
    for t in ("play_log", "song_catalog", "event_csv"))

EVENT_QUARANTINE = f"""
SELECT src_file, src_line, reason FROM (
  SELECT src_file, src_line, CASE
    WHEN ts IS NULL THEN 'no_ts'
    WHEN sessionId IS NULL THEN 'no_session'
    WHEN page IS NULL THEN 'no_page'
    WHEN userId IS NULL OR NOT (userId = '' OR {uid('userId')} IS NOT NULL) THEN 'bad_user'
    WHEN page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL) THEN 'play_without_song'
    WHEN page = 'NextSong' AND userId = '' THEN 'play_without_user'
  END AS reason FROM play_log)
WHERE reason IS NOT NULL"""

_STAR_RELATIONS = {
    "relational": {"songplays": "rel_facts", "users": "rel_users", "songs": "rel_songs",
                   "artists": "rel_artists", "time": "rel_time"},
    "warehouse": {"songplays": "wh_facts", "users": "wh_users", "songs": "wh_songs",
                  "artists": "wh_artists", "time": "wh_time"},
}

STAR_NOT_NULL_CHECK = with_ctes(*RELATIONAL, *WAREHOUSE) + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS profile, '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {_STAR_RELATIONS[p][t]}"
    for p, tabs in schemas.NOT_NULL.items() for t, cols in tabs.items() for c in cols)

_KEYS = [("lake", "songs", "lake_songs", "song_id"), ("lake", "artists", "lake_artists", "artist_id"),
         ("lake", "users", "lake_users", "user_id"), ("warehouse", "songs", "wh_songs", "song_id"),
         ("warehouse", "artists", "wh_artists", "artist_id")]

STAR_KEY_CONFLICTS = with_ctes(*LAKE, *WAREHOUSE) + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS profile, '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS copies "
    f"FROM {rel} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for p, t, rel, k in _KEYS)

SONG_RECORD_CONFLICTS = """
SELECT song_id, count(DISTINCT (title, artist_id, year, duration)) AS variants, count(*) AS records
FROM song_catalog GROUP BY song_id HAVING count(DISTINCT (title, artist_id, year, duration)) >= 2"""
