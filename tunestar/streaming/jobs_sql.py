"""DuckDB statements of the final results of the log streams.

Each stream, once all files are processed, must equal a batch computation over the
whole log; these statements give that batch result.
"""

from tunestar.plans.sql_parts import file_day, ms, relational

PLAY_INGEST_STREAM = relational(
    "SELECT src_file, src_line, start_time, user_id, level, song_id, artist_id, session_id, location, "
    "user_agent FROM rel_facts")

USER_DIMENSION_STREAM = relational("SELECT * FROM rel_users")

DAILY_PLAYS_STREAM = f"""
SELECT day, count(*) AS plays, count(*) FILTER (WHERE fday > day) AS late_plays
FROM (SELECT CAST({ms('ts')} AS DATE) AS day, {file_day('src_file')} AS fday
      FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL)
GROUP BY day ORDER BY day"""
