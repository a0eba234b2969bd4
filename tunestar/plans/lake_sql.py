"""DuckDB statements of what the lake builders and load return.

The fact table's ids are random UUIDs, so only its row count is stated here.
"""

from tunestar.plans.sql_parts import counts, lake, ms, uid

LAKE_SONGS = lake("SELECT * FROM lake_songs")
LAKE_ARTISTS = lake("SELECT * FROM lake_artists")
LAKE_USERS = lake("SELECT * FROM lake_users")
LAKE_TIME = lake("SELECT * FROM lake_time")
LAKE_LOAD_SIZES = lake(counts([
    ("songs", "lake_songs"), ("artists", "lake_artists"), ("users", "lake_users"), ("time", "lake_time"),
    ("song_plays", "lake_fact_rows")]))

# Fact rows without their random ids, for comparing everything else.
_FACT_BODY = """
SELECT p.ts AS start_time, {uid} AS user_id, p.level, c.song_id, c.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent, CAST(year({t}) AS INTEGER) AS year,
       CAST(month({t}) AS INTEGER) AS month
FROM play_log p LEFT JOIN {cands} c ON {cond}
WHERE p.page = 'NextSong'"""

LAKE_SONGPLAY_ROWS = lake(_FACT_BODY.format(
    uid=uid("p.userId"), t=ms("p.ts"), cands="lake_candidates",
    cond="p.song = c.title AND p.artist = c.name AND CAST(p.length AS FLOAT) = c.duration"))

LAKE_SONGPLAY_LITERAL_ROWS = lake(_FACT_BODY.format(
    uid=uid("p.userId"), t=ms("p.ts"),
    cands="(SELECT DISTINCT title, artist_id, duration, song_id FROM lake_songs)",
    cond="p.song = c.title AND p.artist = c.artist_id AND p.length = CAST(c.duration AS DOUBLE)"))
