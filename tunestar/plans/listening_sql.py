"""DuckDB statements of what the listening reports return."""

from tunestar import schemas
from tunestar.plans.sql_parts import relational, uid

SONG_LISTENING_TIME = f"""
WITH once AS (
  SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''
  QUALIFY row_number() OVER (PARTITION BY {', '.join(schemas.EVENT_COLUMNS)} ORDER BY src_file, src_line) = 1),
timed AS (
  SELECT *, (lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, src_file, src_line) - ts) / 1000.0 AS gap
  FROM once)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE gap < length) AS cut_short,
       CAST(sum(CAST(CASE WHEN gap < length THEN gap ELSE length END AS DECIMAL(20, 6))) AS DOUBLE) AS seconds
FROM timed WHERE song IS NOT NULL AND length IS NOT NULL GROUP BY song, artist"""

COMPLETE_SONGPLAYS = relational("""
, numbered AS (
  SELECT row_number() OVER (ORDER BY src_file, src_line) AS songplay_id, song, artist, length, song_id, artist_id FROM rel_matched),
firsts AS (
  SELECT *, min(songplay_id) OVER (PARTITION BY song, artist) AS first_play,
         min(songplay_id) OVER (PARTITION BY artist) AS first_heard FROM numbered),
nearest AS (
  SELECT f.songplay_id, s.song_id, s.artist_id FROM numbered f
  JOIN rel_songs s ON s.title = f.song JOIN rel_artists a ON a.artist_id = s.artist_id AND a.name = f.artist
  QUALIFY row_number() OVER (PARTITION BY f.songplay_id ORDER BY abs(s.duration - f.length) NULLS LAST, s.song_id) = 1),
names AS (SELECT name, min(artist_id) AS artist_id FROM rel_artists GROUP BY name)
SELECT f.songplay_id,
       CASE WHEN f.song IS NULL OR f.artist IS NULL THEN NULL
            ELSE coalesce(f.song_id, n.song_id, 'NEW' || first_play) END AS song_id,
       CASE WHEN f.song IS NULL OR f.artist IS NULL THEN NULL WHEN f.song_id IS NOT NULL THEN f.artist_id
            WHEN n.song_id IS NOT NULL THEN n.artist_id ELSE coalesce(k.artist_id, 'NEW' || first_heard) END AS artist_id,
       CASE WHEN f.song IS NULL OR f.artist IS NULL THEN 'none' WHEN f.song_id IS NOT NULL THEN 'exact'
            WHEN n.song_id IS NOT NULL THEN 'title' ELSE 'log' END AS match
FROM firsts f LEFT JOIN nearest n USING (songplay_id) LEFT JOIN names k ON k.name = f.artist""")

LISTENING_CUBE = f"""
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END, CASE WHEN grouping(artist) = 0 THEN 'artist' END) AS grouped_by,
       day, level, location, artist, count(*) AS plays, count(DISTINCT {uid('userId')}) AS listeners
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, location, artist, userId FROM play_log WHERE page = 'NextSong')
GROUP BY CUBE (day, level, location, artist)"""
