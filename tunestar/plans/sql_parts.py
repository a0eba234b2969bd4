"""Shared pieces of the DuckDB statements that state what the queries return.

The statements run over the input tables registered as views under their own names
(``play_log``, ``song_catalog``, ``event_csv``, ``known_users``).  They are written for
DuckDB, a single-node engine, and serve as an independent statement of each result.
"""


def uid(x: str) -> str:
    """Decimal integer text as INT, NULL otherwise."""
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def ms(ts: str) -> str:
    """Epoch milliseconds as a UTC wall-clock timestamp, milliseconds kept."""
    return f"make_timestamp(({ts}) * 1000)"


def sec(ts: str) -> str:
    """Epoch milliseconds as a UTC wall-clock timestamp truncated to the second."""
    return f"make_timestamp((({ts}) // 1000) * 1000000)"


def parts(t: str, weekday: str | None = None) -> str:
    """hour, day, ISO week, month, calendar year and a weekday column of timestamp ``t``."""
    wd = weekday or f"CAST(isodow({t}) - 1 AS INTEGER)"
    return (f"CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
            f"CAST(weekofyear({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
            f"CAST(year({t}) AS INTEGER) AS year, {wd} AS weekday")


def file_day(path: str) -> str:
    return f"CAST(NULLIF(regexp_extract({path}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Relational star ----------------------------------------------------------------------

REL_FIRST_RECORDS = """rel_first AS (
  SELECT * FROM song_catalog
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1)"""

REL_SONGS = """rel_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM rel_first
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1)"""

REL_ARTISTS = """rel_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM rel_first
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1)"""

REL_PLAYS = "rel_plays AS (SELECT * FROM play_log WHERE starts_with(page, 'NextSong'))"

REL_LOOKUP = """rel_lookup AS (
  SELECT l.title, l.name, l.duration, l.song_id, s.artist_id
  FROM (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
        FROM rel_songs s JOIN rel_artists a ON s.artist_id = a.artist_id
        GROUP BY s.title, a.name, s.duration) l
  JOIN rel_songs s ON s.song_id = l.song_id)"""

REL_MATCHED = """rel_matched AS (
  SELECT p.*, l.song_id, l.artist_id FROM rel_plays p
  LEFT JOIN rel_lookup l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration)"""

REL_FACTS = f"""rel_facts AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) AS BIGINT) AS songplay_id,
         {ms('ts')} AS start_time, {uid('userId')} AS user_id, level, song_id, artist_id,
         sessionId AS session_id, location, userAgent AS user_agent, src_file, src_line
  FROM rel_matched)"""

REL_USERS = f"""rel_pu AS (
  SELECT {uid('userId')} AS user_id, firstName, lastName, gender, level, src_file, src_line
  FROM rel_plays WHERE {uid('userId')} IS NOT NULL),
rel_first_u AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender FROM rel_pu
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file, src_line) = 1),
rel_last_u AS (
  SELECT user_id, level FROM rel_pu
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, src_line DESC) = 1),
rel_users AS (
  SELECT CAST(k.user_id AS INTEGER) AS user_id, k.first_name, k.last_name, k.gender,
         CASE WHEN l.user_id IS NULL THEN k.level ELSE l.level END AS level
  FROM known_users k LEFT JOIN rel_last_u l ON l.user_id = k.user_id
  UNION ALL
  SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level
  FROM rel_first_u f JOIN rel_last_u l ON l.user_id = f.user_id
  WHERE NOT EXISTS (SELECT 1 FROM known_users k WHERE k.user_id = f.user_id))"""

REL_TIME = f"""rel_time AS (
  SELECT t AS start_time, {parts('t')}
  FROM (SELECT DISTINCT {ms('ts')} AS t FROM rel_plays WHERE ts IS NOT NULL))"""

RELATIONAL = [REL_FIRST_RECORDS, REL_SONGS, REL_ARTISTS, REL_PLAYS, REL_LOOKUP, REL_MATCHED,
              REL_FACTS, REL_USERS, REL_TIME]

# Warehouse star ------------------------------------------------------------------------

WH_FACTS = f"""wh_facts AS (
  SELECT CAST(row_number() OVER (ORDER BY p.src_file, p.src_line, s.src_file, s.src_line) AS BIGINT)
           AS songplay_id,
         {sec('p.ts')} AS start_time, {uid('p.userId')} AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM play_log p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong')"""

WH_SONGS = """wh_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)"""

WH_ARTISTS = """wh_artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog)"""

WH_USERS = f"""wh_users AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM known_users
  UNION ALL
  SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM (SELECT {uid('userId')} AS uid, * FROM play_log) c
  WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_users k WHERE k.user_id = c.uid)
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, src_file DESC, src_line DESC) = 1)"""

WH_TIME = f"""wh_time AS (
  SELECT t AS start_time, {parts('t')}
  FROM (SELECT DISTINCT {sec('ts')} AS t FROM play_log WHERE ts IS NOT NULL))"""

WAREHOUSE = [WH_FACTS, WH_SONGS, WH_ARTISTS, WH_USERS, WH_TIME]

# Lake star -----------------------------------------------------------------------------

LAKE_SONGS = """lake_songs AS (
  SELECT song_id, title, artist_id, year, CAST(duration AS FLOAT) AS duration FROM song_catalog)"""

LAKE_ARTISTS = """lake_artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         CAST(artist_latitude AS FLOAT) AS latitude, CAST(artist_longitude AS FLOAT) AS longitude
  FROM song_catalog)"""

LAKE_USERS = f"""lake_users AS (
  SELECT DISTINCT {uid('userId')} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM play_log WHERE page = 'NextSong')"""

LAKE_TIME = f"""lake_time AS (
  SELECT ts AS start_time, {parts(ms('ts'), weekday="strftime(" + ms('ts') + ", '%a')")}
  FROM (SELECT DISTINCT ts FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL))"""

LAKE_FACT_ROWS = """lake_candidates AS (
  SELECT DISTINCT s.title, a.name, s.duration, s.song_id, s.artist_id
  FROM lake_songs s JOIN lake_artists a ON s.artist_id = a.artist_id),
lake_fact_rows AS (
  SELECT p.src_file, p.src_line, c.song_id, c.artist_id FROM play_log p
  LEFT JOIN lake_candidates c
    ON p.song = c.title AND p.artist = c.name AND CAST(p.length AS FLOAT) = c.duration
  WHERE p.page = 'NextSong')"""

LAKE = [LAKE_SONGS, LAKE_ARTISTS, LAKE_USERS, LAKE_TIME, LAKE_FACT_ROWS]

# Serving tables ------------------------------------------------------------------------

SERVING = [
    """extract AS (
  SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
         userId, src_file, src_line
  FROM event_csv WHERE artist IS NOT NULL AND artist <> '')""",
    f"""typed AS (
  SELECT {uid('sessionId')} AS sessionid, {uid('itemInSession')} AS iteminsession, {uid('userId')} AS userid,
         artist, song, CAST(TRY_CAST(length AS DOUBLE) AS FLOAT) AS length,
         firstName AS firstname, lastName AS lastname, src_file, src_line
  FROM extract)""",
    """by_session AS (
  SELECT sessionid, iteminsession, artist, song, length FROM typed
  WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionid, iteminsession ORDER BY src_file DESC, src_line DESC) = 1)""",
    """by_user_session AS (
  SELECT userid, sessionid, iteminsession, artist, song, firstname, lastname FROM typed
  WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND iteminsession IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid, sessionid, iteminsession
                             ORDER BY src_file DESC, src_line DESC) = 1)""",
    """by_song AS (
  SELECT song, userid, firstname, lastname FROM typed WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song, userid ORDER BY src_file DESC, src_line DESC) = 1)""",
]


def relational(body: str) -> str:
    return with_ctes(*RELATIONAL) + body


def warehouse(body: str) -> str:
    return with_ctes(*WAREHOUSE) + body


def lake(body: str) -> str:
    return with_ctes(*LAKE) + body


def serving(body: str) -> str:
    return with_ctes(*SERVING) + body


def counts(pairs: list[tuple[str, str]]) -> str:
    """One (table_name, row_count) row per (name, relation) pair."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {rel}" for name, rel in pairs)
