"""DuckDB statements of what the serving extract, lookup tables and lookups return."""

from tunestar.plans.sql_parts import counts, serving

SERVING_EVENT_EXTRACT = serving("SELECT * FROM extract")
EVENT_EXTRACT_CSV = serving(
    "SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, "
    "userId FROM extract")
SERVING_BY_SESSION = serving("SELECT * FROM by_session")
SERVING_BY_USER_SESSION = serving("SELECT * FROM by_user_session")
SERVING_BY_SONG = serving("SELECT * FROM by_song")
SONG_AT_SESSION_ITEM = serving(
    "SELECT artist, song, length FROM by_session WHERE sessionid = 338 AND iteminsession = 4")
USER_SESSION_PLAYLIST = serving(
    "SELECT iteminsession, artist, song, firstname, lastname FROM by_user_session "
    "WHERE userid = 10 AND sessionid = 182 ORDER BY iteminsession")
SONG_LISTENERS = serving(
    "SELECT userid, firstname, lastname FROM by_song WHERE song = 'Harbor Lights Again' ORDER BY userid")
SERVING_LOAD_SIZES = serving(counts([
    ("event_extract", "extract"), ("by_session", "by_session"), ("by_user_session", "by_user_session"),
    ("by_song", "by_song")]))
