"""DuckDB statements of what the relational builders and loads return."""

from tunestar.plans.sql_parts import counts, relational

RELATIONAL_SONGS = relational("SELECT * FROM rel_songs")
RELATIONAL_ARTISTS = relational("SELECT * FROM rel_artists")
RELATIONAL_USERS = relational("SELECT * FROM rel_users")
RELATIONAL_TIME = relational("SELECT * FROM rel_time")
RELATIONAL_SONGPLAYS = relational(
    "SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent "
    "FROM rel_facts")
RELATIONAL_LOAD_SIZES = relational(counts([
    ("songs", "rel_songs"), ("artists", "rel_artists"), ("users", "rel_users"), ("time", "rel_time"),
    ("songplays", "rel_facts")]))
