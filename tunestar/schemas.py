"""Declared schemas of the raw inputs and the star tables.

Raw inputs are read with these schemas instead of inference, so a misspelt or retyped
field fails loudly instead of turning silently into NULL.
"""

from pyspark.sql import types as T

S, I, L, D, F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
TS = T.TimestampNTZType()


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eighteen fields of one activity event, in the order the log delivers them.
EVENT_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
]
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# Where a row came from: the delivered file and the 1-based line in it.  Arrival order
# is (src_file, src_line) ascending.
ORIGIN_FIELDS = [("src_file", S), ("src_line", I)]

PLAY_LOG = struct(*EVENT_FIELDS, *ORIGIN_FIELDS)

# The CSV export: every field is text, no user agent.
EVENT_CSV_COLUMNS = [n for n in EVENT_COLUMNS if n != "userAgent"]
EVENT_CSV = struct(*[(n, S) for n in EVENT_CSV_COLUMNS], *ORIGIN_FIELDS)

SONG_FIELDS = [
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
]
SONG_COLUMNS = [n for n, _ in SONG_FIELDS]
SONG_CATALOG = struct(*SONG_FIELDS, *ORIGIN_FIELDS)

KNOWN_USERS = struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))

INPUTS = {
    "play_log": PLAY_LOG,
    "event_csv": EVENT_CSV,
    "song_catalog": SONG_CATALOG,
    "known_users": KNOWN_USERS,
}

# Star tables shared by the relational and warehouse profiles.
SONGPLAYS = struct(("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
                   ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
                   ("user_agent", S))
USERS = struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
              ("year", I), ("weekday", I))

STAR = {"songs": SONGS, "artists": ARTISTS, "users": USERS, "time": TIME, "songplays": SONGPLAYS}

PRIMARY_KEYS = {
    "songs": ["song_id"], "artists": ["artist_id"], "users": ["user_id"],
    "time": ["start_time"], "songplays": ["songplay_id"],
}

# Columns declared NOT NULL per profile and table.
NOT_NULL = {
    "relational": {
        "songplays": ["songplay_id", "start_time", "user_id", "level", "session_id", "location", "user_agent"],
        "users": ["user_id", "first_name", "last_name", "gender", "level"],
        "songs": ["song_id"],
        "artists": ["artist_id", "name", "location"],
        "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
    },
    "warehouse": {
        "songplays": ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                      "session_id", "location", "user_agent"],
        "users": ["user_id", "first_name", "last_name", "gender", "level"],
        "songs": ["song_id", "title", "artist_id", "year", "duration"],
        "artists": ["artist_id", "name"],
        "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
    },
}

STAGING_EVENTS = struct(
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
    ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S), ("page", S),
    ("registration", D), ("session_id", I), ("song", S), ("status", I), ("ts", L),
    ("user_agent", S), ("user_id", I), *ORIGIN_FIELDS,
)
STAGING_SONGS = SONG_CATALOG

# Keyed lookup tables of the serving profile.
BY_SESSION = struct(("sessionid", I), ("iteminsession", I), ("artist", S), ("song", S), ("length", F))
BY_USER_SESSION = struct(("userid", I), ("sessionid", I), ("iteminsession", I), ("artist", S),
                         ("song", S), ("firstname", S), ("lastname", S))
BY_SONG = struct(("song", S), ("userid", I), ("firstname", S), ("lastname", S))

# Columns of the event extract, in extract order (positions 0, 2-8, 12, 13 and 16 of the raw CSV).
EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]
