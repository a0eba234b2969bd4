"""Small hand-built input rows for unit tests (made up for the tests)."""

from tunestar import schemas

LOG_DEFAULTS = {
    "artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
    "lastName": "Lee", "length": None, "level": "free", "location": "Town, ST", "method": "PUT",
    "page": "NextSong", "registration": 1.5e12, "sessionId": 1, "song": None, "status": 200,
    "ts": 1541107053796, "userAgent": '"Agent/1 (a, b)"', "userId": "1",
    "src_file": "log_data/2018/11/2018-11-01-events-000.json", "src_line": 1,
}

SONG_DEFAULTS = {
    "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
    "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Tune",
    "duration": 218.93179, "year": 0, "src_file": "song_data/A/A/A/TR1.json", "src_line": 1,
}

CSV_DEFAULTS = {c: "" for c in schemas.EVENT_CSV_COLUMNS}
CSV_DEFAULTS.update({"src_file": "event_data/2018-11-01-events-000.csv", "src_line": 1})


def _frame(spark, schema, defaults, rows):
    names = schema.fieldNames()
    data = []
    for r in rows:
        full = dict(defaults)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schema)


def log(spark, *rows):
    return _frame(spark, schemas.PLAY_LOG, LOG_DEFAULTS, rows)


def songs(spark, *rows):
    return _frame(spark, schemas.SONG_CATALOG, SONG_DEFAULTS, rows)


def csv_events(spark, *rows):
    return _frame(spark, schemas.EVENT_CSV, CSV_DEFAULTS, rows)


def known(spark, *rows):
    return spark.createDataFrame(rows, schemas.KNOWN_USERS)
