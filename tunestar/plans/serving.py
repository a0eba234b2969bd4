"""Serving tables: one quoted CSV extract and three keyed lookup tables, one per question.

The CSV activity export is concatenated into an extract of eleven text columns (rows
that name an artist), then turned into tables keyed for one lookup each:

* ``by_session``      (sessionid, iteminsession) -> artist, song, length;
* ``by_user_session`` (userid, sessionid, iteminsession) -> artist, song, user names;
* ``by_song``         (song, userid) -> user names.

An insert on an existing key replaces the row, so the last row in arrival order wins per
key.  That pick is an aggregate combined before the shuffle, so a hot key is cheap.  Each
table is stored bucketed by its first key column and sorted by its full key, so a lookup
by that column reads one bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_float32, as_int
from tunestar.operators.merge import arrival, last_write_wins
from tunestar.session import output_root
from tunestar.sources import catalog, files, sinks, tables

KEYS = {
    "by_session": ["sessionid", "iteminsession"],
    "by_user_session": ["userid", "sessionid", "iteminsession"],
    "by_song": ["song", "userid"],
}


# Positions of the extract's columns in a raw CSV row, whatever its header says.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]


def project_positional(df: DataFrame, positions: list[int], names: list[str],
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns at ``positions`` of ``df``, renamed to ``names``, then the ``keep`` columns."""
    picked = [F.col(f"`{df.columns[i]}`").alias(n) for i, n in zip(positions, names)]
    return df.select(*picked, *keep)


def build_extract(events: DataFrame) -> DataFrame:
    """Rows whose artist is neither '' nor NULL, eleven text columns plus arrival order.

    Columns are taken by position from the raw CSV layout; the page is not looked at.
    """
    kept = events.where(F.col(f"`{events.columns[0]}`").isNotNull() & (F.col(f"`{events.columns[0]}`") != ""))
    return project_positional(kept, EXTRACT_POSITIONS, schemas.EXTRACT_COLUMNS, keep=("src_file", "src_line"))


def _typed(extract: DataFrame) -> DataFrame:
    return extract.select(
        as_int(F.col("sessionId")).alias("sessionid"), as_int(F.col("itemInSession")).alias("iteminsession"),
        as_int(F.col("userId")).alias("userid"), "artist", "song",
        as_float32(F.col("length").try_cast("double")).alias("length"),
        F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"), "src_file", "src_line")


def _keyed(extract: DataFrame, table: str, values: list[str], target: DataFrame | None) -> DataFrame:
    keys = KEYS[table]
    typed = _typed(extract)
    for k in keys:
        typed = typed.where(F.col(k).isNotNull())
    return last_write_wins(target, typed, keys, values, arrival())


def build_by_session(extract: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return _keyed(extract, "by_session", ["artist", "song", "length"], target)


def build_by_user_session(extract: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return _keyed(extract, "by_user_session", ["artist", "song", "firstname", "lastname"], target)


def build_by_song(extract: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return _keyed(extract, "by_song", ["firstname", "lastname"], target)


def song_at_session_item(by_session: DataFrame, session: int, item: int) -> DataFrame:
    """Artist, song and length heard at one position of one session: zero rows or one."""
    return (by_session.where((F.col("sessionid") == session) & (F.col("iteminsession") == item))
            .select("artist", "song", "length"))


def user_session_playlist(by_user_session: DataFrame, user: int, session: int) -> DataFrame:
    """One user's songs in one session, in item order."""
    return (by_user_session.where((F.col("userid") == user) & (F.col("sessionid") == session))
            .select("iteminsession", "artist", "song", "firstname", "lastname").orderBy("iteminsession"))


def song_listeners(by_song: DataFrame, song: str) -> DataFrame:
    """Every user who listened to one exact song title, in user id order."""
    return (by_song.where(F.col("song") == song).select("userid", "firstname", "lastname")
            .orderBy("userid"))


# ---------------------------------------------------------------------------------------
# Extract file and load


def write_extract_csv(extract: DataFrame, path: str) -> None:
    """The extract as quoted CSV with a header, rows in arrival order."""
    sinks.write_csv_quoted(extract, path, order=["src_file", "src_line"])


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = schemas.struct(*[(c, schemas.S) for c in schemas.EXTRACT_COLUMNS])
    return files.scan_csv(spark, path, schema, multiline=True)


BUILDERS = {"by_session": build_by_session, "by_user_session": build_by_user_session, "by_song": build_by_song}
SCHEMAS = {"by_session": schemas.BY_SESSION, "by_user_session": schemas.BY_USER_SESSION, "by_song": schemas.BY_SONG}


def load(spark: SparkSession, events: DataFrame, db: str, root: str, buckets: int | None = None) -> dict[str, int]:
    """Writes the extract CSV, then drops, recreates and loads the three lookup tables."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    extract = build_extract(events)
    write_extract_csv(extract, f"{root}/event_extract")
    extract_back = read_extract_csv(spark, f"{root}/event_extract")
    counts = {"event_extract": extract_back.count()}
    catalog.use_namespace(spark, db, f"{root}/_catalog")
    typed_extract = extract.select(*schemas.EXTRACT_COLUMNS, "src_file", "src_line")
    for t, build in BUILDERS.items():
        key = KEYS[t]
        catalog.reset_table(spark, db, t, SCHEMAS[t], f"{root}/{t}", buckets=(buckets, key[:1], key))
        rows = build(typed_extract).select(*SCHEMAS[t].fieldNames())
        sinks.insert_bucketed(rows, f"{db}.{t}", buckets, key[:1])
        counts[t] = spark.table(f"{db}.{t}").count()
    return counts


def load_from_files(spark: SparkSession, csv_root: str, db: str, root: str,
                    buckets: int | None = None) -> dict[str, int]:
    """The serving load straight from CSV event files in every folder under ``csv_root``."""
    fields = schemas.struct(*[(c, schemas.S) for c in schemas.EVENT_CSV_COLUMNS])
    return load(spark, files.scan_delivered_csv(spark, csv_root, fields), db, root, buckets=buckets)


# ---------------------------------------------------------------------------------------
# Jobs over an input folder


def serving_event_extract(spark: SparkSession, root: str) -> DataFrame:
    """All CSV event rows that name an artist, as eleven text columns plus arrival order."""
    return build_extract(tables.event_csv(spark, root))


def event_extract_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the extract as quoted CSV and returns the file read back."""
    out = out or output_root(spark, "event_extract_csv")
    write_extract_csv(build_extract(tables.event_csv(spark, root)), f"{out}/event_extract")
    return read_extract_csv(spark, f"{out}/event_extract")


def serving_by_session(spark: SparkSession, root: str) -> DataFrame:
    """(sessionid, iteminsession) -> artist, song, length; the last write per key wins."""
    return build_by_session(build_extract(tables.event_csv(spark, root)))


def serving_by_user_session(spark: SparkSession, root: str) -> DataFrame:
    """(userid, sessionid, iteminsession) -> artist, song, user names; the last write wins."""
    return build_by_user_session(build_extract(tables.event_csv(spark, root)))


def serving_by_song(spark: SparkSession, root: str) -> DataFrame:
    """(song, userid) -> the listener's names; repeat listens collapse, the last write wins."""
    return build_by_song(build_extract(tables.event_csv(spark, root)))


def serving_load(spark: SparkSession, root: str, out: str | None = None, db: str = "serving") -> DataFrame:
    """Extract plus three lookup tables; one row per table with its size."""
    out = out or output_root(spark, "serving_load")
    counts = load(spark, tables.event_csv(spark, root), db, out)
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table_name string, row_count bigint")


def song_at_session_item_query(spark: SparkSession, root: str, session: int = 338, item: int = 4) -> DataFrame:
    """Artist, song and length at one session position (default session 338, item 4)."""
    return song_at_session_item(serving_by_session(spark, root), session, item)


def user_session_playlist_query(spark: SparkSession, root: str, user: int = 10, session: int = 182) -> DataFrame:
    """One user's songs in one session in item order (default user 10, session 182)."""
    return user_session_playlist(serving_by_user_session(spark, root), user, session)


def song_listeners_query(spark: SparkSession, root: str, song: str = "Harbor Lights Again") -> DataFrame:
    """Every listener of one exact song title, in user id order."""
    return song_listeners(serving_by_song(spark, root), song)
