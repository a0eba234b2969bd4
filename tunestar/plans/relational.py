"""The relational star: dimensions merged into their targets, facts appended with dense ids.

Rules of this profile:

* a play is a log row whose page *starts with* ``NextSong``;
* songs and artists load from the first record of each song file, first arrival per key;
* users keep names and gender from their first row and take the level of their last play;
* time has one row per distinct millisecond, weekday Monday 0 ... Sunday 6;
* every play gives exactly one fact row with a dense id in arrival order, and song and
  artist ids come from the loaded dimensions (lowest song id on several matches, NULL on none).

A load checks NOT NULL columns and primary keys of the tables it is about to write and
writes nothing when any check fails.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_int, calendar_parts, ms_to_timestamp, weekday_index
from tunestar.operators.checks import ConstraintViolation, null_counts, repeated_keys
from tunestar.operators.joins import lookup_first, lookup_join
from tunestar.operators.merge import arrival, first_per_key, insert_ignore, upsert_first_last
from tunestar.operators.sequence import with_sequence_id
from tunestar.session import checkpointed, output_root
from tunestar.sources import catalog, files, tables

SONG_VALUES = [c for c in schemas.SONG_COLUMNS]


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.STAR[table])


def plays(log: DataFrame) -> DataFrame:
    """Song plays: rows whose page starts with 'NextSong' (case-sensitive prefix)."""
    return log.where(F.col("page").startswith("NextSong"))


def first_record_per_file(records: DataFrame) -> DataFrame:
    """Only the first record (smallest line) of each song file counts."""
    return first_per_key(records, ["src_file"], SONG_VALUES + ["src_line"], F.col("src_line"))


def build_songs(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Songs to append: first record per file, then first arrival per song_id not yet loaded."""
    batch = first_record_per_file(records).select(
        "song_id", "title", "artist_id", "year", "duration", "src_file", "src_line")
    return insert_ignore(target, batch, ["song_id"], arrival(), columns=schemas.SONGS.fieldNames())


def build_artists(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Artists to append: first record per file, then first arrival per artist_id not yet loaded."""
    batch = first_record_per_file(records).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        "src_file", "src_line")
    return insert_ignore(target, batch, ["artist_id"], arrival(), columns=schemas.ARTISTS.fieldNames())


def build_users(play_rows: DataFrame, target: DataFrame) -> DataFrame:
    """The whole users table after upserting the plays of integer users.

    Names and gender come from a user's first row (the target's, if the user is known);
    level from its last play, or stays as in the target.
    """
    batch = play_rows.select(
        as_int(F.col("userId")).alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "src_file", "src_line",
    ).where(F.col("user_id").isNotNull())
    tgt = target.withColumn("user_id", F.col("user_id").cast("int"))
    return upsert_first_last(tgt, batch, ["user_id"], ["first_name", "last_name", "gender"],
                             ["level"], arrival())


def time_rows(start_time: DataFrame) -> DataFrame:
    t = F.col("start_time")
    return start_time.select("start_time", *calendar_parts(t), weekday_index(t).alias("weekday"))


def build_time(play_rows: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Time rows to append: one per distinct millisecond play time not yet loaded."""
    new = (play_rows.where(F.col("ts").isNotNull())
           .select(ms_to_timestamp(F.col("ts")).alias("start_time")).distinct())
    if target is not None:
        new = new.join(target.select("start_time"), "start_time", "left_anti")
    return time_rows(new)


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, duration) -> (song_id, artist_id) over the loaded dimensions."""
    return songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "name"), "artist_id")


def match_plays(play_rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each play with the song and artist ids of its lowest matching song, NULL on a miss.

    The match is exact: title = song, name = artist and duration = length as doubles.
    """
    return lookup_first(play_rows, song_lookup(songs, artists), ["song", "artist", "length"],
                        ["title", "name", "duration"], ["song_id", "artist_id"], F.col("song_id"))


def first_match_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, duration) -> the lowest song_id and its artist_id: one row per key."""
    return first_per_key(song_lookup(songs, artists), ["title", "name", "duration"], ["song_id", "artist_id"],
                         F.col("song_id"))


def match_plays_with(play_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``match_plays`` against a lookup already reduced to one row per key."""
    return lookup_join(play_rows, lookup, ["song", "artist", "length"], ["title", "name", "duration"])


def play_columns(rows: DataFrame, *extra: str) -> DataFrame:
    """Plays under the fact table's names and types: ``extra`` columns, then all that need no lookup."""
    return rows.select(
        *extra, ms_to_timestamp(F.col("ts")).alias("start_time"), as_int(F.col("userId")).alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def fact_columns(matched: DataFrame) -> DataFrame:
    return play_columns(matched, "songplay_id", "song_id", "artist_id").select(*schemas.SONGPLAYS.fieldNames())


def build_songplays(play_rows: DataFrame, songs: DataFrame, artists: DataFrame,
                    start: int = 1) -> DataFrame:
    """Fact rows: one per play, ids start, start+1, ... in arrival order.

    The lookup never changes the row count, so plays are numbered first and the id pass
    reads only the plays, not the joined result.
    """
    numbered = with_sequence_id(play_rows, "songplay_id", start=start)
    return fact_columns(match_plays(numbered, songs, artists))


# ---------------------------------------------------------------------------------------
# Load into catalog tables


TABLES = ["songs", "artists", "users", "time", "songplays"]
# What a load has done: a row when a batch is about to write facts with ids from ``first_id``
# to ``last_id``, one when its merged users are stored in ``users_next``, and one when it is done.
JOURNAL = schemas.struct(("batch", schemas.S), ("step", schemas.S), ("first_id", schemas.L), ("last_id", schemas.L))


def seed_users(known_users: DataFrame) -> DataFrame:
    """The users table that a first load starts from."""
    return known_users.select(F.col("user_id").cast("int"), "first_name", "last_name", "gender", "level")


def reset(spark: SparkSession, db: str, root: str, known_users: DataFrame) -> None:
    """Drops and recreates the five tables and the journal; users starts as ``known_users``."""
    catalog.use_namespace(spark, db, f"{root}/_catalog")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`load_journal`")  # last to come back: a stopped reset starts anew
    for t in TABLES:
        catalog.reset_table(spark, db, t, schemas.STAR[t], f"{root}/{t}")
    catalog.reset_table(spark, db, "users_next", schemas.USERS, f"{root}/users_next")
    append(seed_users(known_users), f"{db}.users")
    catalog.reset_table(spark, db, "load_journal", JOURNAL, f"{root}/load_journal")


def append(rows: DataFrame, table: str, overwrite: bool = False) -> None:
    rows.write.insertInto(table, overwrite=overwrite)


def journal(spark: SparkSession, db: str, batch: str) -> dict[str, int]:
    """The steps that ``batch`` has done, each with the first fact id of the batch."""
    return {r["step"]: r["first_id"] for r in spark.table(f"{db}.load_journal").where(F.col("batch") == batch).collect()}


def next_id(spark: SparkSession, db: str) -> int:
    """The id after all stored facts and after those that a stopped batch may still write."""
    stored = spark.table(f"{db}.songplays").agg(F.max("songplay_id")).first()[0]
    reserved = spark.table(f"{db}.load_journal").agg(F.max("last_id")).first()[0]
    return max(stored or 0, reserved or 0) + 1


def violations(tables_after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, rows) for every NOT NULL column and primary key, violated or not.

    All checks of all tables form one plan, so they run as one job.
    """
    parts = []
    for t, df in tables_after.items():
        nn = null_counts(df, schemas.NOT_NULL["relational"][t], table_name=t).select(
            "table_name", F.concat(F.lit("null "), "column_name").alias("check"), F.col("violations").alias("rows"))
        keys = schemas.PRIMARY_KEYS[t]
        dup = repeated_keys(df, keys).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit("repeated " + "/".join(keys)).alias("check"), "rows")
        parts += [nn, dup]
    return reduce(DataFrame.unionByName, parts)


def check(tables_after: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, check, count) for every NOT NULL column and primary key that is violated."""
    return [tuple(r) for r in violations(tables_after).where("rows > 0").collect()]


def load(spark: SparkSession, records: DataFrame | None, log: DataFrame, known_users: DataFrame,
         db: str, root: str, clean: bool = False, batch: str | None = None) -> dict[str, int]:
    """Loads songs, then the log, into the five tables of ``db`` stored under ``root``.

    Without ``records`` only the log is loaded, against the songs and artists already stored.

    Dimensions are merged into their targets, facts appended with ids after the current
    maximum.  The rows to be written are materialised and checked before anything is
    written; a NOT NULL or primary-key violation raises ``ConstraintViolation`` and leaves
    every table as it was.  Returns the row count of each table after the load.

    A load that was stopped anywhere is completed by running it again with the same input and
    the same ``batch`` name: facts already stored are not added twice, and a batch that was done
    changes nothing.  Without a name every call loads its input as new.
    """
    fresh = clean or not all(catalog.table_exists(spark, db, t) for t in [*TABLES, "load_journal"])
    batch = batch or uuid.uuid4().hex
    steps = {} if fresh else journal(spark, db, batch)
    if "done" in steps:
        return {t: spark.table(f"{db}.{t}").count() for t in TABLES}
    if fresh:
        target = {t: empty(spark, t) for t in TABLES} | {"users": seed_users(known_users)}
    else:
        target = {t: spark.table(f"{db}.{t}") for t in TABLES}

    new_songs = empty(spark, "songs") if records is None else checkpointed(build_songs(records, target["songs"]))
    new_artists = empty(spark, "artists") if records is None else checkpointed(build_artists(records, target["artists"]))
    songs_all = target["songs"].unionByName(new_songs)
    artists_all = target["artists"].unionByName(new_artists)

    play_rows = plays(log)
    users_all = spark.table(f"{db}.users_next") if "users" in steps else checkpointed(build_users(play_rows, target["users"]))
    new_time = checkpointed(build_time(play_rows, target["time"]))
    first_id = steps.get("facts") or (1 if fresh else next_id(spark, db))
    new_facts = build_songplays(play_rows, songs_all, artists_all, start=first_id)
    if "facts" in steps:
        stored = target["songplays"].where(F.col("songplay_id") >= first_id).select("songplay_id")
        new_facts = new_facts.join(stored, "songplay_id", "left_anti")
    new_facts = checkpointed(new_facts)

    # Only rows about to be written can break a constraint: new dimension rows are
    # anti-joined against their targets and new fact ids start above the current maximum,
    # so no new key can collide with a stored one.  Users is rewritten whole and checked whole.
    written = {"songs": new_songs, "artists": new_artists, "users": users_all, "time": new_time,
               "songplays": new_facts}
    problems = check(written)
    if problems:
        raise ConstraintViolation(f"relational load refused, nothing written: {problems}")
    if fresh:  # only now, so a refused load leaves earlier tables alone
        reset(spark, db, root, known_users)

    last_id = new_facts.agg(F.max("songplay_id")).first()[0] or first_id - 1

    def note(step: str) -> None:
        if step not in steps:
            append(spark.createDataFrame([(batch, step, first_id, last_id)], JOURNAL), f"{db}.load_journal")

    append(new_songs, f"{db}.songs")
    append(new_artists, f"{db}.artists")
    append(new_time, f"{db}.time")
    note("facts")
    append(new_facts, f"{db}.songplays")
    # Users are replaced as a whole, so the new table is stored beside the old one first.
    if "users" not in steps:
        append(users_all, f"{db}.users_next", overwrite=True)
        note("users")
    append(spark.table(f"{db}.users_next"), f"{db}.users", overwrite=True)
    note("done")
    return {t: spark.table(f"{db}.{t}").count() for t in TABLES}


def load_from_files(spark: SparkSession, song_root: str, log_root: str, known_users: DataFrame,
                    db: str, root: str, clean: bool = False, batch: str | None = None) -> dict[str, int]:
    """The relational load straight from delivered JSON files: song records and log files.

    Arrival order is (file path, line in file), as for the tables.
    """
    records = files.scan_delivered_json(spark, song_root, schemas.struct(*schemas.SONG_FIELDS))
    log = files.scan_delivered_json(spark, log_root, schemas.struct(*schemas.EVENT_FIELDS))
    return load(spark, records, log, known_users, db=db, root=root, clean=clean, batch=batch)


def report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table_name string, row_count bigint")


# ---------------------------------------------------------------------------------------
# Jobs over an input folder


def _inputs(spark, root):
    return tables.song_catalog(spark, root), tables.play_log(spark, root), tables.known_users(spark, root)


def relational_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension of a first load: first record per file, first arrival per song_id."""
    return build_songs(tables.song_catalog(spark, root))


def relational_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension of a first load: first record per file, first arrival per artist_id."""
    return build_artists(tables.song_catalog(spark, root))


def relational_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension after upserting all plays into the known users."""
    return build_users(plays(tables.play_log(spark, root)), tables.known_users(spark, root))


def relational_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of a first load: one row per distinct millisecond play time."""
    return build_time(plays(tables.play_log(spark, root)))


def loaded_dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    records = tables.song_catalog(spark, root)
    return build_songs(records), build_artists(records)


def relational_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of a first load: one row per play, dense ids, dimension lookups."""
    songs, artists = loaded_dimensions(spark, root)
    return build_songplays(plays(tables.play_log(spark, root)), songs, artists)


def relational_load(spark: SparkSession, root: str, out: str | None = None, db: str = "relational") -> DataFrame:
    """Clean load of the whole input; one row per table with its size after the load."""
    out = out or output_root(spark, "relational_load")
    return report(spark, load(spark, *_inputs(spark, root), db=db, root=out, clean=True))


def split_by_file_date(log: DataFrame, last_day: str) -> tuple[DataFrame, DataFrame]:
    """Log rows of files dated up to ``last_day`` (yyyy-mm-dd), and the rest."""
    from tunestar.functions import utc_date_from_path
    # The date is read from every row's path, so each condition names it once.
    first = F.coalesce(utc_date_from_path(F.col("src_file")) <= F.lit(last_day).cast("date"), F.lit(False))
    return log.where(first), log.where(~first)


def relational_incremental_load(spark: SparkSession, root: str, out: str | None = None, db: str = "relational_incremental",
                                last_day: str = "2018-11-15", resume: bool = False) -> DataFrame:
    """Two batches by file date into the same tables; ends equal to one full load.

    Songs load once, with the first batch.

    With ``resume`` a stopped run goes on where it was; otherwise the tables start anew.
    """
    out = out or output_root(spark, "relational_incremental_load")
    records, log, known = _inputs(spark, root)
    one, two = split_by_file_date(log, last_day)
    load(spark, records, one, known, db=db, root=out, clean=not resume, batch=f"files up to {last_day}")
    return report(spark, load(spark, None, two, known, db=db, root=out, batch=f"files after {last_day}"))
