"""The warehouse star: typed staging tables, then set-based insert-if-absent statements.

Rules of this profile:

* staging holds every raw row (events under snake_case names, songs as delivered) and is
  replaced on each run, so a rerun never doubles it;
* a play is an event whose page *equals* ``NextSong``; facts are plays inner-joined to
  every staged song record with equal title and artist name (duration is not compared),
  so unmatched plays vanish and repeated song records fan out;
* songs and artists insert distinct rows whose key is not yet in the target, so one key
  may get several differing rows;
* users insert, for each user not yet known, its newest row on any page; known users
  are never updated;
* time has one row per distinct whole second of any event, weekday Monday 0 ... Sunday 6.

Facts and songs are stored bucketed and sorted by ``song_id`` with the same bucket count,
so the fact-to-song join reads matching buckets without an exchange.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions import as_int, calendar_parts, ms_to_second, weekday_index
from tunestar.operators.checks import null_counts, repeated_keys
from tunestar.operators.joins import lookup_join
from tunestar.operators.merge import insert_new_distinct, latest_per_key
from tunestar.operators.sequence import with_sequence_id
from tunestar.session import checkpointed, output_root
from tunestar.sources import catalog, files, sinks, tables

EVENT_RENAMES = {
    "firstName": "first_name", "itemInSession": "item_in_session", "lastName": "last_name",
    "sessionId": "session_id", "userAgent": "user_agent",
}


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.STAR[table])


def staging_events_rows(log: DataFrame) -> DataFrame:
    """Raw events as typed staging rows; ``user_id`` is userId read strictly as an integer."""
    cols = []
    for f in schemas.STAGING_EVENTS.fieldNames():
        if f == "user_id":
            cols.append(as_int(F.col("userId")).alias("user_id"))
        else:
            raw = next((k for k, v in EVENT_RENAMES.items() if v == f), f)
            cols.append(F.col(raw).alias(f))
    return log.select(*cols)


def staging_songs_rows(records: DataFrame) -> DataFrame:
    return records.select(*schemas.STAGING_SONGS.fieldNames())


def build_songs(staging_songs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Songs to append: distinct song rows whose song_id is not in the target."""
    batch = staging_songs.select("song_id", "title", "artist_id", "year", "duration")
    return insert_new_distinct(target, batch, ["song_id"])


def build_artists(staging_songs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Artists to append: distinct artist rows whose artist_id is not in the target."""
    batch = staging_songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    return insert_new_distinct(target, batch, ["artist_id"])


def build_users(staging_events: DataFrame, target: DataFrame) -> DataFrame:
    """Users to append: per user not in the target, its newest row on any page.

    Newest is the largest ts, ties to the later arrival.  The pick is an aggregate, so the
    busiest user costs one partial row per task.
    """
    candidates = (staging_events.where(F.col("user_id").isNotNull())
                  .join(target.select(F.col("user_id").cast("int").alias("user_id")), "user_id", "left_anti"))
    return latest_per_key(candidates, ["user_id"], ["first_name", "last_name", "gender", "level"],
                          ["ts", "src_file", "src_line"])


def build_time(staging_events: DataFrame, target: DataFrame | None = None,
               literal: bool = False) -> DataFrame:
    """Time rows to append: one per distinct whole second of any event not yet loaded."""
    new = (staging_events.where(F.col("ts").isNotNull())
           .select(ms_to_second(F.col("ts")).alias("start_time")).distinct())
    if target is not None:
        new = new.join(target.select("start_time"), "start_time", "left_anti")
    return time_rows(new, literal=literal)


def time_rows(start_time: DataFrame, literal: bool = False) -> DataFrame:
    t = F.col("start_time")
    weekday = F.dayofmonth(t) if literal else weekday_index(t)
    return start_time.select("start_time", *calendar_parts(t), weekday.alias("weekday"))


def matched_plays(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Each play joined to every song record with equal title and artist name."""
    song_rows = staging_songs.select(
        "title", "artist_name", "song_id", "artist_id",
        F.col("src_file").alias("song_file"), F.col("src_line").alias("song_line"))
    return lookup_join(staging_events.where(F.col("page") == "NextSong"), song_rows,
                       ["song", "artist"], ["title", "artist_name"], how="inner")


def fact_columns(matched: DataFrame, *ids: str) -> DataFrame:
    return matched.select(*ids, ms_to_second(F.col("ts")).alias("start_time"), "user_id", "level", "song_id",
                          "artist_id", "session_id", "location", "user_agent")


def build_songplays(staging_events: DataFrame, staging_songs: DataFrame, start: int = 1) -> DataFrame:
    """Fact rows: ``matched_plays`` with ids that follow the play's arrival, then the song record's."""
    numbered = with_sequence_id(matched_plays(staging_events, staging_songs), "songplay_id",
                                tiebreak=["song_file", "song_line"], start=start)
    return fact_columns(numbered, "songplay_id")


# ---------------------------------------------------------------------------------------
# Load into catalog tables

TABLES = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]
SORT = {"songplays": ["song_id", "start_time"], "songs": ["song_id"], "users": ["user_id"],
        "artists": ["artist_id", "name"], "time": ["start_time"]}
BUCKETED = {"songplays", "songs"}
SIZE = "all_rows"


def reset(spark: SparkSession, db: str, root: str, known_users: DataFrame, buckets: int) -> None:
    """Drops and recreates the five star tables; users starts as ``known_users``."""
    catalog.use_namespace(spark, db, f"{root}/_catalog")
    for t in STAR_TABLES:
        spec = (buckets, ["song_id"], SORT[t]) if t in BUCKETED else None
        catalog.reset_table(spark, db, t, schemas.STAR[t], f"{root}/{t}", buckets=spec)
    seed = known_users.select(F.col("user_id").cast("int"), "first_name", "last_name", "gender", "level")
    seed.sortWithinPartitions("user_id").write.mode("append").insertInto(f"{db}.users")


def store(rows: DataFrame, db: str, table: str, overwrite: bool = False) -> None:
    """Inserts into a stored table in that table's own layout: bucketed, sorted or plain."""
    name = f"{db}.{table}"
    if table in BUCKETED:
        layout = rows.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
        sinks.insert_bucketed(rows, name, int(layout["data_type"]), ["song_id"], overwrite=overwrite)
    else:
        ordered = rows.sortWithinPartitions(*SORT[table]) if table in SORT else rows
        ordered.write.insertInto(name, overwrite=overwrite)


def constraint_report(tables_now: dict[str, DataFrame], first_new_fact: int = 1) -> DataFrame | None:
    """NULLs in NOT NULL columns and repeated keys; reported, never fatal, in this profile.
    The check ``SIZE`` holds the number of all rows of a table, counted in the same pass.

    NULL counts cover whole tables (a columnar scan, no shuffle).  Fact ids below
    ``first_new_fact`` were checked by earlier loads and new ids are all above them, so only
    the new ids are searched for repeats, which keeps the shuffle to this load's facts.
    """
    out = None
    for t, df in tables_now.items():
        sized = df.withColumn(SIZE, F.lit(None))  # NULL in every row, so its NULLs are the table's rows
        check = F.when(F.col("column_name") == SIZE, SIZE).otherwise(F.concat(F.lit("null "), "column_name"))
        nn = null_counts(sized, [*schemas.NOT_NULL["warehouse"][t], SIZE], table_name=t).select(
            "table_name", check.alias("check"), F.col("violations").alias("rows"))
        keys = schemas.PRIMARY_KEYS[t]
        keyed = df.where(F.col("songplay_id") >= first_new_fact) if t == "songplays" else df
        dup = repeated_keys(keyed, keys).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit("repeated " + "/".join(keys)).alias("check"), "rows")
        part = nn.unionByName(dup)
        out = part if out is None else out.unionByName(part)
    return out


def load(spark: SparkSession, records: DataFrame, log: DataFrame, known_users: DataFrame,
         db: str, root: str, clean: bool = False, buckets: int | None = None) -> dict[str, int]:
    """Replaces staging, then inserts facts, users, songs, artists and time (in that order).

    Returns the row count of every table after the load.  Constraint findings are kept in
    the ``constraint_report`` table of ``db`` and do not stop the load.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if clean or not all(catalog.table_exists(spark, db, t) for t in STAR_TABLES):
        reset(spark, db, root, known_users, buckets)
    catalog.use_namespace(spark, db, f"{root}/_catalog")
    (staging_events_rows(log).write.mode("overwrite").format("parquet")
     .option("path", f"{root}/staging_events").saveAsTable(f"{db}.staging_events"))
    (staging_songs_rows(records).write.mode("overwrite").format("parquet")
     .option("path", f"{root}/staging_songs").saveAsTable(f"{db}.staging_songs"))
    se, ss = spark.table(f"{db}.staging_events"), spark.table(f"{db}.staging_songs")

    top = spark.table(f"{db}.songplays").agg(F.max("songplay_id")).first()[0] or 0
    facts = build_songplays(se, ss, start=top + 1)
    store(facts, db, "songplays")
    for t, build in (("users", build_users), ("songs", build_songs), ("artists", build_artists)):
        rows = build(se if t == "users" else ss, spark.table(f"{db}.{t}"))
        store(rows, db, t)
    store(build_time(se, spark.table(f"{db}.time")), db, "time")

    # A few rows for each table: its size is returned, the findings are stored.
    found = constraint_report({t: spark.table(f"{db}.{t}") for t in STAR_TABLES}, first_new_fact=top + 1).collect()
    sizes = {r["table_name"]: r["rows"] for r in found if r["check"] == SIZE}
    findings = spark.createDataFrame([r for r in found if r["check"] != SIZE], "table_name string, check string, rows bigint")
    (findings.write.mode("overwrite").format("parquet").option("path", f"{root}/constraint_report")
     .saveAsTable(f"{db}.constraint_report"))
    return {t: sizes[t] if t in sizes else spark.table(f"{db}.{t}").count() for t in TABLES}


ERASED = ["staging_events", "songplays", "users"]


def erase(spark: SparkSession, db: str, user_ids: list[int]) -> dict[str, tuple[int, int]]:
    """Removes every row of the given users from the stored tables; rows without a user stay.

    A table that holds such rows is replaced by its other rows, in the same layout, so no file of
    it keeps an erased row; other tables are not written.  The rows that stay are stored in the
    checkpoint folder first: a stop in between loses nothing, and a rerun erases the rest.
    Returns (rows removed, rows left) of each table.
    """
    found = {}
    for t in ERASED:
        table = spark.table(f"{db}.{t}")
        gone = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
        removed, left = table.agg(F.count_if(gone), F.count_if(~gone)).first()
        if removed:
            store(checkpointed(table.where(~gone)), db, t, overwrite=True)
            spark.catalog.refreshTable(f"{db}.{t}")
        found[t] = (removed, left)
    return found


def load_from_files(spark: SparkSession, song_root: str, log_root: str, known_users: DataFrame,
                    db: str, root: str, clean: bool = False, buckets: int | None = None) -> dict[str, int]:
    """The warehouse load straight from delivered JSON files: song records and log files."""
    records = files.scan_delivered_json(spark, song_root, schemas.struct(*schemas.SONG_FIELDS))
    log = files.scan_delivered_json(spark, log_root, schemas.struct(*schemas.EVENT_FIELDS))
    return load(spark, records, log, known_users, db=db, root=root, clean=clean, buckets=buckets)


def report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table_name string, row_count bigint")


# ---------------------------------------------------------------------------------------
# Jobs over an input folder


def _staged(spark, root):
    return staging_events_rows(tables.play_log(spark, root)), staging_songs_rows(tables.song_catalog(spark, root))


def staging_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces the staging_events table with the typed log and returns its content."""
    out = out or output_root(spark, "staging_events")
    staging_events_rows(tables.play_log(spark, root)).write.mode("overwrite").parquet(f"{out}/staging_events")
    return spark.read.schema(schemas.STAGING_EVENTS).parquet(f"{out}/staging_events")


def staging_songs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces the staging_songs table with every raw song record and returns its content."""
    out = out or output_root(spark, "staging_songs")
    staging_songs_rows(tables.song_catalog(spark, root)).write.mode("overwrite").parquet(f"{out}/staging_songs")
    return spark.read.schema(schemas.STAGING_SONGS).parquet(f"{out}/staging_songs")


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension of a first load: distinct song rows (a key may repeat)."""
    return build_songs(staging_songs_rows(tables.song_catalog(spark, root)))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension of a first load: distinct artist rows (a key may repeat)."""
    return build_artists(staging_songs_rows(tables.song_catalog(spark, root)))


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Known users unchanged, plus the newest row of every new user."""
    known = tables.known_users(spark, root).select(
        F.col("user_id").cast("int").alias("user_id"), "first_name", "last_name", "gender", "level")
    se = staging_events_rows(tables.play_log(spark, root))
    return known.unionByName(build_users(se, known))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of a first load: one row per distinct whole second of any event."""
    return build_time(staging_events_rows(tables.play_log(spark, root)))


def warehouse_time_literal(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension with the legacy weekday column, which holds the day of month.

    Kept so that tables loaded under the old rule can be rebuilt and compared.
    """
    return build_time(staging_events_rows(tables.play_log(spark, root)), literal=True)


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of a first load: plays inner-joined to all staged song records."""
    se, ss = _staged(spark, root)
    return build_songplays(se, ss)


def plays_without_ids(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of a first load without songplay_id, which takes a second pass to number."""
    return fact_columns(matched_plays(*_staged(spark, root)))


def warehouse_load(spark: SparkSession, root: str, out: str | None = None, db: str = "warehouse") -> DataFrame:
    """Clean load; one row per table (staging included) with its size after the load."""
    out = out or output_root(spark, "warehouse_load")
    args = (tables.song_catalog(spark, root), tables.play_log(spark, root), tables.known_users(spark, root))
    return report(spark, load(spark, *args, db=db, root=out, clean=True))


def erase_users(spark: SparkSession, root: str, user_ids: tuple[int, ...] = (10, 49), out: str | None = None,
                db: str = "warehouse_erasure") -> DataFrame:
    """Loads the warehouse, then erases users on their request; rows removed and left by table."""
    warehouse_load(spark, root, out or output_root(spark, "erase_users"), db)
    return spark.createDataFrame([(t, *n) for t, n in erase(spark, db, list(user_ids)).items()],
                                 "table_name string, rows_removed bigint, rows_left bigint")


def warehouse_repeat_load(spark: SparkSession, root: str, out: str | None = None,
                          db: str = "warehouse_repeat") -> DataFrame:
    """The load run twice on the same input without clearing targets; sizes after the second."""
    out = out or output_root(spark, "warehouse_repeat_load")
    args = (tables.song_catalog(spark, root), tables.play_log(spark, root), tables.known_users(spark, root))
    load(spark, *args, db=db, root=out, clean=True)
    return report(spark, load(spark, *args, db=db, root=out))
