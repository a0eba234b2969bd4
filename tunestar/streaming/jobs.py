"""Stream jobs over an input folder: the log is delivered in two waves by file date and
each stream is started, stopped after the first wave and restarted from its checkpoint
for the second, as a service that keeps running across deliveries would be."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans import relational as rel
from tunestar.session import checkpoint_root, checkpointed, fresh_folder, output_root
from tunestar.sources import tables
from tunestar.streaming import log_stream as ls

FIRST_WAVE_LAST_DAY = "2018-11-15"
# Log files per micro-batch.
FILES_PER_TRIGGER = 16


def _waves(spark, root):
    return rel.split_by_file_date(tables.play_log(spark, root), FIRST_WAVE_LAST_DAY)


def _run_folders(spark, job):
    run = fresh_folder(output_root(spark, job), "run")
    chk = fresh_folder(f"{checkpoint_root(spark)}/{job}", "stream")
    return run, chk


def play_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every play with its catalogue lookup, appended exactly once across a restart."""
    run, chk = _run_folders(spark, "play_ingest_stream")
    lookup = checkpointed(rel.first_match_lookup(*rel.loaded_dimensions(spark, root)))
    for i, wave in enumerate(_waves(spark, root), start=1):
        ls.deliver(wave, f"{run}/landing", f"wave-{i}")
        ls.ingest_plays(spark, f"{run}/landing", lookup, f"{run}/song_plays", chk, FILES_PER_TRIGGER)
    return spark.read.parquet(f"{run}/song_plays").select(*ls.FACT_COLUMNS)


def user_dimension_stream(spark: SparkSession, root: str) -> DataFrame:
    """The users dimension upserted per micro-batch, across a restart."""
    run, chk = _run_folders(spark, "user_dimension_stream")
    known = tables.known_users(spark, root)
    for i, wave in enumerate(_waves(spark, root), start=1):
        ls.deliver(wave, f"{run}/landing", f"wave-{i}")
        ls.stream_users(spark, f"{run}/landing", known, f"{run}/users", chk, FILES_PER_TRIGGER)
    return ls.users_table(spark, f"{run}/users")


def daily_plays_stream(spark: SparkSession, root: str) -> DataFrame:
    """Plays per event day, late deliveries folded in, across a restart."""
    run, chk = _run_folders(spark, "daily_plays_stream")
    for i, wave in enumerate(_waves(spark, root), start=1):
        ls.deliver(wave, f"{run}/landing", f"wave-{i}")
        ls.stream_daily_plays(spark, f"{run}/landing", f"{run}/daily", chk, FILES_PER_TRIGGER)
    return ls.daily_totals(spark, f"{run}/daily").orderBy(F.col("day"))
