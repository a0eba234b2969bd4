"""Read the service's input tables (Parquet) with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tunestar import schemas


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name: ``play_log``, ``event_csv``, ``song_catalog`` or ``known_users``.

    The schema is declared, so only the columns a query uses are read (column pruning)
    and filters reach the Parquet scan.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def play_log(spark, root):
    return read_input(spark, root, "play_log")


def event_csv(spark, root):
    return read_input(spark, root, "event_csv")


def song_catalog(spark, root):
    return read_input(spark, root, "song_catalog")


def known_users(spark, root):
    return read_input(spark, root, "known_users")
