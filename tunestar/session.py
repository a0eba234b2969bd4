"""Session settings the jobs read: where tables and checkpoints live.

Jobs never pick a machine-local folder on their own.  Intermediate results that cut
lineage go under the session's ``spark.checkpoint.dir``; tables written by loads go under
the session's warehouse directory unless the caller names an output root.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Default folder for the tables a job writes: one subfolder per job under the warehouse."""
    return f"{warehouse_root(spark)}/tunestar/{job}"


def fresh_folder(base: str, prefix: str) -> str:
    """A new, never used folder name under ``base`` (created by the first write into it)."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used before overwriting a table a result was read from, and before constraint checks
    that must see exactly the rows about to be written.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("spark.checkpoint.dir is not set; loads need a shared checkpoint folder")
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Runs one write under a setting that writers take from the session only; then the session is
    as before."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# Suggested settings for a large cluster.  The library leaves the session it is given as it
# was; a deployment applies these (or its own) when it builds the session.
CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions,
    # switch to broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start shuffles wide and let adaptive execution coalesce them: about one partition per
    # 256 MB of the largest shuffle (fact rows after column pruning), not of the raw input.
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keep bucketed scans for plain key filters, so a serving lookup by the first key column
    # reads one bucket (Spark otherwise turns bucketing off when no join or aggregate uses it).
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Broadcast only small sides; the threshold is the size check.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def apply_cluster_settings(builder):
    """A ``SparkSession.Builder`` with ``CLUSTER_SETTINGS`` applied."""
    for k, v in CLUSTER_SETTINGS.items():
        builder = builder.config(k, v)
    return builder
