"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings. Time arithmetic is done on epoch seconds and
# TIMESTAMP_NTZ, so results do not depend on the zone, but timestamps that
# readers display are pinned to UTC as the stored epoch seconds are UTC.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Plays shuffle at a few bytes each, but a table that aggregates them takes some 20 times as much. At Spark's default of
# 64 MB a task would need over 1 GB for it, so tasks get less to read.
_READ_PER_TASK = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16MB")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library expects; returns ``spark``.

    How much of a shuffle one task reads is set only where the session has no size of its own.
    """
    key, size = _READ_PER_TASK
    if key not in spark.conf.getAll:
        spark.conf.set(key, size)
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    one set with ``SparkContext.setCheckpointDir``). When neither is set, a local
    session gets a fresh folder; on a cluster, whose machines don't share theirs, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="playledger-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared folder that no earlier run has used."""
    import uuid

    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Rows that several steps need, written under the shared folder and read back."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
