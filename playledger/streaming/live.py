"""Live counters over landed pages, kept current as pages land.

Both counters de-duplicate plays in streaming state (no watermark, so late
backfill pages still count) and aggregate per key in update mode. Each
micro-batch's changed rows are written to a change folder for that batch
(overwritten on replay), and the current value of a key is its row from the
latest batch. State lives in the checkpoint, so a restart neither loses nor
double counts plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefn import local_date
from playledger.plans.warehouse import committed
from playledger.sources import landing


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark) -> None:
    """Keep the dedup state in RocksDB unless the session chose a provider.

    Without a watermark the state holds every distinct play ever seen, which
    outgrows executor heaps; RocksDB keeps it on local disk with the
    checkpoint as the durable copy.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def _changes_sink(counts: DataFrame, out_dir: str, work_dir: str, available_now: bool):
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch carries the same rows; a committed copy stays.
        path = f"{out_dir}/batch_id={batch_id}"
        if not committed(batch.sparkSession, path):
            batch.write.mode("overwrite").parquet(path)

    _use_disk_backed_state(counts.sparkSession)
    writer = (
        counts.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_track_counts(pages: DataFrame, out_dir: str, work_dir: str, available_now: bool = True):
    """Distinct play times per (artist, track) of the landed items."""
    items = landing.normalized_plays(pages).select("artist", "track", "timestamp")
    counts = items.dropDuplicates(["artist", "track", "timestamp"]).groupBy("artist", "track").agg(
        F.count(F.lit(1)).alias("plays"))
    return _changes_sink(counts, out_dir, work_dir, available_now)


def live_daily_plays(pages: DataFrame, out_dir: str, work_dir: str, available_now: bool = True):
    """Distinct plays (artist, track, time) per local day, time 0 excluded."""
    items = landing.normalized_plays(pages).where(F.col("timestamp") > 0).select("artist", "track", "timestamp")
    counts = (
        items.dropDuplicates(["artist", "track", "timestamp"])
        .groupBy(local_date(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("scrobbles"))
    )
    return _changes_sink(counts, out_dir, work_dir, available_now)


def current_values(spark, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The latest value of every key across the change folders."""
    changes = spark.read.schema(schema + ", batch_id long").parquet(out_dir)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in cols if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
