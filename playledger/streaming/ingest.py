"""Continuous ingest: newly landed pages flow into the warehouse.

The landing folder is read as a file stream. Each micro-batch runs the same
load as the batch ingest (``plans.loads.load_items``) without a time bound,
so late pages with old plays still load; no watermark is set, as one would
drop exactly those backfills. The stream checkpoint records which files were
processed; the per-batch staging folders make a replayed micro-batch append
only what its first attempt did not, and count it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.plans.loads import load_items, parse_landed, run_key
from playledger.plans.warehouse import Warehouse, committed
from playledger.schemas import PLAY_PAGES, SCROBBLES

STREAM_LOG = "stream_log"


def landed_pages_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page rows as a stream, with the declared page schema."""
    reader = spark.readStream.schema(PLAY_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of ``<folder>/play_pages.parquet`` as a stream, whether it is one file or a folder of files."""
    # A plain path must lead to a folder, a pattern may lead to either.
    return landed_pages_stream(spark, f"{folder.rstrip('/')}/{{play_pages.parquet}}")


def ingest_stream(wh: Warehouse, pages: DataFrame, info: DataFrame, work_dir: str,
                  available_now: bool = True, after_batch: Callable[[int, DataFrame], None] | None = None):
    """Start the continuous load; returns the StreamingQuery.

    ``work_dir`` holds the checkpoint and the per-batch staging folders and
    must stay the same across restarts. Per micro-batch: quarantine, then
    artists, tracks and plays, then one log row of appended counts. ``after_batch`` gets each
    batch's number and the plays that it added, and gets the same again if the batch is replayed.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_dir = f"{work_dir}/batches/batch={batch_id}"
        items, rejected = parse_landed(wh, batch, run_dir)
        counts = load_items(wh, items, info, run_dir, staged=True)
        if after_batch:
            after_batch(batch_id, wh.spark.read.schema(SCROBBLES).parquet(f"{run_dir}/new_plays"))
        row = (batch_id, counts["artists_added"], counts["tracks_added"], counts["plays_added"],
               counts["plays_attempted"], rejected)
        log = wh.spark.createDataFrame([row], "batch_id long, artists_added long, tracks_added long, "
                                              "plays_added long, plays_attempted long, items_rejected long")
        path = f"{wh.root}/{STREAM_LOG}/stream={run_key(work_dir)}/batch_id={batch_id}"
        if not committed(wh.spark, path):
            log.write.mode("overwrite").parquet(path)

    writer = pages.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_totals(wh: Warehouse) -> DataFrame:
    """Rows appended to each table by all streams into the warehouse, from their per-batch logs."""
    spark = wh.spark
    schema = "artists_added long, tracks_added long, plays_added long"
    path = f"{wh.root}/{STREAM_LOG}"
    if not wh.exists(path):
        return spark.createDataFrame([(0, 0, 0)], schema)
    log = spark.read.schema("batch_id long, artists_added long, tracks_added long, plays_added long").parquet(path)
    return log.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                     for c in ("artists_added", "tracks_added", "plays_added")])
