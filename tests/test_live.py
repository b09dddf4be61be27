"""Live counters: several landings with restarts equal one batch computation."""

import uuid

from pyspark.sql import functions as F

from playledger.functions.timefn import local_date
from playledger.plans import runs
from playledger.session import new_run_dir, shared_dir
from playledger.sources import landing
from playledger.sources.tables import read_table
from playledger.streaming import ingest as stream_ingest
from playledger.streaming import live
from tests.conftest import as_bag


def _land_and_run(spark, pages, start):
    root = f"{shared_dir(spark)}/live-{uuid.uuid4().hex[:8]}"
    batches = sorted(r[0] for r in pages.select("batch").distinct().collect())
    for i, b in enumerate(batches):
        # Each fetch run lands as its own file; the stream restarts from its checkpoint.
        pages.where(F.col("batch") == b).coalesce(1).write.parquet(f"{root}/landing/run={i}.parquet")
        stream = stream_ingest.landed_pages_stream(spark, f"{root}/landing", glob="*.parquet")
        start(stream, f"{root}/changes", f"{root}/work").awaitTermination()
    return f"{root}/changes"


def test_live_track_counts(spark, odd):
    pages = read_table(spark, odd, "play_pages")
    out = _land_and_run(spark, pages, live.live_track_counts)
    got = live.current_values(spark, out, ["artist", "track"], "artist string, track string, plays long").collect()
    want = (landing.normalized_plays(pages).select("artist", "track", "timestamp").distinct()
            .groupBy("artist", "track").count().collect())
    assert as_bag(got) == as_bag(want)


def test_live_daily_plays(spark, odd):
    pages = read_table(spark, odd, "play_pages")
    out = _land_and_run(spark, pages, live.live_daily_plays)
    got = live.current_values(spark, out, ["day"], "day date, scrobbles long").collect()
    items = landing.normalized_plays(pages).where(F.col("timestamp") > 0)
    want = (items.select("artist", "track", "timestamp").distinct()
            .groupBy(local_date(F.col("timestamp")).alias("day")).count().collect())
    assert as_bag(got) == as_bag(want)


def test_landed_table_of_several_files(spark, odd):
    folder = new_run_dir(spark, "several-files")
    pages = read_table(spark, odd, "play_pages")
    pages.repartition(3).write.parquet(f"{folder}/play_pages.parquet")
    items = landing.normalized_plays(pages).select("artist", "track", "timestamp").distinct()
    assert as_bag(runs.live_track_counts(spark, folder).collect()) == as_bag(items.groupBy("artist", "track").count().collect())
    days = items.where(F.col("timestamp") > 0).groupBy(local_date(F.col("timestamp")).alias("day")).count()
    assert as_bag(runs.live_daily_plays(spark, folder).collect()) == as_bag(days.collect())
