"""Figures kept by a stream equal a full recount, however the pages are split and wherever it stops."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playledger.operators import models
from playledger.operators.plays import local_plays
from playledger.plans import loads, runs
from playledger.session import shared_dir
from playledger.sources.tables import read_table
from playledger.streaming.ingest import landed_pages_stream, stream_totals
from playledger.streaming.statistics import TRAILING, LiveTrackModels
from tests.conftest import as_bag

AS_OF = dt.datetime(2027, 1, 1)


def land_and_load(spark, folder, start, stop_first_at=None):
    """Land three groups of pages in no order of time, and start the stream anew after each."""
    pages = read_table(spark, folder, "play_pages")
    landing = f"{shared_dir(spark)}/landing-{uuid.uuid4().hex[:8]}"
    info = read_table(spark, folder, "track_info")
    numbered = [(*r, i % 3) for i, r in enumerate(pages.select("batch", "page").distinct().orderBy("batch", "page").collect())]
    groups = spark.createDataFrame(numbered, "batch long, page int, part int")
    for k in (2, 1, 0):
        part = pages.join(groups.where(F.col("part") == k).drop("part"), ["batch", "page"], "left_semi")
        part.unionByName(part.limit(2)).coalesce(1).write.parquet(f"{landing}/part={k}.parquet")
        live = start(k)
        stream = landed_pages_stream(spark, landing, glob="*.parquet")
        if k == stop_first_at:
            real = live._add

            def fail(batch_id, new_plays, real=real):
                real(batch_id, new_plays)
                raise RuntimeError("stopped between the figures and the log")

            live._add = fail
            with pytest.raises(StreamingQueryException):
                live.start(stream, info).awaitTermination()
            live = start(k)
            stream = landed_pages_stream(spark, landing, glob="*.parquet")
        live.start(stream, info).awaitTermination()
    assert stream_totals(live.wh).first().plays_added > 0
    return live


def recounted(wh, as_of):
    plays, tracks, artists = local_plays(wh.read("scrobbles")), wh.read("tracks"), wh.read("artists")
    details = models.track_details(plays, tracks, artists, as_of)
    ranks = models.period_ranks(models.period_counts(plays, tracks, as_of))
    return details.join(ranks, "id", "left").select(
        "artist", F.col("name").alias("track"), "scrobbles", "first_scrobble", "last_scrobble", *TRAILING, "rank_4w", "rank_6m")


@pytest.mark.parametrize("stop_first_at", [None, 1])
def test_track_figures_equal_a_recount(spark, sf0001, stop_first_at):
    wh, run = runs.open_warehouse(spark, sf0001, "live-models")
    # Earlier starts use another reference time; the last one moves the periods on, then back.
    moments = {2: dt.datetime(2026, 11, 3, 7, 30), 1: dt.datetime(2027, 3, 1), 0: AS_OF}
    live = land_and_load(spark, sf0001, lambda k: LiveTrackModels(wh, f"{run}/stream", moments[k]), stop_first_at)
    assert as_bag(live.read().collect()) == as_bag(recounted(wh, AS_OF).collect())
    for later in (dt.datetime(2026, 6, 30, 1), dt.datetime(2031, 1, 1)):
        assert as_bag(LiveTrackModels(wh, f"{run}/stream", later).read().collect()) == as_bag(recounted(wh, later).collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_from_one_landed_file(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = runs.live_track_models(spark, folder)
    assert found.columns == ["artist", "track", "scrobbles", "first_scrobble", "last_scrobble", *TRAILING, "rank_4w", "rank_6m"]
    sessions = runs.live_sessions(spark, folder)
    assert found.count() > 0 and sessions.count() == sessions.select("session_start").distinct().count() > 0


def test_new_rows_never_take_an_id_that_old_rows_refer_to(spark, odd):
    wh, run = runs.open_warehouse(spark, odd, "ids")
    missing = read_table(spark, odd, "scrobbles").select("track_id").distinct().join(
        read_table(spark, odd, "tracks").select(F.col("id").alias("track_id")), "track_id", "left_anti")
    assert missing.count() > 0
    pages, info = read_table(spark, odd, "play_pages"), read_table(spark, odd, "track_info")
    from playledger.plans import loads

    loads.ingest_increment(wh, pages, info, f"{run}/stage", from_ts=None)
    assert wh.read("tracks").join(missing, F.col("id") == F.col("track_id")).count() == 0
