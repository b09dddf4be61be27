"""Write, stream, export and estimate jobs as functions of (spark, folder).

``folder`` holds the stored tables and the landing zone as
``<name>.parquet``. Write jobs never touch it: each run opens a fresh
warehouse under the session's shared folder (``session.shared_dir``) on top
of the stored tables, writes only new rows or rewritten tables there, and
returns its result as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.timefn import epoch_seconds
from playledger.operators import approx, company, history, search
from playledger.operators import export as exp
from playledger.operators.catalog import track_catalog
from playledger.operators.overview import daily_plays
from playledger.operators.plays import local_plays
from playledger.plans import loads
from playledger.plans.warehouse import Warehouse
from playledger.session import new_run_dir
from playledger.sources.export import export_plays as _export_plays
from playledger.sources.tables import read_table
from playledger.streaming import ingest as stream_ingest
from playledger.streaming import live
from playledger.streaming.sessions import LiveSessions
from playledger.streaming.statistics import LiveTrackModels

BACKFILL_RANGE = (dt.datetime(2019, 1, 1, 0, 0, 0), dt.datetime(2020, 12, 31, 23, 59, 59))
REFRESH_AS_OF = dt.datetime(2027, 1, 1)
STORED = ("artists", "tracks", "scrobbles")


def open_warehouse(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, str]:
    """A new warehouse on top of the stored tables, which it only reads, and its run folder."""
    run_dir = new_run_dir(spark, label)
    base = {name: read_table(spark, folder, name) for name in STORED}
    return Warehouse(spark, f"{run_dir}/warehouse", base=base), run_dir


def ingest_increment(spark, folder):
    """Load the landed increment into a new warehouse over the stored tables; counts."""
    wh, run = open_warehouse(spark, folder, "ingest")
    return loads.ingest_increment(wh, read_table(spark, folder, "play_pages"),
                                  read_table(spark, folder, "track_info"), f"{run}/stage")


def backfill_ingest(spark, folder, from_ts=None, to_ts=None):
    """Load only the landed plays of an explicit past range (default 2019 and 2020); counts."""
    from_ts = from_ts if from_ts is not None else epoch_seconds(BACKFILL_RANGE[0])
    to_ts = to_ts if to_ts is not None else epoch_seconds(BACKFILL_RANGE[1])
    wh, run = open_warehouse(spark, folder, "backfill")
    return loads.ingest_increment(wh, read_table(spark, folder, "play_pages"),
                                  read_table(spark, folder, "track_info"), f"{run}/stage", from_ts, to_ts)


def scheduled_refresh(spark, folder, as_of=REFRESH_AS_OF):
    """Ingest the landed increment, then publish the models from the updated tables."""
    wh, run = open_warehouse(spark, folder, "refresh")
    return loads.scheduled_refresh(wh, Warehouse(spark, f"{run}/models"), read_table(spark, folder, "play_pages"),
                                   read_table(spark, folder, "track_info"), f"{run}/stage", as_of)


def refresh_models(spark, folder, as_of=loads.models.DEFAULT_AS_OF):
    """Publish the five reader-facing models; rows written per model."""
    wh, run = open_warehouse(spark, folder, "models")
    return loads.refresh_models(wh, Warehouse(spark, f"{run}/models"), as_of)


def compact_scrobbles(spark, folder):
    """Rewrite the play table with one row per (track, second)."""
    wh, _ = open_warehouse(spark, folder, "compact")
    return loads.compact_scrobbles(wh)


def duration_repair(spark, folder):
    """Fill missing track lengths from the typed fixes; the repaired track table."""
    wh, run = open_warehouse(spark, folder, "repair")
    return loads.duration_repair(wh, read_table(spark, folder, "duration_fixes"), run.rsplit("/", 1)[-1])


def metadata_repair(spark, folder):
    """Fill unknown albums, lengths and play counts from landed metadata; the repaired track table."""
    wh, _ = open_warehouse(spark, folder, "metadata")
    return loads.metadata_repair(wh, read_table(spark, folder, "track_info"))


def warehouse_repair(spark, folder):
    """Merge duplicates and set orphans aside in all stored tables; one row per id that is gone."""
    wh, run = open_warehouse(spark, folder, "keys")
    return loads.warehouse_repair(wh, f"{run}/stage")


def double_play_repair(spark, folder, min_gap_seconds=30):
    """Remove plays recorded twice a few seconds apart; one row per double."""
    wh, run = open_warehouse(spark, folder, "doubles")
    return loads.double_play_repair(wh, f"{run}/stage", min_gap_seconds)


def maintenance_run(spark, folder):
    """All repairs of the stored tables in one go; one row per id that they remove or change."""
    wh, run = open_warehouse(spark, folder, "maintenance")
    return loads.maintenance_run(wh, read_table(spark, folder, "track_info"), read_table(spark, folder, "duration_fixes"),
                                 f"{run}/stage")


def ingest_stream(spark, folder):
    """Stream every landed page file into a fresh warehouse; totals appended."""
    wh, run = open_warehouse(spark, folder, "stream")
    pages = stream_ingest.landed_table_stream(spark, folder)
    query = stream_ingest.ingest_stream(wh, pages, read_table(spark, folder, "track_info"), f"{run}/stream")
    query.awaitTermination()
    return stream_ingest.stream_totals(wh)


def live_track_counts(spark, folder):
    """Play counts per landed artist and track, kept by a stream."""
    run = new_run_dir(spark, "live-tracks")
    pages = stream_ingest.landed_table_stream(spark, folder)
    live.live_track_counts(pages, f"{run}/changes", run).awaitTermination()
    return live.current_values(spark, f"{run}/changes", ["artist", "track"],
                               "artist string, track string, plays long")


def live_daily_plays(spark, folder):
    """Play counts per local day of the landed plays, kept by a stream."""
    run = new_run_dir(spark, "live-days")
    pages = stream_ingest.landed_table_stream(spark, folder)
    live.live_daily_plays(pages, f"{run}/changes", run).awaitTermination()
    return live.current_values(spark, f"{run}/changes", ["day"], "day date, scrobbles long")


def live_track_models(spark, folder, as_of=REFRESH_AS_OF):
    """The track page's figures, kept by the stream that loads the landed pages."""
    wh, run = open_warehouse(spark, folder, "live-models")
    live_models = LiveTrackModels(wh, f"{run}/stream", as_of)
    pages = stream_ingest.landed_table_stream(spark, folder)
    live_models.start(pages, read_table(spark, folder, "track_info")).awaitTermination()
    return live_models.read()


def live_sessions(spark, folder, gap_minutes=30):
    """Listening sessions, kept by the stream that loads the landed pages."""
    wh, run = open_warehouse(spark, folder, "live-sessions")
    live_sittings = LiveSessions(wh, f"{run}/stream", gap_minutes)
    pages = stream_ingest.landed_table_stream(spark, folder)
    live_sittings.start(pages, read_table(spark, folder, "track_info")).awaitTermination()
    return live_sittings.read()


def artist_name_variants(spark, folder):
    """Stored artists whose names are probably spellings of one name."""
    plays = local_plays(read_table(spark, folder, "scrobbles"))
    return company.artist_name_variants(plays, read_table(spark, folder, "tracks"), read_table(spark, folder, "artists"))


def indexed_search(spark, folder, text="harbor", n=10):
    """Build the catalogue's search index and answer a search from it."""
    out = Warehouse(spark, new_run_dir(spark, "search"))
    plays = local_plays(read_table(spark, folder, "scrobbles"))
    search.publish_index(out, track_catalog(read_table(spark, folder, "tracks"), read_table(spark, folder, "artists"), plays))
    return search.indexed_search(out, text, n)


# Export --------------------------------------------------------------------

def export_plays(spark, folder):
    """The export's music rows shaped like landed plays."""
    return _export_plays(read_table(spark, folder, "listening_export"))


def export_track_time(spark, folder):
    """Listening time, plays and skips per artist and track in the export."""
    return exp.export_track_time(export_plays(spark, folder))


def export_reconciliation(spark, folder):
    """Export plays against stored plays per (artist, track), 2024 and 2025."""
    lo, hi = (epoch_seconds(t) for t in exp.EXPORT_WINDOW)
    plays = local_plays(read_table(spark, folder, "scrobbles"),
                        where=(F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    return exp.export_reconciliation(export_plays(spark, folder), plays, read_table(spark, folder, "tracks"),
                                     read_table(spark, folder, "artists"))


def export_play_matching(spark, folder):
    """Each export play matched to the stored play of the same listen."""
    ex = export_plays(spark, folder)
    return exp.export_play_matching(ex, local_plays(read_table(spark, folder, "scrobbles")),
                                    read_table(spark, folder, "tracks"), read_table(spark, folder, "artists"))


def export_ingest(spark, folder):
    """Merge the export's music rows into a new warehouse over the stored tables."""
    wh, run = open_warehouse(spark, folder, "export")
    counts = loads.load_export(wh, export_plays(spark, folder), f"{run}/stage")
    return spark.createDataFrame([tuple(counts[c] for c in ("artists_added", "tracks_added", "plays_added"))],
                                 "artists_added long, tracks_added long, plays_added long")


# Estimates -------------------------------------------------------------------

def approx_active_artists(spark, folder):
    """Estimated distinct artists per local year."""
    return approx.approx_active_artists(read_table(spark, folder, "scrobbles"),
                                        read_table(spark, folder, "tracks"), read_table(spark, folder, "artists"))


def estimated_variety(spark, folder, periods=("week", "month", "quarter", "year")):
    """Different artists and tracks of every calendar period, from one written sketch per day."""
    sketches = Warehouse(spark, new_run_dir(spark, "sketches"))
    sketches.replace("daily_sketches", history.daily_sketches(local_plays(read_table(spark, folder, "scrobbles")),
                                                              read_table(spark, folder, "tracks")))
    parts = [history.estimated_variety(sketches.read("daily_sketches"), period) for period in periods]
    return functools.reduce(DataFrame.unionByName, parts)


def approx_top_tracks(spark, folder):
    """Heavily played tracks with their plays, without counting every track."""
    return approx.approx_top_tracks(read_table(spark, folder, "scrobbles"))


def approx_daily_play_quantiles(spark, folder):
    """Median and high percentiles of plays per listening day."""
    return approx.approx_daily_play_quantiles(daily_plays(local_plays(read_table(spark, folder, "scrobbles"))))
