"""Analytics over the streaming-service export and its agreement with stored plays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.runs import unbroken_runs
from playledger.functions.timefn import epoch_seconds
from playledger.operators.catalog import track_lookup
from playledger.session import written

EXPORT_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1))


def export_track_time(plays: DataFrame) -> DataFrame:
    """Per (artist, track) of the export: plays, minutes played and skips."""
    return plays.groupBy("artist", "track").agg(
        F.count(F.lit(1)).alias("plays"),
        (F.sum("ms_played") / F.lit(60_000.0)).alias("minutes"),
        F.count_if(F.col("skipped")).alias("skips"),
    )


def export_reconciliation(export: DataFrame, plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                          window: tuple[dt.datetime, dt.datetime] = EXPORT_WINDOW) -> DataFrame:
    """Export plays against stored plays per (artist, track) over the export's years.

    Both sides are aggregated to one row per name pair before a full outer
    join on the pair; a side with no plays counts 0.
    """
    lo, hi = epoch_seconds(window[0]), epoch_seconds(window[1])
    exported = (
        export.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        .groupBy("artist", "track").agg(F.count(F.lit(1)).alias("export_count"))
    )
    per_track = (
        plays.where((F.col("ts_utc") >= lo) & (F.col("ts_utc") < hi))
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    )
    stored = (
        per_track.join(track_lookup(tracks, artists).withColumnRenamed("id", "track_id"), "track_id")
        .groupBy(F.col("artist_name").alias("artist"), F.col("track_name").alias("track"))
        .agg(F.sum("n").alias("stored_count"))
    )
    return exported.join(stored, ["artist", "track"], "full").select(
        "artist", "track",
        F.coalesce(F.col("export_count"), F.lit(0)).cast("long").alias("export_count"),
        F.coalesce(F.col("stored_count"), F.lit(0)).cast("long").alias("stored_count"),
    )


def earliest_album(items: DataFrame) -> DataFrame:
    """Album of each (artist, track)'s earliest item that has one (by time, then album)."""
    return (
        items.where(F.col("album").isNotNull())
        .groupBy("artist", "track")
        .agg(F.min_by("album", F.struct("timestamp", "album")).alias("album"))
    )


def _paired_in_time_order(free: DataFrame, tolerance_s: int) -> DataFrame:
    """Pairs among the candidates that are left, until no two free ones lie within the tolerance.

    The plays of a track are walked in time order; each takes the longest waiting play of the
    other side that is near enough. Plays more than the tolerance apart never meet, so a
    track's history is split there over the tasks, and a task holds only the plays still waiting.
    """
    names = ["artist", "track"]
    events = free.select(*names, F.lit(True).alias("exported"), F.col("start_ts").alias("time"),
                         F.col("timestamp").alias("ref"), F.lit(0).cast("long").alias("track_id")).distinct().unionByName(
        free.select(*names, F.lit(False).alias("exported"), F.col("matched_ts").alias("time"),
                    F.col("matched_id").alias("ref"), "track_id").distinct())
    runs = unbroken_runs(events, "time", tolerance_s, names)
    ordered = (
        events.join(runs, [*names, "time"]).repartition(*names, "run_start")
        .sortWithinPartitions(*names, "time", "exported", "ref")
    )
    columns = [*names, "timestamp", "matched_id", "matched_track_id", "matched_ts", "offset_s"]

    # Nested, so that it travels to the executors by value.
    def pair(batches):
        from collections import deque

        import pandas as pd

        waiting, current = deque(), None
        for batch in batches:
            pairs = []
            for play in batch.itertuples(index=False):
                if (play.artist, play.track) != current:
                    waiting.clear()
                    current = (play.artist, play.track)
                while waiting and play.time - waiting[0].time > tolerance_s:
                    waiting.popleft()
                if not waiting or waiting[0].exported == play.exported:
                    waiting.append(play)
                    continue
                other = waiting.popleft()
                mine, stored = (play, other) if play.exported else (other, play)
                pairs.append((*current, mine.ref, stored.ref, stored.track_id, stored.time, stored.time - mine.time))
            yield pd.DataFrame(pairs, columns=columns)

    return ordered.mapInPandas(pair, "artist string, track string, timestamp long, matched_id long, "
                                     "matched_track_id long, matched_ts long, offset_s long")


def export_play_matching(export: DataFrame, plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                         tolerance_s: int = 300) -> DataFrame:
    """Match each export play to the stored play recording the same listen.

    The export stamps a play when it ends and logs every play, however
    short; the stored history stamps it when it starts and only keeps plays
    long enough to count, and the two clocks may disagree. A stored play of
    the same artist and track matches when its time lies within
    ``tolerance_s`` of the export play's start (end minus time played).
    Matching is one-to-one: first, a pair is kept when each is the other's nearest
    candidate (ties by smaller stored id, then earlier export time). What is
    left is paired in time order, so no unmatched play has a free partner in range.

    The time range join is an equi-join on (track, time bucket), with the
    export side repeated in the neighbouring buckets, so no cross product is
    formed. The candidate pairs are written once, since every later step
    reads them and none needs the other plays. Output: one row per distinct export play (artist, track,
    timestamp): ms_played, start_ts, matched_id, matched_track_id,
    matched_ts, offset_s (stored minus start) and status ('matched',
    'unmatched_short' for plays under 30 s, else 'unmatched').
    """
    lookup = track_lookup(tracks, artists)
    ex = (
        export.groupBy("artist", "track", "timestamp").agg(F.max("ms_played").alias("ms_played"))
        .withColumn("start_ts", F.col("timestamp") - F.floor(F.coalesce(F.col("ms_played"), F.lit(0)) / 1000))
    )
    ex_ids = ex.join(lookup.select(F.col("id").alias("track_id"), F.col("artist_name").alias("artist"),
                                   F.col("track_name").alias("track")), ["artist", "track"], "left")
    bucket = F.floor(F.col("start_ts") / tolerance_s)
    probe = ex_ids.where(F.col("track_id").isNotNull()).select(
        "artist", "track", "timestamp", "start_ts", "track_id",
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    stored = plays.select(F.col("id").alias("matched_id"), "track_id", F.col("ts_utc").alias("matched_ts"),
                          F.floor(F.col("ts_utc") / tolerance_s).alias("bucket"))
    cand = written(
        probe.join(stored, ["track_id", "bucket"])
        .withColumn("offset_s", F.col("matched_ts") - F.col("start_ts"))
        .where(F.abs(F.col("offset_s")) <= tolerance_s),
        "candidates",
    )
    key = ["artist", "track", "timestamp"]
    by_export = Window.partitionBy(*key).orderBy(F.abs(F.col("offset_s")), F.col("matched_id"))
    by_stored = Window.partitionBy("matched_id").orderBy(F.abs(F.col("offset_s")), F.col("timestamp"),
                                                          F.col("artist"), F.col("track"))
    nearest = (
        cand.withColumn("_e", F.row_number().over(by_export))
        .withColumn("_s", F.row_number().over(by_stored))
        .where((F.col("_e") == 1) & (F.col("_s") == 1))
        .select(*key, "matched_id", F.col("track_id").alias("matched_track_id"), "matched_ts", "offset_s")
    )
    free = cand.join(nearest.select(*key), key, "left_anti").join(nearest.select("matched_id"), "matched_id", "left_anti")
    best = nearest.unionByName(_paired_in_time_order(free, tolerance_s))
    status = (
        F.when(F.col("matched_id").isNotNull(), F.lit("matched"))
        .when(F.coalesce(F.col("ms_played"), F.lit(0)) < 30_000, F.lit("unmatched_short"))
        .otherwise(F.lit("unmatched"))
    )
    return ex.join(best, key, "left").select(
        *key, "ms_played", "start_ts", "matched_id", "matched_track_id", "matched_ts", "offset_s",
        status.alias("status"))
