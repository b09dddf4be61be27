"""Ingest operators: from cleaned landed items to rows to append.

Each step is a set operation against the stored tables: a distinct and a
left anti join find what is new, an inner join swaps names for ids, and a
``min_by`` over the fetch position picks the first of repeated items. Names
compare exactly (case and inner spacing matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FETCH_ORDER = ["batch", "page", "pos"]


def high_water_mark(scrobbles: DataFrame) -> DataFrame:
    """The largest stored timestamp (max_ts); NULL when there is none."""
    return scrobbles.agg(F.max("timestamp").alias("max_ts"))


def select_increment(items: DataFrame, from_ts: int | None = None, to_ts: int | None = None) -> DataFrame:
    """Items with from_ts <= timestamp <= to_ts; a None or 0 bound is ignored."""
    if from_ts:
        items = items.where(F.col("timestamp") >= F.lit(from_ts))
    if to_ts:
        items = items.where(F.col("timestamp") <= F.lit(to_ts))
    return items


def _fetch_order():
    return F.struct(*[F.col(c) for c in FETCH_ORDER])


def first_seen_album(items: DataFrame) -> DataFrame:
    """The first non-NULL album per (artist, track) in fetch order, not time order."""
    return (
        items.where(F.col("album").isNotNull())
        .groupBy("artist", "track")
        .agg(F.min_by("album", _fetch_order()).alias("album"))
    )


def new_artists(items: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct item artists that equal no stored artist name."""
    return (
        items.select(F.col("artist").alias("name")).distinct()
        .join(artists.select("name"), "name", "left_anti")
    )


def new_tracks(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct (artist, track) pairs that match no stored natural key."""
    keys = lookup.select(F.col("artist_name").alias("artist"), F.col("track_name").alias("track"))
    return items.select("artist", "track").distinct().join(keys, ["artist", "track"], "left_anti")


def enriched_new_tracks(new: DataFrame, info_latest: DataFrame, albums: DataFrame) -> DataFrame:
    """New tracks with album, length and global play count.

    The album comes from the metadata, else from the plays; length and play
    count come from a usable metadata answer, else 0. A failed or absent
    lookup still gives the track.
    """
    info = info_latest.select("artist", "track", "status", F.col("album").alias("_info_album"),
                              F.col("duration_ms").alias("_d"), F.col("global_playcount").alias("_g"))
    ok = F.col("status") == "ok"
    return (
        new.join(info, ["artist", "track"], "left")
        .join(albums.select("artist", "track", F.col("album").alias("_seen_album")), ["artist", "track"], "left")
        .select(
            "artist", "track",
            F.coalesce(F.col("_info_album"), F.col("_seen_album")).alias("album_name"),
            F.when(ok, F.col("_d")).otherwise(F.lit(0)).cast("long").alias("duration_ms"),
            F.when(ok, F.col("_g")).otherwise(F.lit(0)).cast("long").alias("global_playcount"),
        )
    )


def resolved_plays(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Items with names swapped for the stored track id; unknown tracks drop out.

    One track can account for a large share of the items; adaptive execution splits its partition.
    """
    keys = lookup.select(F.col("id").alias("track_id"), F.col("artist_name").alias("artist"),
                         F.col("track_name").alias("track"))
    return items.join(keys, ["artist", "track"]).select("track_id", "timestamp", "is_loved", *FETCH_ORDER)


def new_unique_plays(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per (track_id, timestamp) not already stored; loved flag from the first item.

    ``stored`` may be pre-filtered to the time range of the items, which
    turns the anti join's scan of the play table into a range read.
    """
    firsts = resolved.groupBy("track_id", "timestamp").agg(F.min_by("is_loved", _fetch_order()).alias("is_loved"))
    keys = stored.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull()).select("track_id", "timestamp")
    return firsts.join(keys, ["track_id", "timestamp"], "left_anti")
