"""What was known about a track at each time, and stored sketches that answer for any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.habits import timed
from playledger.sources.landing import answers

#: Sketches of 2**14 places err by less than 1 % as a rule.
SKETCH_SIZE = 14


def album_periods(info: DataFrame) -> DataFrame:
    """Which album each (artist, track) was known to be on, ``valid_from`` one answer ``valid_to`` the next one that differs.

    Answers that repeat the one before open no new period. The last period of a track has no end.
    """
    usable = answers(info).where("usable").groupBy("artist", "track", "fetched_at").agg(F.max(F.struct("body", "album")).alias("best"))
    own = Window.partitionBy("artist", "track").orderBy("fetched_at")
    known = usable.select("artist", "track", F.unix_seconds("fetched_at").alias("valid_from"), "fetched_at", F.col("best.album").alias("album"))
    is_new = F.lag("fetched_at").over(own).isNull() | ~F.lag("album").over(own).eqNullSafe(F.col("album"))
    changes = known.withColumn("is_new", is_new).where("is_new")
    return changes.select("artist", "track", "album", "valid_from", F.lead("valid_from").over(own).alias("valid_to"))


def album_history(plays: DataFrame, tracks: DataFrame, artists: DataFrame, info: DataFrame) -> DataFrame:
    """Plays per track and the album that was known at the time of the play.

    Plays from before the first answer belong to the album that was stored with the track. ``valid_from`` and ``valid_to`` are
    epoch seconds, NULL where open. A track has a few periods, so every play meets few rows; only plays of tracks with answers are read
    play by play.
    """
    periods = album_periods(info)
    named = tracks.select(F.col("id").alias("track_id"), "artist_id", F.col("name").alias("track"), F.col("album_name").alias("stored")).join(
        artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
    described = named.join(periods, ["artist", "track"])
    first = described.groupBy("track_id", "artist", "track", "stored").agg(F.min("valid_from").alias("valid_to"))
    before = first.select("track_id", "artist", "track", F.col("stored").alias("album"), F.lit(None).cast("long").alias("valid_from"), "valid_to")
    spans = before.unionByName(described.select(*before.columns))
    time = F.col("ts_utc")
    inside = (F.col("valid_from").isNull() | (time >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    return (
        timed(plays).select("track_id", "ts_utc").join(spans, "track_id").where(inside)
        .groupBy("track_id", "artist", "track", "album", "valid_from", "valid_to").agg(F.count("*").alias("scrobbles"))
    )


def daily_sketches(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per day with plays a sketch of the artists and of the tracks heard.

    Sketches of new plays can be appended as further rows of a day: uniting them counts nobody twice.
    """
    heard = timed(plays).groupBy("track_id", F.col("listen_date").alias("day")).agg(F.count("*").alias("n")).join(
        tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
    return heard.groupBy("day").agg(*(F.hll_sketch_agg(f"{what}_id", SKETCH_SIZE).alias(f"{what}s") for what in ("artist", "track")))


def estimated_variety(sketches: DataFrame, period: str) -> DataFrame:
    """Different artists and tracks of each calendar ``period`` ('week', 'month', 'quarter', 'year'), from sketches alone."""
    start = F.trunc("day", period).alias("start")
    united = lambda what: F.hll_sketch_estimate(F.hll_union_agg(what)).alias(what)
    return sketches.groupBy(start).agg(united("artists"), united("tracks")).select(F.lit(period).alias("period"), "start", "artists", "tracks")
