"""Approximate answers for very large histories: sketches and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefn import local_date


def approx_active_artists(scrobbles: DataFrame, tracks: DataFrame, artists: DataFrame,
                          relative_sd: float = 0.005) -> DataFrame:
    """Distinct artists played per local year, from a HyperLogLog++ sketch per year.

    Repeated copies of a play do not change which artists were played, so
    the stored rows are used without the dedup shuffle; distinct
    (year, track) pairs are combined map-side before the dimension joins,
    and each task keeps a fixed-size sketch per year. ``relative_sd`` 0.005
    keeps estimates well within 2 %.
    """
    year_tracks = (
        scrobbles.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull())
        .select(F.year(local_date(F.col("timestamp"))).alias("year"), "track_id")
        .distinct()
    )
    return (
        year_tracks.join(tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
        .join(artists.select(F.col("id").alias("artist_id")), "artist_id")
        .groupBy("year")
        .agg(F.approx_count_distinct("artist_id", relative_sd).cast("double").alias("approx_artists"))
    )


def approx_daily_play_quantiles(daily: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Median and high percentiles of plays per listening day.

    ``percentile_approx`` returns observed values whose rank is within
    1/accuracy of the requested one.
    """
    qs = list(quantiles)
    row = daily.agg(F.percentile_approx("scrobbles", qs, accuracy).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value")))
        .alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.value").cast("long").alias("value"))


def approx_top_tracks(scrobbles: DataFrame, min_share: float = 0.01, sample_rows: int = 200_000,
                      relative_sd: float = 0.01) -> DataFrame:
    """Heavily played tracks and their plays, without counting every track.

    A play is a distinct (track_id, timestamp). Pass 1 estimates the number
    of plays N with a HyperLogLog++ sketch over the stored keys (no shuffle
    of rows). Pass 2 samples plays by a hash of their key, so all copies of a
    play are in or out together and only the sample is de-duplicated; tracks
    whose sampled share is at least half of ``min_share`` become candidates,
    at most about 2 / min_share of them. Their plays are then counted
    exactly, and tracks with at least 3/4 of ``min_share`` of N are reported
    with that count. With the sketch within a few percent of N, every track
    at ``min_share`` is reported and none below ``min_share / 2``; a track is
    missed only if its sampled share falls below half its true share, which
    for 200,000 sampled plays has a probability far below 1e-30.
    """
    keys = scrobbles.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "track_id", "timestamp")
    n_est = keys.agg(F.approx_count_distinct(F.xxhash64("track_id", "timestamp"), relative_sd)).first()[0]
    if not n_est:
        return scrobbles.sparkSession.createDataFrame([], "track_id long, est_plays long")
    modulus = 1 << 20
    keep = max(1, min(modulus, math.ceil(modulus * sample_rows / n_est)))
    fraction = keep / modulus
    in_sample = F.pmod(F.xxhash64("track_id", "timestamp"), F.lit(modulus)) < F.lit(keep)
    floor = max(1, int(fraction * n_est * min_share / 2))
    candidates = (
        keys.where(in_sample).distinct()
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= floor)
        .select("track_id")
    )
    # At most about 2 / min_share candidate ids (sampled plays / floor).
    exact = (
        keys.join(F.broadcast(candidates), "track_id", "left_semi").distinct()
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("est_plays"))
    )
    return exact.where(F.col("est_plays") >= F.lit(0.75 * min_share * n_est))
