"""Derived models: per-track details, period counts, ranks and rank movement."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.timefn import LOCAL_OFFSET_S, add_months, epoch_seconds

DEFAULT_AS_OF = dt.datetime(2026, 10, 1)

# Trailing windows of the track page: name and (days, months) back from now.
TRAILING_WINDOWS = [
    ("last_week", 7, 0),
    ("last_month", 0, 1),
    ("last_quarter", 0, 3),
    ("last_half_year", 0, 6),
    ("last_year", 0, 12),
]


def trailing_cutoffs(as_of: dt.datetime = DEFAULT_AS_OF, offset: int = LOCAL_OFFSET_S) -> dict[str, dt.datetime]:
    """Local wall-clock start of each trailing window ending at ``as_of`` (UTC)."""
    local_now = as_of + dt.timedelta(seconds=offset)
    out = {}
    for name, days, months in TRAILING_WINDOWS:
        out[name] = add_months(local_now, -months) - dt.timedelta(days=days)
    return out


def _play_statistics(as_of: dt.datetime, offset: int) -> list[Column]:
    """Play count, first and last play and the trailing counts, as aggregates over plays."""
    cut = trailing_cutoffs(as_of, offset)
    return [
        F.count(F.lit(1)).alias("scrobbles"),
        F.min("ts_local").alias("first_scrobble"),
        F.max("ts_local").alias("last_scrobble"),
        *[F.count_if(F.col("ts_utc") >= F.lit(epoch_seconds(cut[name]) - offset)).alias(f"scrobbles_{name}")
          for name, _, _ in TRAILING_WINDOWS],
    ]


def track_details(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, offset: int = LOCAL_OFFSET_S) -> DataFrame:
    """Lifetime and trailing statistics per played track.

    One aggregation per track (counts, first and last play, five trailing
    counts) runs before the dimension joins. Trailing windows have no upper
    bound: plays after ``as_of`` count.
    """
    per_track = plays.groupBy("track_id").agg(*_play_statistics(as_of, offset))
    gpc = F.col("global_playcount")
    return (
        per_track.join(tracks.select(F.col("id").alias("track_id"), "artist_id", "name",
                                     F.col("album_name").alias("album"), "duration_ms", "global_playcount"),
                       "track_id")
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
        .select(
            F.col("track_id").alias("id"),
            "name",
            "artist",
            "album",
            "global_playcount",
            (F.col("duration_ms") / F.lit(86_400_000.0)).alias("duration"),
            F.try_divide(F.col("scrobbles").cast("double"), F.nullif(gpc, F.lit(0)).cast("double"))
            .alias("pct_global_plays"),
            "scrobbles",
            "first_scrobble",
            "last_scrobble",
            *[f"scrobbles_{name}" for name, _, _ in TRAILING_WINDOWS],
        )
    )


def artist_details(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF, n: int = 10, offset: int = LOCAL_OFFSET_S) -> DataFrame:
    """Lifetime and trailing statistics per played artist, with its ``n`` most played tracks.

    Plays are reduced to one row per track before the joins. The top tracks come from a
    rank limit, which Spark applies before the shuffle, so no task holds all tracks of an artist.
    """
    per_track = plays.groupBy("track_id").agg(*_play_statistics(as_of, offset)).join(
        tracks.select(F.col("id").alias("track_id"), "artist_id", F.col("name").alias("track"), "duration_ms"),
        "track_id")
    trailing = [f"scrobbles_{name}" for name, _, _ in TRAILING_WINDOWS]
    totals = per_track.groupBy("artist_id").agg(
        F.sum("scrobbles").alias("scrobbles"),
        F.count(F.lit(1)).alias("tracks_played"),
        (F.sum(F.col("scrobbles") * F.col("duration_ms")) / F.lit(60_000.0)).alias("total_minutes"),
        F.min("first_scrobble").alias("first_scrobble"),
        F.max("last_scrobble").alias("last_scrobble"),
        *[F.sum(c).alias(c) for c in trailing],
    )
    most_played = Window.partitionBy("artist_id").orderBy(F.col("scrobbles").desc(), "track", "track_id")
    top = (
        per_track.select("artist_id", "track_id", "track", "scrobbles")
        .withColumn("position", F.row_number().over(most_played)).where(F.col("position") <= n)
        .groupBy("artist_id")
        .agg(F.array_sort(F.collect_list(F.struct("position", "track_id", "track", "scrobbles"))).alias("ranked"))
    )
    return (
        totals.join(top, "artist_id")
        .join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id")
        .select(F.col("artist_id").alias("id"), "name", "scrobbles", "tracks_played", "total_minutes",
                "first_scrobble", "last_scrobble", *trailing,
                F.transform("ranked", lambda r: F.struct(r["track_id"].alias("track_id"), r["track"].alias("track"),
                                                         r["scrobbles"].alias("scrobbles"))).alias("top_tracks"))
    )


def period_bounds(as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, int]:
    """UTC epoch bounds of the four comparison periods."""
    return {
        "cur_4w": epoch_seconds(as_of - dt.timedelta(days=28)),
        "prev_4w": epoch_seconds(as_of - dt.timedelta(days=56)),
        "cur_6m": epoch_seconds(add_months(as_of, -6)),
        "prev_6m": epoch_seconds(add_months(as_of, -12)),
    }


def period_window_start(as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Earliest play time that can fall in any period, for scan pruning."""
    b = period_bounds(as_of)
    return min(b.values())


def period_counts(plays: DataFrame, tracks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Plays per track in the current and previous 4-week and 6-month periods.

    One pass with four conditional counts replaces four scans and their
    joins. Periods have no upper bound, so later plays count as current.
    """
    b = period_bounds(as_of)
    t = F.col("ts_utc")
    counts = (
        plays.where(t >= F.lit(period_window_start(as_of)))
        .groupBy("track_id")
        .agg(
            F.count_if(t >= b["cur_4w"]).alias("play_count_4w"),
            F.count_if((t >= b["prev_4w"]) & (t < b["cur_4w"])).alias("prev_play_count_4w"),
            F.count_if(t >= b["cur_6m"]).alias("play_count_6m"),
            F.count_if((t >= b["prev_6m"]) & (t < b["cur_6m"])).alias("prev_play_count_6m"),
        )
    )
    known = counts.join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    return known.select(
        F.col("track_id").alias("id"), "play_count_4w", "prev_play_count_4w", "play_count_6m", "prev_play_count_6m"
    ).where(
        (F.col("play_count_4w") + F.col("prev_play_count_4w") + F.col("play_count_6m") + F.col("prev_play_count_6m")) > 0
    )


def count_histogram_ranks(df: DataFrame, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Competition ranks (1, 2, 2, 4) of positive ``value``s, as a lookup table.

    Instead of sorting every row in one ordered window, count rows per value
    and rank the values: rank = 1 + rows with a larger value. Returns
    (*partition, value, rank). Without a partition the table has at most
    sqrt(2 * sum(value)) rows, as distinct positive values sum to at most the
    total.
    """
    hist = df.where(F.col(value) > 0).groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(*partition, value, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias("rank"))


PERIODS = [("play_count_4w", "rank_4w"), ("prev_play_count_4w", "prev_rank_4w"),
           ("play_count_6m", "rank_6m"), ("prev_play_count_6m", "prev_rank_6m")]


def period_ranks(counts: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Competition rank per period among tracks played in it; NULL otherwise.

    One histogram covers all four periods (keyed by period), so the per-track
    counts are computed once; each period's ranks are then joined back by
    (period, count). The histogram is bounded by 4 * sqrt(2 * plays) rows.
    """
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("period"), F.col(value).alias("c")) for i, (value, _) in enumerate(PERIODS)
    ])).alias("x")).select("x.period", "x.c")
    # One broadcast of the whole histogram, reused by the four joins.
    ranks = F.broadcast(count_histogram_ranks(long, "c", ["period"]))
    out = counts
    for i, (value, rank) in enumerate(PERIODS):
        r = ranks.alias(f"r{i}")
        out = out.join(r, (F.col(f"r{i}.period") == F.lit(i)) & (F.col(f"r{i}.c") == out[value]), "left").select(
            *[out[c] for c in out.columns], F.col(f"r{i}.rank").alias(rank))
    cols = ["id"]
    if keep_counts:
        cols += [v for v, _ in PERIODS]
    return out.select(*cols, *[r for _, r in PERIODS])


def _movement(suffix: str) -> list[Column]:
    cur, prev = F.col(f"play_count{suffix}"), F.col(f"prev_play_count{suffix}")
    rank, prev_rank = F.col(f"rank{suffix}"), F.col(f"prev_rank{suffix}")
    both = rank.isNotNull() & prev_rank.isNotNull()
    status = (
        F.when(rank.isNull() & prev_rank.isNull(), F.lit("not ranked"))
        .when(prev_rank.isNull(), F.lit("new entry"))
        .when(rank.isNull(), F.lit("dropped out"))
        .when(rank < prev_rank, F.lit("improved"))
        .when(rank > prev_rank, F.lit("declined"))
        .otherwise(F.lit("unchanged"))
    )
    return [
        cur.alias(f"play_count{suffix}"),
        prev.alias(f"prev_play_count{suffix}"),
        (cur - prev).alias(f"play_delta{suffix}"),
        F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double")).alias(f"play_pct_delta{suffix}"),
        rank.alias(f"rank{suffix}"),
        prev_rank.alias(f"prev_rank{suffix}"),
        F.when(both, prev_rank - rank).alias(f"rank_delta{suffix}"),
        status.alias(f"rank_status{suffix}"),
        both.alias(f"has_rank_delta{suffix}"),
    ]


def rank_movement(counts: DataFrame) -> DataFrame:
    """Plays and rank against the previous period, over 4 weeks and 6 months."""
    ranked = period_ranks(counts, keep_counts=True)
    return ranked.select("id", *_movement("_4w"), *_movement("_6m"))


def weekly_rank_history(plays: DataFrame, tracks: DataFrame,
                        keep: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """Each track's rank by plays in each local week, and its rank the week before.

    Ranks come from a per-week histogram of play counts, so no window sorts
    a whole week's tracks. The previous rank is that of the track's row before,
    if it is seven days older. ``keep`` may write the weekly counts and return what was written, so
    that the plays are read once.
    """
    weekly = keep(
        plays.groupBy(F.trunc("listen_date", "week").alias("week"), "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    )
    ranks = count_histogram_ranks(weekly, "plays", ["week"])
    ranked = weekly.join(ranks, ["week", "plays"])
    by_week = Window.partitionBy("track_id").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    return ranked.select("week", "track_id", "plays", "rank",
                         F.when(follows, F.lag("rank").over(by_week)).alias("prev_rank"))
